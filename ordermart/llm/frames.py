"""How the text operators run Python over a table: Arrow batches in, Arrow batches out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import scratch_path

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def map_columns(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply ``function`` to each partition's record batches; it yields dicts of equally long columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays([_column(columns[f.name], f.type) for f in arrow], schema=arrow)
        pa.default_memory_pool().release_unused()  # the worker stays for other tasks

    return rows.mapInArrow(run, schema)


def _column(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a fresh folder under the shared checkpoint folder and read them back.

    Used where a result is read more than once: later reads depend on files, not on executors.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_sha256(text) -> F.Column:
    """Lower-case hex digest of a text's UTF-8 bytes."""
    return F.sha2(F.encode(text, "UTF-8"), 256)
