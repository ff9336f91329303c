"""Token-id files: documents as ORC rows in document order, and their reader.

ORC stores the ids with integer run-length encoding in stripes that tasks read in parallel.
Row indexes and a Bloom filter on ``doc_id`` let a lookup of single documents skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.frames import map_columns, stored
from ordermart.llm.tokens import encode_column

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """``doc_id, ids`` of every row: the text's token ids, closed by ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for first, encoded in encode_column(batch.column("text"), tokenizer):
                n = len(encoded.bounds) - 1
                ids = np.insert(encoded.ids, encoded.bounds[1:], end_id)
                bounds = (encoded.bounds + np.arange(n + 1)).astype(np.int32)
                yield {
                    "doc_id": batch.column("doc_id").slice(first, n),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32))),
                }

    return map_columns(docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every row of ``docs (doc_id, text)`` and write ORC files in ascending doc_id order.

    A null text is written as an empty one, the single id ``end_id``.  File names sort as their
    documents do; null ids come first.  Repeated rows are written each; other columns are
    ignored, and an empty table gives files without rows.
    """
    texts = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(texts, tokenizer, end_id).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids`` as written; filters on doc_id skip stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids_crc32`` of every document.

    ``start`` is the number of ids in all documents before it, as if the files were one stream.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            lists = batch.column("ids")
            bounds = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy().astype("<u4").tobytes())
            yield {
                "part": batch.column("part"),
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.diff(bounds).astype(np.int64),
                "ids_crc32": [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())],
            }

    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("part")
    rows = map_columns(
        read_token_files(spark, path).select(part, "doc_id", "ids"),
        digest,
        "part int, doc_id long, n_tokens long, ids_crc32 long",
    )
    rows = stored(rows, "token-index")
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one short row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(begins, "part").select(
        "doc_id",
        (F.col("begin") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
