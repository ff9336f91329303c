"""Headered CSV extracts: read with declared types, and load them into raw tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import RAW_TABLES, raw_schema
from ordermart.sources.catalog import ensure_database, publish_table

# Reader options for the source system's CSV dialect: comma separated, a header
# line, fields quoted with double quotes and an inner quote doubled, empty
# field for NULL, UTF-8.  Whitespace is data and is never trimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _files_by_header(spark: SparkSession, paths: str | list[str], options: dict[str, str]) -> list[list[str]]:
    """The CSV files under ``paths``, grouped by equal header lines; only first lines are read."""
    files = [unquote(uri) for uri in spark.read.text(paths).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: tuple(spark.read.options(**options).csv(file).columns), sorted(files)))
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, sorted(files)):
        if header:
            groups.setdefault(header, []).append(file)
    return list(groups.values())


def csv_scan_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All columns of headered CSV files as text, matched by each file's own header."""
    parts = [spark.read.options(**CSV_OPTIONS).csv(files) for files in _files_by_header(spark, paths, CSV_OPTIONS)]
    if not parts:
        raise ValueError(f"no CSV header found in {paths}")
    return reduce(DataFrame.unionByName, parts)


def csv_scan(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV files and return the declared columns, matched by each file's own header.

    Every field is first read as text (so ``01037`` keeps its leading zero and
    no type is guessed); columns are then selected by the names in the header,
    whatever their position, and cast to the declared types.  A malformed line
    fails the read, and a declared column missing from a header is an error.
    Files without any line are skipped.

    Without a schema all columns are returned, typed by all their values (see
    ``column_types``); files must agree on the names of their columns, though
    not on their order.
    """
    if not schema:
        text = csv_scan_text(spark, paths)
        return _declared(text, _schema(column_types(text)))
    parts = [spark.read.options(**CSV_OPTIONS).csv(files) for files in _files_by_header(spark, paths, CSV_OPTIONS)]
    if not parts:
        raise ValueError(f"no CSV header found in {paths}")
    return reduce(DataFrame.unionByName, [_declared(part, schema) for part in parts])


class ColumnType(NamedTuple):
    """What the values of a CSV column have in common, and how many fields are empty."""

    name: str
    type: str
    n_nulls: int


def column_types(text: DataFrame) -> list[ColumnType]:
    """The narrowest type that fits every value of each column of rows read as text.

    ``bigint``: whole numbers without leading zeros; ``double``: numbers without leading zeros;
    ``timestamp``: ``YYYY-MM-DD HH:MM:SS``; else, or without any value, ``string``.  So ids and zip
    prefixes such as ``01037`` stay text.  Each column is summarised over all rows in one aggregation,
    whose parts merge in any order; one deviating value anywhere changes the type.
    """
    tests = {
        "bigint": lambda c: c.rlike("^-?(0|[1-9][0-9]*)$") & c.try_cast("bigint").isNotNull(),
        "double": lambda c: c.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"),
        "timestamp": lambda c: c.rlike("^[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}$") & c.try_cast("timestamp_ntz").isNotNull(),
    }
    summaries = []
    for position, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        filled = F.coalesce(value, F.lit("")) != ""
        summaries.append(F.count_if(~filled).alias(f"nulls_{position}"))
        summaries += [F.bool_and(F.when(filled, test(value))).alias(f"{kind}_{position}") for kind, test in tests.items()]
    found = text.agg(*summaries).first()
    return [
        ColumnType(name, next((kind for kind in tests if found[f"{kind}_{k}"]), "string"), found[f"nulls_{k}"])
        for k, name in enumerate(text.columns)
    ]


def _schema(columns: list[ColumnType]) -> T.StructType:
    types = {"bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampNTZType(), "string": T.StringType()}
    return T.StructType([T.StructField(c.name, types[c.type]) for c in columns])


def _declared(text: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns of rows read as text, cast to their declared types."""
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append((c if isinstance(f.dataType, T.StringType) else c.cast(f.dataType)).alias(f.name))
    return text.select(cols)


def raw_layer_load(
    spark: SparkSession,
    manifest: dict[str, str],
    database: str = "raw",
    location: str | None = None,
) -> DataFrame:
    """Load each CSV source of ``manifest`` (logical name -> path) into table ``<database>.raw_<name>``.

    Each table is replaced in overwrite mode under its declared types.  A
    missing file fails the job before any table is replaced.  Returns one row
    per table with the number of data rows loaded.
    """
    frames = {
        name: csv_scan(spark, path, raw_schema(_raw_table(name))) for name, path in manifest.items()
    }
    ensure_database(spark, database, location)
    counts = []
    for name, df in frames.items():
        # Counted on the way to the table, so it is not read again.
        loaded = Observation()
        publish_table(df.observe(loaded, F.count(F.lit(1)).alias("row_count")), f"{database}.{RAW_TABLES[name]}")
        counts.append((RAW_TABLES[name], loaded.get["row_count"]))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def raw_layer_load_inferred(
    spark: SparkSession, manifest: dict[str, str], database: str = "raw", location: str | None = None
) -> DataFrame:
    """Like ``raw_layer_load``, but each column is typed by all its values; see ``column_types``.

    Returns one row per table and column: its position from 1, the type found and the empty fields.
    """
    frames = {_raw_table(name): csv_scan_text(spark, path) for name, path in manifest.items()}
    ensure_database(spark, database, location)
    found = []
    for table, text in frames.items():
        columns = column_types(text)
        publish_table(_declared(text, _schema(columns)), f"{database}.{table}")
        found += [(table, c.name, position, c.type, c.n_nulls) for position, c in enumerate(columns, 1)]
    return spark.createDataFrame(
        found, "table_name string, column_name string, column_position long, inferred_type string, n_nulls long"
    )


def _raw_table(name: str) -> str:
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw source: {name}")
    return RAW_TABLES[name]
