"""Streaming readers for raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import raw_schema
from ordermart.sources.raw import conform

# The RocksDB state store keeps large de-duplication and aggregation state off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB_PROVIDER)
        except Exception:
            pass


def raw_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_trigger: int | None = None,
    single_file_layout: bool = False,
) -> DataFrame:
    """Read raw table ``table`` as a stream of Parquet files arriving under ``path``.

    With ``single_file_layout`` the folder holds one ``<table>.parquet`` per table
    (the layout of a one-off extract), a file or a folder of part files, and only
    that one is picked up.
    Files are taken in arrival order, ``files_per_trigger`` at a time.
    """
    reader = spark.readStream.format("parquet").schema(raw_schema(table))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if single_file_layout:
        # A pattern, since a streaming source takes a plain path for a folder.
        path = f"{path.rstrip('/')}/{{{table}.parquet}}"
    return conform(reader.load(path), table)
