"""Publish models to the session catalog and export KPI records as JSON.

Staging models become catalog views (their SQL over the raw tables), so a
reader always sees the current raw data; dimensions, the fact and the marts
become tables written in overwrite mode, so every run fully replaces them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.staging import STAGING_VIEW_SQL
from ordermart.schemas import RAW_TABLES


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if absent, at ``<location>/<name>.db`` when a location is given."""
    where = f" LOCATION '{location.rstrip('/')}/{name}.db'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def catalog_sources(raw_database: str) -> dict[str, str]:
    """SQL references to the raw tables of a catalog schema."""
    return {table: f"{raw_database}.{table}" for table in RAW_TABLES.values()}


def file_sources(folder: str) -> dict[str, str]:
    """SQL references to raw extracts stored as ``<folder>/<table>.parquet`` files, read in place."""
    root = folder.rstrip("/").replace("`", "``")
    return {table: f"parquet.`{root}/{table}.parquet`" for table in RAW_TABLES.values()}


def publish_staging_view(spark: SparkSession, name: str, sources: dict[str, str], database: str = "staging") -> None:
    """Create or replace staging view ``<database>.<name>`` over the raw tables named in ``sources``."""
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {STAGING_VIEW_SQL[name].format(**sources)}")


def _fresh_location(spark: SparkSession, name: str) -> str:
    """A new folder for a table's files, under its database's location."""
    database, table = name.split(".")
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"


def publish_table(df: DataFrame, name: str) -> None:
    """Fully replace table ``<database>.<table>`` with ``df``.

    Each publication writes to a folder of its own, so files that a stopped run
    left behind neither block the next one nor show up in the table.  Folders
    of replaced tables are left to the storage's retention rules.
    """
    df.write.mode("overwrite").option("path", _fresh_location(df.sparkSession, name)).saveAsTable(name)


def publish_bucketed_table(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Fully replace table ``name`` with ``df`` bucketed on ``key``; see ``publish_table``.

    Readers that group or join on ``key`` then skip the shuffle of this table.
    The rows are hash-partitioned on ``key`` into as many partitions as there are
    buckets first (free when ``df`` is already partitioned that way, as a join on
    ``key`` leaves it), so each task writes exactly one bucket file.
    """
    writer = df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key)
    writer.option("path", _fresh_location(df.sparkSession, name)).saveAsTable(name)


def catalog_report(spark: SparkSession, objects: list[tuple[str, str, str]]) -> DataFrame:
    """Read published objects back: ``(schema_name, object_name, kind, n_rows)`` per ``(schema, name, kind)``."""
    parts = [
        spark.table(f"{schema}.{name}")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        .select(
            F.lit(schema).alias("schema_name"),
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("kind"),
            "n_rows",
        )
        for schema, name, kind in objects
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small result (one KPI record) as JSON Lines, replacing any earlier export at ``path``.

    NULL fields are written explicitly.  The record is a single row, so one
    output file is produced without a shuffle.
    """
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_record(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported record back with its declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
