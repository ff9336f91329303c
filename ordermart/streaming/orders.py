"""Raw-order stream hygiene: de-duplication, status counts, and late arrivals behind a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import raw_columns
from ordermart.sources.versions import VersionedTable, exists


def _run(query_builder, checkpoint: str):
    """Start a streaming write with ``availableNow`` (process what has arrived, then stop) and wait."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def dedup_orders(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Pass each order id on once: append-only output of first copies.

    ``dropDuplicates`` keeps the ids it has emitted in the state store, which is
    saved with the checkpoint, so a repeat arriving after a restart is still
    dropped.  The Parquet file sink commits each micro-batch exactly once.
    """
    deduped = stream.dropDuplicates(["order_id"])
    _run(deduped.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint)
    return spark.read.schema(stream.schema).parquet(output)


def status_counts(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Running count of distinct orders per stored status.

    Repeated rows are dropped first (state keyed by order id), then a running
    count per status is kept.  Each micro-batch's complete result becomes the
    output table's new version, so a replayed or stopped batch does no harm.
    """
    counts = stream.dropDuplicates(["order_id"]).groupBy("order_status").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders")
    )

    table = VersionedTable(spark, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    current = table.read()
    return spark.createDataFrame([], counts.schema) if current is None else current


def late_arrivals(
    spark: SparkSession,
    stream: DataFrame,
    output: str,
    checkpoint: str,
    delay: str = "7 days",
) -> DataFrame:
    """Flag raw order rows that arrive behind an event-time watermark on the purchase timestamp.

    The watermark follows Spark's rule: after each micro-batch it becomes the
    largest purchase time seen so far minus ``delay``; a row whose purchase time
    is below the watermark in force when its batch starts is late.  The running
    maximum is stored per batch id next to the output, so a replayed batch sees
    the same watermark.  Flagged rows are written under ``output/rows`` and the
    per-day report (rows and late rows by purchase date) is returned.
    """
    rows_path = f"{output}/rows"
    marks_path = f"{output}/marks"

    def write(batch: DataFrame, batch_id: int) -> None:
        max_seen = None
        if exists(spark, marks_path):
            marks = spark.read.schema("max_event_time timestamp_ntz, batch_id long").parquet(marks_path)
            max_seen = marks.where(F.col("batch_id") < batch_id).agg(F.max("max_event_time")).first()[0]
        watermark = (
            F.lit(max_seen).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}")
            if max_seen is not None
            else F.lit(None).cast("timestamp_ntz")
        )
        flagged = batch.select(
            *raw_columns("raw_orders"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.coalesce(F.col("order_purchase_timestamp") < watermark, F.lit(False)).alias("is_late"),
        )
        flagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            rows_path
        )
        batch_max = batch.agg(F.max("order_purchase_timestamp").alias("m")).first()["m"]
        running = max(v for v in (max_seen, batch_max) if v is not None) if (max_seen or batch_max) else None
        spark.createDataFrame(
            [(batch_id, running)], "batch_id long, max_event_time timestamp_ntz"
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            marks_path
        )

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    flagged = spark.read.parquet(rows_path)
    return flagged.groupBy(F.col("order_purchase_timestamp").cast("date").alias("purchase_date")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if("is_late").cast("long").alias("n_late_rows"),
    )


# Reference SQL (DuckDB) for the final state of the order-stream jobs.
STREAMING_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM raw_orders"

STREAMING_STATUS_COUNTS_SQL = """
SELECT order_status, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders FROM raw_orders GROUP BY order_status
"""
