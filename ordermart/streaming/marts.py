"""Marts kept current while the raw tables arrive as streams, late rows included.

The four raw streams (orders, lines, customers, payments) are unioned into one
envelope stream so that a single ``foreachBatch`` sees every arrival of a
micro-batch.  For each micro-batch the writer

1. lands the batch's rows in ``<root>/landing/<table>/batch_id=<id>``
   (a replayed batch overwrites its own partition, so landing is idempotent);
2. finds the orders the batch touches (by order id, or through a customer id);
3. takes what those orders added to the mart's sums before the batch off the stored
   sums, puts on what they add after it, and writes the result as a new version.
   Orders that the batch does not touch are never joined or summed again.

The sums carry the number of the last batch they include, so a replayed batch is
neither lost nor counted twice, and a stop during a write leaves the last version in
place.  Once all input has arrived the mart equals the batch mart over the complete tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import marts, staging, star
from ordermart.schemas import RAW_TABLES, raw_schema
from ordermart.session import checkpoint_root
from ordermart.sources.raw import conform
from ordermart.sources.versions import VersionedTable, exists
from ordermart.streaming.sources import raw_stream

STREAM_TABLES = ["orders", "order_items", "customers", "payments"]


def envelope(streams: dict[str, DataFrame]) -> DataFrame:
    """Union the raw streams into one stream: a ``source`` name plus one nullable struct per table."""
    parts = []
    for logical in STREAM_TABLES:
        s = streams[logical]
        cols = [F.lit(logical).alias("source")]
        for other in STREAM_TABLES:
            schema = raw_schema(RAW_TABLES[other])
            if other == logical:
                cols.append(F.struct(*[F.col(f.name) for f in schema.fields]).alias(other))
            else:
                cols.append(F.lit(None).cast(schema).alias(other))
        parts.append(s.select(*cols))
    return reduce(DataFrame.unionByName, parts)


class IncrementalMart:
    """A mart kept as sums per key, from which each micro-batch subtracts and to which it adds.

    ``sums`` groups fact rows by ``key``; an order's rows add to its sums independently of other orders.
    ``finish`` turns the sums into the mart.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sums: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame],
        key: str,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sums = sums
        self.finish = finish
        self.key = key
        self.table = VersionedTable(spark, f"{self.root}/sums")

    def _landing(self, logical: str) -> str:
        return f"{self.root}/landing/{RAW_TABLES[logical]}"

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's rows of each raw table into its own ``batch_id`` partition (replay-safe)."""
        for logical in STREAM_TABLES:
            rows = batch.where(F.col("source") == logical).select(f"{logical}.*")
            (
                rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self._landing(logical))
            )

    def landed(self, batches: F.Column | None = None) -> dict[str, DataFrame]:
        """Every landed raw row, or those whose ``batch_id`` meets the condition, with declared columns."""
        out = {}
        for logical in STREAM_TABLES:
            table, path = RAW_TABLES[logical], self._landing(logical)
            schema = T.StructType([*raw_schema(table).fields, T.StructField("batch_id", T.LongType())])
            if exists(self.spark, path):
                df = self.spark.read.schema(schema).parquet(path)
            else:
                df = self.spark.createDataFrame([], schema)
            out[logical] = conform(df if batches is None else df.where(batches), table)
        return out

    @staticmethod
    def fact(raw: dict[str, DataFrame]) -> DataFrame:
        """The item fact over the given raw tables."""
        return star.fct_order_items(
            staging.stg_order_items(raw["order_items"]),
            staging.stg_orders(raw["orders"]),
            staging.stg_payments(raw["payments"]),
            staging.stg_customers(raw["customers"]),
        )

    def stored(self) -> DataFrame | None:
        """The mart as last written, or None before the first batch."""
        sums = self.table.read()
        return None if sums is None else self.finish(sums.where("n_orders > 0"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: land the batch, then correct the sums by what its orders changed."""
        old = self.table.read()
        if old is not None and not old.where(F.col("batch_id") >= batch_id).isEmpty():
            return  # replayed after its sums were written
        self.land(batch, batch_id)
        after = self.landed()
        before = self.landed(F.col("batch_id") < batch_id)
        this = self.landed(F.col("batch_id") == batch_id)
        touched = reduce(
            DataFrame.union,
            [
                this["orders"].select("order_id"),
                this["order_items"].select("order_id"),
                this["payments"].select("order_id"),
                after["orders"].join(this["customers"].select("customer_id"), "customer_id", "left_semi").select(
                    "order_id"
                ),
            ],
        ).distinct()
        touched = checkpoint(self.spark, touched)
        added = self.sums(self.fact(restrict(after, touched)))
        removed = self.sums(self.fact(restrict(before, touched)))
        values = [c for c in added.columns if c != self.key]
        parts = [added, removed.select(self.key, *[(-F.col(c)).alias(c) for c in values])]
        if old is not None:
            parts.append(old.select(self.key, *values))
        # Keys whose sums fell to zero stay, so that every written state names its batch.
        totals = reduce(DataFrame.unionByName, parts).groupBy(self.key).agg(
            *[F.sum(c).cast(added.schema[c].dataType).alias(c) for c in values]
        )
        self.table.replace(totals.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def run(self, streams: dict[str, DataFrame], checkpoint_location: str) -> DataFrame:
        """Process everything that has arrived (``availableNow``) and return the current mart."""
        q = (
            envelope(streams)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        current = self.stored()
        if current is None:
            return self.finish(self.sums(self.fact(self.landed())))
        return current


def restrict(raw: dict[str, DataFrame], order_ids: DataFrame) -> dict[str, DataFrame]:
    """The raw rows that belong to ``order_ids``: their orders, lines, payments and customer records."""
    orders = raw["orders"].join(order_ids, "order_id", "left_semi")
    return {
        "orders": orders,
        "order_items": raw["order_items"].join(order_ids, "order_id", "left_semi"),
        "payments": raw["payments"].join(order_ids, "order_id", "left_semi"),
        "customers": raw["customers"].join(orders.select("customer_id"), "customer_id", "left_semi"),
    }


def checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def monthly_revenue_mart(spark: SparkSession, root: str) -> IncrementalMart:
    """Delivered revenue per purchase month, maintained by month."""

    def finish(sums: DataFrame) -> DataFrame:
        # A month without any valued order has no revenue, rather than none left over.
        total = F.when(F.col("n_values") > 0, F.col("total_revenue"))
        return marts.monthly_revenue_of(sums.withColumn("total_revenue", total))

    return IncrementalMart(spark, root, marts.monthly_revenue_sums, finish, "order_month")


def delivery_performance_mart(spark: SparkSession, root: str) -> IncrementalMart:
    """Delivery performance per customer state, maintained by state."""
    sums, finish = marts.delivery_performance_sums, marts.delivery_performance_of
    return IncrementalMart(spark, root, sums, finish, "customer_state")


def raw_streams(
    spark: SparkSession, source_dir: str, files_per_trigger: int | None = None, single_file_layout: bool = False
) -> dict[str, DataFrame]:
    """The four raw tables as streams; ``source_dir/<raw table>/`` folders unless ``single_file_layout``."""
    out = {}
    for logical in STREAM_TABLES:
        table = RAW_TABLES[logical]
        path = source_dir if single_file_layout else f"{source_dir.rstrip('/')}/{table}"
        out[logical] = raw_stream(spark, path, table, files_per_trigger, single_file_layout)
    return out

