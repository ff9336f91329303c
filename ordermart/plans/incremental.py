"""Incremental maintenance: merge a new batch of raw rows into the stored fact, and upsert order extracts.

Without a transactional table format, a merge is expressed with joins: the new
contents are computed from the stored table and the batch, and written as a new
version of the table (``sources.versions``).  A job stopped at any point leaves
the last complete version in place, and running it again gives the same rows as
an undisturbed run, because each raw batch is replaced as a whole and the merge
recomputes the affected orders from all stored batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import marts, staging, star
from ordermart.operators.monitoring import changed_figures
from ordermart.plans.models import Models
from ordermart.schemas import RAW_KEYS, RAW_TABLES, raw_schema
from ordermart.session import key_set, scratch_path, split_by_repeats
from ordermart.sources.raw import RawTables
from ordermart.sources.versions import MonthlyTable, VersionedTable, children

FACT_TABLES = ["orders", "order_items", "customers", "payments"]


class IncrementalFact:
    """The item fact kept current batch by batch under ``root``.

    ``root/raw/<raw table>/<batch id>`` holds each loaded batch of the four raw
    tables the fact reads, as versioned tables, and ``root/fact`` the fact itself
    by month, so that a merge rewrites only months with a touched order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact = MonthlyTable(spark, f"{self.root}/fact", "order_month")

    def _merged(self, batch_id: str) -> VersionedTable:
        """What names the load of a batch that was merged last."""
        return VersionedTable(self.spark, f"{self.root}/merged/{batch_id}")

    def _batch(self, logical: str, batch_id: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/raw/{RAW_TABLES[logical]}/{batch_id}")

    def _read(self, logical: str, folders: list[str]) -> DataFrame:
        schema = raw_schema(RAW_TABLES[logical])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def load_batch(self, batch_id: str, batch: RawTables) -> None:
        """Store a batch's raw rows, replacing an earlier load of the same batch, also by no rows."""
        for logical in FACT_TABLES:
            self._batch(logical, batch_id).replace(getattr(batch, logical))

    def stored_raw(self) -> dict[str, DataFrame]:
        """The current rows of all stored batches of each raw table."""
        out = {}
        for logical in FACT_TABLES:
            batches = children(self.spark, f"{self.root}/raw/{RAW_TABLES[logical]}")
            versions = [self._batch(logical, batch).versions()[-1:] for batch in batches]
            out[logical] = self._read(logical, sum(versions, []))
        return out

    def merge(self, batch_id: str) -> DataFrame:
        """Replace every fact row of an order touched by ``batch_id`` with rows computed from all batches.

        Orders that only an earlier load of the batch held are touched too.  A load with the same rows as
        the one merged last changes nothing, and the first batch's orders are all there are.
        """
        merged = self._merged(batch_id)
        record = T.StructType().add("load", "string").add("digest", "string")
        earlier, loads = merged.read(record), self._batch("orders", batch_id).versions()
        last, digest = earlier.first() if earlier is not None else None, self._digest(batch_id)
        # A load in between, never merged itself, may have reached the fact with another batch.
        same = last is not None and last.digest == digest and last.load in loads[-2:]
        result = self.fact.read(self._fact_of(self.stored_raw()).schema) if same else self._merge(batch_id)
        merged.replace(self.spark.createDataFrame([(loads[-1], digest)], record).coalesce(1))
        return result

    def _digest(self, batch_id: str) -> str:
        """Names the rows of a batch's newest load in any order: their number and sums of two 64-bit hashes."""
        found = []
        for logical in FACT_TABLES:
            rows = self._read(logical, self._batch(logical, batch_id).versions()[-1:])
            values = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
            hashes = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
            found += rows.agg(F.count("*"), *hashes).first()
        return " ".join(map(str, found))

    @staticmethod
    def _fact_of(raw: dict[str, DataFrame]) -> DataFrame:
        return star.fct_order_items(
            staging.stg_order_items(raw["order_items"]),
            staging.stg_orders(raw["orders"]),
            staging.stg_payments(raw["payments"]),
            staging.stg_customers(raw["customers"]),
        ).select(*star.FCT_COLUMNS)

    def _merge(self, batch_id: str) -> DataFrame:
        raw = self.stored_raw()
        if not self.fact.parts() and children(self.spark, f"{self.root}/raw/raw_orders") == [batch_id]:
            return self.fact.replace(self._fact_of(raw), set())
        loads = {logical: self._read(logical, self._batch(logical, batch_id).versions()) for logical in FACT_TABLES}
        touched_customers = loads["customers"].select("customer_id").distinct()
        affected = reduce(
            DataFrame.union,
            [
                loads["orders"].select("order_id"),
                loads["order_items"].select("order_id"),
                loads["payments"].select("order_id"),
                raw["orders"].join(touched_customers, "customer_id", "left_semi").select("order_id"),
            ],
        ).where(F.col("order_id").isNotNull()).distinct()
        path = scratch_path(self.spark, "touched-orders")
        affected.write.parquet(path)  # read for each table below
        affected = self.spark.read.schema(affected.schema).parquet(path)

        orders = raw["orders"].join(affected, "order_id", "left_semi")
        # Lines and payments of other orders find no order in the fact's joins.
        recomputed = self._fact_of(raw | {"orders": orders})
        stored = self.fact.read(recomputed.schema)
        months = self.fact.months_of(orders, "order_purchase_timestamp")
        months |= self.fact.months_of(stored.join(affected, "order_id", "left_semi"))
        kept = self.fact.read(recomputed.schema, months).join(affected, "order_id", "left_anti").select(*star.FCT_COLUMNS)
        return self.fact.replace(kept.unionByName(recomputed), months)

    def apply(self, batch_id: str, batch: RawTables) -> DataFrame:
        """Load a batch and merge it; applying the same batch again leaves the fact unchanged."""
        self.load_batch(batch_id, batch)
        return self.merge(batch_id)


def upsert_by_key(table: VersionedTable, updates: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``table`` by ``key``; the update wins.

    Rows with equal keys are copies within each side, so each side collapses to
    one row per key (a grouped de-duplication with partial aggregation).
    Applying the same updates again gives the same table, also after a stop.
    """
    stored = table.read()
    if stored is None:
        return table.replace(updates.dropDuplicates(key))
    return table.replace(upserted(stored, updates, key))


def upserted(stored: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """One row per key of either table; where both have a key, the row of ``updates``."""
    new = updates.select(*stored.columns).dropDuplicates(key)
    old = stored.dropDuplicates(key).join(new.select(*key), key, "left_anti").select(*stored.columns)
    return old.unionByName(new)


# The columns of delivered lines from which all marts are computed.
MART_INPUT = ["order_id", "order_status", "order_month", "product_id", "customer_state", "item_price", "item_total_value", "delivery_days", "is_late_delivery"]


def load_impact(raw: RawTables, order_updates: DataFrame) -> DataFrame:
    """Every figure of the three marts that an extract of order rows would change, old and new.

    Repeated orders count once, and nothing is published.  Orders outside the extract add the same to both
    states of a mart, so their lines are joined and summed once; only orders of the extract are computed
    before and after it.  See ``monitoring.changed_figures`` for the columns.
    """
    spark, key = raw.orders.sparkSession, RAW_KEYS["raw_orders"]
    updated = key_set(order_updates.select(*key).distinct(), "updated-orders")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def sums(orders: DataFrame, items: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
        models = Models(RawTables(orders, items, customers, raw.products, raw.payments, raw.category_translation))
        lines = stored(marts.delivered(models.fct_order_items).select(*MART_INPUT), "mart-input")
        found = {
            "mart_monthly_revenue": marts.monthly_revenue_sums(lines),
            "mart_category_performance": marts.category_performance_sums(lines, models.dim_products),
            "mart_delivery_performance": marts.delivery_performance_sums(lines),
        }
        return {name: stored(rows, f"sums-{name}") for name, rows in found.items()}

    once, repeated = split_by_repeats(raw.orders.join(updated, key, "left_anti"), key)
    same = sums(once.unionByName(repeated.dropDuplicates(key)), raw.order_items, raw.customers)
    before = raw.orders.join(updated, key, "left_semi").dropDuplicates(key)
    after = order_updates.select(*raw.orders.columns).dropDuplicates(key)
    buyers = key_set(before.select("customer_id").union(after.select("customer_id")).distinct(), "updated-customers")
    items, customers = raw.order_items.join(updated, "order_id", "left_semi"), raw.customers.join(buyers, "customer_id", "left_semi")

    def with_rest(part: dict[str, DataFrame]) -> dict[str, DataFrame]:
        figures = {
            "mart_monthly_revenue": marts.monthly_revenue_of,
            "mart_category_performance": marts.category_performance_of,
            "mart_delivery_performance": marts.delivery_performance_of,
        }
        out = {}
        for name, figures_of in figures.items():
            rows = same[name].unionByName(part[name])
            out[name] = figures_of(rows.groupBy(rows.columns[0]).agg(*[F.sum(c).alias(c) for c in rows.columns[1:]]))
        return out

    return changed_figures(with_rest(sums(before, items, customers)), with_rest(sums(after, items, customers)))
