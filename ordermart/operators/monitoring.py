"""Watching the feed and the figures: stalled extracts, unusual months, and what an update would change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHIFT_COLUMNS = ["order_status", "customer_state", "primary_payment_type"]


def dq_distribution_shift(fct: DataFrame, threshold: float = 0.1, columns: list[str] | None = None) -> DataFrame:
    """How far each month's mix of values departs from the mix of all months before it.

    ``distance`` is half the sum of the absolute differences between a value's share of the month's rows
    and its share of all earlier rows: 0 for the same mix, 1 for no value in common.  Null is a value of
    its own.  The fact is grouped once; everything after works on counts per month and value.
    """
    columns = columns or SHIFT_COLUMNS
    mixes = fct.groupBy("order_month", *columns).agg(F.count("*").alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = mixes.where(F.col("order_month").isNotNull()).select("order_month", "n", values.alias("of"))
    counts = counts.groupBy("order_month", "of.column_name", "of.value").agg(F.sum("n").alias("n"))
    # Values missing from a month count 0 there; months and values of a column are few.
    months = counts.groupBy("column_name", "order_month").agg(F.sum("n").alias("n_rows"))
    empty = counts.select("column_name", "value").distinct().join(months.drop("n_rows"), "column_name").withColumn("n", F.lit(0))
    full = counts.unionByName(empty).groupBy("column_name", "value", "order_month").agg(F.sum("n").alias("n"))

    def earlier(*keys: str):
        return Window.partitionBy(*keys).orderBy("order_month").rowsBetween(Window.unboundedPreceding, -1)

    full = full.withColumn("before", F.sum("n").over(earlier("column_name", "value")))
    months = months.withColumn("rows_before", F.sum("n_rows").over(earlier("column_name"))).where("rows_before is not null")
    # Shares compare as whole numbers over one denominator, so equal mixes have distance 0 exactly.
    n, before, n_rows, rows_before = (F.col(c).cast("decimal(19,0)") for c in ("n", "before", "n_rows", "rows_before"))
    apart = F.sum(F.abs(n * rows_before - F.coalesce(before, F.lit(0)) * n_rows)).cast("double")
    scale = 2.0 * F.col("n_rows").cast("double") * F.col("rows_before").cast("double")
    return (
        full.join(months, ["column_name", "order_month"])
        .groupBy("column_name", "order_month", "n_rows", "rows_before")
        .agg(apart.alias("_apart"))
        .select("column_name", "order_month", "n_rows", (F.col("_apart") / scale).alias("distance"))
        .withColumn("passed", F.col("distance") <= threshold)
    )


def dq_source_freshness(raw_order_arrivals: DataFrame, warn_after: float = 24, error_after: float = 72) -> DataFrame:
    """Per extract: orders never seen before, and how many hours old the newest order known by then was."""
    first_seen = raw_order_arrivals.groupBy("order_id").agg(F.min("extracted_at").alias("extracted_at"))
    new = first_seen.groupBy("extracted_at").agg(F.count("*").alias("n_new_orders"))
    extracts = raw_order_arrivals.groupBy("extracted_at").agg(F.max("order_purchase_timestamp").alias("newest"))
    # One row per extract is left, so one ordered pass over them is small.
    so_far = Window.partitionBy(F.lit(0)).orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, 0)
    known = extracts.join(new, "extracted_at", "left").withColumn("newest_purchase_ts", F.max("newest").over(so_far))
    age = F.timestamp_diff("MICROSECOND", F.col("newest_purchase_ts"), F.col("extracted_at")) / 3.6e9
    status = F.when(F.col("age_hours") > error_after, "error").when(F.col("age_hours") > warn_after, "warn").otherwise("pass")
    return known.select(
        "extracted_at", F.coalesce("n_new_orders", F.lit(0)).alias("n_new_orders"), "newest_purchase_ts", age.alias("age_hours")
    ).withColumn("status", status)


def changed_figures(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every figure that differs between two states of some marts: ``old`` and ``new`` map names to tables.

    The first column of a mart is its key and the others are its measures.  Two nulls do not differ; a
    key found on one side only has null on the other and counts as 0 in ``change``.  Both states are
    stacked and grouped by key, which also pairs null keys.
    """

    def figures(name: str, mart: DataFrame, side: str) -> DataFrame:
        key, *measures = mart.columns
        each = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
        rows = mart.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), F.explode(F.array(*each)).alias("of"))
        values = {s: F.col("of.value") if s == side else F.lit(None).cast("double") for s in ("old_value", "new_value")}
        return rows.select("table_name", "key_value", "of.measure", *[v.alias(s) for s, v in values.items()])

    sides = [figures(name, mart, side) for side, marts in (("old_value", old), ("new_value", new)) for name, mart in marts.items()]
    paired = reduce(DataFrame.unionByName, sides).groupBy("table_name", "key_value", "measure").agg(
        F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
    )
    change = F.coalesce("new_value", F.lit(0.0)) - F.coalesce("old_value", F.lit(0.0))
    return paired.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).withColumn("change", change)


DQ_DISTRIBUTION_SHIFT_SQL = """
WITH f AS (SELECT order_month, unnest(['order_status', 'customer_state', 'primary_payment_type']) AS column_name,
                  unnest([order_status, customer_state, primary_payment_type]) AS value FROM fct_order_items),
     n AS (SELECT column_name, order_month, value, count(*) AS n FROM f GROUP BY ALL),
     m AS (SELECT column_name, order_month, sum(n) AS n_rows FROM n GROUP BY ALL),
     e AS (SELECT a.column_name, a.order_month, b.value, sum(b.n) AS n
           FROM m a JOIN n b ON a.column_name = b.column_name AND b.order_month < a.order_month GROUP BY ALL),
     t AS (SELECT column_name, order_month, sum(n) AS n_before FROM e GROUP BY ALL),
     v AS (SELECT column_name, order_month, value FROM e UNION SELECT column_name, order_month, value FROM n),
     d AS (SELECT m.column_name, m.order_month, CAST(m.n_rows AS BIGINT) AS n_rows,
                  CAST(sum(abs(coalesce(n.n, 0) * t.n_before - coalesce(e.n, 0) * m.n_rows)) AS DOUBLE)
                      / (2.0::DOUBLE * m.n_rows * t.n_before) AS distance
           FROM v JOIN m USING (column_name, order_month) JOIN t USING (column_name, order_month)
           LEFT JOIN n ON n.column_name = v.column_name AND n.order_month = v.order_month AND n.value IS NOT DISTINCT FROM v.value
           LEFT JOIN e ON e.column_name = v.column_name AND e.order_month = v.order_month AND e.value IS NOT DISTINCT FROM v.value
           GROUP BY m.column_name, m.order_month, m.n_rows, t.n_before)
SELECT *, distance <= 0.1 AS passed FROM d
"""

DQ_SOURCE_FRESHNESS_SQL = """
WITH f AS (SELECT order_id, min(extracted_at) AS extracted_at FROM raw_order_arrivals GROUP BY order_id),
     e AS (SELECT extracted_at, max(order_purchase_timestamp) AS newest FROM raw_order_arrivals GROUP BY extracted_at),
     a AS (SELECT extracted_at, (SELECT count(*) FROM f WHERE f.extracted_at = e.extracted_at) AS n_new_orders,
                  max(newest) OVER (ORDER BY extracted_at) AS newest_purchase_ts FROM e),
     h AS (SELECT *, date_diff('microsecond', newest_purchase_ts, extracted_at) / 3.6e9::DOUBLE AS age_hours FROM a)
SELECT *, CASE WHEN age_hours > 72 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status FROM h
"""
