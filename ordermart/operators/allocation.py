"""Splitting what was paid for an order over its lines, to the cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cents(column: str) -> F.Column:
    return F.coalesce(F.round(F.col(column) * 100), F.lit(0.0)).cast("long")


def payment_allocation(raw_order_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """One row per order line with its share of the order's payments; an order's shares add up exactly.

    A line weighs its price plus freight, and every line the same if none weighs anything.  Shares are
    rounded down to the cent; the cents left over go one each to the lines with the largest cut-off
    fractions, ties to the smaller line number.  Fractions compare as whole remainders, hence exactly.
    Repeated rows count once.
    """
    lines = raw_order_items.dropDuplicates(["order_id", "order_item_id"])
    weight = F.greatest(_cents("price") + _cents("freight_value"), F.lit(0))
    lines = lines.select("order_id", "order_item_id", "product_id", "seller_id", weight.alias("weight"))
    paid = raw_payments.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id").agg(
        F.sum(_cents("payment_value")).alias("paid")
    )
    order = Window.partitionBy("order_id")
    shares = (
        lines.join(paid, "order_id", "left")
        .withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(18,0)"))
        .withColumn("all_weights", F.sum("weight").over(order))
        .withColumn("weight", F.when(F.col("all_weights") == 0, 1).otherwise(F.col("weight")).cast("decimal(18,0)"))
        .withColumn("all_weights", F.sum("weight").over(order))
        .withColumn("share", F.expr("paid * weight div all_weights"))
        .withColumn("rest", F.expr("paid * weight % all_weights"))
    )
    left_over = F.col("paid") - F.sum("share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("rest"), "order_item_id"))
    cents = F.col("share") + F.when(place <= left_over, 1).otherwise(0)
    allocated = (cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(20,2)")
    return shares.select("order_id", "order_item_id", "product_id", "seller_id", allocated.alias("allocated_value"))


PAYMENT_ALLOCATION_SQL = """
WITH i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id,
                  greatest(CAST(coalesce(round(price * 100), 0) + coalesce(round(freight_value * 100), 0) AS HUGEINT), 0) AS w
           FROM raw_order_items),
     p AS (SELECT order_id, sum(CAST(round(payment_value * 100) AS HUGEINT)) AS paid
           FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY order_id),
     t AS (SELECT i.*, CAST(coalesce(p.paid, 0) AS HUGEINT) AS paid,
                  CASE WHEN sum(w) OVER o = 0 THEN 1 ELSE w END AS v FROM i LEFT JOIN p USING (order_id)
           WINDOW o AS (PARTITION BY order_id)),
     s AS (SELECT *, CAST(sum(v) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM t),
     f AS (SELECT *, (paid * v) // total AS share, (paid * v) % total AS rest FROM s),
     r AS (SELECT *, paid - sum(share) OVER (PARTITION BY order_id) AS left_over,
                  row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, order_item_id) AS place FROM f)
SELECT order_id, order_item_id, product_id, seller_id,
       CAST(CAST(share + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS allocated_value
FROM r
"""
