"""Aggregate marts over delivered orders: monthly revenue, category performance, delivery performance.

All three keep fact rows whose ``order_status`` is exactly ``'delivered'``;
the filter is pushed into the fact scan.  Money is summed as exact decimals;
means and percentages become doubles only at the end and are rounded half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exact_mean, round_half_up
from ordermart.schemas import DELIVERED, UNKNOWN_CATEGORY

MART_MONTHLY_REVENUE_SQL = """
SELECT order_month,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(SUM(order_value) AS DECIMAL(38,2)) AS total_revenue,
       round(CAST(SUM(order_value) AS DOUBLE) / CAST(COUNT(DISTINCT order_id) AS DOUBLE) * CAST(100 AS DOUBLE))
           / CAST(100 AS DOUBLE) AS avg_order_value
FROM (SELECT order_id, order_month, SUM(item_total_value) AS order_value
      FROM fct_order_items WHERE order_status = 'delivered'
      GROUP BY order_id, order_month) orders
GROUP BY order_month
"""

MART_CATEGORY_PERFORMANCE_SQL = """
SELECT COALESCE(p.category_english, 'unknown') AS category,
       CAST(COUNT(*) AS BIGINT) AS n_items_sold,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS n_orders,
       CAST(SUM(f.item_price) AS DECIMAL(38,2)) AS total_revenue,
       round(CAST(SUM(f.item_price) AS DOUBLE) / CAST(NULLIF(COUNT(f.item_price), 0) AS DOUBLE)
             * CAST(100 AS DOUBLE)) / CAST(100 AS DOUBLE) AS avg_item_price
FROM fct_order_items f
LEFT JOIN dim_products p ON f.product_id = p.product_id
WHERE f.order_status = 'delivered'
GROUP BY COALESCE(p.category_english, 'unknown')
"""

MART_DELIVERY_PERFORMANCE_SQL = """
SELECT customer_state,
       CAST(COUNT(*) AS BIGINT) AS n_orders,
       round(CAST(SUM(delivery_days) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) * CAST(10 AS DOUBLE))
           / CAST(10 AS DOUBLE) AS avg_delivery_days,
       round(CAST(COUNT(*) FILTER (WHERE is_late_delivery) AS DOUBLE) * CAST(100 AS DOUBLE)
             / CAST(COUNT(*) AS DOUBLE) * CAST(100 AS DOUBLE)) / CAST(100 AS DOUBLE) AS pct_late_deliveries
FROM (SELECT DISTINCT order_id, delivery_days, is_late_delivery, customer_state
      FROM fct_order_items
      WHERE order_status = 'delivered' AND delivery_days IS NOT NULL) t
GROUP BY customer_state
"""


def delivered(fct: DataFrame) -> DataFrame:
    """Fact rows of delivered orders (status compared exactly)."""
    return fct.where(F.col("order_status") == F.lit(DELIVERED))


def delivered_order_values(fct: DataFrame) -> DataFrame:
    """Delivered orders with their month and summed item value (price plus freight)."""
    return (
        delivered(fct)
        .groupBy("order_id", "order_month")
        .agg(F.sum("item_total_value").alias("order_value"))
    )


def mart_monthly_revenue(fct: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, revenue including freight, average order value.

    Items are first summed to orders, then orders to months.  The first
    aggregation groups by ``order_id`` and so reuses the fact's partitioning by
    order where it has one; each order then appears once per month, so the
    order count is a plain count.
    """
    return monthly_revenue_of(monthly_revenue_sums(fct))


def monthly_revenue_sums(fct: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, their summed value, and how many of them have a value."""
    return delivered_order_values(fct).groupBy("order_month").agg(
        F.count("order_id").alias("n_orders"),
        F.sum("order_value").cast("decimal(38,2)").alias("total_revenue"),
        F.count("order_value").alias("n_values"),
    )


def monthly_revenue_of(monthly: DataFrame) -> DataFrame:
    """The monthly revenue mart from its sums."""
    return monthly.select(
        "order_month",
        F.col("n_orders").cast("long"),
        "total_revenue",
        round_half_up(exact_mean(F.col("total_revenue"), F.col("n_orders")), 2).alias("avg_order_value"),
    )


def with_category(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Attach each fact row's English category; products missing from the dimension get ``'unknown'``."""
    products = dim_products.select(
        F.col("product_id").alias("_p_product_id"), F.col("category_english").alias("_p_category")
    )
    return fct.join(products, fct["product_id"] == products["_p_product_id"], "left").withColumn(
        "category", F.coalesce("_p_category", F.lit(UNKNOWN_CATEGORY))
    ).drop("_p_product_id", "_p_category")


def mart_category_performance(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per English category, delivered items: items, distinct orders, revenue without freight, mean price.

    Two grouping steps instead of a distinct aggregate: lines are first summed
    per (category, order) with partial aggregation, so the distinct order count
    becomes a plain count of those rows and no input row is duplicated.
    """
    return category_performance_of(category_performance_sums(fct, dim_products))


def category_performance_sums(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per English category, delivered items: items, distinct orders, revenue and number of prices."""
    rows = with_category(delivered(fct).select("order_id", "product_id", "item_price"), dim_products)
    per_order = rows.groupBy("category", "order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("item_price").alias("_s"),
        F.count("item_price").alias("_c"),
    )
    return per_order.groupBy("category").agg(
        F.sum("_n").alias("n_items_sold"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_s").alias("_revenue"),
        F.sum("_c").alias("_n_prices"),
    )


def category_performance_of(sums: DataFrame) -> DataFrame:
    """The category performance mart from its sums."""
    return sums.select(
        "category",
        F.col("n_items_sold").cast("long"),
        F.col("n_orders").cast("long"),
        F.col("_revenue").cast("decimal(38,2)").alias("total_revenue"),
        round_half_up(exact_mean(F.col("_revenue"), F.col("_n_prices")), 2).alias("avg_item_price"),
    )


def delivery_tuples(fct: DataFrame) -> DataFrame:
    """Distinct (order, delivery days, late flag, state) of delivered orders with a delivery time."""
    return (
        delivered(fct)
        .where(F.col("delivery_days").isNotNull())
        .select("order_id", "delivery_days", "is_late_delivery", "customer_state")
        .distinct()
    )


def mart_delivery_performance(fct: DataFrame) -> DataFrame:
    """Per customer state: delivered orders with a delivery time, mean days (1 dp), percent late (2 dp).

    A NULL late flag (no estimate) counts as on time and stays in the denominator.
    """
    return delivery_performance_of(delivery_performance_sums(fct))


def delivery_performance_sums(fct: DataFrame) -> DataFrame:
    """Per customer state: delivered orders with a delivery time, their days, and how many came late."""
    return delivery_tuples(fct).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("delivery_days").alias("_days"),
        F.count_if(F.col("is_late_delivery")).alias("_late"),
    )


def delivery_performance_of(sums: DataFrame) -> DataFrame:
    """The delivery performance mart from its sums."""
    return sums.select(
        "customer_state",
        F.col("n_orders").cast("long"),
        round_half_up(exact_mean(F.col("_days"), F.col("n_orders")), 1).alias("avg_delivery_days"),
        round_half_up(
            F.col("_late").cast("double") * F.lit(100.0) / F.col("n_orders").cast("double"), 2
        ).alias("pct_late_deliveries"),
    )
