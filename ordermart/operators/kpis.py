"""Headline KPIs and the datasets behind the dashboard panels.

KPIs combine one-row aggregates of the marts with cross joins of single rows;
every input is already an aggregate, so these plans are tiny whatever the
size of the fact.  Both KPI records keep one row on empty marts (NULL sums and
ratios, zero counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import arg_min_struct, half_even_quotient, round_half_up, safe_ratio

HEADLINE_METRICS_SQL = """
WITH m AS (SELECT SUM(total_revenue) AS rev, SUM(n_orders) AS n, COUNT(*) AS n_months FROM mart_monthly_revenue),
     c AS (SELECT COUNT(*) AS n_categories FROM mart_category_performance),
     top AS (SELECT category, total_revenue FROM mart_category_performance
             ORDER BY total_revenue DESC NULLS LAST, category LIMIT 1),
     d AS (SELECT SUM(CAST(avg_delivery_days AS DECIMAL(20,1)) * n_orders) AS wdays,
                  SUM(CAST(pct_late_deliveries AS DECIMAL(20,2)) * n_orders) AS wlate,
                  SUM(n_orders) AS n
           FROM mart_delivery_performance),
     u AS (SELECT COUNT(*) AS n_people FROM dim_customers),
     q AS (SELECT CAST(m.rev * 100 AS HUGEINT) AS cents, CAST(m.n AS HUGEINT) AS n FROM m)
SELECT CAST(m.rev AS DOUBLE) AS total_revenue,
       CAST(m.n AS BIGINT) AS total_delivered_orders,
       CASE WHEN q.n > 0 THEN
            sign(q.cents) * (abs(q.cents) // q.n
              + CASE WHEN 2 * (abs(q.cents) % q.n) > q.n THEN 1
                     WHEN 2 * (abs(q.cents) % q.n) = q.n AND (abs(q.cents) // q.n) % 2 = 1 THEN 1
                     ELSE 0 END) / CAST(100 AS DOUBLE)
       END AS average_order_value,
       top.category AS top_category_by_revenue,
       CAST(top.total_revenue AS DOUBLE) AS top_category_revenue,
       round(CAST(d.wdays AS DOUBLE) / CAST(NULLIF(d.n, 0) AS DOUBLE) * CAST(100 AS DOUBLE)) / CAST(100 AS DOUBLE)
           AS weighted_avg_delivery_days,
       round(CAST(d.wlate AS DOUBLE) / CAST(NULLIF(d.n, 0) AS DOUBLE) * CAST(100 AS DOUBLE)) / CAST(100 AS DOUBLE)
           AS weighted_pct_late_deliveries,
       CAST(m.n_months AS BIGINT) AS n_months_of_data,
       CAST(c.n_categories AS BIGINT) AS n_categories,
       CAST(u.n_people AS BIGINT) AS n_unique_customers
FROM m CROSS JOIN c CROSS JOIN d CROSS JOIN u CROSS JOIN q
LEFT JOIN top ON TRUE
"""

DASHBOARD_KPIS_SQL = """
SELECT (SELECT CAST(SUM(total_revenue) AS DECIMAL(38,2)) FROM mart_monthly_revenue) AS total_revenue,
       (SELECT CAST(SUM(n_orders) AS BIGINT) FROM mart_monthly_revenue) AS total_orders,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM dim_customers) AS n_customers,
       (SELECT round(CAST(SUM(CAST(pct_late_deliveries AS DECIMAL(20,2))) AS DOUBLE)
                     / CAST(NULLIF(COUNT(pct_late_deliveries), 0) AS DOUBLE) * CAST(100 AS DOUBLE))
               / CAST(100 AS DOUBLE)
        FROM mart_delivery_performance) AS avg_pct_late
"""

MONTHLY_TREND_SQL = """
SELECT order_month, total_revenue, n_orders, avg_order_value FROM mart_monthly_revenue ORDER BY order_month
"""

TOP_CATEGORIES_SQL = """
SELECT category, n_items_sold, n_orders, total_revenue, avg_item_price
FROM mart_category_performance ORDER BY total_revenue DESC NULLS LAST, category LIMIT 10
"""

DELIVERY_BY_STATE_SQL = """
SELECT customer_state, n_orders, avg_delivery_days, pct_late_deliveries
FROM mart_delivery_performance ORDER BY n_orders DESC, customer_state NULLS LAST
"""


def _weighted(value: str, scale: int) -> Column:
    """Exact sum of ``value * n_orders``, the value taken at its stored number of decimals."""
    return F.sum(F.col(value).cast(f"decimal(20,{scale})") * F.col("n_orders"))


def headline_metrics(
    mart_monthly_revenue: DataFrame,
    mart_category_performance: DataFrame,
    mart_delivery_performance: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Ten headline KPIs in one row.

    Delivery days and late share are weighted by each state's order count,
    using the marts' rounded values.  The average order value is the exact
    quotient of revenue and orders rounded to cents, ties to even.
    """
    m = mart_monthly_revenue.agg(
        F.sum("total_revenue").alias("_rev"),
        F.sum("n_orders").alias("_n"),
        F.count(F.lit(1)).alias("n_months_of_data"),
    )
    # Highest revenue first, NULL revenue last, ties to the smallest category.
    rank_keys = [F.col("total_revenue").isNull(), -F.col("total_revenue"), F.col("category")]
    c = mart_category_performance.agg(
        F.count(F.lit(1)).alias("n_categories"),
        arg_min_struct(F.col("category"), rank_keys).alias("_top"),
        arg_min_struct(F.col("total_revenue"), rank_keys).alias("_top_rev"),
    )
    d = mart_delivery_performance.agg(
        _weighted("avg_delivery_days", 1).alias("_wdays"),
        _weighted("pct_late_deliveries", 2).alias("_wlate"),
        F.sum("n_orders").alias("_dn"),
    )
    u = dim_customers.agg(F.count(F.lit(1)).alias("n_unique_customers"))
    row = m.crossJoin(c).crossJoin(d).crossJoin(u)
    return row.select(
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_n").cast("long").alias("total_delivered_orders"),
        half_even_quotient(F.col("_rev"), F.col("_n")).alias("average_order_value"),
        F.col("_top").alias("top_category_by_revenue"),
        F.col("_top_rev").cast("double").alias("top_category_revenue"),
        round_half_up(safe_ratio(F.col("_wdays"), F.col("_dn")), 2).alias("weighted_avg_delivery_days"),
        round_half_up(safe_ratio(F.col("_wlate"), F.col("_dn")), 2).alias("weighted_pct_late_deliveries"),
        F.col("n_months_of_data").cast("long"),
        F.col("n_categories").cast("long"),
        F.col("n_unique_customers").cast("long"),
    )


def dashboard_kpis(
    mart_monthly_revenue: DataFrame,
    mart_delivery_performance: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Dashboard KPI row: revenue, orders, people and the unweighted mean of state late rates."""
    m = mart_monthly_revenue.agg(
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("n_orders").cast("long").alias("total_orders"),
    )
    u = dim_customers.agg(F.count(F.lit(1)).cast("long").alias("n_customers"))
    d = mart_delivery_performance.agg(
        F.sum(F.col("pct_late_deliveries").cast("decimal(20,2)")).alias("_late"),
        F.count("pct_late_deliveries").alias("_states"),
    )
    return m.crossJoin(u).crossJoin(d).select(
        "total_revenue",
        "total_orders",
        "n_customers",
        round_half_up(safe_ratio(F.col("_late"), F.col("_states")), 2).alias("avg_pct_late"),
    )


def monthly_trend(mart_monthly_revenue: DataFrame) -> DataFrame:
    """Monthly revenue, orders and average order value, in month order."""
    return mart_monthly_revenue.select("order_month", "total_revenue", "n_orders", "avg_order_value").orderBy(
        F.col("order_month").asc_nulls_last()
    )


def top_categories(mart_category_performance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest revenue (ties by category); a top-k, planned as one sort-limit."""
    return mart_category_performance.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()
    ).limit(n)


def delivery_by_state(mart_delivery_performance: DataFrame) -> DataFrame:
    """Delivery performance per state, busiest state first; a NULL state sorts last among equals."""
    return mart_delivery_performance.orderBy(
        F.col("n_orders").desc_nulls_last(), F.col("customer_state").asc_nulls_last()
    )
