"""Further analyses over the warehouse models: customers, payments, fulfilment, sellers, categories, calendar.

Every function takes warehouse models (or raw tables) and returns a lazy
DataFrame.  Aggregations group on the natural key of the report with map-side
partial aggregation, so heavily skewed keys (one seller holds about a tenth of
all lines; a handful of products recur everywhere) are combined before the
shuffle.  The only windows are partitioned ones over already-aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import (
    calendar_days_between,
    day_of_week_sunday_zero,
    exact_mean,
    month_start,
    round_half_up,
    safe_ratio,
)
from ordermart.operators.marts import delivered, delivery_tuples, with_category
from ordermart.schemas import RAW_KEYS, raw_columns

MONEY = "decimal(38,2)"


def _money_sum(column: str):
    return F.sum(column).cast(MONEY)


# ---------------------------------------------------------------------------
# Customers


def customer_order_history(fct: DataFrame) -> DataFrame:
    """Per person, delivered purchases: orders, first and last purchase, revenue, states ordered from.

    Lines are reduced to orders and those to people, in one pass over the fact.
    The sets gathered on the way hold states, of which there are few.
    """
    per_order = (
        delivered(fct)
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(
            F.min("order_purchase_ts").alias("_first"),
            F.max("order_purchase_ts").alias("_last"),
            F.sum("item_total_value").alias("_revenue"),
            F.collect_set("customer_state").alias("_states"),
        )
    )
    return per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.min("_first").alias("first_purchase_ts"),
        F.max("_last").alias("last_purchase_ts"),
        _money_sum("_revenue").alias("revenue"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_states")))).cast("long").alias("n_states"),
    )


def repeat_customer_cohorts(fct: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and how many of each cohort buy in each later month.

    Works on distinct (person, month) pairs: the cohort month is the person's
    first month (a grouped min), joined back to the pairs on the person, and
    the cohort grid is a grouped count.  No per-person lists are built.
    """
    active = (
        delivered(fct)
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", "order_month")
        .distinct()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    grid = (
        active.join(first, "customer_unique_id")
        .withColumn("months_since", F.months_between("order_month", "cohort_month").cast("long"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return grid.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("n_customers").cast("long"),
        F.col("cohort_size").cast("long"),
    )


def customer_location_changes(stg_customers: DataFrame) -> DataFrame:
    """People whose records carry two or more distinct (state, city) locations (cities byte-exact)."""
    agg = stg_customers.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.countDistinct("customer_state", "customer_city").cast("long").alias("n_locations"),
    )
    return agg.where(F.col("n_locations") >= 2)


# ---------------------------------------------------------------------------
# Payments


def payment_type_mix(raw_payments: DataFrame) -> DataFrame:
    """Per payment type: rows, orders, amount paid (exact cents) and mean instalments."""
    return raw_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.countDistinct("order_id").cast("long").alias("n_orders"),
        F.sum(F.col("payment_value").cast("decimal(10,2)")).cast(MONEY).alias("total_value"),
        exact_mean(F.sum("payment_installments"), F.count("payment_installments")).alias("avg_installments"),
    )


def installment_profile(stg_payments: DataFrame) -> DataFrame:
    """Orders and amount paid per largest instalment count chosen in the order."""
    agg = stg_payments.groupBy("max_installments").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        _money_sum("total_payment_value").alias("total_payment"),
    )
    return agg.withColumn("avg_order_payment", exact_mean(F.col("total_payment"), F.col("n_orders")))


def payment_item_mismatch(stg_order_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their item prices plus freight, or that lack one side.

    Both sides are aggregated per order before a full outer join on the order,
    so the join's inputs are already partitioned on its key.
    """
    items = stg_order_items.groupBy("order_id").agg(
        F.sum(F.col("item_price") + F.col("freight_value")).cast(MONEY).alias("items_total")
    )
    pays = stg_payments.select("order_id", F.col("total_payment_value").alias("payments_total"))
    both = items.join(pays, "order_id", "full_outer")
    differs = (
        F.col("items_total").isNull()
        | F.col("payments_total").isNull()
        | (F.col("items_total") != F.col("payments_total"))
    )
    return both.where(differs).select(
        "order_id",
        "items_total",
        "payments_total",
        (F.col("payments_total") - F.col("items_total")).cast(MONEY).alias("difference"),
    )


# ---------------------------------------------------------------------------
# Fulfilment


def order_status_by_month(raw_orders: DataFrame) -> DataFrame:
    """Orders and rows per purchase month and stored status (all statuses, exactly as stored)."""
    return (
        raw_orders.withColumn("order_month", month_start("order_purchase_timestamp"))
        .groupBy("order_month", "order_status")
        .agg(
            F.countDistinct("order_id").cast("long").alias("n_orders"),
            F.count(F.lit(1)).cast("long").alias("n_rows"),
        )
    )


def delivery_days_histogram(fct: DataFrame) -> DataFrame:
    """Delivered orders per (state, delivery days); sums per state to the delivery mart's counts."""
    return (
        delivery_tuples(fct)
        .groupBy("customer_state", "delivery_days")
        .agg(F.count(F.lit(1)).cast("long").alias("n_orders"))
    )


def estimate_error_by_state(fct: DataFrame) -> DataFrame:
    """Per state: how many calendar days before (positive) or after (negative) the promise orders arrive."""
    tuples = (
        delivered(fct)
        .where(F.col("order_delivered_customer_ts").isNotNull() & F.col("order_estimated_delivery_ts").isNotNull())
        .select("order_id", "customer_state", "order_delivered_customer_ts", "order_estimated_delivery_ts")
        .distinct()
        .withColumn(
            "days_early", calendar_days_between("order_delivered_customer_ts", "order_estimated_delivery_ts")
        )
    )
    agg = tuples.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.sum("days_early").alias("_sum"),
        F.count_if(F.col("days_early") < 0).cast("long").alias("n_late_days"),
    )
    return agg.select(
        "customer_state",
        "n_orders",
        round_half_up(exact_mean(F.col("_sum"), F.col("n_orders")), 2).alias("avg_days_early"),
        "n_late_days",
    )


def seller_late_dispatch(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier, and how many after the shipping limit."""
    orders = stg_orders.where(F.col("order_delivered_carrier_ts").isNotNull()).select(
        "order_id", "order_delivered_carrier_ts"
    )
    lines = stg_order_items.select("order_id", "seller_id", "shipping_limit_ts").join(orders, "order_id")
    agg = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if(F.col("order_delivered_carrier_ts") > F.col("shipping_limit_ts")).cast("long").alias(
            "n_late_dispatch"
        ),
    )
    return agg.withColumn(
        "pct_late_dispatch",
        round_half_up(F.col("n_late_dispatch").cast("double") * F.lit(100.0) / F.col("n_lines").cast("double"), 2),
    )


def approval_latency_by_month(raw_orders: DataFrame) -> DataFrame:
    """Per purchase month: approved orders (repeats once), mean and largest approval latency in hours."""
    rows = raw_orders.where(F.col("order_approved_at").isNotNull()).select(raw_columns("raw_orders")).distinct()
    seconds = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_approved_at"))
    agg = rows.groupBy(month_start("order_purchase_timestamp").alias("order_month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.sum(seconds).alias("_sum"),
        F.max(seconds).alias("_max"),
    )
    return agg.select(
        "order_month",
        "n_orders",
        (exact_mean(F.col("_sum"), F.col("n_orders")) / F.lit(3600.0)).alias("avg_latency_hours"),
        (F.col("_max").cast("double") / F.lit(3600.0)).alias("max_latency_hours"),
    )


def orders_without_items(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Orders with no line item, which therefore vanish from the fact and every revenue mart."""
    item_orders = raw_order_items.select(F.col("order_id").alias("_item_order_id")).where(
        F.col("_item_order_id").isNotNull()
    )
    orders = raw_orders.select(
        "order_id", "order_status", F.col("order_purchase_timestamp").alias("order_purchase_ts")
    )
    return orders.join(item_orders, orders["order_id"] == item_orders["_item_order_id"], "left_anti").distinct()


def duplicate_raw_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, exact repeats and key values carried by several rows."""
    parts = []
    for table, df in tables.items():
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = rows.groupBy(*RAW_KEYS[table]).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        n_rows, n_distinct = F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.sum("_distinct"), F.lit(0))
        parts.append(
            per_key.agg(
                n_rows.cast("long").alias("n_rows"),
                n_distinct.cast("long").alias("n_distinct_rows"),
                (n_rows - n_distinct).cast("long").alias("n_repeated_rows"),
                F.count_if(F.col("_rows") > 1).cast("long").alias("n_repeated_keys"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Revenue views


def revenue_by_state_month(fct: DataFrame) -> DataFrame:
    """Delivered orders and revenue (price plus freight) per customer state and purchase month.

    Lines are summed per (state, month, order) first, so the order count is a
    plain count in the second grouping.
    """
    per_order = delivered(fct).groupBy("customer_state", "order_month", "order_id").agg(
        F.sum("item_total_value").alias("_v")
    )
    return per_order.groupBy("customer_state", "order_month").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        _money_sum("_v").alias("revenue"),
    )


def seller_performance(fct: DataFrame) -> DataFrame:
    """Per seller, delivered lines: orders, item revenue, freight, mean delivery days and late share.

    One two-step aggregation: lines are first combined per (seller, order) --
    the delivery figures are order-level, so each order contributes its days and
    late flag once -- then per seller.  The seller holding a tenth of all lines
    is spread over many tasks in the first step and pre-aggregated in the second.
    """
    per_order = delivered(fct).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("item_price").alias("_price"),
        F.sum("freight_value").alias("_freight"),
        F.max("delivery_days").alias("_days"),
        F.max("is_late_delivery").alias("_late"),
    )
    timed = F.col("_days").isNotNull()
    agg = per_order.groupBy("seller_id").agg(
        F.sum("_n").cast("long").alias("n_items"),
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        _money_sum("_price").alias("item_revenue"),
        _money_sum("_freight").alias("freight_total"),
        F.count_if(timed).cast("long").alias("n_timed_orders"),
        F.sum(F.when(timed, F.col("_days"))).alias("_sum_days"),
        F.count_if(timed & F.coalesce(F.col("_late"), F.lit(False))).alias("_n_late"),
    )
    return agg.select(
        "seller_id",
        "n_items",
        "n_orders",
        "item_revenue",
        "freight_total",
        "n_timed_orders",
        round_half_up(exact_mean(F.col("_sum_days"), F.col("n_timed_orders")), 1).alias("avg_delivery_days"),
        round_half_up(
            safe_ratio(F.col("_n_late").cast("double") * F.lit(100.0), F.col("n_timed_orders")), 2
        ).alias("pct_late"),
    )


def top_products_per_category(fct: DataFrame, dim_products: DataFrame, k: int = 3) -> DataFrame:
    """For each category, the ``k`` products with the highest delivered item revenue.

    Lines are summed per product before the category is looked up, so the join
    sees one row per product however often it sold.  Spark keeps only each
    task's first ``k`` rows of a category before it shuffles for the ranking.
    """
    per_product = delivered(fct).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_items"),
        _money_sum("item_price").alias("revenue"),
    )
    ranking = Window.partitionBy("category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )
    return (
        with_category(per_product, dim_products)
        .withColumn("product_rank", F.row_number().over(ranking).cast("long"))
        .where(F.col("product_rank") <= k)
        .select("category", "product_rank", "product_id", "n_items", "revenue")
    )


def category_monthly_revenue(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Delivered item revenue per category and month, with the category's share and rank in the month.

    The month windows run over (category, month) aggregates, whose size is
    bounded by the number of categories, not by the data.
    """
    rows = with_category(delivered(fct).select("product_id", "order_month", "item_price"), dim_products)
    per = rows.groupBy("category", "order_month").agg(
        F.count(F.lit(1)).cast("long").alias("n_items"),
        _money_sum("item_price").alias("revenue"),
    )
    month = Window.partitionBy("order_month")
    ranked = Window.partitionBy("order_month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()
    )
    return per.select(
        "category",
        "order_month",
        "n_items",
        "revenue",
        safe_ratio(F.col("revenue"), F.sum("revenue").over(month)).alias("share_of_month"),
        F.row_number().over(ranked).cast("long").alias("month_rank"),
    )


def rolling_revenue_3m(mart_monthly_revenue: DataFrame) -> DataFrame:
    """Monthly revenue with a three-calendar-month rolling sum and month-over-month growth.

    Preceding months are found by joining the mart to itself on shifted month
    keys, so calendar gaps count as zero and no unpartitioned window is needed.
    """
    m = mart_monthly_revenue.select("order_month", "total_revenue")
    prev1 = m.select(
        F.add_months("order_month", 1).alias("order_month"), F.col("total_revenue").alias("_prev1")
    )
    prev2 = m.select(
        F.add_months("order_month", 2).alias("order_month"), F.col("total_revenue").alias("_prev2")
    )
    joined = m.join(prev1, "order_month", "left").join(prev2, "order_month", "left")
    zero = F.lit(0).cast(MONEY)
    rolling = (
        F.col("total_revenue") + F.coalesce("_prev1", zero) + F.coalesce("_prev2", zero)
    ).cast(MONEY)
    growth = safe_ratio((F.col("total_revenue") - F.col("_prev1")), F.col("_prev1"))
    return joined.select(
        "order_month",
        "total_revenue",
        rolling.alias("rolling_3m_revenue"),
        F.col("_prev1").cast(MONEY).alias("prev_month_revenue"),
        growth.alias("mom_growth"),
    )


def daily_order_volume(dim_date: DataFrame, raw_orders: DataFrame, fct: DataFrame) -> DataFrame:
    """Every calendar day with orders placed, delivered orders and delivered revenue (zero on quiet days)."""
    placed = raw_orders.groupBy(F.col("order_purchase_timestamp").cast("date").alias("date_day")).agg(
        F.countDistinct("order_id").alias("_placed")
    )
    done = delivered(fct).groupBy(F.col("order_purchase_ts").cast("date").alias("date_day")).agg(
        F.countDistinct("order_id").alias("_delivered"),
        F.sum("item_total_value").alias("_revenue"),
    )
    days = dim_date.select("date_day")
    joined = days.join(placed, "date_day", "left").join(done, "date_day", "left")
    return joined.select(
        "date_day",
        F.coalesce("_placed", F.lit(0)).cast("long").alias("n_orders_placed"),
        F.coalesce("_delivered", F.lit(0)).cast("long").alias("n_delivered_orders"),
        F.coalesce(F.col("_revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("delivered_revenue"),
    )


def weekday_revenue(fct: DataFrame) -> DataFrame:
    """Delivered orders and revenue per purchase weekday, Sunday (0) to Saturday (6), all seven present."""
    rows = delivered(fct).withColumn("day_of_week", day_of_week_sunday_zero(F.col("order_purchase_ts").cast("date")))
    agg = rows.groupBy("day_of_week").agg(
        F.countDistinct("order_id").alias("_n"),
        F.sum("item_total_value").alias("_revenue"),
    )
    week = fct.sparkSession.range(7).select(F.col("id").cast("long").alias("day_of_week"))
    return week.join(agg, "day_of_week", "left").select(
        "day_of_week",
        F.col("day_of_week").isin(0, 6).alias("is_weekend"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_orders"),
        F.coalesce(F.col("_revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("revenue"),
    )


# Weight bands (grams) for freight analysis: lower bound inclusive, upper exclusive.
WEIGHT_BANDS = [("0-499", 0, 500), ("500-1999", 500, 2000), ("2000-9999", 2000, 10000), ("10000+", 10000, None)]


def product_size_freight(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Delivered lines per product weight band: lines, mean freight and mean price."""
    products = dim_products.select(F.col("product_id").alias("_pid"), "product_weight_g")
    rows = delivered(fct).select("product_id", "item_price", "freight_value")
    rows = rows.join(products, rows["product_id"] == products["_pid"], "left")
    w = F.col("product_weight_g")
    band = F.lit("unknown")
    for name, low, high in reversed(WEIGHT_BANDS):
        cond = w >= low if high is None else (w >= low) & (w < high)
        band = F.when(cond, F.lit(name)).otherwise(band)
    agg = rows.groupBy(band.alias("weight_band")).agg(
        F.count(F.lit(1)).cast("long").alias("n_items"),
        F.sum("freight_value").alias("_freight"),
        F.count("freight_value").alias("_nf"),
        F.sum("item_price").alias("_price"),
        F.count("item_price").alias("_np"),
    )
    return agg.select(
        "weight_band",
        "n_items",
        round_half_up(exact_mean(F.col("_freight"), F.col("_nf")), 2).alias("avg_freight"),
        round_half_up(exact_mean(F.col("_price"), F.col("_np")), 2).alias("avg_price"),
    )


def freight_ratio_by_state(fct: DataFrame) -> DataFrame:
    """Per customer state: delivered item revenue, freight and freight as a share of item revenue."""
    agg = delivered(fct).groupBy("customer_state").agg(
        _money_sum("item_price").alias("item_revenue"),
        _money_sum("freight_value").alias("freight_total"),
    )
    return agg.withColumn("freight_ratio", safe_ratio(F.col("freight_total"), F.col("item_revenue")))


# ---------------------------------------------------------------------------
# Approximate reports (bounded-error sketches inside ordinary aggregations)


def approx_unique_customers_by_month(fct: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month: exact delivered orders and a HyperLogLog++ estimate of distinct people.

    Lines are first reduced to orders with their people (one each, unless an
    order id repeats), so there is one sketch per month and task, not per order.
    """
    orders = delivered(fct).groupBy("order_month", "order_id").agg(F.collect_set("customer_unique_id").alias("people"))
    people = orders.select("order_month", F.posexplode_outer("people").alias("position", "person"))
    return people.groupBy("order_month").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).cast("long").alias("n_orders"),
        F.approx_count_distinct("person", rsd=relative_error).cast("double").alias("approx_customers"),
    )


def approx_delivery_days_quantiles(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: exact order count and approximate median and 90th percentile of delivery days.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most ``n / accuracy``; it never sorts a state's rows.
    """
    return delivery_tuples(fct).groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.percentile_approx("delivery_days", 0.5, accuracy).cast("long").alias("p50_days"),
        F.percentile_approx("delivery_days", 0.9, accuracy).cast("long").alias("p90_days"),
    )


def approx_top_sellers(raw_order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding more than ``share`` of all order lines, with their line counts.

    One scan of the lines: a grouped count (combined map-side, so the hottest
    seller costs one partial counter per task), then the total is taken from
    the per-seller counts rather than a second scan.  Counts are exact, which
    is within any error bound.
    """
    per_seller = raw_order_items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = per_seller.agg(F.sum("est_lines").alias("_total"))
    heavy = per_seller.crossJoin(total).where(F.col("est_lines") > F.col("_total") * F.lit(share))
    return heavy.select("seller_id", F.col("est_lines").cast("long")).orderBy(
        F.col("est_lines").desc(), F.col("seller_id")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the warehouse models, one per exact report.

CUSTOMER_ORDER_HISTORY_SQL = """
SELECT customer_unique_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders,
       MIN(order_purchase_ts) AS first_purchase_ts, MAX(order_purchase_ts) AS last_purchase_ts,
       CAST(SUM(item_total_value) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT customer_state) AS BIGINT) AS n_states
FROM fct_order_items WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
"""

REPEAT_CUSTOMER_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT customer_unique_id, order_month FROM fct_order_items
                WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL),
     first AS (SELECT customer_unique_id, MIN(order_month) AS cohort_month FROM active GROUP BY 1),
     sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.order_month) AS BIGINT) AS months_since,
       CAST(COUNT(DISTINCT a.customer_unique_id) AS BIGINT) AS n_customers,
       CAST(MIN(s.cohort_size) AS BIGINT) AS cohort_size
FROM active a JOIN first f USING (customer_unique_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
"""

CUSTOMER_LOCATION_CHANGES_SQL = """
SELECT customer_unique_id, CAST(COUNT(*) AS BIGINT) AS n_records,
       CAST(COUNT(DISTINCT CASE WHEN customer_state IS NOT NULL AND customer_city IS NOT NULL
                                THEN (customer_state, customer_city) END) AS BIGINT) AS n_locations
FROM stg_customers GROUP BY customer_unique_id
HAVING COUNT(DISTINCT CASE WHEN customer_state IS NOT NULL AND customer_city IS NOT NULL
                           THEN (customer_state, customer_city) END) >= 2
"""

PAYMENT_TYPE_MIX_SQL = """
SELECT payment_type, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(SUM(CAST(payment_value AS DECIMAL(10,2))) AS DECIMAL(38,2)) AS total_value,
       CAST(SUM(payment_installments) AS DOUBLE) / CAST(NULLIF(COUNT(payment_installments), 0) AS DOUBLE)
           AS avg_installments
FROM raw_payments GROUP BY payment_type
"""

INSTALLMENT_PROFILE_SQL = """
SELECT max_installments, CAST(COUNT(*) AS BIGINT) AS n_orders,
       CAST(SUM(total_payment_value) AS DECIMAL(38,2)) AS total_payment,
       CAST(SUM(total_payment_value) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_order_payment
FROM stg_payments GROUP BY max_installments
"""

PAYMENT_ITEM_MISMATCH_SQL = """
WITH i AS (SELECT order_id, CAST(SUM(item_price + freight_value) AS DECIMAL(38,2)) AS items_total
           FROM stg_order_items GROUP BY order_id)
SELECT COALESCE(i.order_id, p.order_id) AS order_id, i.items_total, p.total_payment_value AS payments_total,
       CAST(p.total_payment_value - i.items_total AS DECIMAL(38,2)) AS difference
FROM i FULL OUTER JOIN stg_payments p ON i.order_id = p.order_id
WHERE i.items_total IS NULL OR p.total_payment_value IS NULL OR i.items_total <> p.total_payment_value
"""

ORDER_STATUS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month, order_status,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM raw_orders GROUP BY 1, 2
"""

DELIVERY_DAYS_HISTOGRAM_SQL = """
SELECT customer_state, delivery_days, CAST(COUNT(*) AS BIGINT) AS n_orders
FROM (SELECT DISTINCT order_id, delivery_days, is_late_delivery, customer_state FROM fct_order_items
      WHERE order_status = 'delivered' AND delivery_days IS NOT NULL) t
GROUP BY 1, 2
"""

ESTIMATE_ERROR_BY_STATE_SQL = """
SELECT customer_state, CAST(COUNT(*) AS BIGINT) AS n_orders,
       round(CAST(SUM(days_early) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) * CAST(100 AS DOUBLE)) / CAST(100 AS DOUBLE)
           AS avg_days_early,
       CAST(COUNT(*) FILTER (WHERE days_early < 0) AS BIGINT) AS n_late_days
FROM (SELECT *, date_diff('day', CAST(order_delivered_customer_ts AS DATE),
                          CAST(order_estimated_delivery_ts AS DATE)) AS days_early
      FROM (SELECT DISTINCT order_id, customer_state, order_delivered_customer_ts, order_estimated_delivery_ts
            FROM fct_order_items
            WHERE order_status = 'delivered' AND order_delivered_customer_ts IS NOT NULL
              AND order_estimated_delivery_ts IS NOT NULL) d) t
GROUP BY 1
"""

SELLER_LATE_DISPATCH_SQL = """
SELECT i.seller_id, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(*) FILTER (WHERE o.order_delivered_carrier_ts > i.shipping_limit_ts) AS BIGINT) AS n_late_dispatch,
       round(CAST(COUNT(*) FILTER (WHERE o.order_delivered_carrier_ts > i.shipping_limit_ts) AS DOUBLE)
             * CAST(100 AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) * CAST(100 AS DOUBLE)) / CAST(100 AS DOUBLE)
           AS pct_late_dispatch
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
WHERE o.order_delivered_carrier_ts IS NOT NULL
GROUP BY i.seller_id
"""

APPROVAL_LATENCY_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month,
       CAST(COUNT(*) AS BIGINT) AS n_orders,
       CAST(SUM(s) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) / CAST(3600 AS DOUBLE) AS avg_latency_hours,
       CAST(MAX(s) AS DOUBLE) / CAST(3600 AS DOUBLE) AS max_latency_hours
FROM (SELECT *, date_diff('second', order_purchase_timestamp, order_approved_at) AS s
      FROM (SELECT DISTINCT * FROM raw_orders WHERE order_approved_at IS NOT NULL) d) t
GROUP BY 1
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT order_id, order_status, order_purchase_timestamp AS order_purchase_ts
FROM raw_orders o WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)
"""

DUPLICATE_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS n_rows, "
    f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) d) AS BIGINT) AS n_distinct_rows, "
    f"CAST((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) d) AS BIGINT) "
    f"AS n_repeated_rows, "
    f"CAST((SELECT COUNT(*) FROM (SELECT {', '.join(k)} FROM {t} GROUP BY {', '.join(k)} HAVING COUNT(*) > 1) r) "
    f"AS BIGINT) AS n_repeated_keys"
    for t, k in RAW_KEYS.items()
)

REVENUE_BY_STATE_MONTH_SQL = """
SELECT customer_state, order_month, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(SUM(item_total_value) AS DECIMAL(38,2)) AS revenue
FROM fct_order_items WHERE order_status = 'delivered' GROUP BY 1, 2
"""

SELLER_PERFORMANCE_SQL = """
WITH d AS (SELECT * FROM fct_order_items WHERE order_status = 'delivered'),
     l AS (SELECT seller_id, CAST(COUNT(*) AS BIGINT) AS n_items, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders,
                  CAST(SUM(item_price) AS DECIMAL(38,2)) AS item_revenue,
                  CAST(SUM(freight_value) AS DECIMAL(38,2)) AS freight_total
           FROM d GROUP BY seller_id),
     t AS (SELECT seller_id, COUNT(*) AS n, SUM(delivery_days) AS days,
                  COUNT(*) FILTER (WHERE is_late_delivery) AS late
           FROM (SELECT DISTINCT seller_id, order_id, delivery_days, is_late_delivery FROM d
                 WHERE delivery_days IS NOT NULL) x
           GROUP BY seller_id)
SELECT l.seller_id, l.n_items, l.n_orders, l.item_revenue, l.freight_total,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS n_timed_orders,
       round(CAST(t.days AS DOUBLE) / CAST(t.n AS DOUBLE) * CAST(10 AS DOUBLE)) / CAST(10 AS DOUBLE)
           AS avg_delivery_days,
       round(CAST(t.late AS DOUBLE) * CAST(100 AS DOUBLE) / CAST(t.n AS DOUBLE) * CAST(100 AS DOUBLE))
           / CAST(100 AS DOUBLE) AS pct_late
FROM l LEFT JOIN t ON l.seller_id = t.seller_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, product_rank, product_id, n_items, revenue
FROM (SELECT category, product_id, n_items, revenue,
             CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS BIGINT)
                 AS product_rank
      FROM (SELECT COALESCE(p.category_english, 'unknown') AS category, f.product_id,
                   CAST(COUNT(*) AS BIGINT) AS n_items, CAST(SUM(f.item_price) AS DECIMAL(38,2)) AS revenue
            FROM fct_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
            WHERE f.order_status = 'delivered' GROUP BY 1, 2) a) r
WHERE product_rank <= 3
"""

CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT category, order_month, n_items, revenue,
       CAST(revenue AS DOUBLE) / CAST(NULLIF(SUM(revenue) OVER (PARTITION BY order_month), 0) AS DOUBLE)
           AS share_of_month,
       CAST(ROW_NUMBER() OVER (PARTITION BY order_month ORDER BY revenue DESC NULLS LAST, category) AS BIGINT)
           AS month_rank
FROM (SELECT COALESCE(p.category_english, 'unknown') AS category, f.order_month,
             CAST(COUNT(*) AS BIGINT) AS n_items, CAST(SUM(f.item_price) AS DECIMAL(38,2)) AS revenue
      FROM fct_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
      WHERE f.order_status = 'delivered' GROUP BY 1, 2) a
"""

ROLLING_REVENUE_3M_SQL = """
SELECT m.order_month, m.total_revenue,
       CAST(m.total_revenue + COALESCE(p1.total_revenue, 0) + COALESCE(p2.total_revenue, 0) AS DECIMAL(38,2))
           AS rolling_3m_revenue,
       p1.total_revenue AS prev_month_revenue,
       CAST(m.total_revenue - p1.total_revenue AS DOUBLE) / CAST(NULLIF(p1.total_revenue, 0) AS DOUBLE) AS mom_growth
FROM mart_monthly_revenue m
LEFT JOIN mart_monthly_revenue p1 ON p1.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN mart_monthly_revenue p2 ON p2.order_month = CAST(m.order_month - INTERVAL 2 MONTH AS DATE)
"""

DAILY_ORDER_VOLUME_SQL = """
SELECT d.date_day, CAST(COALESCE(p.n, 0) AS BIGINT) AS n_orders_placed,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS n_delivered_orders,
       CAST(COALESCE(f.revenue, 0) AS DECIMAL(38,2)) AS delivered_revenue
FROM dim_date d
LEFT JOIN (SELECT CAST(order_purchase_timestamp AS DATE) AS day, COUNT(DISTINCT order_id) AS n
           FROM raw_orders GROUP BY 1) p ON p.day = d.date_day
LEFT JOIN (SELECT CAST(order_purchase_ts AS DATE) AS day, COUNT(DISTINCT order_id) AS n,
                  SUM(item_total_value) AS revenue
           FROM fct_order_items WHERE order_status = 'delivered' GROUP BY 1) f ON f.day = d.date_day
"""

WEEKDAY_REVENUE_SQL = """
SELECT w.day_of_week, w.day_of_week IN (0, 6) AS is_weekend, CAST(COALESCE(a.n, 0) AS BIGINT) AS n_orders,
       CAST(COALESCE(a.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT CAST(range AS BIGINT) AS day_of_week FROM range(7)) w
LEFT JOIN (SELECT CAST(dayofweek(order_purchase_ts) AS BIGINT) AS dow, COUNT(DISTINCT order_id) AS n,
                  SUM(item_total_value) AS revenue
           FROM fct_order_items WHERE order_status = 'delivered' GROUP BY 1) a ON a.dow = w.day_of_week
"""

PRODUCT_SIZE_FREIGHT_SQL = """
SELECT weight_band, CAST(COUNT(*) AS BIGINT) AS n_items,
       round(CAST(SUM(freight_value) AS DOUBLE) / CAST(NULLIF(COUNT(freight_value), 0) AS DOUBLE)
             * CAST(100 AS DOUBLE)) / CAST(100 AS DOUBLE) AS avg_freight,
       round(CAST(SUM(item_price) AS DOUBLE) / CAST(NULLIF(COUNT(item_price), 0) AS DOUBLE)
             * CAST(100 AS DOUBLE)) / CAST(100 AS DOUBLE) AS avg_price
FROM (SELECT f.freight_value, f.item_price,
             CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
                  WHEN p.product_weight_g < 0 THEN 'unknown'
                  WHEN p.product_weight_g < 500 THEN '0-499'
                  WHEN p.product_weight_g < 2000 THEN '500-1999'
                  WHEN p.product_weight_g < 10000 THEN '2000-9999'
                  ELSE '10000+' END AS weight_band
      FROM fct_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
      WHERE f.order_status = 'delivered') b
GROUP BY weight_band
"""

FREIGHT_RATIO_BY_STATE_SQL = """
SELECT customer_state, CAST(SUM(item_price) AS DECIMAL(38,2)) AS item_revenue,
       CAST(SUM(freight_value) AS DECIMAL(38,2)) AS freight_total,
       CAST(SUM(freight_value) AS DOUBLE) / CAST(NULLIF(SUM(item_price), 0) AS DOUBLE) AS freight_ratio
FROM fct_order_items WHERE order_status = 'delivered' GROUP BY customer_state
"""
