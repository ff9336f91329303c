"""Star schema: customer, product and date dimensions and the item-grain fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import (
    arg_min_struct,
    calendar_days_between,
    day_of_week_sunday_zero,
    month_start,
)
from ordermart.session import split_by_repeats

DIM_CUSTOMERS_SQL = """
SELECT u.customer_unique_id, r.customer_state, r.customer_city, u.order_account_count
FROM (SELECT customer_unique_id, COUNT(DISTINCT customer_id) AS order_account_count
      FROM stg_customers GROUP BY customer_unique_id) u
LEFT JOIN (SELECT customer_unique_id, customer_state, customer_city,
                  ROW_NUMBER() OVER (PARTITION BY customer_unique_id
                                     ORDER BY n DESC, customer_state, customer_city) AS rn
           FROM (SELECT customer_unique_id, customer_state, customer_city, COUNT(*) AS n
                 FROM stg_customers
                 WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
                 GROUP BY customer_unique_id, customer_state, customer_city) pairs) r
  ON r.customer_unique_id = u.customer_unique_id AND r.rn = 1
"""

DIM_PRODUCTS_SQL = """
SELECT product_id, product_category_name, category_english,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM stg_products
"""

DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_day,
       CAST(year(d) AS BIGINT) AS year,
       CAST(month(d) AS BIGINT) AS month,
       CAST(day(d) AS BIGINT) AS day_of_month,
       CAST(dayofweek(d) AS BIGINT) AS day_of_week,
       strftime(d, '%Y-%m') AS year_month,
       strftime(d, '%B') AS month_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(MIN(CAST(order_purchase_ts AS DATE)),
                                    MAX(CAST(order_purchase_ts AS DATE)),
                                    INTERVAL 1 DAY)) AS d
      FROM stg_orders) days
WHERE d IS NOT NULL
"""

FCT_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
       c.customer_unique_id, c.customer_state, c.customer_city,
       o.order_status, o.order_purchase_ts, o.order_delivered_customer_ts, o.order_estimated_delivery_ts,
       CAST(date_trunc('month', o.order_purchase_ts) AS DATE) AS order_month,
       i.item_price, i.freight_value,
       CAST(i.item_price + i.freight_value AS DECIMAL(11,2)) AS item_total_value,
       p.total_payment_value AS order_total_payment_value,
       p.primary_payment_type, p.max_installments,
       CAST(date_diff('day', CAST(o.order_purchase_ts AS DATE), CAST(o.order_delivered_customer_ts AS DATE)) AS BIGINT)
           AS delivery_days,
       o.order_delivered_customer_ts > o.order_estimated_delivery_ts AS is_late_delivery
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_payments p ON p.order_id = i.order_id
LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
"""

FCT_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "order_status",
    "order_purchase_ts",
    "order_delivered_customer_ts",
    "order_estimated_delivery_ts",
    "order_month",
    "item_price",
    "freight_value",
    "item_total_value",
    "order_total_payment_value",
    "primary_payment_type",
    "max_installments",
    "delivery_days",
    "is_late_delivery",
]


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """One row per person: their most frequent (state, city) pair and their number of customer ids.

    Built from two aggregations joined on the person, not a window: both are
    partially aggregated before their shuffle, so a person (or a location) that
    holds a large share of all records is collapsed map-side instead of landing
    whole in one task.  Both results are hash-partitioned on the person, so the
    final join needs no further exchange.
    """
    pairs = stg_customers.groupBy("customer_unique_id", "customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    place = F.struct(F.col("customer_state").alias("state"), F.col("customer_city").alias("city"))
    top = pairs.groupBy("customer_unique_id").agg(
        arg_min_struct(
            place,
            [-F.col("n_rows"), F.col("customer_state"), F.col("customer_city")],
            candidate=F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull(),
        ).alias("place")
    )
    accounts = stg_customers.groupBy("customer_unique_id").agg(
        F.countDistinct("customer_id").alias("order_account_count")
    )
    return accounts.join(top, "customer_unique_id", "inner").select(
        "customer_unique_id",
        F.col("place.state").alias("customer_state"),
        F.col("place.city").alias("customer_city"),
        F.col("order_account_count").cast("long").alias("order_account_count"),
    )


def dim_customers_to_write(stg_customers: DataFrame) -> DataFrame:
    """The rows of ``dim_customers``, with most customers left where they are.

    People are counted first, which runs at once.  A person with a single record has that record's place and
    account; only the records of the others are grouped by place and by account.
    """
    single, others = split_by_repeats(stg_customers, ["customer_unique_id"])
    placed = F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull()
    once = single.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id",
        F.when(placed, F.col("customer_state")).alias("customer_state"),
        F.when(placed, F.col("customer_city")).alias("customer_city"),
        F.col("customer_id").isNotNull().cast("long").alias("order_account_count"),
    )
    return once.unionByName(dim_customers(others))


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Product dimension: the seven staged product columns."""
    return stg_products.select(
        "product_id",
        "product_category_name",
        "category_english",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase date, with calendar attributes.

    The bounds are a global min/max (a tiny partial aggregate) and the days are
    generated from them inside the plan; nothing is collected to the driver.
    """
    bounds = stg_orders.agg(
        F.min(F.col("order_purchase_ts").cast("date")).alias("lo"),
        F.max(F.col("order_purchase_ts").cast("date")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    dow = day_of_week_sunday_zero("date_day")
    return days.select(
        "date_day",
        F.year("date_day").cast("long").alias("year"),
        F.month("date_day").cast("long").alias("month"),
        F.dayofmonth("date_day").cast("long").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def fct_order_items(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_payments: DataFrame,
    stg_customers: DataFrame,
) -> DataFrame:
    """Item-grain fact: each order line with its order, customer location and payment summary.

    Orders are joined to customers first (on ``customer_id``); the result, the
    items and the per-order payment summary then meet on ``order_id``, so the
    largest input (the items) is shuffled exactly once.  Join strategies are
    left to AQE, which broadcasts a side only after measuring it and splits
    skewed partitions.
    """
    orders = stg_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_ts",
        "order_delivered_customer_ts",
        "order_estimated_delivery_ts",
    )
    customers = stg_customers.select(
        F.col("customer_id").alias("_c_customer_id"),
        "customer_unique_id",
        "customer_state",
        "customer_city",
    )
    located = orders.join(customers, orders["customer_id"] == customers["_c_customer_id"], "left").drop(
        "customer_id", "_c_customer_id"
    )
    payments = stg_payments.select(
        "order_id",
        F.col("total_payment_value").alias("order_total_payment_value"),
        "primary_payment_type",
        "max_installments",
    )
    items = stg_order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "item_price", "freight_value"
    )
    joined = items.join(located, "order_id", "inner").join(payments, "order_id", "left")
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
        "order_status",
        "order_purchase_ts",
        "order_delivered_customer_ts",
        "order_estimated_delivery_ts",
        month_start("order_purchase_ts").alias("order_month"),
        "item_price",
        "freight_value",
        (F.col("item_price") + F.col("freight_value")).cast("decimal(11,2)").alias("item_total_value"),
        "order_total_payment_value",
        "primary_payment_type",
        "max_installments",
        calendar_days_between("order_purchase_ts", "order_delivered_customer_ts").alias("delivery_days"),
        (F.col("order_delivered_customer_ts") > F.col("order_estimated_delivery_ts")).alias("is_late_delivery"),
    )
