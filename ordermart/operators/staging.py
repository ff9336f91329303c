"""Staging models: typed, renamed views over the raw extracts.

Staging never drops or merges raw rows (except ``stg_payments``, which is the
per-order payment summary): repeated raw rows stay visible so the quality
checks can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import arg_min_struct, checked_decimal

STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_ts,
       CAST(order_approved_at AS TIMESTAMP) AS order_approved_ts,
       CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_ts,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_ts,
       CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_ts
FROM raw_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id,
       CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_ts,
       CAST(price AS DECIMAL(10,2)) AS item_price,
       CAST(freight_value AS DECIMAL(10,2)) AS freight_value
FROM raw_order_items
"""

STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       upper(customer_state) AS customer_state
FROM raw_customers
"""

STG_PRODUCTS_SQL = """
SELECT p.product_id, p.product_category_name,
       COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category_english,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM raw_products p
LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
"""

STG_PAYMENTS_SQL = """
SELECT s.order_id, s.total_payment_value, s.max_installments, s.payment_row_count,
       r.payment_type AS primary_payment_type
FROM (SELECT order_id,
             CAST(SUM(CAST(payment_value AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_payment_value,
             MAX(payment_installments) AS max_installments,
             COUNT(*) AS payment_row_count
      FROM raw_payments GROUP BY order_id) s
LEFT JOIN (SELECT order_id, payment_type,
                  ROW_NUMBER() OVER (PARTITION BY order_id
                                     ORDER BY CAST(payment_value AS DECIMAL(10,2)) DESC, payment_type) AS rn
           FROM raw_payments
           WHERE payment_type IS NOT NULL AND payment_value IS NOT NULL) r
  ON r.order_id = s.order_id AND r.rn = 1
"""


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with the lifecycle columns renamed to ``*_ts`` (wall-clock timestamps without zone)."""
    ts = "timestamp_ntz"
    return raw_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").cast(ts).alias("order_purchase_ts"),
        F.col("order_approved_at").cast(ts).alias("order_approved_ts"),
        F.col("order_delivered_carrier_date").cast(ts).alias("order_delivered_carrier_ts"),
        F.col("order_delivered_customer_date").cast(ts).alias("order_delivered_customer_ts"),
        F.col("order_estimated_delivery_date").cast(ts).alias("order_estimated_delivery_ts"),
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order lines with price and freight as exact cents (``DECIMAL(10,2)``)."""
    return raw_order_items.select(
        "order_id",
        F.col("order_item_id").cast("long").alias("order_item_id"),
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_ts"),
        checked_decimal("price").alias("item_price"),
        checked_decimal("freight_value").alias("freight_value"),
    )


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Order-scoped customer records with the state code upper-cased; other text untouched."""
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        F.upper("customer_state").alias("customer_state"),
    )


def stg_products(raw_products: DataFrame, raw_category_translation: DataFrame) -> DataFrame:
    """Products with an English category: translation, else source category, else ``'unknown'``.

    The translation table is a fixed list of categories; Spark's size statistics
    make this a broadcast join without a hint, and the product side never shuffles.
    """
    t = raw_category_translation.select(
        F.col("product_category_name").alias("_t_name"),
        F.col("product_category_name_english").alias("_t_english"),
    )
    p = raw_products
    return p.join(t, p["product_category_name"] == t["_t_name"], "left").select(
        "product_id",
        "product_category_name",
        F.coalesce("_t_english", "product_category_name", F.lit("unknown")).alias("category_english"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per order: total paid, most instalments, payment rows, type of the largest single payment.

    A single aggregation with map-side partial aggregation, so an order with many
    payment rows is combined before the shuffle.  The primary type is the type of
    the largest payment row; among equal amounts the smallest type wins.
    """
    value = checked_decimal("payment_value")
    primary = arg_min_struct(
        F.col("payment_type"),
        [-value, F.col("payment_type")],
        candidate=F.col("payment_type").isNotNull() & F.col("payment_value").isNotNull(),
    )
    return raw_payments.groupBy("order_id").agg(
        F.sum(value).cast("decimal(20,2)").alias("total_payment_value"),
        F.max("payment_installments").cast("long").alias("max_installments"),
        F.count(F.lit(1)).alias("payment_row_count"),
        primary.alias("primary_payment_type"),
    )


def _checked_cents(column: str) -> str:
    cast = f"try_cast({column} AS DECIMAL(10,2))"
    return (
        f"CASE WHEN {column} IS NOT NULL AND {cast} IS NULL "
        f"THEN raise_error('value does not fit DECIMAL(10,2)') ELSE {cast} END"
    )


# Spark SQL of the staging models as catalog views; ``{raw_orders}`` and the like
# stand for the raw tables (catalog tables, or files read with parquet.`path`).
# The same definitions as the DataFrame functions above.
STAGING_VIEW_SQL = {
    "stg_orders": """
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP_NTZ) AS order_purchase_ts,
       CAST(order_approved_at AS TIMESTAMP_NTZ) AS order_approved_ts,
       CAST(order_delivered_carrier_date AS TIMESTAMP_NTZ) AS order_delivered_carrier_ts,
       CAST(order_delivered_customer_date AS TIMESTAMP_NTZ) AS order_delivered_customer_ts,
       CAST(order_estimated_delivery_date AS TIMESTAMP_NTZ) AS order_estimated_delivery_ts
FROM {raw_orders}""",
    "stg_order_items": f"""
SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id,
       CAST(shipping_limit_date AS TIMESTAMP_NTZ) AS shipping_limit_ts,
       {_checked_cents("price")} AS item_price,
       {_checked_cents("freight_value")} AS freight_value
FROM {{raw_order_items}}""",
    "stg_customers": """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       upper(customer_state) AS customer_state
FROM {raw_customers}""",
    "stg_products": """
SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category_english,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM {raw_products} p
LEFT JOIN {raw_category_translation} t ON p.product_category_name = t.product_category_name""",
    "stg_payments": f"""
SELECT order_id,
       CAST(sum({_checked_cents("payment_value")}) AS DECIMAL(20,2)) AS total_payment_value,
       CAST(max(payment_installments) AS BIGINT) AS max_installments,
       count(1) AS payment_row_count,
       min(CASE WHEN payment_type IS NOT NULL AND payment_value IS NOT NULL
                THEN named_struct('k0', -{_checked_cents("payment_value")}, 'k1', payment_type, 'v', payment_type)
           END).v AS primary_payment_type
FROM {{raw_payments}}
GROUP BY order_id""",
}
