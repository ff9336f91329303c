"""Declared types of the six raw extracts and the keys that identify their rows.

Raw files are read with these declared types instead of inferred ones, so a zip
prefix such as ``01037`` stays text and timestamps stay wall-clock values
without a zone.  Columns are selected by name, which makes the readers immune
to column order and to extra columns in an extract.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Logical source names (as a load manifest lists them) and their raw table names.
RAW_TABLES = {
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "customers": "raw_customers",
    "products": "raw_products",
    "payments": "raw_payments",
    "category_translation": "raw_category_translation",
}

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

RAW_COLUMNS = {
    "raw_orders": [
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ],
    "raw_order_items": [
        ("order_id", _S),
        ("order_item_id", _L),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _D),
        ("freight_value", _D),
    ],
    "raw_customers": [
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ],
    "raw_products": [
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _L),
        ("product_description_length", _L),
        ("product_photos_qty", _L),
        ("product_weight_g", _L),
        ("product_length_cm", _L),
        ("product_height_cm", _L),
        ("product_width_cm", _L),
    ],
    "raw_payments": [
        ("order_id", _S),
        ("payment_sequential", _L),
        ("payment_type", _S),
        ("payment_installments", _L),
        ("payment_value", _D),
    ],
    "raw_category_translation": [
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ],
    # Read by reports only; the warehouse load does not need them.
    "raw_order_arrivals": [
        ("order_id", _S),
        ("extracted_at", _TS),
        ("order_purchase_timestamp", _TS),
    ],
    "raw_order_reviews": [
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _L),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ],
}

# Columns that identify a row of each raw table; equal keys mean a re-extracted copy.
RAW_KEYS = {
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_id", "order_item_id"],
    "raw_customers": ["customer_id"],
    "raw_products": ["product_id"],
    "raw_payments": ["order_id", "payment_sequential"],
    "raw_category_translation": ["product_category_name"],
}

# The eight order statuses the source system may emit.
ORDER_STATUSES = [
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
]

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "unknown"


def raw_schema(table: str) -> T.StructType:
    """The declared StructType of a raw table; every column is nullable on read."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in RAW_COLUMNS[table]])


def raw_columns(table: str) -> list[str]:
    """Declared column names of a raw table, in order."""
    return [name for name, _ in RAW_COLUMNS[table]]
