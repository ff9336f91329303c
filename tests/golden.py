"""A hand-worked micro warehouse: invented rows (made up for the tests) whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ordermart.schemas import raw_schema
from ordermart.sources.raw import RawTables


def ts(s: str | None):
    return dt.datetime.fromisoformat(s) if s else None


ORDERS = [
    ("o1", "c1", "delivered", "2018-01-30 23:00:00", "2018-01-30 23:30:00", "2018-01-31 09:00:00", "2018-02-01 01:00:00", "2018-02-10 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-31 10:00:00", "2018-01-31 11:00:00", "2018-02-01 09:00:00", "2018-02-05 09:00:00", "2018-02-05 00:00:00"),
    ("o3", "c3", "delivered", "2018-02-01 08:00:00", "2018-02-01 09:00:00", "2018-02-02 09:00:00", None, "2018-02-20 00:00:00"),
    ("o4", "c4", "canceled", "2018-02-02 12:00:00", None, None, None, "2018-02-20 00:00:00"),
    ("o5", "c5", "delivered", "2018-02-03 12:00:00", "2018-02-03 13:00:00", "2018-02-05 09:00:00", "2018-02-13 12:00:00", None),
    ("o6", "c6", "unavailable", "2018-02-05 09:00:00", None, None, None, "2018-02-25 00:00:00"),
    ("o7", "c7", "delivered", "2018-02-04 15:00:00", "2018-02-04 16:00:00", "2018-02-05 09:00:00", "2018-02-08 15:00:00", "2018-02-15 00:00:00"),
    ("o8", "c8", "delivered", "2018-02-04 18:00:00", "2018-02-04 19:00:00", "2018-02-06 09:00:00", "2018-02-11 10:00:00", "2018-02-11 10:00:00"),
]

ITEMS = [
    ("o1", 1, "p1", "s1", "2018-02-03 00:00:00", 100.00, 10.00),
    ("o1", 2, "p2", "s1", "2018-02-03 00:00:00", 50.00, 5.00),
    ("o2", 1, "p1", "s2", "2018-02-04 00:00:00", 80.00, 8.50),
    ("o3", 1, "p3", "s2", "2018-02-05 00:00:00", 20.00, 2.00),
    ("o4", 1, "p1", "s1", "2018-02-06 00:00:00", 999.00, 9.00),
    ("o5", 1, "p9", "s3", "2018-02-07 00:00:00", 30.00, 3.00),
    ("o7", 1, "p2", "s1", "2018-02-08 00:00:00", 40.00, 4.00),
    ("o7", 2, "p2", "s1", "2018-02-08 00:00:00", 40.00, 4.00),
    ("o8", 1, "p1", "s2", "2018-02-08 00:00:00", 60.00, 6.00),
]

CUSTOMERS = [
    ("c1", "u1", "01037", "sao paulo", "sp"),
    ("c2", "u1", "01037", "sao paulo", "SP"),
    ("c3", "u1", "20010", "rio de janeiro", "RJ"),
    ("c4", "u2", "30110", "belo horizonte", "MG"),
    ("c5", "u2", "80010", "curitiba", "PR"),
    ("c6", "u3", "20010", "rio de janeiro", "RJ"),
    ("c7", "u4", "01310", "sao paulo", "SP"),
    ("c8", "u5", "24020", "niteroi", "RJ"),
]

PRODUCTS = [
    ("p1", "beleza", 40, 300, 2, 250, 16, 10, 14),
    ("p2", "jogos", 35, 500, 1, 900, 30, 8, 20),
    ("p3", None, None, None, None, None, None, None, None),
]

PAYMENTS = [
    ("o1", 1, "credit_card", 3, 140.00),
    ("o1", 2, "voucher", 1, 25.00),
    ("o2", 1, "voucher", 1, 44.25),
    ("o2", 2, "boleto", 1, 44.25),
    ("o3", 1, "credit_card", 1, 22.00),
    ("o4", 1, "credit_card", 10, 1008.00),
    ("o6", 1, "boleto", 1, 15.00),
    ("o7", 1, "debit_card", 1, 88.00),
    ("o8", 1, "credit_card", 2, 66.00),
]

TRANSLATION = [("beleza", "beauty"), ("livros", "books")]


def _orders(rows):
    return [(a, b, c, ts(d), ts(e), ts(f), ts(g), ts(h)) for a, b, c, d, e, f, g, h in rows]


def _items(rows):
    return [(a, b, c, d, ts(e), f, g) for a, b, c, d, e, f, g in rows]


def raw_tables(
    spark: SparkSession,
    orders=None,
    items=None,
    customers=None,
    products=None,
    payments=None,
    translation=None,
) -> RawTables:
    """The fixture as raw DataFrames; pass a list to replace one table (for mutations)."""

    def df(table, rows):
        return spark.createDataFrame(rows, raw_schema(table))

    return RawTables(
        orders=df("raw_orders", _orders(ORDERS if orders is None else orders)),
        order_items=df("raw_order_items", _items(ITEMS if items is None else items)),
        customers=df("raw_customers", CUSTOMERS if customers is None else customers),
        products=df("raw_products", PRODUCTS if products is None else products),
        payments=df("raw_payments", PAYMENTS if payments is None else payments),
        category_translation=df("raw_category_translation", TRANSLATION if translation is None else translation),
    )
