"""Randomly generated raw tables (made up for the test, full of odd rows) checked against the reference SQL."""

import datetime as dt

import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oracle import diff, normalized
from ordermart.operators import analytics, kpis
from ordermart.plans.models import MODEL_SQL, Models, standalone_sql
from ordermart.schemas import RAW_TABLES, raw_schema
from ordermart.sources.raw import RawTables

ORDER_IDS = [f"o{i}" for i in range(8)]
CUSTOMER_IDS = [f"c{i}" for i in range(8)]
PRODUCTS = ["p1", "p2", "p3", "p9"]
STATUSES = ["delivered", "delivered", "delivered", "shipped", "canceled", "Delivered", "delivered ", None]
BASE = dt.datetime(2022, 1, 30, 0, 0, 0)


def moments():
    return st.one_of(st.none(), st.integers(0, 24 * 45).map(lambda h: BASE + dt.timedelta(hours=h, minutes=h % 7 * 13)))


def cents():
    return st.one_of(st.none(), st.integers(-200, 20000).map(lambda c: c / 100.0))


orders = st.lists(
    st.tuples(
        st.sampled_from(ORDER_IDS), st.sampled_from(CUSTOMER_IDS), st.sampled_from(STATUSES),
        st.integers(0, 24 * 40).map(lambda h: BASE + dt.timedelta(hours=h)), moments(), moments(), moments(),
        st.one_of(st.none(), st.integers(0, 50).map(lambda d: dt.datetime(2022, 2, 1) + dt.timedelta(days=d))),
    ),
    min_size=4,
    max_size=12,
)
items = st.lists(
    st.tuples(
        st.sampled_from(ORDER_IDS + ["o99"]), st.integers(1, 3), st.sampled_from(PRODUCTS), st.sampled_from(["s1", "s2"]),
        st.just(BASE), cents(), cents(),
    ),
    min_size=4,
    max_size=16,
)
customers = st.lists(
    st.tuples(
        st.sampled_from(CUSTOMER_IDS), st.sampled_from(["u1", "u2", "u3"]), st.just("01037"),
        st.sampled_from(["sao paulo", "são paulo", "rio ", "x"]), st.sampled_from(["sp", "SP", "RJ", None]),
    ),
    min_size=3,
    max_size=10,
)
products = st.lists(
    st.tuples(
        st.sampled_from(PRODUCTS[:3]), st.sampled_from(["beleza", "jogos", "livros ", None]),
        st.none(), st.none(), st.none(), st.one_of(st.none(), st.integers(0, 20000)),
        st.none(), st.none(), st.none(),
    ),
    max_size=4,
    unique_by=lambda r: r[0],
)
payments = st.lists(
    st.tuples(
        st.sampled_from(ORDER_IDS), st.integers(1, 3), st.sampled_from(["boleto", "voucher", "credit_card"]),
        st.integers(0, 10), st.sampled_from([0.0, 10.0, 10.0, 25.5, 99.99]),
    ),
    min_size=3,
    max_size=12,
)
TRANSLATION = [("beleza", "beauty"), ("livros", "books")]

CHECKED = dict(MODEL_SQL)
CHECKED.update(
    {
        "headline_metrics": kpis.HEADLINE_METRICS_SQL,
        "dashboard_kpis": kpis.DASHBOARD_KPIS_SQL,
        "seller_performance": analytics.SELLER_PERFORMANCE_SQL,
        "payment_item_mismatch": analytics.PAYMENT_ITEM_MISMATCH_SQL,
        "top_products_per_category": analytics.TOP_PRODUCTS_PER_CATEGORY_SQL,
    }
)


def spark_result(m: Models, name: str):
    if name == "seller_performance":
        return analytics.seller_performance(m.fct_order_items)
    if name == "payment_item_mismatch":
        return analytics.payment_item_mismatch(m.stg_order_items, m.stg_payments)
    if name == "top_products_per_category":
        return analytics.top_products_per_category(m.fct_order_items, m.dim_products)
    return m.get(name) if name in MODEL_SQL else getattr(m, name)


@pytest.fixture(scope="module")
def spark_session(spark):
    return spark


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(orders=orders, items=items, customers=customers, products=products, payments=payments)
def test_random_tables_match_reference_sql(spark_session, orders, items, customers, products, payments):
    spark = spark_session
    rows = {
        "raw_orders": orders,
        "raw_order_items": items,
        "raw_customers": customers,
        "raw_products": products,
        "raw_payments": payments,
        "raw_category_translation": TRANSLATION,
    }
    frames = {t: spark.createDataFrame(r, raw_schema(t)) for t, r in rows.items()}
    m = Models(RawTables(*[frames[t] for t in RAW_TABLES.values()]))
    con = duckdb.connect()
    for t, r in rows.items():
        names = [f.name for f in raw_schema(t).fields]
        table = pa.Table.from_pylist([dict(zip(names, row)) for row in r], schema=_arrow_schema(t))
        con.register(t, table)
    for name, sql in CHECKED.items():
        got = [tuple(x) for x in spark_result(m, name).collect()]
        want = con.execute(standalone_sql(sql)).fetchall()
        assert normalized(got) == normalized(want), f"{name}\n{diff(got, want)}"
    con.close()


def _arrow_schema(table: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "timestamp_ntz": pa.timestamp("us")}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in raw_schema(table).fields])
