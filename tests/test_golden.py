"""The hand-worked fixture: every model and KPI against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from golden import raw_tables
from ordermart.operators import kpis, quality
from ordermart.plans.models import ALL_MODELS, Models


@pytest.fixture(scope="module")
def m(spark):
    return Models(raw_tables(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stg_payments(m):
    got = {r[0]: r[1:] for r in rows(m.stg_payments)}
    assert len(got) == 7
    assert got["o1"] == (Decimal("165.00"), 3, 2, "credit_card")
    # Two equal payments: the smaller type wins.
    assert got["o2"] == (Decimal("88.50"), 1, 2, "boleto")


def test_dim_customers(m):
    got = sorted(rows(m.dim_customers))
    assert got == [
        ("u1", "SP", "sao paulo", 3),
        ("u2", "MG", "belo horizonte", 2),
        ("u3", "RJ", "rio de janeiro", 1),
        ("u4", "SP", "sao paulo", 1),
        ("u5", "RJ", "niteroi", 1),
    ]


def test_dim_products(m):
    got = {r["product_id"]: r["category_english"] for r in m.dim_products.collect()}
    assert got == {"p1": "beauty", "p2": "jogos", "p3": "unknown"}


def test_dim_date(m):
    got = m.dim_date.orderBy("date_day").collect()
    assert [r.date_day for r in got] == [dt.date(2018, 1, 30) + dt.timedelta(days=i) for i in range(7)]
    assert [r.day_of_week for r in got] == [2, 3, 4, 5, 6, 0, 1]
    assert [r.date_day for r in got if r.is_weekend] == [dt.date(2018, 2, 3), dt.date(2018, 2, 4)]
    assert got[0].month_name == "January" and got[0].year_month == "2018-01"


def test_fct_order_items(m):
    fct = m.fct_order_items.collect()
    assert len(fct) == 9
    days = {r.order_id: r.delivery_days for r in fct}
    assert {k: days[k] for k in ["o1", "o2", "o5", "o7", "o8"]} == {"o1": 2, "o2": 5, "o5": 10, "o7": 4, "o8": 7}
    late = {r.order_id for r in fct if r.is_late_delivery}
    assert late == {"o2"}
    assert {r.order_id: r.is_late_delivery for r in fct}["o5"] is None


def test_marts(m):
    assert sorted(rows(m.mart_monthly_revenue)) == [
        (dt.date(2018, 1, 1), 2, Decimal("253.50"), 126.75),
        (dt.date(2018, 2, 1), 4, Decimal("209.00"), 52.25),
    ]
    assert sorted(rows(m.mart_category_performance)) == [
        ("beauty", 3, 3, Decimal("240.00"), 80.0),
        ("jogos", 3, 2, Decimal("130.00"), 43.33),
        ("unknown", 2, 2, Decimal("50.00"), 25.0),
    ]
    assert sorted(rows(m.mart_delivery_performance)) == [
        ("PR", 1, 10.0, 0.0),
        ("RJ", 1, 7.0, 0.0),
        ("SP", 3, 3.7, 33.33),
    ]


def test_headline_metrics(m):
    (got,) = rows(m.headline_metrics)
    # The true mean delivery time is 5.6 days; 5.62 comes from weighting rounded values.
    assert got == (462.5, 6, 77.08, "beauty", 240.0, 5.62, 20.0, 2, 3, 5)


def test_dashboard_kpis(m):
    (got,) = rows(m.dashboard_kpis)
    assert got == (Decimal("462.50"), 6, 5, 11.11)


def test_serving_order(m):
    assert [r.order_month for r in kpis.monthly_trend(m.mart_monthly_revenue).collect()] == [
        dt.date(2018, 1, 1),
        dt.date(2018, 2, 1),
    ]
    assert [r.category for r in kpis.top_categories(m.mart_category_performance, 2).collect()] == ["beauty", "jogos"]
    assert [r.customer_state for r in kpis.delivery_by_state(m.mart_delivery_performance).collect()] == [
        "SP",
        "PR",
        "RJ",
    ]


def test_suite_passes_with_one_warning(m):
    results = rows(quality.run_checks({name: m.get(name) for name in ALL_MODELS}))
    assert len(results) == 34
    statuses = [r[5] for r in results]
    assert statuses.count("pass") == 33
    (warn,) = [r for r in results if r[5] != "pass"]
    assert warn[:5] == ("stg_orders", "delivered_has_delivery_date", None, "warn", 1)


def test_empty_input_keeps_one_kpi_row(spark):
    empty = Models(raw_tables(spark, orders=[], items=[], customers=[], products=[], payments=[], translation=[]))
    for name in ALL_MODELS:
        assert empty.get(name).count() == 0, name
    (h,) = rows(empty.headline_metrics)
    assert h == (None, None, None, None, None, None, None, 0, 0, 0)
    (d,) = rows(empty.dashboard_kpis)
    assert d == (None, None, 0, None)
