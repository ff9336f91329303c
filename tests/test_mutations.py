"""Each check must trip on the fault it exists for, applied to the hand-worked fixture one at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from golden import raw_tables
from ordermart.operators import quality
from ordermart.plans.models import ALL_MODELS, Models
from ordermart.schemas import ORDER_STATUSES


def suite(m):
    return {(r.table_name, r.check_name, r.column_name): r for r in quality.run_checks({n: m.get(n) for n in ALL_MODELS}).collect()}


def failing(m):
    return {k for k, r in suite(m).items() if r.status != "pass"}


BASE = {("stg_orders", "delivered_has_delivery_date", None)}


def test_repeated_order_trips_unique(spark):
    m = Models(raw_tables(spark, orders=golden.ORDERS + [golden.ORDERS[0]]))
    assert ("stg_orders", "unique", "order_id") in failing(m)
    assert quality.dq_unique(m.stg_orders, "order_id").collect()[0].n_rows == 2


def test_blank_price_trips_not_null_only(spark):
    items = [golden.ITEMS[0][:5] + (None, golden.ITEMS[0][6])] + golden.ITEMS[1:]
    m = Models(raw_tables(spark, items=items))
    bad = failing(m)
    assert ("stg_order_items", "not_null", "item_price") in bad
    assert ("stg_order_items", "no_negative_prices", None) not in bad
    assert quality.dq_not_null(m.stg_order_items, "item_price").count() == 1


def test_unknown_status_trips_accepted_values_and_null_trips_not_null(spark):
    lost = [golden.ORDERS[0][:2] + ("lost",) + golden.ORDERS[0][3:]] + golden.ORDERS[1:]
    m = Models(raw_tables(spark, orders=lost))
    assert ("stg_orders", "accepted_values", "order_status") in failing(m)
    gone = [golden.ORDERS[0][:2] + (None,) + golden.ORDERS[0][3:]] + golden.ORDERS[1:]
    bad = failing(Models(raw_tables(spark, orders=gone)))
    assert ("stg_orders", "not_null", "order_status") in bad
    assert ("stg_orders", "accepted_values", "order_status") not in bad
    assert quality.dq_accepted_values(m.stg_orders, "order_status", ORDER_STATUSES).collect()[0].order_status == "lost"


def test_negative_freight_trips_non_negative(spark):
    items = [golden.ITEMS[0][:6] + (-1.0,)] + golden.ITEMS[1:]
    m = Models(raw_tables(spark, items=items))
    assert ("stg_order_items", "no_negative_prices", None) in failing(m)
    assert quality.dq_non_negative(m.stg_order_items, ["item_price", "freight_value"]).count() == 1


def test_missing_customer_trips_state_not_null(spark):
    customers = [c for c in golden.CUSTOMERS if c[0] != "c7"]
    m = Models(raw_tables(spark, customers=customers))
    assert ("mart_delivery_performance", "not_null", "customer_state") in failing(m)


def test_item_of_unknown_order_is_an_orphan(spark):
    items = golden.ITEMS + [("o99", 1, "p1", "s1", "2018-02-08 00:00:00", 10.0, 1.0)]
    m = Models(raw_tables(spark, items=items))
    orphans = quality.dq_orphans(m.stg_order_items, m.stg_orders, "order_id").collect()
    assert [r.order_id for r in orphans] == ["o99"]
    # The fact's inner join hides it.
    assert quality.dq_orphans(m.fct_order_items, m.stg_orders, "order_id").count() == 0


def test_null_key_is_an_orphan(spark):
    m = Models(raw_tables(spark))
    child = m.stg_order_items.withColumn("product_id", F.when(F.col("product_id") == "p9", None).otherwise(F.col("product_id")))
    assert quality.dq_orphans(child, m.raw.products, "product_id").count() == 1


def test_repeated_mart_row_trips_reconcile_and_cardinality(spark):
    m = Models(raw_tables(spark))
    mart = m.mart_monthly_revenue
    doubled = mart.unionByName(mart.limit(1))
    (rec,) = quality.dq_reconcile(doubled, m.fct_order_items).collect()
    assert rec.passed is False
    (ok,) = quality.dq_reconcile(mart, m.fct_order_items).collect()
    assert ok.passed is True
    (card,) = quality.dq_key_cardinality([("mart_monthly_revenue", doubled, "order_month")]).collect()
    assert card.passed is False and card.n_rows == 3 and card.n_distinct == 2


def test_out_of_range_late_share_trips_range(spark):
    m = Models(raw_tables(spark))
    bad = m.mart_delivery_performance.withColumn(
        "pct_late_deliveries", F.when(F.col("customer_state") == "SP", F.lit(101.0)).otherwise(F.col("pct_late_deliveries"))
    )
    assert quality.dq_range(m.mart_delivery_performance, quality.LATE_SHARE_BOUNDS).count() == 0
    assert [r.customer_state for r in quality.dq_range(bad, quality.LATE_SHARE_BOUNDS).collect()] == ["SP"]
    nulls = m.mart_monthly_revenue.withColumn("avg_order_value", F.lit(None).cast("double"))
    assert quality.dq_range(nulls, quality.MONTHLY_REVENUE_BOUNDS).count() == 2


def test_missing_or_empty_table_trips_volume(spark):
    m = Models(raw_tables(spark, payments=[]))
    tables = m.raw.by_table_name()
    tables.pop("raw_products")
    got = {
        r.table_name: r
        for r in quality.dq_table_volume(spark, tables.get, {t: 0 for t in list(tables) + ["raw_products"]}).collect()
    }
    assert got["raw_products"].table_exists is False and got["raw_products"].n_rows is None
    assert got["raw_payments"].passed is False and got["raw_payments"].n_rows == 0
    assert got["raw_orders"].passed is True


def test_changed_price_after_export_trips_drift(spark):
    saved = Models(raw_tables(spark)).headline_metrics
    items = [golden.ITEMS[0][:5] + (101.0, golden.ITEMS[0][6])] + golden.ITEMS[1:]
    fresh = Models(raw_tables(spark, items=items)).headline_metrics
    (same,) = quality.dq_export_drift(saved, saved).collect()
    assert same.passed is True
    (drift,) = quality.dq_export_drift(saved, fresh).collect()
    assert drift.passed is False and drift.saved_total_revenue == 462.5 and drift.fresh_total_revenue == 463.5


@pytest.mark.parametrize("hour", [0, 23])
def test_day_boundaries_count_calendar_days(spark, hour):
    orders = [
        ("x1", "c1", "delivered", f"2018-03-01 {hour:02d}:59:59", None, None, "2018-03-02 00:00:01", "2018-03-02 00:00:00")
    ]
    m = Models(raw_tables(spark, orders=orders, items=[("x1", 1, "p1", "s1", "2018-03-02 00:00:00", 1.0, 1.0)]))
    (row,) = m.fct_order_items.collect()
    assert row.delivery_days == 1
    assert row.is_late_delivery is True
    assert row.order_month == dt.date(2018, 3, 1)
