"""Plan shape: filters and column pruning reach the scan, no Python UDFs, results independent of layout."""

import contextlib
import io
import re

from ordermart import jobs
from ordermart.plans.models import Models
from ordermart.sources.raw import RawTables, read_raw


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_evaluation_in_any_query(spark, sf001):
    m = jobs.models(spark, sf001)
    for name in ["fct_order_items", "mart_monthly_revenue", "mart_category_performance", "dim_customers", "stg_payments"]:
        text = plan(m.get(name))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_scans_read_only_needed_columns(spark, sf001):
    m = jobs.models(spark, sf001)
    text = plan(m.mart_monthly_revenue)
    # The monthly mart never reads the lines' seller or the payment type.
    assert "seller_id" not in text
    assert "PushedFilters" in text


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sf001):
    raw = read_raw(spark, sf001)
    base = sorted(map(tuple, Models(raw).mart_delivery_performance.collect()))
    shuffled = RawTables(*[df.repartition(5) for df in (
        raw.orders, raw.order_items, raw.customers, raw.products, raw.payments, raw.category_translation
    )])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        other = sorted(map(tuple, Models(shuffled).mart_delivery_performance.collect()))
        monthly = sorted(map(tuple, Models(shuffled).mart_monthly_revenue.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert base == other
    assert monthly == sorted(map(tuple, Models(raw).mart_monthly_revenue.collect()))


def test_monthly_revenue_equals_category_revenue_plus_freight(spark, sf001):
    m = jobs.models(spark, sf001)
    monthly = m.mart_monthly_revenue.agg({"total_revenue": "sum"}).first()[0]
    category = m.mart_category_performance.agg({"total_revenue": "sum"}).first()[0]
    freight = m.fct_order_items.where("order_status = 'delivered'").agg({"freight_value": "sum"}).first()[0]
    assert monthly == category + freight


def test_marts_over_the_published_fact_skip_the_order_shuffle(spark, sf001, scratch):
    from ordermart.operators import marts
    from ordermart.plans import build

    layout = build.WarehouseLayout(location=scratch, raw="raw_p", staging="staging_p", marts="marts_p", fact_buckets=4)
    build.publish_models(spark, read_raw(spark, sf001), layout, check_staging=False, check_marts=False)
    fact = spark.table("marts_p.fct_order_items")
    for df in (marts.mart_monthly_revenue(fact), marts.mart_delivery_performance(fact)):
        text = plan(df)
        # One exchange only: the small final shuffle on the month or state.
        assert len(re.findall(r"[+:]- Exchange", text)) == 1, text
        assert "Bucketed: true" in text


def test_windowed_reports_never_gather_into_one_partition(spark, sf001):
    from ordermart.operators import analytics

    m = jobs.models(spark, sf001)
    for df in (
        analytics.top_products_per_category(m.fct_order_items, m.dim_products),
        analytics.category_monthly_revenue(m.fct_order_items, m.dim_products),
        analytics.rolling_revenue_3m(m.mart_monthly_revenue),
    ):
        text = plan(df)
        assert "SinglePartition" not in text, text


def test_distinct_counts_never_expand_the_input(spark, sf001):
    from ordermart.operators import analytics, quality
    from ordermart.plans.models import ALL_MODELS

    m = jobs.models(spark, sf001)
    for df in (
        m.mart_category_performance,
        analytics.customer_order_history(m.fct_order_items),
        analytics.seller_performance(m.fct_order_items),
        analytics.revenue_by_state_month(m.fct_order_items),
        quality.run_checks({n: m.get(n) for n in ALL_MODELS}),
    ):
        assert "Expand" not in plan(df)
