"""Every query with reference SQL, compared row for row with DuckDB over the same Parquet tables."""

import pytest

from oracle import diff, duckdb_rows, normalized
from ordermart import jobs
from ordermart.operators import allocation, analytics, history, kpis, monitoring, quality, reviews
from ordermart.plans import build
from ordermart.plans.models import MODEL_SQL, standalone_sql
from ordermart.streaming import orders as stream_orders

ORACLE = {name: standalone_sql(sql) for name, sql in MODEL_SQL.items()}
ORACLE.update(
    {
        "headline_metrics": standalone_sql(kpis.HEADLINE_METRICS_SQL),
        "dashboard_kpis": standalone_sql(kpis.DASHBOARD_KPIS_SQL),
        "monthly_trend": standalone_sql(kpis.MONTHLY_TREND_SQL),
        "top_categories": standalone_sql(kpis.TOP_CATEGORIES_SQL),
        "delivery_by_state": standalone_sql(kpis.DELIVERY_BY_STATE_SQL),
        "dq_not_null": standalone_sql(quality.DQ_NOT_NULL_SQL),
        "dq_unique": standalone_sql(quality.DQ_UNIQUE_SQL),
        "dq_accepted_values": standalone_sql(quality.DQ_ACCEPTED_VALUES_SQL),
        "dq_non_negative": standalone_sql(quality.DQ_NON_NEGATIVE_SQL),
        "dq_required_when": standalone_sql(quality.DQ_REQUIRED_WHEN_SQL),
        "dq_orphans": standalone_sql(quality.DQ_ORPHANS_SQL),
        "dq_reconcile": standalone_sql(quality.DQ_RECONCILE_SQL),
        "dq_range": standalone_sql(quality.DQ_RANGE_SQL),
        "dq_key_cardinality": standalone_sql(quality.DQ_KEY_CARDINALITY_SQL),
        "dq_table_volume": quality.DQ_TABLE_VOLUME_SQL,
        "dq_suite": standalone_sql(quality.DQ_SUITE_SQL),
        "metrics_json_export": standalone_sql(kpis.HEADLINE_METRICS_SQL),
        "warehouse_publish": standalone_sql(build.WAREHOUSE_PUBLISH_SQL),
        "streaming_order_dedup": stream_orders.STREAMING_ORDER_DEDUP_SQL,
        "streaming_status_counts": stream_orders.STREAMING_STATUS_COUNTS_SQL,
        "streaming_monthly_revenue": standalone_sql(MODEL_SQL["mart_monthly_revenue"]),
        "streaming_delivery_performance": standalone_sql(MODEL_SQL["mart_delivery_performance"]),
    }
)
for _name in [
    "customer_order_history",
    "repeat_customer_cohorts",
    "customer_location_changes",
    "payment_type_mix",
    "installment_profile",
    "payment_item_mismatch",
    "order_status_by_month",
    "delivery_days_histogram",
    "estimate_error_by_state",
    "seller_late_dispatch",
    "approval_latency_by_month",
    "orders_without_items",
    "duplicate_raw_rows",
    "revenue_by_state_month",
    "seller_performance",
    "top_products_per_category",
    "category_monthly_revenue",
    "rolling_revenue_3m",
    "daily_order_volume",
    "weekday_revenue",
    "product_size_freight",
    "freight_ratio_by_state",
]:
    ORACLE[_name] = standalone_sql(getattr(analytics, f"{_name.upper()}_SQL"))

for _module, _names in {
    history: ["seller_record_at_purchase", "dim_customers_history", "open_order_backlog"],
    reviews: ["mart_customer_satisfaction", "review_score_by_delay"],
    monitoring: ["dq_distribution_shift", "dq_source_freshness"],
    allocation: ["payment_allocation"],
}.items():
    for _name in _names:
        ORACLE[_name] = standalone_sql(getattr(_module, f"{_name.upper()}_SQL"))

STREAMING = {name for name in ORACLE if name.startswith("streaming_")}


def check(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(ORACLE[name], folder)
    assert df.columns == cols
    assert normalized(got) == normalized(want), diff(got, want)


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql_on_small_tables(spark, sf001, name):
    check(spark, name, sf001)


@pytest.mark.parametrize("name", sorted(set(ORACLE) - STREAMING))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    check(spark, name, odd)
