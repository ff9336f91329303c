"""One job per named query: each takes a session and the folder holding the raw
extracts (``raw_<name>.parquet``) and returns the query's result as a lazy
DataFrame.  These are the entry points a scheduler or notebook calls; the work
itself lives in ``operators``, ``plans``, ``sources`` and ``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import allocation, analytics, history, kpis, learning, monitoring, quality, quarantine, reviews
from ordermart.operators.marts import delivered
from ordermart.plans import build, standing
from ordermart.plans.models import STAGING_MODELS, Models
from ordermart.schemas import DELIVERED, ORDER_STATUSES
from ordermart.session import checkpoint_root, configure, scratch_path
from ordermart.sources import catalog
from ordermart.sources.raw import read_raw, read_raw_table
from ordermart.streaming import marts as stream_marts
from ordermart.streaming import orders as stream_orders
from ordermart.streaming import sources as stream_sources


def models(spark: SparkSession, source_dir: str) -> Models:
    """The warehouse model graph over the raw extracts in ``source_dir``."""
    configure(spark)
    return Models(read_raw(spark, source_dir))


# What the three marts read of the fact.
MART_COLUMNS = [
    "order_id",
    "order_month",
    "order_status",
    "product_id",
    "item_price",
    "item_total_value",
    "customer_state",
    "delivery_days",
    "is_late_delivery",
]


def models_over_written_fact(spark: SparkSession, source_dir: str) -> Models:
    """The model graph over a written copy of what its marts read of the fact, for jobs that read several marts.

    The largest join then runs once.  Only delivered lines are written, as the marts read no others.
    """
    graph = models(spark, source_dir)
    fact, path = delivered(graph.fct_order_items).select(*MART_COLUMNS), scratch_path(spark, "fact")
    fact.write.parquet(path)
    return graph.replace("fct_order_items", spark.read.schema(fact.schema).parquet(path))


# Staging views (published in schema staging) and models (written as tables in schema marts)


def _view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Publish a staging view over the extract files (no copy) and read it."""
    configure(spark)
    return build.publish_file_views(spark, source_dir, warehouse_layout(spark), [name]).get(name)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Compute a dimension, the fact or a mart from the raw files, write its table, and read it."""
    return build.publish_model(spark, models(spark, source_dir), name, warehouse_layout(spark))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders, published as view staging.stg_orders."""
    return _view(spark, source_dir, "stg_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines, published as view staging.stg_order_items."""
    return _view(spark, source_dir, "stg_order_items")


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records with upper-cased state, published as view staging.stg_customers."""
    return _view(spark, source_dir, "stg_customers")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with an English category, published as view staging.stg_products."""
    return _view(spark, source_dir, "stg_products")


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order payment summary, published as view staging.stg_payments."""
    return _view(spark, source_dir, "stg_payments")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension, written as table marts.dim_customers."""
    return _table(spark, source_dir, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension, written as table marts.dim_products."""
    return _table(spark, source_dir, "dim_products")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension, written as table marts.dim_date."""
    return _table(spark, source_dir, "dim_date")


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item fact, written as table marts.fct_order_items (bucketed on order_id)."""
    return _table(spark, source_dir, "fct_order_items")


def mart_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered revenue, written as table marts.mart_monthly_revenue."""
    return _table(spark, source_dir, "mart_monthly_revenue")


def mart_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category performance, written as table marts.mart_category_performance."""
    return _table(spark, source_dir, "mart_category_performance")


def mart_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery performance per state, written as table marts.mart_delivery_performance."""
    return _table(spark, source_dir, "mart_delivery_performance")


# KPIs and dashboard datasets


def headline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten headline KPIs: revenue, orders, order value, top category, weighted delivery figures, counts."""
    return models_over_written_fact(spark, source_dir).headline_metrics


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard KPI row: delivered revenue and orders, people, and the unweighted mean of state late rates."""
    return models_over_written_fact(spark, source_dir).dashboard_kpis


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, orders and average order value in month order."""
    return kpis.monthly_trend(models(spark, source_dir).mart_monthly_revenue)


def top_categories(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n categories with the highest delivered item revenue (default 10)."""
    return kpis.top_categories(models(spark, source_dir).mart_category_performance, n)


def delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery performance per state, busiest state first."""
    return kpis.delivery_by_state(models(spark, source_dir).mart_delivery_performance)


# Data-quality checks


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without a price."""
    return quality.dq_not_null(models(spark, source_dir).stg_order_items, "item_price")


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids carried by more than one staged order row."""
    return quality.dq_unique(models(spark, source_dir).stg_orders, "order_id")


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses outside the eight the source system may emit."""
    return quality.dq_accepted_values(models(spark, source_dir).stg_orders, "order_status", ORDER_STATUSES)


def dq_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a negative price or freight."""
    return quality.dq_non_negative(models(spark, source_dir).stg_order_items, ["item_price", "freight_value"])


def dq_required_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders without a customer delivery timestamp (a warning, not an error)."""
    return quality.dq_required_when(
        models(spark, source_dir).stg_orders,
        F.col("order_status") == F.lit(DELIVERED),
        "order_delivered_customer_ts",
    )


def dq_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines naming a product that the product catalog lacks."""
    m = models(spark, source_dir)
    return quality.dq_orphans(m.stg_order_items, m.raw.products, "product_id")


def dq_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mart revenue against revenue recomputed from the fact."""
    m = models(spark, source_dir)
    return quality.dq_reconcile(m.mart_monthly_revenue, m.fct_order_items)


def dq_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mart rows outside their declared bounds."""
    return quality.dq_range(models(spark, source_dir).mart_monthly_revenue, quality.MONTHLY_REVENUE_BOUNDS)


def dq_key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key checks on the customer dimension and the category mart."""
    m = models(spark, source_dir)
    return quality.dq_key_cardinality(
        [
            ("dim_customers", m.dim_customers, "customer_unique_id"),
            ("mart_category_performance", m.mart_category_performance, "category"),
        ]
    )


def dq_table_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw extract must exist and exceed its row floor."""
    configure(spark)
    return quality.dq_table_volume(spark, quality.folder_locator(spark, source_dir))


def dq_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 34 declared checks: staging first; marts are published only when no staging check errs."""
    configure(spark)
    layout = warehouse_layout(spark)
    staged = build.publish_file_views(spark, source_dir, layout, STAGING_MODELS)
    return build.checks_then_marts(spark, staged, layout)


# Further analyses


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: delivered orders, first and last purchase, revenue and states ordered from."""
    return analytics.customer_order_history(models(spark, source_dir).fct_order_items)


def repeat_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and how many of each buy again in later months."""
    return analytics.repeat_customer_cohorts(models(spark, source_dir).fct_order_items)


def customer_location_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose customer records carry two or more (state, city) locations."""
    return analytics.customer_location_changes(models(spark, source_dir).stg_customers)


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment type: rows, orders, amount paid and mean instalments."""
    return analytics.payment_type_mix(models(spark, source_dir).raw.payments)


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and amount paid per largest instalment count of the order."""
    return analytics.installment_profile(models(spark, source_dir).stg_payments)


def payment_item_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from item prices plus freight, or lack one side."""
    m = models(spark, source_dir)
    return analytics.payment_item_mismatch(m.stg_order_items, m.stg_payments)


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and rows per purchase month and stored status."""
    return analytics.order_status_by_month(models(spark, source_dir).raw.orders)


def delivery_days_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders per customer state and delivery days."""
    return analytics.delivery_days_histogram(models(spark, source_dir).fct_order_items)


def estimate_error_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: days delivered before (or after) the promised date."""
    return analytics.estimate_error_by_state(models(spark, source_dir).fct_order_items)


def seller_late_dispatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: lines handed to the carrier, and how many after the shipping limit."""
    m = models(spark, source_dir)
    return analytics.seller_late_dispatch(m.stg_order_items, m.stg_orders)


def approval_latency_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: how long payment approval takes."""
    return analytics.approval_latency_by_month(models(spark, source_dir).raw.orders)


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no line item, which vanish from the fact and the revenue marts."""
    m = models(spark, source_dir)
    return analytics.orders_without_items(m.raw.orders, m.raw.order_items)


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows, exact repeats and key values carried by several rows."""
    return analytics.duplicate_raw_rows(models(spark, source_dir).raw.by_table_name())


def revenue_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and revenue per customer state and purchase month."""
    return analytics.revenue_by_state_month(models(spark, source_dir).fct_order_items)


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered lines, orders, revenue, freight, delivery days and late share."""
    return analytics.seller_performance(models(spark, source_dir).fct_order_items)


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k products with the highest delivered item revenue in each category (default 3)."""
    m = models(spark, source_dir)
    return analytics.top_products_per_category(m.fct_order_items, m.dim_products, k)


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered item revenue per category and month, with share and rank in the month."""
    m = models(spark, source_dir)
    return analytics.category_monthly_revenue(m.fct_order_items, m.dim_products)


def rolling_revenue_3m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with a three-month rolling sum and month-over-month growth."""
    return analytics.rolling_revenue_3m(models(spark, source_dir).mart_monthly_revenue)


def daily_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar day with orders placed, delivered orders and delivered revenue."""
    m = models(spark, source_dir)
    return analytics.daily_order_volume(m.dim_date, m.raw.orders, m.fct_order_items)


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and revenue per purchase weekday, Sunday first."""
    return analytics.weekday_revenue(models(spark, source_dir).fct_order_items)


def product_size_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines per product weight band with mean freight and price."""
    m = models(spark, source_dir)
    return analytics.product_size_freight(m.fct_order_items, m.dim_products)


def freight_ratio_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: delivered item revenue, freight, and freight as a share of revenue."""
    return analytics.freight_ratio_by_state(models(spark, source_dir).fct_order_items)


def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write a further table of schema marts in overwrite mode and read it back."""
    layout = warehouse_layout(spark)
    layout.create(spark)
    catalog.publish_table(rows, f"{layout.marts}.{name}")
    return spark.table(f"{layout.marts}.{name}")


def seller_record_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each order and seller, the seller's delivery record when the order was placed."""
    raw = models(spark, source_dir).raw
    return history.seller_record_at_purchase(raw.orders, raw.order_items)


def dim_customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each person lived over time, written as table marts.dim_customers_history."""
    raw = models(spark, source_dir).raw
    return _published(spark, "dim_customers_history", history.dim_customers_history(raw.customers, raw.orders))


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders under way, and overdue, at the end of each day per customer state."""
    raw = models(spark, source_dir).raw
    return history.open_order_backlog(raw.orders, raw.customers)


def payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was paid for each order, split over its lines to the cent."""
    raw = models(spark, source_dir).raw
    return allocation.payment_allocation(raw.order_items, raw.payments)


def mart_customer_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores per category and seller, written as table marts.mart_customer_satisfaction."""
    m = models(spark, source_dir)
    mart = reviews.mart_customer_satisfaction(
        read_raw_table(spark, source_dir, "raw_order_reviews"), m.raw.order_items, m.dim_products
    )
    return _published(spark, "mart_customer_satisfaction", mart)


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores by days between promised and actual delivery."""
    return reviews.review_score_by_delay(
        read_raw_table(spark, source_dir, "raw_order_reviews"), models(spark, source_dir).raw.orders
    )


def review_words_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of reviews and how far the scores of reviews using them lie from the mean."""
    configure(spark)
    return reviews.review_words_by_score(read_raw_table(spark, source_dir, "raw_order_reviews"))


def dq_distribution_shift(spark: SparkSession, source_dir: str, threshold: float = 0.1) -> DataFrame:
    """How far each month's mix of statuses, states and payment types departs from all months before."""
    return monitoring.dq_distribution_shift(models(spark, source_dir).fct_order_items, threshold)


def dq_source_freshness(spark: SparkSession, source_dir: str, warn_after: float = 24, error_after: float = 72) -> DataFrame:
    """How old the newest known order was at each extract."""
    configure(spark)
    return monitoring.dq_source_freshness(read_raw_table(spark, source_dir, "raw_order_arrivals"), warn_after, error_after)


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: delivered orders and an estimate of distinct people."""
    return analytics.approx_unique_customers_by_month(models(spark, source_dir).fct_order_items)


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: approximate median and 90th percentile of delivery days."""
    return analytics.approx_delivery_days_quantiles(models(spark, source_dir).fct_order_items)


def approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers holding more than 1% of all order lines, with their line counts."""
    return analytics.approx_top_sellers(models(spark, source_dir).raw.order_items)


# Build, publish, export and serve


def warehouse_layout(spark: SparkSession) -> build.WarehouseLayout:
    """The warehouse of this application: schemas raw, staging and marts under the shared checkpoint root."""
    app = spark.sparkContext.applicationId
    return build.WarehouseLayout(location=f"{checkpoint_root(spark)}/ordermart-warehouse/{app}")


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild from the raw extracts, gated by the staging checks."""
    configure(spark)
    return build.warehouse_build(spark, read_raw(spark, source_dir), warehouse_layout(spark))


def warehouse_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all models (views in staging, tables in marts) and report the catalog."""
    configure(spark)
    return build.warehouse_publish(spark, read_raw(spark, source_dir), warehouse_layout(spark))


def metrics_json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the headline KPI record as JSON to a fresh folder and read it back."""
    m = models_over_written_fact(spark, source_dir)
    path = f"{scratch_path(spark, 'metrics')}/headline_metrics.json"
    return build.metrics_json_export(spark, m.headline_metrics, path)


def metrics_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the warehouse, then export the headline KPIs computed from its marts."""
    configure(spark)
    path = f"{scratch_path(spark, 'metrics')}/headline_metrics.json"
    return build.metrics_export(spark, read_raw(spark, source_dir), warehouse_layout(spark), path)


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse, then serve the dashboard's four panels from the published marts."""
    configure(spark)
    layout = warehouse_layout(spark)
    build.publish_models(spark, read_raw(spark, source_dir), layout, check_staging=False, check_marts=False)
    return build.dashboard_refresh(spark, layout)


def raw_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort out the raw rows that the build's checks would reject, keep both kinds, and count them."""
    configure(spark)
    store = quarantine.Quarantine(spark, f"{warehouse_layout(spark).location}/quarantine")
    return store.run(read_raw(spark, source_dir))


def update_standing_warehouse(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Bring the warehouse in folder ``warehouse`` up to date with the extracts, and report what changed."""
    configure(spark)
    return standing.StandingWarehouse(spark, warehouse).update(read_raw(spark, source_dir))


def standing_dashboard(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The dashboard's panels, with the ``n`` best categories, from the standing warehouse in ``source_dir``."""
    configure(spark)
    return build.panel_records(standing.StandingWarehouse(spark, source_dir).current().panels(n))


# Streaming


def _stream_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a streaming job's output and checkpoint, with the RocksDB state store."""
    from ordermart.streaming.sources import use_rocksdb_state

    configure(spark)
    use_rocksdb_state(spark)
    return scratch_path(spark, name)


def streaming_order_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders as a stream, each order id passed on once."""
    root = _stream_root(spark, "stream-dedup")
    stream = stream_sources.raw_stream(spark, source_dir, "raw_orders", single_file_layout=True)
    return stream_orders.dedup_orders(spark, stream, f"{root}/out", f"{root}/checkpoint")


def streaming_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running distinct-order counts per stored status over the raw order stream."""
    root = _stream_root(spark, "stream-status")
    stream = stream_sources.raw_stream(spark, source_dir, "raw_orders", single_file_layout=True)
    return stream_orders.status_counts(spark, stream, f"{root}/out", f"{root}/checkpoint")


def streaming_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered revenue kept current over the four raw streams."""
    root = _stream_root(spark, "stream-monthly")
    streams = stream_marts.raw_streams(spark, source_dir, single_file_layout=True)
    return stream_marts.monthly_revenue_mart(spark, root).run(streams, f"{root}/checkpoint")


def streaming_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery performance per state kept current over the raw streams."""
    root = _stream_root(spark, "stream-delivery")
    streams = stream_marts.raw_streams(spark, source_dir, single_file_layout=True)
    return stream_marts.delivery_performance_mart(spark, root).run(streams, f"{root}/checkpoint")


# Learned models


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery risk of open orders from a classifier trained on delivered orders."""
    return learning.late_delivery_scores(models(spark, source_dir).fct_order_items)


def customer_segments_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """People clustered by recency, frequency and monetary value."""
    return learning.customer_segments_rfm(models(spark, source_dir).fct_order_items)


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's delivered revenue per category."""
    m = models(spark, source_dir)
    return learning.category_demand_forecast(m.fct_order_items, m.dim_products)


def late_delivery_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of the late-delivery classifier (trained on earlier, tested on later orders)."""
    return learning.late_delivery_evaluation(models(spark, source_dir).fct_order_items)


def category_demand_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's last month forecast from the months before it, with the absolute error."""
    m = models(spark, source_dir)
    return learning.forecast_backtest(m.fct_order_items, m.dim_products)
