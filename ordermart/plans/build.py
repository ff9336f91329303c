"""The full warehouse build, its quality gate, the metrics export and the dashboard datasets.

Order of a build (a rebuild repeats all of it and replaces every object):

1. raw tables replaced in schema ``raw`` from the six extracts;
2. the five staging views created or replaced in schema ``staging``;
3. the staging checks of the declared suite; an ``error`` stops the build
   before any marts-layer object is written (``warn`` results are reported);
4. dimensions, the fact and the three marts written as tables in ``marts``.
   The fact is written once and read back by the marts, which cuts its join
   lineage and keeps the three marts from recomputing it;
5. the marts-layer checks, reported the same way.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import kpis, quality, star
from ordermart.plans.models import MART_MODELS, STAGING_MODELS, Models
from ordermart.sources import catalog
from ordermart.schemas import RAW_TABLES
from ordermart.session import checkpoint_root
from ordermart.sources.csv import raw_layer_load
from ordermart.sources.raw import RawTables, raw_from_catalog, read_raw

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """An error-level data check failed; carries the failing check rows."""

    def __init__(self, layer: str, failures: list[dict]):
        self.layer = layer
        self.failures = failures
        names = ", ".join(f"{f['table_name']}.{f['check_name']}({f['column_name']})={f['failures']}" for f in failures)
        super().__init__(f"{layer} checks failed: {names}")


@dataclass(frozen=True)
class WarehouseLayout:
    """Where a warehouse lives: schema names and an optional root folder for their data."""

    location: str | None = None
    raw: str = "raw"
    staging: str = "staging"
    marts: str = "marts"
    # Buckets of the published fact on order_id; None means spark.sql.shuffle.partitions.
    fact_buckets: int | None = None

    def create(self, spark: SparkSession) -> None:
        for name in (self.raw, self.staging, self.marts):
            catalog.ensure_database(spark, name, self.location)


def gate(results: DataFrame, layer: str) -> list[dict]:
    """Collect a layer's check results (one small row per check); raise on any ``error``."""
    rows = [r.asDict() for r in results.collect()]
    warned = [r for r in rows if r["status"] == "warn"]
    for r in warned:
        log.warning("%s check %s.%s failed %d rows (warn)", layer, r["table_name"], r["check_name"], r["failures"])
    errors = [r for r in rows if r["status"] == "error"]
    if errors:
        raise QualityGateError(layer, errors)
    return rows


def in_parallel(tasks) -> None:
    """Run independent Spark writes concurrently; Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


# The raw tables each staging view reads.
STAGING_INPUTS = {
    "stg_orders": ["orders"],
    "stg_order_items": ["order_items"],
    "stg_customers": ["customers"],
    "stg_products": ["products", "category_translation"],
    "stg_payments": ["payments"],
}


def stage(
    spark: SparkSession,
    raw: RawTables | None,
    layout: WarehouseLayout,
    views: list[str] | None = None,
) -> Models:
    """Replace the raw tables the ``views`` read (all five by default) and create or replace those views.

    With ``raw`` None the raw tables are taken as already loaded in the raw
    schema (by ``sources.csv.raw_layer_load``).  Returns the model graph reading
    staging from the published views.
    """
    views = STAGING_MODELS if views is None else views
    layout.create(spark)
    logical = list(dict.fromkeys(t for v in views for t in STAGING_INPUTS[v]))
    if raw is not None:
        in_parallel(
            [
                lambda name=name: catalog.publish_table(getattr(raw, name), f"{layout.raw}.{RAW_TABLES[name]}")
                for name in logical
            ]
        )
    for view in views:
        catalog.publish_staging_view(spark, view, catalog.catalog_sources(layout.raw), layout.staging)
    return Models(
        raw_from_catalog(spark, layout.raw),
        {name: spark.table(f"{layout.staging}.{name}") for name in views},
    )


def publish_file_views(spark: SparkSession, source_dir: str, layout: WarehouseLayout, views: list[str]) -> Models:
    """Create or replace staging views that read the extract files of ``source_dir`` in place.

    No raw data is copied: each view is a query over ``<source_dir>/<raw table>.parquet``.
    """
    layout.create(spark)
    for view in views:
        catalog.publish_staging_view(spark, view, catalog.file_sources(source_dir), layout.staging)
    return Models(read_raw(spark, source_dir), {name: spark.table(f"{layout.staging}.{name}") for name in views})


def publish_model(spark: SparkSession, models: Models, name: str, layout: WarehouseLayout) -> DataFrame:
    """Write one dimension, fact or mart as table ``<marts>.<name>`` in overwrite mode and read it back.

    The fact is bucketed on ``order_id`` so readers grouping by order skip its shuffle.
    """
    layout.create(spark)
    table = f"{layout.marts}.{name}"
    if name == "fct_order_items":
        buckets = layout.fact_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        catalog.publish_bucketed_table(models.get(name), table, "order_id", buckets)
    else:
        catalog.publish_table(models.get(name), table)
    return spark.table(table)


def publish_marts(spark: SparkSession, staged: Models, layout: WarehouseLayout) -> Models:
    """Write the dimensions and the fact, then the marts over the written fact; returns the published graph."""
    published = staged.replace("dim_customers", star.dim_customers_to_write(staged.stg_customers))
    # Dimensions and the fact do not depend on each other; the marts read the written fact.
    for wave in (["dim_customers", "dim_products", "dim_date", "fct_order_items"], MART_MODELS[4:]):
        in_parallel([lambda n=n, m=published: publish_model(spark, m, n, layout) for n in wave])
        for name in wave:
            published = published.replace(name, spark.table(f"{layout.marts}.{name}"))
    return published


def publish_models(
    spark: SparkSession,
    raw: RawTables | None,
    layout: WarehouseLayout,
    check_staging: bool = True,
    check_marts: bool = True,
) -> Models:
    """Build and publish the warehouse; returns the model graph read from the published objects.

    ``raw`` None builds from the raw tables already in the layout's raw schema.
    """
    staged = stage(spark, raw, layout)
    if check_staging:
        gate(quality.run_checks({n: staged.get(n) for n in STAGING_MODELS}), "staging")
    published = publish_marts(spark, staged, layout)
    if check_marts:
        gate(quality.run_checks({n: published.get(n) for n in MART_MODELS}), "marts")
    return published


def checked_build(spark: SparkSession, raw: RawTables, layout: WarehouseLayout) -> DataFrame:
    """All 34 checks in build order over raw tables loaded into the layout; see ``checks_then_marts``."""
    return checks_then_marts(spark, stage(spark, raw, layout), layout)


def checks_then_marts(spark: SparkSession, staged: Models, layout: WarehouseLayout) -> DataFrame:
    """All 34 checks, in build order: staging checks first; marts are published only if none errs.

    When a staging check fails with ``error`` the marts-layer checks still run,
    over models computed in place, but nothing is written to the marts schema.
    """
    staging_rows = quality.run_checks({n: staged.get(n) for n in STAGING_MODELS}).collect()
    if any(r.status == "error" for r in staging_rows):
        # Nothing is published; the fact feeds four checked models, so it is
        # materialised once in the shared checkpoint folder instead of joined four times.
        checkpoint_root(spark)
        marts_models = staged.replace("fct_order_items", staged.fct_order_items.checkpoint(eager=True))
    else:
        marts_models = publish_marts(spark, staged, layout)
    staging_result = spark.createDataFrame(staging_rows, quality.SUITE_SCHEMA)
    return staging_result.unionByName(quality.run_checks({n: marts_models.get(n) for n in MART_MODELS}))


def published_objects(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """The twelve published objects with their layer, kind and row count, read from the catalog."""
    objects = [(layout.staging, n, "view") for n in STAGING_MODELS] + [(layout.marts, n, "table") for n in MART_MODELS]
    report = catalog.catalog_report(spark, objects)
    return report.select(
        "object_name",
        F.when(F.col("schema_name") == layout.staging, F.lit("staging")).otherwise(F.lit("marts")).alias("layer"),
        "kind",
        "n_rows",
    )


def warehouse_build(spark: SparkSession, raw: RawTables | None, layout: WarehouseLayout) -> DataFrame:
    """Full rebuild with the quality gate; returns ``(object_name, layer, kind, n_rows)`` per object.

    ``raw`` None builds from the raw tables already loaded in the raw schema.
    """
    publish_models(spark, raw, layout)
    return published_objects(spark, layout)


def warehouse_build_from_files(spark: SparkSession, manifest: dict[str, str], layout: WarehouseLayout) -> DataFrame:
    """Load the CSV sources of ``manifest`` (logical name -> path) into the raw schema, then build from them."""
    raw_layer_load(spark, manifest, database=layout.raw, location=layout.location)
    return warehouse_build(spark, None, layout)


def warehouse_publish(spark: SparkSession, raw: RawTables, layout: WarehouseLayout) -> DataFrame:
    """Publish all twelve models without gating; returns the catalog read back per object."""
    publish_models(spark, raw, layout, check_staging=False, check_marts=False)
    objects = [(layout.staging, n, "view") for n in STAGING_MODELS] + [(layout.marts, n, "table") for n in MART_MODELS]
    return catalog.catalog_report(spark, objects)


HEADLINE_SCHEMA = T.StructType(
    [
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_delivered_orders", T.LongType()),
        T.StructField("average_order_value", T.DoubleType()),
        T.StructField("top_category_by_revenue", T.StringType()),
        T.StructField("top_category_revenue", T.DoubleType()),
        T.StructField("weighted_avg_delivery_days", T.DoubleType()),
        T.StructField("weighted_pct_late_deliveries", T.DoubleType()),
        T.StructField("n_months_of_data", T.LongType()),
        T.StructField("n_categories", T.LongType()),
        T.StructField("n_unique_customers", T.LongType()),
    ]
)


def metrics_json_export(spark: SparkSession, headline: DataFrame, path: str) -> DataFrame:
    """Write the KPI record to ``path`` as JSON (replacing the previous export) and read it back."""
    catalog.write_json_record(headline, path)
    return catalog.read_json_record(spark, path, HEADLINE_SCHEMA)


def metrics_export(spark: SparkSession, raw: RawTables | None, layout: WarehouseLayout, path: str) -> DataFrame:
    """Rebuild the warehouse, compute the headline KPIs from the published marts, export them as JSON.

    ``raw`` None builds from the raw tables already loaded in the raw schema.  A failed build raises
    before anything is written to ``path``.
    """
    published = publish_models(spark, raw, layout)
    headline = kpis.headline_metrics(
        published.mart_monthly_revenue,
        published.mart_category_performance,
        published.mart_delivery_performance,
        published.dim_customers,
    )
    return metrics_json_export(spark, headline, path)


def dashboard_panels(spark: SparkSession, layout: WarehouseLayout, n_categories: int = 10) -> dict[str, DataFrame]:
    """The dashboard's four datasets served from the published marts."""
    monthly = spark.table(f"{layout.marts}.mart_monthly_revenue")
    category = spark.table(f"{layout.marts}.mart_category_performance")
    delivery = spark.table(f"{layout.marts}.mart_delivery_performance")
    people = spark.table(f"{layout.marts}.dim_customers")
    return {
        "kpis": kpis.dashboard_kpis(monthly, delivery, people),
        "monthly_trend": kpis.monthly_trend(monthly),
        "top_categories": kpis.top_categories(category, n_categories),
        "delivery_by_state": kpis.delivery_by_state(delivery),
    }


def dashboard_refresh(spark: SparkSession, layout: WarehouseLayout, n_categories: int = 10) -> DataFrame:
    """All four panels of the published marts as one result; see ``panel_records``."""
    return panel_records(dashboard_panels(spark, layout, n_categories))


def panel_records(panels: dict[str, DataFrame]) -> DataFrame:
    """Dashboard panels as one result: ``(panel, position, record)`` with each row as a JSON record.

    ``position`` is the row's place in the panel's display order.
    """
    parts = []
    for panel, df in panels.items():
        ordered = df.withColumn("_record", F.to_json(F.struct(*df.columns)))
        if panel in ("monthly_trend", "top_categories", "delivery_by_state"):
            keys = {
                "monthly_trend": [F.col("order_month").asc_nulls_last()],
                "top_categories": [F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()],
                "delivery_by_state": [F.col("n_orders").desc_nulls_last(), F.col("customer_state").asc_nulls_last()],
            }[panel]
            pos = F.row_number().over(Window.partitionBy(F.lit(panel)).orderBy(*keys))
        else:
            pos = F.lit(1)
        parts.append(
            ordered.select(
                F.lit(panel).alias("panel"), pos.cast("long").alias("position"), F.col("_record").alias("record")
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Reference SQL (DuckDB) for the catalog a publish leaves: each object's row count is its model's.
WAREHOUSE_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{schema}' AS schema_name, '{name}' AS object_name, '{kind}' AS kind, "
    f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM {name}"
    for schema, kind, names in (("staging", "view", STAGING_MODELS), ("marts", "table", MART_MODELS))
    for name in names
)
