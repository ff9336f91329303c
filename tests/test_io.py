"""CSV reading, raw loading, catalog publishing and the JSON export."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from golden import raw_tables
from ordermart.plans import build
from ordermart.plans.models import Models
from ordermart.schemas import raw_schema
from ordermart.sources import catalog, csv


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# Customer records made up for the test: leading zeros, trailing space, a decomposed
# accent, a quoted comma and an inner quote, an empty state, a long city, and the
# header in a different column order than the declared schema.
ODD_CUSTOMERS = (
    "customer_unique_id,customer_id,customer_city,customer_zip_code_prefix,customer_state\n"
    "u1,c1,sao paulo ,01037,SP\n"
    'u2,c2,"são, ""paulo""",00001,\n'
    f"u3,c3,{'x' * 270},99999,rj\n"
    "u4,c4,são paulo,01310,SP\n"
)


def test_csv_scan_keeps_text_exactly_and_matches_by_header(spark, scratch):
    path = write_text(f"{scratch}/customers/part-0.csv", ODD_CUSTOMERS)
    df = csv.csv_scan(spark, f"{scratch}/customers", raw_schema("raw_customers"))
    assert df.columns == ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    got = {r.customer_id: r for r in df.collect()}
    assert got["c1"].customer_city == "sao paulo " and got["c1"].customer_zip_code_prefix == "01037"
    assert got["c2"].customer_city == 'são, "paulo"' and got["c2"].customer_state is None
    assert len(got["c3"].customer_city) == 270
    assert got["c4"].customer_city == "são paulo" != got["c2"].customer_city
    assert os.path.exists(path)


def test_csv_scan_fails_on_malformed_line(spark, scratch):
    write_text(f"{scratch}/bad/part-0.csv", ODD_CUSTOMERS + 'u5,c5,"unterminated,00002,SP\nu6,c6,x,1,2,3,4\n')
    with pytest.raises(Exception):
        csv.csv_scan(spark, f"{scratch}/bad", raw_schema("raw_customers")).collect()


def test_csv_scan_rejects_missing_column(spark, scratch):
    write_text(f"{scratch}/short/part-0.csv", "customer_id,customer_city\nc1,x\n")
    with pytest.raises(ValueError):
        csv.csv_scan(spark, f"{scratch}/short", raw_schema("raw_customers"))


def test_raw_layer_load_replaces_tables_and_fails_on_missing_file(spark, scratch):
    raw = raw_tables(spark)
    manifest = {}
    for logical, df in [("orders", raw.orders), ("customers", raw.customers)]:
        path = f"{scratch}/src/{logical}"
        df.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
        manifest[logical] = path
    first = {r.table_name: r.row_count for r in csv.raw_layer_load(spark, manifest, "rawtest", scratch).collect()}
    again = {r.table_name: r.row_count for r in csv.raw_layer_load(spark, manifest, "rawtest", scratch).collect()}
    assert first == again == {"raw_orders": 8, "raw_customers": 8}
    loaded = spark.table("rawtest.raw_orders")
    assert dict(loaded.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    assert sorted(tuple(r) for r in loaded.collect()) == sorted(tuple(r) for r in raw.orders.collect())
    with pytest.raises(Exception):
        csv.raw_layer_load(spark, {**manifest, "payments": f"{scratch}/src/nowhere"}, "rawtest", scratch)


def test_publish_twice_gives_the_same_catalog(spark, scratch):
    layout = build.WarehouseLayout(location=scratch, raw="raw_t", staging="staging_t", marts="marts_t")
    raw = raw_tables(spark)
    first = sorted(tuple(r) for r in build.warehouse_publish(spark, raw, layout).collect())
    second = sorted(tuple(r) for r in build.warehouse_publish(spark, raw, layout).collect())
    assert first == second
    kinds = {(r[0], r[1]): (r[2], r[3]) for r in first}
    assert kinds[("staging_t", "stg_orders")] == ("view", 8)
    assert kinds[("marts_t", "fct_order_items")] == ("table", 9)
    m = Models(raw)
    # Catalog views use SQL text; they must equal the DataFrame definitions.
    for name in ["stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_payments"]:
        view = spark.table(f"staging_t.{name}")
        assert view.schema == m.get(name).schema or view.dtypes == m.get(name).dtypes, name
        assert sorted(map(tuple, view.collect())) == sorted(map(tuple, m.get(name).collect())), name
    for name in ["mart_monthly_revenue", "mart_category_performance", "mart_delivery_performance", "dim_customers"]:
        assert sorted(map(tuple, spark.table(f"marts_t.{name}").collect())) == sorted(map(tuple, m.get(name).collect()))


def test_build_gate_stops_before_marts(spark, scratch):
    from golden import ORDERS

    layout = build.WarehouseLayout(location=scratch, raw="raw_g", staging="staging_g", marts="marts_g")
    good = raw_tables(spark)
    report = {r.object_name: r for r in build.warehouse_build(spark, good, layout).collect()}
    assert len(report) == 12 and report["fct_order_items"].n_rows == 9 and report["stg_orders"].layer == "staging"
    bad = raw_tables(spark, orders=ORDERS + [ORDERS[0]])
    layout2 = build.WarehouseLayout(location=scratch, raw="raw_b", staging="staging_b", marts="marts_b")
    with pytest.raises(build.QualityGateError) as err:
        build.warehouse_build(spark, bad, layout2)
    assert err.value.layer == "staging"
    assert not spark.catalog.tableExists("marts_b.fct_order_items")
    assert spark.catalog.tableExists("staging_b.stg_orders")


def test_metrics_export_writes_plain_json_with_nulls(spark, scratch):
    layout = build.WarehouseLayout(location=scratch, raw="raw_e", staging="staging_e", marts="marts_e")
    path = f"{scratch}/export"
    back = build.metrics_export(spark, raw_tables(spark), layout, path)
    assert tuple(back.collect()[0]) == (462.5, 6, 77.08, "beauty", 240.0, 5.62, 20.0, 2, 3, 5)
    (part,) = [f for f in os.listdir(path) if f.endswith(".json")]
    record = json.loads(open(os.path.join(path, part)).read())
    assert record["total_revenue"] == 462.5 and record["n_categories"] == 3
    empty = Models(raw_tables(spark, orders=[], items=[], customers=[], products=[], payments=[], translation=[]))
    back = build.metrics_json_export(spark, empty.headline_metrics, path)
    (part,) = [f for f in os.listdir(path) if f.endswith(".json")]
    record = json.loads(open(os.path.join(path, part)).read())
    assert record["total_revenue"] is None and "top_category_by_revenue" in record
    assert back.collect()[0].n_months_of_data == 0


def test_dashboard_panels_serve_the_published_marts(spark, scratch):
    layout = build.WarehouseLayout(location=scratch, raw="raw_d", staging="staging_d", marts="marts_d")
    build.publish_models(spark, raw_tables(spark), layout, check_staging=False, check_marts=False)
    panels = build.dashboard_refresh(spark, layout, n_categories=2)
    got = {}
    for r in panels.collect():
        got.setdefault(r.panel, {})[r.position] = json.loads(r.record)
    assert got["kpis"][1]["n_customers"] == 5
    assert [got["top_categories"][i]["category"] for i in (1, 2)] == ["beauty", "jogos"]
    assert [got["delivery_by_state"][i]["customer_state"] for i in (1, 2, 3)] == ["SP", "PR", "RJ"]
    assert got["monthly_trend"][1]["order_month"] == "2018-01-01"
    assert panels.where(F.col("panel") == "monthly_trend").count() == 2


def test_check_suite_publishes_marts_only_when_staging_passes(spark, scratch):
    from golden import ORDERS

    good = build.WarehouseLayout(location=scratch, raw="raw_s1", staging="staging_s1", marts="marts_s1")
    rows = build.checked_build(spark, raw_tables(spark), good).collect()
    assert len(rows) == 34 and sum(r.status == "pass" for r in rows) == 33
    assert spark.catalog.tableExists("marts_s1.mart_monthly_revenue")
    bad = build.WarehouseLayout(location=scratch, raw="raw_s2", staging="staging_s2", marts="marts_s2")
    rows = build.checked_build(spark, raw_tables(spark, orders=ORDERS + [ORDERS[0]]), bad).collect()
    failed = {(r.table_name, r.check_name) for r in rows if r.status == "error"}
    assert failed == {("stg_orders", "unique")}
    assert len(rows) == 34
    assert not spark.catalog.tableExists("marts_s2.fct_order_items")


def test_model_jobs_publish_their_objects(spark, sf001):
    from ordermart import jobs

    layout = jobs.warehouse_layout(spark)
    view = jobs.stg_payments(spark, sf001)
    table = jobs.mart_delivery_performance(spark, sf001)
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(layout.staging)}
    assert kinds["stg_payments"] == "VIEW"
    assert spark.catalog.tableExists(f"{layout.marts}.mart_delivery_performance")
    assert view.count() == spark.table(f"{layout.staging}.stg_payments").count()
    assert table.count() == spark.table(f"{layout.marts}.mart_delivery_performance").count()


def test_table_volume_through_the_catalog(spark, scratch):
    from ordermart.operators import quality

    raw = raw_tables(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS vol LOCATION '{scratch}/vol.db'")
    raw.orders.write.mode("overwrite").saveAsTable("vol.raw_orders")
    raw.payments.limit(0).write.mode("overwrite").saveAsTable("vol.raw_payments")
    floors = {"raw_orders": 5, "raw_payments": 0, "raw_products": 0}
    got = {r.table_name: r for r in quality.dq_table_volume(spark, quality.catalog_locator(spark, "vol"), floors).collect()}
    assert (got["raw_orders"].n_rows, got["raw_orders"].passed) == (8, True)
    assert (got["raw_payments"].n_rows, got["raw_payments"].passed) == (0, False)
    assert (got["raw_products"].table_exists, got["raw_products"].n_rows, got["raw_products"].passed) == (False, None, False)


def test_build_from_loaded_raw_tables(spark, scratch):
    raw = raw_tables(spark)
    manifest = {}
    for logical in ["orders", "order_items", "customers", "products", "payments", "category_translation"]:
        path = f"{scratch}/csv/{logical}"
        getattr(raw, logical).write.options(
            header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
        ).csv(path)
        manifest[logical] = path
    layout = build.WarehouseLayout(location=scratch, raw="raw_l", staging="staging_l", marts="marts_l")
    csv.raw_layer_load(spark, manifest, database=layout.raw, location=layout.location)
    report = {r.object_name: r.n_rows for r in build.warehouse_build(spark, None, layout).collect()}
    assert report["fct_order_items"] == 9 and report["mart_monthly_revenue"] == 2
    assert sorted(map(tuple, spark.table("marts_l.mart_category_performance").collect())) == sorted(
        map(tuple, Models(raw).mart_category_performance.collect())
    )


def test_command_line_runner_writes_a_job_result(spark, sf001, scratch):
    from ordermart import jobs
    from ordermart.__main__ import job_names, main

    assert {"mart_monthly_revenue", "dq_suite", "streaming_order_dedup"} <= set(job_names())
    assert main(["monthly_trend", sf001, "--out", f"{scratch}/trend"]) == 0
    written = spark.read.parquet(f"{scratch}/trend")
    assert written.columns == ["order_month", "total_revenue", "n_orders", "avg_order_value"]
    assert written.count() == jobs.monthly_trend(spark, sf001).count()


def test_publishing_works_beside_files_of_a_stopped_run(spark, scratch):
    catalog.ensure_database(spark, "stopped", scratch)
    rows = spark.range(5)
    # What a killed write leaves: files in the table's default folder, no table in the catalog.
    spark.range(99).write.parquet(f"{scratch}/stopped.db/t")
    spark.range(99).write.parquet(f"{scratch}/stopped.db/b")
    catalog.publish_table(rows, "stopped.t")
    catalog.publish_bucketed_table(rows, "stopped.b", "id", 2)
    assert spark.table("stopped.t").count() == spark.table("stopped.b").count() == 5
    catalog.publish_table(spark.table("stopped.t").where("id > 2"), "stopped.kept")
    assert spark.table("stopped.kept").count() == 2


def test_csv_files_may_order_their_columns_differently(spark, scratch):
    write_text(f"{scratch}/mixed/part-0.csv", "name,code,price\nalpha,007,1.5\n")
    write_text(f"{scratch}/mixed/part-1.csv", "price,name,code\n2.5,beta,008\n")
    write_text(f"{scratch}/mixed/part-2.csv", "")
    schema = T.StructType().add("code", "string").add("name", "string").add("price", "double")
    declared = csv.csv_scan(spark, f"{scratch}/mixed", schema)
    assert sorted(map(tuple, declared.collect())) == [("007", "alpha", 1.5), ("008", "beta", 2.5)]
    inferred = csv.csv_scan(spark, f"{scratch}/mixed").select("code", "name", "price")
    assert sorted(map(tuple, inferred.collect())) == [("007", "alpha", 1.5), ("008", "beta", 2.5)]
