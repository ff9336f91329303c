"""Learned models: held-out accuracy, stable clustering and an exact trend fit."""

import datetime as dt

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import learning


def test_late_delivery_model_beats_chance_on_held_out_orders(spark, sf01):
    fct = jobs.models(spark, sf01).fct_order_items
    _, auc = learning.train_late_delivery(fct)
    assert auc > 0.55
    scores = learning.late_delivery_scores(fct)
    rows = scores.collect()
    assert rows and all(0.0 <= r.p_late <= 1.0 for r in rows)
    assert {r.order_status for r in rows} <= set(learning.OPEN_STATUSES)


def test_rfm_segments_cover_everyone_and_order_by_value(spark, sf01):
    fct = jobs.models(spark, sf01).fct_order_items
    seg = learning.customer_segments_rfm(fct, k=4)
    people = fct.where("order_status = 'delivered' AND customer_unique_id IS NOT NULL").select("customer_unique_id").distinct()
    assert seg.count() == people.count()
    means = [r["m"] for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()]
    assert len(means) == 4 and means == sorted(means)


def test_linear_trend_is_exact_on_a_line(spark):
    # Revenue that grows by exactly 10 a month, made up for the test.
    rows = [("c", dt.date(2022, m, 1), 100.0 + 10 * m, float(2022 * 12 + m - 1)) for m in range(1, 7)]
    history = spark.createDataFrame(rows, "category string, order_month date, revenue double, month_index double")
    (fc,) = learning.linear_trend_forecast(history).collect()
    assert fc.forecast_month == dt.date(2022, 7, 1)
    assert abs(fc.forecast_revenue - 170.0) < 1e-6 and fc.n_months == 6


def test_forecast_backtest_runs_on_the_tables(spark, sf01):
    m = jobs.models(spark, sf01)
    errors = learning.forecast_backtest(m.fct_order_items, m.dim_products).collect()
    assert errors and all(r.abs_error >= 0 for r in errors)


def test_forecast_is_for_the_month_after_the_latest_purchase(spark):
    # Hand-worked: 260 of 325 closed revenue was delivered, so open orders count at 80 %.
    # Toys: 100, 0, 60 + 0.8 * 40 = 92.  Books: 0, 100, 0.
    rows = [
        ("t", "delivered", 100.0, "2022-01-05"),
        ("t", "delivered", 60.0, "2022-03-02"),
        ("t", "shipped", 40.0, "2022-03-31"),
        ("b", "delivered", 100.0, "2022-02-10"),
        ("b", "canceled", 65.0, "2022-02-11"),
    ]
    fct = spark.createDataFrame(rows, "product_id string, order_status string, item_price double, day string").select(
        "product_id",
        "order_status",
        "item_price",
        F.col("day").cast("timestamp_ntz").alias("order_purchase_ts"),
        F.trunc(F.col("day").cast("date"), "month").alias("order_month"),
    )
    products = spark.createDataFrame([("t", "toys"), ("b", "books")], "product_id string, category_english string")
    forecast = {r.category: r for r in learning.category_demand_forecast(fct, products).collect()}
    assert {r.forecast_month for r in forecast.values()} == {dt.date(2022, 4, 1)}
    assert round(forecast["toys"].forecast_revenue, 6) == 56.0
    assert round(forecast["books"].forecast_revenue, 6) == round(100 / 3, 6)
    errors = {r.category: (r.forecast_revenue, r.actual) for r in learning.forecast_backtest(fct, products).collect()}
    assert {k: (round(f, 6), round(a, 6)) for k, (f, a) in errors.items()} == {"toys": (0.0, 92.0), "books": (200.0, 0.0)}
