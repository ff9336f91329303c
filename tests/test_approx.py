"""Approximate reports against brute-force exact answers and their stated error bounds."""

import math

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import analytics
from ordermart.operators.marts import delivered, delivery_tuples


def test_unique_customers_within_five_percent(spark, sf01):
    m = jobs.models(spark, sf01)
    got = {r.order_month: r for r in analytics.approx_unique_customers_by_month(m.fct_order_items).collect()}
    exact = (
        delivered(m.fct_order_items)
        .groupBy("order_month")
        .agg(F.countDistinct("customer_unique_id").alias("c"), F.countDistinct("order_id").alias("o"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.order_month].n_orders == r.o
        assert abs(got[r.order_month].approx_customers - r.c) <= 0.05 * r.c


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    m = jobs.models(spark, sf01)
    got = {r.customer_state: r for r in analytics.approx_delivery_days_quantiles(m.fct_order_items).collect()}
    values = {}
    for r in delivery_tuples(m.fct_order_items).collect():
        values.setdefault(r.customer_state, []).append(r.delivery_days)
    for state, days in values.items():
        days.sort()
        n = len(days)
        assert got[state].n_orders == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in [(0.5, got[state].p50_days), (0.9, got[state].p90_days)]:
            ranks = [i for i, d in enumerate(days) if d == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1, (state, q)


def test_top_sellers_bounds(spark, sf01):
    lines = jobs.models(spark, sf01).raw.order_items
    n = lines.count()
    exact = {r.seller_id: r["count"] for r in lines.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.est_lines for r in analytics.approx_top_sellers(lines).collect()}
    assert len(got) <= 100
    for seller, c in exact.items():
        if c > 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - exact[seller]) <= 0.001 * n
