"""Hand-worked results of reports on histories, reviews, payments and changes."""

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from golden import CUSTOMERS, ITEMS, ORDERS, raw_tables, ts
from ordermart.operators import allocation, history, monitoring, reviews
from ordermart.plans import incremental
from ordermart.plans.models import Models
from ordermart.schemas import raw_schema
from ordermart.sources import csv

# Made-up orders: both follow o2's late delivery of 5 February, one at that very second, one after it.
LATER = [
    ("o9", "c9", "created", "2018-02-05 09:00:00", None, None, None, None),
    ("o10", "c10", "created", "2018-02-05 09:00:01", None, None, None, None),
]


def table(frame):
    return {tuple(r) for r in frame.collect()}


def test_seller_record_counts_only_what_was_known(spark):
    items = [*ITEMS, ITEMS[0], *[(o, 1, "p1", "s2", "2018-02-08 00:00:00", 1.0, 1.0) for o in ("o9", "o10")]]
    raw = raw_tables(spark, orders=[*ORDERS, ORDERS[1], *LATER], items=items)
    assert table(history.seller_record_at_purchase(raw.orders, raw.order_items)) == {
        ("o1", "s1", 0, 0, None),
        ("o4", "s1", 1, 0, 0.0),
        ("o7", "s1", 1, 0, 0.0),
        ("o2", "s2", 0, 0, None),
        ("o3", "s2", 0, 0, None),
        ("o8", "s2", 0, 0, None),
        ("o9", "s2", 0, 0, None),
        ("o10", "s2", 1, 1, 1.0),
        ("o5", "s3", 0, 0, None),
    }


def test_customer_history_starts_a_stay_on_every_move(spark):
    customers = [*CUSTOMERS, CUSTOMERS[0], ("c9", "u1", None, " são paulo", "sp"), ("c10", "u1", None, "são paulo", "SP")]
    raw = raw_tables(spark, orders=[*ORDERS, *LATER], customers=customers)
    found = {r for r in table(history.dim_customers_history(raw.customers, raw.orders)) if r[0] == "u1"}
    assert found == {
        ("u1", 1, "SP", "sao paulo", ts("2018-01-30 23:00:00"), ts("2018-02-01 08:00:00")),
        ("u1", 2, "RJ", "rio de janeiro", ts("2018-02-01 08:00:00"), ts("2018-02-05 09:00:00")),
        ("u1", 3, "SP", "são paulo", ts("2018-02-05 09:00:00"), None),
    }


def review_rows(spark, rows):
    day = dt.datetime(2018, 3, 1)
    return spark.createDataFrame([(*r, day, day) for r in rows], raw_schema("raw_order_reviews"))


def test_satisfaction_and_delay(spark):
    # Made-up reviews: one repeated, one of an unknown order, one without a score.
    rows = [("r1", "o1", 5), ("r1", "o1", 5), ("r2", "o1", 2), ("r3", "o7", 4), ("r4", "gone", 1), ("r5", "o7", None)]
    raw, told = raw_tables(spark), review_rows(spark, [(*r, None, None) for r in rows])
    assert table(reviews.mart_customer_satisfaction(told, raw.order_items, Models(raw).dim_products)) == {
        ("category", "beauty", 2, 3.5),
        ("category", "jogos", 3, 3.67),
        ("seller", "s1", 3, 3.67),
    }
    assert table(reviews.review_score_by_delay(told, raw.orders)) == {(-9, 2, 3.5), (-7, 1, 4.0)}


def test_review_words(spark):
    # Made-up review texts with accents in both Unicode forms, digits and line breaks.
    decomposed = unicodedata.normalize("NFD", "ÓTIMO")
    rows = [("r1", "o1", 5, "Ótimo!", f"{decomposed} 2x\nbom"), ("r2", "o2", 1, None, "ruim, ruim... não"), ("r3", "o3", 4, " ", "12"), ("r4", "o4", 3, None, "BOM")]
    found = {r.word: r for r in reviews.review_words_by_score(review_rows(spark, rows)).collect()}
    assert {w: (r.n_reviews, r.avg_score) for w, r in found.items()} == {
        "ótimo": (1, 5.0), "x": (1, 5.0), "bom": (2, 4.0), "ruim": (1, 1.0), "não": (1, 1.0)
    }
    deviation = (8 / 3) ** 0.5  # of the scores 5, 1 and 3
    assert found["bom"].score_gap == 1.0 and found["bom"].signal == pytest.approx(2**0.5 / deviation)
    same = reviews.review_words_by_score(review_rows(spark, [("r1", "o1", 5, "a b", None)]))
    assert {r.signal for r in same.collect()} == {None}


def test_payments_split_to_the_cent(spark):
    def line(order, number, price):
        return (order, number, "p1", "s1", "2018-02-08 00:00:00", price, 0.0)

    items = [line("a", 1, 1.0), line("a", 2, 1.0), line("a", 3, 1.0), line("a", 3, 1.0), line("b", 1, None), line("b", 2, -5.0), line("c", 1, 2.0)]
    payments = [("a", 1, "voucher", 1, 0.5), ("a", 2, "voucher", 1, 0.5), ("a", 2, "voucher", 1, 0.5), ("b", 1, "boleto", 1, 0.03)]
    raw = raw_tables(spark, items=items, payments=payments)
    found = allocation.payment_allocation(raw.order_items, raw.payments).collect()
    cents = {(r.order_id, r.order_item_id): r.allocated_value for r in found}
    expected = {("a", 1): "0.34", ("a", 2): "0.33", ("a", 3): "0.33", ("b", 1): "0.02", ("b", 2): "0.01", ("c", 1): "0.00"}
    assert cents == {k: Decimal(v) for k, v in expected.items()}


def test_distribution_shift(spark):
    # Made-up fact rows: A, A, B, null in January; only A in February; only the new C in March.
    values = [(1, "A"), (1, "A"), (1, "B"), (1, None), (2, "A"), (3, "C")]
    fact = spark.createDataFrame([(dt.date(2018, m, 1), v) for m, v in values], "order_month date, order_status string")
    found = table(monitoring.dq_distribution_shift(fact, 0.5, ["order_status"]))
    assert found == {("order_status", dt.date(2018, 2, 1), 1, 0.5, True), ("order_status", dt.date(2018, 3, 1), 1, 1.0, False)}


def test_load_impact_lists_only_changed_figures(spark):
    raw = raw_tables(spark)
    assert incremental.load_impact(raw, raw.orders.where("order_id = 'o1'")).count() == 0
    update = raw.orders.where("order_id = 'o4'").withColumn("order_status", F.lit("delivered"))
    impact = incremental.load_impact(raw, update)
    # Lines outside the update are summed once for both states.
    assert impact.inputFiles() and all("/sums-" in file for file in impact.inputFiles())
    found = {(r.table_name, r.key_value, r.measure): (r.old_value, r.new_value, r.change) for r in impact.collect()}
    assert found[("mart_monthly_revenue", "2018-02-01", "n_orders")] == (4.0, 5.0, 1.0)
    assert found[("mart_category_performance", "beauty", "total_revenue")] == (240.0, 1239.0, 999.0)
    assert not [k for k in found if k[0] == "mart_delivery_performance" or k[1] == "jogos"]


def test_csv_types_follow_every_row(spark, tmp_path):
    rows = ["zip,n,price,at,none,mixed", "01037,1,0.5,2018-01-01 10:00:00,,1", "20010,-2,3,,,2", "99999,3,2.25,2018-02-01 00:00:00,,x"]
    (tmp_path / "t.csv").write_text("\n".join(rows) + "\n")
    text = csv.csv_scan_text(spark, str(tmp_path / "t.csv"))
    types = {c.name: (c.type, c.n_nulls) for c in csv.column_types(text)}
    assert types == {"zip": ("string", 0), "n": ("bigint", 0), "price": ("double", 0), "at": ("timestamp", 1), "none": ("string", 3), "mixed": ("string", 0)}
    assert csv.csv_scan(spark, str(tmp_path / "t.csv")).first().zip == "01037"
