"""Exact arithmetic helpers: rounding, exact quotients, arg-min with ties, calendar days."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ordermart.functions import (
    arg_min_struct,
    calendar_days_between,
    checked_decimal,
    half_even_quotient,
    round_half_up,
)


def test_round_half_up_on_scaled_doubles(spark):
    values = [1.005, 2.675, 0.125, -0.125, 2.5, -2.5, 1234.565, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    want = []
    for v in values:
        if v is None:
            want.append(None)
            continue
        scaled = Decimal(repr(v * 100.0)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        want.append(float(scaled) / 100.0)
    assert got == want


def test_half_even_quotient_is_exact(spark):
    cases = [
        (Decimal("462.50"), 6),
        (Decimal("0.25"), 10),  # 2.5 cents: tie, to even 2
        (Decimal("0.35"), 10),  # 3.5 cents: tie, to even 4
        (Decimal("-0.35"), 10),
        (Decimal("12345678901234567890.01"), 3),
        (Decimal("1.00"), 0),
        (None, 3),
    ]
    df = spark.createDataFrame(cases, "t decimal(38,2), n long")
    got = [r[0] for r in df.select(half_even_quotient(F.col("t"), F.col("n"))).collect()]
    want = []
    for t, n in cases:
        if t is None or n == 0:
            want.append(None)
        else:
            want.append(float((t / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)))
    assert got == want


def test_arg_min_struct_breaks_ties_and_skips_non_candidates(spark):
    rows = [("a", 10.0, "voucher"), ("a", 10.0, "boleto"), ("a", 5.0, "aaa"), ("b", None, "x"), ("b", 1.0, None)]
    df = spark.createDataFrame(rows, "k string, v double, t string")
    cand = F.col("v").isNotNull() & F.col("t").isNotNull()
    got = dict(df.groupBy("k").agg(arg_min_struct(F.col("t"), [-F.col("v"), F.col("t")], cand).alias("p")).collect())
    assert got == {"a": "boleto", "b": None}


def test_calendar_days_and_checked_decimal(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 30, 23, 0), dt.datetime(2018, 2, 1, 1, 0), 15.34)],
        "a timestamp_ntz, b timestamp_ntz, p double",
    )
    row = df.select(calendar_days_between("a", "b").alias("d"), checked_decimal("p").alias("c")).first()
    assert row.d == 2 and row.c == Decimal("15.34")
    big = spark.createDataFrame([(1e12,)], "p double").select(checked_decimal("p"))
    try:
        big.collect()
        raised = False
    except Exception:
        raised = True
    assert raised
