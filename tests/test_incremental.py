"""Incremental fact maintenance and keyed upserts equal full rebuilds and are idempotent."""

from pyspark.sql import functions as F

from golden import raw_tables
from ordermart.plans import incremental
from ordermart.plans.models import Models
from ordermart.sources.raw import RawTables, read_raw


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def split(raw: RawTables, cutoff: str):
    early = raw.orders.where(F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    ids = early.select("order_id").distinct()
    customers = early.select("customer_id").distinct()

    def two(df, key, keys):
        return df.join(keys, key, "left_semi"), df.join(keys, key, "left_anti")

    o = two(raw.orders, "order_id", ids)
    i = two(raw.order_items, "order_id", ids)
    p = two(raw.payments, "order_id", ids)
    c = two(raw.customers, "customer_id", customers)
    return tuple(
        RawTables(o[k], i[k], c[k], raw.products, p[k], raw.category_translation) for k in range(2)
    )


def test_merging_batches_equals_full_rebuild(spark, odd, scratch):
    raw = read_raw(spark, odd)
    first, second = split(raw, "2022-03-01 00:00:00")
    fact = incremental.IncrementalFact(spark, f"{scratch}/inc")
    after_first = fact.apply("1", first)
    assert multiset(after_first) == multiset(Models(first).fct_order_items)
    merged = fact.apply("2", second)
    want = multiset(Models(raw).fct_order_items)
    assert multiset(merged) == want
    assert multiset(fact.apply("2", second)) == want


def test_reloaded_batch_drops_orders_it_no_longer_holds(spark, scratch):
    raw = raw_tables(spark)
    first, second = split(raw, "2018-02-01 00:00:00")
    fact = incremental.IncrementalFact(spark, f"{scratch}/inc")
    fact.apply("1", first)
    fact.apply("2", second)
    nothing = RawTables(*(getattr(raw, name).limit(0) for name in RawTables.NAMES))
    assert multiset(fact.apply("2", nothing)) == multiset(Models(first).fct_order_items)


def test_merging_the_same_batch_again_writes_nothing(spark, scratch):
    first, second = split(raw_tables(spark), "2018-02-01 00:00:00")
    fact = incremental.IncrementalFact(spark, f"{scratch}/inc")
    fact.apply("1", first)
    merged = multiset(fact.apply("2", second))
    parts = fact.fact.parts()
    assert multiset(fact.apply("2", second)) == merged
    assert fact.fact.parts() == parts
