"""Streaming jobs over files that arrive in several batches, out of order, across a restart."""

from pyspark.sql import functions as F

from golden import raw_tables
from ordermart.plans.models import Models
from ordermart.schemas import RAW_TABLES
from ordermart.sources.raw import read_raw
from ordermart.streaming import marts as smarts
from ordermart.streaming import orders as sorders
from ordermart.streaming.sources import raw_stream


def chunks(df, n):
    """Split a table into ``n`` parts by a hash of its row content."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_streaming_marts_match_batch_after_late_rows_and_restart(spark, odd, scratch):
    raw = read_raw(spark, odd)
    src = f"{scratch}/src"
    parts = {logical: chunks(getattr(raw, logical), 3) for logical in smarts.STREAM_TABLES}
    # First run: all lines and payments but only part of the orders and customers (lines arrive early).
    for logical in ["order_items", "payments"]:
        for p in parts[logical]:
            p.write.mode("append").parquet(f"{src}/{RAW_TABLES[logical]}")
    for logical in ["orders", "customers"]:
        parts[logical][0].write.mode("append").parquet(f"{src}/{RAW_TABLES[logical]}")
    monthly = smarts.monthly_revenue_mart(spark, f"{scratch}/monthly")
    delivery = smarts.delivery_performance_mart(spark, f"{scratch}/delivery")
    monthly.run(smarts.raw_streams(spark, src, files_per_trigger=2), f"{scratch}/monthly/cp")
    delivery.run(smarts.raw_streams(spark, src, files_per_trigger=2), f"{scratch}/delivery/cp")
    # The rest arrives later; the jobs restart from their checkpoints.
    for logical in ["orders", "customers"]:
        for p in parts[logical][1:]:
            p.write.mode("append").parquet(f"{src}/{RAW_TABLES[logical]}")
    got_m = monthly.run(smarts.raw_streams(spark, src, files_per_trigger=2), f"{scratch}/monthly/cp")
    got_d = delivery.run(smarts.raw_streams(spark, src, files_per_trigger=2), f"{scratch}/delivery/cp")
    batch = Models(raw)
    assert multiset(got_m) == multiset(batch.mart_monthly_revenue)
    assert multiset(got_d) == multiset(batch.mart_delivery_performance)


def test_order_dedup_and_status_counts_across_restart(spark, odd, scratch):
    orders = read_raw(spark, odd).orders
    first, second = chunks(orders, 2)
    src = f"{scratch}/orders"
    first.write.parquet(src)

    def stream():
        return raw_stream(spark, src, "raw_orders", files_per_trigger=1)

    sorders.dedup_orders(spark, stream(), f"{scratch}/dedup", f"{scratch}/dedup-cp")
    sorders.status_counts(spark, stream(), f"{scratch}/status", f"{scratch}/status-cp")
    # A re-extraction repeats every order of the first file.
    second.unionByName(first).write.mode("append").parquet(src)
    deduped = sorders.dedup_orders(spark, stream(), f"{scratch}/dedup", f"{scratch}/dedup-cp")
    counts = sorders.status_counts(spark, stream(), f"{scratch}/status", f"{scratch}/status-cp")
    ids = [r.order_id for r in deduped.collect()]
    assert len(ids) == len(set(ids))
    assert multiset(deduped) == multiset(orders.distinct())
    want = orders.groupBy("order_status").agg(F.countDistinct("order_id").alias("n_orders"))
    assert multiset(counts) == multiset(want)


def test_late_rows_are_flagged_behind_the_watermark(spark, scratch):
    from golden import ORDERS, _orders
    from ordermart.schemas import raw_schema

    src = f"{scratch}/arrivals"
    batches = [ORDERS[:3], ORDERS[3:6], ORDERS[6:]]
    # An order purchased three weeks before the newest one arrives in the last batch.
    late = ("o9", "c9", "created", "2018-01-10 10:00:00", None, None, None, None)
    batches[2] = batches[2] + [late]
    for rows in batches:
        spark.createDataFrame(_orders(rows), raw_schema("raw_orders")).coalesce(1).write.mode("append").parquet(src)
    stream = raw_stream(spark, src, "raw_orders", files_per_trigger=1)
    report = sorders.late_arrivals(spark, stream, f"{scratch}/out", f"{scratch}/cp", delay="7 days")
    flagged = spark.read.parquet(f"{scratch}/out/rows")
    assert [r.order_id for r in flagged.where("is_late").collect()] == ["o9"]
    assert report.agg(F.sum("n_rows")).first()[0] == 9
    assert report.agg(F.sum("n_late_rows")).first()[0] == 1


def test_watermark_report_is_the_same_across_a_restart(spark, scratch):
    from golden import ORDERS, _orders
    from ordermart.schemas import raw_schema

    late = ("o9", "c9", "created", "2018-01-10 10:00:00", None, None, None, None)
    batches = [ORDERS[:3], ORDERS[3:6], ORDERS[6:] + [late]]

    def write(src, rows):
        spark.createDataFrame(_orders(rows), raw_schema("raw_orders")).coalesce(1).write.mode("append").parquet(src)

    def report(src, root):
        stream = raw_stream(spark, src, "raw_orders", files_per_trigger=1)
        return sorted(map(tuple, sorders.late_arrivals(spark, stream, f"{root}/out", f"{root}/cp").collect()))

    once, twice = f"{scratch}/once", f"{scratch}/twice"
    for rows in batches:
        write(once, rows)
    whole = report(once, f"{scratch}/r1")
    for rows in batches[:2]:
        write(twice, rows)
    report(twice, f"{scratch}/r2")
    write(twice, batches[2])
    assert report(twice, f"{scratch}/r2") == whole


def test_replaying_a_micro_batch_changes_nothing(spark, scratch):
    raw = raw_tables(spark)
    batch = smarts.envelope(
        {
            "orders": raw.orders,
            "order_items": raw.order_items,
            "customers": raw.customers,
            "payments": raw.payments,
        }
    )
    mart = smarts.monthly_revenue_mart(spark, f"{scratch}/replay")
    mart.process(batch, 0)
    first = multiset(mart.stored())
    # Spark replays the last uncommitted batch after a failure, with the same id.
    mart.process(batch, 0)
    assert multiset(mart.stored()) == first == multiset(Models(raw).mart_monthly_revenue)


def test_mart_survives_a_stop_during_its_write(spark, scratch):
    raw = raw_tables(spark)
    early = F.col("order_purchase_timestamp") < F.lit("2018-02-01").cast("timestamp_ntz")
    tables = {"order_items": raw.order_items, "customers": raw.customers, "payments": raw.payments}
    mart = smarts.monthly_revenue_mart(spark, f"{scratch}/stopped")
    mart.process(smarts.envelope({"orders": raw.orders.where(early)} | tables), 0)
    before = multiset(mart.stored())
    # What a killed write leaves: files of the next version, without the marker.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/stopped/mart/version={2:012d}"
    )
    assert multiset(mart.stored()) == before
    rest = {name: table.limit(0) for name, table in tables.items()}
    mart.process(smarts.envelope({"orders": raw.orders.where(~early)} | rest), 1)
    assert multiset(mart.stored()) == multiset(Models(raw).mart_monthly_revenue)


def test_streams_read_a_file_or_a_folder_of_part_files(spark, sf001, scratch):
    orders = read_raw(spark, sf001).orders
    orders.repartition(3).write.parquet(f"{scratch}/extract/raw_orders.parquet")
    for name, folder in {"file": sf001, "folder": f"{scratch}/extract"}.items():
        stream = raw_stream(spark, folder, "raw_orders", single_file_layout=True)
        got = sorders.dedup_orders(spark, stream, f"{scratch}/{name}", f"{scratch}/{name}-cp")
        assert got.count() == orders.select("order_id").distinct().count()
