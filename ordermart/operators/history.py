"""What was known, where people lived and what was under way at each point in time.

These reports follow events in time order.  No task ever holds all events of one key: time is cut into
ranges, each range is worked on by itself, and only its summary is carried to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import composed, safe_ratio
from ordermart.schemas import DELIVERED

# Statuses of orders that are still on their way to the customer.
UNDER_WAY = ["shipped", "invoiced", "processing", "created", "approved"]


def seller_record_at_purchase(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """For each order and seller, the seller's deliveries and late ones before the order was placed.

    Purchases and deliveries of a seller become events.  A purchase counts the deliveries of earlier
    days, carried as running totals over days, and those of its own day before its own time, so a
    window holds one seller's day at most.  An order is never part of its own record, and what
    happens at or after the purchase changes nothing.  Repeated rows change nothing.
    """
    orders = raw_orders.dropDuplicates(["order_id"]).select(
        "order_id",
        F.col("order_purchase_timestamp").alias("bought"),
        F.when(F.col("order_status") == DELIVERED, F.col("order_delivered_customer_date")).alias("arrived"),
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
        .cast("long")
        .alias("late"),
    )
    sold = raw_order_items.select("order_id", "seller_id").distinct().join(orders, "order_id")
    # At equal times the purchase comes first, so it does not count that delivery.
    purchase = F.struct(
        F.col("bought").alias("at"),
        F.lit(0).alias("n"),
        F.lit(0).cast("long").alias("late"),
        "order_id",
        # Taken off again where the order itself arrived before it was placed.
        F.coalesce(F.col("arrived") < F.col("bought"), F.lit(False)).cast("long").alias("own"),
        (F.coalesce(F.col("arrived") < F.col("bought"), F.lit(False)).cast("long") * F.col("late")).alias("own_late"),
    )
    nothing = F.lit(0).cast("long")
    delivery = F.struct(
        F.col("arrived").alias("at"),
        F.lit(1).alias("n"),
        "late",
        F.lit(None).cast("string").alias("order_id"),
        nothing.alias("own"),
        nothing.alias("own_late"),
    )
    events = (
        sold.select("seller_id", F.explode(F.array(purchase, delivery)).alias("event"))
        .select("seller_id", "event.*")
        .where(F.col("at").isNotNull())
        .withColumn("day", F.col("at").cast("date"))
    )
    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy("seller_id", "day")
        .agg(F.sum("n").alias("_n"), F.sum("late").alias("_late"))
        .select(
            "seller_id",
            "day",
            F.coalesce(F.sum("_n").over(earlier_days), nothing).alias("n_before"),
            F.coalesce(F.sum("_late").over(earlier_days), nothing).alias("late_before"),
        )
    )
    same_day = Window.partitionBy("seller_id", "day").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumns({"n_today": F.sum("n").over(same_day), "late_today": F.sum("late").over(same_day)})
    n = F.col("n_before") + F.col("n_today") - F.col("own")
    late = F.col("late_before") + F.col("late_today") - F.col("own_late")
    return (
        known.where(F.col("order_id").isNotNull())
        .join(days, ["seller_id", "day"])
        .select("order_id", "seller_id", n.alias("n_prior_deliveries"), late.alias("n_prior_late"))
        .withColumn("prior_late_share", safe_ratio(F.col("n_prior_late"), F.col("n_prior_deliveries")))
    )


def dim_customers_history(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Where each person lived over time: one row per stay, without overlaps or gaps.

    A customer record takes effect with its first order; of records that take effect at one instant the
    one with the largest ``customer_id`` counts.  A record with the place of the one before it continues
    that stay; any other starts a new one, also on return to an old place.  Places compare by upper-cased
    state and by city without outer spaces in composed Unicode form.

    Records that continue a stay are first dropped month by month, so what remains of a person with very
    many records is small before the person's months meet.
    """
    starts = raw_orders.groupBy("customer_id").agg(F.min("order_purchase_timestamp").alias("valid_from"))
    records = raw_customers.dropDuplicates(["customer_id"]).join(starts, "customer_id")
    place = F.struct(
        F.upper("customer_state").alias("customer_state"), F.trim(composed("customer_city")).alias("customer_city")
    )
    dated = (
        records.select("customer_unique_id", "customer_id", place.alias("place"), "valid_from")
        .groupBy("customer_unique_id", "valid_from")
        .agg(F.max(F.struct("customer_id", "place")).getField("place").alias("place"))
    )
    monthly = Window.partitionBy("customer_unique_id", F.trunc("valid_from", "month")).orderBy("valid_from")
    in_order = Window.partitionBy("customer_unique_id").orderBy("valid_from")

    def changes(rows: DataFrame, window) -> DataFrame:
        return rows.withColumn("_before", F.lag("place").over(window)).where(~F.col("place").eqNullSafe(F.col("_before")))

    stays = changes(changes(dated, monthly), in_order)
    return stays.select(
        "customer_unique_id",
        F.row_number().over(in_order).cast("long").alias("version_no"),
        "place.customer_state",
        "place.customer_city",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def open_order_backlog(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Orders under way at the end of each day, and those overdue, per customer state.

    Each order adds one on the day it opens and takes one off on the day after its last open day, and
    likewise for being overdue.  Summed per state and day, running totals over the calendar give the
    backlog; the orders are never expanded to one row per open day.
    """
    orders = raw_orders.dropDuplicates(["order_id"])
    bought = F.col("order_purchase_timestamp").cast("date")
    arrived = F.col("order_delivered_customer_date").cast("date")
    calendar = orders.agg(F.min(bought).alias("first_day"), F.max(bought).alias("last_day"))
    states = raw_customers.dropDuplicates(["customer_id"]).select("customer_id", F.upper("customer_state").alias("customer_state"))
    spans = orders.select(
        "customer_id",
        bought.alias("opened"),
        F.when(arrived.isNotNull(), arrived).when(F.col("order_status").isin(UNDER_WAY), F.lit("9999-12-31").cast("date")).alias("closed"),
        F.greatest(bought, F.col("order_estimated_delivery_date").cast("date")).alias("due"),
        F.col("order_estimated_delivery_date").isNotNull().alias("promised"),
    ).where("opened < closed")

    def change(day: str, n_open: int, n_overdue: int):
        return F.struct(F.col(day).alias("day"), F.lit(n_open).alias("n_open"), F.lit(n_overdue).alias("n_overdue"))

    overdue = F.when(F.col("promised") & (F.col("due") < F.col("closed")), F.array(change("due", 0, 1), change("closed", 0, -1)))
    steps = F.concat(F.array(change("opened", 1, 0), change("closed", -1, 0)), F.coalesce(overdue, F.array()))
    changes = (
        spans.join(states, "customer_id", "left")
        .select("customer_state", F.explode(steps).alias("step"))
        .select("customer_state", "step.*")
        .groupBy("customer_state", "day")
        .agg(F.sum("n_open").alias("n_open"), F.sum("n_overdue").alias("n_overdue"))
    )
    quiet = changes.select("customer_state").distinct().crossJoin(calendar)  # the calendar is one row
    quiet = quiet.select("customer_state", F.explode(F.sequence("first_day", "last_day")).alias("day"), F.lit(0).alias("n_open"), F.lit(0).alias("n_overdue"))
    daily = changes.unionByName(quiet).groupBy("customer_state", "day").agg(F.sum("n_open").alias("n_open"), F.sum("n_overdue").alias("n_overdue"))
    so_far = Window.partitionBy("customer_state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        "day", "customer_state", F.sum("n_open").over(so_far).alias("n_open"), F.sum("n_overdue").over(so_far).alias("n_overdue")
    )
    last_day = calendar.select("last_day")
    return running.where("n_open > 0").join(F.broadcast(last_day), F.col("day") <= F.col("last_day")).drop("last_day")


SELLER_RECORD_AT_PURCHASE_SQL = """
WITH o AS (SELECT DISTINCT * FROM raw_orders),
     s AS (SELECT DISTINCT i.order_id, i.seller_id, o.order_purchase_timestamp AS bought,
                  CASE WHEN o.order_status = 'delivered' THEN o.order_delivered_customer_date END AS arrived,
                  coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS late
           FROM raw_order_items i JOIN o USING (order_id))
SELECT q.order_id, q.seller_id, CAST(count(d.order_id) AS BIGINT) AS n_prior_deliveries,
       CAST(count(d.order_id) FILTER (d.late) AS BIGINT) AS n_prior_late,
       CASE WHEN count(d.order_id) > 0 THEN CAST(count(d.order_id) FILTER (d.late) AS DOUBLE) / count(d.order_id) END
           AS prior_late_share
FROM s q LEFT JOIN s d ON d.seller_id = q.seller_id AND d.order_id <> q.order_id AND d.arrived < q.bought
GROUP BY q.order_id, q.seller_id
"""

DIM_CUSTOMERS_HISTORY_SQL = """
WITH r AS (SELECT c.customer_unique_id, c.customer_id, upper(c.customer_state) AS customer_state,
                  trim(nfc_normalize(c.customer_city)) AS customer_city, min(o.order_purchase_timestamp) AS valid_from
           FROM (SELECT DISTINCT * FROM raw_customers) c JOIN raw_orders o USING (customer_id) GROUP BY ALL),
     d AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY customer_unique_id, valid_from ORDER BY customer_id DESC) = 1),
     n AS (SELECT *, lag({'s': customer_state, 'c': customer_city}) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) AS b
           FROM d),
     v AS (SELECT * FROM n WHERE b IS NULL OR b.s IS DISTINCT FROM customer_state OR b.c IS DISTINCT FROM customer_city)
SELECT customer_unique_id, row_number() OVER w AS version_no, customer_state, customer_city, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY customer_unique_id ORDER BY valid_from)
"""

OPEN_ORDER_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT * FROM raw_orders),
     days AS (SELECT CAST(unnest(generate_series(min(CAST(order_purchase_timestamp AS DATE)),
                     max(CAST(order_purchase_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, upper(c.customer_state) AS customer_state, count(*) AS n_open,
       count(*) FILTER (CAST(order_estimated_delivery_date AS DATE) <= day) AS n_overdue
FROM o LEFT JOIN (SELECT DISTINCT * FROM raw_customers) c USING (customer_id)
JOIN days ON day >= CAST(order_purchase_timestamp AS DATE)
 AND CASE WHEN order_delivered_customer_date IS NOT NULL THEN day < CAST(order_delivered_customer_date AS DATE)
          ELSE order_status IN ('shipped', 'invoiced', 'processing', 'created', 'approved') END
GROUP BY ALL
"""
