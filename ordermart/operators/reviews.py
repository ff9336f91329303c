"""Reports on customer reviews: satisfaction by category and seller, by delay, and by the words used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import calendar_days_between, composed, exact_mean, round_half_up
from ordermart.operators.marts import with_category
from ordermart.schemas import DELIVERED


def scored_reviews(raw_order_reviews: DataFrame, *columns: str) -> DataFrame:
    """Reviews with a score, repeated rows once."""
    rows = raw_order_reviews.where(F.col("review_score").isNotNull())
    return rows.dropDuplicates(["review_id"]).select("order_id", "review_score", *columns)


def _reviews_and_mean(rows: DataFrame, *keys: str) -> DataFrame:
    totals = rows.groupBy(*keys).agg(F.sum("n").alias("n_reviews"), F.sum("score").alias("_score"))
    return totals.select(*keys, "n_reviews", round_half_up(exact_mean(F.col("_score"), F.col("n_reviews")), 2).alias("avg_score"))


def mart_customer_satisfaction(raw_order_reviews: DataFrame, raw_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Reviews and their mean score per product category and per seller.

    A review counts once for every different seller and once for every different category among its
    order's lines.  Reviews are summed per order before they meet the lines.
    """
    per_order = scored_reviews(raw_order_reviews).groupBy("order_id").agg(
        F.count("*").alias("n"), F.sum("review_score").alias("score")
    )
    lines = with_category(raw_order_items.select("order_id", "product_id", "seller_id"), dim_products)
    names = F.array(
        F.struct(F.lit("category").alias("grouping"), F.col("category").alias("name")),
        F.struct(F.lit("seller").alias("grouping"), F.col("seller_id").alias("name")),
    )
    reviewed = lines.select("order_id", F.explode(names).alias("of")).select("order_id", "of.*").distinct()
    return _reviews_and_mean(reviewed.join(per_order, "order_id"), "grouping", "name")


def review_score_by_delay(raw_order_reviews: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Reviews and their mean score per day between promised and actual delivery; early days are negative."""
    late = calendar_days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    orders = raw_orders.where(F.col("order_status") == DELIVERED).dropDuplicates(["order_id"])
    orders = orders.select("order_id", late.alias("days_late")).where(F.col("days_late").isNotNull())
    rows = scored_reviews(raw_order_reviews).join(orders, "order_id")
    return _reviews_and_mean(rows.select("days_late", F.lit(1).alias("n"), F.col("review_score").alias("score")), "days_late")


def review_words_by_score(raw_order_reviews: DataFrame) -> DataFrame:
    """How the scores of reviews that use a word differ from those of all reviews with words.

    A word is an unbroken run of letters of a title or a message, in lower case and composed Unicode
    form; it counts once per review.  ``signal`` is the difference of the means in standard errors: far
    below 0 marks a complaint, far above 0 praise.
    """
    def words(column: str):
        letters = F.regexp_extract_all(F.lower(composed(column)), F.lit(r"(\p{L}+)"), F.lit(1))
        return F.coalesce(letters, F.array().cast("array<string>"))

    rows = scored_reviews(raw_order_reviews, "review_comment_title", "review_comment_message")
    rows = rows.select("review_score", F.array_union(words("review_comment_title"), words("review_comment_message")).alias("words"))
    rows = rows.where(F.size("words") > 0)
    score = F.col("review_score")
    everything = rows.agg(F.count("*").alias("_n"), F.sum(score).alias("_s"), F.sum(score * score).alias("_q"))
    found = rows.select(score, F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n_reviews"), F.avg(score).alias("avg_score")
    )
    spread = F.sqrt((F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")).cast("double")) / F.col("_n")
    gap = F.col("avg_score") - F.col("_s") / F.col("_n")
    signal = F.when(spread > 0, gap * F.sqrt(F.col("n_reviews").cast("double")) / spread)
    # The totals are one row.
    return found.crossJoin(everything).select("word", "n_reviews", "avg_score", gap.alias("score_gap"), signal.alias("signal"))


MART_CUSTOMER_SATISFACTION_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_order_reviews WHERE review_score IS NOT NULL),
     g AS (SELECT DISTINCT i.order_id, 'category' AS grouping, coalesce(p.category_english, 'unknown') AS name
           FROM raw_order_items i LEFT JOIN dim_products p USING (product_id)
           UNION ALL SELECT DISTINCT order_id, 'seller', seller_id FROM raw_order_items)
SELECT grouping, name, count(*) AS n_reviews,
       round(CAST(sum(review_score) AS DOUBLE) / count(*) * 100) / 100 AS avg_score
FROM g JOIN r USING (order_id) GROUP BY grouping, name
"""

REVIEW_SCORE_BY_DELAY_SQL = """
SELECT date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days_late,
       count(*) AS n_reviews, round(CAST(sum(review_score) AS DOUBLE) / count(*) * 100) / 100 AS avg_score
FROM (SELECT DISTINCT * FROM raw_order_reviews WHERE review_score IS NOT NULL) r
JOIN (SELECT DISTINCT * FROM raw_orders WHERE order_status = 'delivered') o USING (order_id)
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY ALL
"""
