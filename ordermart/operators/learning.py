"""Learned models over the warehouse: late-delivery risk, customer segments, category demand.

All three run on Spark: features are DataFrame expressions, models are Spark
ML estimators (logistic regression, k-means) or closed-form least squares
computed with grouped sums, so training data never leaves the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import calendar_days_between, day_of_week_sunday_zero
from ordermart.operators.marts import delivered, with_category
from ordermart.schemas import DELIVERED
from ordermart.session import checkpoint_root

# Statuses of orders that are still on their way and can be scored.
OPEN_STATUSES = ["shipped", "invoiced", "processing", "approved", "created"]

NUMERIC_FEATURES = [
    "purchase_hour",
    "purchase_dow",
    "purchase_month",
    "promised_days",
    "n_items",
    "n_sellers",
    "items_value",
    "freight_value",
    "freight_share",
    "max_installments",
]


def _computed_once(rows: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, for training that reads them many times."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def order_features(fct: DataFrame) -> DataFrame:
    """One row per order with features known at purchase time and, for delivered orders, the label.

    Grouped by order id with partial aggregation; the order-level columns are
    the same on every line of an order, so ``first`` picks any of them.
    """
    per_order = fct.groupBy("order_id").agg(
        F.first("order_status").alias("order_status"),
        F.first("order_purchase_ts").alias("order_purchase_ts"),
        F.first("order_estimated_delivery_ts").alias("order_estimated_delivery_ts"),
        F.first("order_delivered_customer_ts").alias("order_delivered_customer_ts"),
        F.first("customer_state").alias("customer_state"),
        F.first("primary_payment_type").alias("primary_payment_type"),
        F.max("max_installments").alias("max_installments"),
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.sum("item_price").cast("double").alias("items_value"),
        F.sum("freight_value").cast("double").alias("freight_value"),
        F.max("is_late_delivery").alias("is_late_delivery"),
    )
    return per_order.select(
        "order_id",
        "order_status",
        "order_purchase_ts",
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("primary_payment_type", F.lit("?")).alias("primary_payment_type"),
        F.hour("order_purchase_ts").cast("double").alias("purchase_hour"),
        day_of_week_sunday_zero(F.col("order_purchase_ts").cast("date")).cast("double").alias("purchase_dow"),
        F.month("order_purchase_ts").cast("double").alias("purchase_month"),
        F.coalesce(
            calendar_days_between("order_purchase_ts", "order_estimated_delivery_ts").cast("double"), F.lit(0.0)
        ).alias("promised_days"),
        F.col("n_items").cast("double").alias("n_items"),
        F.col("n_sellers").cast("double").alias("n_sellers"),
        F.coalesce("items_value", F.lit(0.0)).alias("items_value"),
        F.coalesce("freight_value", F.lit(0.0)).alias("freight_value"),
        F.coalesce(
            F.col("freight_value") / F.when(F.col("items_value") > 0, F.col("items_value")), F.lit(0.0)
        ).alias("freight_share"),
        F.coalesce(F.col("max_installments").cast("double"), F.lit(1.0)).alias("max_installments"),
        F.when(F.col("is_late_delivery"), 1.0).otherwise(0.0).alias("label"),
        (
            (F.col("order_status") == F.lit(DELIVERED))
            & F.col("order_delivered_customer_ts").isNotNull()
            & F.col("order_estimated_delivery_ts").isNotNull()
        ).alias("is_labelled"),
    )


MAX_STEPS = 500  # of the late-delivery model's optimiser; reaching it is an error


def late_delivery_pipeline() -> Pipeline:
    """Index and one-hot the categorical features, assemble, scale, then logistic regression."""
    state = StringIndexer(inputCol="customer_state", outputCol="state_idx", handleInvalid="keep")
    pay = StringIndexer(inputCol="primary_payment_type", outputCol="pay_idx", handleInvalid="keep")
    onehot = OneHotEncoder(
        inputCols=["state_idx", "pay_idx"], outputCols=["state_vec", "pay_vec"], handleInvalid="keep"
    )
    assemble = VectorAssembler(inputCols=NUMERIC_FEATURES + ["state_vec", "pay_vec"], outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_STEPS, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[state, pay, onehot, assemble, scale, lr])


def fit_late_delivery(labelled: DataFrame) -> PipelineModel:
    """Fit the late-delivery model on labelled orders; an error if it has not converged."""
    model = late_delivery_pipeline().fit(labelled)
    if model.stages[-1].summary.totalIterations >= MAX_STEPS:
        raise RuntimeError(f"the late-delivery model did not converge within {MAX_STEPS} steps")
    return model


def time_split(features: DataFrame, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Split labelled orders by purchase time: the earliest ``train_share`` trains, the rest is held out."""
    labelled = features.where("is_labelled")
    day = F.datediff(F.col("order_purchase_ts").cast("date"), F.lit("1970-01-01").cast("date"))
    cutoff = labelled.agg(F.percentile_approx(day, train_share, 10000).alias("c"))
    tagged = labelled.crossJoin(cutoff).withColumn("_train", day < F.col("c"))
    return tagged.where("_train").drop("c", "_train"), tagged.where(~F.col("_train")).drop("c", "_train")


def train_late_delivery(fct: DataFrame):
    """Fit the late-delivery model on the earlier orders; returns ``(model, held_out_auc)``."""
    features = _computed_once(order_features(fct))
    train, test = time_split(features)
    model = fit_late_delivery(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return model, auc


def late_delivery_scores(fct: DataFrame) -> DataFrame:
    """Late-delivery risk of open orders (not yet delivered) from a model trained on all delivered ones.

    Scoring fits on every labelled order; ``late_delivery_evaluation`` measures
    the same pipeline on a time split.
    """
    features = _computed_once(order_features(fct))
    model = fit_late_delivery(features.where("is_labelled"))
    open_orders = features.where(F.col("order_status").isin(OPEN_STATUSES))
    scored = model.transform(open_orders)
    p = vector_to_array("probability")[1]
    return scored.select(
        "order_id",
        "order_status",
        "order_purchase_ts",
        "customer_state",
        F.col("promised_days").cast("long").alias("promised_days"),
        p.alias("p_late"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
    )


def rfm_features(fct: DataFrame) -> DataFrame:
    """Per person: days since last delivered purchase (to the latest purchase overall), orders, revenue."""
    rows = delivered(fct).where(F.col("customer_unique_id").isNotNull())
    per = rows.groupBy("customer_unique_id").agg(
        F.max("order_purchase_ts").alias("_last"),
        F.countDistinct("order_id").cast("long").alias("frequency"),
        F.sum("item_total_value").cast("double").alias("monetary"),
    )
    latest = rows.agg(F.max("order_purchase_ts").alias("_now"))
    return per.crossJoin(latest).select(
        "customer_unique_id",
        calendar_days_between("_last", "_now").alias("recency_days"),
        "frequency",
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
    )


def customer_segments_rfm(fct: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Cluster people by recency, frequency and monetary value with k-means, iterated to convergence.

    Features are log-scaled and standardised; segments are numbered 0..k-1 by
    ascending mean monetary value, so the numbering is stable across runs.
    Raises an error if the clusters still move after ``max_iter`` iterations.
    """
    rfm = _computed_once(rfm_features(fct)).select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"),
    )
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(rfm)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="_cluster").fit(
        scaled
    )
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not converge in {max_iter} iterations")
    clustered = model.transform(scaled)
    order = clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_mean_m"))
    # This window orders the k cluster summaries only (k rows).
    by_monetary = Window.orderBy(F.col("_mean_m").asc(), F.col("_cluster").asc())
    ranked = order.select("_cluster", (F.rank().over(by_monetary) - 1).cast("long").alias("segment"))
    return clustered.join(F.broadcast(ranked), "_cluster").select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "segment"
    )


def category_monthly_history(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Expected item revenue per category and month, with a month index for trend fitting.

    All categories share one calendar, from the first to the latest purchase in
    the data; months without sales are 0.  Lines of orders still on their way
    count at the share of closed orders' value that was delivered, so recent
    months are complete.  The latest month is scaled up to its full length if
    the data ends within it.
    """
    price, status = F.col("item_price").cast("double"), F.col("order_status")
    is_open = F.coalesce(status.isin(OPEN_STATUSES), F.lit(False))
    per_product = fct.where("order_month is not null").groupBy("product_id", "order_month").agg(
        F.sum(F.when(status == DELIVERED, price)).alias("delivered"),
        F.sum(F.when(is_open, price)).alias("open"),
        F.sum(F.when(~is_open, price)).alias("closed"),
        F.max("order_purchase_ts").alias("latest"),
    )
    sums = with_category(per_product, dim_products).groupBy("category", "order_month").agg(
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("delivered", "open", "closed")],
        F.max("latest").alias("latest"),
    )
    # Few rows, read three times below: cut off from the order lines they come from.
    sums = _computed_once(sums)
    whole = sums.agg(
        F.min("order_month").cast("date").alias("first"),
        F.max("latest").cast("date").alias("latest"),
        F.coalesce(F.sum("delivered") / F.nullif(F.sum("closed"), F.lit(0.0)), F.lit(1.0)).alias("delivered_share"),
    )
    last_month = F.trunc("latest", "month")
    months = whole.select(
        F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("order_month"),
        "delivered_share",
        last_month.alias("last_month"),
        (F.dayofmonth("latest") / F.dayofmonth(F.last_day("latest"))).alias("last_month_share"),
    )
    revenue = F.coalesce(F.col("delivered") + F.col("open") * F.col("delivered_share"), F.lit(0.0))
    covered = F.when(F.col("order_month") == F.col("last_month"), F.col("last_month_share")).otherwise(1.0)
    return (
        sums.select("category")
        .distinct()
        .crossJoin(months)
        .join(sums.select("category", "order_month", "delivered", "open"), ["category", "order_month"], "left")
        .select(
            "category",
            "order_month",
            (revenue / covered).alias("revenue"),
            (F.year("order_month") * 12 + F.month("order_month") - 1).cast("double").alias("month_index"),
        )
    )


def linear_trend_forecast(history: DataFrame, horizon_months: int = 1) -> DataFrame:
    """Per category, an ordinary least-squares line through monthly revenue, evaluated ``horizon_months`` ahead.

    The fit uses grouped sums (n, sum x, sum y, sum xy, sum x^2), so each
    category's history is reduced map-side; a category with one month of
    history forecasts its last value.  Forecasts are floored at zero.
    """
    stats = history.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("month_index").alias("sx"),
        F.sum("revenue").alias("sy"),
        F.sum(F.col("month_index") * F.col("revenue")).alias("sxy"),
        F.sum(F.col("month_index") * F.col("month_index")).alias("sxx"),
        F.max("month_index").alias("last_index"),
        F.max_by("revenue", "month_index").alias("last_revenue"),
        F.max("order_month").alias("last_month"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    target = F.col("last_index") + F.lit(float(horizon_months))
    forecast = F.when(F.col("n") >= 2, intercept + slope * target).otherwise(F.col("last_revenue"))
    return stats.select(
        "category",
        F.add_months("last_month", horizon_months).alias("forecast_month"),
        F.col("n").cast("long").alias("n_months"),
        F.col("last_revenue"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
    )


def category_demand_forecast(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Next month's delivered revenue per category from a linear trend over its monthly history."""
    return linear_trend_forecast(category_monthly_history(fct, dim_products))


def forecast_backtest(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Hold out the latest month of all categories, forecast it from the earlier ones, report the errors."""
    history = category_monthly_history(fct, dim_products)
    last = history.groupBy("category").agg(F.max("month_index").alias("_last"))
    tagged = history.join(last, "category")
    train = tagged.where(F.col("month_index") < F.col("_last")).drop("_last")
    actual = tagged.where(F.col("month_index") == F.col("_last")).select("category", F.col("revenue").alias("actual"))
    fc = linear_trend_forecast(train)
    return fc.join(actual, "category").select(
        "category", "forecast_revenue", "actual", F.abs(F.col("forecast_revenue") - F.col("actual")).alias("abs_error")
    )


def late_delivery_evaluation(fct: DataFrame) -> DataFrame:
    """Held-out quality of the late-delivery model: orders in each split, late share, ROC AUC on the later orders."""
    features = _computed_once(order_features(fct))
    train, test = time_split(features)
    model = fit_late_delivery(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(scored)
    counts = train.agg(F.count(F.lit(1)).alias("n_train")).crossJoin(
        scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg("label").alias("test_late_share"),
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("test_accuracy"),
        )
    )
    return counts.select(
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        "test_late_share",
        "test_accuracy",
        F.lit(auc).alias("test_auc_roc"),
        F.lit(pr).alias("test_auc_pr"),
    )
