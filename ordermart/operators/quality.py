"""Data-quality checks.

Each generic check returns a DataFrame of violations (no rows means the check
passes) or, for table-level checks, one row per checked object with a
``passed`` flag.  ``dq_suite`` evaluates the warehouse's declared checks in as
few passes as possible: all row-level checks of a table (not-null,
non-negative, required-when) fuse into one aggregation over that table,
and each uniqueness or accepted-values check is one grouping (of the key, or of
the few offending values) with map-side partial counts, so a hot key never
travels as raw rows and no table is expanded for a distinct count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import DELIVERED, ORDER_STATUSES

# ---------------------------------------------------------------------------
# Generic checks


def dq_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def dq_unique(df: DataFrame, columns: list[str] | str) -> DataFrame:
    """Each non-NULL key value carried by two or more rows, with ``n_rows``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return (
        keyed.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def dq_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Each non-NULL value of ``column`` outside ``values`` (exact comparison), with ``n_rows``."""
    allowed = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def dq_non_negative(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any of ``columns`` is negative; zero and NULL pass."""
    return df.where(_any_negative(columns))


def dq_required_when(df: DataFrame, condition: Column, column: str) -> DataFrame:
    """Rows that meet ``condition`` but have no value in ``column``."""
    return df.where(F.coalesce(condition, F.lit(False)) & F.col(column).isNull())


def dq_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` matches no parent row; a NULL key is an orphan.

    A left anti join: only the parent's key column is read, and AQE may
    broadcast the parent keys once it has measured them.
    """
    parent_keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(parent_keys, child[key] == parent_keys["_parent_key"], "left_anti")


def dq_reconcile(
    mart_monthly_revenue: DataFrame, fct_order_items: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Mart revenue against revenue recomputed from delivered fact rows, within ``tolerance``."""
    mart = mart_monthly_revenue.agg(F.sum("total_revenue").cast("decimal(38,2)").alias("mart_total"))
    per_order = (
        fct_order_items.where(F.col("order_status") == F.lit(DELIVERED))
        .groupBy("order_id")
        .agg(F.sum(F.col("item_price") + F.col("freight_value")).alias("_order_total"))
    )
    fact = per_order.agg(F.sum("_order_total").cast("decimal(38,2)").alias("recomputed_total"))
    both = mart.crossJoin(fact)
    diff = F.abs(F.col("mart_total") - F.col("recomputed_total")).cast("decimal(38,2)")
    return both.select(
        "mart_total",
        "recomputed_total",
        diff.alias("abs_difference"),
        F.coalesce(diff < F.lit(tolerance).cast("decimal(38,10)"), F.lit(False)).alias("passed"),
    )


@dataclass(frozen=True)
class Bound:
    """A range rule for one column; a NULL value always fails."""

    column: str
    low: float | None = None
    high: float | None = None
    low_inclusive: bool = False
    high_inclusive: bool = False

    def holds(self) -> Column:
        c = F.col(self.column)
        cond = c.isNotNull()
        if self.low is not None:
            cond = cond & ((c >= self.low) if self.low_inclusive else (c > self.low))
        if self.high is not None:
            cond = cond & ((c <= self.high) if self.high_inclusive else (c < self.high))
        return F.coalesce(cond, F.lit(False))


# The range rules the warehouse declares for its monthly mart and delivery mart.
MONTHLY_REVENUE_BOUNDS = [
    Bound("total_revenue", low=0),
    Bound("n_orders", low=0),
    Bound("avg_order_value", low=0, high=10000),
]
LATE_SHARE_BOUNDS = [Bound("pct_late_deliveries", low=0, high=100, low_inclusive=True, high_inclusive=True)]


def dq_range(df: DataFrame, bounds: list[Bound]) -> DataFrame:
    """Rows that break any of ``bounds``."""
    ok = reduce(lambda a, b: a & b, [b.holds() for b in bounds])
    return df.where(~ok)


def dq_key_cardinality(checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per ``(table_name, df, column)``: row count against distinct non-NULL key count."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(column).alias("n_distinct"),
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("n_rows").cast("long"),
            F.col("n_distinct").cast("long"),
            (F.col("n_rows") == F.col("n_distinct")).alias("passed"),
        )
        for table, df, column in checks
    ]
    return reduce(DataFrame.unionByName, parts)


RAW_VOLUME_FLOORS = {
    "raw_orders": 90000,
    "raw_order_items": 0,
    "raw_customers": 0,
    "raw_products": 0,
    "raw_payments": 0,
    "raw_category_translation": 0,
}

VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("table_exists", T.BooleanType(), False),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("min_rows", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


def dq_table_volume(
    spark: SparkSession,
    locate: Callable[[str], DataFrame | None],
    floors: dict[str, int] | None = None,
) -> DataFrame:
    """Each expected table must exist and hold more rows than its floor.

    ``locate`` maps a table name to its DataFrame, or None when it does not
    exist (see ``catalog_locator`` and ``folder_locator``).  Row counts are
    one tiny aggregate per table, unioned into a single plan.
    """
    floors = RAW_VOLUME_FLOORS if floors is None else floors
    parts = []
    missing = []
    for table, floor in floors.items():
        df = locate(table)
        if df is None:
            missing.append((table, False, None, int(floor), False))
            continue
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(table).alias("table_name"),
                F.lit(True).alias("table_exists"),
                F.col("n_rows").cast("long"),
                F.lit(int(floor)).cast("long").alias("min_rows"),
                (F.col("n_rows") > F.lit(int(floor))).alias("passed"),
            )
        )
    if missing:
        parts.append(spark.createDataFrame(missing, VOLUME_SCHEMA))
    if not parts:
        return spark.createDataFrame([], VOLUME_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def catalog_locator(spark: SparkSession, database: str | None = None) -> Callable[[str], DataFrame | None]:
    """Locate tables in the session catalog."""

    def locate(table: str) -> DataFrame | None:
        name = f"{database}.{table}" if database else table
        return spark.table(name) if spark.catalog.tableExists(name) else None

    return locate


def folder_locator(spark: SparkSession, folder: str) -> Callable[[str], DataFrame | None]:
    """Locate ``<folder>/<table>.parquet`` files; an unreadable or absent file counts as missing."""

    def locate(table: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
        except Exception as exc:  # Spark raises AnalysisException for a missing path
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    return locate


def dq_export_drift(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare an exported KPI record with freshly computed KPIs (revenue and top category)."""
    s = saved.select(
        F.col("total_revenue").cast("double").alias("saved_total_revenue"),
        F.col("top_category_by_revenue").alias("saved_top_category"),
    )
    f = fresh.select(
        F.col("total_revenue").cast("double").alias("fresh_total_revenue"),
        F.col("top_category_by_revenue").alias("fresh_top_category"),
    )
    both = s.crossJoin(f)
    return both.select(
        "saved_total_revenue",
        "fresh_total_revenue",
        "saved_top_category",
        "fresh_top_category",
        (
            F.col("saved_total_revenue").eqNullSafe(F.col("fresh_total_revenue"))
            & F.col("saved_top_category").eqNullSafe(F.col("fresh_top_category"))
        ).alias("passed"),
    )


# ---------------------------------------------------------------------------
# The declared suite


def _any_negative(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])


@dataclass(frozen=True)
class Check:
    """One declared check: its table, kind, column (None for table-level custom checks) and severity."""

    table: str
    check: str
    column: str | None
    severity: str = "error"


_UNIQUE_KEYS = [
    ("stg_orders", "order_id"),
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_payments", "order_id"),
    ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_id"),
    ("dim_date", "date_day"),
    ("mart_monthly_revenue", "order_month"),
    ("mart_category_performance", "category"),
    ("mart_delivery_performance", "customer_state"),
]
_EXTRA_NOT_NULL = [
    ("stg_orders", "order_status"),
    ("stg_order_items", "order_id"),
    ("stg_order_items", "product_id"),
    ("stg_order_items", "item_price"),
    ("stg_customers", "customer_unique_id"),
    ("stg_products", "category_english"),
    ("stg_payments", "total_payment_value"),
    ("fct_order_items", "order_id"),
    ("fct_order_items", "product_id"),
    ("fct_order_items", "item_price"),
    ("mart_monthly_revenue", "total_revenue"),
]

# The warehouse's 34 declared checks.
DECLARED_CHECKS: list[Check] = (
    [Check(t, "unique", c) for t, c in _UNIQUE_KEYS]
    + [Check(t, "not_null", c) for t, c in _UNIQUE_KEYS + _EXTRA_NOT_NULL]
    + [
        Check("stg_orders", "accepted_values", "order_status"),
        Check("stg_order_items", "no_negative_prices", None),
        Check("stg_orders", "delivered_has_delivery_date", None, "warn"),
    ]
)

SUITE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("severity", T.StringType(), False),
        T.StructField("failures", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def _row_check_failure(check: Check) -> Column:
    """Aggregate expression counting a row-level check's failures in one pass over its table."""
    if check.check == "not_null":
        return F.count_if(F.col(check.column).isNull())
    if check.check == "no_negative_prices":
        return F.count_if(_any_negative(["item_price", "freight_value"]))
    if check.check == "delivered_has_delivery_date":
        return F.count_if(
            F.coalesce(F.col("order_status") == F.lit(DELIVERED), F.lit(False))
            & F.col("order_delivered_customer_ts").isNull()
        )
    raise ValueError(f"not a row-level check: {check.check}")


def _result_rows(failures: DataFrame, checks: list[Check], columns: list[str], index: dict) -> DataFrame:
    """Turn one row of failure counts into one result row per check."""
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(index[ch]).alias("_position"),
                    F.lit(ch.table).alias("table_name"),
                    F.lit(ch.check).alias("check_name"),
                    F.lit(ch.column).cast("string").alias("column_name"),
                    F.lit(ch.severity).alias("severity"),
                    F.col(col).cast("long").alias("failures"),
                )
                for ch, col in zip(checks, columns)
            ]
        )
    )
    return failures.select(rows).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def run_checks(tables: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Evaluate declared checks over the given tables (checks on absent tables are skipped).

    Returns ``(table_name, check_name, column_name, severity, failures, status)``;
    ``failures`` counts rows for row-level checks and distinct offending values
    for ``unique`` and ``accepted_values``.
    """
    checks = [c for c in (DECLARED_CHECKS if checks is None else checks) if c.table in tables]
    index = {c: i for i, c in enumerate(checks)}
    parts: list[DataFrame] = []
    grouped = {"unique", "accepted_values"}
    for table in dict.fromkeys(c.table for c in checks):
        df = tables[table]
        own = [c for c in checks if c.table == table]
        if table == "stg_payments" and own[0].check == "unique" and len(own) > 1:
            # A summary per order is itself grouped by order: all its checks share that one grouping.
            cols = [f"_f{i}" for i in range(len(own))]
            per_key = df.groupBy(own[0].column).agg(F.count("*").alias(cols[0]), *[_row_check_failure(c).alias(n) for c, n in zip(own[1:], cols[1:])])
            repeated = F.count_if(F.col(own[0].column).isNotNull() & (F.col(cols[0]) > 1)).alias(cols[0])
            parts.append(_result_rows(per_key.agg(repeated, *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in cols[1:]]), own, cols, index))
            continue
        row_checks = [c for c in own if c.check not in grouped]
        if row_checks:
            cols = [f"_f{i}" for i in range(len(row_checks))]
            agg = df.agg(*[_row_check_failure(c).alias(n) for c, n in zip(row_checks, cols)])
            parts.append(_result_rows(agg, row_checks, cols, index))
        # Distinct offending values: filter or group first, so only offenders are counted.
        for c in [c for c in checks if c.table == table and c.check in grouped]:
            offenders = (
                dq_unique(df, c.column) if c.check == "unique" else dq_accepted_values(df, c.column, ORDER_STATUSES)
            )
            agg = offenders.agg(F.count(F.lit(1)).alias("_f"))
            parts.append(_result_rows(agg, [c], ["_f"], index))
    result = reduce(DataFrame.unionByName, parts).orderBy("_position")
    return result.select([F.col(f.name) for f in SUITE_SCHEMA.fields])


def _suite_sql(checks: list[Check]) -> str:
    parts = []
    for c in checks:
        col = f"'{c.column}'" if c.column else "CAST(NULL AS VARCHAR)"
        if c.check == "unique":
            failures = (
                f"(SELECT COUNT(*) FROM (SELECT {c.column} FROM {c.table} WHERE {c.column} IS NOT NULL "
                f"GROUP BY {c.column} HAVING COUNT(*) > 1) d)"
            )
        elif c.check == "not_null":
            failures = f"(SELECT COUNT(*) FROM {c.table} WHERE {c.column} IS NULL)"
        elif c.check == "accepted_values":
            allowed = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
            failures = (
                f"(SELECT COUNT(DISTINCT {c.column}) FROM {c.table} "
                f"WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({allowed}))"
            )
        elif c.check == "no_negative_prices":
            failures = f"(SELECT COUNT(*) FROM {c.table} WHERE item_price < 0 OR freight_value < 0)"
        else:
            failures = (
                f"(SELECT COUNT(*) FROM {c.table} "
                f"WHERE order_status = 'delivered' AND order_delivered_customer_ts IS NULL)"
            )
        parts.append(
            f"SELECT '{c.table}' AS table_name, '{c.check}' AS check_name, {col} AS column_name, "
            f"'{c.severity}' AS severity, CAST({failures} AS BIGINT) AS failures, "
            f"CASE WHEN {failures} = 0 THEN 'pass' ELSE '{c.severity}' END AS status"
        )
    return "\nUNION ALL\n".join(parts)


DQ_SUITE_SQL = _suite_sql(DECLARED_CHECKS)

DQ_NOT_NULL_SQL = "SELECT * FROM stg_order_items WHERE item_price IS NULL"

DQ_UNIQUE_SQL = """
SELECT order_id, COUNT(*) AS n_rows FROM stg_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) > 1
"""

DQ_ACCEPTED_VALUES_SQL = f"""
SELECT order_status, COUNT(*) AS n_rows FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ({", ".join(f"'{s}'" for s in ORDER_STATUSES)})
GROUP BY order_status
"""

DQ_NON_NEGATIVE_SQL = "SELECT * FROM stg_order_items WHERE item_price < 0 OR freight_value < 0"

DQ_REQUIRED_WHEN_SQL = """
SELECT * FROM stg_orders WHERE order_status = 'delivered' AND order_delivered_customer_ts IS NULL
"""

DQ_ORPHANS_SQL = """
SELECT i.* FROM stg_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)
"""

DQ_RECONCILE_SQL = """
WITH m AS (SELECT CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS mart_total FROM mart_monthly_revenue),
     f AS (SELECT CAST(SUM(t) AS DECIMAL(38,2)) AS recomputed_total
           FROM (SELECT order_id, SUM(item_price + freight_value) AS t FROM fct_order_items
                 WHERE order_status = 'delivered' GROUP BY order_id) o)
SELECT mart_total, recomputed_total, CAST(abs(mart_total - recomputed_total) AS DECIMAL(38,2)) AS abs_difference,
       COALESCE(abs(mart_total - recomputed_total) < 0.01, false) AS passed
FROM m CROSS JOIN f
"""

DQ_RANGE_SQL = """
SELECT order_month, n_orders, total_revenue, avg_order_value FROM mart_monthly_revenue
WHERE NOT COALESCE(total_revenue > 0 AND n_orders > 0 AND avg_order_value > 0 AND avg_order_value < 10000, false)
"""

DQ_KEY_CARDINALITY_SQL = """
SELECT 'dim_customers' AS table_name, 'customer_unique_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT customer_unique_id) AS BIGINT) AS n_distinct,
       COUNT(*) = COUNT(DISTINCT customer_unique_id) AS passed
FROM dim_customers
UNION ALL
SELECT 'mart_category_performance', 'category', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT category) AS BIGINT),
       COUNT(*) = COUNT(DISTINCT category)
FROM mart_category_performance
"""

DQ_TABLE_VOLUME_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, true AS table_exists, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    f"CAST({floor} AS BIGINT) AS min_rows, COUNT(*) > {floor} AS passed FROM {t}"
    for t, floor in RAW_VOLUME_FLOORS.items()
)
