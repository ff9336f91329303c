"""Read the raw extracts as DataFrames with their declared types.

Reading is lazy: each reader returns a DataFrame whose scan Catalyst prunes to
the columns a job uses and into which it pushes the job's filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import RAW_TABLES, raw_schema


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in raw_schema(table).fields])


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with the declared column types.

    The declared schema is handed to the reader, so no file footer is opened to
    infer one; columns an extract lacks read as NULL.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    return spark.read.schema(raw_schema(table)).parquet(path)


class RawTables:
    """The six raw extracts of one load.

    Each table is a DataFrame or a zero-argument function returning one; a
    function is called on first use, so a job that reads two tables never
    touches the other four.
    """

    NAMES = ("orders", "order_items", "customers", "products", "payments", "category_translation")

    def __init__(self, orders, order_items, customers, products, payments, category_translation):
        self._tables = dict(zip(self.NAMES, (orders, order_items, customers, products, payments, category_translation)))

    def _get(self, name: str) -> DataFrame:
        value = self._tables[name]
        if not isinstance(value, DataFrame):
            value = value()
            self._tables[name] = value
        return value

    orders = property(lambda self: self._get("orders"))
    order_items = property(lambda self: self._get("order_items"))
    customers = property(lambda self: self._get("customers"))
    products = property(lambda self: self._get("products"))
    payments = property(lambda self: self._get("payments"))
    category_translation = property(lambda self: self._get("category_translation"))

    def by_table_name(self) -> dict[str, DataFrame]:
        """The six tables keyed by raw table name (``raw_orders`` ...)."""
        return {table: getattr(self, logical) for logical, table in RAW_TABLES.items()}


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    """The six raw tables of a folder of ``raw_<name>.parquet`` files, each read on first use."""

    def reader(table: str):
        return lambda: read_raw_table(spark, folder, table)

    return RawTables(**{logical: reader(table) for logical, table in RAW_TABLES.items()})


def raw_from_catalog(spark: SparkSession, database: str | None = None) -> RawTables:
    """Read the six raw tables from the session catalog (as written by ``raw_layer_load``)."""
    prefix = f"{database}." if database else ""

    def reader(table: str):
        return lambda: conform(spark.table(prefix + table), table)

    return RawTables(**{logical: reader(table) for logical, table in RAW_TABLES.items()})
