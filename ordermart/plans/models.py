"""The warehouse model graph, built lazily from the six raw tables.

``Models`` wires the operators together the way the warehouse defines them
(staging -> dimensions and fact -> marts -> KPIs).  Each attribute is a lazy
DataFrame created on first use; nothing runs until an action.  When a model is
consumed by several later models (the fact feeds three marts), a build can
``materialize`` it into a table so later plans read it back instead of
recomputing its joins.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ordermart.operators import kpis, marts, staging, star
from ordermart.sources.raw import RawTables

STAGING_MODELS = ["stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_payments"]
MART_MODELS = [
    "dim_customers",
    "dim_products",
    "dim_date",
    "fct_order_items",
    "mart_monthly_revenue",
    "mart_category_performance",
    "mart_delivery_performance",
]
ALL_MODELS = STAGING_MODELS + MART_MODELS


class Models:
    """Lazily built warehouse models over one set of raw tables."""

    def __init__(self, raw: RawTables, overrides: dict[str, DataFrame] | None = None):
        self.raw = raw
        self._overrides = dict(overrides or {})

    def _get(self, name: str, build) -> DataFrame:
        return self._overrides[name] if name in self._overrides else build()

    def replace(self, name: str, df: DataFrame) -> "Models":
        """A copy of this graph in which ``name`` is read from ``df`` (e.g. a written table)."""
        known = {n: getattr(self, n) for n in ALL_MODELS if n in self.__dict__}
        known.update(self._overrides)
        known[name] = df
        return Models(self.raw, known)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._get("stg_orders", lambda: staging.stg_orders(self.raw.orders))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._get("stg_order_items", lambda: staging.stg_order_items(self.raw.order_items))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._get("stg_customers", lambda: staging.stg_customers(self.raw.customers))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._get(
            "stg_products", lambda: staging.stg_products(self.raw.products, self.raw.category_translation)
        )

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._get("stg_payments", lambda: staging.stg_payments(self.raw.payments))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: star.dim_customers(self.stg_customers))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: star.dim_products(self.stg_products))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: star.dim_date(self.stg_orders))

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._get(
            "fct_order_items",
            lambda: star.fct_order_items(
                self.stg_order_items, self.stg_orders, self.stg_payments, self.stg_customers
            ),
        )

    @cached_property
    def mart_monthly_revenue(self) -> DataFrame:
        return self._get("mart_monthly_revenue", lambda: marts.mart_monthly_revenue(self.fct_order_items))

    @cached_property
    def mart_category_performance(self) -> DataFrame:
        return self._get(
            "mart_category_performance",
            lambda: marts.mart_category_performance(self.fct_order_items, self.dim_products),
        )

    @cached_property
    def mart_delivery_performance(self) -> DataFrame:
        return self._get(
            "mart_delivery_performance", lambda: marts.mart_delivery_performance(self.fct_order_items)
        )

    @cached_property
    def headline_metrics(self) -> DataFrame:
        return kpis.headline_metrics(
            self.mart_monthly_revenue,
            self.mart_category_performance,
            self.mart_delivery_performance,
            self.dim_customers,
        )

    @cached_property
    def dashboard_kpis(self) -> DataFrame:
        return kpis.dashboard_kpis(self.mart_monthly_revenue, self.mart_delivery_performance, self.dim_customers)


# Reference SQL of each model, written over the raw tables and the models before it.
MODEL_SQL = {
    "stg_orders": staging.STG_ORDERS_SQL,
    "stg_order_items": staging.STG_ORDER_ITEMS_SQL,
    "stg_customers": staging.STG_CUSTOMERS_SQL,
    "stg_products": staging.STG_PRODUCTS_SQL,
    "stg_payments": staging.STG_PAYMENTS_SQL,
    "dim_customers": star.DIM_CUSTOMERS_SQL,
    "dim_products": star.DIM_PRODUCTS_SQL,
    "dim_date": star.DIM_DATE_SQL,
    "fct_order_items": star.FCT_ORDER_ITEMS_SQL,
    "mart_monthly_revenue": marts.MART_MONTHLY_REVENUE_SQL,
    "mart_category_performance": marts.MART_CATEGORY_PERFORMANCE_SQL,
    "mart_delivery_performance": marts.MART_DELIVERY_PERFORMANCE_SQL,
}


def standalone_sql(sql: str) -> str:
    """Make a query over model names runnable over the raw tables alone.

    Prefixes every model as a common table expression, in dependency order; the
    query itself becomes the final SELECT.
    """
    ctes = ",\n".join(f"{name} AS ({body.strip()})" for name, body in MODEL_SQL.items())
    return f"WITH {ctes}\nSELECT * FROM ({sql.strip()}) AS result"
