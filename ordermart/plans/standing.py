"""A warehouse in a shared folder: later processes open it, and updates rewrite only what changed.

Every table is a list of parts, each a folder of its own.  A release lists the parts of all tables, and
publishing one is a single switch: readers see all tables of the old release or all of the new one.
An update writes new parts beside the old ones and takes over the others, so the fact's files of months
without changes stay as they are.  The staging views are queries over the release's raw tables.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import month_start
from ordermart.operators import kpis, quality, staging, star
from ordermart.plans.build import gate, in_parallel
from ordermart.plans.models import ALL_MODELS, MART_MODELS, STAGING_MODELS, Models
from ordermart.schemas import RAW_KEYS, RAW_TABLES, raw_schema
from ordermart.session import key_set, scratch_path
from ordermart.sources.raw import RawTables
from ordermart.sources.versions import VersionedTable, write_parts

# What each written model is computed from; a model whose inputs did not change keeps its parts.
MODEL_INPUTS = {
    "dim_customers": ["raw_customers"],
    "dim_products": ["raw_products", "raw_category_translation"],
    "dim_date": ["raw_orders"],
    "mart_monthly_revenue": ["fct_order_items"],
    "mart_category_performance": ["fct_order_items", "raw_products", "raw_category_translation"],
    "mart_delivery_performance": ["fct_order_items"],
}
MONTHS = {"raw_orders": "order_purchase_timestamp", "fct_order_items": "order_purchase_ts"}


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, with ``n``: how often more in ``new``.

    Nulls are equal.  Both tables are stacked and grouped by all columns.
    """
    both = old.withColumn("n", F.lit(-1)).unionByName(new.withColumn("n", F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum("n").alias("n")).where("n != 0")


class Release:
    """One state of the warehouse: ``parts`` maps each table to its parts, and those to folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str, parts: dict[str, dict[str, str]]):
        self.spark, self.root, self.parts = spark, root, parts

    def _rows(self, table: str, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def raw(self, parts: dict[str, dict[str, str]] | None = None) -> RawTables:
        """The raw tables, or only those of their parts that ``parts`` lists."""
        chosen = self.parts if parts is None else parts
        tables = {n: self._rows(t, list(chosen.get(t, {}).values()), raw_schema(t)) for n, t in RAW_TABLES.items()}
        return RawTables(**tables)

    @cached_property
    def models(self) -> Models:
        """All models: staging computed from the raw tables, the others as stored."""
        lazy = Models(self.raw())
        stored = {n: self._rows(n, list(self.parts[n].values()), lazy.get(n).schema) for n in MART_MODELS if n in self.parts}
        return Models(self.raw(), stored)

    def only_in(self, other: "Release") -> "Release":
        """The parts of this release that the other one lacks."""
        own = {t: {p: f for p, f in parts.items() if other.parts.get(t, {}).get(p) != f} for t, parts in self.parts.items()}
        return Release(self.spark, self.root, own)

    def panels(self, n_categories: int = 10) -> dict[str, DataFrame]:
        """The dashboard's four datasets, all of one release."""
        m = self.models
        return {
            "kpis": m.dashboard_kpis,
            "monthly_trend": kpis.monthly_trend(m.mart_monthly_revenue),
            "top_categories": kpis.top_categories(m.mart_category_performance, n_categories),
            "delivery_by_state": kpis.delivery_by_state(m.mart_delivery_performance),
        }


class StandingWarehouse:
    """The warehouse under ``root``, which must be shared storage.  One writer at a time is assumed.

    Parts that no release needs any more are left to the storage's retention rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._releases = VersionedTable(spark, f"{self.root}/releases")

    def current(self) -> Release:
        """The newest complete release; an empty one before the first."""
        parts: dict[str, dict[str, str]] = {}
        listed = self._releases.read()
        for row in listed.collect() if listed is not None else []:  # one row per part
            parts.setdefault(row.table_name, {})[row.part] = row.folder
        return Release(self.spark, self.root, parts)

    def _write(self, table: str, rows: DataFrame) -> dict[str, str]:
        """Write new parts of a table: one per month where it is kept by month, else a single one."""
        folder = f"{table}/{uuid.uuid4().hex}"
        if table not in MONTHS:
            rows.write.parquet(f"{self.root}/{folder}")
            return {folder: folder}
        return write_parts(rows, self.root, folder, F.date_format(month_start(MONTHS[table]), "yyyy-MM"))

    def _merge(self, old: Release, logical: str, batch: DataFrame) -> tuple[dict[str, str], DataFrame | None]:
        """A raw table's parts after a batch, and its changed rows (None if there are none).

        All stored rows of a key that the batch holds give way to the batch's rows of that key.
        """
        table = RAW_TABLES[logical]
        key, parts, stored = RAW_KEYS[table], old.parts.get(table, {}), getattr(old.raw(), logical)
        if not parts:
            return self._write(table, batch.select(*stored.columns)), batch
        path = scratch_path(self.spark, f"changes-{table}")
        keys = key_set(batch.select(*key).distinct(), f"keys-{table}")
        same_keys = stored.join(keys, key, "left_semi").select(*stored.columns)
        changes = row_changes(same_keys, batch)
        changes.write.parquet(path)
        changed = self.spark.read.schema(changes.schema).parquet(path)
        totals = changed.agg(F.count_if(F.col("n") > 0), F.count_if(F.col("n") < 0)).first()
        if not any(totals):
            return parts, None
        added = changed.where("n > 0").withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("n")
        if not totals[1] and table not in MONTHS:
            return parts | self._write(table, added), changed
        touched = None
        if table in MONTHS:
            touched = {f"part={r[0]}" for r in changed.select(F.date_format(month_start(MONTHS[table]), "yyyy-MM")).distinct().collect()}
        kept = {p: f for p, f in parts.items() if touched is not None and p not in touched}
        rewritten = getattr(old.raw({table: {p: f for p, f in parts.items() if p not in kept}}), logical)
        gone = key_set(changed.select(*key).distinct(), f"changed-{table}")
        rows = rewritten.join(gone, key, "left_anti").select(*stored.columns)
        return kept | self._write(table, rows.unionByName(batch.join(gone, key, "left_semi").select(*stored.columns))), changed

    def _fact_parts(self, old: Release, new: Release, changed: dict[str, DataFrame]) -> tuple[dict[str, str], DataFrame | None]:
        """The fact's parts after an update, and the orders that it computed again (None for all or none).

        The months of these orders are written anew, with the stored rows of their other orders.
        """
        parts = old.parts.get("fct_order_items", {})
        if not parts:
            return self._write("fct_order_items", Models(new.raw()).fct_order_items), None
        raw = new.raw()
        keys = [changed[t].select("order_id") for t in ("raw_orders", "raw_order_items", "raw_payments") if t in changed]
        if "raw_customers" in changed:
            moved = key_set(changed["raw_customers"].select("customer_id").distinct(), "moved-customers")
            keys.append(raw.orders.join(moved, "customer_id", "left_semi").select("order_id"))
        if not keys:
            return parts, None
        touched = key_set(reduce(DataFrame.union, keys).distinct(), "touched-orders")
        orders = old.raw().orders.unionByName(raw.orders).join(touched, "order_id", "left_semi")
        months = {f"part={r[0]}" for r in orders.select(F.date_format(month_start(MONTHS["raw_orders"]), "yyyy-MM")).distinct().collect()}
        current = {name: getattr(raw, name).join(touched, "order_id", "left_semi") for name in ("orders", "order_items", "payments")}
        buyers = key_set(current["orders"].select("customer_id").distinct(), "touched-customers")
        current["customers"] = raw.customers.join(buyers, "customer_id", "left_semi")
        again = Models(RawTables(**{name: current.get(name, getattr(raw, name)) for name in RawTables.NAMES})).fct_order_items
        same = Release(self.spark, self.root, {"fct_order_items": {p: f for p, f in parts.items() if p in months}})
        kept = same.models.fct_order_items.join(touched, "order_id", "left_anti").select(*again.columns)
        return {p: f for p, f in parts.items() if p not in months} | self._write("fct_order_items", kept.unionByName(again)), touched

    @staticmethod
    def _of_people(rows: DataFrame, people: DataFrame, how: str) -> DataFrame:
        return rows.join(people, F.col("customer_unique_id").eqNullSafe(F.col("_person")), how)

    def update(self, batch: RawTables) -> DataFrame:
        """Bring the warehouse up to date with a batch of raw rows, and report what changed.

        The batch may hold new rows and changed ones; see ``_merge``.  All checks run on the new state
        before the switch, and a failed error-level check raises and leaves the old release in place.
        Applying a batch again changes nothing, also after a stop.  The first batch builds the warehouse.

        Returns ``object_name, layer, n_rows, n_added, n_removed`` for the twelve objects: rows after the
        update, and rows found only after or only before it, repeats counting each time.
        """
        old = self.current()
        parts, changed = dict(old.parts), {}

        def merge(logical: str) -> None:
            table = RAW_TABLES[logical]
            parts[table], rows = self._merge(old, logical, getattr(batch, logical))
            if rows is not None:
                changed[table] = rows

        in_parallel([lambda name=name: merge(name) for name in RAW_TABLES])
        people = touched = None
        if "raw_customers" in changed and old.parts.get("dim_customers"):
            people = key_set(changed["raw_customers"].select(F.col("customer_unique_id").alias("_person")).distinct(), "changed-people")
        if changed:
            staged = Release(self.spark, self.root, {t: parts[t] for t in RAW_TABLES.values()})
            gate(quality.run_checks({n: staged.models.get(n) for n in STAGING_MODELS}), "staging")
            parts["fct_order_items"], touched = self._fact_parts(old, staged, changed)
            stale = [n for n, inputs in MODEL_INPUTS.items() if any(parts.get(i) != old.parts.get(i) for i in inputs)]
            fresh = Release(self.spark, self.root, {t: own for t, own in parts.items() if t not in stale}).models
            if people is None and "dim_customers" in stale:
                fresh = fresh.replace("dim_customers", star.dim_customers_to_write(fresh.stg_customers))
            elif people is not None:
                records = self._of_people(fresh.stg_customers, people, "left_semi")
                others = self._of_people(old.models.dim_customers, people, "left_anti")
                fresh = fresh.replace("dim_customers", others.unionByName(star.dim_customers(records)))
            written = {}
            in_parallel([lambda name=name: written.update({name: self._write(name, fresh.get(name))}) for name in stale])
            parts |= written
        new = Release(self.spark, self.root, parts)
        if changed:
            gate(quality.run_checks({n: new.models.get(n) for n in MART_MODELS}), "marts")
            listed = [(table, part, folder) for table, own in parts.items() for part, folder in own.items()]
            self._releases.replace(self.spark.createDataFrame(listed, "table_name string, part string, folder string").coalesce(1))
        return self._report(old, new, people, touched)

    def _report(self, old: Release, new: Release, people: DataFrame | None, touched: DataFrame | None) -> DataFrame:
        """Row counts of all objects and of their changes, from the parts that the releases do not share.

        ``people`` and ``touched`` are the only customers and orders whose stored rows can differ, if known.
        """
        before, after = old.only_in(new), new.only_in(old)
        rows = []
        for name in ALL_MODELS:
            layer = "staging" if name in STAGING_MODELS else "marts"
            row = new.models.get(name).agg(F.count("*").alias("n_rows"))
            sides = self._changed_sides(name, old, new, before, after)
            if sides and name == "fct_order_items" and touched is not None:
                sides = [side.join(touched, "order_id", "left_semi") for side in sides]
            if sides and name == "dim_customers" and people is not None:
                sides = [self._of_people(side, people, "left_semi") for side in sides]
            if sides:
                n, nothing = F.col("n"), F.lit(0)
                row = row.crossJoin(  # one row with one row
                    row_changes(*sides).agg(
                        F.coalesce(F.sum(F.greatest(n, nothing)), nothing).alias("n_added"),
                        F.coalesce(F.sum(F.greatest(-n, nothing)), nothing).alias("n_removed"),
                    )
                )
            else:
                row = row.withColumns({"n_added": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
            rows.append(row.select(F.lit(name).alias("object_name"), F.lit(layer).alias("layer"), "n_rows", "n_added", "n_removed"))
        return reduce(DataFrame.unionByName, rows)

    def _changed_sides(self, name: str, old: Release, new: Release, before: Release, after: Release):
        """The rows of a model before and after that can differ, or None if none can."""
        inputs = {
            "stg_orders": ["raw_orders"],
            "stg_order_items": ["raw_order_items"],
            "stg_customers": ["raw_customers"],
            "stg_payments": ["raw_payments"],
            "stg_products": ["raw_products", "raw_category_translation"],
        }.get(name, [name])
        if not any(release.parts.get(i) for i in inputs for release in (before, after)):
            return None
        if name == "stg_products":
            return old.models.get(name), new.models.get(name)
        if name == "stg_payments" and old.parts:  # sums over all payments of an order, which may lie in several parts
            orders = key_set(before.raw().payments.union(after.raw().payments).select("order_id").distinct(), "paid-orders")
            return tuple(staging.stg_payments(r.raw().payments.join(orders, "order_id", "left_semi")) for r in (old, new))
        schema = new.models.get(name).columns
        return tuple(r.models.get(name).select(*schema) for r in (before, after))
