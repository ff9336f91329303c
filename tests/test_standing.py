"""The standing warehouse: updates rewrite only what changed, switch at once, and are found by later readers."""

import pytest

from golden import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, raw_tables
from oracle import normalized
from ordermart.plans.build import QualityGateError
from ordermart.plans.models import ALL_MODELS, Models
from ordermart.plans.standing import StandingWarehouse

# A made-up update: o7 arrives later than first known, and o9 is a new order in March.
CHANGED = (*ORDERS[6][:6], "2018-02-20 10:00:00", ORDERS[6][7])
NEW = ("o9", "c9", "delivered", "2018-03-02 10:00:00", None, None, "2018-03-05 10:00:00", "2018-03-04 00:00:00")
BATCH = {
    "orders": [CHANGED, NEW],
    "items": [("o9", 1, "p1", "s1", "2018-03-03 00:00:00", 10.0, 1.0), ("o9", 1, "p1", "s1", "2018-03-03 00:00:00", 10.0, 1.0)],
    "customers": [("c9", "u1", "01037", "sao paulo", "SP")],
    "payments": [("o9", 1, "voucher", 1, 11.0)],
}
NOTHING = {"products": [], "translation": []}


def rows(frame):
    return normalized(map(tuple, frame.collect()))


def test_updates_match_a_full_build(spark, scratch):
    warehouse = StandingWarehouse(spark, f"{scratch}/warehouse")
    first = {r.object_name: r for r in warehouse.update(raw_tables(spark)).collect()}
    assert (first["fct_order_items"].n_added, first["fct_order_items"].n_removed) == (9, 0)
    old = warehouse.current()
    changes = warehouse.update(raw_tables(spark, **BATCH, **NOTHING))
    # Old and new rows are compared for changed orders and people only.
    assert all(any(name in file for file in changes.inputFiles()) for name in ("touched-orders", "changed-people"))
    report = {r.object_name: r for r in changes.collect()}
    new = StandingWarehouse(spark.newSession(), f"{scratch}/warehouse").current()

    complete = Models(
        raw_tables(
            spark,
            orders=[*ORDERS[:6], CHANGED, ORDERS[7], NEW],
            items=ITEMS + BATCH["items"],
            customers=CUSTOMERS + BATCH["customers"],
            payments=PAYMENTS + BATCH["payments"],
        )
    )
    for name in ALL_MODELS:
        before, after = rows(Models(raw_tables(spark)).get(name)), rows(complete.get(name))
        assert rows(new.models.get(name)) == after, name
        r = report[name]
        assert (r.n_rows, r.n_added, r.n_removed) == (after.total(), (after - before).total(), (before - after).total()), name

    # January has no changed order: its files stay.  The old release is still readable as it was.
    fact_before, fact_after = old.parts["fct_order_items"], new.parts["fct_order_items"]
    assert fact_before["part=2018-01"] == fact_after["part=2018-01"]
    assert fact_before["part=2018-02"] != fact_after["part=2018-02"] and "part=2018-03" in fact_after
    assert old.parts["dim_products"] == new.parts["dim_products"]
    assert rows(old.models.mart_monthly_revenue) == rows(Models(raw_tables(spark)).mart_monthly_revenue)

    again = warehouse.update(raw_tables(spark, **BATCH, **NOTHING)).collect()
    assert all(r.n_added == r.n_removed == 0 for r in again) and warehouse.current().parts == new.parts
    assert new.panels(1)["top_categories"].count() == 1


def test_failed_checks_leave_the_old_release(spark, scratch):
    warehouse = StandingWarehouse(spark, f"{scratch}/gated")
    warehouse.update(raw_tables(spark))
    before = warehouse.current().parts
    with pytest.raises(QualityGateError):
        warehouse.update(raw_tables(spark, orders=[NEW, NEW], items=[], customers=[], payments=[], **NOTHING))
    assert warehouse.current().parts == before
