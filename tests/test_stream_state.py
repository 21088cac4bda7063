"""The people and cells of the streaming cohort job, exercised without a stream."""

from __future__ import annotations

from orderlens.streaming.cohorts import PEOPLE_DDL, cell_changes, with_new_months


def run(spark, people, months):
    active = spark.createDataFrame([("u1", months)], "customer_unique_id string, months array<int>")
    people = with_new_months(people, active)
    changes = {}
    for r in cell_changes(people).collect():
        cell = (r.cohort_month.year * 12 + r.cohort_month.month - 1, r.month_number)
        changes[cell] = changes.get(cell, 0) + r.active_customers
    return people, {cell: n for cell, n in changes.items() if n}


def test_new_months_add_cells_then_a_late_order_restates(spark):
    people = spark.createDataFrame([("u0", [24100], [24100])], PEOPLE_DDL)
    people, changes = run(spark, people, [24100, 24102])
    assert changes == {(24100, 0): 1, (24100, 2): 1}
    # Known months change nothing, and a later month adds one cell.
    people, changes = run(spark, people, [24102])
    assert changes == {}
    people, changes = run(spark, people, [24103])
    assert changes == {(24100, 3): 1}
    # An earlier month moves the person to another cohort: old cells lose them, new ones gain them.
    people, changes = run(spark, people, [24099])
    assert changes == {(24100, 0): -1, (24100, 2): -1, (24100, 3): -1, (24099, 0): 1, (24099, 1): 1, (24099, 3): 1, (24099, 4): 1}
    assert {r.customer_unique_id: r.months for r in people.collect()} == {"u0": [24100], "u1": [24099, 24100, 24102, 24103]}
