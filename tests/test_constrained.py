"""Loading under declared keys; the rows are made up to break each rule once."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from orderlens.plans.quality import constraint_audit
from orderlens.sources.constrained import LOAD_ORDER, constrained_load
from orderlens.sources.model import Model
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.storage import LIBRARY_FOLDER, storage_root

ROWS = {
    "customers": [("c1", "u1"), ("c1", "u2"), (None, "u3"), ("c2", None), ("c3", "u3")],
    "shop_orders": [("o1", "c1"), ("o1", "c3"), ("o2", "c2"), ("o3", None), (None, "c1")],
    "order_items": [("o1", "p1"), ("o1", "p1"), ("o2", "p1"), (None, "p1")],
    "order_payments": [("o9", None)],
    "order_reviews": [("r1", "o1"), ("r1", "o2"), ("r2", "o3")],
    "products": [],
    "category_translation": [("a", "A")],
}


def test_rows_that_break_a_rule_are_set_aside(spark):
    frames = {}
    for table, rows in ROWS.items():
        width = len(SCHEMAS[table].fields)
        frames[table] = spark.createDataFrame([r + (None,) * (width - len(r)) for r in rows], SCHEMAS[table])
    counts = {r[0]: tuple(r)[1:] for r in constrained_load(Model.from_frames(frames)).collect()}
    assert counts == {
        "customers": (5, 2, 3),
        "shop_orders": (5, 2, 3),
        "order_items": (4, 3, 1),
        "order_payments": (1, 0, 1),
        "order_reviews": (3, 2, 1),
        "products": (0, 0, 0),
        "category_translation": (1, 1, 0),
    }
    rules = {t: sorted(r[0] for r in spark.table(f"rejected_{t}").select("broken_rule").collect()) for t in LOAD_ORDER}
    assert rules["customers"] == ["not_null", "null_key", "repeated_key"]
    assert rules["shop_orders"] == ["missing_parent", "null_key", "repeated_key"]
    assert rules["order_reviews"] == ["missing_parent"]
    kept = Model.from_frames({t: spark.table(f"kept_{t}") for t in LOAD_ORDER})
    assert constraint_audit(kept).where(F.col("violations") > 0).count() == 0


def test_only_what_breaks_a_rule_is_stored_beside_the_tables(spark):
    rows = {t: [] for t in LOAD_ORDER} | {
        "customers": [(f"c{i}", f"u{i}") for i in range(50)] + [("c7", "u7")],
        "shop_orders": [(f"o{i}", f"c{i}") for i in range(51)],
    }
    frames = {t: spark.createDataFrame([r + (None,) * (len(SCHEMAS[t].fields) - len(r)) for r in rs], SCHEMAS[t]) for t, rs in rows.items()}
    folder = Path(storage_root(spark), LIBRARY_FOLDER)
    before = set(folder.glob("*/*"))
    counts = {r.table_name: (r.rows_kept, r.rows_rejected) for r in constrained_load(Model.from_frames(frames)).collect()}
    assert counts["customers"] == (50, 1) and counts["shop_orders"] == (50, 1)
    beside = [p for p in set(folder.glob("*/*")) - before if not p.parent.name.startswith(("kept_", "rejected_"))]
    # The repeated key, its two rows, and the reference to a missing customer.
    assert sum(spark.read.parquet(str(p)).count() for p in beside) == 4
