"""Load the tables under their declared keys: rows that keep the rules are stored, others set aside.

A row breaks ``null_key`` if its primary key is null, ``not_null`` if a column that must be set is
null, ``missing_parent`` if its reference names no kept row, and ``repeated_key`` if another row with
its primary key is kept. A null reference is legal. Tables without a primary key keep identical rows.

Only keys are shuffled to find those that break a rule. They are few as a rule and stored, so Spark sees their
size and broadcasts them to the rows; where they are many, it shuffles the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.model import Model
from orderlens.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, SCHEMAS
from orderlens.sources.storage import save_table, stored

# Parents come before the tables that refer to them.
LOAD_ORDER = (
    "customers", "products", "category_translation", "shop_orders", "order_items", "order_payments", "order_reviews",
)


def _checked(df: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``broken_rule``, before repeated keys are looked for."""
    key = dict(PRIMARY_KEYS).get(table)
    rule = F.when(F.col(key).isNull(), "null_key") if key else F.lit(None).cast("string")
    for name, column in NOT_NULL:
        if name == table:
            rule = F.coalesce(rule, F.when(F.col(column).isNull(), "not_null"))
    for name, column, parent, parent_key in FOREIGN_KEYS:
        if name == table:
            references = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_lost"))
            lost = references.join(kept[parent], F.col("_lost") == F.col(parent_key), "left_anti").distinct()
            df = df.join(stored(lost, f"lost_references_{table}"), F.col(column) == F.col("_lost"), "left")
            rule = F.coalesce(rule, F.when(F.col("_lost").isNotNull(), "missing_parent"))
    return df.select(*SCHEMAS[table].names, rule.alias("broken_rule"))


def _first_per_key(checked: DataFrame, table: str) -> DataFrame:
    """Mark all but one of the rows that share a primary key.

    These rows are stored with an id first, so that each later read sees the same ids. The ids are
    unique, so the join back has no hot key however often a key repeats.
    """
    key = dict(PRIMARY_KEYS)[table]
    valid = checked.where(F.col("broken_rule").isNull())
    again = valid.groupBy(F.col(key).alias("_again")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_again")
    marked = checked.join(stored(again, f"repeated_keys_{table}"), F.col(key) == F.col("_again"), "left")
    shares = F.col("broken_rule").isNull() & F.col("_again").isNotNull()
    numbered = stored(marked.where(shares).withColumn("_row", F.monotonically_increasing_id()), f"repeated_rows_{table}")
    firsts = numbered.groupBy("_again").agg(F.min("_row").alias("_first")).select("_first")
    picked = numbered.join(firsts, F.col("_row") == F.col("_first"), "left")
    picked = picked.withColumn("broken_rule", F.when(F.col("_first").isNull(), "repeated_key"))
    return marked.where(~shares).select(checked.columns).unionByName(picked.select(checked.columns))


def constrained_load(m: Model) -> DataFrame:
    """Store each table's ``kept_<table>`` and ``rejected_<table>``; one row per table with its counts."""
    kept: dict[str, DataFrame] = {}
    counts = None
    for table in LOAD_ORDER:
        checked = _checked(m.table(table), table, kept)
        if table in dict(PRIMARY_KEYS):
            checked = _first_per_key(checked, table)
        fine = F.col("broken_rule").isNull()
        kept[table] = save_table(checked.where(fine).drop("broken_rule"), f"kept_{table}")
        rejected = save_table(checked.where(~fine), f"rejected_{table}")
        both = kept[table].select(F.lit(1).alias("k")).unionByName(rejected.select(F.lit(0).alias("k")))
        row = both.agg(
            F.lit(table).alias("table_name"),
            F.count("k").alias("rows_read"),
            F.count_if(F.col("k") == 1).alias("rows_kept"),
            F.count_if(F.col("k") == 0).alias("rows_rejected"),
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts
