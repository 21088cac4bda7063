"""Lookups of one row per key.

Adaptive execution splits the partitions of keys that hold a large share of the rows.
Aggregations need no such care, because Spark combines each key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _join(fact: DataFrame, dim: DataFrame, keys: list[str], how: str, null_safe: bool) -> DataFrame:
    if not null_safe:
        return fact.join(dim, keys, how)
    renamed = dim.select(
        *[F.col(k).alias(f"_dim_{k}") for k in keys], *[c for c in dim.columns if c not in keys]
    )
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_dim_{k}"))
        cond = term if cond is None else cond & term
    return fact.join(renamed, cond, how).drop(*[f"_dim_{k}" for k in keys])


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    bypass_nulls: bool = False,
) -> DataFrame:
    """Join ``fact`` to ``dim``, which holds at most one row per key.

    With ``null_safe`` a null key matches a null key, as grouping does.

    In a left join a null key matches nothing, yet a shuffle sends every such row to the
    same task. With ``bypass_nulls`` those rows skip the join and get null dimension
    columns. The fact is then read twice, so this suits a fact that is a table scan (the
    null branch reads only row groups holding nulls); for a computed fact, adaptive
    execution's skew-join splitting handles a large null partition instead.
    """
    keys = _keys(keys)
    if how != "left" or null_safe or not bypass_nulls:
        return _join(fact, dim, keys, how, null_safe)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    unmatched = fact.where(any_null).select(
        *fact.columns,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields if f.name not in keys],
    )
    matched = _join(fact.where(~any_null), dim, keys, "left", False)
    return matched.unionByName(unmatched)
