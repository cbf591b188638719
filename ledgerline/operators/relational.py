"""Joins, set operations and grouped aggregates with SQL NULL semantics spelled out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import broadcast_if_small


def trimmed_codes(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    """Distinct trimmed, non-NULL values of a code column (a blocklist)."""
    return df.select(F.trim(F.col(col)).alias(out)).filter(F.col(out).isNotNull()).distinct()


def exclude_listed(df: DataFrame, col: Column, codes: DataFrame, code_col: str = "code",
                   max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows whose ``col`` is not NULL and not in ``codes`` (SQL NOT IN over a
    list without NULLs: a NULL value never passes)."""
    small = broadcast_if_small(codes, max_broadcast_rows)
    return df.filter(col.isNotNull()).join(small, col == F.col(code_col), "left_anti")


def join_anti(df: DataFrame, keys: DataFrame, on: Sequence[str], drop_null_keys: bool = False) -> DataFrame:
    """Rows of ``df`` without a match; with ``drop_null_keys`` NULL keys are dropped too."""
    out = df.join(keys.select(*on).distinct(), list(on), "left_anti")
    if drop_null_keys:
        for c in on:
            out = out.filter(F.col(c).isNotNull())
    return out


def join_semi(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``."""
    return df.join(keys.select(*on), list(on), "left_semi")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def append_new(base: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Base rows as they are plus distinct incoming rows with unseen keys.

    Keys compare NULL-safely.  Appending the same incoming rows again adds
    nothing, because they are then present in the base.
    """
    cond = None
    for k in keys:
        c = incoming[k].eqNullSafe(base[k])
        cond = c if cond is None else cond & c
    new = incoming.distinct().join(base.select(*keys).distinct(), cond, "left_anti")
    return base.unionByName(new.select(*base.columns))


def upsert(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Updates replace every base row with their key; other base rows carry over."""
    carried = base.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return updates.select(*base.columns).unionByName(carried)


def concentration(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: members with a non-NULL value and the largest one's share.

    The share is max / sum computed from exact sums and divided in double;
    NULL when the sum is zero.
    """
    return df.groupBy(*keys).agg(
        F.count(value).alias("members"),
        F.try_divide(F.max(value).cast("double"), F.sum(value).cast("double")).alias("top_share"),
    )


def conditional_counts(df: DataFrame, keys: Sequence[str], conditions: dict[str, Column],
                       total: str = "total") -> DataFrame:
    """Row count plus one count per predicate in a single pass; NULL counts as false."""
    aggs = [F.count(F.lit(1)).alias(total)] + [F.count_if(F.coalesce(c, F.lit(False))).alias(n)
                                                 for n, c in conditions.items()]
    return df.groupBy(*keys).agg(*aggs)
