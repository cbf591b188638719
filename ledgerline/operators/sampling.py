"""Sorting, top-k, sampling and batch assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.windows import global_row_index


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (each partition keeps its own top k first)."""
    return df.orderBy(*order).limit(k)


def sample_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """min(n, rows) rows with the smallest md5(seed:key), repeatable across runs and layouts."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def assign_batches(df: DataFrame, order: Sequence[str], size: int, name: str = "batch") -> DataFrame:
    """Consecutive batches of ``size`` rows in ``order`` (the last may be shorter)."""
    idx = global_row_index(df, order, "_ix")
    return idx.withColumn(name, F.floor((F.col("_ix") - 1) / size).cast("bigint")).drop("_ix")
