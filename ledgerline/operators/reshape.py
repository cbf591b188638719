"""Reshaping: delimited lists to columns, names to parts, tokens to flags,
packed records to fields, long to wide, and most frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import split_pieces


def split_to_columns(df: DataFrame, col: str, sep: str, names: Sequence[str], sort: bool = False) -> DataFrame:
    """Spread a delimited list over ``names``, optionally sorted, padded with NULL."""
    parts = split_pieces(col, sep)
    if sort:
        parts = F.array_sort(parts)
    return df.withColumns({n: F.get(parts, i) for i, n in enumerate(names)})


def split_name(df: DataFrame, col: str, first: str = "first_name", last: str = "last_name") -> DataFrame:
    """First and last word of a space-separated name; a single word fills both."""
    parts = F.split(F.col(col), " ", -1)
    return df.withColumns({first: F.get(parts, 0), last: F.get(parts, F.size(parts) - 1)})


def fill_names(df: DataFrame, full: str, first: str, last: str, fmt: str = "name_format") -> DataFrame:
    """Fill blank first/last names from a full name of two or more words, else '';
    flag whether the full name had that format."""
    parts = F.split(F.trim(F.col(full)), " +")
    multi = F.size(parts) >= 2

    def blank(c: str):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    return df.withColumns({
        first: F.when(blank(first), F.when(multi, F.get(parts, 0)).otherwise(F.lit(""))).otherwise(F.col(first)),
        last: F.when(blank(last), F.when(multi, F.get(parts, F.size(parts) - 1)).otherwise(F.lit(""))).otherwise(F.col(last)),
        fmt: F.when(multi, F.lit("full")).otherwise(F.lit("single")),
    })


def token_flags(df: DataFrame, col: str, sep: str, tokens: Sequence[str]) -> DataFrame:
    """One column per known token, holding the token when present in the list, else ''."""
    parts = split_pieces(col, sep)
    return df.withColumns({t: F.when(F.array_contains(parts, F.lit(t)), F.lit(t)).otherwise(F.lit("")) for t in tokens})


def parse_packed(df: DataFrame, col: str, pattern: str, names: Sequence[str]) -> DataFrame:
    """Split an undelimited record with one regex group per field ('' without a match)."""
    return df.withColumns({n: F.regexp_extract(col, pattern, i + 1) for i, n in enumerate(names)})


def pivot_agg(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, agg) -> DataFrame:
    """Long to wide over the given ``values`` (listing them avoids a scan to find
    them); cells without rows are NULL."""
    return df.groupBy(*keys).pivot(col, list(values)).agg(agg)


def group_mode(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Most frequent value per group with its count; ties go to the greatest value.

    Counting (group, value) first keeps the work in two combinable aggregates.
    """
    counts = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(F.max(F.struct("_n", col)).alias("_b"))
    return best.select(*keys, F.col(f"_b.{col}").alias(col), F.col("_b._n").alias("freq"))


def collect_values(df: DataFrame, keys: Sequence[str], col: str, sep: str | None = None) -> DataFrame:
    """A group's sorted values as an array (and joined text with ``sep``).

    Meant for groups of bounded size, such as the categories of one merchant.
    """
    out = df.groupBy(*keys).agg(F.array_sort(F.collect_list(col)).alias(f"{col}_list"))
    return out.withColumn(f"{col}_text", F.array_join(f"{col}_list", sep)) if sep is not None else out
