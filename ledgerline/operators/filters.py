"""Row filters and column selection with NULL handling spelled out."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date


def filter_numeric(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text casts to an integer (bad text is dropped, not an error)."""
    return df.filter(F.col(col).try_cast("int").isNotNull())


def filter_blank(df: DataFrame, col: str, keep: bool = True, trim: bool = False) -> DataFrame:
    """Keep blank rows (NULL or '', with ``trim`` also only-spaces), or with
    ``keep=False`` the present ones."""
    c = F.col(col)
    blank = c.isNull() | ((F.trim(c) if trim else c) == F.lit(""))
    return df.filter(blank if keep else ~blank)


def filter_between(df: DataFrame, col: str, lo, hi, whole_days: bool = False) -> DataFrame:
    """Inclusive range.  A date-only upper bound means midnight; with
    ``whole_days`` the whole of day ``hi`` is kept (< hi + 1 day)."""
    c = F.col(col)
    if whole_days:
        end = as_date(hi) + dt.timedelta(days=1)
        return df.filter((c >= F.lit(lo)) & (c < F.lit(end)))
    return df.filter(c.between(F.lit(lo), F.lit(hi)))


def filter_recent(df: DataFrame, col: str, days: int, as_of, inclusive: bool = False) -> DataFrame:
    """Rows after ``as_of - days`` (on or after, when inclusive); no upper bound."""
    bound = F.lit(as_date(as_of) - dt.timedelta(days=days))
    c = F.col(col)
    return df.filter(c >= bound if inclusive else c > bound)


def drop_header_rows(df: DataFrame, header: str | None = None) -> DataFrame:
    """Remove rows whose first field repeats the header (default: the column name).

    The comparison is NULL-safe, so rows with a NULL first field are kept.
    """
    first = df.columns[0]
    return df.filter(~F.col(first).eqNullSafe(F.lit(header if header is not None else first)))


def sanitize_column_names(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip every character but letters, digits and '$' from column names;
    columns not chosen keep their names.  Two columns may not end up equal."""
    chosen = set(cols or df.columns)
    new = {c: re.sub(r"[^A-Za-z0-9$]", "", c) if c in chosen else c for c in df.columns}
    if len(set(new.values())) != len(new):
        raise ValueError(f"cleaned column names collide: {new}")
    return df.withColumnsRenamed({k: v for k, v in new.items() if k != v})


def select_matching(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus every column whose name contains ``text``, in schema order."""
    keep = keep or []
    return df.select(*keep, *[c for c in df.columns if text in c and c not in keep])


def slice_by_age(df: DataFrame, col: str, as_of, span: int = 365, step: int = 30, name: str = "slice") -> DataFrame:
    """Rows of the trailing ``span`` days with their ``step``-day age slice (0 = newest).

    Slices are half-open, so every age from 0 to span - 1 falls in exactly one.
    """
    age = F.datediff(F.lit(as_date(as_of)), F.col(col))
    return df.withColumn("_age", age).filter((F.col("_age") >= 0) & (F.col("_age") < span)).withColumn(
        name, F.floor(F.col("_age") / step).cast("int")).drop("_age")


def case_when(branches: list[tuple[Column, object]], default=None) -> Column:
    """First true branch wins; ``default`` otherwise."""
    out = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))
