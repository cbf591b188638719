"""Running user logic over tables, on the vectorised paths.

The library itself uses built-in expressions; these helpers are for user
functions that have no built-in equivalent.  They use Arrow-optimised
Python UDFs (batches, not rows), broadcast lookups, and MLlib pipelines.
A grouped Python aggregate is deliberately absent: it would gather each
whole group into one task; prefer combinable built-in aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType


def apply_scalar_udf(df: DataFrame, fn: Callable, cols: Sequence[str | Column], dtype: DataType | str,
                     out: str) -> DataFrame:
    """Add ``out`` = fn(*cols) computed by an Arrow-optimised Python UDF."""
    f = F.udf(fn, dtype, useArrow=True)
    return df.withColumn(out, f(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def apply_array_udf(df: DataFrame, fn: Callable, col: str, names: Sequence[str],
                    element: DataType = StringType()) -> DataFrame:
    """fn returns several values; spread them over ``names`` (NULL when missing)."""
    f = F.udf(fn, ArrayType(element), useArrow=True)
    arr = f(F.col(col))
    return df.withColumn("_vals", arr).withColumns({n: F.get("_vals", i) for i, n in enumerate(names)}).drop("_vals")


def apply_lookup_udf(df: DataFrame, fn: Callable, col: str, lookup: Mapping, out: str,
                     dtype: DataType | str = StringType()) -> DataFrame:
    """fn(value, lookup) with the dictionary shipped once per executor as a broadcast."""
    spark = df.sparkSession
    b = spark.sparkContext.broadcast(dict(lookup))
    f = F.udf(lambda v: fn(v, b.value), dtype, useArrow=True)
    return df.withColumn(out, f(F.col(col)))


def register_sql_udf(spark: SparkSession, name: str, fn: Callable, dtype: DataType | str) -> None:
    """Make ``fn`` callable from SQL text as ``name(...)``."""
    spark.udf.register(name, F.udf(fn, dtype, useArrow=True))
