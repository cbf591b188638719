"""Window operators: numbering, ranking, running totals, global row index."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rn") -> DataFrame:
    """row_number within each group of ``keys`` in the given order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def rank_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rank with gaps (``rnk``) and without (``dense_rnk``) within each group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({"rnk": F.rank().over(w), "dense_rnk": F.dense_rank().over(w)})


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], aggs: dict[str, Column],
                   ties_share: bool = False) -> DataFrame:
    """Running aggregates from the first row of the group to the current row.

    With ``ties_share`` the frame is RANGE-based, so rows tied on the order
    key all get the value as of the last of them (SQL's default frame).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if ties_share
         else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({n: a.over(w) for n, a in aggs.items()})


def with_group_totals(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Put grouped aggregates on every row by aggregating and joining back.

    A join keeps the work distributed even when one group is very large, where
    an unordered window would hold the whole group in one task.
    """
    totals = df.groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()])
    return df.join(totals, list(keys), "left")


def global_row_index(df: DataFrame, order: Sequence[str], name: str = "row_index",
                     partitions: int | None = None) -> DataFrame:
    """A gap-free index 1..n over the whole table in ``order``.

    The rows are range-partitioned and sorted, then checkpointed so that the
    per-partition counts and the in-partition positions come from one fixed
    layout.  Each row's index is its partition's offset (from a tiny table of
    per-partition counts, one row per partition) plus its position.  No step
    pulls the rows into a single partition.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    laid = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    pos = F.monotonically_increasing_id()
    tagged = laid.withColumns({"_pid": F.spark_partition_id(), "_pos": pos.bitwiseAND(F.lit((1 << 33) - 1))})
    counts = laid.groupBy(F.spark_partition_id().alias("_pid")).count()
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("count").over(w), F.lit(0))).select("_pid", "_off")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_off"))


def spread_windows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: dict[str, Column],
                   carried: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Window functions over groups of any size, none of them bound to one task.

    The rows are range-partitioned by ``keys`` and ``order`` once, so a large
    group lies in several consecutive partitions.  ``values`` are window
    functions computed within each partition's part of a group.  ``carried``
    names some of them and how what they ended with in a group's earlier parts
    is folded (such as ``F.sum``); the fold arrives as ``<name>_before``, NULL
    in a group's first part.  A value must not fall within a part (running
    counts and maxima, say), as its highest is what it ended with.

    Only a partition's first group can have begun earlier, so the table of
    carried values has fewer rows than there are partitions and is broadcast.
    Rows equal in ``keys`` and ``order`` stay in one partition.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    w = Window.partitionBy("_part", *keys).orderBy(*order)
    parts = materialize(df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
                        .withColumn("_part", F.spark_partition_id())
                        .withColumns({name: value.over(w) for name, value in values.items()}))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy("_part", *keys).agg(*[F.max(c).alias(c) for c in carried])
              .select("_part", *[F.col(k).alias(f"_of_{k}") for k in keys], F.count(F.lit(1)).over(earlier).alias("_n"),
                      *[fold(F.col(c)).over(earlier).alias(f"{c}_before") for c, fold in carried.items()])
              .filter("_n > 0").withColumnRenamed("_part", "_at").drop("_n"))
    same = F.col("_part") == F.col("_at")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return parts.join(F.broadcast(before), same, "left").drop("_part", "_at", *[f"_of_{k}" for k in keys])


def rank_spread(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``rank_rows`` for groups of any size: a row's rank in its part of the group, plus the rows of earlier parts."""
    out = spread_windows(df, keys, order, {"rnk": F.rank(), "dense_rnk": F.dense_rank(), "_rows": F.row_number()},
                         {"_rows": F.sum, "dense_rnk": F.sum})
    return out.withColumns({c: (F.col(c) + F.coalesce(b, F.lit(0))).cast("int") for c, b in
                            (("rnk", F.col("_rows_before")), ("dense_rnk", F.col("dense_rnk_before")))}
                           ).drop("_rows", "_rows_before", "dense_rnk_before")
