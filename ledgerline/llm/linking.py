"""Connected components of links, within one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def hash_share(share: float, *columns: str) -> Column:
    """True for about ``share`` of all rows, told by a hash of ``columns``; equal rows go together.

    All 64 bits of the hash count, so that a share of any number of rows can be drawn.
    """
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(*columns) < F.lit(max(-2 ** 63, int(share * 2.0 ** 64) - 2 ** 63))


class LocalGroups:
    """Groups of the numbers 0..n-1 that grow as links arrive in NumPy arrays."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(above := root[root], root):
                root[:] = above


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that a link names; both columns are of the nodes' type.

    Rows of ``links`` join ``a`` and ``b``; order, repeats and loops don't
    matter, rows with a null end are ignored, no links give no rows.  The
    component is one of its nodes, the same for all of them.

    In each pass every node joins the neighbour with the lowest hash, and the
    links between the joined groups go on to the next pass.  Hash order shrinks
    long chains as fast as dense groups, so the passes grow with the logarithm
    of the nodes.  All steps are joins and minima on tables in the shared
    checkpoint folder; a node with very many links is split like any skewed join key.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = checkpointed(ends.union(ends.select("b", "a")).distinct())
    names = edges.select(F.col("a").alias("node")).distinct().select("node", F.col("node").alias("component"))
    joined = None
    while not edges.isEmpty():
        keyed = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        step = checkpointed(
            edges.groupBy("a").agg(F.min(keyed("b")).alias("low"))
            .select("a", F.least("low", keyed("a"))["id"].alias("to")))
        if joined is None:
            joined = step.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            joined = checkpointed(
                joined.join(step, joined["component"] == step["a"], "left")
                .select("node", F.coalesce("to", "component").alias("component")))
        other = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = checkpointed(
            edges.join(step, "a").join(other, "b").where("to <> to_b")
            .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct())
    return names if joined is None else joined
