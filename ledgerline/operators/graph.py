"""Operators on links between records: connected groups and one-to-one matching.

Both work in rounds of joins and combinable aggregates over tables in the
shared checkpoint folder, so neither a large group nor a record with very many
links has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, group) for every node named by a link between columns ``a`` and ``b``.

    The group is one of its own nodes, the same for all nodes that links
    connect.  Order, repeats and loops don't matter; a link with a NULL end is
    ignored.  In each round every node follows its neighbour of the lowest
    hash, and links between different groups stay for the next round; chains
    shrink as fast as dense groups, so rounds grow with the logarithm of the nodes.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
    edges = materialize(ends.union(ends.select("b", "a")).distinct())
    groups = edges.select(F.col("a").alias("node")).distinct().withColumn("group", F.col("node"))

    def ranked(c: str):
        return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))

    while not edges.isEmpty():
        step = materialize(edges.groupBy("a").agg(F.min(ranked("b")).alias("low"))
                           .select("a", F.least("low", ranked("a"))["node"].alias("to")))
        groups = materialize(groups.join(step, groups["group"] == step["a"], "left")
                             .select("node", F.coalesce("to", "group").alias("group")))
        far = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = materialize(edges.join(step, "a").join(far, "b").filter("to <> to_b")
                            .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct())
    return groups


def greedy_pairs(candidates: DataFrame, left: str, right: str, order: Sequence[str]) -> DataFrame:
    """The pairs that a walk through ``candidates`` in ``order`` keeps when each side is used at most once.

    ``order`` must tell all pairs apart.  The walk isn't done pair by pair: a
    pair that comes first for its left and for its right record would be kept
    whatever else happens, so all such pairs are kept at once, everything else
    of their records is dropped, and the rest goes into the next round.
    Returns the candidates' columns; no candidates give no rows.
    """
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)]).alias("_key")
    rest = materialize(candidates.withColumn("_key", key))
    kept = rest.limit(0)
    while not rest.isEmpty():
        first_left = rest.groupBy(left).agg(F.min("_key").alias("_key"))
        first_right = rest.groupBy(right).agg(F.min("_key").alias("_key"))
        now = materialize(rest.join(first_left, [left, "_key"], "left_semi").join(first_right, [right, "_key"], "left_semi"))
        kept = kept.unionByName(now)
        rest = materialize(rest.join(now.select(left), left, "left_anti").join(now.select(right), right, "left_anti"))
    return kept.drop("_key")
