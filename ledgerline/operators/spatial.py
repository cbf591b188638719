"""Radius join: all pairs of points within a distance, as an equi-join.

Joining on category alone compares every pair in a category.  Instead each
point becomes a unit vector and space is cut into cubes twice as wide as the
chord of the search radius.  A right-side point lies in exactly one cube; a
left-side point probes the at most 2 x 2 x 2 cubes its search ball touches.
The join then runs on (keys, cube) and only candidate pairs are measured.
Every qualifying pair is found exactly once, and the poles and the 180 degree
meridian need no special case because the cubes live in 3-D space.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.geo import EARTH_RADIUS_MILES, chord_for_miles, cosine_between, miles_of_cosine, unit_vector
from ledgerline.operators.similarity import shuffle_partitions
from ledgerline.session import materialize

# Distances are rounded to 3 places before the comparison, so a pair up to
# half a thousandth of a mile beyond the radius still qualifies; the probe
# radius is padded well past that (and past floating-point error).
PROBE_PAD_MILES = 0.01
# Left rows of one cube that one task compares with all its right rows.
PIECE_ROWS = 1_000


def _cells(v: Column, lo: Column, hi: Column, width: float) -> Column:
    return F.array_distinct(F.array(F.floor(lo / width), F.floor(hi / width)))


def _angles(lat: str, lon: str, side: str) -> dict[str, Column]:
    """What a point adds to its distance from any other, computed once per point instead of once per pair."""
    p = F.radians(lat)
    return {f"_{side}sin": F.sin(p), f"_{side}cos": F.cos(p), f"_{side}lon": F.radians(lon)}


def _in_pieces(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Both sides spread by ``keys`` and a piece (_lpiece, _rpiece), so that no task has all pairs of a crowded cube.

    The left rows of a cube with many are dealt over pieces, and its right rows go to each of them.  The
    number of partitions is explicit, since points are few bytes but their pairs much work.
    """
    lkeys, rkeys = zip(*keys)
    crowded = left.groupBy(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(lkeys)]).count().filter(F.col("count") > PIECE_ROWS)
    crowded = F.broadcast(crowded.withColumn("_pieces", F.ceil(F.col("count") / PIECE_ROWS).cast("int")).drop("count"))
    names = [f"_key{i}" for i in range(len(keys))]

    def with_pieces(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        same = [F.col(c) == F.col(n) for c, n in zip(cols, names, strict=True)]
        return df.join(crowded, same, "left").drop(*names).withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))

    parts = shuffle_partitions(left)
    dealt = with_pieces(left, lkeys).withColumn("_lpiece", F.pmod(F.xxhash64(*left.columns), "_pieces").cast("int"))
    copied = with_pieces(right, rkeys).withColumn("_rpiece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    return (dealt.drop("_pieces").repartition(parts, *lkeys, "_lpiece"),
            copied.drop("_pieces").repartition(parts, *rkeys, "_rpiece"))


def radius_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_point: tuple[str, str],
    right_point: tuple[str, str],
    miles: float,
    distance_col: str = "distance",
) -> DataFrame:
    """Pairs (left row, right row) with equal ``on`` keys within ``miles``.

    ``on`` lists (left column, right column) pairs compared with '='; the two
    inputs must not share column names.  Rows with a NULL coordinate take no
    part.  ``distance_col`` holds the rounded great-circle distance in miles.
    """
    probe = chord_for_miles(miles + PROBE_PAD_MILES)
    width = 2.0 * probe
    llat, llon = left_point
    rlat, rlon = right_point

    angle = lambda m: math.cos(min(max(m, 0.0) / EARTH_RADIUS_MILES, math.pi))
    lx, ly, lz = unit_vector(llat, llon)
    lprobe = (
        left.filter(F.col(llat).isNotNull() & F.col(llon).isNotNull())
        .withColumns({"_lx": lx, "_ly": ly, "_lz": lz})
        .withColumn("_cx", F.explode(_cells(F.col("_lx"), F.col("_lx") - probe, F.col("_lx") + probe, width)))
        .withColumn("_cy", F.explode(_cells(F.col("_ly"), F.col("_ly") - probe, F.col("_ly") + probe, width)))
        .withColumn("_cz", F.explode(_cells(F.col("_lz"), F.col("_lz") - probe, F.col("_lz") + probe, width)))
        .drop("_lx", "_ly", "_lz")
        .withColumns(_angles(llat, llon, "l"))
    )
    rx, ry, rz = unit_vector(rlat, rlon)
    rcell = right.filter(F.col(rlat).isNotNull() & F.col(rlon).isNotNull()).withColumns(
        {"_rx": F.floor(rx / width), "_ry": F.floor(ry / width), "_rz": F.floor(rz / width)} | _angles(rlat, rlon, "r")
    )
    keys = [*on, ("_cx", "_rx"), ("_cy", "_ry"), ("_cz", "_rz")]
    lprobe, rcell = _in_pieces(lprobe, rcell, keys)
    cond = F.col("_lpiece") == F.col("_rpiece")
    for lcol, rcol in keys:
        cond = cond & (F.col(lcol) == F.col(rcol))
    cosine = cosine_between(*[F.col(f"_{side}{part}") for side in "lr" for part in ("sin", "cos", "lon")])
    dist = miles_of_cosine(cosine)
    # only pairs at the very edge have to be rounded to tell whether they qualify
    near = (cosine >= F.lit(angle(miles + PROBE_PAD_MILES) - 1e-13)) & (
        (cosine >= F.lit(angle(miles - PROBE_PAD_MILES))) | (dist <= F.lit(float(miles))))
    return (
        lprobe.join(rcell, cond & near, "inner")
        .withColumn(distance_col, dist)
        .drop("_cx", "_cy", "_cz", "_rx", "_ry", "_rz", "_lpiece", "_rpiece", *[f"_{side}{part}" for side in "lr" for part in ("sin", "cos", "lon")])
    )


def nearest_join(points: DataFrame, id_col: str, group_col: str, point: tuple[str, str], k: int,
                 first_miles: float = 0.25, growth: float = 8.0) -> DataFrame:
    """Each point's ``k`` nearest others of its group: (id, group, peer_rank, peer id, distance), however far away.

    Peers are ordered by rounded distance, then by id.  Points look within a
    small radius first; those that find ``k`` peers there are done, since
    nobody outside can be nearer, and the others look again within a radius
    ``growth`` times as wide, up to the far side of the globe.  Of points at exactly one
    place only the k + 1 lowest ids can ever be among anyone's nearest, so only they are
    looked for, and a crowded address costs no more than others.
    """
    lat, lon = point
    peer_id = f"peer_{id_col}"
    located = materialize(points.select(id_col, group_col, F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).filter(
        F.col("_lat").isNotNull() & F.col("_lon").isNotNull() & F.col(group_col).isNotNull()))
    place = Window.partitionBy(group_col, "_lat", "_lon").orderBy(id_col)
    peers = materialize(located.withColumn("_n", F.row_number().over(place)).filter(F.col("_n") <= k + 1).select(
        F.col(id_col).alias(peer_id), F.col(group_col).alias("_group"), F.col("_lat").alias("_plat"), F.col("_lon").alias("_plon")))
    by_distance = Window.partitionBy(id_col).orderBy("distance", peer_id)
    rest, done, miles = located, None, first_miles
    farthest = math.pi * EARTH_RADIUS_MILES + 1
    while True:
        miles = min(miles, farthest)
        near = radius_join(rest, peers, [(group_col, "_group")], ("_lat", "_lon"), ("_plat", "_plon"), miles)
        found = materialize(near.filter(F.col(id_col) != F.col(peer_id))
                            .withColumn("peer_rank", F.row_number().over(by_distance)).filter(F.col("peer_rank") <= k)
                            .select(id_col, group_col, "peer_rank", peer_id, "distance"))
        if miles < farthest:
            full = found.filter(F.col("peer_rank") == k).select(id_col)
            found, rest = found.join(full, id_col, "left_semi"), materialize(rest.join(full, id_col, "left_anti"))
        done = found if done is None else done.unionByName(found)
        if miles >= farthest or rest.isEmpty():
            return done
        miles *= growth
