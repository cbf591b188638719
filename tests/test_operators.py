"""Operators checked against brute force and against their laws."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.geo import EARTH_RADIUS_MILES
from ledgerline.operators import similarity, spatial
from ledgerline.operators.relational import append_new, upsert
from ledgerline.operators.similarity import lsh_similarity_join, similarity_join, with_grams
from ledgerline.operators.spatial import radius_join
from ledgerline.operators.windows import global_row_index


def miles(a, b):
    p1, l1 = map(math.radians, a)
    p2, l2 = map(math.radians, b)
    c = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(l2 - l1)
    return round(EARTH_RADIUS_MILES * math.acos(max(-1.0, min(1.0, c))), 3)


def test_radius_join_equals_brute_force(spark):
    rnd = random.Random(7)
    pts = []
    for i in range(300):
        kind = i % 5
        if kind == 0:   # around the 180 degree meridian
            lat, lon = rnd.uniform(50, 52), rnd.choice([-1, 1]) * rnd.uniform(179.0, 180.0)
        elif kind == 1:  # near the north pole
            lat, lon = rnd.uniform(88.5, 90.0), rnd.uniform(-180, 180)
        elif kind == 2:  # exactly co-located points
            lat, lon = 40.0, -100.0
        else:           # a metro cluster
            lat, lon = rnd.uniform(39, 41), rnd.uniform(-101, -99)
        pts.append((i, "A" if i % 2 else "B", lat, lon))
    pts.append((999, "A", None, 5.0))
    df = spark.createDataFrame(pts, "id long, cat string, lat double, lon double")
    left = df.select("id", "cat", "lat", "lon")
    right = df.select(F.col("id").alias("rid"), F.col("cat").alias("rcat"), F.col("lat").alias("rlat"),
                      F.col("lon").alias("rlon"))
    got = {(r.id, r.rid): r.distance for r in radius_join(left, right, [("cat", "rcat")], ("lat", "lon"),
                                                          ("rlat", "rlon"), 100.0).collect()}
    want = {}
    for a, b in itertools.product(pts, pts):
        if a[1] == b[1] and a[2] is not None and b[2] is not None:
            d = miles(a[2:], b[2:])
            if d <= 100.0:
                want[(a[0], b[0])] = d
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_pairs_of_a_crowded_place_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(spatial, "PIECE_ROWS", 10)
    left = spark.range(200).selectExpr("id", "'a' AS cat", "40.0D + id / 1000 AS lat", "-90.0D AS lon")
    right = left.toDF("rid", "rcat", "rlat", "rlon")
    pairs = radius_join(left, right, [("cat", "rcat")], ("lat", "lon"), ("rlat", "rlon"), 50.0)
    assert pairs.count() == 200 * 200 == pairs.select("id", "rid").distinct().count()
    assert pairs.select(F.spark_partition_id()).distinct().count() > 2


def test_exact_similarity_join_equals_brute_force(spark):
    rnd = random.Random(3)
    words = ["main", "street", "oak", "avenue", "acme", "foods", "grill", "market", "north"]

    def name():
        w = rnd.sample(words, 3)
        if rnd.random() < 0.5:
            w[0] = w[0][1:]
        return " ".join(w)

    left = [(i, name()) for i in range(120)]
    right = [(1000 + i, name()) for i in range(120)] + [(5000, "ab")]
    ldf = with_grams(spark.createDataFrame(left, "lid long, ltext string"), "ltext", grams="lg")
    rdf = with_grams(spark.createDataFrame(right, "rid long, rtext string"), "rtext", grams="rg")

    def grams(s):
        return {s[i:i + 3] for i in range(len(s) - 2)}

    for max_d in (0.4, 0.7, 1.0):
        got = {(r.lid, r.rid): r.distance for r in
               similarity_join(ldf, rdf, "lid", "rid", "lg", "rg", max_d).collect()}
        want = {}
        for (a, s), (b, t) in itertools.product(left, right):
            ga, gb = grams(s), grams(t)
            if ga and gb:
                d = 1 - len(ga & gb) / len(ga | gb)
                if d < max_d:
                    want[(a, b)] = d
        assert got.keys() == want.keys(), max_d
        assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
        if max_d == 0.4:
            lsh = {(r.lid, r.rid): r.distance for r in
                   lsh_similarity_join(ldf, rdf, "lid", "rid", "lg", "rg", max_d, seed=5).collect()}
            assert set(lsh) <= set(want) and all(abs(lsh[k] - want[k]) < 1e-12 for k in lsh)
            again = {(r.lid, r.rid) for r in
                     lsh_similarity_join(ldf, rdf, "lid", "rid", "lg", "rg", max_d, seed=5).collect()}
            assert again == set(lsh)


def test_global_row_index_is_gap_free(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"))
    got = global_row_index(df, ["k"], partitions=7).collect()
    idx = sorted(r.row_index for r in got)
    assert idx == list(range(1, 5001))
    by_k = sorted(got, key=lambda r: r.k)
    assert [r.row_index for r in by_k] == list(range(1, 5001))


def test_append_new_and_upsert_laws(spark):
    base = spark.createDataFrame([("a", 1), ("a", 1), ("c", 2)], "mid string, v int")
    inc = spark.createDataFrame([("c", 3), ("d", 4), ("d", 4), (None, 5)], "mid string, v int")
    once = append_new(base, inc, ["mid"])
    assert sorted(once.collect(), key=str) == sorted(
        [("a", 1), ("a", 1), ("c", 2), ("d", 4), (None, 5)], key=str)
    twice = append_new(once, inc, ["mid"])
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)
    up = upsert(base, spark.createDataFrame([("a", 9)], "mid string, v int"), ["mid"])
    assert sorted(up.collect(), key=str) == sorted([("a", 9), ("c", 2)], key=str)
    assert sorted(upsert(up, spark.createDataFrame([("a", 9)], "mid string, v int"), ["mid"]).collect(),
                  key=str) == sorted(up.collect(), key=str)


def test_ranks_of_a_group_over_many_partitions(spark):
    from ledgerline.operators.windows import rank_rows, rank_spread
    rows = [("a", i, None if i % 50 == 0 else float(i * i % 701)) for i in range(3000)] + [(None, 1, 2.0), (None, 2, 2.0), ("b", 3, None)]
    df = spark.createDataFrame(rows, "k string, id long, v double")
    order = [F.col("v").desc_nulls_last()]
    got, want = (sorted((tuple(r) for r in f(df, ["k"], order).select("k", "id", "v", "rnk", "dense_rnk").collect()), key=str)
                 for f in (rank_spread, rank_rows))
    assert got == want


def test_spread_windows_leave_no_group_in_one_partition(spark):
    from ledgerline.operators.windows import spread_windows
    df = spark.range(4000).select(F.lit("k").alias("k"), F.col("id").alias("v"))
    out = spread_windows(df, ["k"], [F.col("v")], {"n": F.row_number()}, {"n": F.sum}).collect()
    assert max(r.n for r in out) < 1500
    assert all(r.n + (r.n_before or 0) == r.v + 1 for r in out)


def near_texts(spark, n=60):
    """Made-up names that share many letters, with the pairs closer than 0.4 by brute force."""
    rnd = random.Random(11)
    texts = sorted({f"{rnd.choice(['acme', 'acne', 'oak'])} market {rnd.choice(['north', 'south'])} {rnd.randint(1, 99)}" for _ in range(n)})
    grams = [{t[i:i + 3] for i in range(len(t) - 2)} for t in texts]
    want = {(a, b) for a, b in itertools.product(range(len(texts)), repeat=2)
            if 1 - len(grams[a] & grams[b]) / len(grams[a] | grams[b]) < 0.4}
    df = with_grams(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text")
    return df.select(F.col("id").alias("a"), F.col("grams").alias("ag")), df.select(F.col("id").alias("b"), F.col("grams").alias("bg")), want


def test_frequent_grams_are_compared_in_pieces_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "GROUP_ROWS", 3)
    left, right, want = near_texts(spark)
    got = similarity.similar_ids(left, right, "a", "b", "ag", "bg", 0.4).collect()
    assert len(got) == len(want) and {(r.a, r.b) for r in got} == want


def test_both_sides_of_a_frequent_gram_are_dealt_over_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity, "GROUP_ROWS", 100)
    rows = spark.range(1000).select(F.col("id").alias("a"), F.lit(7).alias("rank"))
    dealt = similarity._in_groups(rows, rows.withColumnRenamed("a", "b"), "a", "b", 1000).cache()
    assert dealt.groupBy(*similarity.GROUP).count().agg(F.max("count")).first()[0] < 400
    left, right = (dealt.filter(F.col(c).isNotNull()).select(c, *similarity.GROUP) for c in "ab")
    met = left.join(right, similarity.GROUP)
    assert met.count() == 1000 * 1000 == met.select("a", "b").distinct().count()


def test_a_table_joined_with_itself_numbers_its_grams_once(spark, monkeypatch):
    calls, gram_ids = [], similarity.gram_ids
    monkeypatch.setattr(similarity, "gram_ids", lambda *a: calls.append(a) or gram_ids(*a))
    left, right, want = near_texts(spark)
    got = similarity.similar_ids(left, right, "a", "b", "ag", "bg", 0.4, each_once=True).collect()
    assert len(calls) == 1 and {(r.a, r.b) for r in got} == {(a, b) for a, b in want if a < b}


def joined_by_bitmap(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any("Join Inner" in line and "bit_count" in line for line in plan.splitlines())


def test_similarity_join_drops_candidates_by_bitmap(spark):
    left, right, want = near_texts(spark)
    found = similarity_join(left, right, "a", "b", "ag", "bg", 0.4)
    assert joined_by_bitmap(found) and {(r.a, r.b) for r in found.collect()} == want


def test_hashed_join_drops_candidates_by_bitmap(spark):
    left, right, want = near_texts(spark)
    found = lsh_similarity_join(left, right, "a", "b", "ag", "bg", 0.4, bands=40, rows=1)
    assert joined_by_bitmap(found) and {(r.a, r.b) for r in found.collect()} == want


@pytest.mark.parametrize("limit", [0.1, 0.4, 0.5, 0.75, 1.0])
def test_fewest_shared_grams_agree_with_the_distance(spark, limit):
    got = dict(spark.range(2, 300).select("id", similarity.least_shared(F.col("id").cast("int"), limit)).collect())
    assert got == {n: next(i for i in range(n) if 1.0 - i / (n - i) < limit) for n in got}
