"""Laws checked on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.spatial import radius_join
from ledgerline.plans.trade_area import RADII, profile

points = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.floats(-89.9, 89.9), st.floats(-180.0, 180.0)),
    min_size=2, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=points, miles=st.sampled_from([5.0, 100.0, 2500.0]))
def test_radius_join_is_symmetric(spark, pts, miles):
    df = spark.createDataFrame([(i, c, la, lo) for i, (c, la, lo) in enumerate(pts)],
                               "id long, cat string, lat double, lon double")
    right = df.select(F.col("id").alias("rid"), F.col("cat").alias("rcat"), F.col("lat").alias("rlat"),
                      F.col("lon").alias("rlon"))
    got = {(r.id, r.rid): r.distance for r in radius_join(df, right, [("cat", "rcat")], ("lat", "lon"),
                                                          ("rlat", "rlon"), miles).collect()}
    assert all((b, a) in got and got[(b, a)] == d for (a, b), d in got.items())
    assert all(got[(i, i)] == 0.0 for i in range(len(pts)))
    assert all(d <= miles for d in got.values())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(1, 3), st.floats(0, 120), st.integers(-50, 500)), min_size=1, max_size=30))
def test_peer_counts_never_fall_as_the_radius_grows(spark, pairs):
    rows = [(m, i, d, s, "5411") for i, (m, d, s) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "merchant_id long, comp_mid long, distance double, sales int, mcc string") \
        .withColumn("sales", F.col("sales").cast("decimal(27,2)"))
    for r in profile(df).collect():
        counts = [r[f"peers_{k}"] or 0 for k in RADII]
        assert counts == sorted(counts)
