"""Jobs that stop half-way keep what was there, and writers keep every row and character."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import feeds, snapshots, upkeep
from ledgerline.sources.sinks import write_delimited
from ledgerline.sources.tables import ensure_database, register_table, replace_contents, rewrite_table
from ledgerline.streaming import jobs
from tests.conftest import data_root

DAY = dt.date(2027, 1, 1)


@pytest.fixture()
def numbers_table(spark, scratch):
    db = f"safe_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{scratch}/db")
    rows = spark.range(100).withColumn("t", F.lit("x"))
    rows.write.parquet(f"{scratch}/old")
    register_table(spark, f"{db}.numbers", f"{scratch}/old", df_schema=rows)
    return f"{db}.numbers"


def test_stopped_replacement_leaves_the_table(spark, scratch, numbers_table):
    broken = spark.range(100).select("id", F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise("y").alias("t"))
    with pytest.raises(Exception, match="stop"):
        replace_contents(broken, numbers_table, f"{scratch}/new")
    assert spark.table(numbers_table).count() == 100


def test_replacement_and_rewrite(spark, scratch, numbers_table):
    for left in (50, 25):
        rewrite_table(spark, numbers_table, lambda d, left=left: d.where(F.col("id") < left), f"{scratch}/new")
        assert spark.table(numbers_table).count() == left


def test_failed_marks_leave_the_old_ones(spark, scratch):
    root = data_root("sf0.001")
    old = snapshots.load_high_water_marks(spark, root, target=f"{scratch}/marks").count()
    with pytest.raises(snapshots.TooFewSourcesError):
        snapshots.load_high_water_marks(spark, root, min_sources=99, target=f"{scratch}/marks")
    assert spark.read.parquet(f"{scratch}/marks").count() == old


@pytest.fixture()
def two_headers(spark):
    """Made-up landing files: two header spellings of one table, and one header without rows."""
    files = {"a": ["id|name", "1|x", "2|y"], "b": ["id|name|city", "3|z|Rome"], "c": ["id|town"]}
    lines = spark.createDataFrame([(f, i, line) for f, own in files.items() for i, line in enumerate(own, 1)],
                                  "file_name string, line_number long, line string")
    registry = spark.createDataFrame([(own[0], "people") for own in files.values()], "header_columns string, table_name string")
    return lines, registry


def test_headers_of_one_table_keep_all_rows(spark, scratch, two_headers):
    for _ in range(2):  # a rerun replaces the same partition
        feeds.load_routed_files(*two_headers, DAY, scratch)
        got = {(r.id, r.name, r.city) for r in spark.read.parquet(f"{scratch}/people").collect()}
        assert got == {("1", "x", None), ("2", "y", None), ("3", "z", "Rome")}


def test_streamed_headers_of_one_table_keep_all_rows(spark, scratch, two_headers):
    lines, registry = two_headers
    jobs.route_batch(lines, 0, registry, DAY, scratch)
    assert spark.read.parquet(f"{scratch}/tables/people").count() == 3


def test_outer_spaces_survive_delimited_files(spark, scratch):
    write_delimited(spark.createDataFrame([(" a ", "b")], "x string, y string"), f"{scratch}/out")
    assert spark.read.text(f"{scratch}/out").first().value == " a |b"


def test_audit_reports_whole_errors_and_no_views(spark, scratch, numbers_table):
    db = numbers_table.split(".")[0]
    spark.range(1).createOrReplaceTempView("numbers_view")
    spark.createDataFrame([("no parquet",)], "t string").write.text(f"{scratch}/bad")
    spark.sql(f"CREATE TABLE {db}.numbers_bad (id BIGINT) USING parquet LOCATION '{scratch}/bad'")
    rows = {r.table_name: r for r in upkeep.audit_tables(spark, db, "numbers", dt.datetime(2027, 1, 1), f"{scratch}/audit").collect()}
    assert set(rows) == {"numbers", "numbers_bad"} and rows["numbers"].row_count == 100
    assert rows["numbers_bad"].row_count is None and "Parquet" in rows["numbers_bad"].error
