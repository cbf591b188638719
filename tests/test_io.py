"""Writers, partition loads and table upkeep: round trips and their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import snapshots, trade_area, upkeep
from ledgerline.sources.sinks import list_files, write_single_file
from ledgerline.sources.tables import overwrite_partitions, register_table
from tests.conftest import data_root


def test_row_bounded_export_caps_files(spark, scratch):
    root = data_root("sf0.001")
    back = upkeep.row_bounded_export(spark, root, rows_per_file=500, path=f"{scratch}/out")
    assert back.count() == spark.read.parquet(f"{root}/daily_txns.parquet").count()
    for path, _ in list_files(spark, f"{scratch}/out"):
        with open(path.replace("file:", ""), encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 500


def test_size_bounded_export_file_sizes(spark, scratch):
    root = data_root("sf0.1")
    target = 256 * 1024
    back = upkeep.size_bounded_export(spark, root, target_bytes=target, path=f"{scratch}/out")
    sizes = [s for _, s in list_files(spark, f"{scratch}/out", ".parquet")]
    off = [s for s in sizes if not 0.5 * target <= s <= 1.5 * target]
    assert len(off) <= 1, sizes
    assert back.count() == spark.read.parquet(f"{root}/price_updates.parquet").count()


def test_single_named_file_export(spark, scratch):
    root = data_root("sf0.001")
    back = upkeep.table_export_csv(spark, root, folder=f"{scratch}/exp", run_ts=dt.datetime(2027, 1, 2, 3, 4, 5))
    names = os.listdir(f"{scratch}/exp")
    assert names == ["mid_compliance_20270102_030405.csv"]
    with open(f"{scratch}/exp/{names[0]}", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "merchant_id|mrch_mcc|compl_at|last_run_dt|non_compl_reason|compl_pass|exec_stg"
    assert sum(1 for ln in lines if ln.startswith("merchant_id|")) == 1
    assert back.count() == len(lines) - 1


def test_blocklist_publish_skips_empty(spark, scratch):
    empty = spark.createDataFrame([], "i_chn string")
    os.makedirs(f"{scratch}/target")
    with open(f"{scratch}/target/keep.txt", "w") as fh:
        fh.write("previous")
    staged = upkeep.publish_blocklist(empty, f"{scratch}/stage", f"{scratch}/target")
    assert staged.count() == 0 and os.listdir(f"{scratch}/target") == ["keep.txt"]
    full = spark.createDataFrame([(" 12 ",), (None,), ("",)], "i_chn string")
    rows = upkeep.publish_blocklist(full, f"{scratch}/stage2", f"{scratch}/target")
    assert sorted(rows.collect(), key=str) == sorted([("12",), (None,), ("",)], key=str)


def test_partition_load_replaces_only_loaded_dates(spark, scratch):
    root = data_root("sf0.001")
    src = spark.read.parquet(f"{root}/location_snapshots.parquet")
    dates = sorted(r[0] for r in src.select("extract_date").distinct().collect())
    first = snapshots.snapshot_partition_load(spark, root, dates=dates[:3], target=f"{scratch}/h")
    assert first.select("extract_date").distinct().count() == 3
    again = snapshots.snapshot_partition_load(spark, root, dates=dates[2:5], target=f"{scratch}/h")
    assert again.select("extract_date").distinct().count() == 5
    n_again = again.count()
    twice = snapshots.snapshot_partition_load(spark, root, dates=dates[2:5], target=f"{scratch}/h")
    assert twice.count() == n_again
    assert dict(twice.schema.fields[-1].jsonValue())["type"] == "string"
    want = src.filter(F.col("extract_date").isin(dates[:5])).count()
    assert twice.count() == want


def test_catalog_partition_overwrite_keeps_others(spark, scratch):
    df = spark.createDataFrame([("a", "2025-01-01"), ("b", "2025-01-02")], "v string, d string")
    df.write.partitionBy("d").parquet(f"{scratch}/t")
    register_table(spark, "ledgerline_io_test", f"{scratch}/t", df_schema=df, partition_by=["d"])
    overwrite_partitions(spark.createDataFrame([("c", "2025-01-02")], "v string, d string"), "ledgerline_io_test")
    got = sorted(tuple(r) for r in spark.table("ledgerline_io_test").collect())
    spark.sql("DROP TABLE ledgerline_io_test")
    assert got == [("a", "2025-01-01"), ("c", "2025-01-02")]


def test_guards(spark):
    root = data_root("sf0.001")
    with pytest.raises(snapshots.NoSnapshotError):
        snapshots.latest_snapshot(spark, root, lookback_days=1, as_of=dt.date(2030, 1, 1))
    with pytest.raises(snapshots.TooFewSourcesError):
        snapshots.load_high_water_marks(spark, root, min_sources=99)
    with pytest.raises(ValueError):
        trade_area.compliance_update(spark, root, pass_no=4)
    with pytest.raises(trade_area.EmptyBlocklistError):
        trade_area.check_blocklist(spark.createDataFrame([(None,)], "i_chn string"))


def test_fill_rates(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("", None), (" ", 3), (None, 4)], "s string, n int")
    rows = {r.column_name: r for r in upkeep.fill_rates(df).collect()}
    assert (rows["s"].blank_rows, rows["s"].pct_filled, rows["n"].blank_rows) == (2, 50.0, 1)
    assert {r.column_name: r.blank_rows for r in upkeep.fill_rates(df, trim=True).collect()}["s"] == 3
    assert upkeep.fill_rates(df.limit(0)).first().pct_filled is None
    upkeep.table_fill_rate_report(spark, data_root("sf0.001"), folder=f"{scratch}/rep")
    with open(f"{scratch}/rep/fill_rate_report.csv", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("fill rate report") and lines[1].startswith("position,") and len(lines) == 13


def test_write_single_file_quotes(spark, scratch):
    df = spark.createDataFrame([("a|b", None)], "x string, y string")
    path = write_single_file(df, scratch, "one.csv", sep=",", quote_all=True)
    with open(path.replace("file:", ""), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ['"x","y"', '"a|b",""']


def test_insert_named_partition(spark, scratch):
    from ledgerline.sources.tables import insert_partition
    df = spark.createDataFrame([("a", "2025-01-01")], "v string, d string")
    df.write.partitionBy("d").parquet(f"{scratch}/np")
    register_table(spark, "ledgerline_np_test", f"{scratch}/np", df_schema=df, partition_by=["d"])
    insert_partition(spark.createDataFrame([("b",), ("c",)], "v string"), "ledgerline_np_test", {"d": "2025-01-02"})
    insert_partition(spark.createDataFrame([("z",)], "v string"), "ledgerline_np_test", {"d": "2025-01-01"}, overwrite=True)
    got = sorted(tuple(r) for r in spark.table("ledgerline_np_test").collect())
    spark.sql("DROP TABLE ledgerline_np_test")
    assert got == [("b", "2025-01-02"), ("c", "2025-01-02"), ("z", "2025-01-01")]


def test_routed_files_land_in_their_tables(spark, scratch):
    from ledgerline.plans import feeds
    root = data_root("sf0.1")
    summary = {(r.file_name, r.table_name): r.rows_loaded
               for r in feeds.header_routed_load(spark, root, warehouse=f"{scratch}/wh").collect()}
    for (f, t), n in summary.items():
        if t is None:
            continue
        got = spark.read.parquet(f"{scratch}/wh/{t}").filter(F.col("file_name") == f)
        assert got.count() == n
        assert "load_date" in got.columns
    assert os.path.isdir(f"{scratch}/wh/_unknown_headers")
    # a rerun replaces the same load_date partition rather than adding to it
    feeds.header_routed_load(spark, root, warehouse=f"{scratch}/wh")
    t = next(t for (_, t) in summary if t)
    assert spark.read.parquet(f"{scratch}/wh/{t}").count() == sum(n for (_, tt), n in summary.items() if tt == t)
