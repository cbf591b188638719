"""Quarantine repair, merged businesses, linkage quality, category flags and closed event days.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import feeds, merchants
from ledgerline.streaming.closed_days import closed_days_stream, open_days

PLACE = ["1 Main Street", "Troy", "NY", "12180"]


def test_other_spellings_of_transaction_lines(spark):
    lines = {1: "2/3/2026|7|2|1,234.50", 2: "2026-02-03|7|2|-0.5||| \r", 3: "02/30/2026|7|2|5", 4: "2026-02-03|7|2|N/A", 5: "2026-02-03|7|2|",
             6: "2026-02-03|7|2|5|x|", 7: "2026-02-03|7|2|9,999,999,999.5", 8: "2026-02-03|7|2|,5", 9: "2026-02-03||2|5|", 10: "2026-02-03|7|2|3.4999"}
    bad = spark.createDataFrame([("f", n, x) for n, x in lines.items()], "file_name string, line_number long, line string")
    day = dt.date(2026, 2, 3)
    assert sorted((r.line_number, r.txn_dt, int(r.txn_amt)) for r in feeds.repair_txn_lines(bad).collect()) == [(1, day, 1235), (2, day, -1), (10, day, 3)]


def test_repair_adds_rows_once_and_leaves_the_rest_in_quarantine(spark, scratch):
    header = "txn_dt|merchant_id|txn_count|txn_amt"
    rows = [("a", 1, header), ("a", 2, "2026-01-01|1|1|5"), ("a", 3, "1/1/2026|1|1|6"), ("a", 3, "1/1/2026|1|1|6"), ("a", 4, "2026-01-01|1|1|N/A"),
            ("b", 1, header), ("b", 2, "2026-01-02|1|1|7.2")]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    registry = spark.createDataFrame([(header, "txn_daily_feed")], "header_columns string, table_name string")
    target, quarantine = f"{scratch}/feed", f"{scratch}/quarantine"
    feeds.load_txn_feed(feeds.validate_txn_lines(lines, registry), target, quarantine)
    table = lambda: sorted((r.file_name, r.line_number, int(r.txn_amt)) for r in spark.read.parquet(target).collect())
    left = lambda: [(r.file_name, r.line_number) for r in spark.read.schema(feeds.QUARANTINE_SCHEMA).parquet(quarantine).collect()]
    assert feeds.repair_quarantine(spark, target, quarantine).count() == 3
    assert table() == [("a", 2, 5), ("a", 3, 6), ("a", 3, 6), ("b", 2, 7)] and left() == [("a", 4)]
    # a run that stopped after adding the rows finds the same quarantine again
    feeds.validate_txn_lines(lines, registry).filter("reason is not null").select("line_number", "line", "reason", "file_name").write.mode(
        "overwrite").partitionBy("file_name").parquet(quarantine)
    feeds.repair_quarantine(spark, target, quarantine)
    assert len(table()) == 4 and left() == [("a", 4)]


def test_category_flags_and_plain_names(spark):
    master = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "merchant_id long, merchant_name string")
    txns = spark.createDataFrame([(1, " 5411 "), (1, "5812"), (1, "5411"), (2, "9999")], "merchant_id long, mcc string")
    out = merchants.plain_column_names(merchants.flag_categories(master, txns, ["5812", "5411"]))
    assert out.columns == ["merchantid", "merchantname", "mcc5812", "mcc5411"]
    assert sorted(tuple(r)[::2] + (r[3],) for r in out.collect()) == [(1, "5812", "5411"), (2, "", ""), (3, "", "")]
    with pytest.raises(ValueError, match="merchantid"):
        merchants.plain_column_names(master.withColumn("merchant id", F.lit(1)))


def test_days_close_once_whatever_the_cuts(spark, scratch):
    day = lambda n, hour=0: dt.datetime(2026, 1, 1 + n, hour)
    ms = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    doc = '{"props": {"kind": "sale", "amount": 1.25}}'
    # (event day, received day): the second is late by two days, the fifth is just in time
    events = [(0, 0), (0, 3), (1, 3), (2, 3), (3, 5), (4, 9), (2, 9)]
    schema = "event_id long, merchant_id long, epoch_ms long, doc string, received_ts timestamp_ntz"
    rows = [(i, 1, ms(day(e, 5)), "broken" if i == 2 else doc, day(r, 23)) for i, (e, r) in enumerate(events)]
    struct = spark.createDataFrame([], schema).schema
    results = []
    for name, cuts in (("one", [7]), ("many", [1, 2, 4, 5, 7])):
        base, start, seen = f"{scratch}/{name}", 0, set()
        for n, end in enumerate(cuts):
            spark.createDataFrame(rows[start:end], schema).coalesce(1).write.parquet(f"{base}/in/arrival_{n}")
            # each arrival is a run of its own, restarted from the checkpoint
            published = {tuple(r) for r in closed_days_stream(spark, f"{base}/in/*", f"{base}/out", f"{base}/ckpt", struct, 2).collect()}
            assert seen <= published
            start, seen = end, published
        late = spark.read.parquet(f"{base}/out/late").count()
        final = seen | {tuple(r) for r in open_days(spark, f"{base}/out").collect()}
        assert sum(r[2] for r in final) + late == len(rows)
        results.append((final, late))
    assert results[0] == results[1] and results[0][1] == 3
