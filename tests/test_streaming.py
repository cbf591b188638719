"""Streaming jobs: a stopped job restarts from its checkpoint with the same final result."""

import os

from pyspark.sql import functions as F

from ledgerline.streaming import incremental, jobs
from ledgerline.plans import trade_area
from tests.conftest import data_root
from tests.helpers import assert_same_bag, duck


def split_input(spark, src, folder, parts, key):
    df = spark.read.parquet(src)
    for i in range(parts):
        df.filter(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part_{i:03d}")
    return df.schema


def test_ingest_restart_and_redelivery(spark, scratch):
    root = data_root("odd")
    schema = split_input(spark, f"{root}/daily_txns.parquet", f"{scratch}/in", 4, "terminal_id")
    args = (f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", schema)
    jobs.ingest_transactions(spark, f"{scratch}/in/*", *args, max_files=1)
    # a second run with the same checkpoint reads nothing new and changes nothing
    again = jobs.ingest_transactions(spark, f"{scratch}/in/*", *args, max_files=1)
    assert_same_bag(again, duck(root), jobs.TXN_STREAM_INGEST_SQL)
    # re-delivering a file under a new name adds no rows
    spark.read.parquet(f"{scratch}/in/part_000").write.parquet(f"{scratch}/in/part_900")
    redo = jobs.ingest_transactions(spark, f"{scratch}/in/*", *args, max_files=1)
    assert_same_bag(redo, duck(root), jobs.TXN_STREAM_INGEST_SQL)
    # the quarantine logs every arrival of a row without a date, re-deliveries included
    no_date = spark.read.parquet(f"{root}/daily_txns.parquet").filter("process_date is null").count()
    again_no_date = spark.read.parquet(f"{scratch}/in/part_000").filter("process_date is null").count()
    assert spark.read.parquet(f"{scratch}/q").count() == no_date + again_no_date


def test_totals_and_latest_survive_restart(spark, scratch):
    root = data_root("odd")
    schema = split_input(spark, f"{root}/daily_txns.parquet", f"{scratch}/tx", 3, "merchant_id")
    os.rename(f"{scratch}/tx/part_002", f"{scratch}/later_part_002")
    jobs.daily_totals_stream(spark, f"{scratch}/tx/*", f"{scratch}/p", f"{scratch}/ck", schema, max_files=1)
    os.rename(f"{scratch}/later_part_002", f"{scratch}/tx/part_002")
    out = jobs.daily_totals_stream(spark, f"{scratch}/tx/*", f"{scratch}/p", f"{scratch}/ck", schema, max_files=1)
    assert_same_bag(out, duck(root), jobs.DAILY_SALES_STREAM_TOTALS_SQL)
    es = split_input(spark, f"{root}/merchant_events.parquet", f"{scratch}/ev", 3, "event_id")
    latest = jobs.latest_location_stream(spark, f"{scratch}/ev/*", f"{scratch}/lp", f"{scratch}/lck", es, max_files=1)
    assert_same_bag(latest, duck(root), jobs.EVENT_STREAM_LATEST_LOCATION_SQL)


def test_incremental_trailing_sales_day_by_day(spark, scratch):
    import datetime as dt
    root = data_root("sf0.001")
    txns = spark.read.parquet(f"{root}/daily_txns.parquet")
    blocked = spark.read.parquet(f"{root}/blocked_chains.parquet")
    store = f"{scratch}/store"
    incremental.advance(txns, store, dt.date(2026, 6, 30))
    mid = incremental.trailing_state(spark, blocked, store, dt.date(2026, 7, 1))
    assert_same_bag(mid, duck(root), trade_area.trailing_peer_sales_sql(dt.date(2026, 7, 1)))
    for day in (dt.date(2026, 7, 1), dt.date(2026, 7, 2)):
        incremental.advance(txns, store, day)
    assert incremental.last_completed_day(spark, store) == 20260702
    st = incremental.trailing_state(spark, blocked, store, dt.date(2026, 7, 3))
    assert_same_bag(st, duck(root), trade_area.trailing_peer_sales_sql(dt.date(2026, 7, 3)))


def test_incremental_sales_follow_late_rows_blocklist_changes_and_stops(spark, scratch):
    import datetime as dt
    root, as_of = data_root("odd"), dt.date(2027, 1, 1)
    txns = spark.read.parquet(f"{root}/daily_txns.parquet")
    blocked = spark.read.parquet(f"{root}/blocked_chains.parquet")
    store, last = f"{scratch}/store", as_of - dt.timedelta(days=1)
    incremental.advance(txns.filter(F.pmod(F.hash("terminal_id"), F.lit(3)) > 0), store, last)
    incremental.advance(txns, store, last)  # a third of the rows came late
    assert not incremental.days_to_aggregate(txns, store, last)
    state = incremental.trailing_state(spark, blocked, store, as_of)
    assert_same_bag(state, duck(root), trade_area.trailing_peer_sales_sql(as_of))

    top = txns.filter("trim(chain_code) <> ''").groupBy("chain_code").count().orderBy(F.desc("count"), "chain_code").first()[0]
    more = blocked.select("i_chn").union(spark.createDataFrame([(top,)], "i_chn string"))
    found = incremental.trailing_state(spark, more, store, as_of)
    wanted = trade_area.trailing_sales(txns, more, as_of)
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))

    os.makedirs(f"{scratch}/stopped/_progress")  # as a run leaves it that stops while marking its day
    assert incremental.last_completed_day(spark, f"{scratch}/stopped") is None
    incremental.advance(txns, f"{scratch}/stopped", last)
    assert incremental.last_completed_day(spark, f"{scratch}/stopped") == 20261231
