"""Daily event totals that are published once, when their day is closed.

A day closes when an event arrives that was received more than the allowed
lateness after it; the stream must bring events in the order in which they
were received.  Events that come too late for their day are set aside.

Each micro-batch writes, under the job's folder:

* ``closed/batch_id=N``: final totals of the days that it closed,
* ``late/batch_id=N``: events that came too late,
* ``open/0`` or ``open/1``, in turns: totals of the days still open.  A batch
  reads what the one before it wrote and replaces what the one before that
  wrote, so a batch that is repeated after a stop finds the same start, and
  nothing is kept for closed days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.dates import from_epoch_millis
from ledgerline.functions.json import whole_object
from ledgerline.plans.events import event_amount, event_prop
from ledgerline.session import materialize
from ledgerline.sources.sinks import path_exists, write_parquet
from ledgerline.streaming.jobs import DEFAULT_MAX_FILES, read_stream, run_available

TOTALS_SCHEMA = "event_date date, kind string, events bigint, amount decimal(25,2)"


def fold_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("event_date", "kind").agg(F.sum("events").alias("events"), F.sum("amount").cast("decimal(25,2)").alias("amount"))


def close_days(batch: DataFrame, batch_id: int, folder: str, lateness_days: int) -> None:
    """Add one micro-batch of events to the open days, and publish the days that it closes."""
    spark = batch.sparkSession
    before, now = (f"{folder}/open/{n % 2}" for n in (batch_id - 1, batch_id))
    events = batch.withColumns({"event_date": from_epoch_millis("epoch_ms").cast("date"), "received": F.col("received_ts").cast("date")})
    first_open: dt.date | None = spark.read.parquet(f"{before}/first_day").first()[0] if batch_id else None
    newest = events.agg(F.max("received")).first()[0]
    open_from = max((d for d in (first_open, newest and newest - dt.timedelta(days=lateness_days)) if d), default=None)

    in_time = F.col("received") <= F.date_add("event_date", lateness_days)
    if first_open:
        in_time &= F.col("event_date") >= F.lit(first_open)
    write_parquet(events.filter(~in_time).select(*batch.columns), f"{folder}/late/batch_id={batch_id}")
    read = events.filter(in_time).select("event_date", whole_object("doc").alias("v")).select("event_date", event_prop("kind"), event_amount())
    totals = read.groupBy("event_date", "kind").agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"))
    if batch_id:
        totals = totals.unionByName(spark.read.schema(TOTALS_SCHEMA).parquet(f"{before}/totals"))
    totals = materialize(fold_totals(totals))
    closed = F.col("event_date") < F.lit(open_from).cast("date")
    write_parquet(totals.filter(closed), f"{folder}/closed/batch_id={batch_id}")
    write_parquet(totals.filter(~F.coalesce(closed, F.lit(False))), f"{now}/totals")
    write_parquet(spark.createDataFrame([(open_from,)], "day date"), f"{now}/first_day")


def published_days(spark: SparkSession, folder: str) -> DataFrame:
    """The final totals of all days closed so far."""
    if not path_exists(spark, f"{folder}/closed"):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{folder}/closed/*")


def open_days(spark: SparkSession, folder: str) -> DataFrame:
    """The totals so far of the days that are still open."""
    slots = [f"{folder}/open/{n}" for n in (0, 1) if path_exists(spark, f"{folder}/open/{n}/first_day")]
    if not slots:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    # the first open day never moves back, and of two slots with the same one the fuller is the newer
    def age(slot: str):
        events = spark.read.schema(TOTALS_SCHEMA).parquet(f"{slot}/totals").agg(F.sum("events")).first()[0]
        return spark.read.parquet(f"{slot}/first_day").first()[0] or dt.date.min, events or 0

    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{max(slots, key=age)}/totals")


def closed_days_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, schema: StructType, lateness_days: int = 2,
                       max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """Take in what has arrived at ``source``; return the published days."""
    run_available(read_stream(spark, source, schema, max_files), lambda df, n: close_days(df, n, folder, lateness_days), checkpoint)
    return published_days(spark, folder)


# ---------------------------------------------------------------- the totals once every day is closed, in SQL (DuckDB dialect), for tests

EVENT_STREAM_CLOSED_DAYS_SQL = """
WITH e AS (SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS event_date, CAST(received_ts AS DATE) AS received,
                  CASE WHEN json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT' THEN doc END AS j FROM merchant_events)
SELECT event_date, json_extract_string(j, '$.props.kind') AS kind, count(*) AS events,
       sum(CAST(round(CAST(json_extract_string(j, '$.props.amount') AS DECIMAL(25,10)), 2) AS DECIMAL(15,2))) AS amount
FROM e WHERE received <= event_date + 2 GROUP BY 1, 2"""
