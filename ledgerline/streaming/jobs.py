"""Structured Streaming jobs for transactions, events and landing files.

All jobs use ``foreachBatch`` with outputs keyed by the micro-batch id, so a
batch that is replayed after a restart overwrites exactly what it wrote
before; the checkpoint records offsets, so every input file is read once.
No job keeps an unbounded state store:

* ingestion de-duplicates a batch against only the target partitions
  (process dates) the batch touches, read with partition pruning;
* running totals and "latest per merchant" write one small partial per batch
  and fold the partials with an associative aggregate when read (sum, max),
  so late rows simply land in a later partial.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.json import json_to_struct
from ledgerline.plans.events import LOCATION_SCHEMA
from ledgerline.session import run_folder
from ledgerline.sources.sinks import path_exists, write_parquet


def table_glob(root: str, name: str) -> str:
    """A path pattern matching exactly the stored table ``name`` under ``root``,
    usable as a streaming file source."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


DEFAULT_MAX_FILES = 1000


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """A Parquet file stream; a backlog is taken in micro-batches of at most
    ``max_files`` files (``None`` takes everything available in one batch)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


# ---------------------------------------------------------------- ingestion

def ingest_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    """Append the batch's new distinct rows to ``target`` (partitioned by process_date);
    rows without a process_date go to ``quarantine``.

    Rows already in the target (a re-delivery, or this batch replayed after a
    restart) are removed by an anti-join against the touched partitions only.
    """
    spark = batch.sparkSession
    cols = batch.columns
    batch = batch.persist()
    try:
        write_parquet(batch.filter(F.col("process_date").isNull()), f"{quarantine}/batch_id={batch_id}")
        good = batch.filter(F.col("process_date").isNotNull()).distinct()
        days = [r[0] for r in good.select("process_date").distinct().collect()]
        if not days:
            return
        if path_exists(spark, target):
            have = spark.read.schema(batch.schema).parquet(target).filter(F.col("process_date").isin(days))
            cond = None
            for c in cols:
                e = good[c].eqNullSafe(have[c])
                cond = e if cond is None else cond & e
            good = good.join(have, cond, "left_anti")
        good.hint("rebalance", "process_date").write.mode("append").partitionBy("process_date").parquet(target)
    finally:
        batch.unpersist()


def ingest_transactions(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                        schema: StructType, max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """Continuously ingest settled batches; returns the target table read back."""
    stream = read_stream(spark, source, schema, max_files)
    run_available(stream, lambda df, bid: ingest_batch(df, bid, target, quarantine), checkpoint)
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def txn_stream_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Distinct transaction rows ingested from the stream into a date-partitioned table."""
    base = folder or run_folder(spark, "txn_stream_ingest")
    schema = spark.read.parquet(f"{root.rstrip('/')}/daily_txns.parquet").schema
    return ingest_transactions(spark, table_glob(root, "daily_txns"), f"{base}/table", f"{base}/quarantine",
                               f"{base}/_checkpoint", schema)


# ---------------------------------------------------------------- partial aggregates

def write_partial(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's partial result, replacing it if the batch is replayed."""
    write_parquet(df, f"{folder}/batch_id={batch_id}")


def spark_read_partial(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    return df.sparkSession.read.parquet(f"{folder}/batch_id={batch_id}")


def read_partials(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch_id")


DAILY_SCHEMA = "merchant_id bigint, mcc string, process_date int, sales decimal(27,2), sales_cnt bigint, rows bigint"


def daily_partial(batch: DataFrame) -> DataFrame:
    """Per (merchant, trimmed mcc, day) sums of one batch."""
    row_sales = F.col("sales_amt") + F.col("wic_sales_amt") + F.col("ebt_sales_amt")
    return (batch.filter(F.col("process_date").isNotNull())
            .groupBy("merchant_id", F.trim("mcc").alias("mcc"), "process_date")
            .agg(F.sum(row_sales).alias("sales"), F.sum("sales_cnt").alias("sales_cnt"),
                 F.count(F.lit(1)).alias("rows")))


def fold_daily(partials: DataFrame) -> DataFrame:
    return partials.groupBy("merchant_id", "mcc", "process_date").agg(
        F.sum("sales").cast("decimal(27,2)").alias("sales"), F.sum("sales_cnt").alias("sales_cnt"),
        F.sum("rows").alias("rows"))


def daily_totals_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, schema: StructType,
                        max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    stream = read_stream(spark, source, schema, max_files)
    run_available(stream, lambda df, bid: write_partial(daily_partial(df), folder, bid), checkpoint)
    return fold_daily(read_partials(spark, folder, DAILY_SCHEMA))


def daily_sales_stream_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per merchant, category and day sales totals maintained from the transaction stream."""
    base = folder or run_folder(spark, "daily_sales_stream_totals")
    schema = spark.read.parquet(f"{root.rstrip('/')}/daily_txns.parquet").schema
    return daily_totals_stream(spark, table_glob(root, "daily_txns"), f"{base}/partials", f"{base}/_checkpoint", schema)


LATEST_SCHEMA = "merchant_id bigint, best struct<epoch_ms: bigint, event_id: bigint, location_state: string>"


def latest_partial(batch: DataFrame) -> DataFrame:
    """Per merchant, the newest counting event of one batch (ties: greater event_id)."""
    state = json_to_struct("doc", LOCATION_SCHEMA)["event"]["location"]["state"]
    e = batch.select("merchant_id", "epoch_ms", "event_id", state.alias("location_state"))
    e = e.filter(F.col("merchant_id").isNotNull() & F.col("location_state").isNotNull())
    return e.groupBy("merchant_id").agg(F.max(F.struct("epoch_ms", "event_id", "location_state")).alias("best"))


def fold_latest(partials: DataFrame) -> DataFrame:
    best = partials.groupBy("merchant_id").agg(F.max("best").alias("b"))
    return best.select("merchant_id", F.col("b.event_id").alias("event_id"), F.col("b.epoch_ms").alias("epoch_ms"),
                       F.col("b.location_state").alias("location_state"))


def latest_location_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, schema: StructType,
                           max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    stream = read_stream(spark, source, schema, max_files)
    run_available(stream, lambda df, bid: write_partial(latest_partial(df), folder, bid), checkpoint)
    return fold_latest(read_partials(spark, folder, LATEST_SCHEMA))


def event_stream_latest_location(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each merchant's latest known location state from the event stream."""
    base = folder or run_folder(spark, "event_stream_latest_location")
    schema = spark.read.parquet(f"{root.rstrip('/')}/merchant_events.parquet").schema
    return latest_location_stream(spark, table_glob(root, "merchant_events"), f"{base}/partials",
                                  f"{base}/_checkpoint", schema)


# ---------------------------------------------------------------- landing files

ROUTE_SCHEMA = "file_name string, table_name string, rows_loaded bigint"


def route_batch(batch: DataFrame, batch_id: int, registry: DataFrame, as_of: dt.date, folder: str) -> None:
    """Route the whole files of one batch: record their routes (unknown headers
    with a NULL table) and load their data rows into per-table folders."""
    from ledgerline.plans.feeds import by_table, is_data_line, named_fields, route_summary, with_header

    batch = batch.persist()
    try:
        summary = route_summary(batch, registry)
        write_partial(summary, f"{folder}/routes", batch_id)
        from ledgerline.plans.feeds import report_unknown_headers

        report_unknown_headers(spark_read_partial(batch, f"{folder}/routes", batch_id),
                               f"{folder}/unknown_headers/batch_id={batch_id}")
        reg = [(r.header_columns, r.table_name) for r in registry.select("header_columns", "table_name").distinct().collect()]
        data = with_header(batch).filter(is_data_line(F.col("line"), F.col("header")))
        for name, headers in by_table(reg).items():
            write_parquet(named_fields(data, headers), f"{folder}/tables/{name}/load_date={as_of}/batch_id={batch_id}")
    finally:
        batch.unpersist()


def route_files_stream(spark: SparkSession, landing: str, registry: DataFrame, as_of: dt.date, folder: str,
                       checkpoint: str, schema: StructType, max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """Route landing files as they arrive, many whole files to a micro-batch; returns all routes so far."""
    stream = read_stream(spark, landing, schema, max_files)
    run_available(stream, lambda df, bid: route_batch(df, bid, registry, as_of, folder), checkpoint)
    return read_partials(spark, f"{folder}/routes", ROUTE_SCHEMA)


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), for tests

TXN_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM daily_txns WHERE process_date IS NOT NULL"
DAILY_SALES_STREAM_TOTALS_SQL = """
SELECT merchant_id, trim(mcc) AS mcc, process_date, sum(sales_amt + wic_sales_amt + ebt_sales_amt) AS sales,
       CAST(sum(sales_cnt) AS BIGINT) AS sales_cnt, count(*) AS rows
FROM daily_txns WHERE process_date IS NOT NULL GROUP BY 1, 2, 3"""
EVENT_STREAM_LATEST_LOCATION_SQL = """
WITH e AS (SELECT merchant_id, event_id, epoch_ms,
                  CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.event.location.state') END AS location_state
           FROM merchant_events)
SELECT merchant_id, event_id, epoch_ms, location_state FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY epoch_ms DESC, event_id DESC) AS rn
  FROM e WHERE merchant_id IS NOT NULL AND location_state IS NOT NULL) WHERE rn = 1"""
