"""Trailing 366-day peer sales kept current day by day.

Each day's rows are aggregated once into a day partition of a store (per
merchant, category and chain).  The trailing total for a run date is then a sum
over 366 small day partitions instead of a rescan of a year of transactions.

A day also keeps how many rows it was made from.  Days that are missing, were
half written by a stopped run or got late rows have another count than the
transactions, and only those are aggregated again.  The blocklist is applied
when the store is read, so a change to it takes effect for all days at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, int_key
from ledgerline.operators.relational import exclude_listed, trimmed_codes
from ledgerline.plans.trade_area import DEFAULT_AS_OF, TRAILING_DAYS
from ledgerline.session import run_folder, table
from ledgerline.sources.sinks import path_exists, write_parquet
from ledgerline.sources.tables import session_setting

DAY_SCHEMA = ("merchant_id bigint, mcc string, chain_code string, sales decimal(27,2), sales_cnt bigint, "
              "n_rows bigint, process_date int")


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of a folder, none if nothing was completely written there yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def last_completed_day(spark: SparkSession, store: str) -> int | None:
    """The last day up to which a run has finished, None before the first."""
    return _stored(spark, f"{store}/_progress", "day int").agg(F.max("day")).first()[0]


def days_to_aggregate(txns: DataFrame, store: str, through: dt.date) -> list[int]:
    """Days of the window ending with ``through`` whose rows aren't all in the store; at most 366."""
    window = F.col("process_date").between(int_key(through, 1 - TRAILING_DAYS), int_key(through))
    there = txns.filter(window).groupBy("process_date").agg(F.count("*").alias("there"))
    kept = (_stored(txns.sparkSession, f"{store}/days", DAY_SCHEMA).filter(window)
            .groupBy("process_date").agg(F.sum("n_rows").alias("kept")))
    pending = there.join(kept, "process_date", "left").filter(~F.col("there").eqNullSafe(F.col("kept")))
    return sorted(r["process_date"] for r in pending.select("process_date").collect())


def advance(txns: DataFrame, store: str, through: dt.date) -> None:
    """Bring the store up to date for the 366 days that end with ``through``.

    ``txns`` only ever gains rows.  All pending days are processed together in
    one distributed job (a long catch-up and a single new day take the same
    path); the day is marked as completed only after their partitions are in place.
    """
    spark = txns.sparkSession
    pending = days_to_aggregate(txns, store, through)
    if pending:
        days = txns.filter(F.col("process_date").isin(pending)).groupBy(
            "merchant_id", F.trim("mcc").alias("mcc"), "chain_code", F.col("process_date").cast("int").alias("process_date")
        ).agg(
            F.sum(F.col("sales_amt") + F.col("wic_sales_amt") + F.col("ebt_sales_amt")).cast("decimal(27,2)").alias("sales"),
            F.sum("sales_cnt").alias("sales_cnt"), F.count("*").alias("n_rows"))
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            write_parquet(days.hint("rebalance", "process_date"), f"{store}/days", partition_by=["process_date"])
    write_parquet(spark.createDataFrame([(int_key(through),)], "day int").coalesce(1), f"{store}/_progress", mode="append")


def trailing_state(spark: SparkSession, blocked: DataFrame, store: str, as_of: dt.date) -> DataFrame:
    """Trailing sales as of ``as_of``, without the chains in ``blocked``: the sum over the 366 day partitions before it."""
    lo, hi = int_key(as_of, -TRAILING_DAYS), int_key(as_of, -1)
    days = _stored(spark, f"{store}/days", DAY_SCHEMA).filter(F.col("process_date").between(lo, hi))
    kept = exclude_listed(days, F.col("chain_code"), trimmed_codes(blocked, "i_chn"))
    return kept.groupBy("merchant_id", "mcc").agg(
        F.sum("sales").cast("decimal(27,2)").alias("sales"), F.sum("sales_cnt").alias("sales_cnt"))


def incremental_trailing_sales(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Trailing 366-day peer sales after processing every day up to ``as_of - 1``."""
    st = store or run_folder(spark, "incremental_trailing_sales")
    advance(table(spark, root, "daily_txns"), st, as_date(as_of) - dt.timedelta(days=1))
    return trailing_state(spark, table(spark, root, "blocked_chains"), st, as_date(as_of))
