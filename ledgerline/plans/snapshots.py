"""Location-extract snapshots: latest extract, count changes, new entities,
load high-water marks and partition loads.

Questions about "the newest extract" first reduce the table to one scalar
(a max over the partition column, or counts per extract date, both tiny),
then filter with that literal so the scan is pruned to the partitions needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.functions.dates import as_date
from ledgerline.session import materialize, run_folder, table
from ledgerline.sources.sinks import write_parquet, write_single_file
from ledgerline.sources.tables import session_setting

DEFAULT_AS_OF = dt.date(2027, 1, 1)
SNAPSHOT_SCHEMA = StructType([
    StructField("source_system", StringType()), StructField("loc_id1", StringType()),
    StructField("loc_id2", StringType()), StructField("wp_mid", LongType()), StructField("extract_date", StringType()),
])


class NoSnapshotError(RuntimeError):
    """No extract qualifies."""


class TooFewSourcesError(RuntimeError):
    """Fewer source systems loaded than required."""


def _snaps(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "location_snapshots")


def newest_value(df: DataFrame, col: str, lookback_days: int | None = None, as_of=None) -> str | None:
    """The greatest value of a date-text partition column, optionally within a lookback."""
    if lookback_days is not None:
        lo = as_date(as_of) - dt.timedelta(days=lookback_days)
        df = df.filter(F.col(col) >= F.lit(str(lo)))
    return df.agg(F.max(col)).first()[0]


def latest_rows(df: DataFrame, col: str = "extract_date", lookback_days: int | None = None, as_of=None) -> DataFrame:
    """Every row of the newest qualifying extract; fails when none qualifies."""
    newest = newest_value(df, col, lookback_days, as_of)
    if newest is None:
        raise NoSnapshotError("no extract qualifies")
    return df.filter(F.col(col) == F.lit(newest))


def latest_snapshot(spark: SparkSession, root: str, lookback_days: int | None = None, as_of=None) -> DataFrame:
    """Rows of the newest location extract only."""
    return latest_rows(_snaps(spark, root), "extract_date", lookback_days, as_of)


def last_count_change(df: DataFrame, col: str = "extract_date") -> DataFrame:
    """One row: the latest snapshot's count and the newest earlier snapshot with a different count."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    latest = counts.agg(F.max(F.struct(col, "n")).alias("s")).first()["s"]
    spark = df.sparkSession
    if latest is None:
        return spark.createDataFrame([], "latest_date string, latest_count bigint, prev_date string, prev_count bigint")
    ldate, lcount = latest[col], latest["n"]
    prev = counts.filter((F.col(col) < F.lit(ldate)) & (F.col("n") != F.lit(lcount))).agg(
        F.max(F.struct(col, "n")).alias("p"))
    return prev.select(F.lit(ldate).alias("latest_date"), F.lit(lcount).cast("bigint").alias("latest_count"),
                       F.col(f"p.{col}").alias("prev_date"), F.col("p.n").cast("bigint").alias("prev_count"))


def snapshot_count_change(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot count and the newest earlier snapshot whose count differs."""
    return last_count_change(_snaps(spark, root))


REPORT_COLUMNS = ["merchant_name", "physical_address_1", "physical_city", "physical_state", "customer_status"]


def new_entities(snaps: DataFrame, master: DataFrame) -> DataFrame:
    """wp_mids in the newest extract that the previous extract lacks, with master status."""
    spark = snaps.sparkSession
    empty = spark.createDataFrame([], "wp_mid bigint, " + ", ".join(f"{c} string" for c in REPORT_COLUMNS))
    current = newest_value(snaps, "extract_date")
    if current is None:
        return empty
    previous = newest_value(snaps.filter(F.col("extract_date") < F.lit(current)), "extract_date")
    if previous is None:
        return empty
    cur = snaps.filter(F.col("extract_date") == current).select("wp_mid").filter(F.col("wp_mid").isNotNull()).distinct()
    prev = snaps.filter(F.col("extract_date") == previous).select("wp_mid").filter(F.col("wp_mid").isNotNull())
    new = cur.join(prev, "wp_mid", "left_anti")
    m = master.select(F.col("merchant_id").alias("wp_mid"), *REPORT_COLUMNS)
    return new.join(m, "wp_mid", "left").select("wp_mid", *REPORT_COLUMNS)


def new_entities_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """New merchants of the current extract; also written as one fully quoted CSV with a header."""
    report = new_entities(_snaps(spark, root), table(spark, root, "merchant_master"))
    out = folder or run_folder(spark, "new_entities_report")
    stage = f"{run_folder(spark, 'new_entities_report')}/rows"
    write_parquet(report, stage)
    staged = spark.read.parquet(stage)
    write_single_file(staged, out, "new_entities.csv", sep=",", header=True, quote_all=True)
    return staged


def high_water_marks(snaps: DataFrame, as_of, min_sources: int = 2) -> DataFrame:
    """Latest extract date per source system and that date capped at ``as_of``."""
    marks = (snaps.filter(F.col("source_system").isNotNull()).groupBy("source_system")
             .agg(F.to_date(F.max("extract_date")).alias("max_date"))
             .withColumn("capped_date", F.least(F.col("max_date"), F.lit(as_date(as_of)))))
    return marks


def load_high_water_marks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_sources: int = 2,
                          target: str | None = None) -> DataFrame:
    """Per-source load marks saved as a table; fails when too few sources loaded."""
    marks = materialize(high_water_marks(_snaps(spark, root), as_of, min_sources))
    found = marks.count()
    if found < min_sources:  # earlier marks stay as they are
        raise TooFewSourcesError(f"{found} source systems loaded, {min_sources} required")
    path = target or f"{run_folder(spark, 'load_high_water_marks')}/marks"
    write_parquet(marks, path)
    return spark.read.parquet(path)


def load_partitions(rows: DataFrame, target: str) -> DataFrame:
    """Write rows into ``target`` partitioned by extract_date, replacing only the
    dates present; read the whole target back with extract_date as text."""
    spark = rows.sparkSession
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.select(*[f.name for f in SNAPSHOT_SCHEMA.fields]).hint("rebalance", "extract_date").write.mode("overwrite").partitionBy(
            "extract_date").parquet(target)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(target)


def snapshot_partition_load(spark: SparkSession, root: str, dates: list[str] | None = None,
                            target: str | None = None) -> DataFrame:
    """Load extracts into a history table partitioned by extract date (default: all dates)."""
    rows = _snaps(spark, root)
    if dates is not None:
        rows = rows.filter(F.col("extract_date").isin(dates))
    return load_partitions(rows, target or f"{run_folder(spark, 'snapshot_partition_load')}/history")


def link_periods(snapshots: DataFrame) -> DataFrame:
    """One row per longest run of neighbouring extracts that all hold a (loc_id1, wp_mid) link.

    Extracts are numbered in date order (a small table: one row per extract); in
    a run without gaps, the extract's number less the link's own count is constant.  The
    window therefore holds one link's extracts at a time.
    """
    dates = materialize(snapshots.select("extract_date").distinct().withColumn(
        "no", F.row_number().over(Window.orderBy("extract_date"))))
    links = (snapshots.filter((F.col("loc_id1") != "") & F.col("wp_mid").isNotNull())
             .select("loc_id1", "wp_mid", "extract_date").distinct().join(F.broadcast(dates), "extract_date"))
    run = F.col("no") - F.row_number().over(Window.partitionBy("loc_id1", "wp_mid").orderBy("no"))
    periods = links.withColumn("run", run).groupBy("loc_id1", "wp_mid", "run").agg(
        F.min("extract_date").alias("first_extract"), F.max("extract_date").alias("last_extract"),
        F.count("*").alias("extracts"), (F.max("no") + 1).alias("next"))
    ends = dates.select(F.col("no").alias("next"), F.col("extract_date").alias("ended_by"))
    return periods.join(F.broadcast(ends), "next", "left").select(
        "loc_id1", "wp_mid", "first_extract", "last_extract", "extracts", "ended_by")


def location_link_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a location stayed linked to a merchant."""
    return link_periods(_snaps(spark, root))


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), for tests

LATEST_SNAPSHOT_SQL = "SELECT * FROM location_snapshots WHERE extract_date = (SELECT max(extract_date) FROM location_snapshots)"
SNAPSHOT_COUNT_CHANGE_SQL = """
WITH c AS (SELECT extract_date, count(*) AS n FROM location_snapshots GROUP BY 1),
l AS (SELECT * FROM c ORDER BY extract_date DESC LIMIT 1),
p AS (SELECT c.* FROM c, l WHERE c.extract_date < l.extract_date AND c.n <> l.n ORDER BY c.extract_date DESC LIMIT 1)
SELECT l.extract_date AS latest_date, l.n AS latest_count, p.extract_date AS prev_date, p.n AS prev_count
FROM l LEFT JOIN p ON true"""
NEW_ENTITIES_REPORT_SQL = """
WITH d AS (SELECT max(extract_date) AS cur FROM location_snapshots),
pd AS (SELECT max(extract_date) AS prev FROM location_snapshots, d WHERE extract_date < d.cur),
n AS (SELECT DISTINCT wp_mid FROM location_snapshots, d WHERE extract_date = d.cur AND wp_mid IS NOT NULL
      EXCEPT SELECT wp_mid FROM location_snapshots, pd WHERE extract_date = pd.prev)
SELECT n.wp_mid, m.merchant_name, m.physical_address_1, m.physical_city, m.physical_state, m.customer_status
FROM n LEFT JOIN merchant_master m ON m.merchant_id = n.wp_mid WHERE (SELECT prev FROM pd) IS NOT NULL"""
LOAD_HIGH_WATER_MARKS_SQL = f"""
SELECT source_system, CAST(max(extract_date) AS DATE) AS max_date,
       least(CAST(max(extract_date) AS DATE), DATE '{DEFAULT_AS_OF}') AS capped_date
FROM location_snapshots WHERE source_system IS NOT NULL GROUP BY 1"""
SNAPSHOT_PARTITION_LOAD_SQL = "SELECT source_system, loc_id1, loc_id2, wp_mid, extract_date FROM location_snapshots"

LOCATION_LINK_HISTORY_SQL = """
WITH e AS (SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS no FROM (SELECT DISTINCT extract_date FROM location_snapshots)),
k AS (SELECT DISTINCT loc_id1, wp_mid, extract_date FROM location_snapshots WHERE loc_id1 <> '' AND wp_mid IS NOT NULL),
r AS (SELECT k.*, no, no - row_number() OVER (PARTITION BY loc_id1, wp_mid ORDER BY no) AS run FROM k JOIN e USING (extract_date)),
p AS (SELECT loc_id1, wp_mid, min(extract_date) AS first_extract, max(extract_date) AS last_extract, count(*) AS extracts,
             max(no) AS last_no FROM r GROUP BY loc_id1, wp_mid, run)
SELECT loc_id1, wp_mid, first_extract, last_extract, extracts, e.extract_date AS ended_by FROM p LEFT JOIN e ON e.no = last_no + 1"""
