"""Table upkeep: profiling, exports, compaction, sampling, audits, merged reads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.session import run_folder, table
from ledgerline.sources.sinks import (write_delimited, write_parquet, write_single_file,
                                      write_single_text, write_size_bounded)
from ledgerline.sources.tables import insert_table, rewrite_table, session_setting, table_detail

DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 6, 0, 0)
EXPORT_ROWS_PER_FILE = 5_000_000
BLOCKLIST_ROWS_PER_FILE = 12_000_000
SIZE_TARGET_BYTES = 1 << 20
SAMPLE_N, SAMPLE_SEED = 35_000, 111


# ---------------------------------------------------------------- fill rates

def fill_rates(df: DataFrame, trim: bool = False) -> DataFrame:
    """Per column in schema order: position, name, blank rows, total rows, percent filled.

    One aggregate scans the table once.  A value is blank when NULL or, for a
    string column, '' (with ``trim``, empty after trimming spaces).
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            blank = c.isNull() | ((F.trim(c) if trim else c) == F.lit(""))
        else:
            blank = c.isNull()
        aggs.append(F.count_if(blank).alias(f"_b{i}"))
    row = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                 F.col(f"_b{i}").alias("blank_rows")) for i, f in enumerate(df.schema.fields)])
    out = row.select(F.col("_total").alias("total_rows"), F.explode(entries).alias("e"))
    filled = (F.col("total_rows") - F.col("e.blank_rows")).cast("decimal(38,0)") * 100
    pct = F.round(F.try_divide(filled, F.col("total_rows").cast("decimal(38,0)")), 3).cast("double")
    return out.select(F.col("e.position").cast("int").alias("position"), F.col("e.column_name").alias("column_name"),
                      F.col("e.blank_rows").alias("blank_rows"), "total_rows", pct.alias("pct_filled"))


def publish_fill_rates(profile: DataFrame, table_name: str, folder: str, file_name: str = "fill_rate_report.csv",
                       replace: bool = True) -> str:
    """One CSV report with a title row, then a header and one row per column."""
    cols = ["position", "column_name", "blank_rows", "total_rows", "pct_filled"]
    body = profile.select(F.col("position").alias("_o"),
                          F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value"))
    spark = profile.sparkSession
    head = spark.createDataFrame([(-1, f"fill rate report for {table_name}"), (0, ",".join(cols))], "_o int, value string")
    return write_single_text(head.unionByName(body), folder, file_name, "_o", replace=replace)


def table_fill_rate_report(spark: SparkSession, root: str, table_name: str = "merchant_master", trim: bool = False,
                           folder: str | None = None) -> DataFrame:
    """Column fill rates of a table, also published as one named report file."""
    prof = fill_rates(table(spark, root, table_name), trim)
    out = folder or run_folder(spark, "table_fill_rate_report")
    stage = f"{run_folder(spark, 'table_fill_rate_report')}/profile"
    write_parquet(prof, stage)
    prof = spark.read.parquet(stage)
    publish_fill_rates(prof, table_name, out)
    return prof


# ---------------------------------------------------------------- exports

def as_export_text(df: DataFrame) -> DataFrame:
    """Every column as text: decimals plain, timestamps 'yyyy-MM-dd HH:mm:ss' with a
    6-digit fraction only when it is not zero, dates 'yyyy-MM-dd'."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType.typeName()
        if t in ("timestamp", "timestamp_ntz"):
            frac = F.date_format(c, "SSSSSS")
            txt = F.when(frac == "000000", F.date_format(c, "yyyy-MM-dd HH:mm:ss")).otherwise(
                F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        elif t == "date":
            txt = F.date_format(c, "yyyy-MM-dd")
        else:
            txt = c.cast("string")
        cols.append(txt.alias(f.name))
    return df.select(*cols)


def read_text_table(spark: SparkSession, path: str, columns: list[str], sep: str, header: bool = False) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def export_row_bounded(df: DataFrame, path: str, rows_per_file: int = EXPORT_ROWS_PER_FILE, sep: str = "|",
                       mode: str = "errorifexists") -> DataFrame:
    """Delimited export with a hard cap on rows per file; returns the files read back.

    An existing ``path`` is an error unless ``mode`` says otherwise.
    """
    (as_export_text(df).write.mode(mode).option("sep", sep).option("header", False)
     .option("nullValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", rows_per_file).csv(path))
    return read_text_table(df.sparkSession, path, df.columns, sep)


def row_bounded_export(spark: SparkSession, root: str, rows_per_file: int = EXPORT_ROWS_PER_FILE,
                       path: str | None = None) -> DataFrame:
    """Transactions exported as '|'-delimited text, at most ``rows_per_file`` per file."""
    out = path or f"{run_folder(spark, 'row_bounded_export')}/txns"
    return export_row_bounded(table(spark, root, "daily_txns"), out, rows_per_file)


def size_bounded_export(spark: SparkSession, root: str, target_bytes: int = SIZE_TARGET_BYTES,
                        path: str | None = None) -> DataFrame:
    """Price updates re-split into Parquet files of about ``target_bytes``; read back."""
    base = run_folder(spark, "size_bounded_export")
    out = path or f"{base}/prices"
    write_size_bounded(table(spark, root, "price_updates"), out, target_bytes, f"{base}/_stage")
    return spark.read.parquet(out)


def publish_blocklist(blocked: DataFrame, stage: str, target: str, sep: str = "|",
                      rows_per_file: int = BLOCKLIST_ROWS_PER_FILE) -> DataFrame:
    """Stage the trimmed blocklist as Parquet; publish it as text only when it has rows."""
    spark = blocked.sparkSession
    write_parquet(blocked.select(F.trim("i_chn").alias("i_chn")), stage)
    staged = spark.read.parquet(stage)
    if not staged.isEmpty():
        write_delimited(staged, target, sep=sep, max_records_per_file=rows_per_file)
    return staged


def blocked_chain_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The trimmed blocked-chain list, staged and then published if not empty."""
    base = run_folder(spark, "blocked_chain_export")
    return publish_blocklist(table(spark, root, "blocked_chains"), f"{base}/_stage", target or f"{base}/blocked_chains")


def export_table_csv(df: DataFrame, table_name: str, folder: str, sep: str = "|",
                     run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One named, timestamped delimited file with a single header; returns it read back."""
    name = f"{table_name}_{run_ts:%Y%m%d_%H%M%S}.csv"
    path = write_single_file(as_export_text(df), folder, name, sep=sep, header=True)
    return read_text_table(df.sparkSession, path, df.columns, sep, header=True)


def table_export_csv(spark: SparkSession, root: str, table_name: str = "mid_compliance", folder: str | None = None,
                     sep: str = "|", run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """A whole table exported as one named delimited file, read back as text."""
    return export_table_csv(table(spark, root, table_name), table_name,
                            folder or run_folder(spark, "table_export_csv"), sep, run_ts)


# ---------------------------------------------------------------- compaction

def compact_table(spark: SparkSession, name: str, stage: str, num_files: int | None = None) -> DataFrame:
    """Rewrite a table with its distinct rows through a Parquet stage, in at most ``num_files`` files."""
    return rewrite_table(spark, name, lambda d: d.distinct(), stage, num_files)


# ---------------------------------------------------------------- sampling

def sample_merchants(master: DataFrame, n: int = SAMPLE_N, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, eligible) active merchants with the smallest md5(seed:id).

    Repeatable for a seed; a top-n over a hash, so no global sort is needed.
    """
    eligible = master.filter(F.upper(F.trim("customer_status")) == "ACTIVE")
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("merchant_id").cast("string")))
    return (eligible.withColumn("_h", h).orderBy("_h", "merchant_id").limit(n)
            .select("merchant_id", "merchant_name", "physical_state"))


def load_sample(sample: DataFrame, table_name: str, location: str) -> DataFrame:
    """Create the sample table (columns like the sample's) at ``location`` and replace its rows."""
    spark = sample.sparkSession
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sample.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({cols}) USING parquet LOCATION '{location}'")
    insert_table(sample, table_name, overwrite=True)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def merchant_sample_load(spark: SparkSession, root: str, n: int = SAMPLE_N, seed: int = SAMPLE_SEED,
                         table_name: str | None = None, location: str | None = None) -> DataFrame:
    """A repeatable sample of active merchants, inserted into a sample table."""
    name = table_name or f"merchant_sample_{uuid.uuid4().hex[:12]}"
    loc = location or f"{run_folder(spark, 'merchant_sample_load')}/sample"
    return load_sample(sample_merchants(table(spark, root, "merchant_master"), n, seed), name, loc)


# ---------------------------------------------------------------- audits and merged reads

AUDIT_SCHEMA = "table_name string, row_count bigint, partitions bigint, location string, error string, run_ts timestamp"


def audit_tables(spark: SparkSession, database: str, contains: str, run_ts: dt.datetime, history: str) -> DataFrame:
    """Row count, partition count and location of each matching table; the session's temporary views are none.

    A failure is recorded in ``error`` with NULL figures and does not stop the
    rest.  The rows are appended to an audit history partitioned by run date;
    a rerun for the same date replaces only that partition.
    """
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary or contains.lower() not in t.name.lower():
            continue
        full = f"`{database}`.`{t.name}`"
        try:
            cnt = spark.table(full).count()
            cols = [c for c in spark.catalog.listColumns(f"{database}.{t.name}") if c.isPartition]
            nparts = spark.sql(f"SHOW PARTITIONS {full}").count() if cols else None
            rows.append((t.name, cnt, nparts, table_detail(spark, full, "Location"), None, run_ts))
        except Exception as exc:  # one bad table must not stop the audit
            rows.append((t.name, None, None, None, str(exc), run_ts))
    out = spark.createDataFrame(rows, AUDIT_SCHEMA)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        out.withColumn("run_date", F.lit(str(run_ts.date()))).write.mode("overwrite").partitionBy("run_date").parquet(history)
    return out


def read_parquet_merged(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read Parquet files with differing schemas as one table with the union of columns."""
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.select(*columns) if columns else df


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), for tests

ROW_BOUNDED_EXPORT_SQL = """
SELECT CAST(merchant_id AS VARCHAR) AS merchant_id, terminal_id, mcc, chain_code, CAST(process_date AS VARCHAR) AS process_date,
       CAST(sales_amt AS VARCHAR) AS sales_amt, CAST(wic_sales_amt AS VARCHAR) AS wic_sales_amt,
       CAST(ebt_sales_amt AS VARCHAR) AS ebt_sales_amt, CAST(sales_cnt AS VARCHAR) AS sales_cnt,
       CASE WHEN microsecond(load_ts) % 1000000 = 0 THEN strftime(load_ts, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(load_ts, '%Y-%m-%d %H:%M:%S.%f') END AS load_ts
FROM daily_txns"""
SIZE_BOUNDED_EXPORT_SQL = "SELECT * FROM price_updates"
BLOCKED_CHAIN_EXPORT_SQL = "SELECT trim(i_chn) AS i_chn FROM blocked_chains"
MERCHANT_SAMPLE_LOAD_SQL = f"""
SELECT merchant_id, merchant_name, physical_state FROM merchant_master
WHERE upper(trim(customer_status)) = 'ACTIVE'
ORDER BY md5('{SAMPLE_SEED}:' || CAST(merchant_id AS VARCHAR)), merchant_id LIMIT {SAMPLE_N}"""
TABLE_EXPORT_CSV_SQL = """
SELECT CAST(merchant_id AS VARCHAR) AS merchant_id, nullif(mrch_mcc, '') AS mrch_mcc, CAST(compl_at AS VARCHAR) AS compl_at,
       strftime(last_run_dt, '%Y-%m-%d') AS last_run_dt, CAST(non_compl_reason AS VARCHAR) AS non_compl_reason,
       CAST(compl_pass AS VARCHAR) AS compl_pass, nullif(exec_stg, '') AS exec_stg
FROM mid_compliance"""
