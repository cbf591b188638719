"""Landing-file feeds stored one row per physical line (file_name, line_number, line).

A file's header is its line 1.  Work that needs the header joins the lines to
a table of one header per file; that table is broadcast only after a size
check, and otherwise the join is shuffled, with adaptive execution splitting
a file that holds a large share of all lines.  Counting then uses grouped
aggregates with map-side partial steps.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import split_pieces
from ledgerline.session import broadcast_if_small, materialize, run_folder, table
from ledgerline.sources.sinks import path_exists, write_parquet
from ledgerline.sources.tables import session_setting

PIPE = "|"
TXN_FEED_TABLES = ["txn_daily_feed"]
MERCHANT_FEED_TABLES = ["merchant_feed", "merchant_feed_legacy"]
LOCATION_FEED_TABLES = ["location_feed"]
PACKED_HEADER = "record"
PACKED_PATTERN = r"^([0-9]{5})([0-9]{4}-[0-9]{2}-[0-9]{2})([0-9]+\.[0-9]{2})"
DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 6, 0, 0)
MERCHANT_FIELDS = ["merchant_id", "merchant_name", "physical_address_1", "physical_city", "physical_state",
                   "physical_zip"]


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_name and its header (line 1)."""
    return lines.filter(F.col("line_number") == 1).select("file_name", F.col("line").alias("header"))


def with_header(lines: DataFrame, hdrs: DataFrame | None = None, max_broadcast_files: int = 1_000_000) -> DataFrame:
    """Lines with their file's header attached (NULL for a file without line 1)."""
    h = hdrs if hdrs is not None else headers(lines)
    return lines.join(broadcast_if_small(h, max_broadcast_files), "file_name", "left")


def is_data_line(line: Column, header: Column) -> Column:
    """Line 2 onwards, not empty and not a repeat of the header."""
    return (F.col("line_number") > 1) & (line != F.lit("")) & ~line.eqNullSafe(header)


def shared_headers(lines: DataFrame) -> DataFrame:
    """The header table computed once and kept in the checkpoint folder, for
    jobs that use it several times (one row per file, so it stays small)."""
    return materialize(headers(lines))


def files_for(lines: DataFrame, registry: DataFrame, table_names: list[str], hdrs: DataFrame | None = None) -> DataFrame:
    """Files whose header is registered to one of ``table_names`` (one row per file)."""
    reg = registry.filter(F.col("table_name").isin(table_names)).select(F.col("header_columns").alias("header")).distinct()
    return (hdrs if hdrs is not None else headers(lines)).join(F.broadcast(reg), "header", "left_semi")


def file_base(c: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(c, "/", -1)


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "feed_lines")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "header_registry")


def count_rows_per_file(lines: DataFrame, below: int | None = None, hdrs: DataFrame | None = None) -> DataFrame:
    """Data rows per file; header-only files give 0; optionally only short files."""
    out = with_header(lines, hdrs).groupBy("file_name").agg(
        F.count_if(is_data_line(F.col("line"), F.col("header"))).alias("data_rows"))
    out = out.select("file_name", file_base(F.col("file_name")).alias("file_base"), "data_rows")
    return out.filter(F.col("data_rows") < below) if below is not None else out


def rows_per_file(spark: SparkSession, root: str, below: int | None = None) -> DataFrame:
    """Data rows per landing file (optionally only files with fewer than ``below``)."""
    return count_rows_per_file(_lines(spark, root), below)


def audit_delimiters(lines: DataFrame, sep: str = PIPE) -> DataFrame:
    """Lines after line 1 with more separator-split fields than their file's header."""
    w = with_header(lines)
    fields = F.size(split_pieces("line", sep))
    max_fields = F.size(split_pieces("header", sep))
    return w.filter((F.col("line_number") > 1) & (fields > max_fields)).select(
        "file_name", "line_number", fields.cast("int").alias("field_count"))


def delimiter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed lines carrying more '|'-separated fields than their file's header."""
    return audit_delimiters(_lines(spark, root))


def route_summary(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """(file, target table, data lines) for each exact header match; unknown headers
    appear once with a NULL table and 0 rows."""
    hdrs = shared_headers(lines)
    counts = count_rows_per_file(lines, hdrs=hdrs).select("file_name", "data_rows")
    reg = registry.select(F.col("header_columns").alias("header"), "table_name").distinct()
    routed = hdrs.join(F.broadcast(reg), "header", "left").join(counts, "file_name")
    return routed.select(
        "file_name", "table_name",
        F.when(F.col("table_name").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("data_rows")).alias("rows_loaded"))


def load_routed_files(lines: DataFrame, registry: DataFrame, as_of: dt.date, warehouse: str) -> list[str]:
    """Load each routed file's data lines into ``warehouse/<table>``.

    Fields are named by the header, kept as text, and written to partition
    load_date = as_of; a rerun replaces only that partition of each target.
    The lines are read once: every data line is routed to its target table(s)
    and staged partitioned by table, then each target reads only its own
    partition.  Returns the tables written.
    """
    spark = lines.sparkSession
    reg = registry.select(F.col("header_columns").alias("header"), "table_name").distinct()
    targets = [(r.header, r.table_name) for r in reg.collect()]
    stage = f"{run_folder(spark, 'routing')}/routed_lines"
    routed = (with_header(lines).filter(is_data_line(F.col("line"), F.col("header")))
              .join(F.broadcast(reg), "header").select("table_name", "header", "file_name", "line_number", "line"))
    routed.write.mode("overwrite").partitionBy("table_name").parquet(stage)
    staged = spark.read.parquet(stage)
    for name, headers_ in by_table(targets).items():
        rows = named_fields(staged.filter(F.col("table_name") == name), headers_).withColumn(
            "load_date", F.lit(str(as_of)))
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows.write.mode("overwrite").partitionBy("load_date").parquet(f"{warehouse}/{name}")
    return sorted(by_table(targets))


def by_table(targets: list[tuple[str, str]]) -> dict[str, list[str]]:
    """The headers registered to each table, from (header, table) pairs."""
    out: dict[str, list[str]] = {}
    for header, name in sorted(targets, key=lambda t: (t[1], t[0])):
        out.setdefault(name, []).append(header)
    return out


def named_fields(lines: DataFrame, headers_: list[str]) -> DataFrame:
    """Lines (file_name, line_number, line, header) of one table as text columns named by their headers.

    Files may come under several headers; a column that a header lacks is NULL.
    """
    parts = split_pieces("line", PIPE)
    each = [lines.filter(F.col("header") == h).select(
        "file_name", "line_number", *[F.get(parts, i).alias(c) for i, c in enumerate(h.split(PIPE))]) for h in headers_]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), each)


def report_unknown_headers(summary: DataFrame, folder: str) -> DataFrame:
    """Write the files whose header matches no registered table to ``folder``
    and log how many there are; returns those rows."""
    import logging

    unknown = summary.filter(F.col("table_name").isNull()).select("file_name")
    write_parquet(unknown, folder)
    found = unknown.sparkSession.read.parquet(folder)
    n = found.count()
    if n:
        logging.getLogger("ledgerline.feeds").warning("%d landing file(s) with an unregistered header; see %s", n, folder)
    return found


def header_routed_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Route each landing file to its target table by exact header and load its data rows."""
    lines, registry = _lines(spark, root), _registry(spark, root)
    wh = warehouse or run_folder(spark, "header_routed_load")
    load_routed_files(lines, registry, as_of, wh)
    summary = route_summary(lines, registry)
    report_unknown_headers(summary, f"{wh}/_unknown_headers/load_date={as_of}")
    return summary


_INT64 = r"^[+-]?[0-9]+\z"


def txn_fields(parts: Column) -> list[Column]:
    """Date, merchant id, count and amount of a transaction line's fields; NULL where a field is invalid."""
    f = [F.get(parts, i) for i in range(4)]
    return [F.when(f[0].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(f[0], "yyyy-MM-dd")),
            F.when(f[1].rlike(_INT64), f[1].try_cast("bigint")),
            F.when(f[2].rlike(_INT64), f[2].try_cast("int")),
            F.when(f[3].rlike(r"^[+-]?[0-9]{1,10}$"), f[3].try_cast("decimal(10,0)"))]


def validate_txn_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Data lines of typed transaction feed files with parsed fields and a failure reason.

    Trailing spaces and carriage returns are removed first.  A valid line has
    exactly 4 non-empty fields: an ISO date, a 64-bit merchant id, a 32-bit
    count and a whole amount of at most 10 digits.
    """
    files = files_for(lines, registry, TXN_FEED_TABLES)
    clean = F.regexp_replace(F.col("line"), r"[ \r]+$", "")
    data = (lines.join(broadcast_if_small(files), "file_name").withColumn("clean", clean)
            .filter((F.col("line_number") > 1) & (F.col("clean") != "") & (F.col("clean") != F.col("header"))))
    parts = split_pieces("clean", PIPE)
    txn_dt, mid, cnt, amt = txn_fields(parts)
    typed = data.select("file_name", "line_number", "line", F.size(parts).alias("_n"),
                        txn_dt.alias("txn_dt"), mid.alias("merchant_id"), cnt.alias("txn_count"), amt.alias("txn_amt"))
    reason = (F.when(F.col("_n") != 4, F.lit("field count"))
              .when(F.col("txn_dt").isNull(), F.lit("bad txn_dt"))
              .when(F.col("merchant_id").isNull(), F.lit("bad merchant_id"))
              .when(F.col("txn_count").isNull(), F.lit("bad txn_count"))
              .when(F.col("txn_amt").isNull(), F.lit("bad txn_amt")))
    return typed.withColumn("reason", reason)


def load_txn_feed(checked: DataFrame, target: str, quarantine: str) -> None:
    """Valid rows to a table partitioned by txn_dt (replacing only those dates);
    invalid lines with their reason to a quarantine table partitioned by file."""
    spark = checked.sparkSession
    valid = checked.filter(F.col("reason").isNull()).drop("reason", "_n", "line")
    bad = checked.filter(F.col("reason").isNotNull()).select("line_number", "line", "reason", "file_name")
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        valid.hint("rebalance", "txn_dt").write.mode("overwrite").partitionBy("txn_dt").parquet(target)
        # a rerun of a file replaces that file's quarantined lines only
        bad.write.mode("overwrite").partitionBy("file_name").parquet(quarantine)


def typed_txn_feed_load(spark: SparkSession, root: str, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Typed daily transaction feed rows; invalid lines are quarantined with a reason."""
    checked = validate_txn_lines(_lines(spark, root), _registry(spark, root))
    base = run_folder(spark, "typed_txn_feed_load")
    stage = f"{base}/checked"
    write_parquet(checked, stage)
    checked = spark.read.parquet(stage)
    load_txn_feed(checked, target or f"{base}/txn_daily_feed", quarantine or f"{base}/quarantine")
    return checked.filter(F.col("reason").isNull()).select(
        "file_name", "line_number", "txn_dt", "merchant_id", "txn_count", "txn_amt")


QUARANTINE_SCHEMA = "line_number bigint, line string, reason string, file_name string"


def repair_txn_lines(bad: DataFrame) -> DataFrame:
    """Typed rows of those quarantined lines (file_name, line_number, line) that other spellings make valid.

    Empty fields after the fourth don't count, a date may also be written
    M/d/yyyy, and an amount may hold commas and decimals, which are rounded half
    away from zero.  All other rules are those of ``validate_txn_lines``.
    """
    parts = split_pieces(F.regexp_replace("line", r"[ \r]+$", ""), PIPE)
    four = (F.size(parts) >= 4) & F.forall(F.slice(parts, 5, F.greatest(F.size(parts), F.lit(1))), lambda x: x == "")
    day, merchant, count, amount = txn_fields(parts)
    text = F.get(parts, 0)
    us_day = F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, "M/d/yyyy"))
    # sign, digits with commas, and the first decimal, which alone decides the rounding
    spelling = r"^(-?)([0-9][0-9,]*)(?:\.([0-9])[0-9]*)?\z"
    sign, whole, decimal = (F.regexp_extract(F.get(parts, 3), spelling, i) for i in (1, 2, 3))
    rounded = F.regexp_replace(whole, ",", "").try_cast("decimal(37,0)") + F.when(decimal >= "5", 1).otherwise(0)
    other = F.when(sign == "-", -rounded).otherwise(rounded).try_cast("decimal(10,0)")
    typed = bad.filter(four).select("file_name", "line_number", F.coalesce(day, us_day).alias("txn_dt"), merchant.alias("merchant_id"),
                                    count.alias("txn_count"), F.coalesce(amount, other).alias("txn_amt"))
    return typed.dropna()


def repair_quarantine(spark: SparkSession, target: str, quarantine: str) -> DataFrame:
    """Load the quarantined feed lines that can be repaired after all; return their rows.

    Rows whose line is in ``target`` already are not added again, so a run that
    stopped can be repeated.  The quarantine then keeps the other lines; it can
    be made anew from the landing files by loading them again.
    """
    bad = materialize(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine))
    repaired = materialize(repair_txn_lines(bad))
    line = ["file_name", "line_number"]
    there = spark.read.parquet(target).select("txn_dt", *line) if path_exists(spark, target) else repaired.select("txn_dt", *line).limit(0)
    new = materialize(repaired.join(there, ["txn_dt", *line], "left_anti"))
    new.hint("rebalance", "txn_dt").write.mode("append").partitionBy("txn_dt").parquet(target)
    (bad.join(repaired.select(*line), line, "left_anti").hint("rebalance", "file_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file_name").parquet(quarantine))
    return repaired


def feed_quarantine_repair(spark: SparkSession, root: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Load the typed transaction feed, then those of its quarantined lines that can be read in another spelling."""
    base = run_folder(spark, "feed_quarantine_repair")
    target, quarantine = target or f"{base}/txn_daily_feed", quarantine or f"{base}/quarantine"
    typed_txn_feed_load(spark, root, target, quarantine)
    return repair_quarantine(spark, target, quarantine)


REASONS = {"field count": "fields", "bad txn_dt": "txn_dt", "bad merchant_id": "merchant_id", "bad txn_count": "txn_count",
           "bad txn_amt": "txn_amt"}


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """Per file and reason: the invalid lines and the first of them, beside all data lines of the file."""
    found = checked.groupBy("file_name", "reason").agg(F.count("*").alias("lines"), F.min("line_number").alias("first_line"))
    # a file has at most one row per reason here
    total = F.sum("lines").over(Window.partitionBy("file_name"))
    names = F.create_map(*[F.lit(x) for pair in REASONS.items() for x in pair])
    return found.withColumn("data_lines", total).filter(F.col("reason").isNotNull()).select(
        "file_name", names[F.col("reason")].alias("reason"), F.col("lines").alias("invalid_lines"), "first_line", "data_lines")


def feed_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Why, and how many, lines of the typed transaction feed are quarantined, per landing file."""
    return quarantine_summary(validate_txn_lines(_lines(spark, root), _registry(spark, root)))


def request_outcomes(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """What became of each load request: loaded, missing (no such file), empty, or taken by a request with a lower id."""
    hdrs = shared_headers(lines)
    files = count_rows_per_file(lines, hdrs=hdrs).join(hdrs.select("file_name"), "file_name", "left_semi")
    req = requests.select("req_id", F.col("file_name").alias("req_file"))
    by_path = files.join(req, files.file_name == req.req_file)
    by_base = files.join(req, files.file_base == req.req_file)
    matches = by_path.unionByName(by_base).select("req_id", "file_name", "data_rows").distinct()
    owner = matches.groupBy("file_name").agg(F.min("req_id").alias("owner"))
    got = matches.join(owner, "file_name").groupBy("req_id").agg(
        F.sum(F.when(F.col("owner") == F.col("req_id"), F.col("data_rows")).otherwise(0)).alias("loaded"),
        F.sum("data_rows").alias("there"))
    parts = F.split(F.col("emp_name"), " ", -1)
    piece = lambda i: F.when(F.size(parts) >= 2, F.get(parts, i)).otherwise(F.lit(""))
    status = (F.when(F.col("loaded") > 0, "loaded").when(F.col("there").isNull(), "missing").when(F.col("there") == 0, "empty")
              .otherwise("taken"))
    return requests.join(got, "req_id", "left").select(
        "req_id", status.alias("status"), F.coalesce("loaded", F.lit(0)).cast("bigint").alias("data_rows"),
        piece(F.lit(0)).alias("first_name"), piece(F.size(parts) - 1).alias("last_name"))


def load_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each load request's file was loaded, and if not why, with the requester's name."""
    return request_outcomes(table(spark, root, "load_requests"), _lines(spark, root))


def manifest_rows(requests: DataFrame, lines: DataFrame, run_ts: dt.datetime, as_of: dt.date) -> DataFrame:
    """Data lines of the files a request manifest lists, tagged with the request.

    A request names a file by full path or by base name; the lowest req_id
    wins.  The two ways of matching are two equi-joins, not an OR join.
    """
    hdrs = shared_headers(lines)
    files = hdrs.select("file_name", file_base(F.col("file_name")).alias("base"))
    req = requests.select("req_id", "req_name", "create_ts", F.col("file_name").alias("req_file"))
    by_path = files.join(req, files.file_name == req.req_file)
    by_base = files.join(req, files.base == req.req_file)
    both = by_path.unionByName(by_base).select("file_name", "req_id", "req_name", "create_ts")
    chosen = both.groupBy("file_name").agg(F.min(F.struct("req_id", "req_name", "create_ts")).alias("r"))
    data = with_header(lines, hdrs).filter(is_data_line(F.col("line"), F.col("header")))
    return data.join(broadcast_if_small(chosen), "file_name").select(
        F.col("r.req_id").alias("req_id"), F.col("r.req_name").alias("req_name"), "file_name", "line_number", "line",
        F.lit(run_ts).cast("timestamp").alias("process_ts"), F.col("r.create_ts").alias("create_ts"),
        F.lit("0").alias("default_score"), F.lit(str(as_of)).alias("process_date"))


def manifest_file_load(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows of the files listed in the load-request manifest, tagged with request and run."""
    return manifest_rows(table(spark, root, "load_requests"), _lines(spark, root), run_ts, as_of)


def location_feed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Location feed lines spread over named columns, NULL-padded, with a count of extras."""
    lines = _lines(spark, root)
    files = files_for(lines, _registry(spark, root), LOCATION_FEED_TABLES)
    data = lines.join(broadcast_if_small(files), "file_name").filter(is_data_line(F.col("line"), F.col("header")))
    parts = split_pieces("line", PIPE)
    return data.select("file_name", "line_number", F.get(parts, 0).alias("loc_id1"), F.get(parts, 1).alias("loc_id2"),
                       F.get(parts, 2).alias("wp_mid"),
                       F.greatest(F.size(parts) - 3, F.lit(0)).cast("int").alias("extra_fields"))


def packed_price_parse(spark: SparkSession, root: str) -> DataFrame:
    """Packed price records split into code, date and price text ('' without a match)."""
    lines = _lines(spark, root)
    files = headers(lines).filter(F.col("header") == PACKED_HEADER)
    data = lines.join(broadcast_if_small(files), "file_name").filter(is_data_line(F.col("line"), F.col("header")))
    return data.select("file_name", "line_number",
                       *[F.regexp_extract("line", PACKED_PATTERN, i).alias(n)
                         for i, n in [(1, "code"), (2, "rec_date"), (3, "price")]])


def schema_drift(lines: DataFrame, registry: DataFrame, master: DataFrame) -> DataFrame:
    """Columns present only in the merchant feed files or only in the master table,
    with the number of rows holding data in each."""
    files = materialize(files_for(lines, registry, MERCHANT_FEED_TABLES))
    file_cols = files.select("file_name", F.posexplode(split_pieces("header", PIPE)).alias("pos", "name")).withColumn(
        "column_name", F.lower("name"))
    table_cols = [c.lower() for c in master.columns]
    only_file = file_cols.filter(~F.col("column_name").isin(table_cols))
    data = lines.join(broadcast_if_small(files), "file_name").filter(is_data_line(F.col("line"), F.col("header")))
    cells = data.select("file_name", F.posexplode(split_pieces("line", PIPE)).alias("pos", "value"))
    file_side = (only_file.join(cells, ["file_name", "pos"], "left")
                 .groupBy("column_name").agg(F.count_if(F.col("value").isNotNull() & (F.col("value") != "")).alias("rows_with_data"))
                 .withColumn("side", F.lit("file")))
    names = {r[0] for r in file_cols.select("column_name").distinct().collect()}
    missing = [c for c in master.columns if c.lower() not in names]
    if missing:
        counts = master.agg(*[F.count(F.col(c)).alias(c) for c in missing])
        table_side = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).alias("rows_with_data")) for c in missing]))
            .alias("s")).select("s.column_name", "s.rows_with_data").withColumn("side", F.lit("table"))
        file_side = file_side.unionByName(table_side)
    return file_side.select("column_name", "side", F.col("rows_with_data").cast("bigint"))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns of merchant feed files versus the merchant master, with data counts per side."""
    return schema_drift(_lines(spark, root), _registry(spark, root), table(spark, root, "merchant_master"))


def feed_updates(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Latest valid merchant feed line per merchant_id, as master fields."""
    files = files_for(lines, registry, MERCHANT_FEED_TABLES)
    data = lines.join(broadcast_if_small(files), "file_name").filter(is_data_line(F.col("line"), F.col("header")))
    parts = split_pieces("line", PIPE)
    ok = (F.size(parts) == 6) & F.get(parts, 0).rlike(_INT64) & F.get(parts, 0).try_cast("bigint").isNotNull()
    rows = data.filter(ok).select(
        F.get(parts, 0).cast("bigint").alias("merchant_id"),
        F.struct("file_name", "line_number", *[F.get(parts, i).alias(c) for i, c in enumerate(MERCHANT_FIELDS) if i]).alias("u"))
    latest = rows.groupBy("merchant_id").agg(F.max("u").alias("u"))
    return latest.select("merchant_id", *[F.col(f"u.{c}").alias(c) for c in MERCHANT_FIELDS[1:]])


def master_upsert_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Merchant master name and address fields after upserting the merchant feed lines."""
    from ledgerline.operators.relational import upsert

    master = table(spark, root, "merchant_master").select(*MERCHANT_FIELDS)
    # the updates (one row per merchant) feed both the new rows and the
    # anti-join, so they are computed once
    updates = materialize(feed_updates(_lines(spark, root), _registry(spark, root)))
    return upsert(master, updates, ["merchant_id"])


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), for tests

_HDR = "WITH h AS (SELECT file_name, line AS header FROM feed_lines WHERE line_number = 1)"
_DATA = ("l.line_number > 1 AND l.line <> '' AND l.line IS DISTINCT FROM h.header")

ROWS_PER_FILE_SQL = f"""{_HDR}
SELECT l.file_name, regexp_extract(l.file_name, '[^/]*$') AS file_base, count(*) FILTER (WHERE {_DATA}) AS data_rows
FROM feed_lines l LEFT JOIN h ON h.file_name = l.file_name GROUP BY l.file_name"""

DELIMITER_AUDIT_SQL = f"""{_HDR}
SELECT l.file_name, l.line_number, CAST(len(string_split(l.line, '|')) AS INTEGER) AS field_count
FROM feed_lines l LEFT JOIN h ON h.file_name = l.file_name
WHERE l.line_number > 1 AND len(string_split(l.line, '|')) > len(string_split(h.header, '|'))"""

HEADER_ROUTED_LOAD_SQL = f"""{_HDR},
c AS (SELECT l.file_name, count(*) FILTER (WHERE {_DATA}) AS n FROM feed_lines l LEFT JOIN h ON h.file_name = l.file_name GROUP BY 1)
SELECT h.file_name, r.table_name, CASE WHEN r.table_name IS NULL THEN 0 ELSE c.n END AS rows_loaded
FROM h LEFT JOIN (SELECT DISTINCT header_columns, table_name FROM header_registry) r ON r.header_columns = h.header
JOIN c ON c.file_name = h.file_name"""

TYPED_TXN_FEED_LOAD_SQL = f"""{_HDR},
f AS (SELECT h.* FROM h WHERE header IN (SELECT header_columns FROM header_registry WHERE table_name = 'txn_daily_feed')),
d AS (SELECT l.file_name, l.line_number, regexp_replace(l.line, '[ \\r]+$', '') AS c, f.header FROM feed_lines l JOIN f ON f.file_name = l.file_name
      WHERE l.line_number > 1),
s AS (SELECT file_name, line_number, string_split(c, '|') AS p FROM d WHERE c <> '' AND c <> header)
SELECT file_name, line_number, TRY_CAST(p[1] AS DATE) AS txn_dt, TRY_CAST(p[2] AS BIGINT) AS merchant_id,
       TRY_CAST(p[3] AS INTEGER) AS txn_count, TRY_CAST(p[4] AS DECIMAL(10,0)) AS txn_amt
FROM s WHERE len(p) = 4 AND regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(p[1] AS DATE) IS NOT NULL
  AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(p[4], '[+-]?[0-9]{{1,10}}')"""

# lines that the typed load refuses, cut after the fourth field if only empty ones follow
FEED_QUARANTINE_REPAIR_SQL = f"""{_HDR},
ok AS (SELECT DISTINCT file_name, line_number FROM ({TYPED_TXN_FEED_LOAD_SQL})),
d AS (SELECT l.file_name, l.line_number, regexp_replace(l.line, '[ \\r]+$', '') AS c, h.header FROM feed_lines l JOIN h ON h.file_name = l.file_name
      WHERE l.line_number > 1 AND header IN (SELECT header_columns FROM header_registry WHERE table_name = 'txn_daily_feed')),
s AS (SELECT file_name, line_number, string_split(regexp_replace(c, '^(([^|]*[|]){{3}}[^|]*)[|]+$', '\\1'), '|') AS p
      FROM d ANTI JOIN ok USING (file_name, line_number) WHERE c <> '' AND c <> header),
t AS (SELECT file_name, line_number,
  CASE WHEN regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(p[1] AS DATE)
       WHEN regexp_full_match(p[1], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(p[1], '%m/%d/%Y') AS DATE) END AS txn_dt,
  CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS merchant_id,
  CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS txn_count,
  CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]{{1,10}}|-?[0-9][0-9,]*([.][0-9]+)?')
       THEN TRY_CAST(round(TRY_CAST(replace(p[4], ',', '') AS DECIMAL(38,9)), 0) AS DECIMAL(10,0)) END AS txn_amt
  FROM s WHERE len(p) = 4)
SELECT * FROM t WHERE txn_dt IS NOT NULL AND merchant_id IS NOT NULL AND txn_count IS NOT NULL AND txn_amt IS NOT NULL"""

MANIFEST_FILE_LOAD_SQL = f"""{_HDR},
m AS (SELECT h.file_name, min(r.req_id) AS req_id FROM h JOIN load_requests r
        ON r.file_name = h.file_name OR r.file_name = regexp_extract(h.file_name, '[^/]*$') GROUP BY 1)
SELECT r.req_id, r.req_name, l.file_name, l.line_number, l.line, TIMESTAMP '{DEFAULT_RUN_TS}' AS process_ts, r.create_ts,
       '0' AS default_score, '{DEFAULT_AS_OF}' AS process_date
FROM feed_lines l JOIN h ON h.file_name = l.file_name JOIN m ON m.file_name = l.file_name JOIN load_requests r ON r.req_id = m.req_id
WHERE {_DATA}"""

LOCATION_FEED_FIELDS_SQL = f"""{_HDR},
f AS (SELECT h.* FROM h WHERE header IN (SELECT header_columns FROM header_registry WHERE table_name = 'location_feed'))
SELECT l.file_name, l.line_number, string_split(l.line, '|')[1] AS loc_id1, string_split(l.line, '|')[2] AS loc_id2,
       string_split(l.line, '|')[3] AS wp_mid, CAST(greatest(len(string_split(l.line, '|')) - 3, 0) AS INTEGER) AS extra_fields
FROM feed_lines l JOIN f h ON h.file_name = l.file_name WHERE {_DATA}"""

PACKED_PRICE_PARSE_SQL = f"""{_HDR}
SELECT l.file_name, l.line_number,
  regexp_extract(l.line, '^([0-9]{{5}})([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([0-9]+\\.[0-9]{{2}})', 1) AS code,
  regexp_extract(l.line, '^([0-9]{{5}})([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([0-9]+\\.[0-9]{{2}})', 2) AS rec_date,
  regexp_extract(l.line, '^([0-9]{{5}})([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([0-9]+\\.[0-9]{{2}})', 3) AS price
FROM feed_lines l JOIN h ON h.file_name = l.file_name WHERE h.header = 'record' AND {_DATA}"""

MASTER_UPSERT_FROM_FEED_SQL = f"""{_HDR},
f AS (SELECT h.* FROM h WHERE header IN (SELECT header_columns FROM header_registry
                                         WHERE table_name IN ('merchant_feed', 'merchant_feed_legacy'))),
d AS (SELECT l.file_name, l.line_number, string_split(l.line, '|') AS p FROM feed_lines l JOIN f h ON h.file_name = l.file_name
      WHERE {_DATA}),
v AS (SELECT CAST(p[1] AS BIGINT) AS merchant_id, p[2] AS merchant_name, p[3] AS physical_address_1, p[4] AS physical_city,
             p[5] AS physical_state, p[6] AS physical_zip,
             row_number() OVER (PARTITION BY CAST(p[1] AS BIGINT) ORDER BY file_name DESC, line_number DESC) AS rn
      FROM d WHERE len(p) = 6 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL)
SELECT merchant_id, merchant_name, physical_address_1, physical_city, physical_state, physical_zip FROM v WHERE rn = 1
UNION ALL
SELECT merchant_id, merchant_name, physical_address_1, physical_city, physical_state, physical_zip FROM merchant_master
WHERE merchant_id NOT IN (SELECT merchant_id FROM v)"""


FEED_QUARANTINE_REPORT_SQL = f"""{_HDR},
f AS (SELECT h.* FROM h WHERE header IN (SELECT header_columns FROM header_registry WHERE table_name = 'txn_daily_feed')),
d AS (SELECT l.file_name, l.line_number, regexp_replace(l.line, '[ \\r]+$', '') AS c, f.header FROM feed_lines l JOIN f ON f.file_name = l.file_name
      WHERE l.line_number > 1),
s AS (SELECT file_name, line_number, string_split(c, '|') AS p FROM d WHERE c <> '' AND c <> header),
r AS (SELECT file_name, line_number, CASE WHEN len(p) <> 4 THEN 'fields'
        WHEN NOT regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST(p[1] AS DATE) IS NULL THEN 'txn_dt'
        WHEN NOT regexp_full_match(p[2], '[+-]?[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL THEN 'merchant_id'
        WHEN NOT regexp_full_match(p[3], '[+-]?[0-9]+') OR TRY_CAST(p[3] AS INTEGER) IS NULL THEN 'txn_count'
        WHEN NOT regexp_full_match(p[4], '[+-]?[0-9]{{1,10}}') THEN 'txn_amt' END AS reason FROM s),
t AS (SELECT file_name, count(*) AS data_lines FROM r GROUP BY 1)
SELECT file_name, reason, count(*) AS invalid_lines, min(line_number) AS first_line, data_lines
FROM r JOIN t USING (file_name) WHERE reason IS NOT NULL GROUP BY file_name, reason, data_lines"""

LOAD_REQUEST_REPORT_SQL = f"""{_HDR},
c AS (SELECT h.file_name, count(l.line) FILTER (WHERE {_DATA}) AS n FROM h JOIN feed_lines l ON l.file_name = h.file_name GROUP BY 1),
m AS (SELECT DISTINCT r.req_id, c.file_name, n FROM c JOIN load_requests r
        ON r.file_name = c.file_name OR r.file_name = regexp_extract(c.file_name, '[^/]*$')),
o AS (SELECT file_name, min(req_id) AS owner FROM m GROUP BY 1),
g AS (SELECT req_id, coalesce(sum(n) FILTER (WHERE owner = req_id), 0) AS loaded, sum(n) AS there FROM m JOIN o USING (file_name) GROUP BY 1)
SELECT r.req_id, CASE WHEN loaded > 0 THEN 'loaded' WHEN there IS NULL THEN 'missing' WHEN there = 0 THEN 'empty' ELSE 'taken' END AS status,
       CAST(coalesce(loaded, 0) AS BIGINT) AS data_rows,
       CASE WHEN len(string_split(emp_name, ' ')) >= 2 THEN string_split(emp_name, ' ')[1] ELSE '' END AS first_name,
       CASE WHEN len(string_split(emp_name, ' ')) >= 2 THEN string_split(emp_name, ' ')[-1] ELSE '' END AS last_name
FROM load_requests r LEFT JOIN g ON g.req_id = r.req_id"""
