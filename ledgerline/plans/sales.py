"""Sales analytics over settled transaction batches (``daily_txns``).

Every aggregate here is a grouped hash aggregate with a map-side partial
step, so a merchant holding a large share of the rows is combined before the
shuffle.  Categories and chains are compared after trimming their padding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import int_key, int_key_to_date, month_name
from ledgerline.functions.numeric import bucketize
from ledgerline.operators.relational import append_new, concentration, conditional_counts, trimmed_codes
from ledgerline.operators.windows import number_rows, rank_spread, running_totals, spread_windows
from ledgerline.session import broadcast_if_small, materialize, table

DEFAULT_AS_OF = dt.date(2027, 1, 1)
SALES_COUNT_SPLITS = [float("-inf"), 0.0, 1.0, 5.0, 10.0, 50.0, 100.0, float("inf")]
PIVOT_YEARS = [2025, 2026]


def _txns(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "daily_txns")


def chain_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rows, exact sales, max/min sale and average sale per (trimmed chain, trimmed mcc)."""
    return _txns(spark, root).groupBy(F.trim("chain_code").alias("chain"), F.trim("mcc").alias("mcc")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sales_amt").alias("sales"),
        F.max("sales_amt").alias("max_sale"),
        F.min("sales_amt").alias("min_sale"),
        F.avg("sales_amt").cast("double").alias("avg_sale"),
    )


def txn_condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category: total rows and rows meeting each quality or business condition."""
    t = _txns(spark, root)
    day_start = F.to_timestamp_ntz(int_key_to_date("process_date"))
    return conditional_counts(
        t.withColumn("mcc", F.trim("mcc")),
        ["mcc"],
        {
            "refunds": F.col("sales_amt") < 0,
            "void_tender": F.col("wic_sales_amt").isNull() | F.col("ebt_sales_amt").isNull(),
            "zero_count": F.col("sales_cnt") == 0,
            "no_date": F.col("process_date").isNull(),
            "late": F.col("load_ts") >= F.timestamp_add("DAY", F.lit(2), day_start),
        },
    )


def merchant_category_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (merchant_id, trimmed mcc) pairs seen in transactions."""
    return _txns(spark, root).select("merchant_id", F.trim("mcc").alias("mcc")).distinct()


def yearly_sales_pivot(spark: SparkSession, root: str, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """Each merchant's sales per year as columns; NULL for a year without rows."""
    t = _txns(spark, root).filter(F.col("process_date").isNotNull())
    out = (t.withColumn("year", F.substring(F.col("process_date").cast("string"), 1, 4).cast("int"))
           .groupBy("merchant_id").pivot("year", years).agg(F.sum("sales_amt")))
    return out.select("merchant_id", *[F.col(str(y)).alias(f"sales_{y}") for y in years])


def most_frequent_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's most frequent terminal and its row count (ties: highest id)."""
    counts = _txns(spark, root).groupBy("merchant_id", "terminal_id").agg(F.count(F.lit(1)).alias("freq"))
    best = counts.groupBy("merchant_id").agg(F.max(F.struct("freq", "terminal_id")).alias("b"))
    return best.select("merchant_id", F.col("b.terminal_id").alias("terminal_id"), F.col("b.freq").alias("freq"))


def merchant_category_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct trimmed categories per merchant, as an array and as text."""
    pairs = merchant_category_pairs(spark, root)
    return pairs.groupBy("merchant_id").agg(F.array_sort(F.collect_list("mcc")).alias("mccs")).withColumn(
        "mcc_text", F.array_join("mccs", ",")
    )


def _merchant_category_sales(t: DataFrame) -> DataFrame:
    return t.groupBy("merchant_id", F.trim("mcc").alias("mcc")).agg(F.sum("sales_amt").alias("merchant_sales"))


def merchant_share_of_category(spark: SparkSession, root: str) -> DataFrame:
    """Merchant sales beside category totals and the merchant's share of them.

    The merchant totals feed both sides of the join; they are computed once
    (one scan of the transactions) and shared through the checkpoint folder.
    """
    ms = materialize(_merchant_category_sales(_txns(spark, root)))
    # the total of merchant totals equals the total of the raw decimal(15,2)
    # rows, so it fits the decimal(25,2) a direct sum would have
    cats = ms.groupBy("mcc").agg(F.sum("merchant_sales").cast("decimal(25,2)").alias("category_sales"),
                                 F.count(F.lit(1)).alias("merchants_in_category"))
    return ms.join(cats, "mcc").select(
        "merchant_id", "mcc", "merchant_sales", "category_sales", "merchants_in_category",
        F.try_divide(F.col("merchant_sales").cast("double"), F.col("category_sales").cast("double")).alias("share"),
    )


def running_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per merchant with running total, running rows and running daily max."""
    days = (_txns(spark, root).filter(F.col("process_date").isNotNull())
            .groupBy("merchant_id", "process_date")
            .agg(F.sum("sales_amt").alias("day_sales"), F.count(F.lit(1)).alias("day_rows")))
    out = running_totals(days, ["merchant_id"], [F.col("process_date")], {
        "running_sales": F.sum("day_sales"), "running_rows": F.sum("day_rows"), "running_max_day": F.max("day_sales"),
    })
    return out.withColumn("running_sales", F.col("running_sales").cast("decimal(35,2)"))


def terminal_subgroup_rank(spark: SparkSession, root: str) -> DataFrame:
    """Terminal totals ranked within each merchant, with running maxima of the totals."""
    terms = _txns(spark, root).groupBy("merchant_id", "terminal_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_cnt").alias("total_cnt"))
    order = [F.col("rows").desc(), F.col("total_cnt").desc_nulls_last(), F.col("terminal_id").asc()]
    out = spread_windows(terms, ["merchant_id"], order,
                         {"rn": F.row_number(), "max_rows": F.max("rows"), "max_total": F.max("total_cnt")},
                         {"rn": F.sum, "max_rows": F.max, "max_total": F.max})
    return out.select("merchant_id", "terminal_id", "rows", "total_cnt",
                      (F.col("rn") + F.coalesce("rn_before", F.lit(0))).cast("int").alias("rn"),
                      *[F.greatest(c, f"{c}_before").alias(c) for c in ("max_rows", "max_total")])


def merchant_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    """Merchants ranked by total sales within each category, with and without gaps."""
    ms = _merchant_category_sales(_txns(spark, root)).withColumnRenamed("merchant_sales", "sales")
    return rank_spread(ms, ["mcc"], [F.col("sales").desc_nulls_last()]).select("mcc", "merchant_id", "sales", "rnk", "dense_rnk")


def txn_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows per calendar month name, years pooled; 'INVALID' for a missing or impossible date."""
    return _txns(spark, root).groupBy(month_name(int_key_to_date("process_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"))


def txn_age_slices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, span: int = 365, step: int = 30) -> DataFrame:
    """Rows and sales per consecutive ``step``-day age slice of the trailing ``span`` days."""
    t = _txns(spark, root).filter(F.col("process_date").between(int_key(as_of, -(span - 1)), int_key(as_of)))
    age = F.datediff(F.lit(as_of), int_key_to_date("process_date"))
    return (t.withColumn("age", age).filter((F.col("age") >= 0) & (F.col("age") < span))
            .groupBy(F.floor(F.col("age") / step).cast("int").alias("slice"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("sales_amt").alias("sales")))


def recent_active_merchants(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 90,
                            inclusive: bool = False) -> DataFrame:
    """Transaction rows per merchant after ``as_of - days`` (on or after when inclusive)."""
    bound = int_key(as_of, -days)
    pd_ = F.col("process_date")
    kept = _txns(spark, root).filter(pd_ >= bound if inclusive else pd_ > bound)
    return kept.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("rows"))


def sales_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per sales-count bucket over fixed splits; empty buckets omitted."""
    b = bucketize("sales_cnt", SALES_COUNT_SPLITS)
    return (_txns(spark, root).filter(F.col("sales_cnt").isNotNull()).groupBy(b.cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("bucket").isNotNull()))


def merchant_avg_ticket(spark: SparkSession, root: str) -> DataFrame:
    """Total sales, total count and average ticket (exact, rounded half up to cents)."""
    g = _txns(spark, root).groupBy("merchant_id").agg(
        F.sum("sales_amt").alias("total_sales"), F.sum("sales_cnt").alias("total_cnt"))
    return g.withColumn("avg_ticket", F.round(F.try_divide(F.col("total_sales"), F.col("total_cnt")), 2).cast("double"))


def category_sales_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per category: merchants with sales and the top merchant's share of category sales."""
    ms = _merchant_category_sales(_txns(spark, root)).withColumnRenamed("mcc", "category")
    return concentration(ms, ["category"], "merchant_sales").withColumnRenamed("members", "merchants")


def top_terminal_per_merchant(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Each merchant's top ``k`` terminals by batch count, then sales, then id."""
    terms = _txns(spark, root).groupBy("merchant_id", "terminal_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_amt").alias("sales"))
    order = [F.col("rows").desc(), F.col("sales").desc_nulls_last(), F.col("terminal_id").asc()]
    return number_rows(terms, ["merchant_id"], order, "rank").filter(F.col("rank") <= k)


def top_merchants_by_sales(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` merchants with the largest total sales, ranked 1..k."""
    ms = _txns(spark, root).groupBy("merchant_id").agg(F.sum("sales_amt").alias("sales"))
    top = ms.orderBy(F.col("sales").desc_nulls_last(), F.col("merchant_id").asc()).limit(k)
    ranked = number_rows(top.withColumn("_all", F.lit(0)), ["_all"],
                         [F.col("sales").desc_nulls_last(), F.col("merchant_id").asc()], "rank")
    return ranked.select("rank", "merchant_id", "sales")


def unlocated_txn_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants that transact but have no geocoded location row."""
    locs = table(spark, root, "merchant_locations").select(F.col("mid").alias("merchant_id"))
    ids = _txns(spark, root).select("merchant_id").distinct()
    return ids.join(broadcast_if_small(locs, DIMENSION_BROADCAST_ROWS), "merchant_id", "left_anti")


def append_new_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location (mid, sic) rows plus categories of merchants the table lacks."""
    base = table(spark, root, "merchant_locations").select("mid", "sic")
    incoming = _txns(spark, root).select(F.col("merchant_id").alias("mid"), F.trim("mcc").alias("sic")).distinct()
    return append_new(base, incoming, ["mid"])


def blocked_chain_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rows, merchants and sales of each blocked chain (matched after trimming)."""
    codes = broadcast_if_small(trimmed_codes(table(spark, root, "blocked_chains"), "i_chn", "chain"))
    t = _txns(spark, root).withColumn("chain", F.trim("chain_code"))
    return t.join(codes, "chain").groupBy("chain").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("merchant_id").alias("merchants"),
        F.sum("sales_amt").alias("sales"))


# Per-merchant dimension rows broadcast to the transaction scan when there are
# at most this many of them; beyond it the joins are shuffled.
DIMENSION_BROADCAST_ROWS = 2_000_000


def txn_enrichment(spark: SparkSession, root: str, max_broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Every transaction row with its merchant's name, state and coordinates (NULL if unmatched).

    The merchant tables are broadcast after a row-count check, so the
    transactions are enriched where they are read, with no shuffle of the
    largest table and no hot-merchant skew; larger dimensions fall back to a
    shuffled join with adaptive skew splitting.
    """
    master = table(spark, root, "merchant_master").select("merchant_id", "merchant_name", "physical_state")
    locs = table(spark, root, "merchant_locations").select(F.col("mid").alias("merchant_id"), "latitude", "longitude")
    t = _txns(spark, root).select("merchant_id", "process_date", "sales_amt")
    return (t.join(broadcast_if_small(master, max_broadcast_rows), "merchant_id", "left")
            .join(broadcast_if_small(locs, max_broadcast_rows), "merchant_id", "left"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), for tests

CHAIN_CATEGORY_SALES_SQL = """
SELECT trim(chain_code) AS chain, trim(mcc) AS mcc, count(*) AS rows, sum(sales_amt) AS sales,
       max(sales_amt) AS max_sale, min(sales_amt) AS min_sale, avg(sales_amt)::DOUBLE AS avg_sale
FROM daily_txns GROUP BY 1, 2"""

TXN_CONDITION_COUNTS_SQL = """
SELECT trim(mcc) AS mcc, count(*) AS total,
  count(*) FILTER (WHERE sales_amt < 0) AS refunds,
  count(*) FILTER (WHERE wic_sales_amt IS NULL OR ebt_sales_amt IS NULL) AS void_tender,
  count(*) FILTER (WHERE sales_cnt = 0) AS zero_count,
  count(*) FILTER (WHERE process_date IS NULL) AS no_date,
  count(*) FILTER (WHERE load_ts >= CAST(strptime(CAST(process_date AS VARCHAR), '%Y%m%d') AS DATE) + INTERVAL 2 DAY) AS late
FROM daily_txns GROUP BY 1"""

MERCHANT_CATEGORY_PAIRS_SQL = "SELECT DISTINCT merchant_id, trim(mcc) AS mcc FROM daily_txns"

YEARLY_SALES_PIVOT_SQL = """
SELECT merchant_id,
  sum(sales_amt) FILTER (WHERE process_date // 10000 = 2025) AS sales_2025,
  sum(sales_amt) FILTER (WHERE process_date // 10000 = 2026) AS sales_2026
FROM daily_txns WHERE process_date IS NOT NULL GROUP BY 1"""

MERCHANT_CATEGORY_LIST_SQL = """
SELECT merchant_id, list_sort(list(DISTINCT trim(mcc))) AS mccs,
       array_to_string(list_sort(list(DISTINCT trim(mcc))), ',') AS mcc_text
FROM daily_txns GROUP BY 1"""

MERCHANT_SHARE_OF_CATEGORY_SQL = """
WITH ms AS (SELECT merchant_id, trim(mcc) AS mcc, sum(sales_amt) AS merchant_sales FROM daily_txns GROUP BY 1, 2)
SELECT merchant_id, mcc, merchant_sales,
       sum(merchant_sales) OVER (PARTITION BY mcc) AS category_sales,
       count(*) OVER (PARTITION BY mcc) AS merchants_in_category,
       merchant_sales::DOUBLE / nullif((sum(merchant_sales) OVER (PARTITION BY mcc))::DOUBLE, 0) AS share
FROM ms"""

RUNNING_DAILY_SALES_SQL = """
WITH d AS (SELECT merchant_id, process_date, sum(sales_amt) AS day_sales, count(*) AS day_rows
           FROM daily_txns WHERE process_date IS NOT NULL GROUP BY 1, 2)
SELECT merchant_id, process_date, day_sales, day_rows,
  sum(day_sales) OVER w AS running_sales, sum(day_rows) OVER w AS running_rows, max(day_sales) OVER w AS running_max_day
FROM d WINDOW w AS (PARTITION BY merchant_id ORDER BY process_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TERMINAL_SUBGROUP_RANK_SQL = """
WITH t AS (SELECT merchant_id, terminal_id, count(*) AS rows, sum(sales_cnt) AS total_cnt FROM daily_txns GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY rows DESC, total_cnt DESC NULLS LAST, terminal_id) AS rn FROM t)
SELECT merchant_id, terminal_id, rows, total_cnt, rn,
  max(rows) OVER w AS max_rows, max(total_cnt) OVER w AS max_total
FROM r WINDOW w AS (PARTITION BY merchant_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MERCHANT_SALES_RANK_SQL = """
WITH ms AS (SELECT trim(mcc) AS mcc, merchant_id, sum(sales_amt) AS sales FROM daily_txns GROUP BY 1, 2)
SELECT mcc, merchant_id, sales,
  rank() OVER (PARTITION BY mcc ORDER BY sales DESC NULLS LAST) AS rnk,
  dense_rank() OVER (PARTITION BY mcc ORDER BY sales DESC NULLS LAST) AS dense_rnk
FROM ms"""

TXN_COUNTS_BY_MONTH_SQL = """
SELECT coalesce(upper(strftime(try_strptime(CAST(process_date AS VARCHAR), '%Y%m%d'), '%b')), 'INVALID') AS month,
       count(*) AS rows
FROM daily_txns GROUP BY 1"""


def txn_age_slices_sql(as_of=DEFAULT_AS_OF, span=365, step=30) -> str:
    return f"""
WITH a AS (SELECT sales_amt, DATE '{as_of}' - CAST(strptime(CAST(process_date AS VARCHAR), '%Y%m%d') AS DATE) AS age
           FROM daily_txns WHERE process_date IS NOT NULL)
SELECT CAST(floor(age / {step}) AS INTEGER) AS slice, count(*) AS rows, sum(sales_amt) AS sales
FROM a WHERE age >= 0 AND age < {span} GROUP BY 1"""


def recent_active_merchants_sql(as_of=DEFAULT_AS_OF, days=90, inclusive=False) -> str:
    op = ">=" if inclusive else ">"
    return (f"SELECT merchant_id, count(*) AS rows FROM daily_txns "
            f"WHERE process_date {op} {int_key(as_of, -days)} GROUP BY 1")


SALES_COUNT_HISTOGRAM_SQL = """
SELECT CASE WHEN sales_cnt < 0 THEN 0 WHEN sales_cnt < 1 THEN 1 WHEN sales_cnt < 5 THEN 2 WHEN sales_cnt < 10 THEN 3
            WHEN sales_cnt < 50 THEN 4 WHEN sales_cnt < 100 THEN 5 ELSE 6 END AS bucket, count(*) AS rows
FROM daily_txns WHERE sales_cnt IS NOT NULL GROUP BY 1"""

# DuckDB divides decimals in double, which would round a tie such as 29.905
# down; the average is rounded half up from exact integer cents instead.
MERCHANT_AVG_TICKET_SQL = """
WITH g AS (SELECT merchant_id, sum(sales_amt) AS total_sales, CAST(sum(sales_cnt) AS BIGINT) AS total_cnt
           FROM daily_txns GROUP BY 1),
i AS (SELECT *, CAST(round(total_sales * 100) AS HUGEINT) AS n, CAST(total_cnt AS HUGEINT) AS d FROM g)
SELECT merchant_id, total_sales, total_cnt,
       CASE WHEN d = 0 THEN NULL
            ELSE CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS avg_ticket
FROM i"""

CATEGORY_SALES_CONCENTRATION_SQL = """
WITH t AS (SELECT trim(mcc) AS category, merchant_id, sum(sales_amt) AS total FROM daily_txns GROUP BY 1, 2)
SELECT category, count(total) AS merchants, max(total)::DOUBLE / nullif(sum(total)::DOUBLE, 0) AS top_share
FROM t GROUP BY 1"""

TOP_TERMINAL_PER_MERCHANT_SQL = """
WITH t AS (SELECT merchant_id, terminal_id, count(*) AS rows, sum(sales_amt) AS sales FROM daily_txns GROUP BY 1, 2)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY rows DESC, sales DESC NULLS LAST, terminal_id) AS rank FROM t)
WHERE rank <= 1"""

TOP_MERCHANTS_BY_SALES_SQL = """
WITH ms AS (SELECT merchant_id, sum(sales_amt) AS sales FROM daily_txns GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY sales DESC NULLS LAST, merchant_id) AS rank, merchant_id, sales FROM ms)
WHERE rank <= 100"""

UNLOCATED_TXN_MERCHANTS_SQL = """
SELECT DISTINCT merchant_id FROM daily_txns
WHERE merchant_id NOT IN (SELECT mid FROM merchant_locations WHERE mid IS NOT NULL)"""

APPEND_NEW_LOCATIONS_SQL = """
SELECT mid, sic FROM merchant_locations
UNION ALL
SELECT DISTINCT merchant_id AS mid, trim(mcc) AS sic FROM daily_txns
WHERE merchant_id NOT IN (SELECT mid FROM merchant_locations WHERE mid IS NOT NULL)"""

BLOCKED_CHAIN_ACTIVITY_SQL = """
WITH b AS (SELECT DISTINCT trim(i_chn) AS chain FROM blocked_chains WHERE i_chn IS NOT NULL)
SELECT trim(chain_code) AS chain, count(*) AS rows, count(DISTINCT merchant_id) AS merchants, sum(sales_amt) AS sales
FROM daily_txns WHERE trim(chain_code) IN (SELECT chain FROM b) GROUP BY 1"""

TXN_ENRICHMENT_SQL = """
SELECT t.merchant_id, t.process_date, t.sales_amt, m.merchant_name, m.physical_state, l.latitude, l.longitude
FROM daily_txns t LEFT JOIN merchant_master m ON m.merchant_id = t.merchant_id
LEFT JOIN merchant_locations l ON l.mid = t.merchant_id"""

TXN_AGE_SLICES_SQL = txn_age_slices_sql()
RECENT_ACTIVE_MERCHANTS_SQL = recent_active_merchants_sql()

MOST_FREQUENT_TERMINAL_SQL = """
WITH c AS (SELECT merchant_id, terminal_id, count(*) AS freq FROM daily_txns GROUP BY 1, 2)
SELECT merchant_id, terminal_id, freq FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY freq DESC, terminal_id DESC) AS rn FROM c)
WHERE rn = 1"""


def late_load_summary(spark: SparkSession, root: str, late_days: int = 2) -> DataFrame:
    """Per process month: batches, batches loaded ``late_days`` or more days after
    midnight of their process date, that share, and the largest delay in days."""
    t = _txns(spark, root).filter(F.col("process_date").isNotNull())
    day = int_key_to_date("process_date")
    delay = F.datediff(F.to_date("load_ts"), day)
    late = F.col("load_ts") >= F.timestamp_add("DAY", F.lit(late_days), F.to_timestamp_ntz(day))
    g = t.groupBy((F.col("process_date") / 100).cast("int").alias("process_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.max(delay).alias("max_delay_days"))
    return g.withColumn("late_share", F.col("late_rows") / F.col("rows")).select(
        "process_month", "rows", "late_rows", "late_share", "max_delay_days")


LATE_LOAD_SUMMARY_SQL = """
WITH t AS (SELECT process_date, load_ts, CAST(strptime(CAST(process_date AS VARCHAR), '%Y%m%d') AS DATE) AS d
           FROM daily_txns WHERE process_date IS NOT NULL)
SELECT CAST(process_date // 100 AS INTEGER) AS process_month, count(*) AS rows,
       count(*) FILTER (WHERE load_ts >= d + INTERVAL 2 DAY) AS late_rows,
       (count(*) FILTER (WHERE load_ts >= d + INTERVAL 2 DAY))::DOUBLE / count(*) AS late_share,
       max(CAST(load_ts AS DATE) - d) AS max_delay_days
FROM t GROUP BY 1"""
