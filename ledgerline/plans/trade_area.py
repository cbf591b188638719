"""Trade-area compliance.

A merchant is compliant at radius r when at least ``min_peers`` same-category
peers lie within r miles and no single peer holds more than ``max_share`` of
the peers' trailing sales.  Three jobs run in order:

1. peer pairs: due merchants, their unblocked same-category peers within 100
   miles (a grid radius join), and each peer's trailing 366-day sales;
2. radius profile: per merchant, peer count and top-peer share at 20 radii,
   added up from the rings between them, each pair counting in one ring;
3. compliance update: the smallest qualifying radius per merchant, merged into
   the compliance state table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, int_key
from ledgerline.operators.relational import exclude_listed, trimmed_codes
from ledgerline.operators.spatial import nearest_join, radius_join
from ledgerline.session import materialize, table

RADII = list(range(5, 101, 5))
NOT_COMPLIANT = 999999
DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_RETAIN_DAYS = 30
DEFAULT_MILES = 100.0
MIN_PEERS = 4
MAX_SHARE = 0.30
TRAILING_DAYS = 366


class EmptyBlocklistError(RuntimeError):
    """The blocked-chain list has no usable codes; the peer job refuses to run."""


def select_due(state: DataFrame, as_of: dt.date | str, retain_days: int) -> DataFrame:
    """Distinct (merchant_id, mrch_mcc) whose compliance must be recomputed.

    Due when never run or last run before ``as_of - retain_days``, unless the
    reason code is 1 (exempt).
    """
    cutoff = as_date(as_of) - dt.timedelta(days=retain_days)
    last = F.col("last_run_dt")
    reason = F.col("non_compl_reason")
    return (
        state.filter((last.isNull() | (last < F.lit(cutoff))) & (reason.isNull() | (reason != 1)))
        .select("merchant_id", "mrch_mcc")
        .distinct()
    )


def trailing_sales(txns: DataFrame, blocked: DataFrame, as_of: dt.date | str,
                   days: int = TRAILING_DAYS, known_on: dt.date | str | None = None) -> DataFrame:
    """Sales and count per (merchant_id, trimmed mcc) over the ``days`` before ``as_of``.

    Rows of blocked chains are left out, comparing chain_code as stored with
    the trimmed blocklist; a NULL chain_code or process_date drops the row.
    A row's sales are the three tenders added, so one NULL tender voids it.
    With ``known_on``, column sales_then adds up only rows loaded by the end of that day.
    """
    lo, hi = int_key(as_of, -days), int_key(as_of, -1)
    rows = txns.filter(F.col("process_date").between(lo, hi)).select(
        "merchant_id", "mcc", "chain_code", "sales_amt", "wic_sales_amt", "ebt_sales_amt", "sales_cnt",
        *([] if known_on is None else ["load_ts"])
    )
    kept = exclude_listed(rows, F.col("chain_code"), trimmed_codes(blocked, "i_chn"))
    amount = F.col("sales_amt") + F.col("wic_sales_amt") + F.col("ebt_sales_amt")
    sums = [F.sum(amount).alias("sales"), F.sum("sales_cnt").alias("sales_cnt")]
    if known_on is not None:
        day_end = F.lit(str(as_date(known_on) + dt.timedelta(days=1))).cast("timestamp_ntz")
        sums.append(F.sum(F.when(F.col("load_ts") < day_end, amount)).alias("sales_then"))
    return kept.groupBy("merchant_id", F.trim("mcc").alias("mcc")).agg(*sums)


def peer_pairs(due: DataFrame, locations: DataFrame, sales: DataFrame, blocked: DataFrame,
               miles: float = DEFAULT_MILES, digits: int | None = None) -> DataFrame:
    """One row per (merchant_id, mcc, comp_mid): nearby unblocked peers with sales.

    Subjects are due merchants with a location; peers are located merchants of
    an unblocked, non-NULL chain with ``sic`` equal to the subject's category,
    or, with ``digits``, with the same first digits.  Blocked chains can still be
    subjects.  Peers get the sales of their own category before the radius
    join, so that pairs, which are many more, are never joined again.
    """
    subjects = due.join(
        locations.select(F.col("mid").alias("merchant_id"), F.col("latitude").alias("s_lat"),
                         F.col("longitude").alias("s_lon")),
        "merchant_id",
    )
    peers = exclude_listed(
        locations.select("mid", "sic", "chain_code", "latitude", "longitude"),
        F.col("chain_code"), trimmed_codes(blocked, "i_chn"),
    ).select(F.col("mid").alias("comp_mid"), F.col("sic").alias("p_sic"),
             F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    peer_sales = sales.withColumnsRenamed({"merchant_id": "comp_mid", "mcc": "p_sic"})
    with_sales = peers.join(peer_sales, ["comp_mid", "p_sic"])
    category = (lambda c: F.col(c)) if digits is None else (lambda c: F.substring(c, 1, digits))
    pairs = radius_join(subjects.withColumn("s_group", category("mrch_mcc")), with_sales.withColumn("p_group", category("p_sic")),
                        on=[("s_group", "p_group")], left_point=("s_lat", "s_lon"), right_point=("p_lat", "p_lon"), miles=miles)
    others = [c for c in sales.columns if c not in ("merchant_id", "mcc", "sales", "sales_cnt")]
    return pairs.filter(F.col("comp_mid") != F.col("merchant_id")).select(
        "merchant_id", "comp_mid", "distance", "sales", "sales_cnt", F.col("mrch_mcc").alias("mcc"), *others)


def sales_by_ring(pairs: DataFrame, sales: Sequence[str] = ("sales",), radii: list[int] = RADII) -> DataFrame:
    """Peers with sales, their largest and their total sales per merchant, category and ring between two radii.

    ``ring`` is the place of the ring's outer radius among the sorted ``radii``, NULL beyond the last.
    Pairs are many, and each adds to its own ring only; ``ring_profile`` adds up the rings.
    """
    outer = [F.when(F.col("distance") <= F.lit(float(r)), F.lit(i)) for i, r in enumerate(sorted(radii))]
    sums = [f(c).alias(f"{name}_{c}") for c in sales for name, f in (("peers", F.count), ("top", F.max), ("total", F.sum))]
    return pairs.groupBy("merchant_id", "mcc", F.coalesce(*outer).alias("ring")).agg(*sums)


def ring_profile(rings: DataFrame, radii: list[int] = RADII, sales: str = "sales") -> DataFrame:
    """Peer count and top-peer share of sales at each radius, from the rings within it.

    A radius without pairs gives NULL for both (not 0); every radius column is
    always present.  Shares divide exact sums after casting them to double.
    """
    counts, shares = [], []
    for r in radii:
        within = F.col("ring") <= F.lit(sorted(radii).index(r))
        counts.append(F.sum(F.when(within, F.col(f"peers_{sales}"))).alias(f"peers_{r}"))
        shares.append(
            F.try_divide(F.max(F.when(within, F.col(f"top_{sales}"))).cast("double"),
                         F.sum(F.when(within, F.col(f"total_{sales}"))).cast("double")).alias(f"ms_{r}")
        )
    return rings.filter(F.col(f"peers_{sales}") > 0).groupBy("merchant_id", "mcc").agg(*counts, *shares)


def profile(pairs: DataFrame, radii: list[int] = RADII, sales: str = "sales") -> DataFrame:
    """Peer count and top-peer share of sales at each radius; see ``ring_profile``."""
    return ring_profile(sales_by_ring(pairs, [sales], radii), radii, sales)


def smallest_compliant_radius(prof: DataFrame, radii: list[int] = RADII, min_peers: int = MIN_PEERS,
                              max_share: float = MAX_SHARE) -> DataFrame:
    """The smallest radius with enough peers and no dominant peer, else 999999.

    Share is not monotonic in the radius, so each radius is tested in order.
    """
    tests = [
        F.when((F.col(f"peers_{r}") >= min_peers) & (F.col(f"ms_{r}") <= F.lit(max_share)), F.lit(r))
        for r in radii
    ]
    return prof.select("merchant_id", "mcc", F.coalesce(*tests, F.lit(NOT_COMPLIANT)).cast("int").alias("compl_at"))


def merge_state(state: DataFrame, decisions: DataFrame, run_date: dt.date | str, pass_no: int) -> DataFrame:
    """New compliance state: decisions replace every old row of their merchant.

    Compliant decisions get the run date and reason 0; others 999999, reason 9
    and a NULL date so the merchant is due again.  Every row is stamped with
    the pass that produced the state.  Decisions and old rows are unioned
    with a source tag and, per merchant, the decision rows win when there
    are any; so the decisions are used once, and each merchant's handful of
    rows is one small window group.
    """
    if pass_no not in (1, 2, 3):
        raise ValueError(f"pass_no must be 1, 2 or 3, not {pass_no!r}")
    ok = F.col("compl_at") < NOT_COMPLIANT
    cols = ["merchant_id", "mrch_mcc", "compl_at", "last_run_dt", "non_compl_reason", "compl_pass"]
    new = decisions.select(
        "merchant_id",
        F.col("mcc").alias("mrch_mcc"),
        F.col("compl_at").cast("int").alias("compl_at"),
        F.when(ok, F.lit(as_date(run_date))).alias("last_run_dt"),
        F.when(ok, F.lit(0)).otherwise(F.lit(9)).cast("int").alias("non_compl_reason"),
        F.lit(pass_no).cast("int").alias("compl_pass"),
        F.lit(1).alias("_src"),
    )
    old = state.select(*cols, F.lit(0).alias("_src"))
    both = new.unionByName(old)
    latest = F.max("_src").over(Window.partitionBy("merchant_id"))
    return (both.withColumn("_win", latest).filter(F.col("_src") == F.col("_win")).select(*cols)
            .withColumn("exec_stg", F.lit(f"pass {pass_no} - completed")))


def restated_decisions(state: DataFrame, locations: DataFrame, txns: DataFrame, blocked: DataFrame,
                       as_of: dt.date | str, retain_days: int) -> DataFrame:
    """Compliant radii as known at the end of day ``as_of``, and with the sales that were loaded later.

    Both states of knowledge go through one radius join, as two sums of sales per
    peer.  A merchant without a peer's sales in one of them has NULL there, which counts as a value of its own.
    """
    sales = trailing_sales(txns, blocked, as_of, known_on=as_of)
    pairs = peer_pairs(select_due(state, as_of, retain_days), locations, sales, blocked)
    rings = materialize(sales_by_ring(pairs, ["sales", "sales_then"]))
    then = smallest_compliant_radius(ring_profile(rings, sales="sales_then")).withColumnRenamed("compl_at", "compl_at_then")
    now = smallest_compliant_radius(ring_profile(rings)).withColumnRenamed("compl_at", "compl_at_now")
    return then.join(now, ["merchant_id", "mcc"], "full").withColumn(
        "changed", ~F.col("compl_at_then").eqNullSafe(F.col("compl_at_now")))


def check_blocklist(blocked: DataFrame) -> None:
    """Refuse to run with no usable blocked-chain codes."""
    if trimmed_codes(blocked, "i_chn").isEmpty():
        raise EmptyBlocklistError("the blocked-chain list holds no codes")


def located_peers_within(locations: DataFrame, miles: float = DEFAULT_MILES) -> DataFrame:
    """All directed pairs of located merchants in the same trimmed category within ``miles``."""
    pts = locations.select("mid", F.trim("sic").alias("category"), "latitude", "longitude").filter(
        F.col("category").isNotNull() & (F.col("category") != "")
    )
    left = pts.select(F.col("mid"), F.col("category"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    right = pts.select(F.col("mid").alias("peer_mid"), F.col("category").alias("p_cat"),
                       F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"))
    pairs = radius_join(left, right, on=[("category", "p_cat")], left_point=("a_lat", "a_lon"),
                        right_point=("b_lat", "b_lon"), miles=miles)
    return pairs.filter(F.col("mid") != F.col("peer_mid")).select("mid", "peer_mid", "category", "distance")


def nearest_peers(locations: DataFrame, k: int = MIN_PEERS) -> DataFrame:
    """Each located merchant's ``k`` nearest others of its trimmed category, however far away."""
    pts = locations.select("mid", F.trim("sic").alias("category"), "latitude", "longitude").filter(F.col("category") != "")
    return nearest_join(pts, "mid", "category", ("latitude", "longitude"), k)


# ---------------------------------------------------------------- jobs on tables

def _inputs(spark: SparkSession, root: str):
    return (table(spark, root, "mid_compliance"), table(spark, root, "merchant_locations"),
            table(spark, root, "daily_txns"), table(spark, root, "blocked_chains"))


def due_merchants(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS) -> DataFrame:
    """Merchants whose trade-area compliance must be recomputed on ``as_of``."""
    return select_due(table(spark, root, "mid_compliance"), as_of, retain_days)


def trailing_peer_sales(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trailing 366-day sales per merchant and category, without blocked chains."""
    return trailing_sales(table(spark, root, "daily_txns"), table(spark, root, "blocked_chains"), as_of)


def peer_sales_pairs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                     retain_days=DEFAULT_RETAIN_DAYS, miles=DEFAULT_MILES) -> DataFrame:
    """Due merchants' unblocked same-category peers within 100 miles, with trailing sales."""
    state, locations, txns, blocked = _inputs(spark, root)
    check_blocklist(blocked)
    return peer_pairs(select_due(state, as_of, retain_days), locations,
                      trailing_sales(txns, blocked, as_of), blocked, miles)


def radius_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS) -> DataFrame:
    """Peer counts and top-peer shares at 20 radii per due merchant and category."""
    return profile(peer_sales_pairs(spark, root, as_of, retain_days))


def compliance_radius(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS) -> DataFrame:
    """Each profiled merchant's smallest compliant radius (999999 for none)."""
    return smallest_compliant_radius(radius_profile(spark, root, as_of, retain_days))


def compliance_update(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS,
                      pass_no: int = 1) -> DataFrame:
    """The compliance state after merging one pass's decisions (run date = as_of)."""
    state = table(spark, root, "mid_compliance")
    return merge_state(state, compliance_radius(spark, root, as_of, retain_days), as_of, pass_no)


def trade_area_compliance_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              retain_days=DEFAULT_RETAIN_DAYS, pass_no: int = 1) -> DataFrame:
    """All three compliance jobs end to end for one run date; returns the new state."""
    return compliance_update(spark, root, as_of, retain_days, pass_no)


def merchant_peers_within_radius(spark: SparkSession, root: str, miles=DEFAULT_MILES) -> DataFrame:
    """Directed same-category merchant pairs within ``miles`` (no blocklist)."""
    return located_peers_within(table(spark, root, "merchant_locations"), miles)


def nearest_category_peers(spark: SparkSession, root: str, k: int = MIN_PEERS) -> DataFrame:
    """Each merchant's nearest same-category peers, to see what radius it would need."""
    return nearest_peers(table(spark, root, "merchant_locations"), k)


def compliance_restatement(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS) -> DataFrame:
    """Compliance decisions of ``as_of`` that change once sales loaded later are counted."""
    state, locations, txns, blocked = _inputs(spark, root)
    check_blocklist(blocked)
    return restated_decisions(state, locations, txns, blocked, as_of, retain_days)


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), for tests

def _b_sql() -> str:
    return "SELECT DISTINCT trim(i_chn) AS code FROM blocked_chains WHERE i_chn IS NOT NULL"


def due_merchants_sql(as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS) -> str:
    cutoff = as_date(as_of) - dt.timedelta(days=retain_days)
    return (f"SELECT DISTINCT merchant_id, mrch_mcc FROM mid_compliance "
            f"WHERE (last_run_dt IS NULL OR last_run_dt < DATE '{cutoff}') "
            f"AND (non_compl_reason IS NULL OR non_compl_reason <> 1)")


def trailing_peer_sales_sql(as_of=DEFAULT_AS_OF) -> str:
    lo, hi = int_key(as_of, -TRAILING_DAYS), int_key(as_of, -1)
    return (f"SELECT merchant_id, trim(mcc) AS mcc, "
            f"sum(sales_amt + wic_sales_amt + ebt_sales_amt) AS sales, CAST(sum(sales_cnt) AS BIGINT) AS sales_cnt "
            f"FROM daily_txns WHERE process_date BETWEEN {lo} AND {hi} AND chain_code IS NOT NULL "
            f"AND chain_code NOT IN ({_b_sql()}) GROUP BY 1, 2")


def _distance_sql(a_lat, a_lon, b_lat, b_lon) -> str:
    return (f"round(3958 * acos(greatest(-1, least(1, sin(radians({a_lat})) * sin(radians({b_lat})) + "
            f"cos(radians({a_lat})) * cos(radians({b_lat})) * cos(radians({b_lon}) - radians({a_lon}))))), 3)")


def peer_sales_pairs_sql(as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS, digits: int = 100) -> str:
    return f"""
WITH due AS ({due_merchants_sql(as_of, retain_days)}),
ts AS ({trailing_peer_sales_sql(as_of)}),
subj AS (SELECT d.merchant_id, d.mrch_mcc, l.latitude AS lat, l.longitude AS lon
         FROM due d JOIN merchant_locations l ON l.mid = d.merchant_id
         WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL),
peers AS (SELECT mid, sic, latitude, longitude FROM merchant_locations
          WHERE chain_code IS NOT NULL AND chain_code NOT IN ({_b_sql()})
            AND latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT s.merchant_id, p.mid AS comp_mid, s.mrch_mcc AS mcc, p.sic,
                 {_distance_sql('s.lat', 's.lon', 'p.latitude', 'p.longitude')} AS distance
          FROM subj s JOIN peers p ON left(p.sic, {digits}) = left(s.mrch_mcc, {digits}) AND p.mid <> s.merchant_id)
SELECT pairs.merchant_id, pairs.comp_mid, pairs.distance, ts.sales, ts.sales_cnt, pairs.mcc
FROM pairs JOIN ts ON ts.merchant_id = pairs.comp_mid AND ts.mcc = pairs.sic
WHERE pairs.distance <= 100"""


def radius_profile_sql(as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS, digits: int = 100) -> str:
    peers = ", ".join(f"CAST(nullif(count(*) FILTER (WHERE distance <= {r}), 0) AS BIGINT) AS peers_{r}" for r in RADII)
    shares = ", ".join(
        f"CAST(max(sales) FILTER (WHERE distance <= {r}) AS DOUBLE) / "
        f"nullif(CAST(sum(sales) FILTER (WHERE distance <= {r}) AS DOUBLE), 0) AS ms_{r}" for r in RADII)
    return (f"SELECT merchant_id, mcc, {peers}, {shares} FROM ({peer_sales_pairs_sql(as_of, retain_days, digits)}) p "
            f"WHERE sales IS NOT NULL GROUP BY merchant_id, mcc")


def compliance_radius_sql(as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS) -> str:
    tests = ", ".join(f"CASE WHEN peers_{r} >= {MIN_PEERS} AND ms_{r} <= {MAX_SHARE} THEN {r} END" for r in RADII)
    return (f"SELECT merchant_id, mcc, CAST(coalesce({tests}, {NOT_COMPLIANT}) AS INTEGER) AS compl_at "
            f"FROM ({radius_profile_sql(as_of, retain_days)}) prof")


def compliance_update_sql(as_of=DEFAULT_AS_OF, retain_days=DEFAULT_RETAIN_DAYS, pass_no=1) -> str:
    run = as_date(as_of)
    return f"""
WITH r AS ({compliance_radius_sql(as_of, retain_days)})
SELECT merchant_id, mcc AS mrch_mcc, compl_at,
       CASE WHEN compl_at < {NOT_COMPLIANT} THEN DATE '{run}' END AS last_run_dt,
       CASE WHEN compl_at < {NOT_COMPLIANT} THEN 0 ELSE 9 END AS non_compl_reason,
       {pass_no} AS compl_pass, 'pass {pass_no} - completed' AS exec_stg FROM r
UNION ALL
SELECT merchant_id, mrch_mcc, compl_at, last_run_dt, non_compl_reason, compl_pass,
       'pass {pass_no} - completed' AS exec_stg
FROM mid_compliance WHERE merchant_id NOT IN (SELECT merchant_id FROM r)"""


def merchant_peers_within_radius_sql(miles=DEFAULT_MILES) -> str:
    return f"""
WITH p AS (SELECT mid, trim(sic) AS category, latitude, longitude FROM merchant_locations
           WHERE trim(sic) IS NOT NULL AND trim(sic) <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT * FROM (
  SELECT a.mid, b.mid AS peer_mid, a.category,
         {_distance_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance
  FROM p a JOIN p b ON a.category = b.category AND a.mid <> b.mid) q
WHERE distance <= {miles}"""


NEAREST_CATEGORY_PEERS_SQL = f"""
SELECT mid, category, CAST(peer_rank AS INTEGER) AS peer_rank, peer_mid, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY distance, peer_mid) AS peer_rank
  FROM ({merchant_peers_within_radius_sql(100_000)}) q) r WHERE peer_rank <= {MIN_PEERS}"""
COMPLIANCE_RESTATEMENT_SQL = f"""
WITH known AS (WITH daily_txns AS (SELECT * FROM main.daily_txns WHERE load_ts < DATE '{DEFAULT_AS_OF}' + INTERVAL 1 DAY)
               SELECT * FROM ({compliance_radius_sql()}) a),
latest AS ({compliance_radius_sql()})
SELECT merchant_id, mcc, known.compl_at AS compl_at_then, latest.compl_at AS compl_at_now,
       known.compl_at IS DISTINCT FROM latest.compl_at AS changed
FROM known FULL JOIN latest USING (merchant_id, mcc)"""
COMPLIANCE_PASS_TWO_SQL = radius_profile_sql(digits=2)
DUE_MERCHANTS_SQL = due_merchants_sql()
TRAILING_PEER_SALES_SQL = trailing_peer_sales_sql()
PEER_SALES_PAIRS_SQL = peer_sales_pairs_sql()
RADIUS_PROFILE_SQL = radius_profile_sql()
COMPLIANCE_RADIUS_SQL = compliance_radius_sql()
COMPLIANCE_UPDATE_SQL = compliance_update_sql()
MERCHANT_PEERS_WITHIN_RADIUS_SQL = merchant_peers_within_radius_sql()


# ---------------------------------------------------------------- the job on catalog tables

def _ensure_table(spark: SparkSession, name: str, like: DataFrame, location: str, partition_by=()) -> None:
    from ledgerline.sources.tables import register_table

    if not spark.catalog.tableExists(name):
        register_table(spark, name, location, df_schema=like, partition_by=partition_by)


@dataclass(frozen=True)
class ComplianceJobs:
    """The three compliance jobs on the tables of ``database``, for one run date and pass.

    They read ``mid_compliance``, ``merchant_locations``, ``daily_txns`` and
    ``blocked_chains``.  What they write lies in ``warehouse``, by default the
    database's own folder.  With ``digits``, peers come from the wider category group of
    equal first digits, and pairs and profile go to tables of the pass's own (``..._pass_2``).
    """

    spark: SparkSession
    database: str
    run_date: dt.date | str
    retain_days: int = DEFAULT_RETAIN_DAYS
    pass_no: int = 1
    tag: str | None = None
    warehouse: str | None = None
    miles: float = DEFAULT_MILES
    digits: int | None = None

    def __post_init__(self) -> None:
        if self.pass_no not in (1, 2, 3):
            raise ValueError(f"pass_no must be 1, 2 or 3, not {self.pass_no!r}")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _own(self, name: str) -> str:
        return name if self.digits is None else f"{name}_pass_{self.pass_no}"

    def _folder(self, name: str) -> str:
        base = self.warehouse or self.spark.catalog.getDatabase(self.database).locationUri
        return f"{base.rstrip('/')}/{name}"

    def _replace(self, df: DataFrame, name: str) -> DataFrame:
        from ledgerline.sources.tables import replace_contents

        _ensure_table(self.spark, self.table(name), df, self._folder(f"{name}_contents/first"))
        replace_contents(df, self.table(name), self._folder(f"{name}_contents"))
        return self.spark.table(self.table(name))

    def _replace_with_history(self, df: DataFrame, name: str) -> DataFrame:
        """Stage ``df``, write it as this run's history partition, then make it the table's contents."""
        from ledgerline.session import run_folder
        from ledgerline.sources.sinks import remove_own_folder, write_parquet
        from ledgerline.sources.tables import overwrite_partitions

        stage = run_folder(self.spark, f"compliance_{name}")
        write_parquet(df, stage)
        staged = self.spark.read.parquet(stage)
        history = staged.withColumn("extract_date", F.lit(self.tag or str(as_date(self.run_date))))
        _ensure_table(self.spark, self.table(f"{name}_history"), history, self._folder(f"{name}_history"), ["extract_date"])
        overwrite_partitions(history, self.table(f"{name}_history"))
        current = self._replace(staged, name)
        remove_own_folder(self.spark, stage)
        return current

    def publish_pairs(self) -> DataFrame:
        """Job 1: replace the table of peer pairs; nothing is written when no merchant is due and located."""
        read = lambda name: self.spark.table(self.table(name))
        blocked, locations = read("blocked_chains"), read("merchant_locations")
        check_blocklist(blocked)
        due = select_due(read("mid_compliance"), self.run_date, self.retain_days)
        pairs = peer_pairs(due, locations, trailing_sales(read("daily_txns"), blocked, self.run_date), blocked,
                           self.miles, self.digits)
        if due.join(locations.select(F.col("mid").alias("merchant_id")), "merchant_id", "left_semi").isEmpty():
            return pairs.limit(0)
        return self._replace(pairs, self._own("peer_pairs"))

    def publish_profile(self, pairs: DataFrame) -> DataFrame:
        """Job 2: replace the radius profile and this tag's partition of its history."""
        return self._replace_with_history(profile(pairs), self._own("radius_profile"))

    def publish_state(self, prof: DataFrame) -> DataFrame:
        """Job 3: merge the decisions into the compliance state, from a staged copy, and record it in the history.

        The state is replaced last, so a run that stops earlier leaves it as it was and can be rerun.
        """
        state = merge_state(self.spark.table(self.table("mid_compliance")), smallest_compliant_radius(prof),
                            self.run_date, self.pass_no)
        return self._replace_with_history(state, "mid_compliance")

    def run(self) -> DataFrame:
        """All three jobs; returns the new state."""
        return self.publish_state(self.publish_profile(self.publish_pairs()))


def run_compliance_job(spark: SparkSession, database: str, run_date, retain_days: int = DEFAULT_RETAIN_DAYS,
                       pass_no: int = 1, extract_tag: str | None = None, warehouse: str | None = None,
                       miles: float = DEFAULT_MILES) -> DataFrame:
    """Run the three compliance jobs against the tables of ``database``; see ``ComplianceJobs``.

    A rerun with the same tag replaces only that tag's history partitions.  Returns the new state.
    """
    return ComplianceJobs(spark, database, run_date, retain_days, pass_no, extract_tag, warehouse, miles).run()


#: First digits of the category that peers share in each pass; in the first pass all of it.
PASS_DIGITS = {1: None, 2: 2, 3: 1}


def run_three_passes(spark: SparkSession, database: str, run_date, retain_days: int = DEFAULT_RETAIN_DAYS,
                     extract_tag: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Take all due merchants through three passes, each for those that the one before left due.

    Later passes look for peers in wider category groups.  The state is replaced
    after each pass; a stopped run leaves that of the last finished pass and can be rerun.  Returns the last state.
    """
    for pass_no, digits in PASS_DIGITS.items():
        state = ComplianceJobs(spark, database, run_date, retain_days, pass_no, extract_tag, warehouse, digits=digits).run()
    return state


def state_summary(state: DataFrame) -> DataFrame:
    """Per trimmed category of the compliance state: merchants, and how many are
    compliant, exempt, not compliant or never run, with the mean compliant radius."""
    r = F.col("non_compl_reason")
    return state.groupBy(F.trim("mrch_mcc").alias("mcc")).agg(
        F.count_distinct("merchant_id").alias("merchants"),
        F.count_if(r == 0).alias("compliant"), F.count_if(r == 1).alias("exempt"),
        F.count_if(r == 9).alias("not_compliant"), F.count_if(r.isNull()).alias("never_run"),
        F.avg(F.when(r == 0, F.col("compl_at"))).alias("avg_compliant_radius"))


def compliance_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of compliance outcomes per category in the current compliance state."""
    return state_summary(table(spark, root, "mid_compliance"))


COMPLIANCE_STATE_SUMMARY_SQL = """
SELECT trim(mrch_mcc) AS mcc, count(DISTINCT merchant_id) AS merchants,
       count(*) FILTER (WHERE non_compl_reason = 0) AS compliant, count(*) FILTER (WHERE non_compl_reason = 1) AS exempt,
       count(*) FILTER (WHERE non_compl_reason = 9) AS not_compliant, count(*) FILTER (WHERE non_compl_reason IS NULL) AS never_run,
       avg(CASE WHEN non_compl_reason = 0 THEN compl_at END) AS avg_compliant_radius
FROM mid_compliance GROUP BY 1"""
