"""The compliance job on catalog tables: results, written tables and reruns."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import trade_area
from ledgerline.sources.sinks import write_parquet
from ledgerline.sources.tables import ensure_database, register_table
from tests.conftest import data_root
from tests.helpers import assert_same_bag, duck

RUN = dt.date(2027, 1, 1)


def make_db(spark, scratch, root):
    db = f"ledgerline_job_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{scratch}/db")
    for t in ["mid_compliance", "merchant_locations", "daily_txns", "blocked_chains"]:
        df = spark.read.parquet(f"{root}/{t}.parquet")
        write_parquet(df, f"{scratch}/{t}")
        register_table(spark, f"{db}.{t}", f"{scratch}/{t}", df_schema=df)
    return db


def test_job_writes_and_reruns(spark, scratch):
    root = data_root("sf0.01")
    db = make_db(spark, scratch, root)
    state = trade_area.run_compliance_job(spark, db, RUN, 30, 1, "t1", f"{scratch}/wh")
    assert_same_bag(state, duck(root), trade_area.compliance_update_sql(RUN, 30, 1))
    assert_same_bag(spark.table(f"{db}.peer_pairs"), duck(root), trade_area.peer_sales_pairs_sql(RUN, 30))
    hist = spark.table(f"{db}.mid_compliance_history")
    assert [r[0] for r in hist.select("extract_date").distinct().collect()] == ["t1"]
    n_hist = hist.count()
    # a second pass on the new state, then a rerun of the same tag
    trade_area.run_compliance_job(spark, db, RUN, 30, 2, "t2", f"{scratch}/wh")
    trade_area.run_compliance_job(spark, db, RUN, 30, 2, "t2", f"{scratch}/wh")
    hist = spark.table(f"{db}.mid_compliance_history")
    tags = sorted(r[0] for r in hist.select("extract_date").distinct().collect())
    assert tags == ["t1", "t2"]
    assert hist.filter(F.col("extract_date") == "t1").count() == n_hist
    assert spark.table(f"{db}.radius_profile_history").select("extract_date").distinct().count() == 2
    stg = {r[0] for r in spark.table(f"{db}.mid_compliance").select("exec_stg").distinct().collect()}
    assert stg == {"pass 2 - completed"}


def test_job_rejects_bad_pass_and_empty_blocklist(spark, scratch):
    root = data_root("sf0.001")
    db = make_db(spark, scratch, root)
    with pytest.raises(ValueError):
        trade_area.run_compliance_job(spark, db, RUN, 30, 7)
    spark.sql(f"INSERT OVERWRITE {db}.blocked_chains SELECT CAST(NULL AS STRING)")
    with pytest.raises(trade_area.EmptyBlocklistError):
        trade_area.run_compliance_job(spark, db, RUN, 30, 1)
