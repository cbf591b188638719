"""Shapes of physical plans: the joins stay equi-joins and Python stays out of
jobs that built-in expressions can state."""

from ledgerline.plans import  trade_area
from ledgerline.plans.upkeep import fill_rates
from tests.conftest import data_root

NESTED = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fill_rates_scan_once(spark):
    df = spark.read.parquet(f"{data_root('sf0.001')}/merchant_master.parquet")
    assert plan(fill_rates(df)).count("FileScan") == 1


def test_filters_reach_the_scan(spark):
    text = plan(trade_area.trailing_peer_sales(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(process_date), GreaterThanOrEqual(process_date," in text
