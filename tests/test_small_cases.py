"""Small inputs with results worked out by hand."""

import decimal

from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.windows import running_totals
from ledgerline.plans import trade_area


def test_running_totals_ties(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 3), ("a", 2, 4)], "k string, t int, v int")
    rows_ = running_totals(df, ["k"], [F.col("t")], {"s": F.sum("v")}, ties_share=True)
    assert sorted(r.s for r in rows_.collect()) == [5, 12, 12]


def test_struct_and_json_field_edits(spark):
    schema = "id string, event struct<location: struct<id: string, state: string>>"
    df = spark.createDataFrame([("1", {"location": {"id": None, "state": "OH"}}), ("4", {"location": None})], schema)
    got = df.select(J.set_struct_field("event", "location.id", F.col("id")).alias("e")).collect()
    assert got[0].e.location.id == "1" and got[1].e.location is None
    docs = spark.createDataFrame([('{"id":"7","event":{"location":{"state":"OH"}}}',)], "doc string")
    out = docs.select(J.set_json_field("doc", "id string, event struct<location: struct<id: string, state: string>>",
                                       "event.location.id", F.lit("7")).alias("j")).first().j
    assert out == '{"id":"7","event":{"location":{"id":"7","state":"OH"}}}'
    m = spark.createDataFrame([('{"a":"1","b":"2"}',)], "d string").select(J.json_to_map("d").alias("m"))
    assert m.select(J.replace_map_value("m", "b", "x").alias("m")).first().m == {"a": "1", "b": "x"}
    assert m.select(J.replace_map_value("m", "zz", "x").alias("m")).first().m == {"a": "1", "b": "2"}


def test_decimal_sums_stay_exact(spark):
    df = spark.createDataFrame([(decimal.Decimal("0.10"),)] * 3, "v decimal(15,2)")
    assert df.agg(F.sum("v")).first()[0] == decimal.Decimal("0.30")


def test_schema_drift_counts_both_sides(spark):
    from ledgerline.plans.feeds import schema_drift
    # made-up landing lines for the test: one feed file with an extra column
    lines = spark.createDataFrame([
        ("/in/a.txt", 1, "MERCHANT_ID|MERCHANT_NAME|Loyalty_Tier"),
        ("/in/a.txt", 2, "1|Acme|gold"), ("/in/a.txt", 3, "2|Bolt|"), ("/in/a.txt", 4, ""),
        ("/in/a.txt", 5, "MERCHANT_ID|MERCHANT_NAME|Loyalty_Tier"), ("/in/a.txt", 6, "3|Cord|silver|x"),
        ("/in/b.txt", 1, "other|header"), ("/in/b.txt", 2, "x|y"),
    ], "file_name string, line_number long, line string")
    registry = spark.createDataFrame([("MERCHANT_ID|MERCHANT_NAME|Loyalty_Tier", "merchant_feed")],
                                     "header_columns string, table_name string")
    master = spark.createDataFrame([(1, "Acme", None), (2, None, "OH")],
                                   "merchant_id long, merchant_name string, physical_state string")
    got = sorted(tuple(r) for r in schema_drift(lines, registry, master).collect())
    assert got == [("loyalty_tier", "file", 2), ("physical_state", "table", 1)]


def test_typed_feed_validation_reasons(spark):
    from ledgerline.plans.feeds import validate_txn_lines
    h = "txn_dt|merchant_id|txn_count|txn_amt"
    # made-up feed lines for the test, one per kind of defect
    rows = [(1, h), (2, "2025-06-12|400|3|120\r"), (3, h), (4, "   "), (5, "6/12/2025|400|3|120"),
            (6, "2025-06-12|400|N/A|120"), (7, "2025-06-12|400|3|1,200"), (8, "2025-06-12|400|3|120|"),
            (9, "2025-06-12||3|120"), (10, "2025-06-12|400|3|12345678901")]
    lines = spark.createDataFrame([("/in/t.txt", n, ln) for n, ln in rows], "file_name string, line_number long, line string")
    registry = spark.createDataFrame([(h, "txn_daily_feed")], "header_columns string, table_name string")
    got = {r.line_number: r.reason for r in validate_txn_lines(lines, registry).collect()}
    assert got == {2: None, 5: "bad txn_dt", 6: "bad txn_count", 7: "bad txn_amt", 8: "field count",
                   9: "bad merchant_id", 10: "bad txn_amt"}


def test_shared_words_include_common_ones(spark):
    from ledgerline.functions.text import name_keywords
    from ledgerline.operators.similarity import shared_word_matches
    left = spark.createDataFrame([("ACME MARKET",), ("BOLT MARKET",), ("CORD MARKET",), ("ACME TOOLS",)], "name string")
    left = left.withColumn("lw", name_keywords("name"))
    right = spark.createDataFrame([("Acme Market Inc",)], "business_name string").withColumn(
        "rw", name_keywords("business_name"))
    full = shared_word_matches(right, "rw", left, "name", "lw").first().matches
    assert full == "ACME MARKET|ACME TOOLS|BOLT MARKET|CORD MARKET"


def test_each_pair_adds_to_one_ring_of_the_profile(spark):
    pairs = spark.sql("""SELECT 1L AS merchant_id, '5411' AS mcc, d AS distance, CAST(s AS decimal(27,2)) AS sales
                         FROM VALUES (3D, 10), (5D, 30), (5.001D, 60), (12D, NULL), (150D, 900) AS t(d, s)""")
    rings = trade_area.sales_by_ring(pairs, radii=[5, 10, 20])
    assert sorted((r.ring if r.ring is not None else 9, r.peers_sales) for r in rings.collect()) == [(0, 2), (1, 1), (2, 0), (9, 1)]
    [r] = trade_area.ring_profile(rings, [5, 10, 20]).collect()
    assert (r.peers_5, r.peers_10, r.peers_20) == (2, 3, 3)
    assert (r.ms_5, r.ms_10, r.ms_20) == (0.75, 0.6, 0.6)
