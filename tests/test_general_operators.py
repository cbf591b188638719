"""General operators on small hand-made rows with known results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.functions import dates as D
from ledgerline.operators import filters as P
from ledgerline.operators import reshape as R
from ledgerline.operators import sampling as S
from ledgerline.operators import udfs as U
from ledgerline.operators.windows import number_rows, rank_rows, with_group_totals
from ledgerline.sources import readers


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_filters(spark):
    df = spark.createDataFrame([("a", "h4k2p"), ("b", "12345")], "id string, postal_code string")
    assert rows(P.filter_numeric(df, "postal_code"), "id") == [("b",)]
    ts = spark.createDataFrame([("2020-01-01 08:33:33",), ("2020-01-31 07:03:44",)], "dt string").withColumn(
        "ts", D.parse_timestamp("dt", "yyyy-MM-dd HH:mm:ss"))
    assert P.filter_between(ts, "ts", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 31)).count() == 1
    assert P.filter_between(ts, "ts", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 31, 23, 59, 59)).count() == 2
    assert P.filter_between(ts, "ts", dt.datetime(2020, 1, 1), dt.date(2020, 1, 31), whole_days=True).count() == 2
    b = spark.createDataFrame([("a",), ("",), (" ",), (None,)], "v string")
    assert P.filter_blank(b, "v").count() == 2 and P.filter_blank(b, "v", trim=True).count() == 3
    assert P.filter_blank(b, "v", keep=False, trim=True).count() == 1
    h = spark.createDataFrame([("id", "x"), ("1", "y"), (None, "z")], "id string, v string")
    assert rows(P.drop_header_rows(h), "v") == [("y",), ("z",)]
    odd = spark.createDataFrame([(1, 2)], "`a b!` int, `c$d` int")
    assert P.sanitize_column_names(odd).columns == ["ab", "c$d"]
    m = spark.createDataFrame([(1, "x", "y")], "id int, phys_a string, other string")
    assert P.select_matching(m, "phys", ["id"]).columns == ["id", "phys_a"]
    ages = spark.createDataFrame([(dt.date(2027, 1, 1) - dt.timedelta(days=a),) for a in (0, 29, 30, 364, 365)], "d date")
    assert sorted(rows(P.slice_by_age(ages, "d", dt.date(2027, 1, 1)), "slice")) == [(0,), (0,), (1,), (12,)]
    r = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert rows(r.select(P.case_when([(F.col("x") == 1, "one")], "other").alias("c")), "c") == [
        ("one",), ("other",), ("other",)]


def test_windows_and_groups(spark):
    n = spark.createDataFrame([("1", "abc"), ("2", ""), ("3", None)], "id string, name string")
    assert rows(number_rows(n, [], [F.col("name").desc_nulls_last()]).orderBy("id"), "rn") == [(1,), (2,), (3,)]
    r = spark.createDataFrame([("p", 5), ("q", 9), ("r", 9), ("s", 31), ("t", 9)], "id string, visits int")
    got = rows(rank_rows(r, [], [F.col("visits").desc()]).orderBy("id"), "rnk", "dense_rnk")
    assert got == [(5, 3), (2, 2), (2, 2), (1, 1), (2, 2)]
    g = spark.createDataFrame([("north", 4), ("south", 9), ("north", 5)], "name string, val int")
    t = with_group_totals(g, ["name"], {"cnt": F.count(F.lit(1)), "total": F.sum("val")})
    assert sorted(set(rows(t, "name", "cnt", "total"))) == [("north", 2, 9), ("south", 1, 9)]
    m = spark.createDataFrame([("m", 3), ("m", 3), ("m", 1), ("n", 6), ("n", 2)], "id string, visits long")
    assert sorted(rows(R.group_mode(m, ["id"], "visits"), "id", "visits", "freq"))[0] == ("m", 3, 2)
    p = spark.createDataFrame([("x", "2020", 3), ("x", "2021", 8), ("y", "2019", 5), ("y", "2021", 2)],
                              "id string, year string, sold long")
    wide = R.pivot_agg(p, ["id"], "year", ["2019", "2020", "2021"], F.sum("sold")).orderBy("id")
    assert rows(wide, "2019", "2020", "2021") == [(None, 3, 8), (5, None, 2)]
    cv = R.collect_values(m, ["id"], "visits", sep=",").orderBy("id")
    assert rows(cv, "visits_text") == [("1,3,3",), ("2,6",)]


def test_reshape(spark):
    df = spark.createDataFrame([("a2,a1",), ("b1,b2,b3",)], "A string")
    names = [f"c{i}" for i in range(6)]
    got = rows(R.split_to_columns(df, "A", ",", names, sort=True), *names)
    assert got == [("a1", "a2", None, None, None, None), ("b1", "b2", "b3", None, None, None)]
    nm = spark.createDataFrame([("abc xyz",), ("def g hij",), ("abcd",)], "full_name string")
    assert rows(R.split_name(nm, "full_name"), "first_name", "last_name") == [
        ("abc", "xyz"), ("def", "hij"), ("abcd", "abcd")]
    fl = spark.createDataFrame([("Ann Lee", None, ""), ("Bo", None, None), ("C D", "X", "Y")], "f string, a string, b string")
    assert rows(R.fill_names(fl, "f", "a", "b"), "a", "b", "name_format") == [
        ("Ann", "Lee", "full"), ("", "", "single"), ("X", "Y", "full")]
    tk = spark.createDataFrame([("pos|web",)], "ch string")
    assert rows(R.token_flags(tk, "ch", "|", ["pos", "ivr", "web"]), "pos", "ivr", "web") == [("pos", "", "web")]
    pk = spark.createDataFrame([("100012020-01-0199.99",), ("junk",)], "all_col string")
    pat = r"^([0-9]{5})([0-9]{4}-[0-9]{2}-[0-9]{2})([0-9]+\.[0-9]{2})"
    assert rows(R.parse_packed(pk, "all_col", pat, ["code", "d", "price"]), "code", "d", "price") == [
        ("10001", "2020-01-01", "99.99"), ("", "", "")]


def test_user_functions_match_builtins(spark):
    df = spark.createDataFrame([("12/31/2021",), ("1/2/2021",)], "tr_date string")

    def us_to_iso(s):
        m, d, y = s.split("/")
        return f"{y}-{int(m):02d}-{int(d):02d}"

    got = rows(U.apply_scalar_udf(df, us_to_iso, ["tr_date"], "string", "iso"), "iso")
    assert got == rows(df.select(D.reformat_date("tr_date", "M/d/yyyy", "yyyy-MM-dd")), "*")
    pk = spark.createDataFrame([("100012020-01-0199.99",)], "c string")
    arr = U.apply_array_udf(pk, lambda s: [s[:5], s[5:15], s[15:]], "c", ["code", "d", "p"])
    assert rows(arr, "code", "d", "p") == [("10001", "2020-01-01", "99.99")]
    st = spark.createDataFrame([("ILLINOIS",), ("XX",)], "state string")
    lk = U.apply_lookup_udf(st, lambda v, m: m.get(v.upper(), "INVALID"), "state", {"ILLINOIS": "IL"}, "code")
    assert rows(lk, "code") == [("IL",), ("INVALID",)]
    U.register_sql_udf(spark, "ledgerline_double_it", lambda x: x * 2, "int")
    assert spark.sql("SELECT ledgerline_double_it(21)").first()[0] == 42


def test_sampling_and_batches(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    a = sorted(rows(S.sample_n(df, 100, 111, key="k"), "k"))
    assert len(a) == 100 and a == sorted(rows(S.sample_n(df.repartition(7), 100, 111, key="k"), "k"))
    b = S.assign_batches(df, ["k"], 300)
    assert sorted(rows(b.groupBy("batch").count(), "batch", "count")) == [(0, 300), (1, 300), (2, 300), (3, 100)]
    assert rows(S.top_k(df, [F.col("k").desc()], 2), "k") == [(999,), (998,)]


def test_readers(spark, scratch):
    spark.createDataFrame([("1", "a")], "id string, name string").write.parquet(f"{scratch}/m/f1")
    spark.createDataFrame([("2", "b")], "id2 string, name2 string").write.parquet(f"{scratch}/m/f2")
    spark.createDataFrame([("3", "c")], "id string, name2 string").write.parquet(f"{scratch}/m/f3")
    from ledgerline.plans.upkeep import read_parquet_merged
    merged = read_parquet_merged(spark, f"{scratch}/m/*")
    assert merged.count() == 3 and sorted(merged.columns) == ["id", "id2", "name", "name2"]
    spark.createDataFrame([("a", 1)], "v string, n int").write.partitionBy("n").parquet(f"{scratch}/p")
    part = readers.read_partitioned(spark, f"{scratch}/p")
    assert dict(part.dtypes)["n"] == "string"
    with open(f"{scratch}/x.psv", "w") as fh:
        fh.write("1| a |\n2|b|c\n")
    d = readers.read_delimited(spark, f"{scratch}/x.psv")
    assert d.count() == 2 and len(d.columns) == 3
    typed = readers.read_delimited_typed(spark, f"{scratch}/x.psv", "k int, s string, t string")
    assert rows(typed.orderBy("k"), "k") == [(1,), (2,)]
    src = readers.with_source_file(readers.read_lines(spark, f"{scratch}/x.psv"))
    assert {r.source_file for r in src.collect()} == {"x.psv"}
    with open(f"{scratch}/e.json", "w") as fh:
        fh.write('{"id": "1", "event": {"location": {"id": "L1"}}}\n')
    j = readers.read_json(spark, f"{scratch}/e.json")
    assert j.select("event.location.id").first()[0] == "L1"
    assert os.path.exists(f"{scratch}/x.psv")
