"""Column functions against small hand-made rows with known results."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import dates as D
from ledgerline.functions import text as T
from ledgerline.functions.geo import great_circle_miles


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_substrings(spark):
    rows = [("abcd", 3), ("efgh", 1), ("ijklm", 2)]
    assert one(spark, rows, "id string, cnt long", T.last_chars("id", 2)) == ["cd", "gh", "lm"]
    assert one(spark, rows, "id string, cnt long", T.substring_of("id", 1, F.col("cnt").cast("int"))) == ["abc", "e", "ij"]


def test_cleaning(spark):
    assert one(spark, [("aaa, 1234567890, $%()",)], "name string", T.strip_special("name")) == ["aaa 1234567890 "]
    assert one(spark, [("000ABC1234567890",), ("000",)], "name string", T.strip_leading_zeros("name")) == ["ABC1234567890", ""]
    assert one(spark, [("aaaa_12345_xx",), ("ccc_0123_zzzz",), ("none",), (None,)], "name string",
               T.first_digit_run("name")) == ["12345", "0123", "", None]
    assert one(spark, [("a \t\n b  c",)], "s string", T.collapse_spaces("s")) == ["a b c"]


def test_edit_ratio(spark):
    rows = [("bakery", "brewery"), ("cafe", "cafes 24"), ("shop", "shop"), ("", ""), (None, "x")]
    assert one(spark, rows, "a string, b string", T.edit_ratio("a", "b")) == [pytest.approx(3 / 7), 0.5, 0.0, None, None]


def test_state_codes(spark):
    rows = [("ILLINOIS",), ("North Carolina",), ("XX",), ("NEWYORK",), (" OH",), ("tx",), ("",), (None,)]
    assert one(spark, rows, "state string", T.state_code("state")) == ["IL", "NC", None, None, None, "TX", None, None]
    assert len(set(T.STATE_CODES.values())) == 56


def test_recode_modes(spark):
    m = {"A": "1"}
    rows = [("A",), ("B",), (None,)]
    assert one(spark, rows, "c string", T.map_values_by("c", m, "keep")) == ["1", "B", None]
    assert one(spark, rows, "c string", T.map_values_by("c", m, None)) == ["1", None, None]
    assert one(spark, rows, "c string", T.map_values_by("c", m, "INVALID")) == ["1", "INVALID", None]


def test_address_abbreviations(spark):
    rows = [("123 North Broadway Street",), (None,)]
    assert one(spark, rows, "a string", T.standard_address("a")) == ["123 n brdway st ", None]
    assert one(spark, rows, "a string", T.standard_address("a", whole_words=True)) == ["123 n broadway st ", None]


def test_keywords_and_common_words(spark):
    rows = [("The Joe's Bar and Grill, Inc. / THE Pub",)]
    assert one(spark, rows, "n string", T.name_keywords("n")) == [["JOES", "BAR", "GRILL", "PUB"]]
    rows = [("ACME FOODS, INC.", "Acme Foods LLC"), ("A B", None), ("X", "Y")]
    assert one(spark, rows, "a string, b string", T.common_words("a", "b")) == ["ACME FOODS", None, ""]


def test_ngrams(spark):
    rows = [("abcd",), ("ab",), (None,), ("aaaa",)]
    assert one(spark, rows, "s string", T.char_ngrams("s")) == [["abc", "bcd"], [], None, ["aaa"]]


def test_salted_hash(spark):
    import hashlib
    got = one(spark, [(42,)], "id long", T.salted_hash("id", "pepper"))
    assert got == [hashlib.sha256(b"42pepper").hexdigest()]


def test_dates(spark):
    assert one(spark, [("12/31/2021",), ("1/2/2021",), ("bad",)], "d string",
               D.reformat_date("d", "M/d/yyyy", "yyyy-MM-dd")) == ["2021-12-31", "2021-01-02", None]
    assert one(spark, [(1525172806269,)], "ms long", D.from_epoch_millis("ms")) == [
        dt.datetime(2018, 5, 1, 11, 6, 46, 269000)]
    assert one(spark, [(20250102,), (20250230,), (None,)], "d int", D.month_name(D.int_key_to_date("d"))) == [
        "JAN", "INVALID", "INVALID"]


def test_parse_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, [("2025-03-09 02:30:00",), ("3/9/2025 2:30",), ("2025-03-09",), ("x",)], "s string",
                  D.parse_timestamp_any("s", ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm", "yyyy-MM-dd"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9), None]


def test_great_circle(spark):
    rows = [(40.0, -100.0, 40.0, -100.0), (None, 1.0, 2.0, 3.0), (0.0, 179.9, 0.0, -179.9)]
    got = one(spark, rows, "a double, b double, c double, d double", great_circle_miles("a", "b", "c", "d"))
    assert got[0] == 0.0 and got[1] is None and abs(got[2] - 13.815) < 0.01
