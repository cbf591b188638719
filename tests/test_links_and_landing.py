"""Matching, grouping, landing folders, event archives and compliance passes on rows made up for each test."""

import datetime as dt
import json
import os
import uuid

import pytest

from ledgerline.functions.json import whole_object
from ledgerline.operators.graph import connected_groups, greedy_pairs
from ledgerline.operators.spatial import nearest_join
from ledgerline.plans import events, landing, trade_area
from ledgerline.session import table
from ledgerline.sources.tables import ensure_database, register_table
from tests.conftest import data_root
from tests.helpers import assert_same_bag, duck


def test_groups_are_those_that_links_connect(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, 2), (2, 1), (5, 5), (3, 1), (None, 1), (7, None)] + [(50, i) for i in range(60, 90)]
    found = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    sets = {}
    for node, group in found.items():
        sets.setdefault(group, set()).add(node)
    assert sorted(map(sorted, sets.values())) == [[1, 2, 3], [50, *range(60, 90)], list(range(100, 161))]
    assert all(group in members for group, members in sets.items())
    assert connected_groups(spark.createDataFrame([], "a long, b long"), "a", "b").isEmpty()


def one_by_one(rows):
    left, right, kept = set(), set(), set()
    for d, a, b in sorted((d, a, b) for a, b, d in rows):
        if a not in left and b not in right:
            kept.add((a, b, d))
            left.add(a)
            right.add(b)
    return kept


def test_greedy_pairs_equal_the_sequential_walk(spark):
    rows = [(a, b, ((a * 7 + b * 13) % 10) / 10) for a in range(30) for b in range(25) if (a * b) % 3 != 1]
    rows += [(100 + i, 100 + i + k, i * 0.01 + k * 0.005) for i in range(12) for k in (0, 1)]  # each pair waits for the one before
    found = greedy_pairs(spark.createDataFrame(rows, "a long, b long, d double"), "a", "b", ["d", "a", "b"])
    assert {tuple(r) for r in found.collect()} == one_by_one(rows)


def test_nearest_peers_across_the_date_line_and_the_pole(spark):
    points = [(1, "a", 10.0, 179.9), (2, "a", 10.0, -179.9), (3, "a", 10.0, 175.0), (4, "a", -80.0, 0.0),
              (5, "b", 89.9, 0.0), (6, "b", 89.9, 180.0), (7, "b", 80.0, 0.0), (8, "c", 1.0, 1.0), (9, "a", None, 3.0)]
    points += [(i, "d", 40.0, -70.0) for i in range(100, 400)]  # one crowded address
    found = nearest_join(spark.createDataFrame(points, "mid long, category string, lat double, lon double"), "mid", "category",
                         ("lat", "lon"), 2)
    near = {}
    for r in found.orderBy("mid", "peer_rank").collect():
        near.setdefault(r.mid, []).append(r.peer_mid)
    assert near[1] == [2, 3] and near[2] == [1, 3] and near[4] == [3, 1] and near[5] == [6, 7] and near[6] == [5, 7]
    assert 8 not in near and 9 not in near
    assert near[100] == [101, 102] and near[101] == [100, 102] and near[399] == [100, 101]


def test_landing_files_become_typed_tables(spark, scratch):
    files = {"a.txt": "id|when|amt|x\r\n1|2025-01-02|1.50|\r\n2||3|y|extra\n\nid|when|amt|x\n-7|2025-02-28|-0\n",
             "sub/b.txt": "id|when|amt|x\n9223372036854775807|2025-12-31|2|007  \n", "c.txt": "id||id\n12|2025-02-30|99999999999999999999\n",
             "d.txt": "only|a|header"}
    for name, text in files.items():
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write(text)
    db = f"ledgerline_landing_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{scratch}/db")
    found = landing.load_landing_folder(spark, f"{scratch}/in", db, f"{scratch}/tables")
    types = {(r.header, r.position): (r.data_type, r.files, r.data_lines, r.filled) for r in found.collect()}
    first = "id|when|amt|x"
    assert [types[first, i] for i in range(1, 5)] == [("bigint", 2, 4, 4), ("date", 2, 4, 3), ("double", 2, 4, 4), ("string", 2, 4, 2)]
    assert [types["id||id", i][0] for i in (1, 2, 3)] == ["bigint", "string", "string"]
    assert types["only|a|header", 2] == ("string", 1, 0, 0)
    rows = spark.table(f"{db}.{landing.landing_table(first)}")
    assert [f.dataType.simpleString() for f in rows.schema] == ["bigint", "date", "double", "string", "string"]
    got = sorted((r[0], r[1], r[2], r[3], r[4].rsplit("/", 1)[1]) for r in rows.collect())
    assert got == [(-7, dt.date(2025, 2, 28), 0.0, None, "a.txt"), (1, dt.date(2025, 1, 2), 1.5, None, "a.txt"), (2, None, 3.0, "y", "a.txt"),
                   (9223372036854775807, dt.date(2025, 12, 31), 2.0, "007", "b.txt")]
    assert spark.table(f"{db}.{landing.landing_table('id||id')}").columns == ["id", "column_2", "id_3", "source_file"]
    assert spark.table(f"{db}.{landing.landing_table('only|a|header')}").isEmpty()


def test_only_one_whole_object_is_readable(spark):
    good = ['{"a":1}', ' {"a":{"b":[1]}}\n', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] ]', '{"a":1}} }', '{"a":1}, "b":2', "[1]", "1", "", '{"a":', None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "doc string")
    assert [r[0] for r in rows.select(whole_object("doc").isNotNull()).collect()] == [True] * len(good) + [False] * len(bad)


def test_archive_moves_locations_and_keeps_the_rest(spark, scratch):
    day = 86_400_000
    docs = [(1, 5, 0, '{"id":"x","event":{"Location":{"id":"L1"},"z":[1,{"q":null}]},"props":{"amount":2.345}}'),
            (2, None, day, '{"event":{"location":{"id":null,"state":"TX"},"Location":{"id":"old"}},"k":12.5}'),
            (3, 7, day, '{"event":{"location":null}}'), (4, 8, day, '{"event":')]
    rows = spark.createDataFrame(docs, "event_id long, merchant_id long, epoch_ms long, doc string")
    got = {r.event_id: r for r in events.archive_events(rows, f"{scratch}/archive", f"{scratch}/bad").collect()}
    assert set(got) == {1, 2, 3} and got[1].location_id == "L1" and str(got[1].amount) == "2.35" and got[2].location_id is None
    assert got[2].location_state == "TX" and got[2].event_date == dt.date(1970, 1, 2)
    # a rerun of one day leaves the other as it is
    events.archive_events(rows.filter("event_id = 1"), f"{scratch}/archive", f"{scratch}/bad")
    saved = [json.loads(r.value) for r in spark.read.text(f"{scratch}/archive").collect()]
    as_text = lambda x: json.dumps(x, sort_keys=True)
    assert sorted(map(as_text, saved)) == sorted(map(as_text, [
        {"id": "x", "event": {"location": {"id": "L1", "merchantId": 5}, "z": [1, {"q": None}]}, "props": {"amount": 2.345}},
        {"event": {"location": {"id": None, "state": "TX", "merchantId": None}, "Location": {"id": "old"}}, "k": 12.5},
        {"event": {"location": None}}]))
    assert [(r.event_id, r.doc) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [(4, '{"event":')]


def test_three_passes_go_on_from_what_is_left(spark, scratch):
    root = data_root("sf0.01")
    db = f"ledgerline_passes_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, f"{scratch}/db")
    for name in ["mid_compliance", "merchant_locations", "daily_txns", "blocked_chains"]:
        register_table(spark, f"{db}.{name}", f"{root}/{name}.parquet", df_schema=table(spark, root, name))
    run = dt.date(2027, 1, 1)
    jobs = trade_area.ComplianceJobs(spark, db, run, 30, pass_no=2, digits=2)
    assert_same_bag(jobs.publish_profile(jobs.publish_pairs()), duck(root), trade_area.COMPLIANCE_PASS_TWO_SQL)
    after_one = trade_area.run_compliance_job(spark, db, run, 30, extract_tag="one")
    first = after_one.collect()
    last = trade_area.run_three_passes(spark, db, run, 30, "three").collect()
    assert {r.exec_stg for r in last} == {"pass 3 - completed"}
    due = {r.merchant_id for r in trade_area.select_due(spark.createDataFrame(first, after_one.schema), run, 30).collect()}
    settled = {r.merchant_id for r in first} - due
    keep = lambda rows: sorted((tuple(r)[:-1] for r in rows if r.merchant_id in settled), key=str)
    assert settled and keep(first) == keep(last)
    again = trade_area.run_three_passes(spark, db, run, 30, "three").collect()
    assert sorted(map(str, again)) == sorted(map(str, last))
    assert spark.table(f"{db}.radius_profile_pass_3").columns == spark.table(f"{db}.radius_profile").columns
    tags = spark.table(f"{db}.mid_compliance_history").select("extract_date").distinct().collect()
    assert {r[0] for r in tags} == {"one", "three"}
