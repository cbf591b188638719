"""Jobs checked against a plain-Python reading of the same rows (JSON documents, edit distances)."""

import json

from ledgerline.plans import events
from tests.conftest import data_root


class Num(str):
    pass


def parse(doc):
    try:
        return json.loads(doc, parse_float=Num, parse_int=Num)
    except (TypeError, ValueError):
        return None


def text(v):
    if v is None:
        return None
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def docs(spark, root):
    return {r.event_id: r.doc for r in spark.read.parquet(f"{root}/merchant_events.parquet").collect()}


def test_props_lookup_and_redact(spark):
    root = data_root("odd")
    src = docs(spark, root)
    got = {r.event_id: r for r in events.event_props_lookup(spark, root).collect()}
    red = {r.event_id: r.props_out for r in events.event_props_redact(spark, root).collect()}
    kept_literal = 0
    for eid, doc in src.items():
        obj = parse(doc)
        props = obj.get("props") if isinstance(obj, dict) else None
        if not isinstance(props, dict):
            assert (got[eid].kind, got[eid].channel, got[eid].amount) == (None, None, None)
            assert red[eid] is None
            continue
        for k in ("kind", "channel", "amount"):
            assert getattr(got[eid], k) == text(props.get(k)), (eid, k)
        kept_literal += str(props.get("amount", "")).endswith("0")
        want = {k: ("redacted" if k == "note" else text(v)) for k, v in props.items()}
        assert json.loads(red[eid]) == want
    assert kept_literal > 0


def test_location_id_patch_keeps_other_fields(spark):
    root = data_root("odd")
    src = docs(spark, root)
    out = {r.event_id: r.doc_out for r in events.event_location_id_patch(spark, root).collect()}
    patched = 0
    for eid, doc in src.items():
        obj = parse(doc)
        loc = obj.get("event", {}).get("location") if isinstance(obj, dict) and isinstance(obj.get("event"), dict) else None
        if not isinstance(loc, dict):
            assert out[eid] == doc
            continue
        patched += 1
        want = json.loads(doc)
        want["event"]["location"]["id"] = want.get("id")
        assert json.loads(out[eid]) == want
    assert patched > 0


def test_extract_nulls_unparsable_documents(spark):
    root = data_root("odd")
    src = docs(spark, root)
    for r in events.event_location_extract(spark, root).collect():
        if parse(src[r.event_id]) is None:
            assert (r.doc_id, r.doc_date, r.location_id) == (None, None, None)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
