import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["merchant_master", "merchant_locations", "daily_txns", "mid_compliance", "blocked_chains",
          "business_directory", "location_snapshots", "feed_lines", "header_registry", "load_requests",
          "merchant_events", "price_updates"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows):
    out = {}
    for r in rows:
        k = tuple(_norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def assert_same_bag(df, con, sql):
    got = bag(tuple(r) for r in df.collect())
    want = bag(con.execute(sql).fetchall())
    extra = [k for k in got if got[k] != want.get(k, 0)][:3]
    missing = [k for k in want if want[k] != got.get(k, 0)][:3]
    assert got == want, f"only in Spark: {extra}; only in SQL: {missing}"
