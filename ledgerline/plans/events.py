"""Merchant event documents: timing, extraction, edits and property lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.dates import as_date, from_epoch_millis, seconds_between
from ledgerline.session import materialize, run_folder, table
from ledgerline.sources.tables import session_setting

LOCATION_SCHEMA = "id string, date bigint, event struct<location: struct<id: string, state: string, country: string>>"
LEGACY_KEY, CURRENT_KEY = '"Location":', '"location":'
PROPS_KEYS = ["kind", "channel", "amount"]
REDACT_KEY, REDACT_VALUE = "note", "redacted"
DEFAULT_RANGE = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "merchant_events")


def epoch_ms_of(d: dt.date) -> int:
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def event_time_from_epoch(spark: SparkSession, root: str) -> DataFrame:
    """UTC event time from epoch milliseconds and the arrival delay in seconds."""
    e = _events(spark, root).withColumn("event_ts", from_epoch_millis("epoch_ms"))
    return e.select("event_id", "event_ts", seconds_between("event_ts", "received_ts").alias("delay_seconds"))


def in_date_range(events: DataFrame, lo, hi, whole_days: bool = True) -> DataFrame:
    """Events whose epoch time lies in [lo, hi]; with ``whole_days`` all of day hi counts.

    The bounds become epoch-millisecond literals, so the filter reaches the scan.
    """
    lo_ms = epoch_ms_of(as_date(lo))
    hi_day = as_date(hi)
    t = F.col("epoch_ms")
    if whole_days:
        cond = (t >= lo_ms) & (t < epoch_ms_of(hi_day + dt.timedelta(days=1)))
    else:
        cond = (t >= lo_ms) & (t <= epoch_ms_of(hi_day))
    return events.filter(cond)


def events_in_date_range(spark: SparkSession, root: str, lo=DEFAULT_RANGE[0], hi=DEFAULT_RANGE[1],
                         whole_days: bool = True) -> DataFrame:
    """Events in an inclusive date range, counting the whole last day by default."""
    return in_date_range(_events(spark, root), lo, hi, whole_days).select("event_id", "merchant_id", "epoch_ms")


def event_key_rename(spark: SparkSession, root: str) -> DataFrame:
    """Rename the legacy capitalised location key by literal text replacement."""
    return _events(spark, root).select("event_id", J.replace_json_text("doc", LEGACY_KEY, CURRENT_KEY).alias("doc_fixed"))


def event_location_extract(spark: SparkSession, root: str) -> DataFrame:
    """Document id, date and primary location fields, parsed against a declared schema."""
    p = J.json_to_struct("doc", LOCATION_SCHEMA)
    return _events(spark, root).select(
        "event_id", p["id"].alias("doc_id"), p["date"].alias("doc_date"),
        p["event"]["location"]["id"].alias("location_id"),
        p["event"]["location"]["state"].alias("location_state"),
        p["event"]["location"]["country"].alias("location_country"),
    )


def event_location_id_patch(spark: SparkSession, root: str) -> DataFrame:
    """Set event.location.id to the document's own id, keeping every other field."""
    return _events(spark, root).select(
        "event_id", J.patch_json("doc", ["event", "location", "id"], "$.id").alias("doc_out"))


def event_props_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Text of chosen top-level property keys, numbers as written."""
    m = J.object_text_map("doc", ("props",))
    e = _events(spark, root).select("event_id", m.alias("props"))
    return e.select("event_id", *[F.try_element_at("props", F.lit(k)).alias(k) for k in PROPS_KEYS])


def event_props_redact(spark: SparkSession, root: str, key: str = REDACT_KEY, value: str = REDACT_VALUE) -> DataFrame:
    """Properties as a JSON object of text values with an existing key's value replaced."""
    m = J.object_text_map("doc", ("props",))
    return _events(spark, root).select("event_id", F.to_json(J.replace_map_value(m, key, value)).alias("props_out"))


def read_documents(events: DataFrame) -> DataFrame:
    """Events with ``v``, their document as a variant (NULL if unreadable), and the day they belong to.

    Older documents name their location ``Location``; ``location`` holds whichever of the two is an object, the
    present spelling first, and ``legacy`` says that the old one was taken.
    """
    # each document is parsed once, however often its parts are used below
    parsed = materialize(events.select("event_id", "merchant_id", "doc", from_epoch_millis("epoch_ms").cast("date").alias("event_date"),
                                       J.whole_object("doc").alias("v")))
    new, old = (J.variant_object(F.col("v"), f"$.event.{k}") for k in ("location", "Location"))
    return parsed.withColumns({"location": F.coalesce(new, old), "legacy": new.isNull() & old.isNotNull()})


def event_prop(name: str):
    """The text of a property of the document ``v``."""
    return F.try_variant_get("v", f"$.props.{name}", "string").alias(name)


def event_amount():
    """The amount of the document ``v``, rounded half up to cents."""
    return F.round(F.try_variant_get("v", "$.props.amount", "decimal(38,10)"), 2).cast("decimal(15,2)").alias("amount")


def typed_events(read: DataFrame) -> DataFrame:
    """One typed row per readable document; absent fields and JSON nulls are NULL."""
    place = lambda k: F.try_variant_get(F.try_element_at("location", F.lit(k)), "$", "string").alias(f"location_{k}")
    return read.filter(F.col("v").isNotNull()).select(
        "event_id", "merchant_id", "event_date", place("id"), place("state"), place("country"), event_prop("kind"), event_amount(),
        event_prop("channel"), event_prop("note"))


def archived_document(read: DataFrame) -> DataFrame:
    """(value, event_date): readable documents as JSON text with the location in its present place.

    The location gets the row's merchant_id as merchantId; documents without one and all other fields stay as they are.
    """
    merchant = F.parse_json(F.coalesce(F.col("merchant_id").cast("string"), F.lit("null")))
    location = J.edit_fields(F.col("location"), F.lit(None), {"merchantId": merchant})
    event = J.edit_fields(J.variant_object(F.col("v"), "$.event"), F.when(F.col("legacy"), F.lit("Location")), {"location": location})
    edited = J.edit_fields(J.variant_object(F.col("v"), "$"), F.lit(None), {"event": event})
    text = F.to_json(F.when(F.col("location").isNotNull(), edited).otherwise(F.col("v")))
    return read.filter(F.col("v").isNotNull()).select(text.alias("value"), "event_date")


def archive_events(events: DataFrame, archive: str, quarantine: str) -> DataFrame:
    """Write documents as JSON lines by day to ``archive`` and unreadable ones to ``quarantine``; return the typed rows.

    A rerun replaces only the days that it writes, in both folders.
    """
    read = materialize(read_documents(events))
    with session_setting(events.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        archived_document(read).hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").text(archive)
        (read.filter(F.col("v").isNull()).select("event_id", "doc", "event_date").hint("rebalance", "event_date")
         .write.mode("overwrite").partitionBy("event_date").parquet(quarantine))
    return typed_events(read)


def event_json_archive(spark: SparkSession, root: str, archive: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Event documents of all generations as one typed table, also published as a JSON archive by day."""
    base = run_folder(spark, "event_json_archive")
    return archive_events(_events(spark, root), archive or f"{base}/archive", quarantine or f"{base}/quarantine")


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), for tests

EVENT_TIME_FROM_EPOCH_SQL = """
SELECT event_id, make_timestamp(epoch_ms * 1000) AS event_ts,
       (epoch_us(received_ts) - epoch_ms * 1000) / 1e6 AS delay_seconds FROM merchant_events"""
EVENTS_IN_DATE_RANGE_SQL = (f"SELECT event_id, merchant_id, epoch_ms FROM merchant_events "
                            f"WHERE epoch_ms >= {epoch_ms_of(DEFAULT_RANGE[0])} "
                            f"AND epoch_ms < {epoch_ms_of(DEFAULT_RANGE[1] + dt.timedelta(days=1))}")
EVENT_KEY_RENAME_SQL = """SELECT event_id, replace(doc, '"Location":', '"location":') AS doc_fixed FROM merchant_events"""
EVENT_LOCATION_EXTRACT_SQL = """
SELECT event_id,
  CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.id') END AS doc_id,
  CASE WHEN json_valid(doc) THEN TRY_CAST(json_extract(doc, '$.date') AS BIGINT) END AS doc_date,
  CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.event.location.id') END AS location_id,
  CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.event.location.state') END AS location_state,
  CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.event.location.country') END AS location_country
FROM merchant_events"""

EVENT_JSON_ARCHIVE_SQL = """
WITH d AS (SELECT *, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM merchant_events),
l AS (SELECT *, CASE WHEN json_type(j, '$.event.location') = 'OBJECT' THEN json_extract(j, '$.event.location')
                     WHEN json_type(j, '$.event.Location') = 'OBJECT' THEN json_extract(j, '$.event.Location') END AS loc
      FROM d WHERE json_type(j) = 'OBJECT')
SELECT event_id, merchant_id, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS event_date,
       json_extract_string(loc, '$.id') AS location_id, json_extract_string(loc, '$.state') AS location_state,
       json_extract_string(loc, '$.country') AS location_country, json_extract_string(j, '$.props.kind') AS kind,
       CAST(round(CAST(json_extract_string(j, '$.props.amount') AS DECIMAL(25,10)), 2) AS DECIMAL(15,2)) AS amount,
       json_extract_string(j, '$.props.channel') AS channel, json_extract_string(j, '$.props.note') AS note FROM l"""
