"""Cutting a corpus into shards of equal bytes whose documents lie close together in their metadata.

A k-d tree splits the documents again and again.  Each node is cut across its
widest metadata dimension, at the place that divides its bytes in proportion to
the shards still to come on either side, until every leaf is one shard.

The cut is a weighted median over all rows of a node.  It is found by counting
bytes in a few thousand intervals of the node's range and going on inside the
interval that holds the median, for all nodes of a level at once.  So the rows
never move while the tree grows, and no task sees more than intervals.

Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerline.llm.linking import checkpointed
from ledgerline.operators.windows import global_row_index
from ledgerline.session import broadcast_if_small

#: A key holds a dimension's value in its upper bits; below them a hash parts rows of equal value.
VALUE_BITS, TIE_BITS = 22, 40
INTERVALS = 4096
BUCKET_ROWS = 4096
#: A cut is close enough when it misses its place by this share of a shard.
TOLERANCE = 0.001


def stored_bytes(text: Column) -> Column:
    """Bytes a document takes: its UTF-8 text, if any, and 16 for the record around it."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def _numbered(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """``rows`` with non-numeric columns ``names`` replaced by the order of their values, null first."""
    texts = [c for c in names if not isinstance(rows.schema[c].dataType, NumericType)]
    if not texts:
        return rows
    each = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in texts])
    values = rows.select(F.explode(each).alias("v")).select("v.*").distinct()
    ranked = broadcast_if_small(global_row_index(values, ["dimension", "value"], "place"))
    for c in texts:
        own = ranked.where(F.col("dimension") == c).select(F.col("value").alias("_value"), F.col("place").alias("_place"))
        rows = rows.join(own, F.col(c).cast("string").eqNullSafe(F.col("_value")), "left").drop(c, "_value")
        rows = rows.withColumnRenamed("_place", c)
    return rows


def _points(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """(doc_id, size, text_crc32, tie, keys): one row per document, one whole number per dimension."""
    # repeated rows share a hash; their place in the file parts them
    tie = F.shiftleft(F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 28) - 1)), 12).bitwiseOR(
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 12) - 1)))
    names = [f"d{i}" for i in range(len(dimensions))]
    size = stored_bytes(F.col("text"))
    rows = docs.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        tie.alias("tie"), *[(size if c == "size" else F.col(f"`{c}`")).alias(n) for c, n in zip(dimensions, names)])
    rows = checkpointed(_numbered(checkpointed(rows), names))
    values = [F.when(~F.isnan(F.col(n).cast("double")), F.col(n).cast("double")) for n in names]
    ends = rows.agg(*[f(v).alias(f"{f.__name__}{i}") for i, v in enumerate(values) for f in (F.min, F.max)]).first()
    keys = []
    for i, v in enumerate(values):
        low, high = ends[f"min{i}"], ends[f"max{i}"]
        width = high - low if low is not None and 0 < high - low < float("inf") else 1.0
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.coalesce(v, F.lit(low)) - F.lit(low or 0.0)) / F.lit(width)))
        whole = F.coalesce(F.floor(share * ((1 << VALUE_BITS) - 1)), F.lit(0)).cast("long")
        keys.append(F.shiftleft(whole, TIE_BITS).bitwiseOR(F.col("tie")))
    return rows.select("doc_id", "size", "text_crc32", "tie", F.array(*keys).alias("keys"))


def _cuts(open_rows: DataFrame, dimensions: int) -> list[tuple[int, int, int]]:
    """(first, axis, cut) for each node: the dimension to split and the first key of its right side.

    The Spark driver holds one row per node, so at most one per shard.
    """
    spark = open_rows.sparkSession
    ends = [f(F.col("keys")[i]).alias(f"{f.__name__}{i}") for i in range(dimensions) for f in (F.min, F.max)]
    nodes = open_rows.groupBy("first", "leaves").agg(F.sum("size").alias("bytes"), *ends)
    search, cuts = [], []
    for n in nodes.collect():
        width = [(n[f"max{i}"] >> TIE_BITS) - (n[f"min{i}"] >> TIE_BITS) for i in range(dimensions)]
        axis = width.index(max(width))
        search.append((n["first"], axis, n[f"min{axis}"], n[f"max{axis}"], n["bytes"] * (n["leaves"] // 2) / n["leaves"],
                       n["bytes"] / n["leaves"] * TOLERANCE, 0))
    while search:
        table = spark.createDataFrame(search, "first int, axis int, low long, high long, goal double, slack double, before long")
        key = F.get("keys", F.col("axis"))
        step = F.floor((F.col("high") - F.col("low")) / INTERVALS) + 1
        counted = (open_rows.join(F.broadcast(table), "first").where(key.between(F.col("low"), F.col("high")))
                   .groupBy("first", "axis", "goal", "slack", "before", F.floor((key - F.col("low")) / step).alias("at"))
                   .agg(F.sum("size").alias("bytes"), F.min(key).alias("low"), F.max(key).alias("high")))
        so_far = Window.partitionBy("first").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counted = counted.withColumn("end", F.col("before") + F.sum("bytes").over(so_far))
        search = []
        # the one interval of each node that holds the goal
        for x in counted.where("end - bytes < goal and end >= goal").collect():
            start = x["end"] - x["bytes"]
            if x["low"] == x["high"] or x["bytes"] <= x["slack"]:
                nearer = x["end"] - x["goal"] <= x["goal"] - start
                cuts.append((x["first"], x["axis"], x["high"] + 1 if nearer else x["low"]))
            else:
                search.append((x["first"], x["axis"], x["low"], x["high"], x["goal"], x["slack"], start))
    return cuts


def kd_shards(docs: DataFrame, dimensions: Sequence[str] = ("source", "lang", "size"), shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Deal ``docs`` (doc_id, text and the columns of ``dimensions``) into shards of nearly equal bytes.

    Give the number of ``shards``, or ``target_bytes`` for each.  The dimension
    ``size`` means the document's own bytes; text columns count by the order of
    their values.  Returns doc_id, size, text_crc32, shard (from 0) and slot
    (the row's place in its shard, gapless from 0).

    Every row gets one place, repeated rows too.  Null texts have 16 bytes like
    empty ones; null metadata stands with the lowest value.  A shard misses its
    share by about one document, more only where a document is larger than a
    shard.  No documents give no rows.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    points = checkpointed(_points(docs, dimensions))
    if shards is None:
        total = points.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    rows = points.withColumns({"first": F.lit(0), "leaves": F.lit(shards)})
    most = shards
    level = 0
    while most > 1:
        if cuts := _cuts(rows.where("leaves > 1"), len(dimensions)):
            table = docs.sparkSession.createDataFrame(cuts, "first int, axis int, cut long")
            left = F.floor(F.col("leaves") / 2).cast("int")
            is_right = F.get("keys", F.col("axis")) >= F.col("cut")
            rows = rows.join(F.broadcast(table), "first", "left").select(
                "doc_id", "size", "text_crc32", "tie", "keys",
                F.when(is_right, F.col("first") + left).otherwise(F.col("first")).alias("first"),
                F.when(F.col("cut").isNull(), F.col("leaves")).when(is_right, F.col("leaves") - left).otherwise(left).alias("leaves"))
        most -= most // 2
        level += 1
        if level % 3 == 0:
            rows = checkpointed(rows)
    return _with_slots(rows.select("doc_id", "size", "text_crc32", "tie", F.col("first").alias("shard")))


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard by their hash, in buckets that don't grow with the shard."""
    # broadcast tables have one row per shard
    placed = checkpointed(placed)
    counts = placed.groupBy("shard").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("buckets"))
    bucket = F.floor(F.col("tie") * F.col("buckets") / F.lit(2.0 ** TIE_BITS)).cast("long")
    dealt = placed.join(F.broadcast(counts), "shard").withColumn("bucket", bucket).drop("buckets")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("tie", "doc_id"))
    return (dealt.withColumn("inside", inside).join(starts, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside") - 1).alias("slot")))
