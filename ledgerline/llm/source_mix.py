"""Mixing document sources to target weights, exact to the word.

Each document gets a random key from a hash, so reruns agree.  Sources are laid
out in key order by cutting the key range into equal buckets of a few thousand
documents; sums over buckets and running sums inside them give every document
the words that stand before it in its source.  A source is taken as many whole
times as its budget allows, and the rest up to the exact word where the budget ends.

Only built-in column functions are used, and no bucket grows with its source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.linking import checkpointed
from ledgerline.session import broadcast_if_small

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """One row per source: its number in code-point order (null last), size, documents and target.

    The targets share the sum of all sizes by ``weights``, which repeat along
    the order.  No target exceeds ``most_epochs`` times its source's size; what
    lies above is shared among the others by weight.  All targets therefore are
    the smaller of that limit and weight times one level; along the sources
    ordered by limit over weight, the level is the largest that any of them implies.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1))
    limit = F.col("source_size") * most_epochs
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    return (sources
            .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumns({"weight": weight, "limit": limit.cast("double")})
            .withColumns({
                "full": F.sum("limit").over(by_need) - F.col("limit"),
                "open": F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
                "total": F.sum("source_size").over(everything)})
            .withColumn("level", F.max((F.col("total") - F.col("full")) / F.col("open")).over(everything))
            .select("source", "source_no", "source_size", "n_docs",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def mix_key(seed: int, doc_id: str = "doc_id", text: str = "text") -> Column:
    """The random key of a row of documents; only repeated rows share one."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3,
                seed: int = 0) -> DataFrame:
    """How many words the mix takes of each row of ``docs`` (doc_id, source, text).

    Returns doc_id, size, source_size, target, taken, source, mix_key and
    epochs (whole times that the source is taken).  ``taken`` counts repeats:
    size times the epochs, plus the part below the cut.  The taken words of a
    source add up to its target, rounded.  Null and blank texts have size 0 and
    nothing taken; a null source is a source; repeated rows count one by one.
    """
    sized = checkpointed(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), mix_key(seed).alias("mix_key")))
    targets = broadcast_if_small(checkpointed(source_targets(sized, weights, most_epochs)), 10_000)
    # the key's upper 31 bits, spread evenly over the source's buckets
    bucket = F.floor(F.shiftrightunsigned(F.col("mix_key"), 33) * F.ceil(F.col("n_docs") / BUCKET_ROWS)
                     / F.lit(2.0 ** 31))
    # keys as unsigned numbers keep their order as signed ones once the top bit is flipped
    placed = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("doc_id", "d.source", "size", "mix_key", "source_no", "source_size", "target",
                      bucket.alias("bucket"), unsigned_order(F.col("mix_key")).alias("rank_key")))
    before_bucket = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
               .select("source_no", "bucket",
                       F.coalesce(F.sum("bucket_size").over(before_bucket), F.lit(0)).alias("bucket_start")))
    inside = (Window.partitionBy("source_no", "bucket").orderBy("rank_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = (placed.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
            .join(offsets, ["source_no", "bucket"]))
    budget = F.round("target").cast("long")
    epochs = F.floor(budget / F.greatest("source_size", F.lit(1)))
    rest = budget - epochs * F.col("source_size") - F.col("bucket_start") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return laid.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source",
                       "mix_key", epochs.alias("epochs"))


def unsigned_order(key: Column) -> Column:
    """A signed number that sorts as ``key`` does when read as unsigned."""
    return key.bitwiseXOR(F.lit(-2 ** 63))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3,
                    seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` with their columns, repeated by epoch, down to the exact word.

    The document at a source's cut appears once more with its first words only,
    joined by spaces; ``n_chars``, if there, follows its text.  A document
    without words appears once for each whole epoch.  Where repeated rows stand at the
    cut, each gets an equal part of what is left.
    """
    mixed = mix_sources(docs, weights, most_epochs, seed)
    more = F.col("taken") - F.col("epochs") * F.col("size")
    rank = unsigned_order(F.col("mix_key"))
    # one row per source: its epochs, the last key that is taken once more, and that document's words
    once_more = F.when(more > 0, rank)
    cuts = checkpointed(mixed.groupBy("source").agg(F.struct(
        F.max("epochs").alias("epochs"), F.max(once_more).alias("last"),
        F.max_by(more, once_more).alias("words")).alias("cut")))
    cuts = broadcast_if_small(cuts, 10_000)
    own = unsigned_order(mix_key(seed, "d.doc_id", "d.text"))
    words = F.array_remove(F.split("d.text", WHITE_SPACE), "")
    part = F.array_join(F.slice(words, F.lit(1), F.col("c.cut.words").cast("int")), " ")
    texts = F.concat(
        F.array_repeat("d.text", F.col("c.cut.epochs").cast("int")),
        F.when(own < F.col("c.cut.last"), F.array("d.text"))
        .when(own == F.col("c.cut.last"), F.array(part))
        .otherwise(F.array().cast("array<string>")))
    joined = docs.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
    out = joined.select(*[F.col(f"d.`{c}`") for c in docs.columns if c != "text"], F.explode(texts).alias("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*[f"`{c}`" for c in docs.columns])
