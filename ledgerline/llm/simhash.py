"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are found to be close without comparing all of them: the 64 bits
are cut into ``radius + 2`` bands, so two fingerprints within the radius agree
on at least two whole bands, and meet under the key of those two.  Keys that
many fingerprints share are dealt into pieces, and every two pieces meet in one
group, so no group grows with the data.

Inside a group the comparison is bit-sliced: bit planes stand vertically, one
machine word holding one bit of 64 fingerprints.  A few bitwise operations per
plane update 64 distance counters at once by carry-save addition, and a block
of 64 is given up as soon as all its counters have passed the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linking import LocalGroups, checkpointed, components

PIECE = 512
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number; 0 without words.

    Words are what stands between ASCII white space, A-Z lower-cased.  A bit is
    set where over half of the shingles' XXH64 hashes (seed 42) have it set.
    """
    import xxhash

    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 1 << 16):  # in parts, so that a very long text needs little memory
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_key, bits) for each row of ``docs`` (doc_id, text).

    ``bits`` is the fingerprint as a signed long, ``text_key`` a hash of the text as it stands.
    """

    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found.view(np.int64))],
                                             ["doc_id", "text_key", "bits"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("binary").alias("text"))
    return plain.mapInArrow(run, "doc_id long, text_key long, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, one per bit; word w of a row holds that bit of values 64w to 64w + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def near_in_blocks(planes: np.ndarray, queries: np.ndarray, block: np.ndarray, radius: int) -> np.ndarray:
    """For query i and the 64 values of block[i]: a word with the bits of those within ``radius``.

    Distances are kept in bit-sliced counters that start at such a value that
    passing the radius carries out of the top bit; the carry is remembered.
    """
    width = max(1, int(radius).bit_length())
    start = (1 << width) - 1 - radius
    near = np.zeros(len(queries), dtype=np.uint64)
    live = np.arange(len(queries))
    counters = [np.full(len(live), ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
    past = np.zeros(len(live), dtype=np.uint64)
    for plane in range(0, 64, 2):
        # a full adder takes two planes' differences and the lowest counter bit at once
        x, y = (planes[p, block[live]] ^ (-(queries[live] >> np.uint64(p) & np.uint64(1)).astype(np.int64)).view(np.uint64)
                for p in (plane, plane + 1))
        both = x ^ y
        low = counters[0]
        carry = (x & y) | (low & both)
        counters[0] = low ^ both
        for k in range(1, width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        past |= carry
        if plane % 8 == 6:
            open_ = past != ALL
            if not open_.all():
                live, past = live[open_], past[open_]
                counters = [c[open_] for c in counters]
                if not len(live):
                    return near
    near[live] = ~past
    return near


def close_links(group: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the close fingerprints of each group; equal ``group`` values stand together.

    Returns positions (a, b): each fingerprint with a close one is linked to
    the first of its connected set, which keeps what is connected connected.
    """
    n = len(bits)
    edges = np.flatnonzero(np.diff(group)) + 1
    first, last = np.concatenate([[0], edges]), np.concatenate([edges, [n]])
    start, end = np.repeat(first, last - first), np.repeat(last, last - first)
    planes, sets, place = bit_planes(bits), LocalGroups(n), np.arange(n)
    word = place // 64
    while len(open_ := np.flatnonzero(word <= (end - 1) // 64)):
        for part in np.array_split(open_, -(-len(open_) // 8192)):
            near = near_in_blocks(planes, bits[part], word[part], radius)
            hit = np.flatnonzero(near)
            if len(hit):
                lanes = np.unpackbits(near[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                row, lane = np.nonzero(lanes)
                a, b = part[hit][row], word[part][hit][row] * 64 + lane
                same = (b > a) & (b < end[a])
                sets.link(a[same], b[same])
        word = word + 1
    moved = np.flatnonzero(sets.root != place)
    return moved, sets.root[moved]


def _link_groups(radius: int):
    columns = ["key", "low", "high", "bits"]

    def found(table: pa.Table) -> pa.RecordBatch:
        key = np.rec.fromarrays([table[c].to_numpy() for c in columns[:3]])
        bits = table["bits"].to_numpy().view(np.uint64)
        number = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        a, b = close_links(number, bits, radius)
        return pa.RecordBatch.from_arrays([pa.array(bits[x].view(np.int64)) for x in (a, b)], ["a", "b"])

    def run(batches):
        kept: pa.Table | None = None  # rows since the last complete group
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]) if kept is not None else table
            key = [table[c].to_numpy() for c in columns[:3]]
            open_ = np.logical_and.reduce([k == k[-1] for k in key])
            cut = len(open_) - int(np.argmin(open_[::-1])) if not open_.all() else 0
            if cut:
                yield found(table.slice(0, cut))
            kept = table.slice(cut)
        if kept is not None and kept.num_rows:
            yield found(kept)

    return run


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect what is connected among the distinct long values of column ``bits``."""
    n_bands = radius + 2
    sizes = [64 // n_bands + (i < 64 % n_bands) for i in range(n_bands)]
    bands = [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]
    cut = lambda at, size: F.shiftrightunsigned("bits", at).bitwiseAND(F.lit((1 << size) - 1))
    keys = [F.shiftleft(F.shiftleft(cut(*x), y[1]).bitwiseOR(cut(*y)), 8).bitwiseOR(F.lit(i))
            for i, (x, y) in enumerate(combinations(bands, 2))]
    keyed = distinct.select("bits", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    pieces = F.ceil(F.col("count") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("bits", "key"), pieces).cast("int")
    met = (keyed.join(shared, "key").withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), pieces - 1))})
           .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "bits"))
    return (met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(_link_groups(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, bits, component_id, component, text_key) for each row of ``docs`` (doc_id, text).

    Rows are linked where their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id that links reach, the row's own
    included.  Null, empty and blank texts share the fingerprint 0 and are
    linked like any other; repeated rows each keep their row; a null doc_id is
    only a component's id if all of its doc_ids are null.  ``component``, one of
    the group's fingerprints, tells groups apart where documents share a doc_id.
    """
    marked = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = components(close_fingerprints(distinct, radius), "a", "b")
    named = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = checkpointed(named.join(smallest, "component").select("bits", "component_id", "component"))
    return marked.join(ids, "bits").select("doc_id", "bits", "component_id", "component", "text_key")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` (doc_id, text, any others) for each group of ``near_duplicates``: that of the smallest doc_id."""
    found = near_duplicates(docs, shingle, radius)
    rows = found.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("times"))
    stay = checkpointed(rows.groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key", "times")).alias("first"))
                        .select("first.doc_id", "first.text_key", "first.times"))

    def of(some: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(some["doc_id"]) & (F.xxhash64(docs["text"]) == some["text_key"])
        return docs.join(some, same, "left_semi")

    # rows that are repeated as they stand can only be told apart by leaving all but one out
    return of(stay.where("times = 1")).union(of(stay.where("times > 1")).dropDuplicates(["doc_id", "text"]))
