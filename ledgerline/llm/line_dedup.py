"""Dropping lines that many documents share, by probing a hash index.

The hashes of lines that enough documents hold go to shards.  Each shard is a
file with a minimal perfect hash function, which maps its n hashes to the
numbers below n without storing them, and two arrays in that order: a compact
fingerprint, which tells strangers apart, and the number of documents.
Documents then look their lines up in these files, so the lines themselves are
neither joined nor shuffled.
"""

from __future__ import annotations

import functools
import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linking import checkpointed
from ledgerline.llm.storage import read_whole, write_new
from ledgerline.session import run_folder

SHARD_KEYS = 1 << 20
#: Shards that a Python worker keeps, of about 13 MB each.
CACHED_SHARDS = 16
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def line_key(line: bytes) -> bytes:
    """What lines are compared by: without outer ASCII white space, A-Z lower-cased."""
    return line.strip().lower()


def key_hashes(keys: list[bytes]) -> np.ndarray:
    """Two unsigned 64-bit words of hash for each key."""
    import xxhash

    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), dtype="<u8").reshape(-1, 2)


def _spread(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return (x ^ (x >> np.uint64(31))) % np.uint64(size)


class PerfectHash:
    """A minimal perfect hash function over distinct 64-bit keys.

    Level by level, keys that have a slot of a bit array to themselves stay
    there and the others go on; a key's number is the count of set bits before
    its own.  A key that was not in the set gets any number, or -1.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        starts = np.cumsum([0, *(int(np.bitwise_count(x).sum()) for x in levels)])
        self.ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)[:-1]]) + s
                      for x, s in zip(levels, starts, strict=False)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = len(keys) * 2 // 64 + 1
            slot = _spread(keys, len(levels), words * 64).astype(np.int64)
            alone = np.bincount(slot, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[slot]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            if not len(left):
                break
            slot = _spread(keys[left], level, len(bits) * 64)
            word, bit = (slot // np.uint64(64)).astype(np.int64), slot % np.uint64(64)
            here = (bits[word] >> bit & np.uint64(1)).astype(bool)
            below = bits[word[here]] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            out[left[here]] = ranks[word[here]] + np.bitwise_count(below)
            left = left[~here]
        return out


class LineShard:
    """Document counts of the lines of one shard, each known by two words of hash.

    The first word finds a line's place and the second is its fingerprint.
    Counts take 32 bits; a higher one is kept as the highest of these.
    ``twins`` holds the rare lines (first, second, count) whose first words are equal.
    """

    def __init__(self, hashes: PerfectHash, prints: np.ndarray, counts: np.ndarray, twins: np.ndarray):
        self.hashes, self.prints, self.counts, self.twins = hashes, prints, counts, twins

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> LineShard:
        _, number, times = np.unique(first, return_inverse=True, return_counts=True)
        alone = times[number] == 1
        hashes = PerfectHash.build(first[alone])
        at = hashes.find(first[alone])
        prints, ordered = np.empty(len(at), dtype=np.uint64), np.empty(len(at), dtype=np.uint32)
        prints[at], ordered[at] = second[alone], np.minimum(counts[alone], np.iinfo(np.uint32).max)
        twins = np.stack([first[~alone], second[~alone], counts[~alone].astype(np.uint64)])
        return cls(hashes, prints, ordered, twins)

    def save(self) -> bytes:
        out = io.BytesIO()
        levels = {f"level{i}": x for i, x in enumerate(self.hashes.levels)}
        np.savez(out, prints=self.prints, counts=self.counts, twins=self.twins, **levels)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> LineShard:
        with np.load(io.BytesIO(data)) as parts:
            levels = [parts[f"level{i}"] for i in range(len(parts.files) - 3)]
            return cls(PerfectHash(levels), parts["prints"], parts["counts"], parts["twins"])

    def documents(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How many documents hold each line; 0 for lines that are not in the shard."""
        out = np.zeros(len(first), dtype=np.int64)
        at = self.hashes.find(first)
        known = np.flatnonzero(at >= 0)
        known = known[self.prints[at[known]] == second[known]]
        out[known] = self.counts[at[known]]
        for x, y, n in self.twins.T:
            out[(first == x) & (second == y)] = n
        return out


@functools.lru_cache(maxsize=CACHED_SHARDS)
def _shard(uri: str) -> LineShard:
    return LineShard.load(read_whole(uri))


class LineIndex:
    """The shard files over all lines that enough documents hold."""

    def __init__(self, n_shards: int, files: dict[int, str]):
        self.n_shards, self.files = n_shards, files

    def documents(self, keys: list[bytes]) -> np.ndarray:
        """How many documents hold each line key; 0 below the index's least number."""
        out = np.zeros(len(keys), dtype=np.int64)
        if keys and self.files:
            hashes = key_hashes(keys)
            shard = shard_of(hashes[:, 0], self.n_shards)
            for k in np.unique(shard).tolist():
                if k in self.files:
                    mine = shard == k
                    out[mine] = _shard(self.files[k]).documents(hashes[mine, 0], hashes[mine, 1])
        return out


def shard_of(first: np.ndarray, n_shards: int) -> np.ndarray:
    return ((first >> np.uint64(20)) % np.uint64(n_shards)).astype(np.int64)


def index_lines(docs: DataFrame, min_docs: int = 10) -> LineIndex:
    """Index of all lines that at least ``min_docs`` rows of ``docs`` (text) hold.

    Only the names of the shard files come to Spark's driver, one for about a million such lines.
    """

    def hashes(batches):
        for batch in batches:
            found = [key_hashes(list(keys)) for text in batch["text"].to_pylist() if text
                     and (keys := {line_key(x) for x in text.split(b"\n")} - {b""})]
            if found:
                both = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["first", "second"])

    lines = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(hashes, "first long, second long")
    shared = checkpointed(lines.groupBy("first", "second").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs))
    n_shards = -(-shared.count() // SHARD_KEYS)
    if not n_shards:
        return LineIndex(0, {})
    folder = run_folder(docs.sparkSession, "line_index")

    def write(key, table):
        first, second = (table[c].to_numpy().view(np.uint64) for c in ("first", "second"))
        shard = LineShard.build(first, second, table["n"].to_numpy())
        return pa.table({"shard": pa.array([key[0].as_py()]), "file": [write_new(folder, ".lines", [shard.save()])]})

    number = F.pmod(F.shiftrightunsigned("first", 20), F.lit(n_shards)).cast("long")
    files = shared.withColumn("shard", number).groupBy("shard").applyInArrow(write, "shard long, file string")
    return LineIndex(n_shards, {r["shard"]: r["file"] for r in files.collect()})


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` with every line gone from ``text`` that ``min_docs`` documents or more hold.

    Lines are what stands between line feeds; they are compared without outer
    ASCII white space and with A-Z lower-cased.  Blank lines always stay.  A
    null text becomes an empty one, with one line.  Adds n_lines and n_dropped
    (long), in place of columns of these names; every other column stays.
    Each row counts as one document, repeated rows too.
    """
    index = index_lines(docs, min_docs)

    @F.arrow_udf("struct<text:binary,n_lines:bigint,n_dropped:bigint>")
    def kept(texts: pa.Array) -> pa.Array:
        lines = [(t or b"").split(b"\n") for t in texts.to_pylist()]
        common = index.documents([line_key(x) for own in lines for x in own]) > 0
        ends = np.cumsum([len(own) for own in lines])
        out, dropped = [], []
        for own, end in zip(lines, ends.tolist(), strict=True):
            gone = common[end - len(own):end]
            dropped.append(int(gone.sum()))
            out.append(b"\n".join([x for x, g in zip(own, gone.tolist(), strict=True) if not g] if dropped[-1] else own))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()), pa.array([len(x) for x in lines], pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    found = docs.select(*others, kept(F.col("text").cast("binary")).alias("_found"))
    order = [c if c != "text" else F.col("_found.text").cast("string").alias("text")
             for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*order, "_found.n_lines", "_found.n_dropped")
