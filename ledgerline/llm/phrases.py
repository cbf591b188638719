"""Phrases whose words stand together more often than apart, counted exactly per language.

Texts become streams of word numbers, and phrases numbers packed from those of
their words.  Counting quotient filters count them: an invertible permutation
spreads a packed phrase evenly over its bits; the upper bits, the quotient, say
where its entry stands and cost about two bits each, and the rest, the
remainder, is kept whole.  So a filter is compact and yet loses nothing: entries lead back
to their phrases.  Tasks fill sorted filters for ranges of quotients, and the
filters of a range are merged into one.

A phrase can't be more frequent than its parts.  Words below the least count
therefore end a phrase, and phrases of three and more words are counted only
where all pairs in them may be frequent.  A bitmap of fixed size tells; where it errs, a
phrase is counted for nothing.
"""

from __future__ import annotations

import itertools
import struct
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.linking import checkpointed
from ledgerline.operators.windows import global_row_index

UNKNOWN = "und"
#: The end of a piece of text, written as a byte that UTF-8 never uses.
END = b"\xff"
PIECE_BYTES = bytes(range(256)).lower().translate(bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + 10 * END))
CHUNK_WORDS = 2_000_000
SHARD_ENTRIES = 2_000_000
TEXT_PART = 4 << 20
PAIR_BITS = 27
U = np.uint64


def _streams(docs: DataFrame) -> DataFrame:
    """Chunks of texts as streams of word numbers that hold within the chunk.

    (chunk, lang, words, counts, n_words, stream): number i in ``stream`` (uint32) means words[i - 1], 0 ends a piece.
    """

    def run(batches):
        part, seq = TaskContext.get().partitionId(), itertools.count()

        def new():
            number = defaultdict(itertools.count().__next__)
            number[END]
            return number, []

        langs, size = defaultdict(new), 0

        def close():
            for lang, (number, streams) in langs.items():
                stream = np.concatenate(streams)
                counts = np.bincount(stream, minlength=len(number))[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part << 32 | next(seq)]), pa.array([lang]),
                     pa.array([[w.decode() for w in itertools.islice(number, 1, None)]], pa.list_(pa.string())),
                     pa.array([counts], pa.list_(pa.int64())), pa.array([int(counts.sum())]), pa.array([stream.tobytes()], pa.binary())],
                    ["chunk", "lang", "words", "counts", "n_words", "stream"])
            langs.clear()

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                text = (text.as_py() or b"").translate(PIECE_BYTES)
                at = 0
                while at < len(text):
                    end = text.find(b" ", at + TEXT_PART) if len(text) - at > TEXT_PART else -1
                    end = len(text) if end < 0 else end
                    words = text[at:end].replace(END, b" \xff ").split()
                    if end == len(text):
                        words.append(END)
                    number, streams = langs[lang]
                    streams.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
                    at, size = end, size + len(words)
                if size >= CHUNK_WORDS:
                    yield from close()
                    size = 0
        yield from close()

    plain = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return plain.mapInArrow(
        run, "chunk long, lang string, words array<string>, counts array<long>, n_words long, stream binary")


def _numbered_streams(chunks: DataFrame, listed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One column, ``ids``: the chunks' streams with the numbers of ``vocabulary``; 0 for rarer words and at ends."""

    def run(batches):
        for batch in batches:
            for stream, known, size in zip(batch["stream"], batch["known"], batch["n"].to_pylist(), strict=True):
                pairs = known.values
                ids = np.zeros(size + 1, np.uint32)
                ids[pairs.field("at").to_numpy() + 1] = pairs.field("id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[np.frombuffer(stream.as_buffer(), np.uint32)].tobytes()], pa.binary())], ["ids"])

    known = (listed.join(vocabulary, ["lang", "word"]).groupBy("chunk")
             .agg(F.collect_list(F.struct("at", "id")).alias("known")))
    parts = max(1, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    both = chunks.select("chunk", "stream", F.size("words").alias("n")).repartition(parts, "chunk").join(known, "chunk")
    return both.select("stream", "known", "n").mapInArrow(run, "ids binary")


# ---------------------------------------------------------------- packed phrases and their permutation

class Packing:
    """Phrases of ``n`` words as two numbers: the first one or two words, and the others."""

    def __init__(self, n: int, word_bits: int):
        self.n, self.word_bits = n, word_bits
        self.left_bits, self.right_bits = (n + 1) // 2 * word_bits, n // 2 * word_bits

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        half = (self.n + 1) // 2
        return self._join(words[:half]), self._join(words[half:])

    def _join(self, words: list[np.ndarray]) -> np.ndarray:
        out = words[0].astype(U)
        for w in words[1:]:
            out = out << U(self.word_bits) | w.astype(U)
        return out

    def unpack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """One row of word numbers per phrase."""
        mask = U((1 << self.word_bits) - 1)
        cut = lambda x, k: [x >> U(i * self.word_bits) & mask for i in reversed(range(k))]
        return np.stack(cut(left, (self.n + 1) // 2) + cut(right, self.n // 2), axis=1)

    @staticmethod
    def _mix(x: np.ndarray, bits: int, turn: int) -> np.ndarray:
        x = (x + U(turn + 1)) * U(0x9E3779B97F4A7C15)
        x = (x ^ x >> U(29)) * U(0xBF58476D1CE4E5B9)
        return x >> U(64 - bits)

    def permute(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each half in turn takes in a hash of the other; undone by ``restore``."""
        for turn in range(2):
            right = right ^ self._mix(left, self.right_bits, turn)
            left = left ^ self._mix(right, self.left_bits, turn)
        return left, right

    def restore(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for turn in (1, 0):
            left = left ^ self._mix(right, self.left_bits, turn)
            right = right ^ self._mix(left, self.right_bits, turn)
        return left, right

    def tally(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None):
        """Sorted distinct pairs with their summed counts (one each by default)."""
        if not len(left):
            return left, right, np.zeros(0, np.int64)
        if self.left_bits + self.right_bits <= 64:
            keys = left << U(self.right_bits) | right
            if counts is None:
                keys.sort()
            else:
                order = np.argsort(keys, kind="stable")
                keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            left, right = keys[first] >> U(self.right_bits), keys[first] & U((1 << self.right_bits) - 1)
            size = len(keys)
        else:
            order = np.lexsort((right, left))
            left, right, counts = left[order], right[order], None if counts is None else counts[order]
            first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
            size, left, right = len(left), left[first], right[first]
        summed = np.diff(np.append(first, size)) if counts is None else np.add.reduceat(counts, first)
        return left, right, summed.astype(np.int64)


def write_filter(left: np.ndarray, right: np.ndarray, counts: np.ndarray, left_bits: int, right_bits: int) -> bytes:
    """A counting quotient filter of sorted distinct entries.

    The quotient is the upper part of ``left``.  Entries stand in its order; a
    bitmap has a one for each entry and a zero after each quotient's last one.
    Remainders take whole bytes, counts one byte, or nine from 255 on.
    """
    n = len(left)
    q = min(left_bits, max(0, n.bit_length() - 1))
    low = left_bits - q
    places = (left >> U(low)).astype(np.int64) + np.arange(n) if low < 64 else np.arange(n)
    bitmap = np.zeros(n + (1 << q), np.uint8)
    bitmap[places] = 1
    rest = left & U((1 << low) - 1)
    bytes_of = lambda x, bits: np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(n, 8)[:, :-(-bits // 8)]).tobytes()
    large = counts[counts >= 255]
    return b"".join([struct.pack("<QB", n, q), np.packbits(bitmap, bitorder="little").tobytes(), bytes_of(rest, low),
                     bytes_of(right, right_bits), np.minimum(counts, 255).astype(np.uint8).tobytes(), large.astype("<i8").tobytes()])


def read_filter(data: bytes, left_bits: int, right_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries given to ``write_filter``."""
    n, q = struct.unpack_from("<QB", data)
    at, low = 9, left_bits - q
    size = -(-(n + (1 << q)) // 8)
    places = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, size, at), bitorder="little"))
    at += size

    def take(bits: int) -> np.ndarray:
        nonlocal at
        width = -(-bits // 8)
        out = np.zeros((n, 8), np.uint8)
        out[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
        at += n * width
        return out.view("<u8").reshape(n)

    rest, right = take(low), take(right_bits)
    left = rest | (places - np.arange(n)).astype(U) << U(low) if low < 64 else rest
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", -1, at + n)
    return left, right, counts


# ---------------------------------------------------------------- counting

def _phrase_filters(sizes: tuple[int, ...], word_bits: int, shard_bits: int, pairs=None):
    """Filters of the phrases in each stream, one per length and range of quotients."""

    def run(batches):
        couple = Packing(2, word_bits)
        for batch in batches:
            for data in batch["ids"]:
                ids = np.frombuffer(data.as_buffer(), np.uint32)
                at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))  # where known pairs begin
                if pairs is not None:
                    slots = pair_slots(couple, *couple.permute(*couple.pack([ids[at], ids[at + 1]])))
                    at = at[np.frombuffer(pairs.value, np.uint8)[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1]
                begins = np.zeros(len(ids) + 4, bool)
                begins[at] = True
                for n in sizes:
                    own = at
                    for k in range(1, n - 1):
                        own = own[begins[own + k]]
                    packing = Packing(n, word_bits)
                    left, right, counts = packing.tally(*packing.permute(*packing.pack([ids[own + k] for k in range(n)])))
                    low = packing.left_bits - shard_bits
                    shards = (left >> U(low)).astype(np.int64)
                    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1)) if len(left) else np.zeros(1, int)
                    rest = left & U((1 << low) - 1)
                    filters = [write_filter(rest[a:b], right[a:b], counts[a:b], low, packing.right_bits)
                               for a, b in itertools.pairwise(edges.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([n] * len(filters), pa.int32()), pa.array(shards[edges[:-1]], pa.int64()), pa.array(filters, pa.binary())],
                        ["n", "shard", "filter"])

    return run


def pair_slots(couple: Packing, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bit that stands for a permuted pair in the bitmap of frequent pairs."""
    return ((left << U(couple.right_bits) | right) & U((1 << PAIR_BITS) - 1)).astype(np.int64)


def _merged(word_bits: int, shard_bits: int, least: int):
    """Merge the filters of each range and give the phrases found ``least`` times or more."""

    def merge(n: int, shard: int, filters: list[bytes]) -> pa.RecordBatch:
        packing = Packing(n, word_bits)
        low = packing.left_bits - shard_bits
        entries = [read_filter(x, low, packing.right_bits) for x in filters]
        left, right, counts = packing.tally(*(np.concatenate(x) for x in zip(*entries, strict=True)))
        kept = counts >= least
        left, right, counts = left[kept] | U(shard << low), right[kept], counts[kept]
        slots = pair_slots(packing, left, right) if n == 2 else np.zeros(len(left), np.int64)
        words = packing.unpack(*packing.restore(left, right)).astype(np.int64)
        ids = pa.ListArray.from_arrays(pa.array(np.arange(len(left) + 1, dtype=np.int32) * n), pa.array(words.reshape(-1)))
        return pa.RecordBatch.from_arrays([ids, pa.array(counts), pa.array(slots)], ["ids", "f", "slot"])

    def run(batches):
        key, filters = None, []
        for batch in batches:
            for n, shard, data in zip(batch["n"].to_pylist(), batch["shard"].to_pylist(), batch["filter"], strict=True):
                if key not in (None, (n, shard)):
                    yield merge(*key, filters)
                    filters = []
                key = n, shard
                filters.append(data.as_py())
        if filters:
            yield merge(*key, filters)

    return run


def _count(streams: DataFrame, sizes: tuple[int, ...], word_bits: int, shard_bits: int, least: int, pairs=None) -> DataFrame:
    parts = max(1, int(streams.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    filters = streams.mapInArrow(_phrase_filters(sizes, word_bits, shard_bits, pairs), "n int, shard long, filter binary")
    return checkpointed(filters.repartition(parts, "n", "shard").sortWithinPartitions("n", "shard")
                        .mapInArrow(_merged(word_bits, shard_bits, least), "ids array<long>, f long, slot long"))


def _pair_bitmap(pairs: DataFrame) -> bytes:
    """2^27 bits, 16 MB whatever the input, with those of all frequent pairs set."""
    slot = F.col("slot") + 1  # Spark's bitmaps count from 1
    rows = (pairs.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    out = bytearray((1 << PAIR_BITS) // 8)
    for bucket, bits in rows:
        out[(bucket - 1) * 4096:bucket * 4096] = bits
    return bytes(out)


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to 4 words that a language's texts hold ``least`` times or more.

    Returns (languages: lang, n), (words: lang, word, f, id) and (phrases: ids, f) with two words or more.
    """
    chunks = checkpointed(_streams(docs))
    languages = chunks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "chunk", "lang", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    frequent = listed.groupBy("lang", "word").agg(F.sum("count").alias("f")).where(F.col("f") >= least)
    words = checkpointed(global_row_index(frequent, ["lang", "word"], "id"))
    n_ids, total = words.agg(F.count("*"), F.coalesce(F.sum("f"), F.lit(0))).first()
    word_bits = max(8, n_ids.bit_length())
    shard_bits = min(word_bits, (total // SHARD_ENTRIES).bit_length())
    streams = checkpointed(_numbered_streams(chunks, listed.drop("count"), words.select("lang", "word", "id")))
    pairs = _count(streams, (2,), word_bits, shard_bits, least)
    bitmap = docs.sparkSession.sparkContext.broadcast(_pair_bitmap(pairs))
    longer = _count(streams, (3, 4), word_bits, shard_bits, least, bitmap)
    return languages, words, pairs.union(longer).select("ids", "f")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words by how much their parts depend on each other.

    ``docs`` has text and lang (null counts as ``und``).  A-Z are lower-cased;
    punctuation and line ends part a text into pieces, spaces and tabs pieces into
    words.  A phrase needs a = ``least`` occurrences.  Cut in two, with l and r
    occurrences of its parts, it scores 2000000 a / (l + r), rounded down; its worst cut counts, of
    equal ones the first.  A phrase goes if a longer one that holds it has 80% of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score.  Equal scores go by a, then by the phrase.  Null and empty texts
    hold no words, repeated rows count each time, and no texts give no rows.
    """
    languages, words, phrases = frequent_phrases(docs, least)
    counts = phrases.union(words.select(F.array("id"), "f"))
    size = F.size("ids")
    part = lambda first, n: F.slice("ids", first, n)
    big = lambda c: F.col(c).cast("decimal(25,0)")

    # what a longer phrase holds, with the most occurrences of such a one
    spans = F.filter(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("ids", at, n)))), lambda x: F.size(x) > 1)
    covered = (phrases.where(size > 2).select(F.explode(spans).alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("longer")))
    left = phrases.join(covered, "ids", "left").where(F.col("longer").isNull() | (100 * big("longer") < 80 * big("f"))).drop("longer")

    cuts = left.select("ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "ids", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("last"))
    scored = (cuts.join(counts.select(F.col("ids").alias("first"), F.col("f").alias("l")), "first")
              .join(counts.select(F.col("ids").alias("last"), F.col("f").alias("r")), "last")
              .withColumn("score", F.expr("(cast(a as decimal(25,0)) * 2000000) div (cast(l as decimal(25,0)) + r)"))
              .groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("ids", "a", "cut.l", "cut.r", "cut.score"))

    # the order of equal scores needs the words, but only near the end of the list
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    names = words.select("lang", "word", "id")
    near = (scored.join(names.select("lang", F.col("id").alias("begin")), F.col("ids")[0] == F.col("begin")).drop("begin")
            .withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place"))
    near = checkpointed(near)
    texts = (near.select("ids", F.posexplode("ids").alias("at", "id")).join(names.drop("lang"), "id").groupBy("ids")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (near.join(texts, "ids").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(languages), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
