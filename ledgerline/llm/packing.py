"""Packing documents into as few fixed-length token sequences as possible.

Documents are dealt into groups of a couple of thousand pieces.  Each group is
packed by best fit, longest piece first.  Dual feasible functions give a number
of sequences that no packing of the group can beat; where best fit reaches it,
the group is certified.  Groups with a gap to their bound, and the last loosely
filled sequences of the others, exchange documents: their open sequences move
as wholes into new groups, which are packed again.  A new packing replaces the
old one only if it needs fewer sequences, so no round makes things worse.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linking import checkpointed
from ledgerline.llm.tokenizing import default_tokenizer, word_tokenizer

GROUP_PIECES = 2000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most ``capacity`` tokens.

    A document's ids, closed by ``end_id``, are cut only if they exceed the
    capacity.  Null and empty texts give one piece of one token.
    """
    path = tokenizer or default_tokenizer()

    def run(batches):
        encode, end = word_tokenizer(path).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(t.as_py() for t in batch["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
                del ids
            if rows:
                columns = zip(zip(*rows, strict=True), ("i8", "i4", "i8", "i8", "i8"), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int32() if t == "i4" else pa.int64()) for x, t in columns],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return plain.mapInArrow(run, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each piece: longest first, each into the fullest sequence that takes it."""
    out = np.empty(len(lengths), dtype=np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by room left
    rooms = n = 0  # bit r of rooms: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            room, number, n = capacity, n, n + 1
        out[i] = number
        if room > length:
            open_[room - length].append(number)
            rooms |= 1 << (room - length)
    return out


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can beat, from two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    words = count * size
    # pieces above capacity - e count as full, those below e as nothing, the rest by length
    e = np.arange(capacity // 2 + 1)
    above = lambda x: np.concatenate([np.cumsum(x[::-1])[::-1], [0]])
    full, length = above(count), above(words)
    best = int((full[capacity - e + 1] * capacity + length[e] - length[capacity - e + 1]).max())
    bound = -(-best // capacity)
    for k in range(1, 33):
        # lengths rounded down to multiples of 1/k, but for exact multiples of 1/(k + 1)
        exact = (k + 1) * size % capacity == 0
        value = np.where(exact, size * k, (k + 1) * size // capacity * capacity)  # in units of 1/(k * capacity)
        bound = max(bound, -(-int((count * value).sum()) // (k * capacity)))
    return bound


def _pack_group(capacity: int, round_: int):
    def run(key, table):
        lengths, old = table["length"].to_numpy(), table["sequence_id"].to_numpy()
        new = best_fit(lengths, capacity)
        before = np.unique(old)
        if round_ and new.max() + 1 >= len(before):
            number, ids = np.searchsorted(before, old), old
        else:
            number, ids = new, (key[0].as_py() << 24 | round_ << 20) + new
        filled = np.bincount(number, weights=lengths).astype(np.int64)
        certified = len(filled) == least_sequences(lengths, capacity)
        # a certified group passes on its loosest sequence only, others all that have room
        is_open = filled < capacity
        if certified:
            is_open &= np.arange(len(filled)) == filled.argmin()
        return (table.drop_columns(["sequence_id", "is_open", "group"])
                .append_column("sequence_id", pa.array(ids)).append_column("is_open", pa.array(is_open[number]))
                .append_column("group", pa.array(np.full(len(ids), key[0].as_py()))))

    return run


def pack(pieces: DataFrame, capacity: int = 2048, rounds: int = 3) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32) with sequence_id and offset.

    Every piece, repeated rows too, gets one place; the pieces of a sequence lie
    gapless from offset 0 and hold at most ``capacity`` tokens.  No pieces give no rows.
    """
    schema = PIECE_SCHEMA + ", sequence_id long, is_open boolean, group long"
    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    current = pieces.withColumns({"sequence_id": key, "is_open": F.lit(True), "group": F.lit(0).cast("long")})
    closed = None
    for round_ in range(rounds):
        n = current.count()
        groups = max(1, round(n / GROUP_PIECES))
        # whole sequences move, so that a group can keep what it was given
        group = F.pmod(F.xxhash64("sequence_id", F.lit(round_)), F.lit(groups)).cast("long")
        packed = checkpointed(current.withColumn("group", group).groupBy("group")
                              .applyInArrow(_pack_group(capacity, round_), schema))
        done = packed.where("not is_open")
        closed = done if closed is None else closed.union(done)
        current = packed.where("is_open")
    return _with_offsets(closed.union(current))


def _with_offsets(placed: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         (F.sum("length").over(inside) - F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack the pieces; see ``token_pieces`` and ``pack``."""
    return pack(checkpointed(token_pieces(docs, capacity, tokenizer, end_id)), capacity)
