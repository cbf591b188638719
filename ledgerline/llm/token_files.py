"""Token ids in binary files that give any token directly.

A file keeps its ids as directly addressable codes.  Level 0 holds the lowest
8 bits of every id.  A bitmap says which ids go on, and level 1 holds the next
8 bits of those only, and so on.  Rank directories count the bitmap's ones up
to every 512th position, so the place of an id on the next level takes one
directory entry and a few bytes of bitmap: token ``i`` is read with a few short
reads, whatever stands before it.

Layout, all little-endian: ``DACT``, the format's version and the count of
parts (uint32 each); for each part its length in bytes (uint64); then the
parts: document ids (int64), whether they are known (uint8), the documents'
first positions and the end (int64), and for each level its chunks (uint8),
bitmap (bytes) and rank directory (int64).
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.linking import checkpointed
from ledgerline.llm.storage import locate, write_new
from ledgerline.llm.tokenizing import default_tokenizer, word_tokenizer
from ledgerline.session import run_folder

MAGIC, VERSION = b"DACT", 1
RANK_BITS = 512
FILE_TOKENS = 1 << 23


def encode_parts(doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> list[bytes]:
    """The file's parts for documents of ``counts`` tokens each, ``ids`` (uint32) being those of all."""
    parts = [np.array([x or 0 for x in doc_ids], "<i8").tobytes(),
             np.array([x is not None for x in doc_ids], np.uint8).tobytes(),
             np.concatenate([[0], np.cumsum(counts, dtype="<i8")]).astype("<i8").tobytes()]
    while True:
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BITS // 8), dtype=np.int64) \
            if len(bitmap) else np.zeros(0, np.int64)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]) if len(ones) else ones
        parts += [(ids & 0xFF).astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.astype("<i8").tobytes()]
        ids = ids[more] >> 8
        if not len(ids):
            return parts


class TokenFile:
    """Reads one file; each call reads only the bytes that it needs."""

    def __init__(self, uri: str):
        system, path = locate(uri)
        self.file = system.open_input_file(path)
        magic, version, n = struct.unpack("<4sII", self.file.read_at(12, 0))
        if (magic, version) != (MAGIC, VERSION):
            raise ValueError(f"not a token file of version {VERSION}: {uri}")
        sizes = struct.unpack(f"<{n}Q", self.file.read_at(8 * n, 12))
        starts = np.cumsum([12 + 8 * n, *sizes]).tolist()
        self.parts = list(zip(starts, sizes, strict=False))
        self.n_docs = sizes[1]
        self.n_tokens = sizes[3]

    def _read(self, part: int, dtype: str, first: int = 0, count: int | None = None) -> np.ndarray:
        start, size = self.parts[part]
        width = np.dtype(dtype).itemsize
        count = size // width - first if count is None else min(count, size // width - first)
        return np.frombuffer(self.file.read_at(count * width, start + first * width), dtype)

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """The doc_ids in file order, and each document's first position with the end of the last."""
        known = self._read(1, "u1")
        return [x if k else None for x, k in zip(self._read(0, "<i8").tolist(), known, strict=True)], self._read(2, "<i8")

    def token(self, i: int) -> int:
        """The id at position ``i``."""
        return int(self.tokens(i, i + 1)[0])

    def tokens(self, first: int, end: int) -> np.ndarray:
        """The ids at positions first to end - 1, as uint32."""
        out = np.zeros(end - first, dtype="<u4")
        place = np.arange(end - first)
        for level in range((len(self.parts) - 3) // 3):
            if first >= end:
                break
            part = 3 + 3 * level
            out[place] |= self._read(part, "u1", first, end - first).astype("<u4") << np.uint32(8 * level)
            block = first // RANK_BITS
            from_byte = block * RANK_BITS // 8
            bits = np.unpackbits(self._read(part + 1, "u1", from_byte, -(-end // 8) - from_byte), bitorder="little")
            skip = first - 8 * from_byte
            own = bits[skip:skip + end - first].astype(bool)
            below = int(self._read(part + 2, "<i8", block, 1)[0]) + int(bits[:skip].sum())
            place, first, end = place[own], below, below + int(own.sum())
        return out


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the ids of each whole text of ``docs`` (doc_id, text) to files in ``folder``, by ascending doc_id.

    ``end_id`` closes each document, so null and empty texts have one token.
    Returns one row per file: file, file_no (from 0, in the order of doc_ids,
    null first), start (tokens in all files before it), n_docs and n_tokens.  No documents give no files.
    Documents with one doc_id stand next to each other.
    """
    path = tokenizer or default_tokenizer()

    def run(batches):
        encode, end = word_tokenizer(path).encode, struct.pack("<I", end_id)
        doc_ids, texts, size, files = [], [], 0, []

        def close() -> None:
            ids = np.frombuffer(b"".join(texts), "<u4")
            parts = encode_parts(doc_ids, [len(t) // 4 for t in texts], ids)
            head = struct.pack(f"<4sII{len(parts)}Q", MAGIC, VERSION, len(parts), *map(len, parts))
            files.append((write_new(folder, ".tokens", [head, *parts]), len(doc_ids), len(ids)))
            doc_ids.clear()
            texts.clear()

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(t.as_py() for t in batch["text"]), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= FILE_TOKENS:
                    close()
                    size = 0
        if doc_ids:
            close()
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "seq": i, "file": f, "n_docs": d, "n_tokens": n} for i, (f, d, n) in enumerate(files)],
            pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()),
                       ("n_tokens", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = checkpointed(ordered.mapInArrow(run, "part int, seq int, file string, n_docs long, n_tokens long"))
    order = Window.orderBy("part", "seq")  # over files, not documents
    return files.select("file", (F.row_number().over(order) - 1).alias("file_no"),
                        (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("start"), "n_docs", "n_tokens")


def read_token_digests(files: DataFrame, at_once: int = 1 << 20) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of little-endian uint32 ids) of each document in ``files``.

    Files are read in spans of about ``at_once`` tokens, whatever a document's length.
    """

    def run(batches):
        for batch in batches:
            for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                file = TokenFile(uri)
                doc_ids, firsts = file.documents()
                sums = np.zeros(len(doc_ids), dtype=np.int64)
                doc = 0
                for at in range(0, file.n_tokens, at_once):
                    ids = file.tokens(at, min(at + at_once, file.n_tokens)).data.cast("B")
                    stop = at + len(ids) // 4
                    while doc < len(doc_ids) and firsts[doc] < stop:
                        low, high = max(firsts[doc], at) - at, min(firsts[doc + 1], stop) - at
                        sums[doc] = crc32(ids[4 * low:4 * high], int(sums[doc]))
                        if firsts[doc + 1] > stop:
                            break
                        doc += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(firsts[:-1] + start), pa.array(np.diff(firsts)), pa.array(sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # with a number given, Spark doesn't merge these tiny partitions: one task would otherwise read all files
    parts = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    one_each = files.select("file", "start").repartition(parts, "file")
    return one_each.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files in the shared checkpoint folder."""
    return run_folder(docs.sparkSession, "tokens")
