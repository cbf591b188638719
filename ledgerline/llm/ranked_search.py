"""The documents that best match each of a set of texts, ranked by an integer relevance score.

A document is a vector with one coordinate per term, and so is a searched text;
the score is about their product.  Documents are laid out by the length of their vectors, longest
first, and searched in buckets of similar length:

- A bucket whose longest vector can't reach the scores already found for a text
  is left out for it (Cauchy-Schwarz).
- Inside a bucket, only documents that hold one of the text's heaviest
  coordinates can reach them; of these, the coordinates seen so far and the length of
  the rest give a bound that leaves few.
- What is left is scored exactly, in integers.

A first round over the head of every partition finds scores to beat, so that
most buckets of short vectors fall out at once in the second.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.linking import checkpointed

#: ASCII letters (as small ones), digits and all bytes above 127 form terms; all else parts them.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
BUCKET = 4096
ITEMS_AT_ONCE = 10_000
PART = 4 << 20
#: Stands for a null doc_id in sorting: behind all others.
NO_ID = np.iinfo(np.int64).max


def text_terms(text: bytes | None):
    """Runs of terms of a UTF-8 text, each from a few MB at most; nothing for a null or empty one."""
    if not text:
        return
    plain = text.translate(TERM_BYTES)
    at = 0
    while at < len(plain):
        end = plain.find(b" ", at + PART) if len(plain) - at > PART else -1
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def _lists(values: np.ndarray, counts: np.ndarray, kind) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(kind)))


def term_vectors(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n_terms, terms, times) per document: all its terms counted, those of ``vocabulary`` by number."""
    size = max(1, len(vocabulary))

    def run(batches):
        number = {term: i for i, term in enumerate(vocabulary)}.get
        for batch in batches:
            n_terms, found = np.zeros(batch.num_rows, np.int64), [np.zeros(0, np.int64)]
            for row, text in enumerate(batch["text"]):
                for words in text_terms(text.as_py()):
                    n_terms[row] += len(words)
                    known = [i for i in map(number, words) if i is not None]
                    found.append(np.array(known, np.int64) + row * size)
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            per_row = np.bincount(keys // size, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_terms), _lists(keys % size, per_row, np.int32), _lists(times, per_row, np.int64)],
                ["doc_id", "n_terms", "terms", "times"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return plain.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<long>")


@dataclass
class Searches:
    """Texts to search for, as numbers of terms in falling order of weight, and the weight of each term."""

    ids: list[int | None]
    terms: list[np.ndarray]
    weights: np.ndarray


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values one after another, and the row of each."""
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())


def _gains(vectors: DataFrame, weights: np.ndarray, n_docs: int, n_all: int) -> DataFrame:
    """(doc_id, length, terms, gains): what each term adds to a score per unit of its weight."""

    def run(batches):
        for batch in batches:
            terms, row = _flat(batch["terms"])
            times = batch["times"].flatten().to_numpy()
            # Python integers, as the product may pass 64 bits
            damping = np.array([50 + 50 * n * n_docs // n_all for n in batch["n_terms"].to_pylist()], np.int64)
            gains = 1_000_000_000 * times // (1000 * times + 20 * damping[row])
            squares = np.bincount(row, weights[terms] * gains.astype(float) ** 2, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.sqrt(squares)), batch["terms"],
                 _lists(gains, batch["terms"].value_lengths().to_numpy(), np.int32)],
                ["doc_id", "length", "terms", "gains"])

    return vectors.select("doc_id", "n_terms", "terms", "times").mapInArrow(
        run, "doc_id long, length double, terms array<int>, gains array<int>")


class _Bucket:
    """Vectors of similar length with the documents of each term in ascending order."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.doc_ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        self.lengths = batch["length"].to_numpy()
        terms, rows = _flat(batch["terms"])
        order = np.argsort(terms, kind="stable")
        self.rows, self.gains = rows[order], batch["gains"].flatten().to_numpy()[order].astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(weights)))])
        self.weights = weights
        self.longest = float(self.lengths.max())

    def of_term(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.starts[term], self.starts[term + 1])
        return self.rows[span], self.gains[span]

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with a score of ``least`` or more, and their exact scores."""
        weights = self.weights[terms]
        # the length of the text's own vector from each coordinate on
        rest = np.sqrt(np.concatenate([np.cumsum(weights[::-1])[::-1], [0]]).astype(float))
        reach = rest * self.longest * (1 + 1e-9)
        if reach[0] < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        heavy = int(np.argmax(reach < least)) if reach[-1] < least else len(terms)
        scores, squares = np.zeros(len(self.doc_ids), np.int64), np.zeros(len(self.doc_ids))
        for term, weight in zip(terms[:heavy].tolist(), weights.tolist()):
            rows, gains = self.of_term(term)
            scores[rows] += weight * gains
            squares[rows] += weight * gains.astype(float) ** 2
        rows = np.flatnonzero(scores)
        unseen = np.sqrt(np.maximum(self.lengths[rows] ** 2 * (1 + 1e-9) - squares[rows], 0))
        rows = rows[(scores[rows] + rest[heavy] * unseen) * (1 + 1e-9) >= least]
        exact = scores[rows]
        for term, weight in zip(terms[heavy:].tolist(), weights[heavy:].tolist()):
            if not len(rows):
                break
            holders, gains = self.of_term(term)
            if len(holders):
                at = np.minimum(np.searchsorted(holders, rows), len(holders) - 1)
                exact += np.where(holders[at] == rows, weight * gains[at], 0)
        good = exact >= least
        return rows[good], exact[good]


def _buckets(batches, weights: np.ndarray):
    for batch in batches:
        for at in range(0, batch.num_rows, BUCKET):
            yield _Bucket(batch.slice(at, BUCKET), weights)


def _best(searches: Searches, top: int, floors: list[int], heads_only: bool):
    """Per partition and text the ``top`` best documents; ``floors`` are scores that the end result reaches anyway."""

    def run(batches):
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(searches.ids)
        least = [max(1, x) for x in floors]
        for bucket in _buckets(batches, searches.weights):
            for i, terms in enumerate(searches.terms):
                rows, scores = bucket.search(terms, least[i])
                if not len(rows):
                    continue
                doc_ids, scores = (np.concatenate(x) for x in zip(best[i], (bucket.doc_ids[rows], scores)))
                order = np.lexsort((doc_ids, -scores))[:top]
                best[i] = doc_ids[order], scores[order]
                if len(order) == top:
                    least[i] = max(least[i], int(scores[order[-1]]))
            if heads_only:
                break
        counts = [len(x[0]) for x in best]
        if sum(counts):
            doc_ids = np.concatenate([x[0] for x in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best)), counts)), pa.array(doc_ids, mask=doc_ids == NO_ID),
                 pa.array(np.concatenate([x[1] for x in best]))], ["search", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, texts: dict[int | None, set[bytes]], top: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*texts.values()))
    vectors = checkpointed(term_vectors(docs, vocabulary))
    n_docs, n_all = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in holders.tolist()], np.int64)
    number = {term: i for i, term in enumerate(vocabulary)}
    heaviest_first = lambda terms: sorted((number[t] for t in terms), key=lambda i: (-weights[i], i))
    searches = Searches(list(texts), [np.array(heaviest_first(t), np.int64) for t in texts.values()], weights)

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # equal vectors, as copies have them, are dealt apart by their ids
    laid = checkpointed(_gains(vectors.where(F.size("terms") > 0), weights, n_docs, n_all)
                        .repartitionByRange(parts, F.desc("length"), F.xxhash64("doc_id"))
                        .sortWithinPartitions(F.desc("length")))
    schema = "search long, doc_id long, score long"
    floors = [0] * len(texts)
    heads = _ranked(laid.mapInArrow(_best(searches, top, floors, True), schema), top).where(F.col("rank") == top)
    for search, score in heads.select("search", "score").collect():
        floors[search] = score
    found = _ranked(laid.mapInArrow(_best(searches, top, floors, False), schema), top)
    names = spark.createDataFrame(list(enumerate(searches.ids)), "search long, item_id long")
    return found.join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best-scoring rows of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  With N documents that
    have terms, L terms in all of them, df holders of a term and n terms in the
    document, a term that the document holds tf times adds
    floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 20 m)), m = 50 + 50 n N div L.

    Only scores above 0 count; equal ones go by doc_id, null last.  Repeated
    documents are ranked one by one.  Items are searched for in blocks of a
    bounded number; rows that share an item_id are one item with the terms of
    all.  Items or documents without terms give no rows.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    out = None
    for block in range(blocks):
        texts: dict[int | None, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(item_id, set()).update(*text_terms(bytes(text or b"")))
        found = _search_block(docs, texts, top)
        out = found if out is None else out.union(found)
    return out
