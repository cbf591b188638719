"""Quality rules and a trained quality score for whole texts.

The model is a logistic regression on hashed n-grams: single words and pairs of
words in one table of weights, and runs of three characters in another.  A text's
features are the shares of its n-grams, so its length doesn't matter.  The
score is calibrated to a probability on rows kept out of the training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linking import hash_share

SYMBOLS = b"#*$%&|<>"
LATER_BYTES = bytes(range(0x80, 0xC0))  # those after a character's first in UTF-8
BITS = 16
WINDOW = 5


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a whole text.

    Words are what stands between ASCII white space.  A duplicate line has a
    word and equals an earlier line.  Repeated words are those in a window of
    five words that the text has twice or more.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    letters = b"".join(words)
    word_chars = len(letters) if letters.isascii() else len(letters.translate(None, LATER_BYTES))
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    n = len(words)
    repeated = 0
    windows = list(zip(*[words[i:] for i in range(WINDOW)], strict=False))
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        again = []
        for i, window in enumerate(windows):
            first = seen.setdefault(window, i)
            if first != i:
                again += (first, i)
        change = np.zeros(n + 1, dtype=np.int64)
        starts = np.unique(again)
        change[starts] += 1
        change[starts + WINDOW] -= 1
        repeated = int((np.cumsum(change)[:n] > 0).sum())
    return (n, word_chars, len(letters) - len(letters.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def fails_base_rules(n_words: int, n_repeat_words: int) -> bool:
    return n_words < 10 or 100 * n_repeat_words > 20 * n_words


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Table positions of a text's word n-grams and of its character n-grams."""
    raw = (np.frombuffer(text, dtype=np.uint8).astype(np.uint32) if text.isascii()
           else np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), dtype="<u4"))
    grams = ((raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA6B) ^ raw[2:] * np.uint32(0xC2B2AE35))
             * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS) if len(raw) > 2 else raw[:0]
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.diff(np.concatenate([[True], space, [True]]).astype(np.int8))
    starts = np.flatnonzero(edge == -1)
    if not len(starts):
        return starts.astype(np.uint32), grams
    # a word's hash: its characters' scattered values by place in the word, summed
    start = np.zeros(len(raw), dtype=np.int64)
    start[starts] = starts
    place = np.arange(len(raw)) - np.maximum.accumulate(start)
    value = (raw + np.uint32(1)) * (place.astype(np.uint32) * np.uint32(0x01000193) + np.uint32(0x9E3779B1))
    value = np.where(space, np.uint32(0), value ^ (value >> np.uint32(15)))
    words = np.add.reduceat(value, starts, dtype=np.uint32) * np.uint32(0x85EBCA6B)
    pairs = (words[:-1] * np.uint32(31) ^ words[1:]) * np.uint32(0xC2B2AE35)
    return np.concatenate([words, pairs]) >> np.uint32(32 - BITS), grams


@dataclass
class QualityModel:
    """Weights by table position, and the line that turns a raw score into log odds."""

    words: np.ndarray
    grams: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, text: bytes) -> float:
        words, grams = hashed_features(text)
        return (float(self.words[words].mean()) if len(words) else 0.0) + (
            float(self.grams[grams].mean()) if len(grams) else 0.0)

    def good(self, text: bytes) -> float:
        """Probability that a labeller would call the text good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.raw(text) + self.offset, -500, 500))))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (x, y), by Newton's method with a slight pull to 0."""
    scale = float(x.std()) or 1.0
    design = np.stack([(x - x.mean()) / scale, np.ones(len(x))], axis=1)
    # targets a little inside 0 and 1 keep the curve finite where the scores part the classes
    n_good = y.sum()
    target = np.where(y > 0, (n_good + 1) / (n_good + 2), 1 / (len(y) - n_good + 2))
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ line))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, design.T @ (target - p) - 1e-3 * line), -4, 4)
    return float(line[0] / scale), float(line[1] - line[0] * x.mean() / scale)


def fit_model(texts: list[bytes], good: np.ndarray, steps: int = 150) -> QualityModel:
    """Train on texts with labels 1 (good) and 0; every fifth text calibrates instead.

    Without texts of both labels the model calls everything good.
    """
    size = 1 << BITS
    flat = QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 1.0, 10.0)
    held = np.arange(len(texts)) % 5 == 0
    if not all(len(set(good[x].tolist())) == 2 for x in (held, ~held)):
        return flat
    place, share, count = [], [], []
    for text, out in zip(texts, held.tolist(), strict=True):
        if not out:
            own = []
            for table, found in enumerate(hashed_features(text)):
                at, n = np.unique(found, return_counts=True)
                own.append((at.astype(np.int64) + table * size, (n / max(1, len(found))).astype(np.float32)))
            place.append(np.concatenate([x[0] for x in own]).astype(np.int32))
            share.append(np.concatenate([x[1] for x in own]))
            count.append(len(place[-1]))
    at, x = np.concatenate(place), np.concatenate(share)
    row = np.repeat(np.arange(len(count), dtype=np.int32), count)
    y = good[~held].astype(float)
    # both classes weigh alike; Adam on the whole sample
    weight = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    w, m, v, bias = np.zeros(2 * size), np.zeros(2 * size), np.zeros(2 * size), 0.0
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(np.bincount(row, w[at] * x, len(y)) + bias)))
        miss = weight * (p - y)
        slope = np.bincount(at, miss[row] * x, 2 * size) + 1e-7 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= 0.5 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        bias -= 2.0 * miss.sum()
    model = QualityModel(w[:size].astype(np.float32), w[size:].astype(np.float32))
    raw = np.array([model.raw(t) for t, out in zip(texts, held.tolist(), strict=True) if out])
    model.slope, model.offset = _fit_line(raw, good[held].astype(float))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 5000) -> QualityModel:
    """Fit the model on about ``sample`` labelled rows, taken by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad;
    others and nulls are left out).  ``sample`` bounds what comes to the driver.  Rows that fail
    the base rules are no examples, as the model never judges such texts.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    some = known.where(hash_share(sample / max(1, known.count()), "doc_id"))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(some), "doc_id")
            .where("text is not null").select("doc_id", "text", "quality").toArrow())
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    texts, good = rows["text"].to_pylist(), rows["quality"].to_numpy()
    use = []
    for i in order.tolist():
        counts = text_counts(texts[i])
        if not fails_base_rules(counts[0], counts[4]):
            use.append(i)
    return fit_model([texts[i] for i in use], good[use])


def judge_quality(docs: DataFrame, model: QualityModel, least_good: float = 0.5) -> DataFrame:
    """Counts, verdicts and quality score for each row of ``docs`` (doc_id, text).

    Returns doc_id, the counts of ``text_counts``, base_failed, kept and
    good_probability.  A text is kept if it passes the base rules and its
    probability is at least ``least_good``.  Null and empty texts have no words
    and fail.  Repeated rows each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            counts = np.array([text_counts(t) for t in texts], dtype=np.int64).reshape(-1, 5)
            failed = [fails_base_rules(int(c[0]), int(c[4])) for c in counts]
            score = [shared.value.good(t or b"") for t in texts]
            kept = [not f and s >= least_good for f, s in zip(failed, score, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, counts.T), pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_()),
                 pa.array(score, pa.float64())],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                 "good_probability"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return plain.mapInArrow(run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                            "n_repeat_words long, base_failed boolean, kept boolean, good_probability double")
