"""Language identification by unigram models summed over all segmentations.

The pieces are those of a fixed public vocabulary; each language only has its
own probabilities for them.  A word can be cut into pieces in many ways, and
its probability in a language is the sum over all of them, found by the forward
algorithm.  Training raises the probability of the sample's words by
expectation maximisation over the same sums.  A text's score adds up its words.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linking import hash_share
from ledgerline.llm.words import WordMemo, in_parts

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
#: Training reads longer words in runs of so many bytes; scores are those of whole words.
TRAINING_RUN = 32
UNKNOWN = "und"


def default_vocabulary() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_pieces(path: str) -> list[bytes]:
    """The lower-case pieces of a rank file that a word can hold, all single bytes among them.

    A word starts with a space and has no other.
    """
    with open(path, "rb") as lines:
        found = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    found = {p for p in found if p == p.lower() and len((b"x" + p[1:]).split()) == 1}
    return sorted(found | {bytes([b]) for b in range(256)})


class Lattice:
    """Finds the vocabulary's pieces inside words."""

    def __init__(self, pieces: list[bytes]):
        codes = np.array([self._code(p) for p in pieces], dtype=np.uint64)
        order = np.argsort(codes)
        self.codes, self.numbers = codes[order], order
        self.none = len(pieces)
        self.longest = max(map(len, pieces))
        self.maybe = np.zeros(1 << 20, dtype=bool)  # most runs of bytes are no piece: a quick first test
        self.maybe[(codes >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _grow(code: np.ndarray, byte: np.ndarray) -> np.ndarray:
        code = (code ^ (byte + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return code ^ (code >> np.uint64(29))

    def _code(self, piece: bytes) -> int:
        code = np.zeros(1, dtype=np.uint64)
        for byte in piece:
            code = self._grow(code, np.array([byte], dtype=np.uint64))
        return int(code[0])

    def find(self, words: np.ndarray) -> list[np.ndarray]:
        """For words of one length as rows of bytes: by piece length less 1, the piece from each place, or ``none``."""
        n, width = words.shape
        raw, code, out = words.astype(np.uint64), np.zeros((n, width), dtype=np.uint64), []
        for size in range(1, min(width, self.longest) + 1):
            code = self._grow(code[:, :width - size + 1], raw[:, size - 1:])
            number = np.full(code.shape, self.none, dtype=np.int32)
            row, place = np.nonzero(self.maybe[(code >> np.uint64(44)).astype(np.int64)])
            own = code[row, place]
            at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
            hit = self.codes[at] == own
            number[row[hit], place[hit]] = self.numbers[at[hit]]
            out.append(number)
        return out


def forward(found: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
    """Sums over segmentations: [word, bytes read, language]; ``chance`` is [piece, language] with zeros for ``none``."""
    n, width = found[0].shape
    sums = np.zeros((n, width + 1, chance.shape[1]))
    sums[:, 0] = 1
    for end in range(1, width + 1):
        for size in range(1, min(end, len(found)) + 1):
            sums[:, end] += sums[:, end - size] * chance[found[size - 1][:, end - size]]
    return sums


def backward(found: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
    """Sums over segmentations of what follows each place, laid out like ``forward``."""
    n, width = found[0].shape
    sums = np.zeros((n, width + 1, chance.shape[1]))
    sums[:, width] = 1
    for start in range(width - 1, -1, -1):
        for size in range(1, min(width - start, len(found)) + 1):
            sums[:, start] += sums[:, start + size] * chance[found[size - 1][:, start]]
    return sums


def log_chances(words: list[bytes], lattice: Lattice, chance: np.ndarray) -> np.ndarray:
    """[word, language]: the log of each whole word's sum over all its segmentations.

    Words stand together with others of nearly their length; a word's own sum is that at its own end.
    Sums are scaled up on the way, so that words may have any length.
    """
    out = np.zeros((len(words), chance.shape[1]))
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        groups.setdefault(-(-(len(word) + 1) // 4) * 4, []).append(i)
    for width, places in groups.items():
        at_once = max(1, 100_000 // width)
        for part in (places[k:k + at_once] for k in range(0, len(places), at_once)):
            rows = np.frombuffer(b"".join([(b" " + words[i]).ljust(width, b"\0") for i in part]), np.uint8).reshape(-1, width)
            found = lattice.find(rows)
            sums, scale = np.zeros((len(part), width + 1, chance.shape[1])), 0.0
            sums[:, 0] = 1
            for end in range(1, width + 1):
                for size in range(1, min(end, len(found)) + 1):
                    sums[:, end] += sums[:, end - size] * chance[found[size - 1][:, end - size]]
                if end % 16 == 0 and end <= width - 4:
                    recent = sums[:, max(0, end - len(found)):end + 1]
                    most = recent.max(axis=1)
                    recent /= most[:, None]
                    scale = scale + np.log(most)
            own = np.array([len(words[i]) + 1 for i in part])
            out[part] = np.log(sums[np.arange(len(part)), own]) + scale
    return out


def words_of(text: str) -> list[bytes]:
    """A text's words, lower-cased."""
    return text.lower().encode().split()


def _by_length(words: list[bytes]):
    """(positions in ``words``, rows of bytes) for each length of run; a word starts with a space."""
    runs: dict[int, tuple[list[int], list[bytes]]] = {}
    for i, word in enumerate(words):
        word = b" " + word
        for at in range(0, len(word), TRAINING_RUN):
            run = word[at:at + TRAINING_RUN]
            places, own = runs.setdefault(len(run), ([], []))
            places.append(i)
            own.append(run)
    for size, (places, own) in runs.items():
        for at in range(0, len(own), 20_000):
            part = own[at:at + 20_000]
            yield np.array(places[at:at + 20_000]), np.frombuffer(b"".join(part), dtype=np.uint8).reshape(-1, size)


@dataclass
class LanguageModel:
    """Languages and the probability of each piece in each of them."""

    languages: list[str]
    pieces: list[bytes]
    chance: np.ndarray

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Log probabilities of texts, fast on repeated words."""

    def __init__(self, model: LanguageModel):
        self.model, self.lattice = model, Lattice(model.pieces)
        self.memo = WordMemo(self._score_words)

    def _score_words(self, words: list[bytes]) -> list[bytes]:
        return [row.tobytes() for row in log_chances(words, self.lattice, self.model.chance)]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; (``und``, 0) without letters or without a model."""
        languages = self.model.languages
        out = []
        for part in in_parts(texts):
            known = [bool(text and languages and any(map(str.isalpha, text))) for text in part]
            words = [words_of(text) if ok else [] for text, ok in zip(part, known, strict=True)]
            for ok, values in zip(known, self.memo.joined(words), strict=True):
                if ok:
                    score = np.frombuffer(values).reshape(-1, len(languages)).sum(axis=0)
                    best = int(score.argmax())
                    out.append((languages[best], float(1 / np.exp(score - score[best]).sum())))
                else:
                    out.append((UNKNOWN, 0.0))
        return out


def fit_languages(texts: list[tuple[str, str]], pieces: list[bytes], passes: int = 3) -> LanguageModel:
    """Train on (language, text) rows; ``passes`` rounds of expectation maximisation."""
    languages = sorted({lang for lang, _ in texts})
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    number = {lang: i for i, lang in enumerate(languages)}
    counts: dict[bytes, np.ndarray] = {}
    for lang, text in texts:
        for word in words_of(text):
            if word not in counts:
                counts[word] = np.zeros(len(languages))
            counts[word][number[lang]] += 1
    lattice = Lattice(pieces)
    weights = np.array(list(counts.values())).reshape(-1, len(languages))
    parts = [(weights[places], lattice.find(rows)) for places, rows in _by_length(list(counts))]
    chance = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chance[-1] = 0
    for _ in range(passes):
        expected = np.full(chance.shape, 0.05)
        for weight, found in parts:
            before, after = forward(found, chance), backward(found, chance)
            share = weight / before[:, -1]
            for size, piece in enumerate(found, 1):
                row, start = np.nonzero(piece != lattice.none)
                own = piece[row, start]
                use = before[row, start] * chance[own] * after[row, start + size] * share[row]
                for lang in range(len(languages)):
                    expected[:, lang] += np.bincount(own, use[:, lang], len(expected))
        expected[-1] = 0
        chance = expected / expected.sum(axis=0)
    return LanguageModel(languages, pieces, chance)


def train_languages(docs: DataFrame, sample: int = 500, vocabulary: str | None = None) -> LanguageModel:
    """Fit on about ``sample`` rows of each language of ``docs`` (doc_id, text, lang), taken by a hash of the row.

    ``sample`` bounds what comes to Spark's driver for each language.  Rows
    with a null text or lang are left out; without others, the model knows no language.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    drawn = F.lit(False)
    for lang, count in counts.items():
        drawn = F.when(F.col("lang") == lang, hash_share(sample / count, "doc_id", "text")).otherwise(drawn)
    rows = known.where(drawn).select("lang", "text").toArrow()
    texts = sorted(zip(rows["lang"].to_pylist(), rows["text"].to_pylist(), strict=True))
    # rows that are all alike may all miss the draw; any of them will do
    for lang in sorted(counts.keys() - {lang for lang, _ in texts}):
        texts += [(lang, row["text"]) for row in known.where(F.col("lang") == lang).select("text").take(1)]
    return fit_languages(texts, read_pieces(vocabulary or default_vocabulary()))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred (string) and score (double, 0 to 1), in place of columns of these names.

    Whole texts are scored.  Null texts and texts without letters get ``und``
    and 0.  Repeated rows each keep their row, and equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: dict[int, Scorer] = {}  # one for all batches of a task

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        if 0 not in scorers:
            scorers[0] = shared.value.scorer()
        found = scorers[0].predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    others = [f"`{c}`" for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, predicted("text").alias("_found")).select(*others, "_found.lang_pred", "_found.score")
