"""Token ids of whole texts by a public tokenizer file, fast on repeated words."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

from ledgerline.llm.words import WordMemo, in_parts

DEFAULT_FILE = "word_bpe_49k.json"
#: A private-use character: as a word of its own it marks where one word's ids end and the next begin.
MARK = "\ue000"
WORDS_AT_ONCE = 20_000
#: A line with one word: lower-case letters without marks, which the file's own clean-up and splitting would leave as
#: one whole, and marks behind them, which never join a word; or anything else.
WORD = re.compile("^(?:([a-zß-öø-ÿ]+)([.,;:!?#$%&*]*)|(.+))$", re.MULTILINE)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit integers, for the lower-casing word-level BPE file.

    That file drops white space and never joins text across it, so a text's
    ids are those of its words in order.  Each distinct word is encoded once,
    many words per call, and texts are put together from them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        # plain words need no clean-up and go straight to the vocabulary and merges, whose letters stand for bytes
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: as_bytes(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.tokenize = self.whole.model.tokenize
        self.mark = np.frombuffer(self._ids(MARK), dtype="<u4")
        self.memo = WordMemo(self._encode_words)

    def _ids(self, text: str) -> bytes:
        return np.array(self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        found = WORD.findall(b"\n".join(words).decode())
        known, memo = {}, self.memo.get
        for word, (text, stop, _) in zip(words, found, strict=True):
            if stop and text not in known and (ids := memo(word[:-len(stop)])):
                known[text] = ids
        known[""] = b""
        for text in {text for text, _, _ in found}.difference(known):
            letters = text if text.isascii() else text.translate(self.letters)
            known[text] = array("I", [token.id for token in self.tokenize(letters)]).tobytes()
        stops = {stop: self._ids(stop) if stop else b"" for stop in {stop for _, stop, _ in found}}
        out = [known[text] + stops[stop] for text, stop, _ in found]
        others = []
        for i, text in [(i, text) for i, (_, _, text) in enumerate(found) if text]:
            if MARK in text:
                out[i] = self._ids(text)
            else:
                others.append((i, text))
        for at in range(0, len(others), WORDS_AT_ONCE):
            part = others[at:at + WORDS_AT_ONCE]
            raw = self._ids(f" {MARK} ".join([*(text for _, text in part), ""]))
            ids = np.frombuffer(raw, dtype="<u4")
            hit = np.ones(len(ids) - len(self.mark) + 1, dtype=bool)
            for k, x in enumerate(self.mark):
                hit &= ids[k:k + len(hit)] == x
            start = 0
            for (i, _), end in zip(part, (4 * np.flatnonzero(hit)).tolist(), strict=True):
                out[i] = raw[start:end]
                start = end + 4 * len(self.mark)
        return out

    @staticmethod
    def _words(text: bytes | None) -> list[bytes]:
        if not text:
            return []
        # combining marks (first byte CC or CD) may join a capital but not its small letter, and special
        # tokens count only as written; elsewhere A-Z can be lower-cased first, which leaves fewer words
        if b"\xcc" not in text and b"\xcd" not in text and b"<|" not in text:
            text = text.lower()
        return text.split()

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """Ids of each whole UTF-8 text, worked out for a few MB of texts at a time; nothing for a null or blank one."""
        for part in in_parts(texts):
            yield from self.memo.joined(list(map(self._words, part)))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between its tasks."""
    return WordTokenizer(path)
