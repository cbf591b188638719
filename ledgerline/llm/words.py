"""Helpers for work on distinct words inside Python tasks."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Bytes of text whose words are looked up together.
TEXT_AT_ONCE = 2 << 20
#: What a remembered word takes besides its own bytes and its value: dictionary entry, objects and place.
WORD_OVERHEAD = 140


class WordMemo:
    """Remembers a value per word, so that each frequent word is worked out once.

    Values are bytes in multiples of 4.  When words and values take more than
    ``most_bytes``, all are forgotten and worked out anew when they come again, so the
    bound never changes a result.
    """

    def __init__(self, work_out: Callable[[list[bytes]], Iterable[bytes]], most_bytes: int = 64 << 20):
        self.work_out, self.most_bytes = work_out, most_bytes
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = defaultdict(itertools.count().__next__)
        self.values = np.zeros(0, np.uint32)  # of all words, one after another
        self.ends = np.zeros(1, np.int64)
        self.size = 0

    def get(self, word: bytes) -> bytes | None:
        """The value of a word, if it is remembered."""
        i = self.number.get(word)
        return None if i is None or i + 1 >= len(self.ends) else self.values[self.ends[i]:self.ends[i + 1]].tobytes()

    def joined(self, texts: list[list[bytes]]) -> list[bytes]:
        """For each list of words: their values in order, joined into one buffer."""
        if self.size > self.most_bytes:
            self.clear()
        known = len(self.number)
        ids = np.fromiter(map(self.number.__getitem__, itertools.chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        if fresh := len(self.number) - known:
            new = list(itertools.islice(reversed(self.number), fresh))[::-1]
            found = list(self.work_out(new))
            self.values = np.concatenate([self.values, np.frombuffer(b"".join(found), np.uint32)])
            sizes = np.fromiter(map(len, found), np.int64, fresh) // 4
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.size += WORD_OVERHEAD * fresh + sum(map(len, new)) + 4 * int(sizes.sum())
        starts = self.ends[ids]
        sizes = self.ends[ids + 1] - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = self.values[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[np.concatenate([[0], np.cumsum(list(map(len, texts)), dtype=np.int64)])].tolist()
        return [out[a:b].tobytes() for a, b in itertools.pairwise(cuts)]


def in_parts(texts: Iterable) -> Iterator[list]:
    """``texts`` in runs of about TEXT_AT_ONCE bytes; nulls count as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or b"")
        if size >= TEXT_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part
