"""Fast hashes of all word runs of a text, computed with array operations."""

from __future__ import annotations

import re

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
# Bytes of text hashed together; a longer word is still hashed whole.
BYTES_AT_ONCE = 1 << 20
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SPACE = re.compile(rb"[\t-\r ]")


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every bit of the result is even (the MurmurHash3 finalizer)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max(0, n - 1), base, np.uint64)))


class WordHasher:
    """Hashes of the words between white space, and of runs of ``k`` of them."""

    def __init__(self, k: int):
        self.k, self.size = k, 0

    def _grow(self, n: int) -> None:
        if n > self.size:
            self.size = max(1 << 16, n + n // 8)
            self.up, self.down = _powers(BASE, self.size), _powers(pow(BASE, -1, 1 << 64), self.size)

    def words(self, text: bytes) -> np.ndarray:
        """A polynomial hash of each word, the same wherever the word stands."""
        found, start = [], 0
        while start < len(text):
            end = start + BYTES_AT_ONCE
            if end < len(text):
                # Parts end before white space, so no word is cut.
                space = SPACE.search(text, end)
                end = space.start() if space else len(text)
            found.append(self._part(text[start:end]))
            start = end
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def _part(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        self._grow(len(data) + 1)
        inside = np.concatenate([[False], ~WHITE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.up[:len(data)], dtype=np.uint64)])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def runs(self, text: bytes) -> np.ndarray:
        """A hash of each run of ``k`` words, or of all words if there are fewer."""
        words = self.words(text)
        k = min(self.k, len(words))
        if not k:
            return words
        total = np.zeros(len(words) - k + 1, np.uint64)
        for i in range(k):
            total = total * np.uint64(BASE) + words[i:len(words) - k + 1 + i]
        return mixed(total)
