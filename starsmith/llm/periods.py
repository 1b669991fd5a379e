"""Stretches of text that repeat themselves, such as a looping generator's output.

A run is a stretch of words with a smallest period, so that words one period
apart are equal.  Runs are found by internal pattern matching.  Blocks of 4, 8, 16,
... words ask where they occur again in the windows after them.  A wavelet tree
over the suffix array answers with the next occurrences in a range of places.
Occurrences within one block's length are evenly spaced, so the first two and
their number give all of them, and each distance is a candidate period.
Neighbouring blocks with the same distance are one stretch, which is then
extended word by word to its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least this many words, and two periods.
SHORTEST_RUN = 12
# Runs of this length or more repeat a block of this many words, whatever their period.
FIRST_BLOCK = 4
# Words of several texts searched together.
WORDS_AT_ONCE = 1 << 17

REPEATS = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class WaveletTree:
    """Answers how many values in a range of places are below a limit, and which is the k-th smallest."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for bit in reversed(range(int(limit).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            padded = np.zeros(len(values) // 64 * 64 + 64, bool)
            padded[:len(values)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((bit, words, np.append(0, before), int(len(values) - ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _zeros(words: np.ndarray, before: np.ndarray, place: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return place - before[place >> 6] - np.bitwise_count(words[place >> 6] & below)

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        found = np.zeros(len(low), np.int64)
        for bit, words, before, zeros in self.levels:
            low_zeros, high_zeros = self._zeros(words, before, low), self._zeros(words, before, high)
            up = (limit >> bit & 1).astype(bool)
            found += np.where(up, high_zeros - low_zeros, 0)
            low = np.where(up, zeros + low - low_zeros, low_zeros)
            high = np.where(up, zeros + high - high_zeros, high_zeros)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        found = np.zeros(len(low), np.int64)
        for bit, words, before, zeros in self.levels:
            low_zeros, high_zeros = self._zeros(words, before, low), self._zeros(words, before, high)
            up = k >= high_zeros - low_zeros
            k = np.where(up, k - high_zeros + low_zeros, k)
            found |= up.astype(np.int64) << bit
            low = np.where(up, zeros + low - low_zeros, low_zeros)
            high = np.where(up, zeros + high - high_zeros, high_zeros)
        return found


def _classes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of ``keys``, and for each sorted place the first place with the same key and the number of those."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(keys)))
    return order, np.repeat(first, sizes), np.repeat(sizes, sizes)


class Blocks:
    """The suffix array of all places whose first block occurs again, with the range of each longer block in it.

    ``names[size]`` gives equal blocks of ``size`` words the same number, and -1 to those that occur once.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        pairs = np.full(n, -1)
        order, first, _ = _classes(words[:-1] * (words.max() + 1) + words[1:])
        pairs[order] = first
        size = FIRST_BLOCK
        starts = np.arange(max(0, n - size + 1))
        order, first, sizes = _classes(pairs[starts] * n + pairs[starts + 2])
        again = sizes > 1
        self.suffixes = order[again]
        # Ranges are counted among the places that are kept.
        kept_before = np.cumsum(again) - again
        low, sizes = kept_before[first[again]], sizes[again]
        self.names: dict[int, np.ndarray] = {}
        self.ranges: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        place = self.suffixes.copy()
        while len(place):
            name = np.full(n, -1, np.int32)
            name[place] = low
            self.names[size] = name
            aligned = place % self.step(size) == 0
            self.ranges[size] = place[aligned], low[aligned], (low + sizes)[aligned]
            # Blocks of twice the size are two of these; the range of each splits into theirs.
            second = np.where(place + size < n, name[np.minimum(place + size, n - 1)], -1)
            order, first, counts = _classes(low * (n + 1) + second + 1)
            # Ranges that are gone leave gaps, so places in the suffix array come from the old range.
            old = low[order]
            within = np.arange(len(old)) - np.searchsorted(old, old)
            self.suffixes[old + within] = place[order]
            new_low = (old + within)[first]
            again = (counts > 1) & (second[order] >= 0)
            place, low, sizes = place[order][again], new_low[again], counts[again]
            size *= 2

    @staticmethod
    def step(size: int) -> int:
        """How far apart the blocks of one size start; every run that they stand for holds one whole."""
        return size // 2 if size == FIRST_BLOCK else size

    @staticmethod
    def windows(size: int) -> list[int]:
        """The edges of the windows, in words after a block, whose occurrences give periods of its size."""
        return [1, 5, 9, 13, 15] if size == FIRST_BLOCK else [2 * size - 1, 3 * size - 1, 4 * size - 1]

    def same_ahead(self, words: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int, back: bool) -> np.ndarray:
        """How many words, fewer than ``size``, from ``at`` on (or before it) equal those ``distance`` later."""
        moved = np.zeros(len(at), np.int64)
        while size > 1:
            size //= 2
            name = self.names[size] if size >= FIRST_BLOCK else words
            # Below the first block's size single words are compared.
            for _ in range(1 if size >= FIRST_BLOCK else 2 * size - 1):
                start = at - moved - (size if size >= FIRST_BLOCK else 1) if back else at + moved
                other = start + distance
                inside = (start >= 0) & (other < len(words))
                same = inside & (name[np.where(inside, start, 0)] == name[np.where(inside, other, 0)])
                same &= name[np.where(inside, start, 0)] >= 0
                moved += np.where(same, size if size >= FIRST_BLOCK else 1, 0)
            if size < FIRST_BLOCK:
                break
        return moved


def find_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All runs of at least ``shortest`` words and two periods as rows of start, length and smallest period.

    ``words`` are numbers from 0; texts searched together share none of them.
    ``shortest`` must be 12 or more.
    """
    found = []
    blocks = Blocks(words) if len(words) > FIRST_BLOCK else None
    if blocks and len(blocks.suffixes):
        tree = WaveletTree(blocks.suffixes, len(words))
        for size, (start, low, high) in blocks.ranges.items():
            edges = blocks.windows(size)
            below = [tree.count_below(low, high, np.minimum(start + edge, len(words))) for edge in edges]
            for before, after in zip(below, below[1:]):
                hit = after > before
                i, a, b, k, times = start[hit], low[hit], high[hit], before[hit], (after - before)[hit]
                if not len(i):
                    continue
                first = tree.smallest(a, b, k)
                gap = np.where(times > 1, tree.smallest(a, b, np.minimum(k + 1, b - a - 1)) - first, 0)
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                i = np.repeat(i, times)
                found.append(_stretches(blocks, words, size, i, np.repeat(first, times) - i + nth * np.repeat(gap, times), shortest))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A run is also found by multiples of its period, always with the same ends.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(blocks: Blocks, words: np.ndarray, size: int, start: np.ndarray, distance: np.ndarray, shortest: int) -> np.ndarray:
    """Runs from blocks that occur again ``distance`` words later."""
    order = np.lexsort((start, distance))
    start, distance = start[order], distance[order]
    opens = np.append(True, (distance[1:] != distance[:-1]) | (start[1:] - start[:-1] != blocks.step(size)))
    low, distance = start[opens], distance[opens]
    high = start[np.append(opens[1:], True)] + size
    low = low - blocks.same_ahead(words, low, distance, size, back=True)
    high = high + blocks.same_ahead(words, high, distance, size, back=False)
    length = high - low + distance
    run = length >= np.maximum(shortest, 2 * distance)
    return np.stack([low, length, distance], 1)[run]


def _search(texts: list[list[bytes]], shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its runs and whether each word stays when every run keeps one period only."""
    sizes = np.array([len(words) for words in texts], np.int64)
    coded = pa.array(chain.from_iterable(texts), pa.binary(), size=int(sizes.sum())).dictionary_encode()
    ids, known = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    # One word of its own ends each text, and no two texts share words.
    own = ids + np.repeat(np.arange(len(texts)) * known, sizes)
    ends = np.cumsum(sizes)
    joined = np.insert(own, ends, len(texts) * known + np.arange(len(texts)))
    # Smaller numbers keep the products of two of them within 64 bits.
    joined = np.unique(joined, return_inverse=True)[1]
    runs = find_runs(joined, shortest)
    change = np.zeros(len(joined) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    first = ends - sizes + np.arange(len(texts))
    edges = np.searchsorted(runs[:, 0], np.append(first, len(joined)))
    for i, (place, size) in enumerate(zip(first, sizes)):
        yield runs[edges[i]:edges[i + 1]] - [place, 0, 0], kept[place:place + size]


def find_repeats(docs: DataFrame, text: str = "text", shortest: int = SHORTEST_RUN) -> DataFrame:
    """``docs`` with ``repeats``, a struct of what repeats in each text.

    ``n_words`` counts the words between white space.  ``runs`` lists every run of at
    least ``shortest`` words and two periods (``start`` in words from 0, ``length`` and
    smallest ``period``) by start, then period.  ``collapsed`` has the words joined by one
    space, each run cut to its first period.  A null or blank text has no words, no
    runs and collapses to an empty text.  Rows are independent of each other, so
    repeated rows get the same result.  An existing column ``repeats`` is replaced.
    """
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct(
        [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])

    @F.arrow_udf(REPEATS)
    def of(values: pa.Array) -> pa.Array:
        rows, part, size = [], [], 0

        def finish() -> None:
            for words, (runs, kept) in zip(part, _search(part, shortest)):
                left = words if kept.all() else [word for word, stays in zip(words, kept.tolist()) if stays]
                rows.append({"n_words": len(words), "collapsed": b" ".join(left).decode("utf-8"),
                             "runs": [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]})

        for value in values.cast(pa.large_binary()):
            part.append((value.as_py() or b"").split())
            size += len(part[-1])
            if size >= WORDS_AT_ONCE:
                finish()
                part, size = [], 0
        finish()
        return pa.array(rows, kind)

    return docs.withColumn("repeats", of(F.col(text)))
