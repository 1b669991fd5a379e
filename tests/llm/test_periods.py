"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from starsmith.llm import periods, queries


def brute_force(words: list, shortest: int = 12) -> list[list[int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(([start, length, period] for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random, n: int) -> list[int]:
    """Random words of which a part repeats up to the end."""
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(n)]
    start = rng.randrange(n)
    period = 1 + rng.randrange((n - start) // 2 + 1)
    return [words[i] if i < start else words[min(n - 1, start + (i - start) % period)] for i in range(n)]


def test_equals_a_search_over_all_periods():
    rng = random.Random(1)
    for _ in range(600):
        words = looping(rng, rng.randint(1, 90))
        assert periods.find_runs(np.array(words + [99])).tolist() == brute_force(words)


def test_wavelet_tree_counts_and_selects():
    values = np.random.default_rng(2).permutation(200)
    tree = periods.WaveletTree(values, 200)
    low, high, limit = np.array([0, 10, 63, 199]), np.array([200, 75, 130, 200]), np.array([200, 64, 0, 150])
    assert tree.count_below(low, high, limit).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, limit)]
    k = np.array([199, 3, 0, 0])
    assert tree.smallest(low, high, k).tolist() == [int(np.sort(values[a:b])[i]) for a, b, i in zip(low, high, k)]


def test_long_loops_are_found_whole():
    words = np.append(np.arange(300_000) % 90_000, 1_000_000)
    assert periods.find_runs(words).tolist() == [[0, 300_000, 90_000]]
    assert periods.find_runs(np.append(np.zeros(50_000, np.int64), 1)).tolist() == [[0, 50_000, 1]]


def test_documents(documents, odd, monkeypatch):
    monkeypatch.setattr(periods, "WORDS_AT_ONCE", 100)
    rng = random.Random(4)
    texts = {i: "\n ".join(f"w{w}" for w in looping(rng, rng.randint(1, 80))) for i in range(60)}
    texts |= {100: None, 101: "", 102: " \t ", 103: "é " * 13, 104: "a b " * 6 + "a"}
    for r in queries.repeated_stretches(documents(list(texts.items()))).collect():
        words = (texts[r["doc_id"]] or "").split()
        runs = brute_force(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=[None] * 3)
        assert r["n_runs"] == len(runs) and [r["start"], r["length"], r["period"]] == longest
        assert r["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert r["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % tuple(run) for run in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()
    rows = periods.find_repeats(odd).collect()
    assert len(rows) == 11 and [r["repeats"]["runs"][0].asDict() for r in rows if r["doc_id"] == 7] == [{"start": 0, "length": 30_000, "period": 1}]
    assert periods.find_repeats(odd.limit(0)).count() == 0
