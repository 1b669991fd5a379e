"""SimHash groups, MinHash likeness and connected components against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from starsmith.llm import components, hashing, minhash, simhash


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(50)] + [(5, 5), (2001, 2000)]
    random.Random(1).shuffle(edges)
    found = components.components(spark.createDataFrame(edges, "a bigint, b bigint"))
    want = {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 50)} | {2001: 2000}
    assert {r["node"]: r["root"] for r in found.collect()} == want


def test_close_pairs_equal_popcounts():
    rng = np.random.default_rng(3)
    centers = rng.integers(0, 1 << 63, 5, dtype=np.uint64)
    prints = np.array([c ^ np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, 3)))) for c in centers for _ in range(40)])
    ends = np.repeat([100, 200], 100)
    got = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, ends, 3) for i, j in zip(a, b)}
    assert got == {(i, j) for i in range(200) for j in range(i + 1, ends[i]) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 3}


def test_large_buckets_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    values = sorted({1 << a | 1 << b for a in range(12) for b in range(12)} | {-5})
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "print bigint"))
    found = components.components(pairs).collect()
    assert {r["root"] for r in found} == {1} and len(found) == len(values) - 2


def test_near_duplicates_of_odd_texts(odd, documents):
    rows = simhash.near_duplicates(odd).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == 11
    # Texts without words share fingerprint zero; case does not matter; a null id joins its group.
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, None: 6, 7: 7, 8: 6, 9: 9}
    kept = simhash.keep_one_of_each(odd)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7, 9] and kept.columns == odd.columns
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_edited_likeness(documents, odd):
    words = [f"w{i}" for i in range(900)]
    texts = {1: " ".join(words[:300]), 2: " ".join(words[300:600]), 5: " ".join(words[300:600]), 9: ""}
    rows = {r["doc_id"]: r for r in minhash.edited_likeness(documents(list(texts.items()))).collect()}
    for doc_id, following in ((1, 2), (2, 5), (5, 9), (9, 1)):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id]["n_chars"] == len(text)
    assert abs(rows[1]["near_edited"] - 1 / 3) < 0.12 and rows[1]["near_next"] < 0.08
    assert rows[2]["near_next"] == 1 and rows[2]["fingerprint"] == rows[5]["fingerprint"]
    assert rows[9]["near_edited"] == 1 and rows[9]["near_next"] == 0
    assert minhash.edited_likeness(odd).count() == 11
    assert minhash.edited_likeness(odd.limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_parts(monkeypatch):
    text = b"one two\n three  " + b"x" * 50 + b" one two three " * 5
    whole = hashing.WordHasher(3).runs(text)
    for size in (1, 7, 16):
        monkeypatch.setattr(hashing, "BYTES_AT_ONCE", size)
        assert (hashing.WordHasher(3).runs(text) == whole).all()
    assert len(hashing.WordHasher(3).runs(b"")) == len(hashing.WordHasher(3).runs(b" \n ")) == 0
