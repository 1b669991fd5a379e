"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsmith.llm import negatives

ROWS = "vec_id bigint, label int, embedding array<float>, rank string"


def brute_force(rows: list[tuple], n_positives: int = 5, n_negatives: int = 5) -> list[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind) for i, kind, other in usable if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            near = [s for s in scored if s[2] != label and -80 * minus <= -100 * s[0] <= -100 * minus][:n_negatives]
            found += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


def clustered(n: int, size: int, seed: int) -> list[tuple]:
    """Vectors around a few centres that the labels share, some of them equal."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((4, size))
    rows = []
    for i in range(n):
        vector = np.float32(centres[random.integers(4)] * 0.3 + random.standard_normal(size) * 0.1).tolist()
        rows.append((i, int(random.integers(3)), rows[-1][2] if i % 9 == 4 else vector))
    return rows


ODD = [(1001, None, [0.5] * 12), (1002, 1, None), (1003, 1, [None] + [0.5] * 11), (1004, 1, [float("nan")] + [0.5] * 11),
       (1005, 1, [float("inf")] * 12), (1010, 2, [0.0] * 12), (1020, 1, [0.3] * 5), (None, 1, [0.3] * 12), (1030, 7, []), (1040, 2, [-0.25] * 12)]


@pytest.mark.parametrize("size", [12, 70])
def test_equals_a_search_over_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 20)
    rows = clustered(400, size, size) + ODD
    frame = spark.createDataFrame([(*row, "clash") for row in rows], ROWS).repartition(3)
    found = sorted(tuple(r) for r in negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect())
    assert len(found) > 400 and found == brute_force(rows)


def test_intervals_hold_the_true_product_and_leave_rows_out():
    random = np.random.default_rng(3)
    numbers = np.floor(random.standard_normal((300, 100)) * 40)
    numbers[150:] = np.floor(numbers[:150] + random.standard_normal((150, 100)) * 8)
    turned = numbers @ negatives._rotation(100)
    alignment = np.abs(turned).sum(1) / 10
    rest = np.sqrt((numbers ** 2).sum(1) - alignment ** 2)
    anchors = negatives.Anchors(np.arange(300), np.zeros(300), numbers.astype(np.int64), True, np.zeros((0, 3), np.int64))
    anchors.prepare()
    low, high = anchors.interval(negatives._words(np.packbits(turned > 0, axis=1, bitorder="little")), alignment, rest)
    true = numbers @ numbers.T
    assert (low <= true).all() and (true <= high).all()
    near = true[np.arange(150), np.arange(150, 300)]
    assert (high[:150] < near[:, None]).mean() > 0.9


def test_tables_without_anchors_or_rows(spark):
    rows = spark.createDataFrame([(1, 1, [0.5], "x"), (2, 2, [0.5], "x")], ROWS)
    assert negatives.mine_negatives(rows, F.col("vec_id") == 9).count() == 0
    assert negatives.mine_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert negatives.mine_negatives(rows, F.lit(True)).count() == 0  # no row has a positive


def test_repeated_rows_count_each_time(spark):
    rows = [(10, 1, [1.0, 0.0]), (11, 1, [1.0, 0.0]), (12, 2, [0.9, 0.0]), (12, 2, [0.9, 0.0]), (10, 1, [1.0, 0.0])]
    found = negatives.mine_negatives(spark.createDataFrame([(*row, "x") for row in rows], ROWS), F.col("vec_id") == 10).collect()
    assert sorted(r["rank"] for r in found) == [1, 1, 2, 2] and {(r["positive_id"], r["negative_id"]) for r in found} == {(11, 12)}
