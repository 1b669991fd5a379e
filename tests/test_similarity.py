"""Similar players and feature drift against plain searches."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from starsmith.operators import drift, similarity

RATINGS = ("a", "b", "c")


@pytest.mark.parametrize("levels, n", [(3, 4), (30, 1), (1000, 10)])
def test_similar_players_against_all_pairs(spark, levels, n):
    rng = random.Random(levels)
    rows = [(i, *[float(rng.randrange(levels)) for _ in RATINGS]) for i in rng.sample(range(5000), 700)]
    # A third of all players are equal, and one is far from everybody.
    rows += [(6000 + i, 1.0, 1.0, 1.0) for i in range(300)] + [(9000, 1e6, -0.0, 1e6)]
    odd = [(9001, None, 1.0, 1.0), (9002, math.nan, 1.0, 1.0), (9003, math.inf, 1.0, 1.0)]
    want = []
    for player, *own in rows:
        near = sorted((math.sqrt(sum((x - y) ** 2 for x, y in zip(own, other))), i) for i, *other in rows if i != player)
        want += [(player, rank, i, distance) for rank, (distance, i) in enumerate(near[:n], 1)]
    frame = spark.createDataFrame(rows + odd, "player_id bigint, a double, b double, c double")
    found = similarity.similar_players(frame, n, RATINGS, cell_rows=16)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_cells_are_not_copied_for_each_of_their_neighbours(spark, monkeypatch):
    rng = random.Random(1)
    # Made-up ratings, so close that every cell is searched from many others.
    rows = [(i, *[rng.random() for _ in range(5)]) for i in range(2000)]
    frame = spark.createDataFrame(rows, "player_id bigint, a double, b double, c double, d double, e double")
    compared, plain = [], PandasCogroupedOps.applyInPandas

    def counted(groups, *args):
        compared.append(groups._gd2._df.count())
        return plain(groups, *args)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", counted)
    whole, divided = [similarity.similar_players(frame, 3, ("a", "b", "c", "d", "e"), cell_rows=32, **more).collect()
                      for more in ({}, {"searching_rows": 50})]
    assert compared[0] == len(rows) < compared[1]
    assert sorted(whole) == sorted(divided) and len(whole) == 3 * len(rows)


def test_few_players_are_paired_with_all_others(spark):
    frame = spark.createDataFrame([(1, 0.0), (2, 3.0), (3, 3.0)], "player_id bigint, a double")
    found = similarity.similar_players(frame, 10, ("a",)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (2, 1, 3, 0.0), (2, 2, 1, 3.0), (3, 1, 2, 0.0), (3, 2, 1, 3.0)]


def _drift(spark, old, new):
    sides = [spark.createDataFrame([(x,) for x in side], "a double") for side in (old, new)]
    return tuple(drift.feature_drift(*sides, ("a",)).first())


def test_drift_against_shares_of_every_value(spark):
    rng = random.Random(3)
    old, new = [round(rng.gauss(50, 9), 1) for _ in range(900)], [round(rng.gauss(53, 9), 1) for _ in range(400)] + [50.0] * 200
    want = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in {*old, *new})
    for times in (1, 3):
        feature, old_rows, new_rows, found = _drift(spark, old * times, new)
        assert (feature, old_rows, new_rows) == ("a", 900 * times, 600) and found == pytest.approx(want, abs=1e-12)
    assert _drift(spark, new, old)[3] == pytest.approx(want, abs=1e-12)


def test_drift_of_equal_distant_and_missing_values(spark):
    assert _drift(spark, [0.0, math.nan], [-0.0, math.nan]) == ("a", 2, 2, 0.0)
    assert _drift(spark, [1.0, 2.0], [3.0, math.nan, math.inf]) == ("a", 2, 3, 1.0)
    assert _drift(spark, [], [1.0]) == ("a", 0, 1, None)
    assert _drift(spark, [], []) == ("a", 0, 0, None)
