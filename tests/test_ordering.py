"""Splits and error streaks against brute-force Python over rows built here.

Slices are made small so that runs cross their edges; results must not depend
on the width.
"""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsmith.operators import evaluation, ordering, splits


def _history(spark, n, seed=1):
    rnd = random.Random(seed)
    seqs = sorted(rnd.sample(range(10 * n + 10), n))
    rows = [(s, f"raw-session-{s % 7}-20240101000000", s % 7, rnd.choice([5.0, 25.0, 45.0, 65.0, 85.0]), 1.0, 2.0)
            for s in seqs]
    return spark.createDataFrame(rows, "seq bigint, session_id string, player_id bigint, skill_overall double, "
                                       "social_influence_score double, injuries_impact_score double"), seqs


@pytest.fixture(params=[1 << 20, 3])
def width(request):
    return request.param


@pytest.mark.parametrize("n, sizes", [(90, (62, 14, 14)), (10, (7, 1, 2)), (1, (0, 0, 1)), (0, (0, 0, 0))])
def test_split_sizes(spark, n, sizes):
    history, seqs = _history(spark, n)
    got = splits.split_learning_sets(history)
    counts = splits.learning_set_sizes(got).first()
    assert (counts["training"], counts["validation"], counts["test"]) == sizes
    rows = sorted((r["seq"], r["position"], r["split"]) for r in got.collect())
    assert [p for _, p, _ in rows] == list(range(n))
    assert [s for s, _, _ in rows] == seqs
    names = [s for _, _, s in rows]
    assert names == sorted(names, key=splits.SPLITS.index)


def _pairs(spark, pattern, seed=3):
    rnd = random.Random(seed)
    seqs = sorted(rnd.sample(range(5 * len(pattern) + 5), len(pattern)))
    rows = []
    for s, p in zip(seqs, pattern):
        if p == "e":
            rows.append((s, s % 5, "x", 1, 2))
        elif p == "n":
            rows.append((s, s % 5, "x", None, 3))
        elif p == "m":
            rows.append((s, s % 5, "x", None, None))
        else:
            rows.append((s, s % 5, "x", 4, 4))
    df = spark.createDataFrame(rows, "seq bigint, player_id bigint, session_id string, expert_label int, "
                                     "classifier_label int")
    # Shuffle the physical order: arrival order comes from seq alone.
    return df.orderBy(F.rand(7)), seqs


def _brute_runs(pattern, seqs):
    runs, start = [], None
    for i, p in enumerate(pattern + "c"):
        err = p in "en"
        if err and start is None:
            start = i
        if not err and start is not None:
            runs.append((seqs[start], seqs[i - 1], i - start))
            start = None
    return runs


PATTERNS = ["", "c", "e", "eee", "ccc", "eecceeemcee", "neeeeeeceemcennnn", "ce" * 9 + "eeeeeeeeeee" + "c" * 4]


@pytest.mark.parametrize("pattern", PATTERNS)
def test_error_runs_and_streaks(spark, width, pattern):
    pairs, seqs = _pairs(spark, pattern)
    runs = _brute_runs(pattern, seqs)
    got = sorted(tuple(r) for r in evaluation.error_runs(pairs, width).select("first_seq", "last_seq", "run_length").collect())
    assert got == runs
    best = max([r[2] for r in runs], default=0)
    assert evaluation.max_consecutive_errors(pairs).first()[0] == best
    summary = evaluation.summary_of(evaluation.slice_summaries(pairs, width)).first()
    assert summary["max_consecutive_errors"] == best
    report = evaluation.acceptance_report(pairs).first()
    errors = sum(p in "en" for p in pattern)
    assert (report["num_sessions"], report["total_errors"], report["max_consecutive_errors"]) == (
        len(pattern), errors, best)
    assert report["accepted"] == (errors <= 5 and best <= 3)


@pytest.mark.parametrize("pattern", PATTERNS)
def test_trajectory_matches_a_running_scan(spark, width, pattern):
    pairs, seqs = _pairs(spark, pattern)
    got = [tuple(r) for r in evaluation.evaluation_trajectory(pairs, width=width).orderBy("seq").collect()]
    want, total, streak, best = [], 0, 0, 0
    for i, (s, p) in enumerate(zip(seqs, pattern)):
        err = p in "en"
        total += err
        streak = streak + 1 if err else 0
        best = max(best, streak)
        want.append((s, i + 1, total, streak, best, total <= 5 and best <= 3))
    assert got == want


def test_rows_with_equal_leading_keys_are_spread(spark):
    # Nine in ten rows have the same leading key.
    rows = [(0 if i % 10 else i, i) for i in range(10_000)]
    frame = spark.createDataFrame(rows, "at bigint, id bigint").repartition(4)
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        ranked = ordering.with_positions(frame, ["at", "id"])
        files = [pq.read_metadata(f.removeprefix("file:")).num_rows for f in ranked.inputFiles()]
        got = [(r["at"], r["id"]) for r in ranked.orderBy("position").collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted(rows)
    assert sum(files) == len(rows) and max(files) <= 2 * len(rows) / 8


def test_cut_keys_are_found_by_narrowing(spark):
    import random

    # Most keys lie close together and a few far away.
    keys = sorted({random.Random(4).randrange(10 ** 6) for _ in range(20_000)} | {10 ** 15 + i for i in range(50)})
    frame = spark.createDataFrame([(k,) for k in keys], "seq bigint").repartition(4)
    for position in (0, 1, len(keys) * 7 // 10, len(keys) - 1):
        assert splits.key_at(frame, position, len(keys), rows=200) == keys[position]
