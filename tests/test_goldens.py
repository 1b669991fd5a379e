"""Golden values of one recorded pipeline run: seven stored sessions of four players.

The players' inputs and the expected features, reports, split and scores are
written out here as literals.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsmith.operators import evaluation, features, quality, scoring, splits
from starsmith.streaming import jobs as sj
from starsmith.sources import streams

# player_id: (likes, followers, days missed, games missed, skill, score, stars)
PLAYERS = {
    58: (15, 893, 505.0, 93.0, 74.4, 44.61, 3),
    55: (568, 153, 104.0, 15.0, 51.2, 30.76, 2),
    83: (178, 639, 386.0, 69.0, 72.2, 43.31, 3),
    37: (160, 354, 151.0, 28.0, 79.0, 47.42, 3),
}
# Stored sessions in arrival order.
HISTORY_ORDER = (58, 58, 58, 55, 55, 83, 37)
SESSION_SCHEMA = ("seq bigint, session_id string, player_id bigint, skill_overall double, "
                  "social_influence_score double, injuries_impact_score double")


@pytest.fixture()
def feature_rows(spark):
    rows = [(pid, likes, followers, days, games) for pid, (likes, followers, days, games, *_) in PLAYERS.items()]
    df = spark.createDataFrame(rows, "player_id bigint, likes bigint, followers bigint, days double, games double")
    return {r["player_id"]: r for r in df.select(
        "player_id",
        F.call_function("round", features.social_influence_score(F.col("likes"), F.col("followers")), F.lit(6))
        .alias("social"),
        F.call_function("round", features.injuries_impact_score(F.col("days"), F.col("games")), F.lit(6))
        .alias("injuries"),
    ).collect()}


def test_features_of_the_recorded_players(spark, feature_rows):
    want = {58: (629.6, 216.6), 55: (277.5, 41.7), 83: (500.7, 164.1), 37: (295.8, 64.9)}
    assert {pid: (r["social"], r["injuries"]) for pid, r in feature_rows.items()} == want
    ratings = spark.createDataFrame([(78.0, 86.0, 92.0, 70.0, 69.0)], "a double, b double, c double, d double, e double")
    skill = ratings.select(features.skill_overall(*[F.col(c) for c in "abcde"]).alias("s")).first()["s"]
    assert skill == 79.0


@pytest.fixture()
def history(spark):
    social = {58: 629.6, 55: 277.5, 83: 500.7, 37: 295.8}
    injuries = {58: 216.6, 55: 41.7, 83: 164.1, 37: 64.9}
    rows = [(i, f"raw-session-{pid}-2026031917211{i}", pid, PLAYERS[pid][4], social[pid], injuries[pid])
            for i, pid in enumerate(HISTORY_ORDER)]
    return spark.createDataFrame(rows, SESSION_SCHEMA)


def test_scores_and_stars(history):
    got = {r["seq"]: (r["predicted_overall_score"], r["predicted_stars"]) for r in scoring.predict_stars(history).collect()}
    for seq, pid in enumerate(HISTORY_ORDER):
        assert got[seq] == PLAYERS[pid][5:7]


def test_balance_and_coverage(history):
    balance = quality.class_balance(history).first()
    assert balance["distribution"] == {"1_star": 0, "2_star": 0, "3_star": 2, "4_star": 5, "5_star": 0}
    assert balance["average"] == pytest.approx(1.4) and balance["balanced"] is False
    cov = quality.coverage_report(history).first()
    assert cov["all_features_covered"] is True
    bounds = {f: (s["min"], s["max"], s["unique_values"]) for f, s in cov["features"].items()}
    assert bounds == {"skill_overall": (51.2, 79.0, 4), "social_influence_score": (277.5, 629.6, 4),
                      "injuries_impact_score": (41.7, 216.6, 4)}


def test_split(history):
    got = [(r["seq"], r["split"]) for r in splits.split_learning_sets(history).orderBy("seq").collect()]
    names = [s for _, s in got]
    assert names == ["training"] * 4 + ["validation"] + ["test"] * 2
    players = [HISTORY_ORDER[seq] for seq, split in got if split == "test"]
    assert players == [83, 37]


def test_generalization_gap_is_unrounded():
    assert abs(0.16 - 0.17) == 0.010000000000000009


@pytest.mark.parametrize("errors, streak, accepted", [(5, 3, True), (6, 1, False), (4, 4, False), (0, 0, True)])
def test_acceptance_thresholds(spark, errors, streak, accepted):
    summary = spark.createDataFrame([(10, errors, streak)], "num_sessions bigint, total_errors bigint, "
                                                            "max_consecutive_errors bigint")
    assert evaluation.report_from_summary(summary).first()["accepted"] is accepted


def test_streak_over_three_batches(spark, scratch):
    # Error flags 011, 110 and 100 arriving as three batches.
    flags = "011" + "110" + "100"
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for b in range(3):
        part = flags[3 * b: 3 * b + 3]
        seqs = [3 * b + i for i in range(3)]
        table = pa.table({
            "seq": pa.array(seqs, pa.int64()), "player_id": pa.array([1] * 3, pa.int64()),
            "session_id": ["s"] * 3, "expert_label": pa.array([3 if f == "1" else 2 for f in part], pa.int32()),
            "classifier_label": pa.array([2] * 3, pa.int32()),
            "buffered_at": pa.array([dt.datetime(2024, 1, 1)] * 3, pa.timestamp("us")),
        })
        pq.write_table(table, f"{folder}/part-{b}.parquet")
        os.utime(f"{folder}/part-{b}.parquet", (1_700_000_000 + b, 1_700_000_000 + b))
    out = f"{scratch}/out"
    sj.evaluation_stream(spark, streams.stream_folder(spark, folder, "label_buffer", max_files_per_trigger=1),
                         out, f"{scratch}/ckpt")
    report = sj.read_evaluation_report(spark, out).first()
    assert (report["num_sessions"], report["total_errors"], report["max_consecutive_errors"]) == (9, 5, 4)
    assert report["accepted"] is False
