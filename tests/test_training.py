"""Model development on a small history built here: measured loss, errors and selection."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starsmith.operators import splits, training

SCHEMA = ("seq bigint, session_id string, player_id bigint, skill_overall double, "
          "social_influence_score double, injuries_impact_score double")


@pytest.fixture(scope="module")
def learning_sets(spark):
    rnd = random.Random(11)
    rows = [(i, f"s{i}", i % 50, round(rnd.uniform(0, 100), 2), round(rnd.uniform(0, 5000), 2),
             round(rnd.uniform(0, 300), 2)) for i in range(600)]
    return splits.labeled_learning_sets(spark.createDataFrame(rows, SCHEMA)).persist()


def test_training_report(spark, learning_sets):
    report, model = training.train_classifier(spark, learning_sets, epochs=10, seed=3)
    row = report.first()
    assert row["num_training_samples"] == 420 and row["status"] == "training_completed"
    loss = row["training_loss"]
    assert 1 <= len(loss) <= 11 and all(x >= 0 for x in loss)
    assert loss[-1] < loss[0]


def test_candidates_and_selection(spark, learning_sets):
    report, models = training.validate_candidates(spark, learning_sets, epochs=50, seed=3)
    rows = {r["model_name"]: r for r in report.collect()}
    assert set(rows) == {"model_1", "model_2"}
    assert (rows["model_1"]["complexity"], rows["model_2"]["complexity"]) == (32, 96)
    for r in rows.values():
        assert 0.0 <= r["training_error"] <= 1.0 and 0.0 <= r["validation_error"] <= 1.0 and r["mse"] >= 0.0
    best = training.best_candidate(report).first()
    assert best["validation_error"] == min(r["validation_error"] for r in rows.values())
    # The star class is a function of skill, so a fitted model beats the majority class.
    majority = learning_sets.where("split = 'validation'").groupBy("stars").count().agg(F.max("count")).first()[0]
    assert 1.0 - best["validation_error"] > majority / 90
    tested = training.test_model(spark, learning_sets, models[best["model_name"]], training.best_candidate(report))
    t = tested.first()
    assert t["num_test_samples"] == 90 and t["status"] == "testing_completed"
    assert t["generalization_gap"] == abs(t["validation_error"] - t["test_error"])


def test_first_candidate_wins_a_tie(spark):
    rows = [("model_1", 2, 16, 0.1, 0.2, 0.3, 32, 1), ("model_2", 3, 32, 0.1, 0.2, 0.3, 96, 2)]
    df = spark.createDataFrame(rows, "model_name string, layers int, neurons int, training_error double, "
                                     "validation_error double, mse double, complexity int, candidate_ord int")
    assert training.best_candidate(df).first()["model_name"] == "model_1"


def test_empty_training_set_fails(spark):
    empty = splits.labeled_learning_sets(spark.createDataFrame([], SCHEMA))
    with pytest.raises(ValueError, match="training set is empty"):
        training.train_classifier(spark, empty)


def test_scaler_sees_only_training_rows(spark, learning_sets):
    import numpy as np
    _, model = training.train_classifier(spark, learning_sets, epochs=2, seed=3)
    scaler = model.stages[1]
    rows = training.model_input(learning_sets).where(F.col("split") == "training").select(
        "skill_overall", "social_influence_score", "injuries_impact_score").collect()
    want = np.mean(np.array([tuple(r) for r in rows], dtype=float), axis=0)
    assert np.allclose(scaler.mean.toArray(), want)
