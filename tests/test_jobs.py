"""Jobs without reference SQL, checked against exact recomputation and stated properties."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_spark
from starsmith.operators import merge, messages
from starsmith.plans import pipeline, stages
from starsmith.plans import queries as q
from starsmith.plans import reference_sql as sql
from starsmith.sources import csv, tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_class_balance_agrees_with_the_distribution(spark, sf):
    con = duck(sf)
    counts = dict(con.execute(sql.CLASS_DISTRIBUTION).fetchall())
    row = q.class_balance(spark, sf).first()
    assert row["distribution"] == counts
    total = sum(counts.values())
    average = total / 5
    assert row["average"] == pytest.approx(average)
    assert row["balanced"] == (total > 0 and all(abs(c - average) <= average * 0.05 for c in counts.values()))
    assert row["tolerance"] == 0.05 and row["details"] is None


def test_coverage_report_agrees_with_exact_counts(spark, sf):
    con = duck(sf)
    report = q.coverage_report(spark, sf).first()
    for feature, stats in report["features"].items():
        lo, hi, n = con.execute(
            f"SELECT min({feature}), max({feature}), count(DISTINCT {feature}) FROM session_store").fetchone()
        assert (stats["min"], stats["max"], stats["unique_values"]) == (lo, hi, n)
        assert stats["covered"] == (n > 1 and lo != hi)
    assert report["all_features_covered"] == all(s["covered"] for s in report["features"].values())


def test_approx_coverage_within_five_percent(spark, sf):
    exact = q.coverage_report(spark, sf).first()["features"]
    for row in q.approx_feature_coverage(spark, sf).collect():
        want = exact[row["feature"]]
        assert (row["min"], row["max"]) == (want["min"], want["max"])
        if want["unique_values"] <= 1:
            assert row["unique_values"] == want["unique_values"]
        else:
            assert abs(row["unique_values"] - want["unique_values"]) <= 0.05 * want["unique_values"]


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_develop_models(spark, small):
    row = q.develop_models(spark, small).first()
    sizes = q.learning_set_sizes(spark, small).first()
    assert (row["num_training_samples"], row["num_validation_samples"], row["num_test_samples"]) == (
        sizes["training"], sizes["validation"], sizes["test"])
    assert row["best_model"] in ("model_1", "model_2")
    assert 0.0 <= row["test_error"] <= 1.0 and row["generalization_gap"] >= 0.0


def test_classify_with_model(spark, small):
    got = q.classify_with_model(spark, small)
    history = spark.read.parquet(f"{small}/session_store.parquet")
    assert got.count() == history.count() and got.select("seq").distinct().count() == history.count()
    joined = history.join(got, "seq")
    assert joined.where(~F.col("predicted_class").between(1, 5)).count() == 0
    features = ["skill_overall", "social_influence_score", "injuries_impact_score"]
    per_point = joined.groupBy(*features).agg(F.countDistinct("predicted_class").alias("k"))
    assert per_point.where(F.col("k") > 1).count() == 0


def test_run_all_stages(spark, small):
    got = q.run_all_stages(spark, small)
    names = {r["model_name"] for r in got.select("model_name").distinct().collect()}
    assert len(names) == 1 and names <= {"model_1", "model_2"}
    rated = q.rate_all_players(spark, small).select(
        "player_id", "session_id", "predicted_overall_score", "predicted_stars")
    assert rows_of_spark(got.drop("model_name")) == rows_of_spark(rated)


def test_run_all_stages_judges_its_own_sessions(spark, small, scratch):
    rated = q.rate_all_players(spark, small)
    # Made-up labels for every third player; players whose id ends in 0 to 4 get a wrong one.
    wrong = F.pmod("player_id", F.lit(10)) < 5
    labels = rated.where("player_id % 3 = 0").select(
        F.col("player_id").alias("label_id"), "session_id", "player_id",
        F.when(wrong, F.col("predicted_stars") % 5 + 1).otherwise(F.col("predicted_stars")).alias("expert_label"),
        F.lit("e1").alias("expert_id"), F.lit("2024-01-02").cast("timestamp_ntz").alias("labeled_at"))
    stored = tables.load(spark, small, "label_buffer").where("seq < 0")
    sources = [tables.load(spark, small, t) for t in ("football_players", "medical_records", "social_stats")]
    pipeline.run_all_stages(spark, *sources, tables.load(spark, small, "session_store"), labels, stored, scratch)
    want = [(r["session_id"], r["expert_label"], r["predicted_stars"])
            for r in labels.join(rated.select("session_id", "predicted_stars"), "session_id").orderBy("player_id").collect()]
    pairs = spark.read.parquet(f"{scratch}/evaluation_buffer").orderBy("seq").collect()
    assert [(r["session_id"], r["expert_label"], r["classifier_label"]) for r in pairs] == want and len(want) > 20
    streak = longest = 0
    for _, expert, classifier in want:
        streak = streak + 1 if expert != classifier else 0
        longest = max(longest, streak)
    report = spark.read.json(f"{scratch}/evaluation/evaluation_report").first()
    errors = sum(expert != classifier for _, expert, classifier in want)
    assert errors and (report["num_sessions"], report["total_errors"], report["max_consecutive_errors"]) == (len(want), errors, longest)
    assert report["accepted"] == (errors <= 5 and longest <= 3)


def test_messages_are_written_as_documents_that_ingestion_accepts(spark, small, scratch):
    merged = merge.merge_players(*[tables.load(spark, small, t) for t in ("football_players", "medical_records", "social_stats")])
    written = stages.write_messages(merged, f"{scratch}/messages")
    lines = [line for name in os.listdir(f"{scratch}/messages") if name.endswith(".txt")
             for line in open(f"{scratch}/messages/{name}", encoding="utf-8")]
    players = {json.loads(line)["player_id"] for line in lines}
    assert len(lines) == len(players) == merged.count() and {r["player_id"] for r in written.collect()} == players
    assert all(json.loads(line).keys() == {"player_id", "football", "medical", "social"} for line in lines)
    arrived = written.select(F.col("player_id").alias("msg_id"), F.col("message").alias("body"), F.localtimestamp().alias("received_at"))
    assert messages.accepted_inputs(arrived).count() == len(players)


def test_the_validation_report_names_the_best_candidate(spark, small, monkeypatch, scratch):
    monkeypatch.setattr(q, "run_folder", lambda spark, job: f"{scratch}/{job}")
    rows = q.validate_candidates(spark, small).collect()
    report = spark.read.json(f"{scratch}/validate_candidates/validation_report").first()
    assert report["best_model"]["model_name"] == min(rows, key=lambda r: (r["validation_error"], r["model_name"]))["model_name"]
    assert [m["model_name"] for m in report["top_models"]] == ["model_1", "model_2"] and report["num_validation_samples"] > 0


def test_run_all_stages_writes_every_stage(spark, small):
    got = q.run_all_stages(spark, small)
    out = os.path.dirname(os.path.dirname(os.path.dirname(got.inputFiles()[0].removeprefix("file:"))))
    for part in ("prepared_sessions", "history", "segregation/balancing_report", "segregation/coverage_report",
                 "segregation/learning_sets", "development/training_report", "development/validation_report",
                 "development/testing_report", "development/selected_model", "evaluation_buffer",
                 "evaluation/evaluation_report", "production/predictions"):
        assert os.path.isdir(f"{out}/{part}"), part
    stored = spark.read.parquet(f"{small}/session_store.parquet")
    new = spark.read.parquet(f"{out}/history")
    assert new.count() == got.count()
    assert new.agg(F.min("seq")).first()[0] > stored.agg(F.max("seq")).first()[0]


def test_segregation_stage_writes_both_reports(spark, sf, scratch):
    from starsmith.operators import quality
    from starsmith.plans import stages
    from starsmith.sources import tables
    history = tables.load(spark, sf, "session_store")
    sets = stages.segregate(spark, history, scratch)
    assert sets.count() == history.count()
    balance = spark.read.schema("balanced boolean, tolerance double, distribution map<string,bigint>, "
                                "average double, details string").json(f"{scratch}/balancing_report")
    assert rows_of_spark(balance) == rows_of_spark(quality.class_balance(history))
    coverage = spark.read.schema("all_features_covered boolean, features map<string,struct<covered:boolean,"
                                 "min:double,max:double,unique_values:bigint>>").json(f"{scratch}/coverage_report")
    assert rows_of_spark(coverage) == rows_of_spark(quality.coverage_report(history))


def test_evaluation_after_a_clear_covers_only_new_pairs(spark, small, scratch):
    from starsmith.plans import stages
    from starsmith.sources import history as hist
    from starsmith.sources import schemas, tables
    sessions = tables.load(spark, small, "session_store")
    labels = tables.load(spark, small, "expert_labels")
    buffer_path = f"{scratch}/buffer"
    first = stages.evaluate(spark, buffer_path, sessions, labels, f"{scratch}/e1").first()
    hist.clear(spark, buffer_path, schemas.LABEL_BUFFER)
    fresh = sessions.where(F.col("seq") % 2 == 0)
    second = stages.evaluate(spark, buffer_path, fresh, labels, f"{scratch}/e2").first()
    from starsmith.operators import evaluation
    want = evaluation.acceptance_report(evaluation.build_label_pairs(fresh, labels)).first()
    assert first["num_sessions"] > second["num_sessions"]
    assert (second["num_sessions"], second["total_errors"], second["max_consecutive_errors"]) == (
        want["num_sessions"], want["total_errors"], want["max_consecutive_errors"])


@pytest.mark.parametrize("seed, n", [("0", 7), ("spring-2024", 3), ("x", 100000)])
def test_sample_players_against_brute_force(spark, small, seed, n):
    import hashlib
    import pyarrow.parquet as pq
    ids = set()
    for t in ("football_players", "medical_records", "social_stats"):
        ids |= set(pq.read_table(f"{small}/{t}.parquet", columns=["player_id"]).column(0).to_pylist())
    ranked = sorted(ids, key=lambda p: (hashlib.md5(f"{seed}:{p}".encode()).hexdigest(), p))[:n]
    got = q.sample_players(spark, small, n=n, seed=seed).orderBy("sample_rank").collect()
    assert [(r["player_id"], r["sample_rank"]) for r in got] == [(p, i + 1) for i, p in enumerate(ranked)]


@pytest.mark.parametrize("feature", ["social_influence_score", "injuries_impact_score"])
def test_feature_coverage_of_each_feature(spark, sf, feature):
    from starsmith.operators import quality
    from starsmith.sources import tables
    con = duck(sf)
    lo, hi, n = con.execute(f"SELECT min({feature}), max({feature}), count(DISTINCT {feature}) FROM session_store").fetchone()
    row = quality.feature_coverage(tables.load(spark, sf, "session_store"), feature).first()
    assert (row["feature"], row["min"], row["max"], row["unique_values"]) == (feature, lo, hi, n)
    assert row["covered"] == (n > 1 and lo != hi)


def test_jobs_without_sql_on_the_odd_tables(spark, data_dir):
    d = f"{data_dir}/odd"
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    players = q.player_key_union(spark, d).count()
    history = spark.read.parquet(f"{d}/session_store.parquet").count()
    buffer = spark.read.parquet(f"{d}/label_buffer.parquet").count()
    assert q.build_messages(spark, d).count() == players
    assert q.run_all_stages(spark, d).count() == players
    assert q.append_sessions(spark, d).count() == history + q.prepare_sessions(spark, d).count()
    assert q.append_label_pairs(spark, d).count() == buffer + q.build_label_pairs(spark, d).count()
    assert q.classify_with_model(spark, d).count() == history
    assert q.approx_feature_coverage(spark, d).count() == 3
    assert q.validate_candidates(spark, d).count() == 2


def test_sample_of_an_empty_population_or_of_none(spark, small):
    from starsmith.operators import merge
    empty = spark.createDataFrame([], "player_id bigint")
    assert merge.sample_players(empty, n=3).count() == 0
    assert q.sample_players(spark, small, n=0).count() == 0


def test_upsert_latency_counts_what_later_files_hold(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    files = tables.load(spark, d, "source_files")
    records = {s: [(r["src_ord"] >> csv.RECORD_BITS, r["player_id"]) for r in frame.select("src_ord", "player_id").collect()]
               for s, frame in zip(merge.SOURCES, csv.parse_sources(files))}
    want = sorted((f["file_id"], s, sum(i > f["file_id"] for i, _ in rows), len({p for i, p in rows if i > f["file_id"]}))
                  for f in files.collect() for s, rows in records.items())
    assert sorted(tuple(r) for r in q.stream_upsert_latency(spark, d).collect()) == want


def test_expert_labels_are_learned(spark, data_dir):
    report = q.learn_expert_labels(spark, f"{data_dir}/sf0.1").first()
    n = q.build_label_pairs(spark, f"{data_dir}/sf0.1").count()
    assert report["num_training_samples"] == int(n * 0.7)
    assert report["num_training_samples"] + report["num_validation_samples"] + report["num_test_samples"] == n
    assert report["model_error"] < min(report["formula_error"], report["majority_error"])
