"""Balance and coverage reports, including empty input and empty classes."""

from __future__ import annotations

import pytest

from starsmith.operators import quality, splits

SCHEMA = ("seq bigint, session_id string, player_id bigint, skill_overall double, "
          "social_influence_score double, injuries_impact_score double")


def test_empty_history_reports(spark):
    empty = spark.createDataFrame([], SCHEMA)
    balance = quality.class_balance(empty).first()
    assert balance["balanced"] is False and balance["average"] == 0.0
    assert balance["details"] == "No data available"
    assert balance["distribution"] == {label: 0 for label in quality.LABELS}
    cov = quality.coverage_report(empty).first()
    assert cov["all_features_covered"] is False
    for stats in cov["features"].values():
        assert (stats["covered"], stats["min"], stats["max"], stats["unique_values"]) == (False, None, None, 0)
    dist = {r["label"]: r["sessions"] for r in quality.class_distribution(empty).collect()}
    assert dist == {label: 0 for label in quality.LABELS}
    assert [tuple(r) for r in splits.learning_set_sizes(splits.split_learning_sets(empty)).collect()] == [(0, 0, 0)]
    by_split = quality.coverage_by_split(spark, splits.labeled_learning_sets(empty))
    assert by_split.count() == 9


def test_balance_within_tolerance(spark):
    rows = [(i, "s", 1, 10.0 + 20.0 * (i % 5), 1.0, 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert quality.class_balance(df).first()["balanced"] is True
    # Five more 1-star rows: counts 25, 20, 20, 20, 20 around an average of 21.
    extra = [(1000 + i, "s", 1, 5.0, 1.0, 1.0) for i in range(5)]
    skewed = df.union(spark.createDataFrame(extra, SCHEMA))
    assert quality.class_balance(skewed, tolerance=0.05).first()["balanced"] is False
    assert quality.class_balance(skewed, tolerance=0.5).first()["balanced"] is True


def test_coverage_of_single_value_and_signed_zero(spark):
    rows = [(1, "s", 1, 0.0, 5.0, 1.0), (2, "s", 1, -0.0, 5.0, 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = quality.coverage_report(df).first()["features"]
    assert got["skill_overall"]["unique_values"] == 1 and got["skill_overall"]["covered"] is False
    assert got["social_influence_score"]["covered"] is False
    assert got["injuries_impact_score"]["covered"] is True


def test_unknown_feature_is_rejected(spark):
    with pytest.raises(ValueError):
        quality.feature_coverage(spark.createDataFrame([], SCHEMA), "overall")


def test_approx_coverage_is_close(spark):
    rows = [(i, "s", 1, float(i % 3000), 7.0, float(i % 2)) for i in range(20000)]
    got = {r["feature"]: r for r in quality.approx_feature_coverage(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert abs(got["skill_overall"]["unique_values"] - 3000) <= 150
    assert got["social_influence_score"]["unique_values"] == 1
    assert got["social_influence_score"]["covered"] is False
    assert got["injuries_impact_score"]["unique_values"] == 2


def test_reports_per_split_keep_empty_sets(spark):
    # Two rows: one training row, an empty validation set and one test row.
    rows = [(1, "s", 1, 10.0, 5.0, 1.0), (2, "s", 1, 90.0, 5.0, 2.0)]
    sets = splits.labeled_learning_sets(spark.createDataFrame(rows, SCHEMA))
    balance = {r["split"]: r for r in quality.class_balance_by_split(spark, sets).collect()}
    assert set(balance) == {"training", "validation", "test"}
    empty = balance["validation"]
    assert [empty[f"star_{i}"] for i in range(1, 6)] == [0] * 5
    assert (empty["average"], empty["balanced"]) == (0.0, False)
    assert balance["training"]["star_1"] == 1 and balance["test"]["star_5"] == 1
    coverage = {(r["split"], r["feature"]): r for r in quality.coverage_by_split(spark, sets).collect()}
    assert len(coverage) == 9
    for feature in ("skill_overall", "social_influence_score", "injuries_impact_score"):
        row = coverage[("validation", feature)]
        assert (row["covered"], row["min"], row["max"], row["unique_values"]) == (False, None, None, 0)
    assert coverage[("training", "skill_overall")]["unique_values"] == 1
