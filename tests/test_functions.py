"""Rounding, banding, clamping and zero-filling expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starsmith.functions import band, clamp_score, raw_score, round2, star_label, zero_fill


def _one(spark, expr, value, kind="double"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("value, want", [
    (2.675, 2.67), (0.125, 0.12), (0.005, 0.01), (19.996, 20.0), (1.005, 1.0), (-2.675, -2.67),
    (0.0, 0.0), (123456789.125, 123456789.12), (1e-9, 0.0),
])
def test_round2_rounds_the_exact_binary_value(spark, value, want):
    assert _one(spark, round2, value) == want
    assert _one(spark, round2, value) == round(value, 2)


def test_round2_keeps_nan_infinities_and_null(spark):
    assert math.isnan(_one(spark, round2, float("nan")))
    assert _one(spark, round2, float("inf")) == float("inf")
    assert _one(spark, round2, None) is None


def test_round2_agrees_with_python_on_many_values(spark):
    # Values near two-decimal ties, where decimal-text rounding differs.
    values = [i / 1000 + 0.0005 for i in range(-3000, 3000)] + [i * 0.005 for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["y"] for r in df.select(round2("x").alias("y")).collect()]
    assert got == [round(v, 2) for v in values]


@pytest.mark.parametrize("value, want", [
    (-5.0, 1), (0.0, 1), (19.999, 1), (20.0, 2), (39.99, 2), (40.0, 3), (60.0, 4), (79.99, 4), (80.0, 5),
    (150.0, 5), (float("nan"), 5), (None, None),
])
def test_band(spark, value, want):
    assert _one(spark, band, value) == want


def test_star_label_fails_on_null(spark):
    assert _one(spark, star_label, 20.0) == "2_star"
    with pytest.raises(Exception, match="skill_overall is null"):
        _one(spark, star_label, None)


@pytest.mark.parametrize("value, want", [(float("nan"), 0.0), (-3.0, 0.0), (150.0, 100.0), (42.5, 42.5)])
def test_clamp(spark, value, want):
    assert _one(spark, clamp_score, value) == want


def test_zero_fill(spark):
    assert _one(spark, zero_fill, float("nan")) == 0.0
    assert _one(spark, zero_fill, None) == 0.0
    assert _one(spark, zero_fill, 7, "bigint") == 7.0


def test_raw_score_matches_the_formula_bit_for_bit(spark):
    rows = [(79.0, 1234.5, 55.3), (10.01, 0.0, 999.9), (None, 3.0, None)]
    df = spark.createDataFrame(rows, "s double, so double, i double")
    got = [r["y"] for r in df.select(raw_score("s", "so", "i").alias("y")).collect()]
    want = [0.6 * (s or 0.0) + 0.3 * (so or 0.0) / 1000 - 0.1 * (i or 0.0) / 100 for s, so, i in rows]
    assert got == want


def test_wall_clock_times_ignore_the_session_time_zone(spark):
    import datetime as dt
    from starsmith.functions.time import wall_clock_digits, wall_clock_micros
    from starsmith.operators.messages import session_id
    # 02:30 does not exist in Los Angeles on 2024-03-10; 01:30 happens twice on 2024-11-03.
    times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 15), dt.datetime(2024, 11, 3, 1, 30),
             dt.datetime(2024, 11, 3, 1, 45, 59, 999999)]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        rows = df.select(session_id(F.lit(7), F.col("t")).alias("sid"), wall_clock_digits(F.col("t")).alias("d"),
                         wall_clock_micros(F.col("t")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["d"] for r in rows] == [t.strftime("%Y%m%d%H%M%S") for t in times]
    assert rows[0]["sid"] == "raw-session-7-20240310023000"
    epoch = dt.datetime(1970, 1, 1)
    assert [r["m"] for r in rows] == [(t - epoch) // dt.timedelta(microseconds=1) for t in times]


def test_session_time_of_rated_players_ignores_time_zones(spark, data_dir):
    from starsmith.plans import queries as q
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ids = [r["session_id"] for r in q.rate_all_players(spark, f"{data_dir}/sf0.001").limit(5).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ids and all(i.endswith("-20240101000000") for i in ids)
