"""Dataset checks over the session history: class balance and feature coverage.

Every check is one global aggregate (partial per task, final on one row), so a
check costs one scan of the history whatever its size.  Reports are built as
expressions on that single row, which keeps the fixed answers for an empty
history (not balanced, not covered) without a separate action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.numeric import band, star_label
from starsmith.operators.splits import SPLITS
from starsmith.sources.schemas import FEATURE_NAMES

LABELS = tuple(f"{i}_star" for i in range(1, 6))
DEFAULT_TOLERANCE = 0.05
NO_DATA = "No data available"
# Relative standard deviation of the approximate distinct count (HyperLogLog++).
APPROX_LOG_BUCKETS = 14


def assign_label(history: DataFrame) -> DataFrame:
    """``seq`` and the star class label of each stored session; a null skill fails."""
    return history.select("seq", star_label("skill_overall").alias("label"))


def _class_counts(skill: Column) -> list[Column]:
    # star_label fails the job on a null skill; band gives the class number.
    labelled = F.when(star_label(skill).isNotNull(), band(skill))
    return [F.count_if(labelled == F.lit(i)).alias(f"star_{i}") for i in range(1, 6)]


def _balance(counts: Sequence[Column], tolerance: float) -> tuple[Column, Column, Column]:
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    average = total.cast("double") / F.lit(5.0)
    within = F.lit(True)
    for c in counts:
        within = within & (F.abs(c.cast("double") - average) <= average * F.lit(tolerance))
    return total, average, (total > F.lit(0)) & within


def class_distribution(history: DataFrame) -> DataFrame:
    """Five rows, ``1_star`` to ``5_star``, with the number of sessions of each."""
    wide = history.agg(*_class_counts(F.col("skill_overall")))
    stack = ", ".join(f"'{label}', star_{i}" for i, label in enumerate(LABELS, start=1))
    return wide.select(F.expr(f"stack(5, {stack}) as (label, sessions)"))


def class_balance(history: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """One-row balance report: verdict, tolerance, distribution, average and details."""
    return balance_from_counts(history.agg(*_class_counts(F.col("skill_overall"))), tolerance)


def class_counts(history: DataFrame) -> DataFrame:
    """One row of the five class counts, ``star_1`` to ``star_5``."""
    return history.agg(*_class_counts(F.col("skill_overall")))


def history_stats(history: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """One row with the class counts and the coverage statistics of the history.

    Both reports of the segregation stage come from this one aggregate, so
    the history is scanned once for them.
    """
    return history.agg(*_class_counts(F.col("skill_overall")), *[a for f in features for a in _coverage_aggs(f)])


def balance_from_counts(wide: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """The balance report of a one-row frame of class counts ``star_1`` to ``star_5``."""
    counts = [F.col(f"star_{i}") for i in range(1, 6)]
    total, average, balanced = _balance(counts, tolerance)
    distribution = F.create_map(*[x for label, c in zip(LABELS, counts) for x in (F.lit(label), c)])
    return wide.select(
        balanced.alias("balanced"),
        F.lit(float(tolerance)).alias("tolerance"),
        distribution.alias("distribution"),
        F.when(total > 0, average).otherwise(F.lit(0.0)).alias("average"),
        F.when(total == 0, F.lit(NO_DATA)).alias("details"),
    )


def _coverage_aggs(feature: str, exact: bool = True) -> list[Column]:
    v = F.col(feature)
    distinct = F.count_distinct(v) if exact else F.hll_sketch_estimate(F.hll_sketch_agg(F.when(v.isNotNull(), F.xxhash64(v)), APPROX_LOG_BUCKETS))
    return [
        F.min(v).alias(f"{feature}__min"),
        F.max(v).alias(f"{feature}__max"),
        distinct.cast("bigint").alias(f"{feature}__unique"),
    ]


def _coverage_struct(feature: str, exact: bool = True) -> Column:
    lo, hi, unique = (F.col(f"{feature}__{k}") for k in ("min", "max", "unique"))
    enough = unique > 1 if exact else F.lit(True)
    covered = F.coalesce(enough & (lo != hi), F.lit(False))
    return F.struct(
        covered.alias("covered"), lo.alias("min"), hi.alias("max"), unique.alias("unique_values")
    )


def feature_coverage(history: DataFrame, feature: str = "skill_overall") -> DataFrame:
    """Range, exact distinct count and coverage verdict of one feature."""
    if feature not in FEATURE_NAMES:
        raise ValueError(f"unknown feature {feature!r}; expected one of {FEATURE_NAMES}")
    s = _coverage_struct(feature)
    return history.agg(*_coverage_aggs(feature)).select(
        F.lit(feature).alias("feature"), s["covered"].alias("covered"), s["min"].alias("min"),
        s["max"].alias("max"), s["unique_values"].alias("unique_values"),
    )


def coverage_report(history: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """One row: whether every feature is covered, and the statistics per feature."""
    aggs = [a for f in features for a in _coverage_aggs(f)]
    return coverage_from_stats(history.agg(*aggs), features)


def coverage_from_stats(stats: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """The coverage report of a one-row frame of ``<feature>__min``, ``__max`` and ``__unique``."""
    structs = [_coverage_struct(f) for f in features]
    every = F.lit(True)
    for s in structs:
        every = every & s["covered"]
    return stats.select(
        every.alias("all_features_covered"),
        F.create_map(*[x for f, s in zip(features, structs) for x in (F.lit(f), s)]).alias("features"),
    )


def approx_feature_coverage(history: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Coverage of each feature with a HyperLogLog distinct count, one row per feature.

    Min and max are exact; the distinct count is an estimate from ``2 ** APPROX_LOG_BUCKETS``
    buckets, within about 1%, and exact for zero or one value.
    """
    aggs = [a for f in features for a in _coverage_aggs(f, exact=False)]
    rows = [F.struct(F.lit(f).alias("feature"), *[_coverage_struct(f, exact=False)[k].alias(k)
            for k in ("covered", "min", "max", "unique_values")]) for f in features]
    return history.agg(*aggs).select(F.inline(F.array(*rows)))


def class_balance_by_split(spark: SparkSession, learning_sets: DataFrame,
                           tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Balance per learning set: five class counts, average and verdict, empty sets kept."""
    counts = learning_sets.groupBy("split").agg(*_class_counts(F.col("skill_overall")))
    # At most one row per learning set.
    grid = _splits(spark).join(F.broadcast(counts), "split", "left")
    stars = [F.coalesce(F.col(f"star_{i}"), F.lit(0)).cast("bigint") for i in range(1, 6)]
    _, average, balanced = _balance(stars, tolerance)
    return grid.select(
        "split", *[s.alias(f"star_{i}") for i, s in enumerate(stars, start=1)],
        average.alias("average"), balanced.alias("balanced"),
    )


def coverage_by_split(spark: SparkSession, learning_sets: DataFrame,
                      features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Coverage of each feature inside each learning set: nine rows, empty sets kept."""
    aggs = [a for f in features for a in _coverage_aggs(f)]
    per_split = learning_sets.groupBy("split").agg(*aggs)
    # At most one row per learning set.
    grid = _splits(spark).join(F.broadcast(per_split), "split", "left")
    rows = []
    for f in features:
        unique = F.coalesce(F.col(f"{f}__unique"), F.lit(0)).cast("bigint")
        s = _coverage_struct(f)
        rows.append(F.struct(F.lit(f).alias("feature"), s["covered"].alias("covered"), s["min"].alias("min"),
                             s["max"].alias("max"), unique.alias("unique_values")))
    return grid.select("split", F.inline(F.array(*rows)))


def _splits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")
