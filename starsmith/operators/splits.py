"""Ordered 70/15/15 split of the history into learning sets.

Rows are cut by their position in ``seq`` order: with ``n`` rows, position ``i``
is training when ``i < floor(n * 0.7)``, validation when ``i < floor(n * 0.85)``
and test otherwise.  The fractions are double literals, as decimal arithmetic
would move the cut points.  Positions come from range partitions (see
``ordering``), so no step sorts the whole history in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.numeric import band
from starsmith.operators.ordering import with_positions

SPLITS = ("training", "validation", "test")
# Columns of the labelled learning sets, in order.
LEARNING_SET_COLUMNS = ("seq", "split", "player_id", "skill_overall", "social_influence_score",
                        "injuries_impact_score", "stars")
TRAINING_FRACTION = 0.7
VALIDATION_END_FRACTION = 0.85
# Keys that one task may sort to find a cut.
SORTED_ROWS = 100_000


def split_of(position: Column, n: Column, training: float = TRAINING_FRACTION,
             validation_end: float = VALIDATION_END_FRACTION) -> Column:
    """Learning set of the row at 0-based ``position`` among ``n`` rows."""
    n_d = n.cast("double")
    return (
        F.when(position < F.floor(n_d * F.lit(training)), F.lit("training"))
        .when(position < F.floor(n_d * F.lit(validation_end)), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def split_learning_sets(history: DataFrame) -> DataFrame:
    """``seq``, learning set and position of every history row."""
    ranked = with_positions(history.select("seq"), ["seq"])
    return ranked.select("seq", split_of(F.col("position"), F.col("total")).alias("split"), "position")


def key_at(history: DataFrame, position: int, n: int, key: str = "seq", rows: int = SORTED_ROWS) -> int:
    """The ``key`` of the row at a 0-based ``position`` among ``n`` rows with distinct keys.

    Approximate quantiles narrow the range around the position until at most ``rows``
    keys are left to sort.  Only the key column is read.
    """
    keys = history.select(F.col(key).alias("key"))
    while n > rows:
        share = position / n
        low, high = keys.agg(F.percentile_approx("key", [max(0.0, share - 1e-3), min(1.0, share + 1e-3)], 10_000)).first()[0]
        below, inside = keys.agg(F.count_if(F.col("key") < low), F.count_if(F.col("key").between(low, high))).first()
        if not below <= position < below + inside or inside == n:
            break
        keys, position, n = keys.where(F.col("key").between(low, high)), position - below, inside
    return keys.orderBy("key").offset(position).limit(1).first()["key"]


def with_split(history: DataFrame) -> DataFrame:
    """The history with each row's learning set in ``split``.

    Only the two keys where the sets are cut are looked up, so the rows are
    labelled where they are read and never shuffled.
    """
    n = history.count()
    split = F.lit("test")
    for name, fraction in (("validation", VALIDATION_END_FRACTION), ("training", TRAINING_FRACTION)):
        if n:
            split = F.when(F.col("seq") < key_at(history, math.floor(n * fraction), n), name).otherwise(split)
    return history.withColumn("split", split)


def labeled_by_cuts(history: DataFrame, validation_from: int, test_from: int) -> DataFrame:
    """The history with set and star class, given the first ``seq`` of the validation and of the test set."""
    split = F.when(F.col("seq") < validation_from, "training").when(F.col("seq") < test_from, "validation").otherwise("test")
    return history.withColumns({"split": split, "stars": band("skill_overall")})


def labeled_learning_sets(history: DataFrame) -> DataFrame:
    """Every history row with its learning set, features and star class."""
    return with_split(history).withColumn("stars", band("skill_overall")).select(*LEARNING_SET_COLUMNS)


def sizes_of(history: DataFrame) -> DataFrame:
    """The row counts of the three sets, from the number of history rows alone."""
    n = F.count(F.lit(1)).cast("double")
    first, second = F.floor(n * TRAINING_FRACTION), F.floor(n * VALIDATION_END_FRACTION)
    return history.agg(first.alias("training"), (second - first).alias("validation"),
                       (F.count(F.lit(1)) - second).alias("test"))


def learning_set_sizes(learning_sets: DataFrame) -> DataFrame:
    """One row with the row counts of the three sets; empty input gives zeros."""
    return learning_sets.agg(
        *[F.count_if(F.col("split") == F.lit(s)).alias(s) for s in SPLITS]
    )
