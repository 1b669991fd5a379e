"""Production scoring: the fixed rating formula, stars and the selected model's name.

``raw = 0.6*skill + 0.3*social/1000 - 0.1*injuries/100`` is clamped to
[0, 100] (NaN as 0).  The reported score is the clamped value rounded to two
places; the stars band the clamped value *before* rounding, so 19.996 is
reported as 20.0 with one star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.functions.numeric import band, clamp_score, raw_score, round2


def clamped_score(skill: str = "skill_overall", social: str = "social_influence_score",
                  injuries: str = "injuries_impact_score"):
    """The clamped, unrounded score of the three feature columns."""
    return clamp_score(raw_score(F.col(skill), F.col(social), F.col(injuries)))


def predicted_overall_score():
    return round2(clamped_score()).alias("predicted_overall_score")


def predicted_stars():
    return band(clamped_score()).alias("predicted_stars")


def predict_score(sessions: DataFrame) -> DataFrame:
    """``seq`` and the reported score of each session."""
    return sessions.select("seq", predicted_overall_score())


def predict_stars(sessions: DataFrame) -> DataFrame:
    """``seq``, reported score and stars of each session."""
    return sessions.select("seq", predicted_overall_score(), predicted_stars())


def selected_model(candidate_runs: DataFrame) -> DataFrame:
    """One row, ``model_name``: in the latest run, the lowest validation error, first on a tie.

    A single global aggregate: the ordering struct puts the greatest ``run_id``
    first, then the smallest ``validation_error``, then the smallest
    ``candidate_ord``.
    """
    order = F.struct(-F.col("run_id"), F.col("validation_error"), F.col("candidate_ord"))
    return candidate_runs.agg(F.min_by("model_name", order).alias("model_name"))


def select_best_model(candidate_runs: DataFrame) -> DataFrame:
    """Per run: the candidate with the lowest validation error, the first listed on a tie."""
    order = F.struct("validation_error", "candidate_ord")
    return candidate_runs.groupBy("run_id").agg(
        F.min_by(F.struct("candidate_ord", "model_name", "validation_error"), order).alias("_b")
    ).select("run_id", "_b.candidate_ord", "_b.model_name", "_b.validation_error")


def attach_model(sessions: DataFrame, model: DataFrame) -> DataFrame:
    """Every session with the one-row model frame's ``model_name``.

    ``model`` must hold exactly one row (as ``selected_model`` does), so the
    broadcast is a single row whatever the data size.
    """
    return sessions.crossJoin(F.broadcast(model.select("model_name")))


def score_sessions(sessions: DataFrame, model: DataFrame) -> DataFrame:
    """Predictions for every session: ids, model name, score and stars."""
    return attach_model(sessions, model).select(
        "seq", "player_id", "session_id", "model_name", predicted_overall_score(), predicted_stars()
    )


def label_vs_prediction(sessions: DataFrame) -> DataFrame:
    """Counts of sessions per (skill label stars, predicted stars) pair."""
    return sessions.groupBy(
        band("skill_overall").alias("label_stars"), predicted_stars()
    ).agg(F.count(F.lit(1)).alias("sessions"))


def star_distribution(predictions: DataFrame, spark) -> DataFrame:
    """Five rows, stars 1 to 5, with the number of predictions of each (0 when none)."""
    counts = predictions.agg(*[F.count_if(F.col("predicted_stars") == i).alias(f"s{i}") for i in range(1, 6)])
    stack = ", ".join(f"{i}, s{i}" for i in range(1, 6))
    return counts.select(F.expr(f"stack(5, {stack}) as (predicted_stars, players)")).select(
        F.col("predicted_stars").cast("int"), F.col("players").cast("bigint")
    )


def league_key(league_name):
    """League names compared without padding or case: ``upper(trim(name))``."""
    return F.upper(F.trim(league_name))


def league_star_summary(rated: DataFrame) -> DataFrame:
    """Per league: players, average reported score and players per star class.

    ``rated`` holds one row per player with ``league``, ``predicted_overall_score``
    and ``predicted_stars``.  Players without a league form the null group.
    League vocabularies are small, so partial aggregation leaves a handful of
    rows per task whatever the number of players.
    """
    return rated.groupBy("league").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("predicted_overall_score").alias("avg_predicted_score"),
        *[F.count_if(F.col("predicted_stars") == i).alias(f"star_{i}") for i in range(1, 6)],
    )
