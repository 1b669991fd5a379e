"""The three features of a player: skill, social influence and injury impact.

All inputs are zero-filled (absent source, absent field, null or NaN count as 0)
and combined in double precision in the written order, so results match the
formulas bit for bit.  Prepared sessions carry the features rounded to two
places; later stages only ever see the rounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.numeric import round2, zero_fill

SKILL_INPUTS = ("shooting", "passing", "dribbling", "defending", "physic")
SOCIAL_INPUTS = ("number_of_likes", "number_of_followers")
INJURY_INPUTS = ("days_missed", "games_missed")

# Weights of the social and injury features.
FOLLOWERS_WEIGHT, LIKES_WEIGHT = 0.7, 0.3
GAMES_WEIGHT, DAYS_WEIGHT = 0.7, 0.3


def skill_overall(shooting: Column, passing: Column, dribbling: Column, defending: Column, physic: Column) -> Column:
    """Mean of the five ratings with the divisor fixed at 5; gaps count as 0."""
    total = zero_fill(shooting) + zero_fill(passing) + zero_fill(dribbling) + zero_fill(defending) + zero_fill(physic)
    return total / F.lit(5.0)


def social_influence_score(likes: Column, followers: Column) -> Column:
    """``0.7 * followers + 0.3 * likes``, not normalised; gaps count as 0."""
    return F.lit(FOLLOWERS_WEIGHT) * zero_fill(followers) + F.lit(LIKES_WEIGHT) * zero_fill(likes)


def injuries_impact_score(days: Column, games: Column) -> Column:
    """``0.7 * games_missed + 0.3 * days_missed``, not normalised; gaps count as 0."""
    return F.lit(GAMES_WEIGHT) * zero_fill(games) + F.lit(DAYS_WEIGHT) * zero_fill(days)


# Record fields the features read, per source.
FEATURE_FIELDS = {"football": SKILL_INPUTS, "medical": INJURY_INPUTS, "social": SOCIAL_INPUTS}


def feature_columns(football: Column, medical: Column, social: Column, rounded: bool = True) -> list[Column]:
    """The three feature columns from the three (nullable) record structs."""
    skill = skill_overall(*[football.getField(c) for c in SKILL_INPUTS])
    influence = social_influence_score(social.getField("number_of_likes"), social.getField("number_of_followers"))
    injuries = injuries_impact_score(medical.getField("days_missed"), medical.getField("games_missed"))
    if rounded:
        skill, influence, injuries = round2(skill), round2(influence), round2(injuries)
    return [
        skill.alias("skill_overall"),
        influence.alias("social_influence_score"),
        injuries.alias("injuries_impact_score"),
    ]


def player_features(merged: DataFrame) -> DataFrame:
    """One row per merged player with the three rounded features."""
    return merged.select(
        "player_id", *feature_columns(F.col("football"), F.col("medical"), F.col("social"))
    )


def input_columns(football: Column, medical: Column, social: Column) -> list[Column]:
    """The nine zero-filled numeric inputs of the features, as doubles."""
    cols = [zero_fill(football.getField(c)).alias(c) for c in SKILL_INPUTS]
    cols += [zero_fill(social.getField(c)).alias(c) for c in SOCIAL_INPUTS]
    cols += [zero_fill(medical.getField(c)).alias(c) for c in INJURY_INPUTS]
    return cols
