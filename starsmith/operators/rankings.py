"""Rated players compared with each other: the best of each league, averages by group, and the unbeaten."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.functions.numeric import zero_fill
from starsmith.operators.features import SKILL_INPUTS
from starsmith.session import run_folder

# The strongest rows that others are compared with at a time, in the first round and at most.
FIRST_RIVALS, MOST_RIVALS = 1 << 9, 1 << 15


def compared_name(name: Column) -> Column:
    """A name without case and without Unicode white space at either end."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def best_by_league(rated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` players of each league with the highest scores, ranked from 1.

    ``rated`` has ``player_id``, ``league``, ``predicted_overall_score`` and ``skill_overall``.
    Ties go to the greater skill, then to the smaller id.  Players without a league are in none.
    Spark keeps ``n`` rows per league in every task before the shuffle, so the largest league
    is never sorted in one place.
    """
    order = Window.partitionBy("league_name").orderBy(F.desc("predicted_overall_score"), F.desc("skill_overall"), "player_id")
    leagues = rated.withColumn("league_name", compared_name(F.col("league"))).where("league_name <> ''")
    ranked = leagues.withColumn("league_rank", F.row_number().over(order)).where(F.col("league_rank") <= n)
    return ranked.select("league_name", "league_rank", "player_id", "predicted_overall_score", "skill_overall")


def score_cube(rated: DataFrame) -> DataFrame:
    """Players and average score for every combination of league, nation and foot, with all subtotals.

    ``rated`` has ``predicted_overall_score`` and the three names.  A subtotal has a null name and
    a true flag; a null name with a false flag is the group of players that lack it.
    """
    names = {"league_name": "all_leagues", "nationality_name": "all_nations", "preferred_foot": "all_feet"}
    cube = rated.select("predicted_overall_score", *[compared_name(F.col(c)).alias(c) for c in names]).cube(*names)
    return cube.agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in names.items()],
        F.count(F.lit(1)).alias("players"), F.avg("predicted_overall_score").alias("average_score"),
    ).select(*names, *names.values(), "players", "average_score")


def unbeaten(players: DataFrame, ratings: Sequence[str] = SKILL_INPUTS) -> DataFrame:
    """The rows of ``players`` that no other row exceeds in every one of ``ratings``; nulls and NaN count as 0.

    Instead of comparing all pairs, rows meet the strongest ones first, those with the greatest sum.
    Whoever is nowhere above one of these beats nobody that it does not beat, so it is no
    rival in later rounds.  Few rows are left after the first.  Rivals are sent to
    all tasks, at most ``MOST_RIVALS`` at a time.
    """
    folder, spark, size, turn = run_folder(players.sparkSession, "unbeaten"), players.sparkSession, FIRST_RIVALS, 0

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}_{turn}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}_{turn}")

    left = players.withColumns({c: zero_fill(F.col(c)) for c in ratings})
    rivals = stored(left.select(*ratings).distinct(), "rivals")
    total = reduce(lambda a, b: a + b, [F.col(c) for c in ratings])
    while True:
        strongest = stored(rivals.orderBy(F.desc(total), *ratings).limit(size).toDF(*[f"_{c}" for c in ratings]), "strongest")
        if strongest.isEmpty():
            return left
        beaten = reduce(and_, [F.col(f"_{c}") > F.col(c) for c in ratings])
        nowhere_above = reduce(and_, [F.col(f"_{c}") >= F.col(c) for c in ratings])
        left = stored(left.join(F.broadcast(strongest), beaten, "left_anti"), "left")
        rivals = stored(rivals.join(F.broadcast(strongest), nowhere_above, "left_anti"), "remaining")
        size, turn = min(2 * size, MOST_RIVALS), turn + 1
