"""Reports over the session history: latest sessions, repeats and id collisions.

Two stored rows are the same session when ``session_id``, ``player_id`` and the
three features are equal.  All reports are grouped aggregations, combined
map-side, so a player or session stored very often costs one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.sources.schemas import FEATURE_NAMES

SESSION_IDENTITY = ("session_id", "player_id", *FEATURE_NAMES)
HISTORY_COLUMNS = ("seq", "session_id", "player_id", *FEATURE_NAMES, "stored_at")


def latest_session_per_player(history: DataFrame) -> DataFrame:
    """Each player's row with the greatest ``seq``, all columns unchanged."""
    rest = [c for c in HISTORY_COLUMNS if c != "player_id"]
    return history.groupBy("player_id").agg(
        F.max_by(F.struct(*rest), F.col("seq")).alias("_s")
    ).select("player_id", *[F.col(f"_s.{c}").alias(c) for c in rest])


def history_duplicates(history: DataFrame) -> DataFrame:
    """Sessions stored more than once: number of copies, first and last ``seq``."""
    return (
        history.groupBy(*SESSION_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("copies") > 1)
    )


def session_id_collisions(history: DataFrame) -> DataFrame:
    """Session ids naming more than one distinct session, with version and row counts."""
    versions = history.groupBy(*SESSION_IDENTITY).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        versions.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_rows").cast("bigint").alias("rows"))
        .where(F.col("versions") > 1)
    )
