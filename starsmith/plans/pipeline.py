"""All seven stages over all players as one batch job.

Sources are merged by player, each player becomes a prepared session at one
session time, the sessions are appended to the history, the history is
segregated into learning sets, models are developed and the best one is
selected, every player's session is scored, and the new sessions that experts
labelled are paired, appended to the evaluation buffer and judged.  Every stage
writes its outputs under ``out`` and the next stage reads them back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators import features, merge, messages, scoring
from starsmith.plans import stages
from starsmith.sources import history as hist
from starsmith.sources import schemas

DEFAULT_SESSION_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)


def player_sessions(merged: DataFrame, session_time: dt.datetime = DEFAULT_SESSION_TIME,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One prepared session per merged player, created at ``session_time``.

    Columns named in ``keep`` are carried along after the features.
    """
    # From text, so neither the Python nor the session time zone moves the wall-clock time.
    at = F.lit(session_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return merged.select(
        "player_id",
        messages.session_id(F.col("player_id"), at).alias("session_id"),
        *features.feature_columns(F.col("football"), F.col("medical"), F.col("social")),
        *keep,
    )


def rate_players(merged: DataFrame, session_time: dt.datetime = DEFAULT_SESSION_TIME,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Every merged player's session, features, reported score and stars."""
    return player_sessions(merged, session_time, keep).select(
        "*", scoring.predicted_overall_score(), scoring.predicted_stars()
    )


def run_all_stages(spark: SparkSession, football: DataFrame, medical: DataFrame, social: DataFrame,
                   session_store: DataFrame, expert_labels: DataFrame, label_buffer: DataFrame, out: str,
                   session_time: dt.datetime = DEFAULT_SESSION_TIME) -> DataFrame:
    """Run the whole pipeline; returns one prediction row per player.

    ``session_store`` and ``label_buffer`` are the stored history and buffer.
    They are read, never copied or rewritten: new sessions and label pairs are
    appended under ``out`` with ``seq`` values above the stored ones.
    """
    merged = merge.merge_players(football, medical, social, fields=features.FEATURE_FIELDS)
    sessions = stages.write_table(player_sessions(merged, session_time), f"{out}/prepared_sessions")
    history_path, buffer_path = f"{out}/history", f"{out}/evaluation_buffer"
    # New sessions join the history in player order.
    history = hist.append(
        spark, history_path, schemas.SESSION_STORE, sessions, ["player_id"], stamp_column="stored_at", base=session_store,
    )
    learning_sets = stages.segregate(spark, history, f"{out}/segregation")
    dev = stages.develop(spark, learning_sets, f"{out}/development")
    model = spark.createDataFrame([(dev.best_model,)], "model_name string")
    # The sessions of this run are the rows written under history_path.
    new_sessions = hist.read_history(spark, history_path, schemas.SESSION_STORE)
    stages.evaluate(spark, buffer_path, new_sessions, expert_labels, f"{out}/evaluation", base_buffer=label_buffer)
    predictions = scoring.attach_model(sessions, model).select(
        "player_id", "session_id", "model_name", scoring.predicted_overall_score(), scoring.predicted_stars()
    )
    return stages.write_table(predictions, f"{out}/production/predictions")
