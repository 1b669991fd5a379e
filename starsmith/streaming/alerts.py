"""Alerts when the classifier keeps erring on one player.

After each batch the streaks that are still open are written as a small table of their own.
The next batch, or a restarted job, continues them from there, so an alert
comes with the pair that causes it and only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsmith.functions.errors import is_error
from starsmith.operators import evaluation
from starsmith.sources import schemas
from starsmith.streaming import sinks
from starsmith.streaming.jobs import run

ALERTS, RUNS, OPEN = "alerts", "player_error_runs", "open_streaks"
ALERT_SCHEMA = schemas._struct("alert_seq bigint, player_id bigint, session_id string, first_seq bigint")
OPEN_SCHEMA = schemas._struct("player_id bigint, open_seq bigint, open_length bigint")


def error_streak_stream(spark: SparkSession, buffer_stream: DataFrame, out: str, checkpoint: str,
                        max_consecutive_errors_threshold: int = evaluation.MAX_CONSECUTIVE_ERRORS,
                        trigger: dict | None = None, width: int = evaluation.SLICE) -> StreamingQuery:
    """Raise an alert for each player's streak of errors once it is longer than the threshold.

    Label pairs must arrive in ``seq`` order from batch to batch; inside a batch any order is fine.
    """
    alarming = max_consecutive_errors_threshold + 1

    def process(batch: DataFrame, batch_id: int) -> None:
        found = evaluation.player_error_runs(batch, alarming, width)
        sinks.write_batch(found, f"{out}/{RUNS}", batch_id)
        runs = sinks.read_batch(spark, f"{out}/{RUNS}", found.schema, batch_id)
        before = sinks.read_batch(spark, f"{out}/{OPEN}", OPEN_SCHEMA, batch_id - 1)
        # Only errors before a player's first correct pair continue an earlier streak.
        earlier = F.when(F.col("run") == 0, F.col("open_length"))
        continued = runs.join(before, "player_id", "left").select(
            "player_id", "run", "first_errors", (F.col("run_length") + F.coalesce(earlier, F.lit(0))).alias("open_length"),
            F.coalesce(F.when(F.col("run") == 0, F.col("open_seq")), F.col("first_seq")).alias("open_seq"),
            (alarming - F.coalesce(earlier, F.lit(0))).alias("place"))
        alarm = F.get(F.filter("first_errors", lambda e: e["place"] == F.col("place")), 0)
        raised = continued.withColumn("at", alarm).where("at is not null")
        sinks.write_batch(raised.select(F.col("at.seq").alias("alert_seq"), "player_id", "at.session_id", F.col("open_seq").alias("first_seq")),
                          f"{out}/{ALERTS}", batch_id)
        correct = batch.groupBy("player_id").agg(F.count_if(~is_error()).alias("run"))
        last = correct.join(continued, ["player_id", "run"]).select(*OPEN_SCHEMA.fieldNames())
        untouched = before.join(correct, "player_id", "left_anti").select(*OPEN_SCHEMA.fieldNames())
        sinks.write_batch(last.union(untouched), f"{out}/{OPEN}", batch_id)

    return run(buffer_stream, process, checkpoint, trigger)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out}/{ALERTS}", ALERT_SCHEMA).drop(sinks.BATCH)
