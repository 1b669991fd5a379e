"""What arrived while the classifier erred."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.functions.time import wall_clock_micros
from starsmith.operators import evaluation

# Runs and messages meet in slots of this many minutes.
SLOT_MINUTES = 60


def messages_during_errors(pairs: DataFrame, messages: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """The messages received while each run of label errors lasted, one row per run and message.

    ``pairs`` are label pairs with ``seq`` and ``buffered_at``; ``messages`` have ``msg_id`` and
    ``received_at``.  A run lasts from its first to its last ``buffered_at``, both included.
    Time is cut into slots, and a run is copied to each slot that it touches.  Messages then
    only meet the runs of their own slot, and Spark can split a busy one.
    """
    width = slot_minutes * 60_000_000
    runs = evaluation.timed_error_runs(pairs)
    slot = {c: F.floor(wall_clock_micros(F.col(c)) / width) for c in ("started_at", "ended_at", "received_at")}
    runs = runs.withColumn("slot", F.explode(F.sequence(slot["started_at"], slot["ended_at"])))
    distinct = messages.select("msg_id", "received_at").distinct().withColumn("slot", slot["received_at"])
    return distinct.join(runs, "slot").where(F.col("received_at").between(F.col("started_at"), F.col("ended_at"))).select(
        "first_seq", "run_length", "msg_id", "received_at")
