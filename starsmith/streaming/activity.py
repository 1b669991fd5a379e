"""Message activity over time, from messages that may arrive days late.

Messages are counted in time slots by a streaming aggregation without a watermark, so
no message is ever too late.  After each batch, the slots that it changed are written with
their new totals, and readers take the latest row of each slot.  A replayed batch replaces
its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsmith.functions.json import with_message_checks
from starsmith.functions.time import wall_clock_micros
from starsmith.sources import schemas
from starsmith.streaming import sinks
from starsmith.streaming.jobs import run

HOURS, SLOTS = "hours", "slots"
HOUR_SCHEMA = schemas._struct("sent_hour timestamp_ntz, accepted bigint, rejected bigint")
SLOT_SCHEMA = schemas._struct("player_id bigint, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz, messages bigint")
HOUR = 3600


def _latest(spark: SparkSession, path: str, schema, *keys: str) -> DataFrame:
    """The newest totals of each slot."""
    totals = [c for c in schema.fieldNames() if c not in keys]
    newest = sinks.read_batches(spark, path, schema).groupBy(*keys).agg(F.max_by(F.struct(*totals), sinks.BATCH).alias("newest"))
    return newest.select(*keys, "newest.*")


def _checked(messages: DataFrame) -> DataFrame:
    """One row per message id, with the reason for which ingestion rejects it, if any."""
    return with_message_checks(messages.dropDuplicates(["msg_id"]))


def hour_of(at: Column) -> Column:
    """The full hour of a wall-clock time."""
    return at - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.date_part(F.lit("SECOND"), at))


def messages_per_hour_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count accepted and rejected messages by the hour in which they were sent."""
    accepted = F.col("reason").isNull()
    counts = _checked(messages).groupBy(hour_of(F.col("sent_at")).alias("sent_hour")).agg(
        F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("rejected"))
    return run(counts, lambda batch, i: sinks.write_batch(batch, f"{out}/{HOURS}", i), checkpoint, trigger, mode="update")


def read_messages_per_hour(spark: SparkSession, out: str) -> DataFrame:
    return _latest(spark, f"{out}/{HOURS}", HOUR_SCHEMA, "sent_hour")


def message_bursts_stream(messages: DataFrame, out: str, checkpoint: str, gap: int = HOUR, trigger: dict | None = None) -> StreamingQuery:
    """Keep each player's accepted messages in slots as long as ``gap`` seconds, for ``read_message_bursts``.

    Messages of one slot always belong to one burst, so a slot only needs its first and last time.
    """
    at = F.coalesce("sent_at", "received_at")
    rows = _checked(messages).where(F.col("reason").isNull()).select(
        F.col("body_player_id").alias("player_id"), F.floor(wall_clock_micros(at) / (gap * 1_000_000)).alias("slot"), at.alias("at"))
    slots = rows.groupBy("player_id", "slot").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("messages"))
    return run(slots, lambda batch, i: sinks.write_batch(batch, f"{out}/{SLOTS}", i), checkpoint, trigger, mode="update")


def read_message_bursts(spark: SparkSession, out: str, gap: int = HOUR) -> DataFrame:
    """Each player's bursts: messages with less than ``gap`` seconds between neighbours.

    A player has one row per slot here, however many messages it holds.
    """
    order = Window.partitionBy("player_id").orderBy("slot")
    quiet = wall_clock_micros(F.col("first_at")) - wall_clock_micros(F.lag("last_at").over(order))
    slots = _latest(spark, f"{out}/{SLOTS}", SLOT_SCHEMA, "player_id", "slot")
    slots = slots.withColumn("opens", F.coalesce(quiet >= gap * 1_000_000, F.lit(True))).withColumn("burst", F.count_if("opens").over(order))
    return slots.groupBy("player_id", "burst").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("messages").alias("messages")).drop("burst")
