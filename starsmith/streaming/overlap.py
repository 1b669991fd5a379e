"""How many players two sources share, kept up to date from sketches while records arrive.

A theta sketch holds a fixed number of hashed ids, however many players it has seen, and
seeing a player again does not change it.  Counts are exact until a sketch is full.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructField, StructType

from starsmith.operators.merge import SOURCES
from starsmith.streaming import sinks
from starsmith.streaming.jobs import run

SKETCHES = "player_sketches"
# A sketch holds two to this power ids: at most 256 kB, and the count of one source is about 0.6% off.
LOG_ENTRIES = 15
SKETCH_SCHEMA = StructType([StructField(source, BinaryType()) for source in SOURCES])


def _sketches_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """One row with the sketch of each source over all batches before ``batch_id``, null if there are none."""
    nothing = {source: F.lit(None).cast("binary") for source in SOURCES}
    return sinks.previous_row(spark, f"{out}/{SKETCHES}", SKETCH_SCHEMA, batch_id, nothing)


def _merged(sketches: DataFrame) -> DataFrame:
    return sketches.agg(*[F.theta_union_agg(source, LOG_ENTRIES).alias(source) for source in SOURCES])


def shared_players_stream(spark: SparkSession, football: DataFrame, medical: DataFrame, social: DataFrame, out: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a sketch of the players of each source, for ``read_shared_players``.

    Each batch adds one row with the sketches of everything so far, so no batch
    reads earlier records and a replayed one replaces its own row.
    """
    ids = [rows.select(F.col("player_id").alias(source)) for source, rows in zip(SOURCES, (football, medical, social))]

    def process(batch: DataFrame, batch_id: int) -> None:
        added = batch.agg(*[F.theta_sketch_agg(source, LOG_ENTRIES).alias(source) for source in SOURCES])
        sinks.write_batch(_merged(_sketches_before(spark, out, batch_id).unionByName(added)), f"{out}/{SKETCHES}", batch_id)

    return run(reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ids), process, checkpoint, trigger)


def read_shared_players(spark: SparkSession, out: str) -> DataFrame:
    """Per pair of sources, about how many players each has and how many both have."""
    last = sinks.last_batch(spark, f"{out}/{SKETCHES}")
    count = F.theta_sketch_estimate
    pairs = F.array(*[
        F.struct(F.lit(a).alias("source"), F.lit(b).alias("other_source"), count(a).alias("source_players"),
                 count(b).alias("other_players"), count(F.theta_intersection(a, b)).alias("shared_players"))
        for a, b in combinations(SOURCES, 2)])
    return _merged(_sketches_before(spark, out, 0 if last is None else last + 1)).select(F.inline(pairs))
