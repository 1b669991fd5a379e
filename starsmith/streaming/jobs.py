"""Structured Streaming jobs: the pipeline's stages over records that keep arriving.

Every job reads a streaming frame, does its row-level work in the streaming
plan and writes each micro-batch with ``foreachBatch`` into tables partitioned
by ``batch_id`` (see ``sinks``), so a batch replayed after a failure replaces
its own output.  Progress lives in the checkpoint folder the caller gives; a
restarted job resumes from it without losing or repeating a batch.

Re-delivered messages are dropped by Spark's streaming de-duplication on
``msg_id``: the seen ids live in the state store, partitioned across tasks, so
a re-delivery arriving many batches later still adds nothing.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes
everything available and stops, the form used for catch-up runs and tests.  A
service passes for example ``{"processingTime": "1 minute"}`` and keeps the
returned query running.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from starsmith.operators import evaluation, merge, messages, quality, scoring, splits
from starsmith.plans import stages
from starsmith.sources import csv
from starsmith.sources import history as hist
from starsmith.sources import schemas
from starsmith.sources.json_io import write_json
from starsmith.streaming import sinks

AVAILABLE_NOW = {"availableNow": True}


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, name: str | None = None, mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with ``process`` run on every micro-batch."""
    writer = stream.writeStream.foreachBatch(process).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
        trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Start the stream and, for a trigger that ends by itself, wait until it stops."""
    query = start(stream, process, checkpoint, trigger, mode=mode)
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _distinct_messages(messages_stream: DataFrame) -> DataFrame:
    """One row per ``msg_id`` over the whole stream.

    Every seen id stays in the state store, so a re-delivery is dropped however late it comes.
    """
    return messages_stream.dropDuplicates(["msg_id"])


# Ingestion, preparation and scoring of messages.

INGESTED = "ingested"
PREPARED = "prepared_sessions"
HISTORY = "history"
HISTORY_TOP = "history_top"
PREDICTIONS = "predictions"

_PREPARED_SCHEMA = ("msg_id bigint, session_id string, player_id bigint, skill_overall double, "
                    "social_influence_score double, injuries_impact_score double")
_PREDICTION_SCHEMA = ("msg_id bigint, player_id bigint, session_id string, model_name string, "
                      "predicted_overall_score double, predicted_stars int")


def _ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Write the batch's raw sessions and rejects in one pass; returns the raw sessions as written.

    Both go to one table, divided by ``outcome``, so each message is checked and parsed once and
    nothing is cached.  Later steps read the written sessions.
    """
    sinks.write_batch(messages.ingestion_outcomes(batch), f"{out}/{INGESTED}", batch_id, "outcome")
    return _sessions(sinks.read_batch(spark, f"{out}/{INGESTED}", stages.INGESTED, batch_id))


def _sessions(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("outcome") == messages.ACCEPTED).select(*messages.RAW_SESSION_COLUMNS)


def ingest_stream(spark: SparkSession, messages_stream: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Raw sessions and quarantine under ``out``, one row per distinct message id."""
    def process(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(spark, batch, batch_id, out)

    return run(_distinct_messages(messages_stream), process, checkpoint, trigger)


def read_raw_sessions(spark: SparkSession, out: str) -> DataFrame:
    return _sessions(sinks.read_batches(spark, f"{out}/{INGESTED}", stages.INGESTED))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    ingested = sinks.read_batches(spark, f"{out}/{INGESTED}", stages.INGESTED)
    return ingested.where(F.col("outcome") == messages.REJECTED).select(*messages.QUARANTINE_COLUMNS)


def _append_history(spark: SparkSession, prepared: DataFrame, batch_id: int, out: str) -> None:
    """Append prepared sessions (with ``created_at``) to the streamed history.

    New rows get ``seq`` above every earlier batch's rows, in receive-time then
    message-id order.  The top ``seq`` after each batch is kept in a one-row
    table per batch, so a batch never scans the history to find it.
    """
    top_schema = schemas._struct("top bigint")
    before = sinks.previous_row(spark, f"{out}/{HISTORY_TOP}", top_schema, batch_id, {"top": F.lit(-1).cast("bigint")})
    top = before.first()["top"]
    numbered = hist.number_rows(prepared, top, ["created_at", "msg_id"]).withColumn("stored_at", F.localtimestamp())
    sinks.write_batch(numbered.select(*schemas.SESSION_STORE.fieldNames()), f"{out}/{HISTORY}", batch_id)
    written = sinks.read_batch(spark, f"{out}/{HISTORY}", schemas.SESSION_STORE, batch_id)
    sinks.write_batch(written.agg(F.coalesce(F.max("seq"), F.lit(top)).alias("top")), f"{out}/{HISTORY_TOP}", batch_id)


def prepare_stream(spark: SparkSession, messages_stream: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Ingest, prepare and append every distinct accepted message to the history."""
    def process(batch: DataFrame, batch_id: int) -> None:
        prepared = messages.prepare_sessions(_ingest_batch(spark, batch, batch_id, out), keep=("created_at",))
        sinks.write_batch(prepared, f"{out}/{PREPARED}", batch_id)
        _append_history(spark, sinks.read_batch(spark, f"{out}/{PREPARED}", prepared.schema, batch_id), batch_id, out)

    return run(_distinct_messages(messages_stream), process, checkpoint, trigger)


def read_prepared(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out}/{PREPARED}", schemas._struct(_PREPARED_SCHEMA)).drop(sinks.BATCH)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out}/{HISTORY}", schemas.SESSION_STORE).drop(sinks.BATCH)


def predict_stream(spark: SparkSession, messages_stream: DataFrame, model: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Score every distinct accepted message; ``model`` is a one-row ``model_name`` frame.

    The model row is written once under ``out`` before the stream starts, so
    each batch attaches it with a one-row broadcast instead of re-deriving it.
    """
    model_path = f"{out}/selected_model"
    model.select("model_name").write.mode("overwrite").parquet(model_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        raw = _ingest_batch(spark, batch, batch_id, out)
        chosen = spark.read.schema("model_name string").parquet(model_path)
        prepared = messages.prepare_sessions(raw)
        predictions = scoring.attach_model(prepared, chosen).select(
            "msg_id", "player_id", "session_id", "model_name",
            scoring.predicted_overall_score(), scoring.predicted_stars(),
        )
        sinks.write_batch(predictions, f"{out}/{PREDICTIONS}", batch_id)

    return run(_distinct_messages(messages_stream), process, checkpoint, trigger)


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out}/{PREDICTIONS}", schemas._struct(_PREDICTION_SCHEMA)).drop(
        sinks.BATCH)


# Segregation over a growing history.

LEARNING_SETS = "segregation/learning_sets"
SEG_STATE = "segregation_state"
SEEN_VALUES = "seen_feature_values"
SEGREGATED = "segregated_history"
SLICE_ROWS = "segregated_slices"
CUTS = "segregation_cuts"

_SLICED_HISTORY = StructType([*schemas.SESSION_STORE.fields, StructField("slice", LongType())])


def _state_schema():
    fields = ["n bigint", *[f"star_{i} bigint" for i in range(1, 6)]]
    for f in schemas.FEATURE_NAMES:
        fields += [f"{f}__min double", f"{f}__max double", f"{f}__unique bigint"]
    return schemas._struct(", ".join(fields))


def _state_defaults() -> dict:
    out = {name: F.lit(0).cast("bigint") for name in ("n", *[f"star_{i}" for i in range(1, 6)])}
    for f in schemas.FEATURE_NAMES:
        out.update({f"{f}__min": F.lit(None).cast("double"), f"{f}__max": F.lit(None).cast("double"),
                    f"{f}__unique": F.lit(0).cast("bigint")})
    return out


def _seq_at(history: DataFrame, slices: DataFrame, position: int) -> int:
    """The ``seq`` at a 0-based ``position`` of the history, found by the row counts of its ``slices``."""
    order = Window.orderBy("slice")
    held = slices.groupBy("slice").agg(F.sum("rows").alias("rows")).withColumn("before", F.sum("rows").over(order) - F.col("rows"))
    found = held.where(F.col("before") <= position).orderBy(F.desc("slice")).first()
    rows = history.where(F.col("slice") == found["slice"]).select("seq")
    return rows.orderBy("seq").offset(position - found["before"]).limit(1).first()["seq"]


def _write_changed_sets(spark: SparkSession, out: str, batch_id: int, n: int, width: int) -> None:
    """Rewrite those slices of the learning sets whose rows are new or change their set.

    The sets are cut at two ``seq`` values that move as the history grows to ``n`` rows.  Only rows between
    the old and the new place of a cut change their set.
    """
    history = sinks.read_batches(spark, f"{out}/{SEGREGATED}", _SLICED_HISTORY, before=batch_id + 1)
    slices = sinks.read_batches(spark, f"{out}/{SLICE_ROWS}", schemas._struct("slice bigint, rows bigint"), before=batch_id + 1)
    cuts = [_seq_at(history, slices, math.floor(n * share)) for share in (splits.TRAINING_FRACTION, splits.VALIDATION_END_FRACTION)]
    names, none = ("validation_from", "test_from"), F.lit(None).cast("bigint")
    schema = schemas._struct(", ".join(f"{name} bigint" for name in names))
    earlier = sinks.previous_row(spark, f"{out}/{CUTS}", schema, batch_id, {name: none for name in names}).first()
    # One id for each slice of the batch, so that only their folders are read.
    changed = F.col("slice").isin([r["slice"] for r in slices.where(F.col(sinks.BATCH) == batch_id).select("slice").collect()])
    for old, new in zip(earlier, cuts):
        if old is not None:
            changed |= F.col("slice").between(min(old, new) - min(old, new) % width, max(old, new))
    sets = splits.labeled_by_cuts(history.where(changed), *cuts).select(*splits.LEARNING_SET_COLUMNS, "slice")
    sets.repartition("slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice").parquet(
        f"{out}/{LEARNING_SETS}")
    sinks.write_batch(spark.createDataFrame([tuple(cuts)], schema), f"{out}/{CUTS}", batch_id)


def segregation_stream(spark: SparkSession, history_stream: DataFrame, out: str, checkpoint: str,
                       tolerance: float = quality.DEFAULT_TOLERANCE, trigger: dict | None = None,
                       width: int = evaluation.SLICE) -> StreamingQuery:
    """Append arriving history rows, then rewrite both reports and the learning sets that changed.

    Batches may arrive in any ``seq`` order.  Class counts and feature ranges are
    folded into one state row per batch, and exact distinct counts grow by the
    batch's values not seen before.  History and learning sets are stored in slices of ``width``
    consecutive ``seq`` values, so that a batch rewrites only those it adds to and those near the cuts.
    """
    state_path, seen_path = f"{out}/{SEG_STATE}", f"{out}/{SEEN_VALUES}"

    def process(batch: DataFrame, batch_id: int) -> None:
        sliced = batch.select(*schemas.SESSION_STORE.fieldNames(), evaluation.slice_start(width).alias("slice"))
        sinks.write_batch(sliced.repartition("slice"), f"{out}/{SEGREGATED}", batch_id, "slice")
        rows = sinks.read_batch(spark, f"{out}/{SEGREGATED}", _SLICED_HISTORY, batch_id)
        sinks.write_batch(rows.groupBy("slice").agg(F.count(F.lit(1)).alias("rows")), f"{out}/{SLICE_ROWS}", batch_id)
        before = sinks.previous_row(spark, state_path, _state_schema(), batch_id, _state_defaults())
        # Values of each feature this batch adds to the distinct sets.
        values = None
        for f in schemas.FEATURE_NAMES:
            part = rows.select(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
            values = part if values is None else values.unionByName(part)
        values = values.where(F.col("value").isNotNull()).distinct()
        seen = sinks.read_batches(spark, seen_path, schemas._struct("feature string, value double"),
                                  before=batch_id).drop(sinks.BATCH)
        sinks.write_batch(values.join(seen, ["feature", "value"], "left_anti"), seen_path, batch_id)
        fresh = sinks.read_batch(spark, seen_path, schemas._struct("feature string, value double"), batch_id)
        fresh_counts = fresh.agg(*[F.count_if(F.col("feature") == F.lit(f)).alias(f"{f}__new")
                                   for f in schemas.FEATURE_NAMES])
        counts = quality.class_counts(rows).select(*[F.col(f"star_{i}").alias(f"b_star_{i}") for i in range(1, 6)])
        ranges = rows.agg(F.count(F.lit(1)).alias("b_n"), *[a for f in schemas.FEATURE_NAMES
                            for a in (F.min(f).alias(f"b_{f}__min"), F.max(f).alias(f"b_{f}__max"))])
        batch_stats = counts.crossJoin(ranges)
        cols = [(F.col(c) + F.col(f"b_{c}")).alias(c) for c in ("n", *[f"star_{i}" for i in range(1, 6)])]
        for f in schemas.FEATURE_NAMES:
            cols += [F.least(F.col(f"{f}__min"), F.col(f"b_{f}__min")).alias(f"{f}__min"),
                     F.greatest(F.col(f"{f}__max"), F.col(f"b_{f}__max")).alias(f"{f}__max"),
                     (F.col(f"{f}__unique") + F.col(f"{f}__new")).alias(f"{f}__unique")]
        state = before.crossJoin(batch_stats).crossJoin(fresh_counts).select(*cols)
        sinks.write_batch(state, state_path, batch_id)
        current = sinks.read_batch(spark, state_path, _state_schema(), batch_id)
        write_json(quality.balance_from_counts(current, tolerance), f"{out}/segregation/balancing_report")
        write_json(quality.coverage_from_stats(current), f"{out}/segregation/coverage_report")
        n = current.first()["n"]
        if n:
            _write_changed_sets(spark, out, batch_id, n, width)

    return run(history_stream, process, checkpoint, trigger)


def read_learning_sets(spark: SparkSession, out: str) -> DataFrame:
    none = splits.labeled_learning_sets(spark.createDataFrame([], schemas.SESSION_STORE))
    path = f"{out}/{LEARNING_SETS}"
    sets = spark.read.schema(none.schema).parquet(path) if hist._exists(spark, path) else none
    return sets.select(*splits.LEARNING_SET_COLUMNS)


# Evaluation over a growing buffer.

SLICES = "slices"
BUFFER = "buffer"
REPORT = "evaluation_report"
REPORT_SCHEMA = ("num_sessions bigint, total_errors bigint, max_consecutive_errors bigint, "
                 "max_total_errors_threshold int, max_consecutive_errors_threshold int, accepted boolean")


def evaluation_stream(spark: SparkSession, buffer_stream: DataFrame, out: str, checkpoint: str,
                      max_total_errors_threshold: int = evaluation.MAX_TOTAL_ERRORS,
                      max_consecutive_errors_threshold: int = evaluation.MAX_CONSECUTIVE_ERRORS,
                      trigger: dict | None = None, width: int = evaluation.SLICE) -> StreamingQuery:
    """Append arriving label pairs to the buffer and rewrite the report over all of it.

    The buffer is stored in slices of ``width`` consecutive ``seq`` values, each with
    a summary row.  A batch, early or late, renews the summaries of the slices that
    it adds to and reads no others; the report joins the summaries.
    """
    slice_schema = schemas._struct("slice bigint, n bigint, errors bigint, prefix bigint, suffix bigint, best bigint")
    stored_schema = schemas._struct("seq bigint, expert_label int, classifier_label int, slice bigint")
    buffer_path, slices_path = f"{out}/{BUFFER}", f"{out}/{SLICES}"

    def process(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(*schemas.LABEL_BUFFER.fieldNames(), evaluation.slice_start(width).alias("slice"))
        sinks.write_batch(pairs.repartition("slice"), buffer_path, batch_id, "slice")
        stored = sinks.read_batches(spark, buffer_path, stored_schema, before=batch_id + 1)
        # One id for each slice of the batch, so that only their folders are read.
        touched = [r["slice"] for r in stored.where(F.col(sinks.BATCH) == batch_id).select("slice").distinct().collect()]
        renewed = evaluation.slice_summaries(stored.where(F.col("slice").isin(touched)), width)
        sinks.write_batch(renewed, slices_path, batch_id)
        summaries = sinks.read_batches(spark, slices_path, slice_schema, before=batch_id + 1)
        latest = summaries.groupBy("slice").agg(F.max_by(F.struct("n", "errors", "prefix", "suffix", "best"),
                                                         sinks.BATCH).alias("latest")).select("slice", "latest.*")
        report = evaluation.report_from_summary(evaluation.summary_of(latest), max_total_errors_threshold,
                                                max_consecutive_errors_threshold)
        write_json(report, f"{out}/{REPORT}")

    return run(buffer_stream, process, checkpoint, trigger)


def read_evaluation_report(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).option("mode", "FAILFAST").json(f"{out}/{REPORT}")


# Label pairs of arriving sessions.

LABEL_PAIRS = "label_pairs"


def label_pairs_stream(spark: SparkSession, history_stream: DataFrame, expert_labels: DataFrame, out: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pair each arriving session that has an expert label with its predicted stars.

    The expert labels are reduced to one per session once, before the stream
    starts, and stored by the month that the session id names.  A batch reads only the
    months of its own sessions.  The pairs keep the ``seq`` of
    their session and form an evaluation buffer that ``evaluation_stream`` can read.
    """
    labels_path = f"{out}/expert_labels"
    # The id ends in the session's time; all ids of another form share one folder.
    month = F.concat(F.lit("m"), F.regexp_extract("session_id", r"-(\d{6})\d{8}$", 1)).alias("month")
    evaluation.expert_label_per_session(expert_labels).select("*", month).write.mode("overwrite").partitionBy("month").parquet(
        labels_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        months = [r["month"] for r in batch.select(month).distinct().collect()]
        labels = spark.read.schema("session_id string, expert_label int, month string").parquet(labels_path)
        pairs = evaluation.pair_with_labels(batch, labels.where(F.col("month").isin(months)).drop("month")).withColumn("buffered_at", F.localtimestamp())
        sinks.write_batch(pairs, f"{out}/{LABEL_PAIRS}", batch_id)

    return run(history_stream, process, checkpoint, trigger)


def read_label_pairs(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out}/{LABEL_PAIRS}", schemas.LABEL_BUFFER).drop(sinks.BATCH, "buffered_at")


# Upserts into the merged player table.

PLAYERS = "players"
MERGED_PLAYERS = "merged_players"
# Batches after which the player table is merged into a new version.
MERGE_EVERY = 100


def upsert_stream(spark: SparkSession, football: DataFrame, medical: DataFrame, social: DataFrame, out: str,
                  checkpoint: str, trigger: dict | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Upsert arriving source rows into the player table under ``out``.

    Each batch adds only its own latest row per player and source (the greatest
    ``src_ord``), in a partition of its own; ``read_players`` picks the winners.
    Every ``merge_every`` batches, one row per player is written as a new version of the table, and
    readers merge only the batches after it.  No earlier row or version is ever rewritten, so a stop at any
    point loses nothing, and a replayed batch replaces its own partition.  Versions before
    the last one are not read again and may be deleted.
    """
    return upsert_rows_stream(spark, merge.player_rows(football, medical, social), out, checkpoint, trigger, merge_every)


def upsert_rows_stream(spark: SparkSession, rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """``upsert_stream`` for rows that have the shape of the player table already."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(merge.latest_by_source(batch), f"{out}/{PLAYERS}", batch_id)
        if (batch_id + 1) % merge_every == 0:
            sinks.write_batch(read_players(spark, out, before=batch_id), f"{out}/{MERGED_PLAYERS}", batch_id)

    return run(rows, process, checkpoint, trigger)


def read_players(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The player table: per player and source, the latest row of all batches.

    They are read from the last merged version (of those before batch ``before``) and the batches after it.
    """
    sources = [spark.createDataFrame([], s) for s in (schemas.FOOTBALL, schemas.MEDICAL, schemas.SOCIAL)]
    rows = merge.latest_by_source(merge.player_rows(*sources))
    added = sinks.read_batches(spark, f"{out}/{PLAYERS}", rows.schema)
    version = sinks.last_batch(spark, f"{out}/{MERGED_PLAYERS}", before)
    if version is None:
        return merge.latest_by_source(added.drop(sinks.BATCH))
    merged = sinks.read_batch(spark, f"{out}/{MERGED_PLAYERS}", rows.schema, version)
    return merge.upsert_players(merged, added.where(F.col(sinks.BATCH) > version).drop(sinks.BATCH))


# Files counted together before their totals are joined.
FILES_PER_SLICE = 1 << 16


def upsert_files_stream(spark: SparkSession, files: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert the records of arriving CSV files (``source_files`` rows) into the player table."""
    return upsert_rows_stream(spark, csv.parse_player_rows(files), out, checkpoint, trigger)


def upsert_latency(files: DataFrame, players: DataFrame) -> DataFrame:
    """Per file and source, how far the player table was behind the complete source after that file.

    ``files`` are the files delivered and ``players`` the table after the last one.
    A player was behind as long as the file with their last record had not come.
    """
    # One task may read all files; their records are counted in many.
    rows = files.repartition("file_id").select("file_id", F.col("source").alias("_of"), csv.record_count("content").alias("_rows"))
    grid = rows.withColumn("source", F.explode(F.array(*[F.lit(s) for s in merge.SOURCES]))).select(
        "file_id", "source", F.when(F.col("_of") == F.col("source"), F.col("_rows")).otherwise(0).alias("rows"))
    last = players.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.shiftright(f"{s}_src_ord", csv.RECORD_BITS).alias("file_id"))
        for s in merge.SOURCES])).alias("last")).select("last.*").where("file_id is not null")
    counted = grid.join(last.groupBy("file_id", "source").agg(F.count(F.lit(1)).alias("players")),
                        ["file_id", "source"], "left").na.fill(0, ["players"])
    counted = counted.withColumn("slice", F.col("file_id") - F.pmod("file_id", F.lit(FILES_PER_SLICE)))
    in_slice = Window.partitionBy("source", "slice").orderBy(F.desc("file_id")).rowsBetween(Window.unboundedPreceding, -1)
    slices = Window.partitionBy("source").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    later = counted.groupBy("source", "slice").agg(F.sum("rows").alias("r"), F.sum("players").alias("p")).select(
        "source", "slice", F.sum("r").over(slices).alias("later_rows"), F.sum("p").over(slices).alias("later_players"))
    none = F.lit(0)
    return counted.select("*", F.sum("rows").over(in_slice).alias("r"), F.sum("players").over(in_slice).alias("p")).join(
        later, ["source", "slice"]).select(
        "file_id", "source",
        (F.coalesce("r", none) + F.coalesce("later_rows", none)).alias("rows_behind"),
        (F.coalesce("p", none) + F.coalesce("later_players", none)).alias("players_behind"))
