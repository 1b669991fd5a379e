"""The pipeline's stages as batch jobs that read tables and write their outputs.

Each job takes its inputs as DataFrames and an output folder, writes the
stage's tables and reports there (Parquet tables, JSON Lines reports), and
returns a DataFrame read back from what it wrote, so the caller's lineage
starts at durable files rather than at a long chain of earlier stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from starsmith.operators import evaluation, merge, messages, quality, scoring, splits, training
from starsmith.sources import history as hist
from starsmith.sources import schemas
from starsmith.session import checkpoint_dir
from starsmith.sources.json_io import write_json


# What ingestion writes; declared, as a table without messages leaves no file to infer it from.
INGESTED = StructType([*schemas.RAW_SESSION.fields, StructField("outcome", StringType()), StructField("reason", StringType()),
                       StructField("body", StringType()), StructField("received_at", TimestampNTZType())])


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back.

    The result starts its lineage at the written files.  Columns keep their
    order even when the table is partitioned.
    """
    # Static overwrite replaces the whole table whatever the session's default.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also reads a table without rows, of which no file may be left.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_learning_sets(learning_sets: DataFrame, path: str) -> DataFrame:
    """Learning sets partitioned by ``split``, so a stage reading one set reads only its files."""
    return write_table(learning_sets, path, ("split",))


def ingest(spark: SparkSession, player_messages: DataFrame, out: str) -> DataFrame:
    """Ingestion: raw sessions and the quarantine, each message id written once.

    Both come from one pass: every distinct message is checked once and
    written to ``out/ingested``, partitioned by ``outcome``.  The raw sessions
    are the ``accepted`` partition and the quarantine the ``rejected`` one, so
    nothing is cached or checked twice however large the table.  The output is
    replaced as a whole, so running the job again after a stop neither loses
    nor repeats a message.
    """
    unique = messages.dedupe_messages(player_messages).drop("deliveries")
    path = f"{out}/ingested"
    (
        messages.ingestion_outcomes(unique).write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("outcome").parquet(path)
    )
    return read_raw_sessions(spark, out)


def read_raw_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The raw sessions written by ``ingest`` under ``out``."""
    table = spark.read.schema(INGESTED).parquet(f"{out}/ingested")
    return table.where(F.col("outcome") == F.lit(messages.ACCEPTED)).select(*messages.RAW_SESSION_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected messages written by ``ingest`` under ``out``, with the reason."""
    table = spark.read.schema(INGESTED).parquet(f"{out}/ingested")
    return table.where(F.col("outcome") == F.lit(messages.REJECTED)).select(*messages.QUARANTINE_COLUMNS)


def write_messages(merged: DataFrame, path: str) -> DataFrame:
    """Each merged player's message as a JSON document in files under ``path``, read back with its ``player_id``."""
    merge.build_messages(merged).select("message").write.mode("overwrite").text(path)
    return read_messages(merged.sparkSession, path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message documents under ``path``, one to a line: ``player_id`` and ``message``."""
    # Every document starts with its id, which is read as text because NaN elsewhere is no strict JSON.
    player = F.regexp_extract("message", r'^\{"player_id":(-?\d+)', 1).cast("bigint")
    return spark.read.text(path).withColumnRenamed("value", "message").select(player.alias("player_id"), "message")


def segregate(spark: SparkSession, history: DataFrame, out: str,
              tolerance: float = quality.DEFAULT_TOLERANCE) -> DataFrame:
    """Segregation: balance report, coverage report and fresh learning sets.

    Failed checks do not stop the split.  Returns the learning sets, with the
    features and star class of every history row.
    """
    checkpoint_dir(spark)
    # One scan of the history for both reports; the one-row result is checkpointed.
    stats = quality.history_stats(history).checkpoint()
    write_json(quality.balance_from_counts(stats, tolerance), f"{out}/balancing_report")
    write_json(quality.coverage_from_stats(stats), f"{out}/coverage_report")
    return write_learning_sets(splits.labeled_learning_sets(history), f"{out}/learning_sets")


@dataclass
class Development:
    summary: DataFrame
    model_path: str
    best_model: str


def develop(spark: SparkSession, learning_sets: DataFrame, out: str,
            epochs: int = training.DEFAULT_EPOCHS, seed: int = training.DEFAULT_SEED) -> Development:
    """Development: training, validation and testing reports and the selected model.

    The training report describes the first candidate's fit, which validation
    makes anyway, so no model is fitted twice.
    """
    candidates, models = training.validate_candidates(spark, learning_sets, epochs=epochs, seed=seed)
    trained = training.CANDIDATES[0].model_name
    n_train = learning_sets.where(F.col("split") == "training").count()
    write_json(training.training_report(spark, models[trained], n_train, epochs), f"{out}/training_report")
    best = training.best_candidate(candidates)
    write_json(training.validation_report(learning_sets, candidates), f"{out}/validation_report")
    best_name = best.first()["model_name"]
    model = models[best_name]
    model_path = training.save_model(model, f"{out}/selected_model")
    testing_report = training.test_model(spark, learning_sets, model, best)
    write_json(testing_report, f"{out}/testing_report")
    sizes = splits.learning_set_sizes(learning_sets)
    summary = sizes.crossJoin(testing_report).select(
        F.col("training").alias("num_training_samples"),
        F.col("validation").alias("num_validation_samples"),
        F.col("test").alias("num_test_samples"),
        F.col("model_name").alias("best_model"),
        "test_error",
        "generalization_gap",
    )
    return Development(summary=summary, model_path=model_path, best_model=best_name)


def score(spark: SparkSession, sessions: DataFrame, model: DataFrame, out: str) -> DataFrame:
    """Production: predictions of every session with the selected model's name."""
    return write_table(scoring.score_sessions(sessions, model), f"{out}/predictions")


def label_pairs(sessions: DataFrame, expert_labels: DataFrame, path: str) -> DataFrame:
    """Each session with an expert label, paired with its predicted stars.

    The labels are reduced to one per session and written first.  The join then starts
    from plain files, so Spark can split a session that holds many rows.
    """
    labels = write_table(evaluation.expert_label_per_session(expert_labels), path)
    return evaluation.pair_with_labels(sessions, labels)


def evaluate(spark: SparkSession, buffer_path: str, sessions: DataFrame, expert_labels: DataFrame, out: str,
             max_total_errors_threshold: int = evaluation.MAX_TOTAL_ERRORS,
             max_consecutive_errors_threshold: int = evaluation.MAX_CONSECUTIVE_ERRORS,
             base_buffer: DataFrame | None = None) -> DataFrame:
    """Evaluation: append new label pairs to the buffer and report over the whole buffer.

    ``base_buffer`` is an earlier, read-only part of the buffer kept elsewhere.
    After ``history.clear`` on the buffer, the report covers only the pairs
    appended since.
    """
    pairs = label_pairs(sessions, expert_labels, f"{out}/session_labels").withColumnRenamed("seq", "_history_seq")
    buffer = hist.append(spark, buffer_path, schemas.LABEL_BUFFER, pairs, ["_history_seq"],
                         stamp_column="buffered_at", base=base_buffer)
    buffer = hist.in_window(spark, buffer_path, buffer)
    report = evaluation.acceptance_report(buffer, max_total_errors_threshold, max_consecutive_errors_threshold)
    write_json(report, f"{out}/evaluation_report")
    return spark.read.schema(
        "num_sessions bigint, total_errors bigint, max_consecutive_errors bigint, "
        "max_total_errors_threshold int, max_consecutive_errors_threshold int, accepted boolean"
    ).json(f"{out}/evaluation_report")


def append_sessions(spark: SparkSession, history_path: str, prepared: DataFrame,
                    received_at: str = "received_at", base_history: DataFrame | None = None) -> DataFrame:
    """Append prepared sessions to the history in receive-time, then message-id order.

    ``base_history`` is an earlier, read-only part of the history kept elsewhere.  The
    prepared rows are written beside the history first: finding their order reads them
    twice, and messages should be parsed once.
    """
    prepared = write_table(prepared, f"{history_path}_prepared")
    return hist.append(spark, history_path, schemas.SESSION_STORE, prepared, [received_at, "msg_id"],
                       stamp_column="stored_at", base=base_history)
