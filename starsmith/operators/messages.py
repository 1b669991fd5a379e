"""Ingestion of client messages: de-duplication, validation, quarantine, raw sessions.

A message body must be one JSON object carrying the keys ``player_id``,
``football``, ``medical`` and ``social``.  Values are not judged by the key
check; a message is *accepted* when it passes the check and its ``player_id``
is a non-null integer.  Accepted messages become raw sessions: an id built from
the player and the receive time to the second, the receive time, and a list
holding the one parsed message.  Rejected messages go to a quarantine with the
reason, byte for byte, so they can be inspected and replayed.

Everything here is a row-level expression plus, for re-deliveries, one
aggregation on ``msg_id``, so the same functions run on batch and streaming
frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starsmith.functions.json import with_message_checks
from starsmith.functions.time import wall_clock_digits
from starsmith.operators.features import INJURY_INPUTS, SKILL_INPUTS, SOCIAL_INPUTS, feature_columns, input_columns
from starsmith.sources import schemas

MESSAGE_COLUMNS = ("msg_id", "player_key", "body", "sent_at", "received_at")
SESSION_PREFIX = "raw-session-"


def _wire(struct: StructType) -> StructType:
    """The struct as read from client JSON: numbers may arrive as ``28.0`` or as text."""
    return StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, (LongType, DoubleType)) else f.dataType)
         for f in struct.fields]
    )


WIRE_MESSAGE = StructType(
    [
        StructField("football", _wire(schemas.FOOTBALL_RECORD)),
        StructField("medical", _wire(schemas.MEDICAL_RECORD)),
        StructField("social", _wire(schemas.SOCIAL_RECORD)),
    ]
)


def _whole(x: Column) -> Column:
    """A double holding an integer as bigint; other values give null."""
    return F.when((x == F.floor(x)) & (F.abs(x) < F.lit(9.2e18)), x.cast("bigint"))


def _typed_record(wire: Column, struct: StructType) -> Column:
    fields = []
    for f in struct.fields:
        v = wire.getField(f.name)
        if isinstance(f.dataType, (LongType, DoubleType)):
            v = v.try_cast("double")
        # Counts stay doubles, as features take them with their fraction.
        whole = isinstance(f.dataType, LongType) and f.name not in SOCIAL_INPUTS
        fields.append((_whole(v) if whole else v).alias(f.name))
    return F.when(wire.isNotNull(), F.struct(*fields))


def parse_message(wire: Column, player_id: Column) -> Column:
    """The message struct from the parsed wire form, integer fields restored.

    ``wire`` is ``wire_message(body)``, best kept as a column of an earlier
    projection so that the body is parsed once.
    """
    return F.struct(
        player_id.alias("player_id"),
        _typed_record(wire.getField("football"), schemas.FOOTBALL_RECORD).alias("football"),
        _typed_record(wire.getField("medical"), schemas.MEDICAL_RECORD).alias("medical"),
        _typed_record(wire.getField("social"), schemas.SOCIAL_RECORD).alias("social"),
    )


def wire_message(body: Column) -> Column:
    """The body parsed with the wire schema (numbers as text)."""
    return F.from_json(body, WIRE_MESSAGE, {"mode": "PERMISSIVE"})


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id`` with its columns and the number of deliveries.

    Re-deliveries are identical rows, so any one of them stands for the message;
    ``min_by`` on ``received_at`` keeps the first and aggregates map-side.
    """
    cols = [c for c in MESSAGE_COLUMNS if c != "msg_id"]
    return messages.groupBy("msg_id").agg(
        F.min_by(F.struct(*cols), F.col("received_at")).alias("_m"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("msg_id", *[F.col(f"_m.{c}").alias(c) for c in cols], "deliveries")


def checked(messages: DataFrame) -> DataFrame:
    """Messages with ``valid``, ``reason`` and the body's integer ``player_id``.

    The frame also carries ``_task``, the id of the task that checked the row;
    ``where_checked`` uses it to keep filters above the checks.
    """
    return with_message_checks(messages).drop("well_formed").withColumn("_task", F.spark_partition_id())


def where_checked(checked_messages: DataFrame, condition: Column) -> DataFrame:
    """Rows of a ``checked`` frame meeting ``condition``, with the checks run once.

    Pushed below the checks, a filter on ``reason`` would get the whole check
    expression copied into it, and each JSON function would run again per
    reference inside its conditional branches.  Reading the task id, which is
    not deterministic, keeps the filter where it is.
    """
    return checked_messages.where(condition & (F.col("_task") >= F.lit(0))).drop("_task")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Per input row: whether the body has the four required keys, and why not.

    ``reason`` is ``malformed`` or ``missing_key`` for an invalid body and null
    for a valid one; a null ``player_id`` is still valid here.
    """
    chk = with_message_checks(messages.select("msg_id", "body"))
    reason = F.when(~F.col("well_formed"), F.lit("malformed")).when(~F.col("valid"), F.lit("missing_key"))
    return chk.select("msg_id", "valid", reason.alias("reason"))


def _checked(messages: DataFrame) -> DataFrame:
    return messages if "_task" in messages.columns else checked(messages)


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages with the reason, the body byte for byte and the receive time.

    ``messages`` may already be ``checked`` (and persisted), so that one check
    serves both the quarantine and the raw sessions.
    """
    return where_checked(_checked(messages), F.col("reason").isNotNull()).select(
        "msg_id", "reason", "body", "received_at"
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct rejected ``msg_id``."""
    return quarantine(dedupe_messages(messages).drop("deliveries"))


def session_id(player_id: Column, at: Column) -> Column:
    """``raw-session-<player_id>-<yyyyMMddHHmmss>``: one-second resolution, may repeat."""
    return F.concat(F.lit(SESSION_PREFIX), player_id.cast("string"), F.lit("-"), wall_clock_digits(at))


def raw_sessions(messages: DataFrame) -> DataFrame:
    """Accepted messages as raw sessions: ids, receive time and the parsed record list.

    The input should already hold one row per ``msg_id``; it may already be
    ``checked``.
    """
    c = where_checked(_checked(messages), F.col("reason").isNull())
    pid = F.col("body_player_id")
    parsed = c.select("msg_id", "received_at", pid.alias("player_id"), wire_message(F.col("body")).alias("_wire"))
    return parsed.select(
        "msg_id",
        session_id(F.col("player_id"), F.col("received_at")).alias("session_id"),
        "player_id",
        F.col("received_at").alias("created_at"),
        F.array(parse_message(F.col("_wire"), F.col("player_id"))).alias("records"),
    )


ACCEPTED, REJECTED = "accepted", "rejected"


def ingestion_outcomes(messages: DataFrame) -> DataFrame:
    """Every message with its ``outcome``, in one pass: a raw session or a quarantine row.

    Accepted rows fill the raw session columns (``session_id``, ``player_id``,
    ``created_at``, ``records``); rejected rows fill ``reason``, ``body`` and
    ``received_at``.  Writing this frame partitioned by ``outcome`` gives both
    tables from one check of each message.  The input should hold one row per
    ``msg_id``.
    """
    c = checked(messages).drop("_task")
    ok = F.col("reason").isNull()
    staged = c.select("*", F.when(ok, wire_message(F.col("body"))).alias("_wire"))
    pid = F.col("body_player_id")
    return staged.select(
        "msg_id",
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        F.when(ok, session_id(pid, F.col("received_at"))).alias("session_id"),
        F.when(ok, pid).alias("player_id"),
        F.when(ok, F.col("received_at")).alias("created_at"),
        F.when(ok, F.array(parse_message(F.col("_wire"), pid))).alias("records"),
        "reason",
        F.when(~ok, F.col("body")).alias("body"),
        F.when(~ok, F.col("received_at")).alias("received_at"),
    )


RAW_SESSION_COLUMNS = ("msg_id", "session_id", "player_id", "created_at", "records")
QUARANTINE_COLUMNS = ("msg_id", "reason", "body", "received_at")


def ingest_messages(messages: DataFrame) -> DataFrame:
    """Raw sessions of all distinct accepted messages of a message table."""
    return raw_sessions(dedupe_messages(messages).drop("deliveries"))


INPUTS = (*SKILL_INPUTS, *SOCIAL_INPUTS, *INJURY_INPUTS)


def accepted_inputs(messages: DataFrame) -> DataFrame:
    """Ids, receive time and the nine zero-filled inputs of every distinct accepted message.

    Bodies are checked and parsed where they are read.  Re-deliveries then fall away by
    ``msg_id`` with only these numbers shuffled, not the bodies.
    """
    sessions = raw_sessions(messages.select("msg_id", "body", "received_at"))
    first = F.element_at("records", 1)
    inputs = input_columns(first.getField("football"), first.getField("medical"), first.getField("social"))
    rows = sessions.select("msg_id", "player_id", F.col("created_at").alias("received_at"), *inputs)
    return rows.groupBy("msg_id").agg(
        F.min_by("player_id", "received_at").alias("player_id"), *[F.min_by(c, "received_at").alias(c) for c in INPUTS],
        F.min("received_at").alias("received_at")).select("msg_id", "player_id", "received_at", *INPUTS)


def prepared_from_inputs(inputs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prepared sessions (ids and the three rounded features) from ``accepted_inputs``."""
    records = [F.struct(*names) for names in (SKILL_INPUTS, INJURY_INPUTS, SOCIAL_INPUTS)]
    return inputs.select("msg_id", session_id(F.col("player_id"), F.col("received_at")).alias("session_id"), "player_id",
                         *feature_columns(*records), *keep)


def extract_inputs(sessions: DataFrame) -> DataFrame:
    """The nine zero-filled inputs of the features from each raw session's first record."""
    first = F.element_at("records", 1)
    return sessions.select(
        "msg_id", *input_columns(first.getField("football"), first.getField("medical"), first.getField("social"))
    )


def prepare_sessions(sessions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prepared sessions: ids and the three features, rounded to two places.

    Only the first record of a raw session is read; a session without records
    fails the job, as there is nothing to prepare.  Columns named in ``keep``
    are carried along after the features.
    """
    first = F.when(
        F.size("records") < 1, F.raise_error(F.lit("raw session without records"))
    ).otherwise(F.element_at("records", 1))
    return sessions.select(
        "msg_id",
        "session_id",
        "player_id",
        *feature_columns(first.getField("football"), first.getField("medical"), first.getField("social")),
        *keep,
    )
