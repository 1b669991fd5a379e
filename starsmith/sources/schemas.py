"""Declared schemas of every table and document the library reads or writes.

Schemas are declared, never inferred.  Column order follows the documents the
pipeline exchanges.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


_SIMPLE_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _struct(spec: str) -> StructType:
    """A flat struct from ``"name type, name type"`` text (simple types only)."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _SIMPLE_TYPES[kind]))
    return StructType(fields)


# Record fields as a client sends them (no src_ord, no date_of_death).
FOOTBALL_FIELDS = (
    "player_id bigint, short_name string, long_name string, age bigint, height_cm double, "
    "weight_kg double, club_name string, league_name string, nationality_name string, "
    "preferred_foot string, overall double, potential double, shooting double, passing double, "
    "dribbling double, defending double, physic double"
)
MEDICAL_FIELDS = (
    "player_id bigint, player_name string, position string, main_position string, "
    "current_club_name string, days_missed double, games_missed double, injury_reason string, "
    "season_name string"
)
SOCIAL_FIELDS = "player_id bigint, short_name string, number_of_likes bigint, number_of_followers bigint"

FOOTBALL_RECORD = _struct(FOOTBALL_FIELDS)
MEDICAL_RECORD = _struct(MEDICAL_FIELDS)
SOCIAL_RECORD = _struct(SOCIAL_FIELDS)

# Source tables: the record fields plus the row's position in its source file.
FOOTBALL = _struct(
    "player_id bigint, src_ord bigint, "
    + FOOTBALL_FIELDS.split(", ", 1)[1]
)
MEDICAL = _struct("player_id bigint, src_ord bigint, " + MEDICAL_FIELDS.split(", ", 1)[1])
SOCIAL = _struct("player_id bigint, src_ord bigint, " + SOCIAL_FIELDS.split(", ", 1)[1])

MESSAGE = StructType(
    [
        StructField("player_id", LongType()),
        StructField("football", FOOTBALL_RECORD),
        StructField("medical", MEDICAL_RECORD),
        StructField("social", SOCIAL_RECORD),
    ]
)

PLAYER_MESSAGES = _struct(
    "msg_id bigint, player_key bigint, body string, sent_at timestamp_ntz, received_at timestamp_ntz"
)

# Counts of a parsed message keep a fraction if the client sent one.
PARSED_SOCIAL = StructType([StructField(f.name, DoubleType()) if f.name.startswith("number_of_") else f for f in SOCIAL_RECORD])
PARSED_MESSAGE = StructType([StructField("social", PARSED_SOCIAL) if f.name == "social" else f for f in MESSAGE])

RAW_SESSION = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("session_id", StringType()),
        StructField("player_id", LongType()),
        StructField("created_at", TimestampNTZType()),
        StructField("records", ArrayType(PARSED_MESSAGE)),
    ]
)

FEATURES = StructType(
    [
        StructField("skill_overall", DoubleType()),
        StructField("social_influence_score", DoubleType()),
        StructField("injuries_impact_score", DoubleType()),
    ]
)
FEATURE_NAMES = tuple(f.name for f in FEATURES.fields)

SESSION_STORE = _struct(
    "seq bigint, session_id string, player_id bigint, skill_overall double, "
    "social_influence_score double, injuries_impact_score double, stored_at timestamp_ntz"
)

EXPERT_LABELS = _struct(
    "label_id bigint, session_id string, player_id bigint, expert_label int, expert_id string, "
    "labeled_at timestamp_ntz"
)

# Sources delivered as CSV files, one row with the text of each file.
SOURCE_FILES = _struct("file_id bigint, source string, content string")

LABEL_BUFFER = _struct(
    "seq bigint, player_id bigint, session_id string, expert_label int, classifier_label int, "
    "buffered_at timestamp_ntz"
)

CANDIDATE_RUNS = _struct(
    "run_id bigint, candidate_ord int, model_name string, layers int, neurons int, "
    "training_error double, validation_error double, mse double, complexity int, "
    "trained_at timestamp_ntz"
)

COVERAGE_STATS = StructType(
    [
        StructField("covered", BooleanType()),
        StructField("min", DoubleType()),
        StructField("max", DoubleType()),
        StructField("unique_values", LongType()),
    ]
)

CANDIDATE = _struct(
    "model_name string, layers int, neurons int, training_error double, validation_error double, "
    "mse double, complexity int"
)

TABLES = {
    "football_players": FOOTBALL,
    "medical_records": MEDICAL,
    "social_stats": SOCIAL,
    "player_messages": PLAYER_MESSAGES,
    "session_store": SESSION_STORE,
    "expert_labels": EXPERT_LABELS,
    "label_buffer": LABEL_BUFFER,
    "candidate_runs": CANDIDATE_RUNS,
    "source_files": SOURCE_FILES,
}

__all__ = [
    "FOOTBALL",
    "MEDICAL",
    "SOCIAL",
    "FOOTBALL_RECORD",
    "MEDICAL_RECORD",
    "SOCIAL_RECORD",
    "MESSAGE",
    "PLAYER_MESSAGES",
    "RAW_SESSION",
    "FEATURES",
    "FEATURE_NAMES",
    "SESSION_STORE",
    "EXPERT_LABELS",
    "LABEL_BUFFER",
    "CANDIDATE_RUNS",
    "COVERAGE_STATS",
    "CANDIDATE",
    "TABLES",
]
