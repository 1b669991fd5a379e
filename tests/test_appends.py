"""Appends keep every stored row and number new rows above them in the stated order;
messages carry exactly the four keys with nulls written."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from compare import rows_of_spark
from starsmith.operators import evaluation, merge, messages
from starsmith.plans import queries as q
from starsmith.sources import tables


def test_append_sessions(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    stored = tables.load(spark, d, "session_store")
    got = q.append_sessions(spark, d)
    top = stored.agg(F.max("seq")).first()[0]
    old = got.where(F.col("seq") <= top)
    assert rows_of_spark(old) == rows_of_spark(stored)
    new = [r for r in got.where(F.col("seq") > top).orderBy("seq").collect()]
    raw = messages.ingest_messages(tables.load(spark, d, "player_messages"))
    prepared = messages.prepare_sessions(raw, keep=("created_at",)).orderBy("created_at", "msg_id").collect()
    cols = ["session_id", "player_id", "skill_overall", "social_influence_score", "injuries_impact_score"]
    assert [tuple(r[c] for c in cols) for r in new] == [tuple(r[c] for c in cols) for r in prepared]
    assert len({r["seq"] for r in new}) == len(new)


def test_append_label_pairs(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    stored = tables.load(spark, d, "label_buffer")
    got = q.append_label_pairs(spark, d)
    top = stored.agg(F.max("seq")).first()[0]
    assert rows_of_spark(got.where(F.col("seq") <= top)) == rows_of_spark(stored)
    new = got.where(F.col("seq") > top).orderBy("seq").collect()
    pairs = evaluation.build_label_pairs(tables.load(spark, d, "session_store"),
                                         tables.load(spark, d, "expert_labels")).orderBy("seq").collect()
    cols = ["player_id", "session_id", "expert_label", "classifier_label"]
    assert [tuple(r[c] for c in cols) for r in new] == [tuple(r[c] for c in cols) for r in pairs]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_build_messages(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    srcs = [tables.load(spark, d, t) for t in ("football_players", "medical_records", "social_stats")]
    merged = {r["player_id"]: r for r in merge.merge_players(*srcs).collect()}
    got = {r["player_id"]: r["message"] for r in q.build_messages(spark, d).collect()}
    assert set(got) == set(merged)
    for pid, text in got.items():
        doc = json.loads(text)
        assert set(doc) == {"player_id", "football", "medical", "social"} and doc["player_id"] == pid
        for source in merge.SOURCES:
            record = merged[pid][source]
            if record is None:
                assert doc[source] is None
            else:
                assert set(doc[source]) == set(merge.RECORD_FIELDS[source])
                assert all(_same(doc[source][k], record[k]) for k in merge.RECORD_FIELDS[source])


def test_built_messages_pass_ingestion_and_give_the_player_features(spark, data_dir):
    import datetime as dt
    d = f"{data_dir}/sf0.001"
    built = q.build_messages(spark, d)
    at = dt.datetime(2024, 1, 1)
    as_messages = built.select(
        F.col("player_id").alias("msg_id"), F.col("player_id").alias("player_key"), F.col("message").alias("body"),
        F.lit(at).cast("timestamp_ntz").alias("sent_at"), F.lit(at).cast("timestamp_ntz").alias("received_at"),
    )
    assert messages.quarantine_messages(as_messages).count() == 0
    prepared = messages.prepare_sessions(messages.ingest_messages(as_messages)).drop("msg_id", "session_id")
    assert rows_of_spark(prepared) == rows_of_spark(q.player_features(spark, d))


def test_history_started_from_existing_rows_keeps_their_seq(spark, data_dir, scratch):
    from starsmith.sources import history as hist
    from starsmith.sources import schemas
    stored = tables.load(spark, f"{data_dir}/sf0.001", "session_store")
    path = hist.import_table(stored, f"{scratch}/history")
    new = stored.limit(3).drop("seq", "stored_at")
    after = hist.append(spark, path, schemas.SESSION_STORE, new, ["player_id"], "stored_at")
    top = stored.agg(F.max("seq")).first()[0]
    assert rows_of_spark(after.where(F.col("seq") <= top)) == rows_of_spark(stored)
    assert sorted(r["seq"] for r in after.where(F.col("seq") > top).collect()) == [top + 1, top + 2, top + 3]
