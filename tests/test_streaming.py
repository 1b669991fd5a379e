"""Streaming jobs over several micro-batches and a restart equal the batch jobs.

Tables are cut into files that a stream picks up one per batch; half of the
files are processed, the job is stopped and restarted from its checkpoint with
the rest.
"""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from starsmith.operators import evaluation, merge, messages, quality, scoring, splits
from starsmith.sources import schemas, streams, tables
from starsmith.streaming import jobs as sj
from starsmith.streaming import sinks

PARTS = 4


def _cut(table: pa.Table, folder: str, parts: int = PARTS) -> list[pa.Table]:
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _drop(chunks, folder, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], f"{folder}/part-{i:03d}.parquet")
        time.sleep(0.05)


def _source(data_dir, name, sort=None):
    t = pq.read_table(f"{data_dir}/sf0.001/{name}.parquet")
    return t.sort_by(sort) if sort else t


def _two_runs(spark, chunks, folder, name, start_job):
    _drop(chunks, folder, 0, PARTS // 2)
    start_job(streams.stream_folder(spark, folder, name, max_files_per_trigger=1))
    _drop(chunks, folder, PARTS // 2, PARTS)
    start_job(streams.stream_folder(spark, folder, name, max_files_per_trigger=1))


def test_ingest_and_prepare_with_restart(spark, data_dir, scratch):
    table = _source(data_dir, "player_messages")
    # Re-deliver some messages of the first part in the last part.
    again = table.slice(0, 40)
    chunks = _cut(table, f"{scratch}/in")
    chunks[-1] = pa.concat_tables([chunks[-1], again])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _two_runs(spark, chunks, f"{scratch}/in", "player_messages",
              lambda s: sj.prepare_stream(spark, s, out, ckpt))
    batch = tables.load(spark, f"{data_dir}/sf0.001", "player_messages")
    raw = messages.ingest_messages(batch)
    assert rows_of_spark(sj.read_raw_sessions(spark, out).drop("records")) == rows_of_spark(raw.drop("records"))
    assert rows_of_spark(sj.read_prepared(spark, out)) == rows_of_spark(messages.prepare_sessions(raw))
    assert rows_of_spark(sj.read_quarantine(spark, out)) == rows_of_spark(messages.quarantine_messages(batch))
    history = sj.read_history(spark, out)
    seqs = [r["seq"] for r in history.orderBy("seq").collect()]
    assert len(seqs) == len(set(seqs)) == raw.count()


BALANCE_SCHEMA = "balanced boolean, tolerance double, distribution map<string,bigint>, average double, details string"
COVERAGE_SCHEMA = ("all_features_covered boolean, features map<string,struct<covered:boolean,min:double,max:double,"
                   "unique_values:bigint>>")


def _check_segregation(spark, data_dir, out):
    history = tables.load(spark, f"{data_dir}/sf0.001", "session_store")
    want = splits.labeled_learning_sets(history)
    assert rows_of_spark(sj.read_learning_sets(spark, out)) == rows_of_spark(want)
    balance = spark.read.schema(BALANCE_SCHEMA).json(f"{out}/segregation/balancing_report")
    assert rows_of_spark(balance) == rows_of_spark(quality.class_balance(history))
    coverage = spark.read.schema(COVERAGE_SCHEMA).json(f"{out}/segregation/coverage_report")
    assert rows_of_spark(coverage) == rows_of_spark(quality.coverage_report(history))


def test_segregation_with_restart(spark, data_dir, scratch):
    chunks = _cut(_source(data_dir, "session_store", "seq"), f"{scratch}/in")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _two_runs(spark, chunks, f"{scratch}/in", "session_store",
              lambda s: sj.segregation_stream(spark, s, out, ckpt))
    _check_segregation(spark, data_dir, out)


def test_segregation_with_batches_out_of_order(spark, data_dir, scratch):
    chunks = _cut(_source(data_dir, "session_store", "seq"), f"{scratch}/in")
    # The second quarter of the history arrives after the third.
    chunks[1], chunks[2] = chunks[2], chunks[1]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _two_runs(spark, chunks, f"{scratch}/in", "session_store",
              lambda s: sj.segregation_stream(spark, s, out, ckpt))
    _check_segregation(spark, data_dir, out)


def test_segregation_rewrites_only_slices_that_change(spark, data_dir, scratch):
    chunks = _cut(_source(data_dir, "session_store", "seq"), f"{scratch}/in", parts=8)
    out, ckpt, folder = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/in"

    def run(start, stop):
        _drop(chunks, folder, start, stop)
        sj.segregation_stream(spark, streams.stream_folder(spark, folder, "session_store", max_files_per_trigger=1), out, ckpt, width=16)
        return {name: os.listdir(f"{out}/{sj.LEARNING_SETS}/{name}") for name in os.listdir(f"{out}/{sj.LEARNING_SETS}") if "slice=" in name}

    before, after = run(0, 7), run(7, 8)
    _check_segregation(spark, data_dir, out)
    kept = [name for name, files in before.items() if after[name] == files]
    assert len(before) / 2 < len(kept) < len(before)


def test_evaluation_streaks_span_batches(spark, data_dir, scratch):
    chunks = _cut(_source(data_dir, "label_buffer", "seq"), f"{scratch}/in", parts=6)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    folder = f"{scratch}/in"
    for stop in (2, 5, 6):
        _drop(chunks, folder, {2: 0, 5: 2, 6: 5}[stop], stop)
        sj.evaluation_stream(spark, streams.stream_folder(spark, folder, "label_buffer", max_files_per_trigger=1),
                             out, ckpt)
    want = evaluation.acceptance_report(tables.load(spark, f"{data_dir}/sf0.001", "label_buffer"))
    assert rows_of_spark(sj.read_evaluation_report(spark, out)) == rows_of_spark(want)


def test_streaks_cross_batch_edges(spark, scratch):
    # Made-up pairs: one long error run split over three files.
    pattern = "cceeee" + "eeeeee" + "eecc"
    rows = [(i, 1, "s", 1 if p == "e" else 2, 2, None) for i, p in enumerate(pattern)]
    table = pa.table({"seq": pa.array([r[0] for r in rows], pa.int64()),
                      "player_id": pa.array([r[1] for r in rows], pa.int64()),
                      "session_id": [r[2] for r in rows],
                      "expert_label": pa.array([r[3] for r in rows], pa.int32()),
                      "classifier_label": pa.array([r[4] for r in rows], pa.int32()),
                      "buffered_at": pa.array([None] * len(rows), pa.timestamp("us"))})
    folder = f"{scratch}/in"
    os.makedirs(folder)
    _drop([table.slice(0, 6), table.slice(6, 6), table.slice(12, 4)], folder, 0, 3)
    out = f"{scratch}/out"
    sj.evaluation_stream(spark, streams.stream_folder(spark, folder, "label_buffer", max_files_per_trigger=1),
                         out, f"{scratch}/ckpt")
    report = sj.read_evaluation_report(spark, out).first()
    assert (report["num_sessions"], report["total_errors"], report["max_consecutive_errors"]) == (16, 12, 12)
    assert report["accepted"] is False


def test_label_pairs_and_predictions_with_restart(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    labels = tables.load(spark, d, "expert_labels")
    chunks = _cut(_source(data_dir, "session_store"), f"{scratch}/in")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _two_runs(spark, chunks, f"{scratch}/in", "session_store",
              lambda s: sj.label_pairs_stream(spark, s, labels, out, ckpt))
    want = evaluation.build_label_pairs(tables.load(spark, d, "session_store"), labels)
    assert rows_of_spark(sj.read_label_pairs(spark, out)) == rows_of_spark(want)


def test_upserts_in_any_batch_order_and_replayed(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    names = ("football_players", "medical_records", "social_stats")
    rnd = random.Random(5)
    folders = {}
    for name in names:
        t = _source(data_dir, name)
        order = list(range(t.num_rows))
        rnd.shuffle(order)
        t = t.take(pa.array(order))
        folder = f"{scratch}/{name}"
        chunks = _cut(t, folder, parts=3)
        # The first chunk is delivered a second time at the end.
        chunks.append(chunks[0])
        for i, c in enumerate(chunks):
            pq.write_table(c, f"{folder}/part-{i:03d}.parquet")
        folders[name] = folder
    srcs = [streams.stream_folder(spark, folders[n], n, max_files_per_trigger=1) for n in names]
    out = f"{scratch}/out"
    sj.upsert_stream(spark, *srcs, out, f"{scratch}/ckpt", merge_every=2)
    # Merged versions exist, and the batches that they hold are not read again.
    assert sinks.last_batch(spark, f"{out}/{sj.MERGED_PLAYERS}") % 2 == 1
    got = sj.read_players(spark, out)
    merged = merge.merge_players(*[tables.load(spark, d, n) for n in names])
    cols = ["player_id", "football_src_ord", "medical_src_ord", "social_src_ord", "football", "medical", "social"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(merged.select(*cols))


def test_predictions_with_restart(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    chunks = _cut(_source(data_dir, "player_messages"), f"{scratch}/in")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    model = spark.createDataFrame([("model_2",)], "model_name string")
    _two_runs(spark, chunks, f"{scratch}/in", "player_messages",
              lambda s: sj.predict_stream(spark, s, model, out, ckpt))
    prepared = messages.prepare_sessions(messages.ingest_messages(tables.load(spark, d, "player_messages")))
    want = prepared.select(
        "msg_id", "player_id", "session_id", F.lit("model_2").alias("model_name"),
        scoring.predicted_overall_score(), scoring.predicted_stars(),
    )
    assert rows_of_spark(sj.read_predictions(spark, out)) == rows_of_spark(want)


def test_evaluation_with_batches_out_of_order(spark, data_dir, scratch):
    chunks = _cut(_source(data_dir, "label_buffer", "seq"), f"{scratch}/in", parts=5)
    # The last part of the buffer arrives second.
    chunks = [chunks[0], chunks[4], chunks[1], chunks[2], chunks[3]]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _two_runs(spark, chunks[:4], f"{scratch}/in", "label_buffer",
              lambda s: sj.evaluation_stream(spark, s, out, ckpt))
    _drop(chunks, f"{scratch}/in", 4, 5)
    sj.evaluation_stream(spark, streams.stream_folder(spark, f"{scratch}/in", "label_buffer", max_files_per_trigger=1),
                         out, ckpt)
    want = evaluation.acceptance_report(tables.load(spark, f"{data_dir}/sf0.001", "label_buffer"))
    assert rows_of_spark(sj.read_evaluation_report(spark, out)) == rows_of_spark(want)


def test_upserts_resume_after_a_stop(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    names = ("football_players", "medical_records", "social_stats")
    chunks = {n: _cut(_source(data_dir, n), f"{scratch}/{n}", parts=4) for n in names}
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for start, stop in ((0, 2), (2, 4)):
        for n in names:
            _drop(chunks[n], f"{scratch}/{n}", start, stop)
        srcs = [streams.stream_folder(spark, f"{scratch}/{n}", n, max_files_per_trigger=1) for n in names]
        sj.upsert_stream(spark, *srcs, out, ckpt, merge_every=3)
    merged = merge.merge_players(*[tables.load(spark, d, n) for n in names])
    cols = ["player_id", "football_src_ord", "medical_src_ord", "social_src_ord"]
    assert rows_of_spark(sj.read_players(spark, out).select(*cols)) == rows_of_spark(merged.select(*cols))


def test_tables_stored_as_folders_stream_too(spark, data_dir, scratch):
    table = _source(data_dir, "label_buffer", "seq")
    folder = f"{scratch}/tables/label_buffer.parquet"
    os.makedirs(folder)
    _drop(_cut(table, folder, parts=3), folder, 0, 3)
    out = f"{scratch}/out"
    sj.evaluation_stream(spark, streams.stream_table(spark, f"{scratch}/tables", "label_buffer", max_files_per_trigger=1),
                         out, f"{scratch}/ckpt")
    want = evaluation.acceptance_report(tables.load(spark, f"{scratch}/tables", "label_buffer"))
    assert rows_of_spark(sj.read_evaluation_report(spark, out)) == rows_of_spark(want)
    assert rows_of_spark(want) == rows_of_spark(
        evaluation.acceptance_report(tables.load(spark, f"{data_dir}/sf0.001", "label_buffer")))


def test_a_late_batch_renews_only_its_own_slices(spark, scratch):
    # Made-up pairs of which all are errors; the second of five files arrives last but one.
    table = pa.table({"seq": pa.array(range(50), pa.int64()), "player_id": pa.array([1] * 50, pa.int64()),
                      "session_id": ["s"] * 50, "expert_label": pa.array([1] * 50, pa.int32()),
                      "classifier_label": pa.array([2] * 50, pa.int32()),
                      "buffered_at": pa.array([None] * 50, pa.timestamp("us"))})
    folder, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(folder)
    _drop([table.slice(10 * i, 10) for i in (0, 2, 3, 1, 4)], folder, 0, 5)
    sj.evaluation_stream(spark, streams.stream_folder(spark, folder, "label_buffer", max_files_per_trigger=1),
                         out, f"{scratch}/ckpt", width=10)
    report = sj.read_evaluation_report(spark, out).first()
    assert (report["num_sessions"], report["total_errors"], report["max_consecutive_errors"]) == (50, 50, 50)
    renewed = spark.read.parquet(f"{out}/{sj.SLICES}").orderBy("batch_id").select("slice").collect()
    assert [r["slice"] for r in renewed] == [0, 20, 30, 10, 40]


def test_evaluation_reads_the_streamed_label_pairs(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    sessions, labels = tables.load(spark, d, "session_store"), tables.load(spark, d, "expert_labels")
    out = f"{scratch}/out"
    sj.label_pairs_stream(spark, streams.stream_table(spark, d, "session_store"), labels, out, f"{scratch}/pairs")
    buffer = streams.stream_folder(spark, f"{out}/{sj.LABEL_PAIRS}", "label_buffer")
    sj.evaluation_stream(spark, buffer, out, f"{scratch}/evaluation")
    want = evaluation.acceptance_report(evaluation.build_label_pairs(sessions, labels))
    assert rows_of_spark(sj.read_evaluation_report(spark, out)) == rows_of_spark(want)


def test_upserts_of_a_long_delivered_file(spark, scratch):
    # Made-up rows; the second file brings every fourth player of the first again.
    n, head = 20_000, "id_player,short_name,numberOfLikes,numberOfFollowers\n"
    texts = [head + "".join(f"{i},n{i},{i},7\n" for i in range(0, n, step)) for step in (1, 4)]
    os.makedirs(f"{scratch}/in")
    pq.write_table(pa.table({"file_id": [1, 2], "source": ["social"] * 2, "content": texts}), f"{scratch}/in/part-0.parquet")
    sj.upsert_files_stream(spark, streams.stream_folder(spark, f"{scratch}/in", "source_files"), f"{scratch}/out", f"{scratch}/ckpt")
    files = spark.read.parquet(f"{scratch}/in")
    behind = sj.upsert_latency(files, sj.read_players(spark, f"{scratch}/out")).where("source = 'social'").orderBy("file_id").collect()
    assert [tuple(r) for r in behind] == [(1, "social", n // 4, n // 4), (2, "social", 0, 0)]


def test_upsert_latency_leaves_the_records_of_players_unread(spark, scratch):
    # Made-up rows of one short file.
    files = spark.createDataFrame([(1, "social", "id_player,short_name,numberOfLikes,numberOfFollowers\n7,Ann,1,2\n")], schemas.SOURCE_FILES)
    files.write.parquet(f"{scratch}/in")
    sj.upsert_files_stream(spark, streams.stream_folder(spark, f"{scratch}/in", "source_files"), f"{scratch}/out", f"{scratch}/ckpt")
    behind = sj.upsert_latency(files, sj.read_players(spark, f"{scratch}/out"))
    assert "max_by" not in behind._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in behind.collect()) == [(1, s, 0, 0) for s in merge.SOURCES]
