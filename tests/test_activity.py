"""Streams of late messages and error streaks equal a search over the whole table, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import duck, rows_of_duck, rows_of_spark
from starsmith.plans import reference_sql as sql
from starsmith.sources import schemas, streams
from starsmith.streaming import activity, alerts

START = dt.datetime(2025, 3, 30, 1, 0)


@pytest.fixture()
def deliver(spark, scratch):
    """A function that delivers rows of a table in files of the given sizes and runs a job after each half of them."""
    def run(table: pa.Table, name: str, sizes: list[int], job) -> str:
        folder, start = f"{scratch}/in", 0
        os.makedirs(folder)
        for i, size in enumerate(sizes):
            pq.write_table(table.slice(start, size), f"{folder}/part-{i:03d}.parquet")
            start += size
            if i in (len(sizes) // 2, len(sizes) - 1):
                job(streams.stream_folder(spark, folder, name, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ckpt")
        assert start >= table.num_rows
        return f"{scratch}/out"
    return run


def test_late_messages_still_count(spark, data_dir, deliver):
    path = f"{data_dir}/sf0.001"
    rows = pq.read_table(f"{path}/player_messages.parquet")
    order = list(range(rows.num_rows))
    random.Random(1).shuffle(order)
    # Some messages come again at the end.
    rows = pa.concat_tables([rows.take(order), rows.slice(0, 30)])
    out = deliver(rows, "player_messages", [100, 1, 300, rows.num_rows], activity.messages_per_hour_stream)
    assert rows_of_spark(activity.read_messages_per_hour(spark, out)) == rows_of_duck(duck(path), sql.MESSAGES_PER_HOUR)


def message(msg_id: int, player: int, minute: float) -> dict:
    """A message made up for the test, sent some minutes after the start."""
    body = f'{{"player_id": {player}, "football": null, "medical": null, "social": null}}'
    at = START + dt.timedelta(minutes=minute)
    return {"msg_id": msg_id, "player_key": None, "body": body, "sent_at": at if msg_id % 5 else None, "received_at": at}


def test_bursts_join_when_a_late_message_fills_the_gap(spark, deliver):
    minutes = {1: [0, 59.9, 118, 300, 360, 500], 2: [10, 70, 129.99, 2000]}
    rows = [message(100 * player + i, player, m) for player, times in minutes.items() for i, m in enumerate(times)]
    # The one in the middle of player 1's first burst comes last.
    rows = [r for r in rows if r["msg_id"] != 101] + [r for r in rows if r["msg_id"] == 101]
    schema = pa.schema([("msg_id", pa.int64()), ("player_key", pa.int64()), ("body", pa.string()),
                        ("sent_at", pa.timestamp("us")), ("received_at", pa.timestamp("us"))])
    assert schema.names == schemas.PLAYER_MESSAGES.fieldNames()
    out = deliver(pa.Table.from_pylist(rows, schema), "player_messages", [4, 3, 3], activity.message_bursts_stream)
    found = {(r["player_id"], *[round((r[at] - START).total_seconds() / 60, 3) for at in ("first_at", "last_at")], r["messages"])
             for r in activity.read_message_bursts(spark, out).collect()}
    # A gap of exactly an hour opens a new burst.
    assert found == {(1, 0, 118, 3), (1, 300, 300, 1), (1, 360, 360, 1), (1, 500, 500, 1), (2, 10, 10, 1), (2, 70, 129.99, 2), (2, 2000, 2000, 1)}


@pytest.mark.parametrize("threshold", [0, 1, 3])
def test_alerts_come_once_whatever_the_batches(spark, deliver, threshold):
    rng = random.Random(threshold)
    rows = [{"seq": 3 * i, "player_id": rng.choice([1, 1, 1, 2, 3]), "session_id": f"s{i}", "expert_label": rng.choice([1, 2, None, 2]),
             "classifier_label": rng.choice([1, 1, 2]), "buffered_at": None} for i in range(300)]
    want, streaks = set(), {}
    for r in rows:
        first, length = streaks.get(r["player_id"], (r["seq"], 0))
        streaks[r["player_id"]] = (first, length + 1)
        if r["expert_label"] == r["classifier_label"]:
            del streaks[r["player_id"]]
        elif length == threshold:
            want.add((r["seq"], r["player_id"], r["session_id"], first))
    schema = pa.schema([("seq", pa.int64()), ("player_id", pa.int64()), ("session_id", pa.string()), ("expert_label", pa.int32()),
                        ("classifier_label", pa.int32()), ("buffered_at", pa.timestamp("us"))])
    out = deliver(pa.Table.from_pylist(rows, schema), "label_buffer", [1, 2, 90, 3, 204], lambda stream, out, ckpt: alerts.error_streak_stream(
        spark, stream, out, ckpt, max_consecutive_errors_threshold=threshold, width=20))
    found = [tuple(r) for r in alerts.read_alerts(spark, out).collect()]
    assert len(found) == len(set(found)) and set(found) == want
