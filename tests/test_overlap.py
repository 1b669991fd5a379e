"""Players that sources share, estimated over several batches and a restart."""

from __future__ import annotations

from itertools import combinations

import pytest

from starsmith.operators.merge import SOURCES
from starsmith.plans import queries as q
from starsmith.streaming import overlap


def test_sketches_over_batches_and_a_restart(spark, scratch):
    # Made-up ids, more than a sketch holds; every second file repeats players of the first.
    ids = {"football": range(0, 150_000), "medical": range(100_000, 220_000), "social": range(0, 300_000, 3)}
    for first in (0, 1):
        for source, players in ids.items():
            half = players[len(players) // 4:] if first else players[:len(players) // 2]
            spark.range(half.start, half.stop, half.step).toDF("player_id").coalesce(1).write.mode("append").parquet(f"{scratch}/{source}")
        streams = [spark.readStream.schema("player_id bigint").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{s}") for s in SOURCES]
        overlap.shared_players_stream(spark, *streams, f"{scratch}/out", f"{scratch}/checkpoint")
    found = {(r["source"], r["other_source"]): tuple(r)[2:] for r in overlap.read_shared_players(spark, f"{scratch}/out").collect()}
    for a, b in combinations(SOURCES, 2):
        want = (len(ids[a]), len(ids[b]), len(set(ids[a]) & set(ids[b])))
        assert found[a, b] == pytest.approx(want, rel=0.05)


def test_small_tables_are_counted_exactly(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    found = {(r["source"], r["other_source"]): r["shared_players"] for r in q.shared_players_sketch(spark, d).collect()}
    keys = q.player_key_union(spark, d).collect()
    assert found == {(a, b): sum(r[f"in_{a}"] and r[f"in_{b}"] for r in keys) for a, b in combinations(SOURCES, 2)}
