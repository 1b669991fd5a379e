"""Results do not depend on shuffle partitioning, and a replayed batch writes once."""

from __future__ import annotations

import pytest

from compare import rows_of_spark
from starsmith.plans import queries as q
from starsmith.sources import schemas
from starsmith.streaming import sinks

QUERIES = ("rate_all_players", "latest_per_player", "error_runs", "evaluation_trajectory", "split_learning_sets",
           "history_duplicates", "build_label_pairs", "quarantine_messages")


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_for_any_partition_count(spark, data_dir, name):
    d = f"{data_dir}/sf0.001"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7", "33"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of_spark(getattr(q, name)(spark, d)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    path = f"{scratch}/table"
    schema = schemas._struct("k bigint, v string")
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    sinks.write_batch(first, path, 0)
    sinks.write_batch(spark.createDataFrame([(3, "c")], schema), path, 1)
    # Batch 1 runs again after a failure, with the same rows.
    sinks.write_batch(spark.createDataFrame([(3, "c")], schema), path, 1)
    got = sorted(tuple(r) for r in sinks.read_batches(spark, path, schema).collect())
    assert got == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]
    assert sinks.read_batches(spark, path, schema, before=1).count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_field_by_field_merge_equals_the_row_merge(spark, data_dir, folder):
    import os
    from starsmith.operators import features, merge
    from starsmith.sources import tables
    d = f"{data_dir}/{folder}"
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    srcs = [tables.load(spark, d, t) for t in ("football_players", "medical_records", "social_stats")]
    rows = merge.player_rows(*srcs, fields=features.FEATURE_FIELDS)
    by_field = merge.latest_fields_by_source(rows, features.FEATURE_FIELDS)
    by_row = merge.latest_by_source(rows)
    assert rows_of_spark(by_field.select(*by_row.columns)) == rows_of_spark(by_row)
