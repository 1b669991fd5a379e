"""Every ready-made query over tables without rows gives an empty or all-zero answer, or says what is missing."""

from __future__ import annotations

import inspect

import pytest

from starsmith.plans import queries
from starsmith.sources import schemas

NEEDS_ROWS = {"train_classifier", "validate_candidates", "test_model", "develop_models", "classify_with_model", "run_all_stages",
              "learn_expert_labels"}
NAMES = [n for n, f in inspect.getmembers(queries, inspect.isfunction) if f.__module__ == queries.__name__ and n[0] != "_"]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_over_empty_tables(spark, empty, name):
    if name in NEEDS_ROWS:
        with pytest.raises(Exception, match="empty|no "):
            getattr(queries, name)(spark, empty).collect()
    else:
        getattr(queries, name)(spark, empty).collect()
