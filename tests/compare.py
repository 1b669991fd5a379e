"""Comparing a Spark result with rows from DuckDB, as multisets with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("football_players", "medical_records", "social_stats", "player_messages", "session_store",
          "expert_labels", "label_buffer", "candidate_runs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return f"spark-only {only_s}\nduckdb-only {only_d}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows: Counter, duck_rows: Counter) -> bool:
    """Equal multisets, pairing rows left over from exact matching by closeness.

    Rows are first compared after rounding to six places; averages that sit on
    a rounding boundary then differ only in the last place and still pair up.
    """
    if spark_rows == duck_rows:
        return True
    left = list((spark_rows - duck_rows).elements())
    right = list((duck_rows - spark_rows).elements())
    if len(left) != len(right) or len(left) > 1000:
        return False
    for row in left:
        match = next((i for i, other in enumerate(right) if _close(row, other)), None)
        if match is None:
            return False
        right.pop(match)
    return True
