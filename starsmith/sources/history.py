"""Append-only history tables (prepared sessions, label pairs).

A history is a Parquet folder that only ever grows.  Each append assigns the new
rows unique ``seq`` values above every stored one, in the order the caller
gives, and writes them in ``append`` mode: stored files are never rewritten.
The new rows are range-partitioned on that order (see ``ordering``), so an
append never sorts in one task.

A missing folder reads as an empty history of the declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsmith.operators.ordering import with_positions


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored history, or an empty frame of ``schema`` when nothing was stored yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def number_rows(new_rows: DataFrame, after: int, order: Sequence[Column | str]) -> DataFrame:
    """``new_rows`` with ``seq`` values that follow ``after`` in the given order."""
    return with_positions(new_rows, order).withColumn("seq", F.col("position") + F.lit(after + 1)).drop("position", "total")


def append(spark: SparkSession, path: str, schema: StructType, new_rows: DataFrame, order: Sequence[Column | str],
           stamp_column: str | None = None, base: DataFrame | None = None) -> DataFrame:
    """Append ``new_rows`` to the history at ``path`` with fresh ``seq`` values.

    ``stamp_column`` (for example ``stored_at``) is set to the time of the
    append.  ``base`` is an earlier, read-only part of the same history kept
    elsewhere: its rows count as stored, new ``seq`` values go above them and
    the returned history includes them, but they are never copied.  Returns the
    whole history after the append.
    """
    stored = read_history(spark, path, schema)
    if base is not None:
        stored = base.select(*schema.fieldNames()).unionByName(stored)
    top = stored.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0]
    numbered = number_rows(new_rows, top, order)
    if stamp_column:
        numbered = numbered.withColumn(stamp_column, F.localtimestamp())
    numbered.select(*schema.fieldNames()).write.mode("append").parquet(path)
    history = spark.read.schema(schema).parquet(path)
    return history if base is None else base.select(*schema.fieldNames()).unionByName(history)


def import_table(df: DataFrame, path: str) -> str:
    """Start a history at ``path`` from existing rows, keeping their ``seq``."""
    df.write.mode("errorifexists").parquet(path)
    return path


# Clearing a history never deletes rows: it records the greatest seq stored at
# that moment, and readers of the current window skip everything up to it.
CLEARED = "_cleared"


def clear(spark: SparkSession, path: str, schema: StructType) -> int:
    """Start a new window of the history at ``path``; returns the seq it starts after.

    The stored rows stay where they are; ``read_window`` no longer returns them.
    """
    top = read_history(spark, path, schema).agg(F.coalesce(F.max("seq"), F.lit(-1)).cast("bigint").alias("after"))
    top.write.mode("append").parquet(f"{path}{CLEARED}")
    return int(spark.read.parquet(f"{path}{CLEARED}").agg(F.max("after")).first()[0])


def read_window(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the history appended since it was last cleared (all rows if never)."""
    return in_window(spark, path, read_history(spark, path, schema))


def in_window(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """``rows`` of the history at ``path`` that lie after its last clear (all of them if never)."""
    if not _exists(spark, f"{path}{CLEARED}"):
        return rows
    after = spark.read.schema("after bigint").parquet(f"{path}{CLEARED}").agg(F.max("after").alias("_after"))
    return rows.crossJoin(F.broadcast(after)).where(F.col("seq") > F.col("_after")).drop("_after")
