"""Idempotent micro-batch outputs.

``foreachBatch`` may run a batch again after a failure, with the same batch id
and the same rows.  Every table a streaming job appends to is therefore
partitioned by ``batch_id`` and written with dynamic partition overwrite: a
replayed batch replaces its own partition and never adds rows twice.  Reads of
"everything before this batch" filter on ``batch_id``, so a replay sees the
same earlier state as the first attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starsmith.sources.history import _exists

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write ``df`` as the ``batch_id`` partition of the table at ``path``, divided further by ``partition_by``."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *partition_by)
        .parquet(path)
    )


def with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH, LongType())])


def read_batches(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows written so far (with ``batch_id``), or those of batches before ``before``.

    A table nothing was written to yet reads as empty.
    """
    full = with_batch(schema)
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    return df if before is None else df.where(F.col(BATCH) < F.lit(int(before)))


def read_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows one batch wrote, read from its own partition folder (empty if none)."""
    folder = f"{path}/{BATCH}={int(batch_id)}"
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def last_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The greatest batch id (below ``before``) that the table at ``path`` has rows of, from its folder names alone."""
    if not _exists(spark, path):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in entries]
    ids = [int(name.removeprefix(f"{BATCH}=")) for name in names if name.startswith(f"{BATCH}=")]
    return max((i for i in ids if before is None or i < before), default=None)


def latest_row(df: DataFrame, default: dict[str, Column]) -> DataFrame:
    """The one row of ``df`` with the greatest ``batch_id``, or ``default`` when empty.

    Used for the small per-batch state tables (one row per batch), so the
    aggregate runs over a handful of rows.
    """
    names = list(default)
    seed = df.sparkSession.range(1).select(F.lit(-1).cast("long").alias(BATCH), *[c.alias(n) for n, c in default.items()])
    rows = df.select(BATCH, *names).unionByName(seed)
    return rows.agg(F.max_by(F.struct(*names), F.col(BATCH)).alias("_s")).select("_s.*")


def previous_row(spark: SparkSession, path: str, schema: StructType, batch_id: int,
                 default: dict[str, Column]) -> DataFrame:
    """The state row the batch before ``batch_id`` wrote, or ``default`` for the first batch.

    Jobs write one state row per batch, so the previous state sits in the
    ``batch_id - 1`` partition; reading that folder alone keeps the cost per
    batch constant however long the stream runs.  When it is missing (the
    first batch, or a state written by an older run), all earlier batches are
    scanned instead.
    """
    folder = f"{path}/{BATCH}={int(batch_id) - 1}"
    if batch_id > 0 and _exists(spark, folder):
        return spark.read.schema(schema).parquet(folder).select(*default)
    return latest_row(read_batches(spark, path, schema, before=batch_id), default)
