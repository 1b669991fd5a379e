"""Positions in a global order without a single task.

The rows are range-partitioned on the whole order, so rows with equal leading
keys are spread as well, and sorted inside each partition.  They are written
once with their place in the partition; the partitions' row counts then give
each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starsmith.session import run_folder

# monotonically_increasing_id keeps a row's place in its partition in the low bits.
PLACE_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` with ``position``, each row's 0-based rank in ``order``, and ``total``, the number of rows.

    Rows that are equal in ``order`` get different positions in any order.
    """
    spark = df.sparkSession
    path = run_folder(spark, "ordered")
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    ordered.write.parquet(path)
    part = F.shiftright("_id", PLACE_BITS)
    rows = spark.read.schema(ordered.schema).parquet(path).withColumn("_part", part)
    # One row for each written partition.
    sizes = rows.groupBy("_part").count()
    offsets = sizes.select(
        F.col("_part").alias("_sized"),
        (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    place = F.col("_id") - F.shiftleft("_part", PLACE_BITS)
    return rows.join(F.broadcast(offsets), F.col("_part") == F.col("_sized")).select(
        *df.columns, (F.col("_before") + place).alias("position"), "total")
