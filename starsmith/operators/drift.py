"""How far newly arriving values have moved away from earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsmith.session import run_folder
from starsmith.sources.schemas import FEATURE_NAMES


def feature_drift(baseline: DataFrame, arriving: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per feature the rows of both sides and ``drift``, the Kolmogorov-Smirnov distance of their values.

    That is the greatest difference between the shares of both sides that are at most x, for any x: 0 for
    equal distributions, 1 for ranges that do not overlap, null if a side has no rows.  Null
    counts as smaller and NaN as greater than every number.

    Equal values are counted before anything is sorted.  The counts are range-partitioned and
    summed up inside each partition; one row per partition and feature carries the sums across.
    """
    spark, path = baseline.sparkSession, f"{run_folder(baseline.sparkSession, 'feature_drift')}/counts"

    def values(df: DataFrame, old: int, new: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return df.select(F.explode(pairs).alias("_pair")).select("_pair.*", F.lit(old).alias("old"), F.lit(new).alias("new"))

    # A row that counts for neither side, so that every feature is reported.
    no_rows = values(spark.range(1).select(*[F.lit(None).alias(f) for f in features]), 0, 0)
    counts = values(baseline, 1, 0).unionByName(values(arriving, 0, 1)).unionByName(no_rows).groupBy("feature", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    ordered = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    ordered.write.parquet(path)
    counts = spark.read.schema(ordered.schema).parquet(path)

    feature, earlier = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = counts.groupBy("feature", "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).select(
        "feature", "part",
        *[F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before") for side in ("old", "new")],
        F.sum("old").over(feature).alias("baseline_rows"), F.sum("new").over(feature).alias("new_rows"))
    upto = Window.partitionBy("feature", "part").orderBy("value")
    sums = counts.select("feature", "part", F.sum("old").over(upto).alias("old"), F.sum("new").over(upto).alias("new"))
    old_share = F.try_divide(F.col("old_before") + F.col("old"), F.col("baseline_rows"))
    new_share = F.try_divide(F.col("new_before") + F.col("new"), F.col("new_rows"))
    return sums.join(parts, ["feature", "part"]).groupBy("feature").agg(
        F.max("baseline_rows").alias("baseline_rows"), F.max("new_rows").alias("new_rows"),
        F.max(F.abs(old_share - new_share)).alias("drift"))
