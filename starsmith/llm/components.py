"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.common import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger neighbours (or its smaller ones and itself) to the smallest node around it."""
    around = edges if not larger else edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = around.toDF("node", "near")
    least = around.groupBy("node").agg(F.min("near").alias("least")).select(
        F.col("node").alias("center"), F.least("node", "least").alias("least"))
    linked = around.join(least, F.col("node") == F.col("center"))
    if larger:
        linked = linked.where(F.col("near") > F.col("node")).select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        linked = linked.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("center").alias("high"), F.col("least").alias("low")))
    return linked.where(F.col("high") != F.col("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node but the roots.

    ``edges`` has two columns of comparable node ids; self-links, repeated links
    and both directions are fine.  Large-star and small-star steps alternate until
    nothing changes, which takes about log(n) rounds even for long chains.  Each
    round is written to the shared folder, so a lost executor repeats one round.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    state = None
    while True:
        edges = staged(_stars(_stars(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
