"""Token counts of a corpus for every context length, from one exact histogram.

Documents are counted by their number of tokens.  Sums over all longer
documents then tell, for any context length, how many tokens remain when texts
are cut there, and which length covers a given share of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.common import staged
from starsmith.llm.tokens import Encoder, tokenizer_folder

# Lengths summed together first, so that no task sums over all lengths.
BAND = 1024


def token_count(folder: str | None = None):
    """A column function: the number of tokens of a text; a null text has none."""
    folder = tokenizer_folder(folder)

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(folder)
        for texts in batches:
            yield pa.array([len(encoder.encode(t or "")) for t in texts.to_pylist()], pa.int64())

    return of


def length_histogram(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document length that occurs, with sums over the documents at least as long.

    ``n_tokens`` is the length and ``n_docs`` its documents.  ``docs_from`` and
    ``tokens_from`` count documents of this length or more and their tokens.
    ``tokens_cut`` is the corpus total when every text is cut to ``n_tokens``, and
    ``share_within`` the share of documents no longer than that.  Null and empty
    texts have length zero, repeated rows count each time, and an empty table
    gives no rows.
    """
    lengths = docs.select(token_count(folder)("text").alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    lengths = staged(lengths.withColumn("band", F.floor(F.col("n_tokens") / BAND)), "lengths")
    tokens = F.col("n_tokens") * F.col("n_docs")
    longer = Window.orderBy(F.desc("band"))
    bands = lengths.groupBy("band").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    whole = Window.partitionBy()
    bands = bands.select(
        "band", (F.sum("docs").over(longer) - F.col("docs")).alias("docs_above"),
        (F.sum("tokens").over(longer) - F.col("tokens")).alias("tokens_above"),
        F.sum("docs").over(whole).alias("all_docs"), F.sum("tokens").over(whole).alias("all_tokens"))
    within = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    return lengths.join(bands, "band").select(
        "n_tokens", "n_docs", "all_docs", "all_tokens",
        (F.sum("n_docs").over(within) + F.col("docs_above")).alias("docs_from"),
        (F.sum(tokens).over(within) + F.col("tokens_above")).alias("tokens_from"),
    ).select(
        "n_tokens", "n_docs", "docs_from", "tokens_from",
        tokens_cut(F.col("n_tokens")).alias("tokens_cut"),
        ((F.col("all_docs") - F.col("docs_from") + F.col("n_docs")) / F.col("all_docs")).alias("share_within"),
        "all_docs", "all_tokens")


def tokens_cut(limit: Column) -> Column:
    """The corpus total with texts cut to ``limit`` tokens, on the row of the first length at or above it."""
    return F.col("all_tokens") - F.col("tokens_from") + limit * F.col("docs_from")


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context`` and ``tokens_cut`` for each context length, whether or not a document has it."""
    contexts = [F.struct(F.lit(n).cast("bigint").alias("context"),
                         F.min_by(tokens_cut(F.lit(n)), F.when(F.col("n_tokens") >= n, F.col("n_tokens"))).alias("cut"),
                         F.max("all_tokens").alias("whole")) for n in limits]
    return histogram.agg(F.array(*contexts).alias("rows")).select(F.explode("rows").alias("r")).select(
        "r.context", F.coalesce("r.cut", "r.whole", F.lit(0)).alias("tokens_cut"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """``share`` and ``n_tokens``, the shortest length that holds that share of the documents whole."""
    rows = [F.struct(F.lit(s).alias("share"), F.min(F.when(F.col("share_within") >= s, F.col("n_tokens"))).alias("n_tokens"))
            for s in shares]
    return histogram.agg(F.array(*rows).alias("rows")).select(F.explode("rows").alias("r")).select("r.*")
