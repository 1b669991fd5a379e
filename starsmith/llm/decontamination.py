"""Benchmark decontamination by winnowing.

A window is ``span`` consecutive words of a benchmark item, or the whole item
if it is shorter.  Of the word k-gram hashes inside a window only the smallest
is kept as its fingerprint.  A document that holds the window selects the same
hash, so joining the fingerprints of both sides finds every document that may
share a window.  Those documents' windows are then compared word by word, and
overlapping hits join into longer shared spans.  Everything runs in column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.common import attach, gram_hashes, set_aside, staged, words_of

SPAN_WORDS = 10
GRAM_WORDS = 5


def _gram_words(length: int) -> int:
    return min(GRAM_WORDS, length)


def _fingerprints(length: int) -> Column:
    """For each word of a text, the fingerprint of the window of ``length`` words that starts there."""
    grams = f"grams_{_gram_words(length)}"
    last = length - _gram_words(length)
    if not last:
        return F.col(grams)
    return F.transform(grams, lambda h, i: F.least(h, *[F.get(F.col(grams), i + j) for j in range(1, last + 1)]))


def _with_grams(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``texts`` with ``words`` and the k-gram hashes that windows of ``lengths`` words need."""
    texts = texts.withColumn("words", words_of(F.col("text"))).drop("text")
    for k in sorted({_gram_words(n) for n in lengths}):
        texts = texts.withColumn(f"grams_{k}", gram_hashes(F.col("words"), k))
    return texts


def _window_text(start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start + 1, F.lit(length)), " ")


def _is_shared(fingerprint: Column) -> Column:
    """Whether the sorted array ``shared`` holds the fingerprint, by a binary search in ``steps`` of halving size."""
    last = F.aggregate("steps", F.lit(-1), lambda at, step: F.when(F.get("shared", at + step) <= fingerprint, at + step).otherwise(at))
    return F.get("shared", last) == fingerprint


def _cut_windows(length: int) -> Column:
    """The windows of ``length`` words whose fingerprint is in ``shared``."""
    places = F.transform(_fingerprints(length), lambda h, i: F.when(_is_shared(h) & (i <= F.size("words") - length), i))
    return F.transform(F.array_compact(places), lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"), _window_text(i, length).alias("window")))


def benchmark_windows(benchmark: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """``item_id``, ``window`` (its words) and ``fingerprint`` of each distinct window of the items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    items = _with_grams(items, list(range(1, span + 1))).where(F.size("words") > 0)
    parts = []
    for n in range(1, span + 1):
        fits = F.size("words") >= span if n == span else F.size("words") == n
        parts.append(
            items.where(fits).select("item_id", "words", F.posexplode_outer(_fingerprints(n)).alias("start", "fingerprint"))
            .where(F.col("start") <= F.size("words") - n)
            .select("item_id", F.lit(n).alias("length"), _window_text(F.col("start"), n).alias("window"), "fingerprint"))
    windows = parts[0]
    for part in parts[1:]:
        windows = windows.union(part)
    return staged(windows.distinct(), "benchmark_windows")


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Per row of ``docs``: its words, those inside benchmark windows, and the items they come from.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` and ``items`` (sorted
    item ids).  ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  A null text has no words.  Repeated
    rows keep one result each.  An item without an id marks words but is not
    listed, and items that share an id count as one.
    """
    windows = benchmark_windows(benchmark, span)
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most span numbers
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"))
    if not lengths:
        nothing = F.lit(0).cast("bigint")
        return texts.select("doc_id", "text_hash", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"),
                            nothing.alias("n_hit"), F.array().cast("array<string>").alias("items"))

    selected = F.array_distinct(F.concat(*[_fingerprints(n) for n in lengths]))
    # A plain explode would add a filter on the array, which repeats all the work behind it.
    fingerprints = _with_grams(texts, lengths).select("doc_id", "text_hash", F.explode_outer(selected).alias("fingerprint"))
    shared = staged(
        fingerprints.join(windows.select("fingerprint").distinct(), "fingerprint")
        .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("fingerprint")).alias("shared"))
        .withColumn("steps", F.transform(F.sequence(F.floor(F.log2(F.size("shared"))).cast("int"), F.lit(0), F.lit(-1)),
                                         lambda i: F.pow(F.lit(2), i).cast("int"))), "shared_fingerprints")

    # Only documents that share a fingerprint have their windows cut out for comparison.
    marked = _with_grams(attach(texts, shared), lengths)
    rows = staged(marked.select("doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"),
                                F.when(F.col("shared").isNotNull(), F.concat(*[_cut_windows(n) for n in lengths])).alias("cut")), "document_windows")

    hits = (
        rows.select("doc_id", "text_hash", F.explode("cut").alias("cut")).select("doc_id", "text_hash", "cut.*").distinct()
        .join(windows.groupBy("window").agg(F.collect_set("item_id").alias("items")), "window")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items")))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    hits = hits.select("doc_id", "text_hash", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
                       F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return attach(rows, hits).select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """The rows of ``docs`` that share no window with ``benchmark``, all columns kept."""
    found = find_contamination(docs, benchmark, span).where("n_hit > 0").select("doc_id", "text_hash").distinct()
    rows, names = set_aside(docs, "text")
    rows = rows.withColumns({"doc_id": F.col(names["doc_id"]), "text_hash": F.xxhash64("text")})
    return attach(rows, found, "left_anti").select(*[F.col(name).alias(c) for c, name in names.items()])
