"""Scoring texts by prediction by partial matching (PPM).

A trie counts which byte follows each context of up to ``DEPTH`` bytes in the
training texts, across word boundaries.  A byte is predicted by the longest
context that has been seen.  An escape to a shorter context has half a count for each of
the context's distinct bytes (method D), and bytes that the longer one has seen are excluded.
Texts are read in lower case with single spaces, as one run of bytes with an end.

The trie is a table and never gathered in one place.  Texts are dealt into
blocks, and a block asks the table once for each distinct run of bytes and word in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.common import staged

DEPTH = 5
# Before and after every text; neither byte occurs in one, as they are white space.
BEFORE_TEXT, AFTER_TEXT = b"\n" * DEPTH, b"\t"
# Bytes of text that share one request for scores.
BLOCK_BYTES = 1 << 25
# Bytes of a block whose grams are counted before they are merged with those of the others.
PART_BYTES = 1 << 22
# Places of a block worked on at a time.
PLACES_AT_ONCE = 1 << 20


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a block number to ``doc_id``, ``learned`` and ``text``, and brings the texts into the form that is scored."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        texts, blocks = [], []
        for text in batch.column(2).cast(pa.large_binary()).to_pylist():
            texts.append(b" ".join((text or b"").lower().split()))
            blocks.append(block)
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                block, size = block + 1, 0
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary()),
                                          pa.array(blocks, pa.int64())], ["doc_id", "learned", "text", "block"])


def _grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts and their ends, each with the ``DEPTH`` bytes before it as one number, and its text."""
    data = np.frombuffer(b"".join(part for text in texts for part in (BEFORE_TEXT, text, AFTER_TEXT)), np.uint8)
    ends = np.cumsum([len(text) + DEPTH + 1 for text in texts])
    for start in range(DEPTH, len(data), PLACES_AT_ONCE):
        part = data[start - DEPTH:start + PLACES_AT_ONCE]
        n = len(part) - DEPTH
        gram = part[:n].astype(np.int64)
        for i in range(1, DEPTH + 1):
            gram <<= 8
            gram |= part[i:n + i]
        first, last = np.searchsorted(ends, [start, start + n - 1], side="right")
        edges = np.clip(np.append(ends[first:last], start + n) - start, 0, n)
        owner = np.repeat(np.arange(first, last + 1, dtype=np.int32), np.diff(edges, prepend=0))
        real = part[DEPTH:] != BEFORE_TEXT[0]
        yield gram[real], owner[real]


def _words(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: keys of the distinct words, and for each word of the texts its place among them and its text.

    Every text ends with an empty word.  Keys are hashes below zero, where no gram is.
    """
    ends, first = np.cumsum([len(text) for text in texts]), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PLACES_AT_ONCE)))
        split = pc.split_pattern(pa.array([text + b" " if text else text for text in texts[first:last]], pa.binary()), " ")
        coded = split.flatten().dictionary_encode()
        keys = np.array([~(xxhash.xxh64_intdigest(word, 42) >> 1) for word in coded.dictionary.to_pylist()], np.int64)
        yield keys, coded.indices.to_numpy(), np.repeat(np.arange(first, last, dtype=np.int32), np.diff(split.offsets.to_numpy()))
        first = last


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted ``keys`` and the sum of ``n`` for each."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(n, first)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several (keys, occurrences) as one, with each key once and in order."""
    keys, n = (np.concatenate(part) for part in zip(*parts))
    order = np.argsort(keys, kind="stable")
    return _sums(keys[order], n[order])


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct gram and word of a block (``learned``, ``text``, ``block``), with its occurrences in texts to learn from."""
    def counted(texts: list[bytes], learned: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        found, flags = [], np.array(learned, np.int8)
        for gram, owner in _grams(texts):
            marked = np.sort(gram << 1 | flags[owner])
            found.append(_sums(marked >> 1, marked & 1))
        for words, word, owner in _words(texts):
            found.append((words, np.bincount(word, flags[owner], len(words)).astype(np.int64)))
        return _merged(found)

    def finished(block: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, n = _merged(parts)
        for start in range(0, len(keys), PLACES_AT_ONCE):
            some = slice(start, start + PLACES_AT_ONCE)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[some]), block)), pa.array(keys[some]), pa.array(n[some])], ["block", "key", "n"])

    current, parts, texts, learned, size = -1, [], [], [], 0
    for batch in batches:
        for flag, text, block in zip(*batch.columns):
            if texts and (size >= PART_BYTES or block.as_py() != current):
                parts.append(counted(texts, learned))
                texts, learned, size = [], [], 0
                # Merging when the new parts outgrow the first keeps both work and memory small.
                if sum(len(keys) for keys, _ in parts[1:]) > len(parts[0][0]):
                    parts = [_merged(parts)]
            if parts and block.as_py() != current:
                yield from finished(current, parts)
                parts = []
            current = block.as_py()
            texts.append(text.as_py())
            learned.append(flag.as_py())
            size += len(texts[-1])
    if texts:
        yield from finished(current, parts + [counted(texts, learned)])


def _score_texts(texts: list[bytes], keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The score of each text, from sorted ``keys`` that hold all its grams and their ``values``."""
    total = np.zeros(len(texts))
    for gram, owner in _grams(texts):
        # Sorted lookups stay in the cache; the text's place rides along in the 15 bits that a gram leaves free.
        for first in range(owner[0], owner[-1] + 1, 1 << 15) if len(owner) else ():
            some = slice(*np.searchsorted(owner, [first, first + (1 << 15)]))
            marked = np.sort(gram[some] << 15 | owner[some] - first)
            starts = np.diff(marked >> 15, prepend=-1) != 0
            value = values[np.searchsorted(keys, marked[starts] >> 15)]
            sums = np.bincount(marked & (1 << 15) - 1, value[np.cumsum(starts) - 1])
            total[first:first + len(sums)] += sums
    return total


def gram_scores(grams: DataFrame) -> DataFrame:
    """The log10 probability of the last byte of each gram after the others: ``gram``, ``score``.

    ``grams`` has ``gram`` and ``n``, its occurrences in training, which may be zero.  Works from the empty context up, with
    the scores of one length joined to the grams that are one byte longer.
    """
    def counts(length: int) -> DataFrame:
        shortened = F.col("gram").bitwiseAND((1 << 8 * (length + 1)) - 1)
        return grams.groupBy(shortened.alias("gram")).agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("gram", 8))

    def with_context(found: DataFrame, *more: Column) -> DataFrame:
        # A context has at most 256 next bytes, so no group is large.
        same = Window.partitionBy("context")
        return found.withColumns({"total": F.sum("n").over(same), "distinct": F.sum((F.col("n") > 0).cast("int")).over(same)}
                                 | {"excluded": c.over(same) for c in more})

    def chance(seen: Column, total: Column, new: Column, below: Column) -> Column:
        """Half a count of each seen byte goes to the escape; an escape that is certain costs nothing."""
        return F.when(seen > 0, F.log10(F.try_divide(seen - 0.5, total))).otherwise(
            F.when(new > 0, F.log10(F.try_divide(new / 2, total))).otherwise(0.0) + below)

    n, total, distinct = F.col("n"), F.col("total"), F.col("distinct")
    # ``score`` is for texts whose longest known context this is, ``below`` for after an escape from it.
    # ``below`` has no meaning, and may be null, where the context has seen the byte or is itself unseen.
    scores = with_context(counts(0)).withColumn("below", -F.log10(F.greatest(256 - distinct, F.lit(1))))
    scores = scores.withColumn("score", F.when(total > 0, chance(n, total, distinct, F.col("below"))).otherwise(F.col("below")))
    for length in range(1, DEPTH + 1):
        shorter = scores.select(*[F.col(c).alias(f"shorter_{c}") for c in ("gram", "n", "total", "distinct", "below", "score")])
        known = counts(length).join(shorter, F.col("gram").bitwiseAND((1 << 8 * length) - 1) == F.col("shorter_gram"))
        known = with_context(known, F.sum(F.when(n > 0, F.col("shorter_n")).otherwise(0)))
        scores = known.withColumn("below", chance(
            F.col("shorter_n"), F.col("shorter_total") - F.col("excluded"), F.col("shorter_distinct") - distinct, F.col("shorter_below")))
        scores = scores.withColumn("score", F.when(total > 0, chance(n, total, distinct, F.col("below"))).otherwise(F.col("shorter_score")))
    return scores.select("gram", "score")


def score_documents(docs: DataFrame, in_training: Column) -> DataFrame:
    """Log10 probabilities of every text under a trie trained on the rows where ``in_training`` holds.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score`` (PPM).  A null text is empty.  Repeated rows are learned each time.
    """
    columns = docs.select("doc_id", F.coalesce(in_training, F.lit(False)).alias("learned"), F.col("text").cast("binary").alias("text"))
    blocks = staged(columns.mapInArrow(_in_blocks, columns.withColumn("block", F.lit(0).cast("bigint")).schema), "text_blocks", compression="zstd")
    asked = blocks.select("learned", "text", "block").mapInArrow(_count_keys, "block bigint, key bigint, n bigint")
    # Each key is kept with the blocks that ask for it, those of about a thousand tasks in a row.
    near = F.shiftright("block", 42).alias("near")
    counts = staged(asked.repartition("key").groupBy("key", near).agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")).drop("near"),
                    "counts", compression="zstd")
    grams, words = counts.where(F.col("key") >= 0), counts.where(F.col("key") < 0)
    word_counts = words.groupBy("key").agg(F.sum("n").cast("double").alias("value"))
    totals = word_counts.agg(F.sum("value").alias("tokens"), F.count_if(F.col("value") > 0).alias("distinct")).first()
    tokens_seen, distinct = int(totals["tokens"] or 0), totals["distinct"]

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, values = answers["key"].to_numpy(), answers["value"].to_numpy()
        order = np.argsort(keys)
        keys, values, found = keys[order], values[order], texts["text"].to_pylist()
        size = len(found)
        n_tokens, n_known, base_score = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size)
        for distinct_words, word, owner in _words(found):
            n = values[np.searchsorted(keys, distinct_words)]
            n_tokens += np.bincount(owner, minlength=size)
            n_known += np.bincount(owner[(n > 0)[word]], minlength=size)
            base_score += np.bincount(owner, np.log10((n + 1) / (tokens_seen + distinct + 1))[word], size)
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": n_tokens, "n_known": n_known, "train_tokens": np.full(size, tokens_seen),
                         "base_score": base_score, "score": _score_texts(found, keys, values)})

    # The answer for a word is its count, for a gram its score.
    scores = gram_scores(grams.select(F.col("key").alias("gram"), "n")).select(F.col("gram").alias("key"), F.col("score").alias("value"))
    answers = grams.join(scores, "key").select("key", "value", "blocks").union(words.join(word_counts, "key").select("key", "value", "blocks"))
    sums = {"n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double"}
    by_text = docs.select("doc_id", *[F.lit(0).cast(kind).alias(name) for name, kind in sums.items()]).schema
    return blocks.select("doc_id", "text", "block").groupBy("block").cogroup(
        answers.select(F.explode("blocks").alias("block"), "key", "value").groupBy("block")).applyInArrow(scored, by_text)
