"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Two fingerprints within ``radius`` bits agree on all but ``radius`` of a few
bands, so they meet in a bucket of equal bands.  Buckets are compared with bit
planes: plane b holds bit b of 64 fingerprints in one machine word, and
carry-save counters add up 64 distances at a time.  A word is abandoned once
all its fingerprints are too far.  Links become components over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.common import set_aside, staged
from starsmith.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 2
# Bands beyond the radius: more give smaller buckets and more copies of each fingerprint.
SPARE_BANDS = 3
# Fingerprints compared in one group; larger buckets are split into pairs of blocks.
BLOCK_ROWS = 2048
# Words of 64 comparisons held in memory at a time.
WORDS_AT_ONCE = 1 << 18


def simhash(text: bytes | None, k: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority vote of the hashes of all runs of ``k`` words; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    votes, count = np.zeros(64, np.int64), max(1, len(words) - k + 1)
    for start in range(0, count, 1 << 16):
        part = words[start:start + (1 << 16) + k - 1]
        shingles = zip(*(part[i:] for i in range(k))) if len(part) >= k else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint(k: int = SHINGLE_WORDS):
    """A column function: the SimHash fingerprint of a text as a signed 64-bit number."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, k) for t in texts.cast(pa.large_binary()).to_pylist()], pa.int64())

    return of


def _exceeds(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits whose count, held in bit planes, is above ``radius``."""
    above, equal = over.copy(), ~over
    for level in reversed(range(len(counters))):
        if radius >> level & 1:
            equal &= counters[level]
        else:
            above |= equal & counters[level]
            equal &= ~counters[level]
    return above


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows i < j with j < ends[i] whose fingerprints differ in at most ``radius`` bits."""
    rows, one = np.arange(len(prints)), np.uint64(1)
    bits = np.zeros((-(-len(prints) // 64) * 64, 64), np.uint8)
    bits[:len(prints)] = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    first = (rows + 1) // 64
    spans = np.where(ends > rows + 1, (ends - 1) // 64 - first + 1, 0)
    before = np.cumsum(spans) - spans
    for start in range(0, int(spans.sum()), WORDS_AT_ONCE):
        step = np.arange(start, min(start + WORDS_AT_ONCE, int(spans.sum())))
        row = np.searchsorted(before + spans, step, side="right")
        word = first[row] + step - before[row]
        low, high = np.clip(row + 1 - word * 64, 0, 63), np.clip(ends[row] - word * 64, 1, 64)
        inside = (~np.uint64(0) << low.astype(np.uint64)) & (~np.uint64(0) >> (64 - high).astype(np.uint64))
        over, counters = ~inside, [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
        for bit in range(64):
            carry = planes[bit, word] ^ (np.uint64(0) - (prints[row] >> np.uint64(bit) & one))
            for level in range(len(counters)):
                counters[level], carry = counters[level] ^ carry, counters[level] & carry
            over |= carry
            if bit % 8 == 7:
                near = ~_exceeds(counters, over, radius)
                alive = near != 0
                row, word, over, near = row[alive], word[alive], over[alive], near[alive]
                counters = [c[alive] for c in counters]
        which, place = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield row[which], word[which] * 64 + place


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels (each row's smallest linked row) after adding the links between ``left`` and ``right``."""
    while (labels[left] != labels[right]).any():
        a, b = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _links(radius: int):
    """Per sorted partition, a link from each fingerprint to the first one that its group connects it with."""
    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        ends = np.repeat(np.append(starts[1:], len(prints)), np.diff(np.append(starts, len(prints))))
        labels = np.arange(len(prints))
        for left, right in close_pairs(prints, ends, radius):
            labels = _merge(labels, left, right)
        moved = np.flatnonzero(labels != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[moved].view(np.int64)),
                                           pa.array(prints[labels[moved]].view(np.int64))], ["left", "right"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:4], axis=1).astype(np.int64)])
            prints = np.concatenate([prints, columns[4].view(np.uint64)])
            # The last group may go on in the next batch.
            done = int(np.flatnonzero((keys != keys[-1]).any(1))[-1] + 1) if (keys != keys[-1]).any() else 0
            if done:
                yield linked(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        if len(prints):
            yield linked(keys, prints)

    return of


def near_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``left``, ``right`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct fingerprints.  Links inside a group that
    earlier links already connect are left out.
    """
    bands = radius + SPARE_BANDS
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in kept) for kept in combinations(range(bands), SPARE_BANDS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.toDF("print").select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("bands", "bucket"))
    shared = keyed.groupBy("bands", "bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    # A large bucket becomes pairs of blocks, so that no task compares all of it.
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = (
        keyed.join(shared, ["bands", "bucket"]).withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bands", "bucket", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "print"))
    group = ["bands", "bucket", "a", "b"]
    return (
        pairs.repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(_links(radius), "left bigint, right bigint").distinct())


def near_duplicates(docs: DataFrame, k: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``, the smallest id the document is linked with.

    Documents link when their fingerprints differ in at most ``radius`` bits, and
    links of links count.  Null and empty texts have fingerprint zero and link like
    others.  Repeated rows keep one result each.  ``component_id`` ignores null ids
    and is null only where no linked document has an id.
    """
    rows = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(k)("text").alias("print")),
                  "fingerprints")
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_pairs(distinct.select("print"), radius))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).withColumnRenamed("root", "least_root")
    labelled = staged(rooted.join(least, F.col("root") == F.col("least_root")).select(
        F.col("print").alias("labelled"), "component_id"), "components")
    return rows.join(labelled, F.col("print") == F.col("labelled")).select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, k: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id; all columns stay."""
    found = near_duplicates(docs, k, radius)
    # Rows without an id, or with an id that repeats, are told apart by their texts.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    group = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = found.groupBy("component_id", group.alias("group")).agg(F.min(order).alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    rows, names = set_aside(docs, "text")
    rows = rows.withColumns({"row_id": F.col(names["doc_id"]), "text_hash": F.xxhash64("text")})
    same = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["row_id", "text_hash"]).select(
        *[F.col(name).alias(c) for c, name in names.items()])
