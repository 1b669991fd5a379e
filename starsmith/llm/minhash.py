"""Document fingerprints by one-permutation MinHash.

Each run of five words is hashed once; the top bits choose one of the bins and
each bin keeps its smallest hash.  Empty bins copy a full bin picked by a fixed
sequence of random choices (optimal densification), and only the low bits of
each bin are stored.  The share of equal bins, corrected for chance matches of
so few bits, estimates the likeness of two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.common import staged
from starsmith.llm.hashing import WordHasher, mixed

SHINGLE_WORDS = 5
BINS = 256
BITS = 4


@lru_cache(maxsize=256)
def _donors(block: int) -> np.ndarray:
    """For each bin, the next 64 bins to copy from; the same for every text, so like texts fill alike."""
    draws = np.arange(BINS * 64, dtype=np.uint64) + np.uint64(BINS * 64 * block + 1)
    return (mixed(draws) % np.uint64(BINS)).astype(np.intp).reshape(BINS, 64)


def signature(hashes: np.ndarray) -> np.ndarray | None:
    """The low ``BITS`` bits of each bin's smallest hash; None without hashes."""
    if not len(hashes):
        return None
    hashes = np.sort(hashes)
    where = (hashes >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.append(True, where[1:] != where[:-1]))
    bins, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    bins[where[first]], full[where[first]] = hashes[first], True
    empty, block = np.flatnonzero(~full), 0
    while len(empty):
        usable = full[_donors(block)[empty]]
        found = usable.any(1)
        filled = empty[found]
        # Copies are hashed with their bin, so that one shared value is not a match in every bin.
        bins[filled] = mixed(bins[_donors(block)[filled, usable[found].argmax(1)]] + filled.astype(np.uint64))
        empty, block = empty[~found], block + 1
    return (bins & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def packed(bins: np.ndarray | None) -> str:
    """A signature as hexadecimal text, one digit per bin; empty for a text without words."""
    return "" if bins is None else (bins[::2] << 4 | bins[1::2]).tobytes().hex()


def likeness(a: np.ndarray | None, b: np.ndarray | None) -> float:
    """Estimated Jaccard likeness of two signatures, 0 to 1; two texts without words are alike."""
    if a is None or b is None:
        return float(a is None and b is None)
    chance = 2.0 ** -BITS
    return max(0.0, (float((a == b).mean()) - chance) / (1 - chance))


class Printer:
    """Signatures of texts, letters in lower case where ASCII."""

    def __init__(self) -> None:
        self.hasher = WordHasher(SHINGLE_WORDS)

    def __call__(self, text: str) -> np.ndarray | None:
        return signature(self.hasher.runs(text.encode("utf-8", "surrogatepass").lower()))


def fingerprint_column():
    """A column function: the packed fingerprint of a text; a null text is empty."""
    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        sign = Printer()
        return pa.array([packed(sign(t or "")) for t in texts.to_pylist()], pa.string())

    return of


RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(doc_id: int, text: str, sign: np.ndarray | None, following: str, next_sign: np.ndarray | None, printer: Printer) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    edited_sign = printer(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), packed(sign),
            packed(edited_sign), likeness(sign, edited_sign), likeness(sign, next_sign))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def _fields(extra: list[tuple[str, pa.DataType]]) -> pa.Schema:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.schema(list(zip([c.split()[0] for c in RESULT.split(", ")], kinds)) + extra)


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row of a sorted partition with the next; the first and last rows also give their texts."""
    schema, printer = _fields([("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())]), Printer()
    held = first = None
    for batch in batches:
        done = []
        for part, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            sign = printer(text)
            if held is None:
                first = (None,) * 7 + (part, text, None)
            else:
                done.append(_compared(*held, text, sign, printer) + (part, None, None))
            held = (doc_id, text, sign)
        yield _batch(done, schema)
    if held:
        yield _batch([first, (held[0],) + (None,) * 6 + (part, None, held[1])], schema)


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same comparison for pairs of rows from neighbouring partitions."""
    schema, printer = _fields([]), Printer()
    for batch in batches:
        yield _batch([_compared(doc_id, text, printer(text), following, printer(following), printer)
                      for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns))], schema)


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose second half is the start of the next text.

    The next text is that of the next ``doc_id``, and after the last comes the
    first.  Returns the columns of ``RESULT``; ``near_next`` compares with the whole
    next text.  A null text is empty, null ids come first, rows that share an id
    follow each other in the order of their texts, and a single row is its own next.
    """
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").select(
        F.spark_partition_id().alias("part"), "doc_id", "text").sortWithinPartitions("doc_id", "text")
    rows = staged(ordered.mapInArrow(_in_order, RESULT + ", part int, first_text string, last_text string"), "fingerprints")
    # One first and one last row for each partition.
    firsts = rows.where("first_text is not null").select("part", "first_text")
    lasts = rows.where("last_text is not null").select("part", "doc_id", "last_text")
    in_turn = firsts.select("part").withColumn("following", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())))
    edges = lasts.join(in_turn, "part").join(firsts.toDF("following", "first_text"), "following").select(
        "doc_id", "last_text", "first_text")
    columns = [c.split()[0] for c in RESULT.split(", ")]
    return rows.where("n_chars is not null").select(*columns).union(edges.mapInArrow(_at_edges, RESULT))
