"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Vectors are turned by a fixed random rotation and kept as one bit per component, with
their alignment: how far the vector reaches along its own code.  The overlap of an anchor
with a code comes from population counts of bit planes.  What the code leaves out is at right
angles to it, so by the Cauchy-Schwarz inequality the true inner product lies in a
known interval around the estimate.  Only rows whose interval can still matter are
scored, in whole numbers.

Anchors are a stated query set.  They pass over all rows in blocks of bounded size, first for
the positives, then for the negatives near each positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.common import staged
from starsmith.session import run_folder

# Components are multiplied by this and rounded down.
SCALE = 256
# Beyond this the whole-number products of long vectors might not fit in 64 bits.
LARGEST_COMPONENT = 1e5
# Anchors sent to all tasks at a time.
ANCHORS_AT_ONCE = 4096
# Bits of an anchor's components in the estimate.
PLANES = 6
# Estimates held at a time, and pairs scored at a time.
ESTIMATES_AT_ONCE, PAIRS_AT_ONCE = 1 << 20, 1 << 15

CODED = "vec_id bigint, label bigint, numbers array<int>, code binary, alignment double, rest double, anchor boolean"


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _encoder(size: int):
    """Adds whole numbers, code, alignment and the length of what the code leaves out to (``vec_id``, ``label``, ``embedding``, ``anchor``)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = _rotation(size)
        for batch in batches:
            numbers = np.zeros((len(batch), size))
            lengths = batch["embedding"].value_lengths().to_numpy()
            numbers[np.arange(size) < lengths[:, None]] = batch["embedding"].flatten().to_numpy()
            numbers = np.floor(numbers * SCALE)
            turned = numbers @ turn
            alignment = np.abs(turned).sum(1) / np.sqrt(size)
            rest = np.sqrt(np.maximum((numbers ** 2).sum(1) - alignment ** 2, 0))
            codes = np.packbits(turned > 0, axis=1, bitorder="little")
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], batch["label"], pa.ListArray.from_arrays(offsets, pa.array(numbers.ravel().astype(np.int32))),
                pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(alignment), pa.array(rest), batch["anchor"]],
                ["vec_id", "label", "numbers", "code", "alignment", "rest", "anchor"])

    return encode


def _words(codes: np.ndarray) -> np.ndarray:
    """Packed bits, padded to whole 64-bit numbers."""
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(np.uint64)


@dataclass
class Anchors:
    """Vectors that look for partners, their rotated components in bit planes, and their wanted scores.

    ``slots`` lists (place of the anchor, least score, greatest score); each slot gathers its own best rows.
    """

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    same_label: bool
    slots: np.ndarray

    def prepare(self) -> None:
        size = self.numbers.shape[1]
        turned = self.numbers @ _rotation(size)
        self.low = turned.min(1)
        self.unit = np.maximum(turned.max(1) - self.low, 1e-9) / ((1 << PLANES) - 1)
        levels = np.rint((turned - self.low[:, None]) / self.unit[:, None]).astype(np.int64)
        kept = self.low[:, None] + levels * self.unit[:, None]
        self.planes = [_words(np.packbits(levels >> i & 1, axis=1, bitorder="little")) for i in range(PLANES)]
        self.total, self.squares = kept.sum(1), (kept ** 2).sum(1)
        # The error of rounding to planes, with room for that of the arithmetic itself.
        self.error = np.sqrt(((turned - kept) ** 2).sum(1)) + 1e-6 * np.sqrt(self.squares) + 1e-6

    def interval(self, codes: np.ndarray, alignment: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest possible inner product of every anchor with every row."""
        def ones(words: np.ndarray) -> np.ndarray:
            return sum(np.bitwise_count(words[:, None, i] & codes[None, :, i]).astype(np.int32) for i in range(codes.shape[1]))

        marked = self.low[:, None] * np.bitwise_count(codes).sum(1)[None] + self.unit[:, None] * sum(
            ones(plane) << i for i, plane in enumerate(self.planes))
        along = (2 * marked - self.total[:, None]) / np.sqrt(self.numbers.shape[1])
        middle = along * alignment
        reach = np.sqrt(np.maximum(self.squares[:, None] - along ** 2, 0)) * rest + self.error[:, None] * np.hypot(alignment, rest)
        return middle - reach, middle + reach


def _best(slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` first rows of each slot by falling score, then id."""
    order = np.lexsort((vec_id, -score, slot))
    slot, score, vec_id = slot[order], score[order], vec_id[order]
    kept = np.arange(len(slot)) - np.searchsorted(slot, slot) < n
    return slot[kept], score[kept], vec_id[kept]


def _searcher(shared, n: int):
    """Finds the ``n`` best rows of each slot among a task's rows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        anchors.prepare()
        owner, least, most = anchors.slots.T
        # Slots of one anchor stand together.
        first = np.searchsorted(owner, np.arange(len(anchors.ids) + 1))
        used = np.flatnonzero(np.diff(first))
        top = np.full(len(anchors.ids), np.iinfo(np.int64).min)
        top[used] = np.maximum.reduceat(most, first[used])
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        rows_at_once = max(64, ESTIMATES_AT_ONCE // max(1, len(anchors.ids)))
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            numbers = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
            codes = _words(np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), -1))
            alignment, rest = batch["alignment"].to_numpy(), batch["rest"].to_numpy()
            for start in range(0, len(batch), rows_at_once):
                part = slice(start, start + rows_at_once)
                # A full slot only takes rows that are no worse than its last one.
                need = least.copy()
                last = np.flatnonzero(np.append(found[0][1:] != found[0][:-1], True)) if len(found[0]) else np.zeros(0, np.int64)
                full = np.bincount(found[0], minlength=len(owner))[found[0][last]] == n
                need[found[0][last[full]]] = found[1][last[full]]
                bottom = np.full(len(anchors.ids), np.iinfo(np.int64).max)
                bottom[used] = np.minimum.reduceat(need, first[used])
                low, high = anchors.interval(codes[part], alignment[part], rest[part])
                open_ = (high >= bottom[:, None]) & (low <= top[:, None])
                open_ &= (anchors.labels[:, None] == labels[part]) == anchors.same_label
                open_ &= anchors.ids[:, None] != ids[part]
                who, row = np.nonzero(open_)
                for pairs in range(0, len(who), PAIRS_AT_ONCE):
                    a, r = who[pairs:pairs + PAIRS_AT_ONCE], row[pairs:pairs + PAIRS_AT_ONCE] + start
                    score = np.einsum("ij,ij->i", anchors.numbers[a], numbers[r])
                    times = first[a + 1] - first[a]
                    slot = np.repeat(first[a], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    score, vec_id = np.repeat(score, times), np.repeat(ids[r], times)
                    fits = (score >= need[slot]) & (score <= most[slot])
                    found = _best(*(np.concatenate(both) for both in zip(found, (slot[fits], score[fits], vec_id[fits]))), n)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["slot", "score", "vec_id"])

    return search


def _search(rows: DataFrame, anchors: Anchors, n: int) -> DataFrame:
    """The ``n`` best rows of each slot: ``slot``, ``score``, ``vec_id`` and ``rank`` from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    found = rows.mapInArrow(_searcher(shared, n), "slot bigint, score bigint, vec_id bigint")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every row of ``rows`` (``vec_id``, ``label``, ``embedding``) where ``is_anchor`` holds.

    A score is the inner product of the components times 256, rounded down.  An anchor's
    ``positives`` are its best other rows with the same label.  For each of them, the result has up to
    ``negatives`` rows of other labels that score at most as high as the positive and at least
    ``least_percent`` of it: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ties go to the smaller id.

    Rows take no part if the id, label or vector is null, or if a component is null, not finite,
    or 100,000 and more.  Missing components of shorter vectors count as 0.  Repeated
    rows count as often as they occur, but no row is a partner of its own id.
    """
    spark = rows.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST_COMPONENT))
    rows = rows.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    rows = rows.select("vec_id", F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), "anchor")
    size = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    coded = staged(rows.mapInArrow(_encoder(size), CODED), "vector_codes")
    blocks = 1 + coded.where("anchor").count() // ANCHORS_AT_ONCE
    # Numbers of rows in their partitions deal anchors out evenly, also if they share an id.
    anchors = staged(coded.where("anchor").select("vec_id", "label", "numbers", (F.monotonically_increasing_id() % blocks).alias("block")), "anchors")
    coded = coded.drop("anchor")
    folder, schema = run_folder(spark, "hard_negatives"), (
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    everything = np.iinfo(np.int64)
    for block in range(blocks):
        held = anchors.where(F.col("block") == block).toArrow()
        ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        numbers = held["numbers"].combine_chunks().flatten().to_numpy().reshape(len(ids), size).astype(np.int64)
        whole = np.array([(i, everything.min, everything.max) for i in range(len(ids))], np.int64).reshape(-1, 3)
        near = _search(coded, Anchors(ids, labels, numbers, True, whole), positives).toArrow()
        owner, score, partner = (near[c].to_numpy() for c in ("slot", "score", "vec_id"))
        order = np.lexsort((partner, -score, owner))
        owner, score, partner = owner[order], score[order], partner[order]
        # Rounded up, so that the whole-number score is at least that share.
        slots = np.stack([owner, -(-least_percent * score // 100), score], 1)
        found = _search(coded, Anchors(ids, labels, numbers, False, slots), negatives)
        pairs = spark.createDataFrame(pa.table({"slot": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": partner, "positive_score": score}))
        found.join(F.broadcast(pairs), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.parquet(f"{folder}/block={block}")
    return spark.read.schema(schema).parquet(*[f"{folder}/block={block}" for block in range(blocks)])
