"""Packing documents into training sequences by best-two-fit.

Which documents share a sequence depends only on their token counts, so the
packing is planned on the number of pieces of each length: one plan line fills
many sequences alike.  A sequence is filled greedily with the longest pieces
that fit.  If a gap remains, its smallest piece gives way to two pieces that
fill the gap better.  Every piece then finds its place from its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.common import staged
from starsmith.llm.tokens import Encoder, tokenizer_folder

SEQUENCE_TOKENS = 2048
END_ID = 0


def _cutter(folder: str, size: int):
    """A column function: the pieces of a text's ids, with the end id; only the first may be shorter than ``size``."""
    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(folder)
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                ids = encoder.encode(text or "") + [END_ID]
                data, n = array("I", ids).tobytes(), len(ids)
                edges = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                rows.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(data[4 * a:4 * b])}
                             for i, (a, b) in enumerate(zip(edges, edges[1:]))])
            yield pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                                     ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return of


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[Counter, int]]:
    """Sequences as (pieces of each length, number of such sequences), using up all ``counts``."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        held, gap = Counter(), size
        while True:
            fitting = np.flatnonzero(left[:gap + 1])
            if not len(fitting):
                break
            longest = int(fitting[-1])
            uses = min(int(left[longest]), gap // longest)
            held[longest] += uses
            left[longest] -= uses
            gap -= uses * longest
        smallest = min(held)
        if gap and left.any():
            room = gap + smallest
            # For each first length, the longest second one that fits beside it.
            lengths = np.flatnonzero(left[:room + 1])
            below = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
            second = below[room - lengths]
            second = np.where((second == lengths) & (left[lengths] < 2), below[np.maximum(lengths - 1, 0)], second)
            total = np.where(second > 0, lengths + second, 0)
            if len(total) and total.max() > smallest:
                best = int(total.argmax())
                held.subtract({smallest: 1})
                held.update([int(lengths[best]), int(second[best])])
                left[smallest] += 1
                left[lengths[best]] -= 1
                left[second[best]] -= 1
                held = +held
        more = min(int(left[length]) // n for length, n in held.items())
        for length, n in held.items():
            left[length] -= more * n
        plan.append((held, 1 + more))
    return plan


def _placer(plan: list[tuple[Counter, int]]):
    """A column function: the sequence and offset of the piece with a length and a rank among that length."""
    taken, first_sequence, slots = Counter(), 0, []
    for held, times in plan:
        offset = 0
        for length, n in sorted(held.items(), reverse=True):
            slots.append((length, taken[length], first_sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        first_sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    # Lengths take the high bits, so one sorted search finds a rank within its length.
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def of(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        _, start, sequence, n, offset = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
        place = rank - start
        return pa.StructArray.from_arrays([pa.array(sequence + place // n), pa.array(offset + place % n * length)],
                                          ["sequence_id", "offset"])

    return of


def pack_documents(docs: DataFrame, folder: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their place in sequences of at most ``size`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` and ``length`` (in the document's ids),
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null text is empty and packs as
    its end id alone.  Repeated rows are packed as often as they occur.  ``folder``
    holds the tokenizer files and defaults to ``TOKENIZER_DIR``.
    """
    cut = _cutter(tokenizer_folder(folder), size)
    pieces = staged(docs.select("doc_id", F.explode_outer(cut("text")).alias("piece")).select("doc_id", "piece.*"), "pieces")
    # Ranks count within shares of each length, so a length that many pieces have is spread over all tasks.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["doc_id", "piece", "start", "ids_crc32"]
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(*columns), F.lit(shares)))
    counts = staged(pieces.groupBy("length", "share").count(), "piece_counts")
    totals = {r["length"]: r["total"] for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "share").orderBy(*columns)) - 1)
    placed = ranked.join(counts.select("length", "share", before.alias("before")), ["length", "share"])
    place = _placer(plan_sequences(totals, size))("length", F.col("rank") + F.col("before"))
    return placed.withColumn("place", place).select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
