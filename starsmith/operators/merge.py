"""Merging the three player sources.

Each source is first reduced to one row per player, the row with the greatest
``src_ord`` (the last one in file order), and the three reduced sides are then
full-outer joined on ``player_id``.

The reduction is a ``groupBy`` with ``max_by``: Spark combines map-side, so even
a player holding a third of all rows leaves each map task as a single partial
row, and the join afterwards sees one row per key on every side.  A window or
``dropDuplicates`` would instead send all of a hot player's rows to one task
(and ``dropDuplicates`` keeps an arbitrary row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from starsmith.operators.ordering import with_positions
from starsmith.sources import schemas

SOURCES = ("football", "medical", "social")

# Record fields of each source as carried in a merged record (no src_ord).
RECORD_FIELDS = {
    "football": schemas.FOOTBALL_RECORD.fieldNames(),
    "medical": schemas.MEDICAL_RECORD.fieldNames(),
    "social": schemas.SOCIAL_RECORD.fieldNames(),
}


# The merged player table as kept by upserts: one row per player, and per
# source the held record and the src_ord of the row it came from.
RECORD_TYPES = {
    "football": schemas.FOOTBALL_RECORD,
    "medical": schemas.MEDICAL_RECORD,
    "social": schemas.SOCIAL_RECORD,
}

# Players that one task may rank in a sample.
SMALL_SAMPLE = 10_000


def latest_rows(source: DataFrame, fields: Sequence[str], record: str = "record") -> DataFrame:
    """One row per ``player_id``: the row with the greatest ``src_ord``, whole.

    Output: ``player_id``, ``src_ord``, ``rows_seen`` (all rows of the player,
    exact repeats included) and ``record``, a struct of ``fields`` taken from the
    winning row.  Rows equal in ``src_ord`` are copies, so the winner is unique.
    """
    kinds = {f.name: f.dataType.typeName() for f in source.schema.fields}
    if all(kinds.get(f) in ("long", "integer", "double") for f in fields):
        # Numbers only: field by field, with fixed-width buffers and hash aggregation.
        order = F.col("src_ord")
        agg = source.groupBy("player_id").agg(
            F.max(order).alias("src_ord"), F.count(F.lit(1)).alias("rows_seen"),
            *[F.max_by(F.col(f), order).alias(f"_{f}") for f in fields],
        )
        return agg.select("player_id", "src_ord", "rows_seen",
                          F.struct(*[F.col(f"_{f}").alias(f) for f in fields]).alias(record))
    packed = F.struct(*[F.col(f) for f in fields])
    return source.groupBy("player_id").agg(
        F.max_by(F.struct(F.col("src_ord").alias("src_ord"), packed.alias(record)), F.col("src_ord")).alias("_w"),
        F.count(F.lit(1)).alias("rows_seen"),
    ).select("player_id", F.col("_w.src_ord").alias("src_ord"), "rows_seen", F.col(f"_w.{record}").alias(record))


def latest_per_player(football: DataFrame, medical: DataFrame, social: DataFrame) -> DataFrame:
    """Per source and player: the winning ``src_ord`` and the number of rows seen.

    The three key columns are tagged and unioned first, so one grouped
    aggregation (partial before the shuffle) serves all three sources.
    """
    parts = [df.select(F.lit(name).alias("source"), "player_id", "src_ord")
             for name, df in zip(SOURCES, (football, medical, social))]
    keys = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return keys.groupBy("source", "player_id").agg(
        F.max("src_ord").alias("src_ord"), F.count(F.lit(1)).alias("rows_seen")
    )


def merge_players(football: DataFrame, medical: DataFrame, social: DataFrame,
                  fields: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per player of any source: ``player_id`` and the three latest records.

    A source without a row for the player leaves its struct null.  The winning
    ``src_ord`` of each side is kept as ``<source>_src_ord``.  ``fields`` limits
    the record fields per source; callers that need a few fields pass them, so
    nothing else is carried through the shuffle.

    The three sources are tagged, unioned and grouped once by ``player_id``:
    one shuffle in all, with partial aggregation before it, where reducing
    each side and joining the sides would shuffle twice more.
    """
    rows = player_rows(football, medical, social, fields)
    if fields is not None and all(_fixed_width(s, fields.get(s, RECORD_FIELDS[s])) for s in SOURCES):
        merged = latest_fields_by_source(rows, fields)
    else:
        merged = latest_by_source(rows)
    return merged.select("player_id", *SOURCES, *[f"{name}_src_ord" for name in SOURCES])


def player_key_union(football: DataFrame, medical: DataFrame, social: DataFrame) -> DataFrame:
    """Every known player with a flag per source that has a row for it.

    The three key sets are unioned and grouped once: a single shuffle of
    distinct keys, with the flags aggregated map-side.
    """
    keys = None
    for name, df in zip(SOURCES, (football, medical, social)):
        part = df.select(
            "player_id", *[F.lit(other == name).alias(f"in_{other}") for other in SOURCES]
        )
        keys = part if keys is None else keys.unionByName(part)
    return keys.groupBy("player_id").agg(*[F.bool_or(f"in_{n}").alias(f"in_{n}") for n in SOURCES])


def source_overlap_summary(football: DataFrame, medical: DataFrame, social: DataFrame) -> DataFrame:
    """Number of players per combination of sources that know them."""
    flags = [f"in_{n}" for n in SOURCES]
    return player_key_union(football, medical, social).groupBy(*flags).agg(
        F.count(F.lit(1)).alias("players")
    )


def sample_players(population: DataFrame, n: int = 1, seed: str = "0") -> DataFrame:
    """A seeded, repeatable sample of ``n`` distinct players.

    Each player's rank key is the MD5 of ``seed:player_id``; the sample is the
    ``n`` smallest keys, ties by ``player_id``.  Up to ``SMALL_SAMPLE`` players this is
    a top-k: Spark keeps ``n`` rows per task and merges them.  Larger samples are cut
    from the positions of the whole order, so no task ever holds more players than that.
    """
    digest = F.md5(F.concat(F.lit(seed), F.lit(":"), F.col("player_id").cast("string")))
    keyed = population.select("player_id").distinct().select("player_id", digest.alias("_digest"))
    if n > SMALL_SAMPLE:
        return with_positions(keyed, ["_digest", "player_id"]).where(F.col("position") < n).select(
            "player_id", (F.col("position") + 1).cast("int").alias("sample_rank"))
    top = keyed.orderBy("_digest", "player_id").limit(n)
    ranked = top.select(
        "player_id",
        F.row_number().over(Window.orderBy("_digest", "player_id")).cast("int").alias("sample_rank"),
    )
    return ranked


# Double-typed record fields; their non-finite values are written as bare JSON numbers.
_DOUBLE_FIELDS = tuple(
    f.name for s in SOURCES for f in RECORD_TYPES[s].fields if f.dataType.typeName() == "double"
)
_QUOTED_NON_FINITE = '"(' + "|".join(_DOUBLE_FIELDS) + ')":"(NaN|Infinity|-Infinity)"'


def build_messages(merged: DataFrame) -> DataFrame:
    """The nested JSON message of each merged player, null sources and fields kept.

    ``to_json`` with ``ignoreNullFields=false`` writes a missing source as
    ``null`` instead of dropping its key, so a message built here always passes
    the key check of ingestion.  ``to_json`` quotes NaN and infinities; they
    are unquoted again for the double-typed keys, so readers get numbers, not
    text.  Quotes inside text values are escaped, so the pattern only meets
    real key-value pairs.
    """
    message = F.struct("player_id", *SOURCES)
    text = F.to_json(message, {"ignoreNullFields": "false"})
    return merged.select(
        "player_id", F.regexp_replace(text, F.lit(_QUOTED_NON_FINITE), F.lit('"$1":$2')).alias("message")
    )



def _record_type(source: str, fields: Sequence[str]) -> StructType:
    by_name = {f.name: f for f in RECORD_TYPES[source].fields}
    return StructType([by_name[f] for f in fields])


def player_rows(football: DataFrame, medical: DataFrame, social: DataFrame,
                fields: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Source rows in the shape of the player table, one source filled per row."""
    chosen = {s: tuple((fields or {}).get(s, RECORD_FIELDS[s])) for s in SOURCES}
    parts = []
    for name, df in zip(SOURCES, (football, medical, social)):
        cols = [F.col("player_id")]
        for other in SOURCES:
            if other == name:
                cols += [F.col("src_ord").alias(f"{other}_src_ord"),
                         F.struct(*[F.col(f) for f in chosen[other]]).alias(other)]
            else:
                cols += [F.lit(None).cast("bigint").alias(f"{other}_src_ord"),
                         F.lit(None).cast(_record_type(other, chosen[other])).alias(other)]
        parts.append(df.select(*cols))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def latest_by_source(rows: DataFrame) -> DataFrame:
    """Per player and source, the record with the greatest ``src_ord`` (player table shape).

    Rows with no record of a source do not take part for that source, because
    ``max_by`` skips a null ordering.
    """
    held = []
    for s in SOURCES:
        # Two aggregates, so that a caller who needs no records never carries them through the shuffle.
        order = F.col(f"{s}_src_ord")
        held += [F.max(order).alias(f"{s}_src_ord"), F.max_by(F.col(s), order).alias(s)]
    return rows.groupBy("player_id").agg(*held)


def _fixed_width(source: str, fields: Sequence[str]) -> bool:
    kinds = {f.name: f.dataType.typeName() for f in RECORD_TYPES[source].fields}
    return all(kinds[f] in ("long", "integer", "double") for f in fields)


def latest_fields_by_source(rows: DataFrame, fields: dict[str, Sequence[str]]) -> DataFrame:
    """``latest_by_source`` for numeric fields, taken field by field.

    Rows equal in ``src_ord`` are copies, so each field's value at the greatest
    ``src_ord`` is the winning row's value.  Every aggregation buffer is then a
    fixed-width number, which lets Spark aggregate in hash maps instead of
    sorting every row, as it must for a struct-valued ``max_by``.
    """
    aggs = []
    for s in SOURCES:
        order = F.col(f"{s}_src_ord")
        aggs.append(F.max(order).alias(f"{s}_src_ord"))
        aggs += [F.max_by(F.col(s).getField(f), order).alias(f"_{s}__{f}") for f in fields.get(s, RECORD_FIELDS[s])]
    out = [F.col("player_id")]
    for s in SOURCES:
        record = F.struct(*[F.col(f"_{s}__{f}").alias(f) for f in fields.get(s, RECORD_FIELDS[s])])
        out += [F.col(f"{s}_src_ord"), F.when(F.col(f"{s}_src_ord").isNotNull(), record).alias(s)]
    return rows.groupBy("player_id").agg(*aggs).select(*out)


def upsert_players(current: DataFrame, rows: DataFrame) -> DataFrame:
    """The player table after upserting ``rows`` (same shape) into ``current``.

    Per player and source the record with the greatest ``src_ord`` wins; rows
    with no record of a source leave it alone.  The result does not depend on
    how rows are batched or ordered, and applying a batch twice changes nothing.
    """
    return latest_by_source(current.unionByName(rows))
