"""What delivered source files would change in the stored sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starsmith.operators import merge


def delivery_changes(delivered: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """``player_changes`` of two dictionaries that hold one frame per source."""
    return player_changes(*[merge.player_rows(*[frames[s] for s in merge.SOURCES]) for frames in (delivered, stored)])


def player_changes(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Per source and delivered player: whether the latest record is ``new``, ``changed`` or ``unchanged``.

    Both frames have the shape of the player table (``merge.player_rows``).  ``changed_columns``
    names the columns that differ from the stored record, in alphabetical order.  Null and NaN are
    equal, and numbers compare by value.  Both sides are grouped once, by player, so a task sorts
    one set of rows and not one for each side.
    """
    def value(record: Column, field: StructField) -> Column:
        column = record.getField(field.name)
        return F.nanvl(column, F.lit(None).cast("double")) if field.dataType.typeName() == "double" else column

    sides = [rows.select("player_id", *[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c != "player_id"])
             for side, rows in (("new", delivered), ("old", stored))]
    latest = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("player_id").agg(*[
        F.max_by(f"{side}_{source}", f"{side}_{source}_src_ord").alias(f"{side}_{source}") for side in ("new", "old") for source in merge.SOURCES])
    found = []
    for source in merge.SOURCES:
        now, held = F.col(f"new_{source}"), F.col(f"old_{source}")
        fields = sorted((f for f in merge.RECORD_TYPES[source] if f.name != "player_id"), key=lambda f: f.name)
        differs = F.array_compact(F.array(*[F.when(~value(now, f).eqNullSafe(value(held, f)), F.lit(f.name)) for f in fields]))
        changed = F.when(held.isNull(), F.array().cast("array<string>")).otherwise(differs)
        found.append(F.when(now.isNotNull(), F.struct(F.lit(source).alias("source"), held.isNotNull().alias("known"),
                                                      changed.alias("changed_columns"))))
    rows = latest.select("player_id", F.explode(F.array_compact(F.array(*found))).alias("found")).select("player_id", "found.*")
    change = F.when(~F.col("known"), "new").when(F.size("changed_columns") > 0, "changed").otherwise("unchanged")
    return rows.select("source", "player_id", change.alias("change"), "changed_columns")
