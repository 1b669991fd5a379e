"""The players whose ratings are most alike, found exactly without comparing all pairs.

Players are divided into cells, boxes in the space of ratings with about ``CELL_ROWS`` players
each.  A player's nearest others in the own cell give a radius, and only cells within that
radius are searched as well.  Every cell is compared at once with all players who search it, from
whichever cell they come, so that its own players need not be copied for each of its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsmith.operators.features import SKILL_INPUTS
from starsmith.session import run_folder

# Players in a cell, and the number of times that cells are halved at most.
CELL_ROWS, MOST_HALVINGS = 1 << 10, 14
# Players sampled for each cell to place its borders.
SAMPLED_PER_CELL = 32
# Players compared with a cell at a time.
COMPARED_ROWS = 256
# About the most searching players that meet a cell in one group; more are divided, each part with a copy of the cell.
SEARCHING_ROWS = 1 << 14


class Cells:
    """Boxes made by halving a sample again and again, each time along its widest rating.

    Border ``i`` divides into the borders ``2i + 1`` (smaller values) and ``2i + 2``.
    """

    def __init__(self, sample: np.ndarray, halvings: int):
        self.halvings, self.borders = halvings, (1 << halvings) - 1
        self.axis, self.value = np.zeros(self.borders, int), np.zeros(self.borders)
        parts = {0: sample}
        for i in range(self.borders):
            part = parts.pop(i)
            if len(part):
                axis = int(np.argmax(np.ptp(part, axis=0)))
                column = part[:, axis]
                value = np.median(column)
                if value == column.min() and value < column.max():
                    value = column[column > value].min()
                self.axis[i], self.value[i] = axis, value
            below = part[:, self.axis[i]] < self.value[i]
            parts[2 * i + 1], parts[2 * i + 2] = part[below], part[~below]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        cell = np.zeros(len(points), int)
        for _ in range(self.halvings):
            cell = 2 * cell + 1 + (points[np.arange(len(points)), self.axis[cell]] >= self.value[cell])
        return cell

    def within(self, points: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell that lies within ``radius`` of some points, with the places of these points."""
        # For each rating, how far a point lies outside the box.
        todo = [(0, np.arange(len(points)), np.zeros(points.shape))]
        while todo:
            i, places, outside = todo.pop()
            # Rounding must not hide a cell that only touches the radius.
            near = np.sqrt((outside ** 2).sum(axis=1)) <= radius[places] * (1 + 1e-9)
            places, outside = places[near], outside[near]
            if not len(places):
                continue
            if i >= self.borders:
                yield i, places
                continue
            axis = self.axis[i]
            past = points[places, axis] - self.value[i]
            for child, beyond in ((2 * i + 1, past), (2 * i + 2, -past)):
                further = outside.copy()
                further[:, axis] = np.maximum(further[:, axis], beyond)
                todo.append((child, places, further))


def _distances(points: np.ndarray, others: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The distances of all ``others`` to some points at a time, with the places of these points."""
    for start in range(0, len(points), COMPARED_ROWS):
        part = slice(start, start + COMPARED_ROWS)
        squares = sum((points[part, axis, None] - others[None, :, axis]) ** 2 for axis in range(points.shape[1]))
        yield part, np.sqrt(squares)


def similar_players(players: DataFrame, n: int = 10, ratings: Sequence[str] = SKILL_INPUTS,
                    cell_rows: int = CELL_ROWS, searching_rows: int = SEARCHING_ROWS) -> DataFrame:
    """For each player the ``n`` others at the smallest Euclidean distance in ``ratings``, ranked from 1.

    ``players`` has one row per ``player_id``.  Players with a rating that is null, NaN or infinite take
    no part.  Ties go to the smaller id.  Of players with equal ratings only the ``n + 1`` with the
    smallest ids can be among anybody's nearest, so a large group of equals is compared
    through these, and each search serves all players with the same ratings.
    """
    spark, folder, ratings = players.sparkSession, run_folder(players.sparkSession, "similar_players"), list(ratings)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    finite = reduce(and_, [F.abs(c) < float("inf") for c in ratings])
    # Adding 0.0 makes -0.0 and 0.0 the same value.
    rated = stored(players.where(finite).select("player_id", *[(F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in ratings]), "rated")
    equals = Window.partitionBy(*ratings).orderBy("player_id")
    compared = stored(rated.withColumn("_place", F.row_number().over(equals)).where(F.col("_place") <= n + 1).drop("_place"), "compared")

    rows = compared.count()
    halvings = min(MOST_HALVINGS, max(0, (rows // max(cell_rows, 8 * (n + 1))).bit_length() - 1))
    share = min(1.0, (SAMPLED_PER_CELL << halvings) / max(rows, 1))
    sample = compared.select(*ratings).sample(share, seed=0).toPandas().to_numpy(float) if halvings else np.zeros((0, len(ratings)))
    cells = Cells(sample, halvings)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=cells.of(batch[ratings].to_numpy(float)))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        held = cell[ratings].to_numpy(float)
        points = np.unique(held, axis=0)
        radius = np.full(len(points), np.inf)
        if len(held) > n:
            for part, distances in _distances(points, held):
                radius[part] = np.partition(distances, n, axis=1)[:, n]
        found = [pd.DataFrame(points[places], columns=ratings).assign(cell=other, radius=radius[places])
                 for other, places in cells.within(points, radius)]
        return pd.concat(found)

    def nearest(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("player_id")
        ids, points, radius = held["player_id"].to_numpy(), asking[ratings].to_numpy(float), asking["radius"].to_numpy()
        found = []
        for part, distances in _distances(points, held[ratings].to_numpy(float)):
            row, column = np.nonzero(distances <= radius[part, None])
            distance = distances[row, column]
            # The sort is stable, so ties stay in the order of ids.
            order = np.lexsort((distance, row))
            order = order[np.arange(len(row)) - np.searchsorted(row, row) <= n]
            found.append((part.start + row[order], distance[order], ids[column[order]]))
        row, distance, similar = (np.concatenate(values) for values in zip(*found)) if found else (np.zeros(0, int),) * 3
        return pd.DataFrame(points[row], columns=ratings).assign(distance=distance, similar_player_id=similar)

    columns = ", ".join(f"{c} double" for c in ratings)
    placed = stored(compared.mapInPandas(place, f"player_id bigint, {columns}, cell bigint"), "placed")
    searches = stored(placed.groupBy("cell").applyInPandas(search, f"{columns}, cell bigint, radius double"), "searches")
    parts = searches.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / searching_rows).alias("parts"))
    asking = searches.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64(*ratings), "parts")).drop("parts")
    copies = parts.select("cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    held = placed.join(copies, "cell")
    found = asking.groupBy("cell", "part").cogroup(held.groupBy("cell", "part")).applyInPandas(
        nearest, f"{columns}, distance double, similar_player_id bigint")
    similar = found.groupBy(*ratings).agg(
        F.slice(F.sort_array(F.collect_list(F.struct("distance", "similar_player_id"))), 1, n + 1).alias("similar"))
    others = F.slice(F.filter("similar", lambda other: other["similar_player_id"] != F.col("player_id")), 1, n)
    return rated.join(similar, ratings).select("player_id", F.posexplode(others).alias("_place", "other")).select(
        "player_id", (F.col("_place") + 1).alias("similarity_rank"), "other.similar_player_id", "other.distance")
