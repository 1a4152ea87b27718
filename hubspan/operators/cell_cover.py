"""Greedy covers through weight sums per cell, for balls that hold many points.

A bounded number of points, drawn evenly, become pivots; every point belongs to the
cell of its nearest pivot, so cells are small where points are dense. A cell's weight,
pivot and reach (distance to its farthest member) tell how much weight a ball holds at
least and at most: only cells that the ball's edge may cross are in doubt.

Each pick is a best-first search. Cells, then single points, whose ball cannot be the
heaviest are left out by these bounds; the rest are weighed exactly, the most promising
first, and only points in doubtful cells are looked at. Picks are those of the rule in
:mod:`hubspan.operators.clustering`, ties included.

Where balls are not much larger than cells, or points have many coordinates, cells tell
little. Then all balls are weighed once before the first pick. Picks only take weight
away, so these weights stay upper bounds, and exact ones far from all picks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hubspan.operators import kernels
from hubspan.operators import proximity as px
from hubspan.session import cut_lineage

cloudpickle.register_pickle_by_value(kernels)  # executors need no copy of this package

#: Cells of a table; their pivots' distances to each other fit the driver (32 MB).
CELLS = 2000
#: So many of the pivots are spread points, far from each other: without them, cells of outlying points reach too far.
SPREAD = 256
#: Points a task is worth starting for.
ROWS_PER_TASK = 1000
#: Balls weighed exactly in the first pass of a search, and at most in a later one.
FIRST_BALLS, MOST_BALLS = 1000, 16_000
#: Cells tell enough if the ball that surely holds most has this share of the most that any may hold.
TELLING_SHARE = 0.5


@dataclass
class Cells:
    """Points (oid, point_id, vec, w, cell) with each cell's pivot and reach."""

    points: DataFrame
    pivots: np.ndarray
    reach: np.ndarray
    apart: np.ndarray
    dim: int
    spread: np.ndarray


def _matrix(rows: list, dim: int) -> np.ndarray:
    return np.array([r["vec"] for r in rows], dtype=np.float64).reshape(len(rows), dim)


def spread_points(merged: DataFrame, size: int, dim: int) -> np.ndarray:
    """At most ``size`` points of some weight that lie far from each other, the farthest first."""
    found = merged.where("w > 0").select("vec").mapInArrow(kernels.spread_points(size), "vec array<double>").collect()
    vecs = _matrix(found, dim)
    return vecs[kernels.farthest_first_local(vecs, np.ones(len(vecs)), size)[0]]


def split_into_cells(merged: DataFrame, dim: int) -> Cells:
    """Put merged points (oid, point_id, vec, w) into at most CELLS cells."""
    far = min(SPREAD, CELLS // 2)
    drawn = merged.select("oid", "vec").orderBy(F.xxhash64("oid"), "oid").limit(CELLS - far).collect()
    spread = spread_points(merged, far, dim)
    pivots = np.unique(np.concatenate([spread, _matrix(drawn, dim)]), axis=0)
    # every point is compared with all pivots, so even small tables are worth many tasks
    most = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    tasks = max(1, min(most, merged.count() // ROWS_PER_TASK))
    rows = merged.select("oid", "point_id", "vec", "w").repartition(tasks, "oid")
    celled = cut_lineage(rows.mapInArrow(
        kernels.nearest_pivot(pivots), "oid long, point_id long, vec array<double>, w long, cell int, far double"))
    reach = np.zeros(len(pivots))
    for row in celled.groupBy("cell").agg(F.max("far").alias("far")).collect():
        reach[row["cell"]] = row["far"]
    return Cells(celled.drop("far"), pivots, reach, np.sqrt(kernels.sq_dist(pivots, pivots)), dim, spread)


def _in_cells(chosen: np.ndarray) -> Column:
    """Whether a point's cell is among the ``chosen`` (stated as text: one call however many there are)."""
    return F.expr(f"cell IN ({', '.join(map(str, chosen.tolist()))})") if len(chosen) else F.lit(False)


def bounded_by_cells(cells: Cells, points: DataFrame, weights: np.ndarray, open_to: np.ndarray, radius: float) -> DataFrame:
    """Those of ``points`` whose ball may be the heaviest, with the least and greatest weight (``low``, ``high``) it may hold.

    ``weights`` is the weight left in each cell, ``open_to`` tells which cells hold candidates.
    """
    low, high = kernels.ball_bounds(cells.apart, cells.reach, weights, radius, cells.reach)
    least = low[open_to].max()
    opened = np.flatnonzero(open_to & (high >= least))
    return points.where(_in_cells(opened)).select("oid", "point_id", "vec").mapInArrow(
        kernels.point_bounds(cells.pivots, cells.reach, weights, radius),
        "oid long, point_id long, vec array<double>, low long, high long").where(F.col("high") >= int(least))


def bounded_by_start(points: DataFrame, ball: float, removal: float) -> DataFrame:
    """``points`` with the least and greatest weight of their balls, from the weights (``bw``) before the first pick."""
    untouched = F.col("near") * (1 - kernels.BOUND_SLACK) > removal + ball
    emptied = (F.col("near") + ball) * (1 + kernels.BOUND_SLACK) < removal
    return points.select("oid", "point_id", "vec", F.when(untouched, F.col("bw")).otherwise(F.lit(0)).alias("low"),
                         F.when(emptied, F.lit(0)).otherwise(F.col("bw")).alias("high"))


def heaviest_ball(cells: Cells, weights: np.ndarray, bounded: DataFrame, left: DataFrame, radius: float):
    """The point of ``bounded`` whose ball holds the most weight of ``left``, ties to the smallest oid: (weight, row)."""
    best, take, rest = None, FIRST_BALLS, F.lit(True)
    while True:
        rows = bounded.where(rest).orderBy(F.desc("high"), "oid").limit(take).collect()
        if not rows:
            return best
        last = rows[-1]
        floor = max([r["low"] for r in rows] + ([best[0]] if best else []))
        hopeful = [r for r in rows if r["high"] >= floor]
        for weight, row in zip(_ball_weights(cells, weights, left, hopeful, radius), hopeful):
            if best is None or (weight, -row["oid"]) > (best[0], -best[1]["oid"]):
                best = (int(weight), row)
        if len(rows) < take or (best[0], -best[1]["oid"]) >= (last["high"], -last["oid"]):
            return best
        behind = (F.col("high") < last["high"]) | ((F.col("high") == last["high"]) & (F.col("oid") > last["oid"]))
        rest, take = behind & (F.col("high") >= best[0]), min(4 * take, MOST_BALLS)


def _ball_weights(cells: Cells, weights: np.ndarray, left: DataFrame, rows: list, radius: float) -> np.ndarray:
    """Exact weight within ``radius`` of each row: whole cells from their sums, doubtful ones point by point."""
    settled = np.array([r["low"] for r in rows])
    unsure = np.flatnonzero([r["low"] < r["high"] for r in rows])
    if not len(unsure):
        return settled
    centers = np.array([rows[i]["vec"] for i in unsure], dtype=np.float64)
    known, doubtful = kernels.settled_weight(centers, cells.pivots, cells.reach, weights, radius)
    edge = left.where(_in_cells(doubtful)).select("vec", "w")
    sums = edge.mapInArrow(kernels.weight_within(centers, radius), "i int, w long").groupBy("i").agg(F.sum("w").alias("w"))
    for row in sums.collect():
        known[row["i"]] += row["w"]
    settled[unsure] = known
    return settled


def cell_cover(cells: Cells, k: int, radius: float, alpha: float = 0.0, candidates: str = "uncovered"):
    """One greedy cover: ([(row, ball weight, weight left after the pick)], weight left uncovered)."""
    ball, removal = (1 + 2 * alpha) * radius, (3 + 4 * alpha) * radius
    every = candidates == "all"
    points, weighed, everywhere, picks = cells.points, False, None, []
    while True:
        # distances to the picks are worked out in NumPy: as expressions, they would be compiled anew for each pick
        current = points.mapInArrow(kernels.nearest_pick([row["vec"] for row, *_ in picks]),
                                    StructType([*points.schema.fields, StructField("near", DoubleType())]))
        left = current.where(F.col("near") > removal)
        weights, held = np.zeros(len(cells.pivots), np.int64), np.zeros(len(cells.pivots), bool)
        for row in left.groupBy("cell").agg(F.sum("w").alias("w")).collect():
            weights[row["cell"]], held[row["cell"]] = row["w"], True
        remaining = int(weights.sum())
        if picks:
            picks[-1] = (*picks[-1][:2], remaining)
        if len(picks) >= k or not held.any():
            return picks, remaining
        if everywhere is None:
            everywhere = held
            low, high = kernels.ball_bounds(cells.apart, cells.reach, weights, ball, cells.reach)
            if low.max() < TELLING_SHARE * high.max():
                points, weighed = cut_lineage(points.join(px.summed_balls(points, ball, cells.dim), "oid")), True
                continue
        among = current if every else left
        bounded = bounded_by_start(among, ball, removal) if weighed else bounded_by_cells(
            cells, among, weights, everywhere if every else held, ball)
        weight, row = heaviest_ball(cells, weights, bounded, left, ball)
        picks.append((row, weight, None))
