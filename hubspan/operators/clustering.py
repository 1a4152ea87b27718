"""Outlier-robust k-center clustering on point tables (point_id, vec, weight).

*k-center with z outliers* picks at most k input points as centers so that,
ignoring the z farthest points, the largest distance from a point to its nearest
center is small. The solver guesses a radius r, runs a greedy cover, and doubles
r until the cover leaves at most z weight uncovered:

* initial guess r0 = half the smallest distance among the first m = k+z+1
  distinct vectors, walking the points in order;
* greedy cover at r: Z = all points; up to k times, pick the point (of Z, or of
  the whole table with ``candidates='all'``) whose ball of radius (1+2a)r holds
  the most Z-weight, ties to the earliest point, then remove from Z every point
  within (3+4a)r of it.

Two ways to run it:

* :func:`kcenter_outliers` -- distributed over the whole table. Exact repeats of
  a vector are merged first. The points are split into cells once; each guess then
  finds its cover by :mod:`hubspan.operators.cell_cover`.
* the two-round solver (:func:`kcenter_outliers_coreset`) -- round 1 builds a
  weighted coreset of at most m points per shard (farthest-first traversal,
  each point weighted by the shard weight nearest to it); round 2 solves the
  union of coresets, at most L*m rows, with slack a. A coreset small enough is
  solved in one task with NumPy; a bigger one goes through the distributed
  solver.

Distances are summed over coordinates in order; argmin and argmax compare
squared distances, radius tests compare ``sqrt(sq)`` with the radius.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubspan.functions.distance import checked_vectors, distance, sq_distance, vector_dimension
from hubspan.operators import cell_cover as cc
from hubspan.operators import kernels
from hubspan.operators import proximity as px
from hubspan.session import RollingState, cut_lineage, sized_shuffles

# The in-task kernels travel to Python workers by value, so executors need no
# copy of this package.
cloudpickle.register_pickle_by_value(kernels)

# A coreset of at most this many rows is solved inside one task (distance
# matrix of LOCAL_SOLVE_ROWS^2 doubles, 200 MB at 5,000 rows).
LOCAL_SOLVE_ROWS = 5000
# A shard of at most this many coordinates runs farthest-first inside one task, which holds
# each point as a Python object (about 100 MB in all).
LOCAL_SHARD_VALUES = 2_000_000
# Safety stop for the doubling ladder; 2**200 spans any double-precision range.
MAX_GUESSES = kernels.MAX_GUESSES
# Steps between reliable checkpoints of an iterative state.
CHECKPOINT_EVERY = 8
# Farthest points, over all groups, that one pass of a farthest-first traversal looks at.
AHEAD_ROWS = 50_000
# Target rows per partition of an iterative state.
ROWS_PER_PARTITION = 50_000
# Prefilter slack for the neighborhood of a pick (the exact test follows).
NEAR_SLACK = 1.0 + 1e-9


def validate(k: int, z: int, n: int | None = None, alpha: float = 0.0, shards: int = 1) -> None:
    if k < 1:
        raise ValueError("k must be >= 1")
    if z < 0:
        raise ValueError("z must be >= 0")
    if n is not None and z >= n:
        raise ValueError("z must be smaller than the number of points")
    if alpha < 0:
        raise ValueError("alpha must be >= 0")
    if shards < 1:
        raise ValueError("L must be >= 1")


# ---------------------------------------------------------------------------
# initial radius


def first_distinct_vectors(points: DataFrame, m: int, order_col: str = "point_id") -> DataFrame:
    """The first ``m`` distinct vectors in ``order_col`` order (order, vec), at most m rows.

    Reads ordered prefixes (TakeOrderedAndProject, no shuffle of the table),
    growing the prefix only while it holds fewer than m distinct vectors.
    """
    take = m
    while True:
        prefix = points.select(order_col, "vec").orderBy(order_col).limit(take)
        firsts = prefix.groupBy("vec").agg(F.min(order_col).alias(order_col))
        row = prefix.agg(F.count(F.lit(1)).alias("p"), F.count_distinct("vec").alias("d")).first()
        if row["d"] >= m or row["p"] < take:
            return firsts.orderBy(order_col).limit(m)
        take *= 4


def initial_radius_df(points: DataFrame, k: int, z: int, dim: int, order_col: str = "point_id") -> DataFrame:
    """One row: half the smallest distance among the first k+z+1 distinct vectors; 0 if one.

    The closest neighbors along each coordinate bound the smallest distance from
    above; a radius join at that bound then finds it without comparing all pairs.
    """
    firsts = cut_lineage(first_distinct_vectors(points, k + z + 1, order_col).select(F.col(order_col).alias("_a"), "vec"))
    before = [F.lag("vec").over(Window.orderBy(F.col("vec")[i], "_a")) for i in range(dim)]  # over k+z+1 rows at most
    steps = firsts.select("vec", *[b.alias(f"_v{i}") for i, b in enumerate(before)])
    bound = steps.agg(F.min(F.array_min(F.array(*[distance("vec", f"_v{i}", dim) for i in range(dim)])))).first()[0]
    if bound is None:
        return points.sparkSession.createDataFrame([(0.0,)], "initial_radius double")
    pairs = px.distance_join(firsts, firsts.withColumnRenamed("_a", "_b"), bound, dim).where("_a < _b")
    return pairs.agg(F.coalesce(F.min("distance") / 2.0, F.lit(0.0)).cast("double").alias("initial_radius"))


def initial_radius(points: DataFrame, k: int, z: int, dim: int, order_col: str = "point_id") -> float:
    return float(initial_radius_df(points, k, z, dim, order_col).first()["initial_radius"])


def separation(spread: np.ndarray, size: int) -> float:
    """How far the first ``size`` points of a farthest-first walk lie apart from each other at least; 0 if there are fewer.

    A pick removes the points within a radius of it, so at most one of those that lie
    more than twice as far apart. Of k+z+1 such points, k picks leave more than z.
    """
    if not 1 < size <= len(spread):
        return 0.0
    return float(np.sqrt(kernels.sq_dist(spread[: size - 1], spread[size - 1 : size]).min()))


# ---------------------------------------------------------------------------
# distributed greedy cover


@dataclass
class Pick:
    center_rank: int
    point_id: int
    order: int
    ball_weight: int
    vec: list
    remaining_weight: int | None = None


@dataclass
class Cover:
    radius: float
    picks: list[Pick]
    uncovered_weight: int


def merge_repeats(points: DataFrame, order_col: str = "point_id") -> DataFrame:
    """Collapse exact repeats of a vector: (oid, point_id, vec, w).

    Copies always share a ball and are removed together, so the merged row (summed
    weight, earliest order) behaves exactly like the copies.
    """
    return points.groupBy("vec").agg(
        F.min(order_col).cast("long").alias("oid"),
        F.min_by("point_id", order_col).alias("point_id"),
        F.sum("weight").cast("long").alias("w"),
    )


def _best_and_remaining(state: DataFrame, all_cands: bool):
    cand = F.lit(True) if all_cands else F.col("in_z")
    return state.agg(
        F.max(F.when(cand, F.struct(F.col("bw"), (-F.col("oid")).alias("noid"), "point_id", "vec"))).alias("best"),
        F.coalesce(F.sum(F.when(F.col("in_z"), F.col("w"))), F.lit(0)).alias("zw"),
        F.count(F.when(F.col("in_z"), 1)).alias("zn"),
    ).first()


def state_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for an iterative state of ``rows`` rows: about ROWS_PER_PARTITION each.

    Capped by ``spark.sql.shuffle.partitions``, so a small state is not spread
    over hundreds of near-empty tasks every round.
    """
    cap = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(cap, -(-rows // ROWS_PER_PARTITION)))


def greedy_cover_merged(
    merged: DataFrame,
    k: int,
    radius: float,
    dim: int,
    alpha: float = 0.0,
    candidates: str = "uncovered",
    rows: int | None = None,
) -> Cover:
    """One greedy cover over merged points (see :func:`merge_repeats`).

    The removed and affected sets of a pick are selected from the static point
    table with literal tests against the picks so far, so each step's plan holds
    the previous state only once. Each step is one Spark job: the aggregate that
    finds the next pick also materializes (and caches) the updated state.
    """
    if candidates not in ("uncovered", "all"):
        raise ValueError("candidates must be 'uncovered' or 'all'")
    rb = (1 + 2 * alpha) * radius
    rr = (3 + 4 * alpha) * radius
    left = merged.select("oid", "vec")
    right = merged.select(F.col("oid").alias("_boid"), F.col("w").alias("_bw"), "vec")
    bw = px.distance_join(left, right, rb, dim).groupBy("oid").agg(F.sum("_bw").alias("bw"))
    if rows is None:
        rows = merged.count()
    parts = state_partitions(merged.sparkSession, rows)
    rolling = RollingState(
        merged.join(bw, "oid").withColumn("in_z", F.lit(True)).repartition(parts, "oid"), CHECKPOINT_EVERY
    )
    picks: list[Pick] = []
    all_cands = candidates == "all"
    covered_before = F.lit(False)
    try:
        while True:
            row = _best_and_remaining(rolling.df, all_cands)
            rolling.settled()
            if picks:
                picks[-1].remaining_weight = int(row["zw"])
            if len(picks) >= k or row["zn"] == 0:
                return Cover(radius, picks, int(row["zw"]))
            best = row["best"]
            c = [float(x) for x in best["vec"]]
            picks.append(Pick(len(picks), int(best["point_id"]), -int(best["noid"]), int(best["bw"]), c))
            dc = F.sqrt(sq_distance("vec", c, dim))
            hit = dc <= F.lit(rr)
            removed = merged.where(hit & ~covered_before).select(
                F.col("oid").alias("_boid"), F.col("w").alias("_bw"), "vec"
            )
            near = dc <= F.lit((rr + rb) * NEAR_SLACK)
            touched = near if all_cands else (near & ~hit & ~covered_before)
            affected = merged.where(touched).select("oid", "vec")
            delta = px.distance_join(affected, removed, rb, dim).groupBy("oid").agg(F.sum("_bw").alias("_d"))
            state = rolling.df
            rolling.advance(
                state.join(delta, "oid", "left").select(
                    "oid",
                    "point_id",
                    "vec",
                    "w",
                    (F.col("bw") - F.coalesce(F.col("_d"), F.lit(0))).alias("bw"),
                    (F.col("in_z") & ~hit).alias("in_z"),
                )
            )
            covered_before = covered_before | hit
    finally:
        rolling.close()


def greedy_cover_by_cells(cells: cc.Cells, k: int, radius: float, alpha: float = 0.0, candidates: str = "uncovered") -> Cover:
    """The same cover as :func:`greedy_cover_merged`, by few passes over points in cells."""
    found, uncovered = cc.cell_cover(cells, k, radius, alpha, candidates)
    picks = [
        Pick(rank, row["point_id"], row["oid"], weight, [float(x) for x in row["vec"]], left)
        for rank, (row, weight, left) in enumerate(found)
    ]
    return Cover(radius, picks, uncovered)


@dataclass
class Solution:
    """Centers and diagnostics of one solve."""

    centers: list[Pick]
    ladder: list[tuple[int, float, int | None, int | None]]  # guess, radius, centers, uncovered weight
    initial_guess: float
    final_guess: float
    n: int
    solver_input_size: int
    extra: dict = field(default_factory=dict)

    @property
    def num_guesses(self) -> int:
        return len(self.ladder)


def kcenter_outliers(
    points: DataFrame,
    k: int,
    z: int,
    alpha: float = 0.0,
    candidates: str = "uncovered",
    order_col: str = "point_id",
    dim: int | None = None,
    n: int | None = None,
    every_guess: bool = True,
) -> Solution:
    """Weighted k-center with z outliers over a whole table.

    Distributed, unless at most LOCAL_SOLVE_ROWS distinct vectors are left once
    exact repeats are merged; those are solved in one task, by the same rule.
    ``n`` (the row count that z must stay below) is counted when not given.

    Without ``every_guess``, no cover is worked out for a radius that
    :func:`separation` shows to be too small: the guess stands in the ladder without
    centers and weight. The solution is the same.
    """
    validate(k, z, alpha=alpha)
    if dim is None:
        dim = vector_dimension(points)
    points = checked_vectors(points, dim)
    if n is None:
        n = points.count()
    validate(k, z, n, alpha)
    merged = cut_lineage(merge_repeats(points, order_col))
    size = merged.count()
    if size <= LOCAL_SOLVE_ROWS:
        return _solve_in_task(merged.withColumnRenamed("w", "weight"), k, z, alpha, candidates, n, size)
    r0 = initial_radius(points, k, z, dim, order_col)
    ladder = []
    if r0 == 0.0:
        with sized_shuffles(points.sparkSession, size, ROWS_PER_PARTITION):
            cover = greedy_cover_merged(merged, k, 0.0, dim, alpha, candidates, rows=size)
        ladder.append((1, 0.0, len(cover.picks), cover.uncovered_weight))
        if cover.uncovered_weight <= z:
            return Solution(cover.picks, ladder, r0, 0.0, n, size)
        raise RuntimeError("radius 0 left too much weight uncovered")
    cells = cc.split_into_cells(merged, dim)
    hopeless = 0.0 if every_guess else separation(cells.spread, k + z + 1) / (2 * (3 + 4 * alpha) * NEAR_SLACK)
    r = r0
    while len(ladder) < MAX_GUESSES:
        if r < hopeless:
            ladder.append((len(ladder) + 1, r, None, None))
            r *= 2.0
            continue
        cover = greedy_cover_by_cells(cells, k, r, alpha, candidates)
        ladder.append((len(ladder) + 1, r, len(cover.picks), cover.uncovered_weight))
        if cover.uncovered_weight <= z:
            return Solution(cover.picks, ladder, r0, r, n, size)
        r *= 2.0
    raise RuntimeError("no feasible radius found")


# ---------------------------------------------------------------------------
# farthest-first traversal and weighted coresets


def farthest_first(points: DataFrame, k: int, dim: int | None = None) -> DataFrame:
    """k well-spread centers of the whole table: center_rank, point_id, vec (see :func:`farthest_first_keyed`)."""
    if k < 1:
        raise ValueError("k must be >= 1")
    if dim is None:
        dim = vector_dimension(points)
    whole = points.select(F.lit(0).alias("_all"), "point_id", "vec", F.lit(1).cast("long").alias("weight"))
    return farthest_first_keyed(whole, k, "_all", dim).select("center_rank", "point_id", "vec")


def farthest_first_keyed(points: DataFrame, size: int, key: str, dim: int) -> DataFrame:
    """Farthest-first traversal of every ``key`` group at once, spread over many tasks.

    Starts at the smallest point_id; each next point is the farthest from those
    chosen (equal squared distance: the smallest point_id); a group stops at ``size``
    points or when that distance is 0. Each point keeps its distance to the nearest
    chosen point, so new ones cost one pass over the points.

    The points stay where they are read, packed into blocks. One pass settles many
    choices: each block also names its farthest points, a bounded number. Distances
    only shrink, so while the farthest of these stays ahead of the last that each block
    names, no other point can be the next choice. Returns (key, center_rank, point_id,
    vec, weight), a point's weight going to the nearest chosen point, the earlier one on
    equal distance.
    """
    spark = points.sparkSession
    keys = [row[0] for row in points.select(key).distinct().collect()]
    key_type = points.schema[key].dataType.simpleString()
    schema = f"_n int, {key} {key_type}"
    names = spark.createDataFrame(list(enumerate(keys)), schema)
    start = points.join(F.broadcast(names.withColumnRenamed(key, "_of")), F.col(key).eqNullSafe(F.col("_of"))).select(
        "_n", F.col("point_id").cast("long").alias("point_id"), F.col("vec").cast("array<double>").alias("vec"),
        F.col("weight").cast("long").alias("weight"))
    rolling = RollingState(start.mapInArrow(kernels.pack_blocks(1), kernels.BLOCK_SCHEMA), CHECKPOINT_EVERY)
    chosen: dict[int, list] = {n: [] for n in range(len(keys))}
    try:
        while True:
            far: dict[int, list] = {n: [] for n in chosen}
            for block in rolling.df.select("_n", "far_ids", "far_vecs", "far_d2", "more").collect():
                far[block["_n"]].append(block)
            rolling.settled()
            fresh = {}
            for n, own in chosen.items():
                picks = kernels.next_farthest(far[n], size - len(own))
                if picks:
                    fresh[n] = (len(own), [vec for _, vec in picks])
                    own += picks
            if not fresh:
                break
            ahead = max(1, AHEAD_ROWS // max(1, sum(map(len, far.values()))))
            rolling.advance(rolling.df.mapInArrow(kernels.nearer_centers(fresh, ahead), kernels.BLOCK_SCHEMA))
        weights = cut_lineage(rolling.df.mapInArrow(kernels.owned_weights, "_n int, center_rank int, weight long").groupBy(
            "_n", "center_rank").agg(F.sum("weight").alias("weight")))
    finally:
        rolling.close()
    rows = [(n, keys[n], rank, pid, vec) for n, own in chosen.items() for rank, (pid, vec) in enumerate(own)]
    centers = spark.createDataFrame(rows, f"{schema}, center_rank int, point_id long, vec array<double>")
    return centers.join(weights, ["_n", "center_rank"], "left").select(
        key, "center_rank", "point_id", "vec", F.coalesce("weight", F.lit(0)).cast("long").alias("weight")
    )


CORESET_SCHEMA = "shard int, center_rank int, point_id long, vec array<double>, weight long"


def weighted_coreset(
    points: DataFrame, size: int, shards: int, dim: int | None = None, key: str | None = None
) -> DataFrame:
    """Per shard (point_id mod L), ``size`` farthest-first points weighted by their nearest shard weight.

    Ids are unique, so shards hold about N/L rows each. A shard within the
    checked bound runs in one task with NumPy (``applyInPandas`` per shard);
    larger shards run together as distributed farthest-first rounds. With
    ``key`` (e.g. a dispatch base), shards are formed within each key value.
    Returns (shard, center_rank, point_id, vec, weight) [+ key].
    """
    if shards < 1:
        raise ValueError("L must be >= 1")
    if size < 1:
        raise ValueError("size must be >= 1")
    keys = ([key] if key else []) + ["shard"]
    schema = CORESET_SCHEMA + (f", {key} {points.schema[key].dataType.simpleString()}" if key else "")
    sharded = points.withColumn("shard", F.pmod(F.col("point_id"), F.lit(shards)).cast("int"))
    # a row counts as five coordinates more, for its id, weight and running distance
    values = F.sum(F.size("vec") + 5).alias("values")
    biggest = sharded.groupBy(*keys).agg(values).agg(F.max("values")).first()[0]
    if biggest is None:
        return points.sparkSession.createDataFrame([], schema)
    if biggest <= LOCAL_SHARD_VALUES:
        cols = keys + ["point_id", "vec", "weight"]
        return sharded.select(*cols).groupBy(*keys).applyInPandas(kernels.coreset_group(size, keys), schema)
    if dim is None:
        dim = vector_dimension(points)
    combo = sharded.withColumn("_g", F.struct(*keys))
    out = farthest_first_keyed(combo.select("_g", "point_id", "vec", "weight"), size, "_g", dim)
    cols = [F.col("_g.shard").alias("shard"), "center_rank", "point_id", "vec", "weight"]
    if key:
        cols.append(F.col(f"_g.{key}").alias(key))
    return out.select(*cols)


# ---------------------------------------------------------------------------
# round 2 and the two-round solver

SOLVE_SCHEMA = (
    "kind string, guess int, radius double, centers int, uncovered long, center_rank int, point_id long, "
    "vec array<double>"
)


def coreset_order(coreset: DataFrame) -> DataFrame:
    """Add ``oid``: coreset rows ordered by (shard, center_rank)."""
    return coreset.withColumn("oid", F.col("shard").cast("long") * F.lit(1 << 32) + F.col("center_rank"))


def _solution_from_rows(rows, n: int, size: int) -> Solution:
    ladder = sorted((r["guess"], r["radius"], r["centers"], r["uncovered"]) for r in rows if r["kind"] == "guess")
    centers = sorted((r for r in rows if r["kind"] == "center"), key=lambda r: r["center_rank"])
    picks = [Pick(r["center_rank"], r["point_id"], -1, 0, [float(x) for x in r["vec"]]) for r in centers]
    return Solution(picks, ladder, ladder[0][1], ladder[-1][1], n, size)


def _solve_in_task(points: DataFrame, k: int, z: int, alpha: float, candidates: str, n: int, size: int) -> Solution:
    """Solve the ``size`` weighted points (oid, point_id, vec, weight), a checked number, in one task."""
    rows = (
        points.select(F.lit(0).alias("_g"), "oid", "point_id", "vec", "weight")
        .groupBy("_g")
        .applyInPandas(kernels.solve_group(k, z, alpha, candidates, ["_g"]), SOLVE_SCHEMA + ", _g int")
        .collect()
    )
    return _solution_from_rows(rows, n, size)


def solve_coreset(
    coreset: DataFrame,
    k: int,
    z: int,
    alpha: float = 2.0,
    candidates: str = "uncovered",
    n: int | None = None,
    dim: int | None = None,
) -> Solution:
    """Round 2: the weighted solver on coreset rows, in (shard, center_rank) order.

    The coreset holds at most L*m rows; up to ``LOCAL_SOLVE_ROWS`` it is solved
    in one task, above that by the distributed solver.
    """
    ordered = coreset_order(coreset)
    size = coreset.count()
    if size <= LOCAL_SOLVE_ROWS:
        return _solve_in_task(ordered, k, z, alpha, candidates, n if n is not None else size, size)
    sol = kcenter_outliers(ordered, k, z, alpha, candidates, order_col="oid", dim=dim, n=n if n is not None else size)
    sol.solver_input_size = size
    return sol


def kcenter_outliers_coreset(
    points: DataFrame,
    k: int,
    z: int,
    shards: int,
    alpha: float = 2.0,
    dim: int | None = None,
    n: int | None = None,
    coreset: DataFrame | None = None,
) -> Solution:
    """Two-round k-center with z outliers: per-shard coresets of m = k+z+1 points, then round 2."""
    validate(k, z, alpha=alpha, shards=shards)
    if dim is not None:
        points = checked_vectors(points, dim)
    if n is None:
        n = points.count()
    validate(k, z, n, alpha, shards)
    if coreset is None:
        coreset = cut_lineage(weighted_coreset(points, k + z + 1, shards, dim))
    sol = solve_coreset(coreset, k, z, alpha, n=n, dim=dim)
    sol.extra["coreset"] = coreset
    return sol


def solve_coresets_by_key(coreset: DataFrame, key: str, sizes: DataFrame, k: int, z: int, alpha: float = 2.0) -> DataFrame:
    """Round 2 for many independent problems at once, one task per ``key`` value.

    ``sizes`` holds (key, n); a key with n <= z gets no rows. Each key's coreset
    is bounded by L*m rows. Returns the solve rows (kind, guess, ..., key).
    """
    key_type = coreset.schema[key].dataType.simpleString()
    ordered = coreset_order(coreset).join(sizes, key)
    return (
        ordered.select(key, "n", "oid", "point_id", "vec", "weight")
        .groupBy(key)
        .applyInPandas(kernels.solve_group(k, z, alpha, "uncovered", [key], skip_below=z), SOLVE_SCHEMA + f", {key} {key_type}")
    )


# ---------------------------------------------------------------------------
# results as DataFrames


def centers_frame(spark: SparkSession, sol: Solution) -> DataFrame:
    rows = [(p.center_rank, p.point_id, [float(x) for x in p.vec]) for p in sol.centers]
    return spark.createDataFrame(rows, "center_rank int, point_id long, vec array<double>")


def centers_list(sol: Solution) -> list[tuple[int, list[float]]]:
    return [(p.center_rank, [float(x) for x in p.vec]) for p in sol.centers]


def run_report(spark: SparkSession, sol: Solution, k: int, z: int) -> DataFrame:
    """One row: input size, rows solved, parameters, radius guesses and number of centers of a solve."""
    return spark.createDataFrame(
        [(sol.n, sol.solver_input_size, k, z, float(sol.initial_guess), float(sol.final_guess), sol.num_guesses, len(sol.centers))],
        "n long, solver_input_size long, k int, z int, initial_guess double, final_guess double, num_guesses int, centers int",
    )


def ladder_frame(spark: SparkSession, sol: Solution) -> DataFrame:
    return spark.createDataFrame(
        [(int(g), float(r), None if c is None else int(c), None if u is None else int(u)) for g, r, c, u in sol.ladder],
        "guess int, radius double, centers int, uncovered_weight long",
    )


def objective(points: DataFrame, sol: Solution, z: int) -> DataFrame:
    """The (z+1)-th largest distance from every row of ``points`` to its nearest solution center."""
    return px.kcenter_objective(px.assign_nearest(points, centers_list(sol)), z)


def summary_frame(spark: SparkSession, points: DataFrame, sol: Solution, k: int, z: int, shards: int) -> DataFrame:
    """One-row run summary; the objective is measured on the full input."""
    value = objective(points, sol, z).first()["objective"]
    return spark.createDataFrame(
        [(sol.n, sol.solver_input_size, k, z, shards, float(sol.initial_guess), float(sol.final_guess), sol.num_guesses, value)],
        "n long, solver_input_size long, k int, z int, shards int, initial_guess double, final_guess double, "
        "num_guesses int, objective double",
    )
