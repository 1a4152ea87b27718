"""Proximity operators over point tables (point_id, vec array<double>, weight long).

Distances are Euclidean, summed over coordinates in order (see
:mod:`hubspan.functions.distance`). Radius tests compare the square root with the
radius, ``sqrt(sq) <= r``, never ``sq <= r*r``, which can round differently.

Center sets are small by nature (at most k rows); operators that need them inline
them into the projection as literals after checking their size, so assigning
every point to its nearest center is one narrow, code-generated pass with no
join and no shuffle of the points.
"""

from __future__ import annotations

import itertools

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubspan.functions.distance import distance, sq_distance, vector_dimension
from hubspan.functions.ranking import ordered_positions
from hubspan.operators import kernels
from hubspan.operators.selection import nth_largest
from hubspan.session import cut_lineage

cloudpickle.register_pickle_by_value(kernels)  # executors need no copy of this package

# Largest center table that is inlined into expressions or broadcast.
MAX_INLINE_CENTERS = 4096
# Largest table a radius join broadcasts instead of shuffling.
MAX_BROADCAST_ROWS = 200_000
# Largest number of rows that one task gathers for a top-z cut.
MAX_TOP_ROWS = 10_000
# Grid cells are a hair wider than the radius so rounding can never push a pair
# within the radius two cells apart.
CELL_SLACK = 1.0 + 1e-9


def collect_centers(centers: DataFrame, max_rows: int = MAX_INLINE_CENTERS) -> list[tuple[int, list[float]]]:
    """Bring a center table (center_rank, vec) to the driver after checking its size."""
    rows = centers.select("center_rank", "vec").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"center table has more than {max_rows} rows")
    return sorted((int(r["center_rank"]), [float(x) for x in r["vec"]]) for r in rows)


def point_distances(points: DataFrame, target: list[float], vec: str = "vec") -> DataFrame:
    """Add sq_distance and distance from each point to a fixed target vector."""
    sq = sq_distance(vec, list(target))
    return points.withColumn("sq_distance", sq).withColumn("distance", F.sqrt(F.col("sq_distance")))


def ball_points(points: DataFrame, center: list[float], radius: float, vec: str = "vec") -> DataFrame:
    """Points within the closed ball of ``radius`` around ``center``."""
    return point_distances(points, center, vec).where(F.col("distance") <= F.lit(float(radius)))


# Center sets up to this size are unrolled into generated code; larger ones
# fold over a literal array.
INLINE_CENTERS_MAX = 64


def _center_array(centers: list[tuple[int, list[float]]]) -> Column:
    return F.array(
        *[F.struct(F.array(*[F.lit(float(x)) for x in c]).alias("v"), F.lit(rank).alias("r")) for rank, c in centers]
    )


def nearest_sq_expr(centers: list[tuple[int, list[float]]], vec: str = "vec") -> Column:
    """Squared distance to the nearest center (a plain ``least`` over doubles)."""
    if not centers:
        raise ValueError("no centers")
    if len(centers) > INLINE_CENTERS_MAX:
        dim = len(centers[0][1])
        return F.array_min(F.transform(_center_array(centers), lambda c: sq_distance(F.col(vec), c.getField("v"), dim)))
    sqs = [sq_distance(vec, c) for _, c in centers]
    return sqs[0] if len(sqs) == 1 else F.least(*sqs)


def nearest_center_expr(centers: list[tuple[int, list[float]]], vec: str = "vec") -> Column:
    """struct(sq, center_rank) of the nearest center; equal distance goes to the smaller rank.

    Structs compare field by field, so ``least`` over struct(distance, rank) breaks
    distance ties by the smaller rank.
    """
    if not centers:
        raise ValueError("no centers")
    if len(centers) > INLINE_CENTERS_MAX:
        dim = len(centers[0][1])
        return F.array_min(
            F.transform(
                _center_array(centers),
                lambda c: F.struct(
                    F.sqrt(sq_distance(F.col(vec), c.getField("v"), dim)).alias("distance"), c.getField("r").alias("center_rank")
                ),
            )
        )
    terms = [F.struct(F.sqrt(sq_distance(vec, c)).alias("distance"), F.lit(r).alias("center_rank")) for r, c in centers]
    return terms[0] if len(terms) == 1 else F.least(*terms)


def assign_nearest(points: DataFrame, centers, vec: str = "vec") -> DataFrame:
    """Add center_rank and distance of each point's nearest center.

    ``centers`` is a center DataFrame (center_rank, vec) or an already collected list.
    A table of more than MAX_INLINE_CENTERS rows is joined, see :func:`nearest_by_rings`.
    """
    if isinstance(centers, DataFrame):
        if centers.limit(MAX_INLINE_CENTERS + 1).count() > MAX_INLINE_CENTERS:
            return nearest_by_rings(points, centers, vec)
        centers = collect_centers(centers)
    near = nearest_center_expr(centers, vec)
    return (
        points.withColumn("_near", near)
        .withColumn("center_rank", F.col("_near.center_rank").cast("int"))
        .withColumn("distance", F.col("_near.distance"))
        .drop("_near")
    )


# Each ring search reaches this many times farther than the one before.
RING_GROWTH = 4.0


def nearest_by_rings(points: DataFrame, centers: DataFrame, vec: str = "vec") -> DataFrame:
    """Nearest center of each point where the centers are too many to inline, by radius joins.

    The first join reaches about as far as centers lie apart. A point that meets
    centers within the radius has its nearest among them; only the others go on, with
    a larger radius, so the sparse surroundings of a few points do not slow the rest.
    Equal points are searched for once. With no centers at all, it fails.
    """
    centers = cut_lineage(centers.select(F.col("center_rank").cast("int").alias("center_rank"), "vec"))
    dim = vector_dimension(centers)
    left = cut_lineage(points.select(F.col(vec).alias("vec")).distinct())
    spread = lambda df: df.agg(*[f(F.col("vec")[i]) for i in range(dim) for f in (F.min, F.max)], F.count(F.lit(1))).first()
    *ends, count = spread(centers)
    sides = sorted(high - low for low, high in zip(ends[::2], ends[1::2]) if high > low)
    radius = max(sides[-1] / count ** (1.0 / min(len(sides), 3)), 1e-300) if sides else 1.0
    found = None
    while not left.isEmpty():
        met = distance_join(left, centers, radius, dim).groupBy("vec").agg(
            F.min(F.struct("distance", "center_rank")).alias("_near"))
        met = cut_lineage(met)
        found = met if found is None else found.unionByName(met)
        left = cut_lineage(left.join(met, "vec", "left_anti"))
        radius *= RING_GROWTH
    if found is None:
        return points.withColumns({"center_rank": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    near = found.select(F.col("vec").alias("_at"), F.col("_near.center_rank").alias("center_rank"), F.col("_near.distance").alias("distance"))
    return points.drop("center_rank", "distance").join(near, F.col(vec) == F.col("_at")).drop("_at")


def uncovered_points(points: DataFrame, centers, radius: float, vec: str = "vec") -> DataFrame:
    """Points farther than ``radius`` from every center (anti join by distance)."""
    return assign_nearest(points, centers, vec).where(F.col("distance") > F.lit(float(radius)))


def uncovered_weight(points: DataFrame, centers, radius: float, vec: str = "vec") -> DataFrame:
    """One row: total weight of points farther than ``radius`` from every center."""
    return uncovered_points(points, centers, radius, vec).agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("uncovered_weight")
    )


def center_loads(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Points (summed weight) nearest to each center; 0 for centers nearest to none.

    The per-center counts are a partial then final aggregate keyed by the small
    center rank; the left join onto the (size-checked) center table adds zeros.
    """
    counts = assign_nearest(points, centers).groupBy("center_rank").agg(F.sum("weight").alias("_w"))
    ranks = centers.select(F.col("center_rank").cast("int").alias("center_rank"))
    return ranks.join(counts, "center_rank", "left").select(
        "center_rank", F.coalesce(F.col("_w"), F.lit(0)).cast("long").alias("pickups")
    )


def _check_z(z: int) -> None:
    if z < 0:
        raise ValueError("z must be >= 0")


def kcenter_objective(assigned: DataFrame, z: int, col: str = "distance") -> DataFrame:
    """One row: the (z+1)-th largest nearest-center distance, unweighted, no cap.

    ``orderBy(desc).limit(z+1)`` plans a TakeOrderedAndProject that keeps z+1 rows
    per partition. For a z beyond MAX_TOP_ROWS the value is found by counting
    instead, so no task gathers z rows. The job fails when there are not more than z rows.
    """
    _check_z(z)
    if z >= MAX_TOP_ROWS:
        value = nth_largest(assigned, z + 1, col)[None]
        if value is None:
            raise ValueError("z must be smaller than the number of points")
        return assigned.sparkSession.createDataFrame([(value,)], "objective double")
    top = assigned.select(col).orderBy(F.col(col).desc()).limit(z + 1)
    return top.agg(F.count(F.lit(1)).alias("_n"), F.min(col).alias("_v")).select(
        F.when(F.col("_n") <= F.lit(z), F.raise_error(F.lit("z must be smaller than the number of points")))
        .otherwise(F.col("_v"))
        .cast("double")
        .alias("objective")
    )


def weighted_kcenter_objective(assigned: DataFrame, z: int, col: str = "distance", id_col: str = "point_id") -> DataFrame:
    """One row: the objective when each point counts with its ``weight``.

    Walking points by falling distance, the answer is the distance at which the
    weight walked reaches z+1, i.e. the radius needed once z units of weight may
    be left out. Weights are at least 1, so the top z+1 rows always suffice: the
    running sum runs over a bounded top-(z+1) cut. Equals
    :func:`kcenter_objective` for unit weights. Fails when the total weight is
    at most z.
    """
    _check_z(z)
    order = [F.col(col).desc(), F.col(id_col).asc()]
    top = assigned.select(id_col, col, "weight").orderBy(*order).limit(z + 1)
    walked = top.withColumn("_cum", F.sum("weight").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    return walked.agg(
        F.max("_cum").alias("_total"), F.min(F.when(F.col("_cum") >= z + 1, F.struct(F.col("_cum"), F.col(col)))).alias("_hit")
    ).select(
        F.when(F.col("_hit").isNull(), F.raise_error(F.lit("total weight must exceed z")))
        .otherwise(F.col("_hit").getField(col))
        .cast("double")
        .alias("objective")
    )


def objective_profile(assigned: DataFrame, zs: list[int], col: str = "distance") -> DataFrame:
    """The (z+1)-th largest distance for several z at once, from one top-(max z + 1) cut."""
    for z in zs:
        _check_z(z)
    top = assigned.select(col).orderBy(F.col(col).desc()).limit(max(zs) + 1)
    ranked = top.withColumn("_pos", F.row_number().over(Window.orderBy(F.col(col).desc())))
    wanted = ranked.sparkSession.createDataFrame([(int(z), int(z) + 1) for z in zs], "z int, _pos int")
    return wanted.join(ranked, "_pos", "left").select("z", F.col(col).cast("double").alias("objective"))


def outlier_ranking(assigned: DataFrame, z: int, id_col: str = "point_id") -> DataFrame:
    """The z points of largest distance (ties by ascending id), outlier_rank from 0.

    Beyond MAX_TOP_ROWS, the z-th largest distance is found by counting and the
    points from there on are numbered by a distributed sort.
    """
    _check_z(z)
    order = [F.col("distance").desc(), F.col(id_col).asc()]
    if z > MAX_TOP_ROWS:
        least = nth_largest(assigned, z, "distance")[None]
        far = assigned.select(id_col, "distance").where(F.lit(True) if least is None else F.col("distance") >= F.lit(least))
        ranked = ordered_positions(far, order).where(F.col("position") <= z)
        return ranked.select((F.col("position") - 1).cast("int").alias("outlier_rank"), id_col, "distance")
    top = assigned.select(id_col, "distance").orderBy(*order).limit(z)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("outlier_rank"), id_col, "distance"
    )


def approx_kcenter_objective(assigned: DataFrame, z: int, n: int, accuracy: int = 20000) -> DataFrame:
    """Approximate (z+1)-th largest distance by rank, from a quantile sketch.

    ``percentile_approx`` keeps a bounded summary per partition; its rank error is
    at most n / accuracy, so it scales to any z where an exact top-(z+1) would not.
    """
    _check_z(z)
    if n <= z:
        raise ValueError("z must be smaller than the number of points")
    p = (n - z - 0.5) / n
    p = min(max(p, 0.0), 1.0)
    return assigned.agg(F.percentile_approx("distance", F.lit(p), accuracy).cast("double").alias("objective_estimate"))


def _cell(x: Column, width: Column) -> Column:
    """The grid cell of a coordinate, as a long.

    Beyond 2^53 cells from the origin, neighbouring doubles lie more than a cell
    apart, so only equal coordinates can be within the radius: their hash is the cell.
    """
    cells = x / width
    return F.when(F.abs(cells) < 2.0**53, F.floor(cells)).otherwise(F.shiftright(F.xxhash64(x), 2)).cast("long")


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    dim: int,
    left_id: str = "a_id",
    right_id: str = "b_id",
    grid_dims: int = 3,
    broadcast_right: bool | None = None,
) -> DataFrame:
    """All (left, right) pairs with distance <= radius, by an equi-join on grid cells.

    Both inputs carry ``vec``; other columns are kept (``left`` columns as they
    are, ``right`` columns as given). Cells of width just above the radius are
    taken on up to ``grid_dims`` coordinates; the right side is copied into the
    3^g neighbor cells of each point, joined on the cell key, and every
    candidate pair is then tested on the true distance, so the result is exact
    in any dimension. A radius of 0 joins on the vector itself.

    The right side is broadcast only when the caller says its size is bounded
    (``broadcast_right=True``); otherwise the join is a shuffle join, and
    adaptive execution splits a skewed cell.
    """
    radius = float(radius)
    if radius < 0:
        raise ValueError("radius must be >= 0")
    r_vec = "_bvec"
    right = right.withColumnRenamed("vec", r_vec)
    if radius == 0.0:
        rj = F.broadcast(right) if broadcast_right else right
        joined = left.join(rj, left["vec"] == rj[r_vec])
    else:
        dims = list(range(min(dim, grid_dims)))
        width = radius * CELL_SLACK
        lcells = [_cell(F.col("vec").getItem(i), F.lit(width)).alias(f"_c{j}") for j, i in enumerate(dims)]
        left_c = left.select("*", *lcells)
        offsets = list(itertools.product((-1, 0, 1), repeat=len(dims)))
        off_arr = F.array(*[F.array(*[F.lit(o) for o in off]) for off in offsets])
        base = [_cell(F.col(r_vec).getItem(i), F.lit(width)) for i in dims]
        right_c = right.select("*", F.explode(off_arr).alias("_off")).select(
            "*", *[(base[j] + F.col("_off").getItem(j)).alias(f"_c{j}") for j in range(len(dims))]
        ).drop("_off")
        rj = F.broadcast(right_c) if broadcast_right else right_c
        joined = left_c.join(rj, [f"_c{j}" for j in range(len(dims))]).drop(*[f"_c{j}" for j in range(len(dims))])
    d = distance(F.col("vec"), F.col(r_vec), dim)
    return joined.withColumn("distance", d).where(F.col("distance") <= F.lit(radius)).drop(r_vec)


def distance_join_keyed(
    left: DataFrame,
    right: DataFrame,
    radii: dict[int, float],
    dim: int,
    key: str = "g",
    grid_dims: int = 3,
) -> DataFrame:
    """Like :func:`distance_join`, for several independent problems keyed by ``key``.

    Each key value has its own radius (all > 0); cells are sized per key and the
    key is part of the equi-join, so the problems never mix.
    """
    if any(r <= 0 for r in radii.values()):
        raise ValueError("keyed radius joins need radii > 0")
    widths = F.create_map(*[x for g, r in radii.items() for x in (F.lit(g), F.lit(float(r) * CELL_SLACK))])
    rads = F.create_map(*[x for g, r in radii.items() for x in (F.lit(g), F.lit(float(r)))])
    dims = list(range(min(dim, grid_dims)))
    r_vec = "_bvec"
    right = right.withColumnRenamed("vec", r_vec)
    lw = F.element_at(widths, F.col(key))
    left_c = left.select("*", *[_cell(F.col("vec").getItem(i), lw).alias(f"_c{j}") for j, i in enumerate(dims)])
    offsets = list(itertools.product((-1, 0, 1), repeat=len(dims)))
    off_arr = F.array(*[F.array(*[F.lit(o) for o in off]) for off in offsets])
    right_x = right.select("*", F.explode(off_arr).alias("_off"))
    rw = F.element_at(widths, F.col(key))
    right_c = right_x.select(
        "*",
        *[
            (_cell(F.col(r_vec).getItem(i), rw) + F.col("_off").getItem(j)).alias(f"_c{j}")
            for j, i in enumerate(dims)
        ],
    ).drop("_off")
    cells = [f"_c{j}" for j in range(len(dims))]
    joined = left_c.join(right_c, [key] + cells).drop(*cells)
    d = distance(F.col("vec"), F.col(r_vec), dim)
    return (
        joined.withColumn("distance", d)
        .where(F.col("distance") <= F.element_at(rads, F.col(key)))
        .drop(r_vec)
    )


def point_pairs_within_radius(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """Self distance join: pairs a_id < b_id with distance <= radius."""
    left = points.select(F.col("point_id").alias("a_id"), "vec")
    right = points.select(F.col("point_id").alias("b_id"), "vec")
    pairs = distance_join(left, right, radius, dim)
    return pairs.where(F.col("a_id") < F.col("b_id")).select("a_id", "b_id", "distance")


# Ball weights are summed over pairs of at most so many groups of near points, of at least so many rows.
MAX_GROUPS, GROUP_ROWS = 16, 2000
# Points drawn to find where to halve the groups.
SPLIT_SAMPLE = 4096


def _near_groups(points: DataFrame) -> Column:
    """The group of a point's ``vec``: space is halved at medians, each time along the widest side."""
    drawn = [r["vec"] for r in points.select("oid", "vec").orderBy(F.xxhash64("oid"), "oid").limit(SPLIT_SAMPLE).collect()]
    names = itertools.count()

    def halved(rows: list, groups: int) -> Column:
        sides = [sorted(values) for values in zip(*rows)]
        # the middle nine tenths, so that a few far points do not decide
        widths = [side[len(side) * 19 // 20] - side[len(side) // 20] for side in sides]
        along = max(range(len(sides)), key=widths.__getitem__) if rows else 0
        if groups < 2 or not rows or widths[along] == 0:
            return F.lit(next(names))
        middle = sides[along][len(rows) // 2]
        below, above = [r for r in rows if r[along] < middle], [r for r in rows if r[along] >= middle]
        return F.when(F.col("vec")[along] < middle, halved(below, groups // 2)).otherwise(halved(above, groups // 2))

    size = points.count() // GROUP_ROWS
    return halved(drawn, min(MAX_GROUPS, 1 << size.bit_length()))


def summed_balls(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """For different points (oid, vec, w), the weight within ``radius`` of each: (oid, bw).

    Points are dealt into groups of near ones, and one task sums over one pair of
    groups (see :func:`hubspan.operators.kernels.pair_sums`), so no pair of points
    ever becomes a row. ``points`` is read several times.
    """
    if radius < 0:
        raise ValueError("radius must be >= 0")
    grouped = points.select("oid", "vec", "w", _near_groups(points).alias("_group"))
    ends = [f(F.col("vec")[i]) for i in range(dim) for f in (F.min, F.max)]
    boxes = {r[0]: r[1:] for r in grouped.groupBy("_group").agg(*ends).collect()}
    gap = lambda a, b: sum(max(b[i] - a[i + 1], a[i] - b[i + 1], 0.0) ** 2 for i in range(0, 2 * dim, 2)) ** 0.5
    pairs = [(a, b) for a in boxes for b in boxes if a <= b and gap(boxes[a], boxes[b]) <= radius * CELL_SLACK]
    if not pairs:
        return points.select("oid", F.col("w").alias("bw"))
    listed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    own = F.filter(listed, lambda p: (p["a"] == F.col("_group")) | (p["b"] == F.col("_group")))
    rows = grouped.select("*", F.explode(own).alias("_pair")).select(
        "oid", "vec", "w", "_pair.a", "_pair.b", (F.col("_group") > F.col("_pair.a")).alias("second"))
    sums = rows.repartition(len(pairs), "a", "b").groupBy("a", "b").applyInArrow(
        kernels.group_pair_sums(float(radius)), "oid long, bw long")
    return sums.groupBy("oid").agg(F.sum("bw").alias("bw"))


def _different_points(points: DataFrame) -> DataFrame:
    """Exact repeats of a vector as one row (oid, vec, w): the smallest id and the summed weight."""
    finite = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return cut_lineage(points.where(finite).groupBy("vec").agg(
        F.min("point_id").cast("long").alias("oid"), F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("w")))


def ball_weights(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """For every point, the total weight within ``radius`` of it, itself included.

    Exact repeats of a vector are merged first (their weights summed), so a pile
    of identical points counts as one; the result is joined back to every point id.
    """
    merged = _different_points(points)
    keyed = merged.select("oid", "vec").join(summed_balls(merged, radius, dim), "oid")
    return points.select("point_id", "vec").join(keyed, "vec").select("point_id", F.col("bw").alias("ball_weight"))


def densest_ball(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """The point whose closed ball holds the most weight; ties to the smallest point_id."""
    best = summed_balls(_different_points(points), radius, dim).orderBy(F.desc("bw"), "oid").limit(1)
    return best.select(F.col("oid").alias("point_id"), F.col("bw").alias("ball_weight"))


def duplicate_location_groups(points: DataFrame, id_col: str = "pickup_id") -> DataFrame:
    """Exact (lat, lon) shared by at least two rows, with their count and smallest id.

    Grouping keys are normalized by Spark, so 0.0 and -0.0 fall in one group.
    """
    return (
        points.groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("pickups"), F.min(id_col).alias("first_pickup_id"))
        .where(F.col("pickups") >= 2)
    )


def shard_points(points: DataFrame, shards: int, id_col: str = "point_id") -> DataFrame:
    """Add shard = id mod L, from 0 to L-1; depends only on the id."""
    if shards < 1:
        raise ValueError("L must be >= 1")
    return points.withColumn("shard", F.pmod(F.col(id_col), F.lit(shards)).cast("int"))
