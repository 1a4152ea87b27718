"""Reports that score pickups against candidate hub sets (2-D points in degrees).

A pickup is the point (lat, lon); distance is sqrt((lat-lat')^2 + (lon-lon')^2)
in plain degrees, lat term first. Every pickups row counts, repeats included.
Hub sets are small, size-checked center tables that are inlined into the
per-pickup projection, so scoring a set is one pass over the pickups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubspan.functions.distance import distance
from hubspan.operators import proximity as px
from hubspan.operators.selection import nth_largest
from hubspan.session import cut_lineage
from hubspan.sources import tables

PICKUP_DIST = "sqrt((p.lat - h.lat) * (p.lat - h.lat) + (p.lon - h.lon) * (p.lon - h.lon))"


def _pickups(spark: SparkSession, folder: str) -> DataFrame:
    return tables.pickup_points(tables.pickups(spark, folder))


def _centers(spark: SparkSession, folder: str, set_id: str) -> list:
    centers = px.collect_centers(tables.hub_centers(tables.hub_sets(spark, folder), set_id))
    if not centers:
        raise ValueError(f"hub set {set_id!r} has no centers")
    return centers


def _all_sets(spark: SparkSession, folder: str) -> dict[str, list]:
    rows = tables.hub_sets(spark, folder).limit(px.MAX_INLINE_CENTERS + 1).collect()
    if len(rows) > px.MAX_INLINE_CENTERS:
        raise ValueError("too many hub rows to inline")
    sets: dict[str, list] = {}
    for r in rows:
        sets.setdefault(r["set_id"], []).append((int(r["center_rank"]), [float(r["lat"]), float(r["lon"])]))
    return {k: sorted(v) for k, v in sets.items()}


# Centers per generated projection: larger methods are not compiled by the JIT.
CENTERS_PER_PASS = 32


def _per_set_distances(points: DataFrame, sets: dict[str, list]) -> DataFrame:
    """(point_id, set_id, distance to the nearest center of the set), one row per pickup and set.

    Sets are grouped into passes of at most CENTERS_PER_PASS centers; each pass
    is one small generated projection over the points, unpivoted to rows, and
    the passes are unioned.
    """
    chunks: list[list[str]] = [[]]
    size = 0
    for name in sorted(sets):
        if chunks[-1] and size + len(sets[name]) > CENTERS_PER_PASS:
            chunks.append([])
            size = 0
        chunks[-1].append(name)
        size += len(sets[name])
    parts = []
    for names in chunks:
        cols = [F.sqrt(px.nearest_sq_expr(sets[s])).alias(f"_s{i}") for i, s in enumerate(names)]
        wide = points.select("point_id", *cols)
        long = wide.unpivot(["point_id"], [f"_s{i}" for i in range(len(names))], "_set", "distance")
        labels = F.create_map(*[x for i, s in enumerate(names) for x in (F.lit(f"_s{i}"), F.lit(s))])
        parts.append(long.select("point_id", F.element_at(labels, F.col("_set")).alias("set_id"), "distance"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def point_distances(spark: SparkSession, folder: str, target=(40.75, -73.98)) -> DataFrame:
    """Squared and plain distance from every pickup to a target location."""
    pts = _pickups(spark, folder)
    return px.point_distances(pts, list(target)).select(
        F.col("point_id").alias("pickup_id"), "sq_distance", "distance"
    )


POINT_DISTANCES_SQL = """
SELECT pickup_id, (lat - 40.75) * (lat - 40.75) + (lon - (-73.98)) * (lon - (-73.98)) AS sq_distance,
       sqrt((lat - 40.75) * (lat - 40.75) + (lon - (-73.98)) * (lon - (-73.98))) AS distance
FROM pickups
"""


def pickups_in_radius(spark: SparkSession, folder: str, center=(40.6452, -73.7821), radius: float = 0.01) -> DataFrame:
    """Pickups within a closed radius of a location."""
    pts = _pickups(spark, folder)
    return px.ball_points(pts, list(center), radius).select(F.col("point_id").alias("pickup_id"), "distance")


PICKUPS_IN_RADIUS_SQL = """
SELECT pickup_id, d AS distance FROM (
  SELECT pickup_id, sqrt((lat - 40.6452) * (lat - 40.6452) + (lon - (-73.7821)) * (lon - (-73.7821))) AS d
  FROM pickups) WHERE d <= 0.01
"""


def pickups_near_hubs(spark: SparkSession, folder: str, radius: float = 0.005) -> DataFrame:
    """Every (pickup, hub) pair within a radius, over all hub sets.

    The hub table is small and size-checked, so its neighbor-cell copies are
    broadcast and the pickups are never shuffled.
    """
    hubs = tables.hub_sets(spark, folder)
    n_hubs = hubs.limit(px.MAX_BROADCAST_ROWS + 1).count()
    pts = _pickups(spark, folder).select(F.col("point_id").alias("pickup_id"), "vec")
    right = hubs.select("set_id", F.col("center_rank").cast("int"), F.array("lat", "lon").alias("vec"))
    pairs = px.distance_join(pts, right, radius, 2, broadcast_right=n_hubs <= px.MAX_BROADCAST_ROWS)
    return pairs.select("pickup_id", "set_id", "center_rank", "distance")


PICKUPS_NEAR_HUBS_SQL = f"""
SELECT pickup_id, set_id, center_rank, d AS distance FROM (
  SELECT p.pickup_id, h.set_id, h.center_rank, {PICKUP_DIST} AS d FROM pickups p, hub_sets h
  WHERE abs(p.lat - h.lat) <= 0.005 AND abs(p.lon - h.lon) <= 0.005) WHERE d <= 0.005
"""

_NEAREST_SQL = f"""
SELECT pickup_id, center_rank, distance FROM (
  SELECT p.pickup_id, h.center_rank, {PICKUP_DIST} AS distance,
         row_number() OVER (PARTITION BY p.pickup_id ORDER BY
           (p.lat - h.lat) * (p.lat - h.lat) + (p.lon - h.lon) * (p.lon - h.lon), h.center_rank) AS rn
  FROM pickups p, (SELECT * FROM hub_sets WHERE set_id = '{{set_id}}') h) WHERE rn = 1
"""


def nearest_hub(spark: SparkSession, folder: str, set_id: str = "plan_e") -> DataFrame:
    """Nearest center of one hub set for every pickup, with the distance."""
    assigned = px.assign_nearest(_pickups(spark, folder), _centers(spark, folder, set_id))
    return assigned.select(F.col("point_id").alias("pickup_id"), "center_rank", "distance")


NEAREST_HUB_SQL = _NEAREST_SQL.format(set_id="plan_e")


def pickups_beyond_hubs(spark: SparkSession, folder: str, set_id: str = "plan_d", radius: float = 0.02) -> DataFrame:
    """Pickups farther than a radius from every center of one hub set."""
    far = px.uncovered_points(_pickups(spark, folder), _centers(spark, folder, set_id), radius)
    return far.select(F.col("point_id").alias("pickup_id"))


PICKUPS_BEYOND_HUBS_SQL = "SELECT pickup_id FROM (" + _NEAREST_SQL.format(set_id="plan_d") + ") WHERE distance > 0.02"


def hub_loads(spark: SparkSession, folder: str, set_id: str = "plan_e") -> DataFrame:
    """Pickups nearest to each center of one hub set, 0 for centers nearest to none."""
    centers = tables.hub_centers(tables.hub_sets(spark, folder), set_id)
    return px.center_loads(_pickups(spark, folder), centers)


HUB_LOADS_SQL = f"""
SELECT h.center_rank, CAST(count(n.pickup_id) AS BIGINT) AS pickups
FROM (SELECT center_rank FROM hub_sets WHERE set_id = 'plan_e') h
LEFT JOIN ({_NEAREST_SQL.format(set_id='plan_e')}) n ON n.center_rank = h.center_rank
GROUP BY 1
"""


def hub_outlier_ranking(spark: SparkSession, folder: str, set_id: str = "plan_d", z: int = 100) -> DataFrame:
    """The z pickups farthest from their nearest center, ranked from 0."""
    assigned = px.assign_nearest(_pickups(spark, folder), _centers(spark, folder, set_id))
    ranked = px.outlier_ranking(assigned, z)
    return ranked.select("outlier_rank", F.col("point_id").alias("pickup_id"), "distance")


HUB_OUTLIER_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distance DESC, pickup_id) - 1 AS INTEGER) AS outlier_rank,
       pickup_id, distance
FROM ({_NEAREST_SQL.format(set_id='plan_d')}) QUALIFY outlier_rank < 100
"""


def hub_set_objective(spark: SparkSession, folder: str, set_id: str = "plan_d", z: int = 100) -> DataFrame:
    """The (z+1)-th largest nearest-center distance of one hub set."""
    assigned = px.assign_nearest(_pickups(spark, folder), _centers(spark, folder, set_id))
    return px.kcenter_objective(assigned, z).select(F.lit(set_id).alias("set_id"), "objective")


HUB_SET_OBJECTIVE_SQL = f"""
SELECT 'plan_d' AS set_id, distance AS objective FROM ({_NEAREST_SQL.format(set_id='plan_d')})
ORDER BY distance DESC LIMIT 1 OFFSET 100
"""


def hub_set_objectives(spark: SparkSession, folder: str, z: int = 100) -> DataFrame:
    """Every hub set scored by its (z+1)-th largest nearest-center distance, ranked.

    Each pass computes the pickups' nearest distances for all sets and counts them;
    only the counts leave the tasks (see :mod:`hubspan.operators.selection`).
    """
    sets = _all_sets(spark, folder)
    dists = _per_set_distances(_pickups(spark, folder), sets)
    objective = nth_largest(dists, z + 1, "distance", "set_id", list(sets))
    order = sorted(sets, key=lambda s: (objective[s] is not None, objective[s], s))
    return spark.createDataFrame(
        [(s, len(sets[s]), objective[s], i) for i, s in enumerate(order, 1)],
        "set_id string, centers int, objective double, position int",
    )


_ALL_SETS_NEAREST_SQL = f"""
SELECT p.pickup_id, h.set_id, min({PICKUP_DIST}) AS distance
FROM pickups p, hub_sets h GROUP BY 1, 2
"""

HUB_SET_OBJECTIVES_SQL = f"""
WITH d AS ({_ALL_SETS_NEAREST_SQL}),
o AS (SELECT set_id, distance AS objective FROM (
        SELECT set_id, distance, row_number() OVER (PARTITION BY set_id ORDER BY distance DESC) AS rn FROM d)
      WHERE rn = 101),
c AS (SELECT set_id, CAST(count(*) AS INTEGER) AS centers FROM hub_sets GROUP BY 1)
SELECT c.set_id, c.centers, o.objective,
       CAST(row_number() OVER (ORDER BY o.objective, c.set_id) AS INTEGER) AS position
FROM c LEFT JOIN o ON c.set_id = o.set_id
"""


def uncovered_weight(spark: SparkSession, folder: str, radius: float = 0.02) -> DataFrame:
    """Per hub set, the number of pickups farther than a radius from all its centers."""
    sets = _all_sets(spark, folder)
    dists = _per_set_distances(_pickups(spark, folder), sets)
    far = dists.where(F.col("distance") > F.lit(float(radius))).groupBy("set_id").agg(F.count(F.lit(1)).alias("uncovered"))
    names = tables.hub_sets(spark, folder).select("set_id").distinct()
    return names.join(far, "set_id", "left").select("set_id", F.coalesce("uncovered", F.lit(0).cast("long")).alias("uncovered"))


UNCOVERED_WEIGHT_SQL = f"""
SELECT set_id, CAST(sum(CASE WHEN distance > 0.02 THEN 1 ELSE 0 END) AS BIGINT) AS uncovered
FROM ({_ALL_SETS_NEAREST_SQL}) GROUP BY 1
"""


def objective_profile(spark: SparkSession, folder: str, set_id: str = "plan_h", zs=(0, 1, 10, 100, 1000)) -> DataFrame:
    """The objective of one hub set for several outlier budgets z."""
    assigned = px.assign_nearest(_pickups(spark, folder), _centers(spark, folder, set_id))
    return px.objective_profile(assigned, list(zs))


OBJECTIVE_PROFILE_SQL = f"""
WITH d AS (SELECT distance, row_number() OVER (ORDER BY distance DESC) AS rn
           FROM ({_NEAREST_SQL.format(set_id='plan_h')}))
SELECT CAST(z AS INTEGER) AS z, d.distance AS objective
FROM (VALUES (0), (1), (10), (100), (1000)) t(z) LEFT JOIN d ON d.rn = t.z + 1
"""


def approx_kcenter_objective(spark: SparkSession, folder: str, set_id: str = "plan_d", z: int = 100) -> DataFrame:
    """Approximate objective of one hub set, within a bounded rank error."""
    pts = _pickups(spark, folder)
    n = pts.count()
    assigned = px.assign_nearest(pts, _centers(spark, folder, set_id))
    return px.approx_kcenter_objective(assigned, z, n)


def duplicate_point_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Locations shared by more than one pickup."""
    return px.duplicate_location_groups(tables.pickups(spark, folder))


DUPLICATE_POINT_GROUPS_SQL = """
SELECT lat, lon, count(*) AS pickups, min(pickup_id) AS first_pickup_id FROM pickups
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def shard_points(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Each pickup's shard = pickup_id mod L."""
    if shards < 1:
        raise ValueError("L must be >= 1")
    return px.shard_points(tables.pickups(spark, folder), shards, "pickup_id").select("pickup_id", "shard")


SHARD_POINTS_SQL = "SELECT pickup_id, CAST(pickup_id % 8 AS INTEGER) AS shard FROM pickups"


def hub_set_improvement(spark: SparkSession, folder: str, set_id: str = "plan_d", z: int | None = None) -> DataFrame:
    """The one center of a hub set whose move to the densest uncovered area lowers the objective most.

    The target is the uncovered pickup (farther than the objective from every
    center) with most uncovered pickups within that distance. With each pickup's
    nearest and second-nearest center known, all moves are scored together: a move
    changes a pickup's distance to that of the target, if smaller, and only the
    moved center's own pickups fall back to their second-nearest center. So a pickup
    counts once for every move, and twice more to correct its own center's.
    ``z`` defaults to a hundredth of the pickups. No row if no move helps.
    """
    schema = ("set_id string, center_rank int, pickup_id long, lat double, lon double, objective_before double, "
              "objective_after double")
    pickups = _pickups(spark, folder)
    n = pickups.count()
    z = n // 100 if z is None else z
    if not 0 <= z < n:
        raise ValueError("z must be >= 0 and smaller than the number of pickups")
    centers = _centers(spark, folder, set_id)
    before = nth_largest(px.assign_nearest(pickups, centers), z + 1, "distance")[None]
    target = px.densest_ball(px.uncovered_points(pickups, centers, before).select("point_id", "vec", "weight"), before, 2)
    target = target.join(pickups, "point_id").first()  # one row
    if target is None:
        return spark.createDataFrame([], schema)

    near = F.sort_array(F.array(*[F.struct(distance("vec", c).alias("d"), F.lit(r).alias("rank")) for r, c in centers]))
    moved = distance("vec", list(target["vec"]))
    # no move does better than the target beside all centers, so smaller distances decide nothing
    beside = px.assign_nearest(pickups, centers).select(F.least("distance", moved).alias("distance"))
    least = nth_largest(beside, z + 1, "distance")[None]
    ranked = pickups.select(near[0].alias("first"), F.get(near, F.lit(1)).alias("second"), moved.alias("moved"))
    stays, falls_back = F.least("first.d", "moved"), F.least("second.d", "moved")
    row = lambda key, d, weight: F.struct(key.cast("int").alias("rank"), d.alias("d"), F.lit(weight).alias("weight"))
    own = F.col("first.rank")
    counted = ranked.select(F.explode(F.array(
        row(F.lit(None), stays, 1), row(own, stays, -1), row(own, falls_back, 1)))).select("col.*")
    after = nth_largest(cut_lineage(counted.where(F.col("d") >= least)), z + 1, "d", "rank", [r for r, _ in centers], "weight")
    best, rank = min((d, r) for r, d in after.items())
    lat, lon = target["vec"]
    rows = [(set_id, rank, target["point_id"], lat, lon, before, best)] if best < before else []
    return spark.createDataFrame(rows, schema)


HUB_SET_IMPROVEMENT_SQL = f"""
WITH c AS (SELECT center_rank, lat, lon FROM hub_sets WHERE set_id = 'plan_d'),
d AS (SELECT p.pickup_id, p.lat, p.lon, h.center_rank, {PICKUP_DIST} AS d FROM pickups p, c h),
z AS (SELECT count(*) // 100 AS z FROM pickups),
n AS (SELECT pickup_id, lat, lon, min(d) AS d, row_number() OVER (ORDER BY min(d) DESC) AS place FROM d GROUP BY ALL),
r AS (SELECT d AS r FROM n, z WHERE place = z + 1),
u AS (SELECT n.* FROM n, r WHERE d > r),
t AS (SELECT p.pickup_id, p.lat, p.lon FROM u p, u h, r WHERE {PICKUP_DIST} <= r GROUP BY ALL ORDER BY count(*) DESC, pickup_id LIMIT 1),
m AS (SELECT o.center_rank, d.pickup_id, least(min(d.d) FILTER (d.center_rank <> o.center_rank), any_value({PICKUP_DIST.replace("p.", "d.")})) AS d
      FROM c o, d, t h GROUP BY ALL),
a AS (SELECT center_rank, d, row_number() OVER (PARTITION BY center_rank ORDER BY d DESC) AS place FROM m)
SELECT 'plan_d' AS set_id, a.center_rank, t.pickup_id, t.lat, t.lon, r AS objective_before, a.d AS objective_after
FROM a, t, r, z WHERE place = z + 1 AND a.d < r ORDER BY a.d, a.center_rank LIMIT 1
"""
