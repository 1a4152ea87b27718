"""Clustering reports: k-center with z outliers on feature points and pickups.

Feature points are the stored ``feature_points`` rows (6-D ``vec``, weight >= 1);
pickups are unit-weight 2-D points (lat, lon) identified by pickup_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubspan.operators import cell_cover as cc
from hubspan.operators import clustering as cl
from hubspan.session import scratch_path, write_attempt
from hubspan.operators import proximity as px
from hubspan.sources import tables

FEATURE_DIM = 6


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feature_points(spark, folder).select("point_id", "vec", "weight")


def ball_weights(spark: SparkSession, folder: str, radius: float = 0.05) -> DataFrame:
    """Total weight within a closed radius of every feature point, itself included."""
    return px.ball_weights(_features(spark, folder), radius, FEATURE_DIM)


_FEATURE_DIST = "sqrt(list_reduce(list_transform(list_zip(a.vec, b.vec), lambda p: (p[1]-p[2])*(p[1]-p[2])), lambda s, x: s+x))"

BALL_WEIGHTS_SQL = f"""
SELECT a.point_id, CAST(sum(b.weight) AS BIGINT) AS ball_weight
FROM feature_points a, feature_points b WHERE {_FEATURE_DIST} <= 0.05 GROUP BY 1
"""


def densest_ball(spark: SparkSession, folder: str, radius: float = 1.0) -> DataFrame:
    """The feature point whose closed ball holds the most weight."""
    return px.densest_ball(_features(spark, folder), radius, FEATURE_DIM)


DENSEST_BALL_SQL = f"""
SELECT a.point_id, CAST(sum(b.weight) AS BIGINT) AS ball_weight
FROM feature_points a, feature_points b WHERE {_FEATURE_DIST} <= 1.0 GROUP BY 1
ORDER BY ball_weight DESC, point_id LIMIT 1
"""


def point_pairs_within_radius(spark: SparkSession, folder: str, radius: float = 0.05) -> DataFrame:
    """Pairs of feature points within a closed radius (a_id < b_id)."""
    return px.point_pairs_within_radius(_features(spark, folder), radius, FEATURE_DIM)


POINT_PAIRS_WITHIN_RADIUS_SQL = f"""
SELECT a.point_id AS a_id, b.point_id AS b_id, {_FEATURE_DIST} AS distance
FROM feature_points a, feature_points b WHERE a.point_id < b.point_id AND {_FEATURE_DIST} <= 0.05
"""


def initial_radius(spark: SparkSession, folder: str, k: int = 9, z: int = 200) -> DataFrame:
    """First radius guess: half the least distance among the first k+z+1 distinct vectors."""
    return cl.initial_radius_df(_features(spark, folder), k, z, FEATURE_DIM)


INITIAL_RADIUS_SQL = f"""
WITH f AS (SELECT vec, min(point_id) AS o FROM feature_points GROUP BY vec ORDER BY o LIMIT 210)
SELECT coalesce(min({_FEATURE_DIST}) / 2, 0.0) AS initial_radius FROM f a, f b WHERE a.o < b.o
"""


def farthest_first(spark: SparkSession, folder: str, k: int = 9) -> DataFrame:
    """k well-spread centers of the feature points by farthest-first traversal."""
    return cl.farthest_first(_features(spark, folder), k, FEATURE_DIM).select("center_rank", "point_id")


def weighted_coreset(spark: SparkSession, folder: str, k: int = 9, z: int = 200, shards: int = 2) -> DataFrame:
    """Per shard, k+z+1 farthest-first feature points weighted by the shard weight nearest each."""
    return cl.weighted_coreset(_features(spark, folder), k + z + 1, shards, FEATURE_DIM).select(
        "shard", "center_rank", "point_id", "weight"
    )


def greedy_cover(spark: SparkSession, folder: str, k: int = 9, radius: float = 4.0, alpha: float = 0.0) -> DataFrame:
    """One greedy cover of the feature points at a fixed radius guess."""
    pts = _features(spark, folder)
    cells = cc.split_into_cells(cl.merge_repeats(pts), FEATURE_DIM)
    cover = cl.greedy_cover_by_cells(cells, k, radius, alpha)
    return spark.createDataFrame(
        [(p.center_rank, p.point_id, p.ball_weight, p.remaining_weight) for p in cover.picks],
        "center_rank int, point_id long, ball_weight long, remaining_weight long",
    )


def _reported_centers(spark: SparkSession, sol: cl.Solution, k: int, z: int, out: str | None) -> DataFrame:
    """The centers of a solve, after writing its one-row report under ``out`` (default: the shared working folder)."""
    write_attempt(cl.run_report(spark, sol, k, z), f"{out or scratch_path(spark, 'kcenter')}/report", 0)
    return cl.centers_frame(spark, sol).select("center_rank", "point_id")


def kcenter_outliers(
    spark: SparkSession, folder: str, k: int = 9, z: int = 200, alpha: float = 0.0, out: str | None = None
) -> DataFrame:
    """Weighted k-center with z outliers over all feature points (distributed solver)."""
    sol = cl.kcenter_outliers(_features(spark, folder), k, z, alpha, dim=FEATURE_DIM, every_guess=False)
    return _reported_centers(spark, sol, k, z, out)


def kcenter_outliers_all_candidates(
    spark: SparkSession, folder: str, k: int = 9, z: int = 200, out: str | None = None
) -> DataFrame:
    """As :func:`kcenter_outliers`, but any point, covered or not, may become a center."""
    sol = cl.kcenter_outliers(_features(spark, folder), k, z, 0.0, candidates="all", dim=FEATURE_DIM, every_guess=False)
    return _reported_centers(spark, sol, k, z, out)


def kcenter_outliers_coreset(
    spark: SparkSession, folder: str, k: int = 9, z: int = 200, shards: int = 2, out: str | None = None
) -> DataFrame:
    """Two-round k-center with z outliers on the feature points."""
    sol = cl.kcenter_outliers_coreset(_features(spark, folder), k, z, shards, dim=FEATURE_DIM)
    return _reported_centers(spark, sol, k, z, out)


def kcenter_summary(spark: SparkSession, folder: str, k: int = 9, z: int = 200, shards: int = 2) -> DataFrame:
    """One-row summary of the two-round solve, objective over all feature points."""
    pts = _features(spark, folder)
    sol = cl.kcenter_outliers_coreset(pts, k, z, shards, dim=FEATURE_DIM)
    return cl.summary_frame(spark, pts, sol, k, z, shards)


def guess_ladder(spark: SparkSession, folder: str, k: int = 9, z: int = 200, shards: int = 2) -> DataFrame:
    """Every radius guess of the two-round solve: centers picked and weight left uncovered."""
    sol = cl.kcenter_outliers_coreset(_features(spark, folder), k, z, shards, dim=FEATURE_DIM)
    return cl.ladder_frame(spark, sol).select("guess", "radius", "centers", "uncovered_weight")


def coreset_size_sweep(spark: SparkSession, folder: str, k: int = 9, z: int = 200, shard_counts=(1, 2, 4, 8)) -> DataFrame:
    """Coreset size, guesses and objective of the two-round solve for several shard counts."""
    pts = _features(spark, folder)
    n = pts.count()
    rows = []
    for shards in shard_counts:
        sol = cl.kcenter_outliers_coreset(pts, k, z, shards, dim=FEATURE_DIM, n=n)
        value = cl.objective(pts, sol, z).first()["objective"]
        rows.append((shards, sol.solver_input_size, float(sol.initial_guess), float(sol.final_guess), sol.num_guesses, value))
    return spark.createDataFrame(
        rows,
        "shards int, coreset_rows long, initial_guess double, final_guess double, num_guesses int, objective double",
    )


def sequential_vs_two_round(spark: SparkSession, folder: str, k: int = 9, z: int = 200, shards: int = 2) -> DataFrame:
    """Objectives of the one-pass weighted solver and the two-round solver, and their ratio."""
    pts = _features(spark, folder)
    n = pts.count()
    seq = cl.kcenter_outliers(pts, k, z, 0.0, dim=FEATURE_DIM, n=n, every_guess=False)
    two = cl.kcenter_outliers_coreset(pts, k, z, shards, dim=FEATURE_DIM, n=n)
    a = cl.objective(pts, seq, z).first()["objective"]
    b = cl.objective(pts, two, z).first()["objective"]
    ratio = None if a == 0 else b / a
    return spark.createDataFrame([(a, b, ratio)], "sequential_objective double, two_round_objective double, ratio double")


def weighted_kcenter_objective(spark: SparkSession, folder: str, k: int = 9, z: int = 200, shards: int = 2) -> DataFrame:
    """Objective of the two-round solution when each feature point counts with its weight.

    The solver treats weight as multiplicity, leaving out at most z units of
    weight; this scores its solution the same way, next to the unweighted
    objective of :func:`kcenter_summary`.
    """
    pts = _features(spark, folder)
    sol = cl.kcenter_outliers_coreset(pts, k, z, shards, dim=FEATURE_DIM)
    return px.weighted_kcenter_objective(px.assign_nearest(pts, cl.centers_list(sol)), z)
