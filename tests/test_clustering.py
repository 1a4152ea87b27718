import numpy as np
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from hubspan.operators import cell_cover as cc
from hubspan.operators import clustering as cl
from hubspan.operators import proximity as px

LINE = [0.0, 1.0, 10.0, 11.0, 100.0]


def points(spark, coords, weights=None, ids=None):
    ids = ids if ids is not None else list(range(len(coords)))
    weights = weights if weights is not None else [1] * len(coords)
    rows = [(int(i), [float(x) for x in (c if isinstance(c, (list, tuple)) else [c])], int(w)) for i, c, w in zip(ids, coords, weights)]
    return spark.createDataFrame(rows, "point_id long, vec array<double>, weight long")


def center_ids(sol):
    return [p.point_id for p in sol.centers]


def test_outlier_is_ignored(spark):
    sol = cl.kcenter_outliers(points(spark, LINE), k=2, z=1, dim=1)
    assert sol.initial_guess == 0.5 and sol.num_guesses == 1
    assert center_ids(sol) == [0, 2]
    assert cl.objective(points(spark, LINE), sol, 1).first()["objective"] == 1.0


def test_radius_doubles_until_feasible(spark):
    sol = cl.kcenter_outliers(points(spark, LINE), k=2, z=0, dim=1)
    assert [r for _, r, _, _ in sol.ladder] == [0.5, 1.0, 2.0, 4.0]
    assert center_ids(sol) == [0, 4]
    assert cl.objective(points(spark, LINE), sol, 0).first()["objective"] == 11.0


def test_weights_belong_to_rows(spark):
    sol = cl.kcenter_outliers(points(spark, LINE, weights=[1, 1, 1, 1, 5]), k=2, z=2, dim=1)
    assert sol.final_guess == 0.5
    assert center_ids(sol) == [4, 0]
    assert sol.ladder[-1][3] == 2


def test_repeated_first_points_do_not_stall(spark):
    sol = cl.kcenter_outliers(points(spark, [0.0, 0.0, 4.0]), k=1, z=0, dim=1)
    assert sol.initial_guess == 2.0 and center_ids(sol) == [0]
    assert cl.objective(points(spark, [0.0, 0.0, 4.0]), sol, 0).first()["objective"] == 4.0


def test_objective_has_no_cap(spark):
    pts = points(spark, [0.0, 5e6])
    assert px.kcenter_objective(px.assign_nearest(pts, [(0, [0.0])]), 0).first()["objective"] == 5e6


def test_bad_parameters_raise(spark):
    pts = points(spark, LINE)
    with pytest.raises(ValueError):
        cl.kcenter_outliers(pts, k=0, z=0, dim=1)
    with pytest.raises(ValueError):
        cl.kcenter_outliers(pts, k=2, z=5, dim=1)
    with pytest.raises(ValueError):
        cl.kcenter_outliers_coreset(pts, k=2, z=0, shards=0, dim=1)
    with pytest.raises(ValueError):
        cl.kcenter_outliers(pts, k=2, z=0, alpha=-1.0, dim=1)


def test_coreset_of_a_line(spark):
    core = cl.weighted_coreset(points(spark, LINE), size=3, shards=1, dim=1).orderBy("center_rank").collect()
    assert [r["point_id"] for r in core] == [0, 4, 3]
    assert [r["weight"] for r in core] == [2, 1, 2]


def test_small_shards_give_what_they_have(spark):
    core = cl.weighted_coreset(points(spark, LINE), size=3, shards=8, dim=1).collect()
    assert len(core) == 5 and all(r["weight"] == 1 for r in core)


def test_closed_ball(spark):
    got = px.ball_points(points(spark, LINE), [0.0], 1.0).select("point_id").collect()
    assert sorted(r[0] for r in got) == [0, 1]


def test_repeats_add_their_own_weight(spark):
    bw = px.ball_weights(points(spark, [3.0, 3.0], weights=[1, 5]), 0.0, 1).collect()
    assert sorted(r["ball_weight"] for r in bw) == [6, 6]


def test_results_do_not_depend_on_partitioning(spark):
    pts = points(spark, LINE)
    shuffled = pts.repartition(4, F.rand(seed=3)).orderBy(F.rand(seed=5))
    a = cl.kcenter_outliers(pts, k=2, z=1, dim=1)
    b = cl.kcenter_outliers(shuffled, k=2, z=1, dim=1)
    assert center_ids(a) == center_ids(b)


def random_cloud(seed, n=160, dim=3):
    rng = np.random.default_rng(seed)
    p = np.round(rng.normal(size=(n, dim)) * rng.choice([1.0, 4.0], size=(n, 1)), 2)
    p[5] = p[9]  # an exact repeat under another id
    w = rng.choice([1, 1, 1, 2, 7], size=n)
    return p, w


@pytest.mark.parametrize("alpha, all_candidates, local", [
    (0.0, False, False), (0.0, True, False), (1.0, False, False), (0.0, False, True), (0.0, True, True)])
def test_solver_matches_brute_force(spark, monkeypatch, alpha, all_candidates, local):
    if not local:
        monkeypatch.setattr(cl, "LOCAL_SOLVE_ROWS", 0)
    p, w = random_cloud(11)
    k, z = 4, 12
    want, ladder = bf.kcenter(p, w, k, z, alpha, all_candidates)
    sol = cl.kcenter_outliers(
        points(spark, p.tolist(), w.tolist()), k, z, alpha, candidates="all" if all_candidates else "uncovered", dim=3
    )
    assert center_ids(sol) == want
    assert [(r, c, u) for _, r, c, u in sol.ladder] == ladder
    assert sol.final_guess == sol.initial_guess * 2 ** (sol.num_guesses - 1)


def test_greedy_cover_reports_ball_and_remaining_weight(spark):
    p, w = random_cloud(4)
    picks, unc = bf.greedy(p, w, 5, 0.8)
    merged = cl.merge_repeats(points(spark, p.tolist(), w.tolist()))
    cover = cl.greedy_cover_merged(merged, 5, 0.8, 3)
    assert [(q.point_id, q.ball_weight, q.remaining_weight) for q in cover.picks] == picks
    assert cover.uncovered_weight == unc


@pytest.mark.parametrize("alpha, all_candidates", [(0.0, False), (0.5, False), (0.0, True)])
@pytest.mark.parametrize("cells, balls", [(12, 5), (2000, 1000)])
def test_cover_by_cells_matches_brute_force(spark, monkeypatch, alpha, all_candidates, cells, balls):
    monkeypatch.setattr(cc, "CELLS", cells)
    monkeypatch.setattr(cc, "FIRST_BALLS", balls)  # so few that a search takes several passes
    p, w = random_cloud(21, n=300)
    merged = cl.merge_repeats(points(spark, p.tolist(), w.tolist()))
    split = cc.split_into_cells(merged, 3)
    for radius in (0.3, 1.7):
        picks, unc = bf.greedy(p, w, 5, radius, alpha, all_candidates)
        cover = cl.greedy_cover_by_cells(split, 5, radius, alpha, "all" if all_candidates else "uncovered")
        assert [(q.point_id, q.ball_weight, q.remaining_weight) for q in cover.picks] == picks
        assert cover.uncovered_weight == unc


@pytest.mark.parametrize("group_rows", [20, 2000])
def test_ball_weights_over_groups_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(px, "GROUP_ROWS", group_rows)
    p, w = random_cloud(31, n=400)
    pts = points(spark, p.tolist(), w.tolist())
    d = bf.dist_matrix(p)
    for radius in (0.0, 0.5, 2.0, 100.0):
        want = (d <= radius) @ w
        got = px.ball_weights(pts, radius, 3).orderBy("point_id").collect()
        assert [r["ball_weight"] for r in got] == want.tolist()
        assert tuple(px.densest_ball(pts, radius, 3).first()) == (int(want.argmax()), int(want.max()))


def test_ball_weights_never_make_a_row_of_a_pair(spark):
    """A ball that holds all 40,000 points: 1.6 billion pairs."""
    cloud = spark.range(40_000).select(
        F.col("id").alias("point_id"), F.array(F.rand(1), F.rand(2)).alias("vec"), F.lit(1).cast("long").alias("weight"))
    assert tuple(px.densest_ball(cloud, 2.0, 2).first()) == (0, 40_000)


def test_farthest_first_matches_brute_force(spark):
    p, w = random_cloud(7)
    want, _ = bf.farthest_first(p, w, 6)
    got = cl.farthest_first(points(spark, p.tolist(), w.tolist()), 6, 3).orderBy("center_rank").collect()
    assert [r["point_id"] for r in got] == want


@pytest.mark.parametrize("local", [True, False])
def test_coreset_matches_brute_force(spark, monkeypatch, local):
    p, w = random_cloud(8)
    if not local:
        monkeypatch.setattr(cl, "LOCAL_SHARD_VALUES", 0)
    core = cl.weighted_coreset(points(spark, p.tolist(), w.tolist()), 10, 3, 3).collect()
    for shard in range(3):
        idx = np.array([i for i in range(len(p)) if i % 3 == shard])
        chosen, weights = bf.farthest_first(p[idx], w[idx], 10)
        rows = sorted((r for r in core if r["shard"] == shard), key=lambda r: r["center_rank"])
        assert [r["point_id"] for r in rows] == [int(idx[c]) for c in chosen]
        assert [r["weight"] for r in rows] == list(weights)
    assert sum(r["weight"] for r in core) == int(w.sum())


@pytest.mark.parametrize("local", [True, False])
def test_two_round_matches_brute_force(spark, monkeypatch, local):
    p, w = random_cloud(9, n=200)
    k, z, shards = 3, 8, 2
    if not local:
        monkeypatch.setattr(cl, "LOCAL_SOLVE_ROWS", 0)
    sol = cl.kcenter_outliers_coreset(points(spark, p.tolist(), w.tolist()), k, z, shards, alpha=2.0, dim=3)
    rows = []
    for shard in range(shards):
        idx = np.array([i for i in range(len(p)) if i % shards == shard])
        chosen, weights = bf.farthest_first(p[idx], w[idx], k + z + 1)
        rows += [(int(idx[c]), p[idx][c], int(wt)) for c, wt in zip(chosen, weights)]
    cp = np.array([r[1] for r in rows])
    cw = np.array([r[2] for r in rows])
    want, ladder = bf.kcenter(cp, cw, k, z, alpha=2.0)
    assert center_ids(sol) == [rows[c][0] for c in want]
    assert [(r, c, u) for _, r, c, u in sol.ladder] == ladder
    assert sol.solver_input_size == len(rows)


def test_weighted_objective_walks_weight(spark):
    pts = points(spark, [0.0, 1.0, 10.0, 11.0, 100.0], weights=[1, 1, 2, 1, 3])
    assigned = px.assign_nearest(pts, [(0, [0.0])])

    def value(z):
        return px.weighted_kcenter_objective(assigned, z).first()["objective"]

    assert [value(z) for z in (0, 2, 3, 4, 5, 6, 7)] == [100.0, 100.0, 11.0, 10.0, 10.0, 1.0, 0.0]
    unit = points(spark, LINE)
    a = px.assign_nearest(unit, [(0, [0.0])])
    assert px.weighted_kcenter_objective(a, 2).first()[0] == px.kcenter_objective(a, 2).first()[0]


def test_initial_radius_matches_all_pairs(spark):
    rng = np.random.default_rng(11)
    for dim, size in ((1, 40), (3, 60), (6, 60)):
        coords = rng.normal(size=(size, dim)).round(2)
        coords[5] = coords[3]  # a repeated vector counts once
        firsts = np.unique(coords[:30], axis=0)
        m = len(firsts)
        gaps = [np.linalg.norm(a - b) for i, a in enumerate(firsts) for b in firsts[:i]]
        found = cl.initial_radius(points(spark, coords.tolist()), k=1, z=m - 2, dim=dim)
        assert found == pytest.approx(min(gaps) / 2)
    assert cl.initial_radius(points(spark, [2.0, 2.0]), k=1, z=3, dim=1) == 0.0


@pytest.mark.parametrize("ahead", [1, 2000])
def test_traversal_over_many_tasks_settles_ties(spark, monkeypatch, ahead):
    """Points on a small integer grid: most distances are equal to many others."""
    monkeypatch.setattr(cl, "AHEAD_ROWS", ahead)
    rng = np.random.default_rng(12)
    p, w = rng.integers(0, 9, size=(300, 2)).astype(float), rng.integers(1, 5, size=300)
    chosen, weights = bf.farthest_first(p, w, 40)
    keyed = points(spark, p.tolist(), w.tolist()).withColumn("g", F.lit("only")).repartition(6)
    got = cl.farthest_first_keyed(keyed, 40, "g", 2).orderBy("center_rank").collect()
    assert [r["point_id"] for r in got] == list(chosen) and [r["weight"] for r in got] == list(weights)


def test_large_shard_stays_in_the_tasks_that_read_it(spark):
    size = 300_000
    rows = spark.range(size).select(
        F.col("id").alias("point_id"), F.array((F.col("id") * 7919 % 1009).cast("double"), (F.col("id") * 104729 % 997).cast("double"))
        .alias("vec"), F.lit(1).cast("long").alias("weight"))
    core = cl.weighted_coreset(rows, 6, 1, 2)
    assert "FlatMapGroupsIn" not in core._jdf.queryExecution().toString()
    i = np.arange(size)
    p = np.stack([i * 7919 % 1009, i * 104729 % 997], axis=1).astype(float)
    chosen, weights = bf.farthest_first(p, np.ones(size, dtype=np.int64), 6)
    got = core.orderBy("center_rank").collect()
    assert [(r["point_id"], r["weight"]) for r in got] == list(zip(chosen, weights))


def test_traversal_of_groups_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(cl.kernels, "BLOCK_POINTS", 20)
    monkeypatch.setattr(cl, "AHEAD_ROWS", 60)
    rng = np.random.default_rng(13)
    p, w, group = rng.integers(0, 12, size=(400, 3)).astype(float), rng.integers(1, 5, size=400), rng.choice([0, 0, 0, 1, 2], size=400)
    keyed = points(spark, p.tolist(), w.tolist()).join(
        spark.createDataFrame([(i, None if g == 2 else int(g)) for i, g in enumerate(group)], "point_id long, g int"), "point_id")
    got = cl.farthest_first_keyed(keyed, 30, "g", 3).collect()
    for g in range(3):
        ids = np.flatnonzero(group == g)
        chosen, weights = bf.farthest_first(p[ids], w[ids], 30)
        own = sorted((r["center_rank"], r["point_id"], r["weight"]) for r in got if r["g"] == (None if g == 2 else g))
        assert own == [(rank, ids[c], weight) for rank, (c, weight) in enumerate(zip(chosen, weights))]


@pytest.mark.parametrize("all_candidates", [False, True])
def test_solver_leaves_out_only_guesses_that_fail(spark, monkeypatch, all_candidates):
    monkeypatch.setattr(cl, "LOCAL_SOLVE_ROWS", 0)
    p, w = random_cloud(17)
    want, ladder = bf.kcenter(p, w, 4, 12, 0.0, all_candidates)
    sol = cl.kcenter_outliers(points(spark, p.tolist(), w.tolist()), 4, 12, dim=3, every_guess=False,
                              candidates="all" if all_candidates else "uncovered")
    assert center_ids(sol) == want
    found = [(r, c, u) for _, r, c, u in sol.ladder]
    assert found[0][1:] == (None, None) and [r for r, _, _ in found] == [r for r, _, _ in ladder]
    assert all(f == known for f, known in zip(found, ladder) if f[1] is not None)
