"""As-of, similarity and nearest-center joins against brute force; how many pairs they make."""

import datetime
import os
import random

import numpy as np
import pytest

from hubspan.operators import clustering, shared_counts, similar_sets
from hubspan.operators import proximity as px
from hubspan.operators.asof import latest_before

DAY = datetime.datetime(2022, 1, 31, 23, 30)


def test_latest_before_across_periods_and_ties(spark):
    rng = random.Random(7)
    at = lambda: DAY + datetime.timedelta(minutes=30 * rng.randrange(100), days=31 * rng.choice([0, 0, 1, 3]))
    rows = [(i, rng.choice([1, 2, 3, None]), rng.choice(["a", "b"]), rng.choice([at(), at(), None])) for i in range(300)]
    options = [(rng.choice([1, 2, None]), rng.choice(["a", "b"]), at(), f"t{rng.randrange(5)}") for _ in range(200)]
    options += options[:20]
    kinds = "k int, name string, at timestamp_ntz"
    found = latest_before(spark.createDataFrame(rows, f"id int, {kinds}").repartition(4),
                          spark.createDataFrame(options, f"{kinds}, tie string").repartition(4), ["k", "name"], "at", "tie")
    assert found.columns == ["id", "k", "name", "at", "match"]
    got = {r.id: r.match and tuple(r.match) for r in found.collect()}
    fits = lambda r: [(t, tie) for k, n, t, tie in options if r[3] and (k, n) == r[1:3] and k is not None and t <= r[3]]
    assert got == {r[0]: max(fits(r), default=None) for r in rows}


@pytest.mark.parametrize("common", [0, 3, 60])
def test_similar_sets_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(similar_sets, "COMMON_MEMBERS", max(common, 1))
    rng = random.Random(8)
    sets = {f"s{i}": {int(rng.paretovariate(0.6)) for _ in range(rng.choice([1, 2, 10, 40]))} for i in range(80)}
    sets |= {f"only{i}": {1, 2 + i % 2} for i in range(15)} | {"alone": {-1}}
    members = spark.createDataFrame([(s, m) for s, own in sets.items() for m in own], "set_id string, member int")
    expected = set()
    for a, own in sets.items():
        like = [(-len(own & o) / len(own | o), b, len(own & o)) for b, o in sets.items() if b != a and own & o]
        expected |= {(a, i, b, n, -s) for i, (s, b, n) in enumerate(sorted(like)[:5], 1)}
    assert {tuple(r) for r in similar_sets.most_similar_sets(members, 5).collect()} == expected


def test_similar_sets_counted_by_blocks(spark, monkeypatch):
    """Too many shared members to write each as a row: the same lists, without any such row."""
    rng = random.Random(9)
    rows = {(f"s{s}", int(rng.paretovariate(0.4)) % 200) for s in range(90) for _ in range(rng.choice([1, 30, 60]))}
    members = spark.createDataFrame(sorted(rows), "set_id string, member int")
    expected = {tuple(r) for r in similar_sets.most_similar_sets(members, 4).collect()}
    monkeypatch.setattr(similar_sets, "PAIR_ROWS", 0)
    monkeypatch.setattr(similar_sets, "COMMON_MEMBERS", 1)
    monkeypatch.setattr(similar_sets, "paired_by_rare_members", None)
    monkeypatch.setattr(shared_counts, "MEMBER_PAIRS", 20)
    assert {tuple(r) for r in similar_sets.most_similar_sets(members, 4).collect()} == expected


def test_a_member_of_all_sets_makes_no_pairs(spark):
    """One buyer of everything would pair 400 sets with each other: 79,800 pairs."""
    rows = [(s, 0) for s in range(400)] + [(s, 1 + s // 2) for s in range(400)] + [(s, 1000 + s // 4) for s in range(400)]
    members = spark.createDataFrame(rows, "set_id int, member int")
    common = spark.createDataFrame([(0, 0)], "member int, bit int")
    assert similar_sets.paired_by_rare_members(members, common).count() == 200 + 100 * 6


def test_radius_far_below_the_coordinates(spark):
    points = spark.createDataFrame([(0, [0.0], 1), (1, [1e-20], 1), (2, [5.0], 1), (3, [5.0], 1), (4, [-1e300], 1)],
                                   "point_id long, vec array<double>, weight long")
    assert clustering.initial_radius(points, 2, 1, 1) == 5e-21
    pairs = px.point_pairs_within_radius(points, 1e-20, 1).collect()
    assert {(r.a_id, r.b_id) for r in pairs} == {(0, 1), (2, 3)} and len(pairs) == 2


def test_ten_thousand_centers(spark):
    rng = np.random.default_rng(9)
    centers = np.round(rng.normal(size=(10_000, 2)), 3)
    points = np.concatenate([np.round(rng.normal(size=(400, 2)), 3), centers[:5], [[1e6, -3.0], [50.0, 50.0]]])
    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)], "center_rank int, vec array<double>")
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + [(999, points[0].tolist())], "point_id long, vec array<double>")
    d = np.sqrt((points[:, None, 0] - centers[None, :, 0]) ** 2 + (points[:, None, 1] - centers[None, :, 1]) ** 2)
    found = {r.point_id: (r.center_rank, r.distance) for r in px.assign_nearest(rows, table).collect()}
    expected = {i: (int(d[i].argmin()), float(d[i].min())) for i in range(len(points))}
    assert found == expected | {999: expected[0]}
