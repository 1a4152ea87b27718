"""Values found by counting equal those of a sort."""

import random

import pytest

from hubspan.operators import proximity as px


def test_large_z_gathers_no_rows(spark, monkeypatch):
    points = spark.range(500).selectExpr("id point_id", "cast(id % 97 as double) distance")
    expected = px.kcenter_objective(points, 60).first()[0], px.outlier_ranking(points, 60).collect()
    monkeypatch.setattr(px, "MAX_TOP_ROWS", 10)
    assert px.kcenter_objective(points, 60).first()[0] == expected[0]
    assert sorted(px.outlier_ranking(points, 60).collect()) == sorted(expected[1])
    with pytest.raises(ValueError):
        px.kcenter_objective(points, 500)


def test_hub_moves_are_scored_on_deciding_distances_only(spark, sf0001, monkeypatch):
    from helpers import assert_same_rows
    from hubspan.plans import hub_reports

    scored = []
    search = hub_reports.nth_largest
    monkeypatch.setattr(hub_reports, "nth_largest", lambda df, *a: scored.append(df.count()) or search(df, *a))
    assert_same_rows(hub_reports.hub_set_improvement(spark, sf0001), sf0001, hub_reports.HUB_SET_IMPROVEMENT_SQL)
    assert scored[-1] < scored[0] == spark.read.parquet(f"{sf0001}/pickups.parquet").count()
