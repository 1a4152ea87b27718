"""Physical plan shapes: pushed-down scans, top-k nodes, no Python and no cartesian products."""

from hubspan.operators import proximity as px
from hubspan.operators import purchases as ops
from hubspan.plans import hub_reports
from hubspan.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_popularity_pushes_filters_and_reads_three_columns(spark, sf0001):
    p = plan(ops.popularity(tables.purchases(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0), IsNotNull(customer_id)]" in p
    assert "ReadSchema: struct<product_id:string,quantity:int,customer_id:bigint>" in p
    assert not any(node in p for node in PYTHON_NODES)


def test_top_products_and_objective_use_top_k(spark, sf0001):
    top = plan(ops.top_products(ops.popularity(tables.purchases(spark, sf0001)), 10))
    assert "TakeOrderedAndProject" in top
    assigned = px.assign_nearest(hub_reports._pickups(spark, sf0001), hub_reports._centers(spark, sf0001, "plan_d"))
    obj = plan(px.kcenter_objective(assigned, 100))
    ranked = plan(px.outlier_ranking(assigned, 100))
    assert "TakeOrderedAndProject" in obj and "TakeOrderedAndProject" in ranked
    assert "Join" not in plan(assigned) and not any(node in plan(assigned) for node in PYTHON_NODES)


def test_radius_join_is_an_equi_join(spark, sf0001):
    pts = tables.feature_points(spark, sf0001)
    p = plan(px.point_pairs_within_radius(pts, 0.05, 6))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert not any(node in p for node in PYTHON_NODES)
