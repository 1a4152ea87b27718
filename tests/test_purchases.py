import datetime
import decimal

import pytest

from hubspan.operators import purchases as ops
from hubspan.operators import sketches
from hubspan.plans import purchase_reports

SCHEMA = (
    "transaction_id string, product_id string, description string, quantity int, transaction_ts timestamp_ntz, "
    "unit_price decimal(12,3), customer_id long, country string, file_name string, line_no long"
)
TS = datetime.datetime(2022, 3, 1, 10, 0)


def rows(spark, items):
    """items: (product_id, customer_id, quantity, country); other columns filled in."""
    data = [
        ("1", p, "x", q, TS, decimal.Decimal("1.000"), c, country, "feed/20220301/a.csv", i + 1)
        for i, (p, c, q, country) in enumerate(items)
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_returns_are_dropped_not_netted(spark):
    df = rows(spark, [("A", 7, 5, "Italy"), ("A", 7, 0, "Italy"), ("A", 7, -5, "Italy")])
    assert ops.distinct_pairs(df).count() == 1
    assert ops.filter_purchases(df, "Italy").count() == 1


def test_pairs_keep_the_two_values_apart(spark):
    df = rows(spark, [("1", 23, 1, "Italy"), ("12", 3, 1, "Italy")])
    assert ops.pair_count(df).first()["pairs"] == 2


def test_ties_go_to_the_smaller_product_id_as_text(spark):
    df = rows(spark, [(p, c, 1, "UK") for p in ("9", "22423", "POST") for c in (1, 2)])
    top = ops.top_products(ops.popularity(df), 3).orderBy("position").collect()
    assert [r["product_id"] for r in top] == ["22423", "9", "POST"]


def test_listing_orders_ids_as_text(spark):
    df = rows(spark, [(p, 1, 1, "UK") for p in ("9", "47", "10002", "FRT")])
    listed = ops.popularity_listing(ops.popularity(df)).orderBy("position").collect()
    assert [r["product_id"] for r in listed] == ["10002", "47", "9", "FRT"]
    assert [r["position"] for r in listed] == [1, 2, 3, 4]


def test_country_compares_exactly(spark):
    df = rows(spark, [("A", 1, 1, "Italy"), ("A", 2, 1, "italy"), ("A", 3, 1, "Italy "), ("A", 4, 1, None)])
    assert ops.filter_purchases(df, "Italy").count() == 1
    assert ops.filter_purchases(df, "all").count() == 4
    by_country = {r["country"]: r["pairs"] for r in ops.pair_count_by_country(df).collect()}
    assert by_country == {"Italy": 1, "italy": 1, "Italy ": 1}


def test_null_customer_and_quantity_are_not_purchases(spark):
    df = rows(spark, [("A", None, 3, "UK"), ("A", 5, None, "UK"), ("A", 6, 2, "UK")])
    assert ops.popularity(df).first()["popularity"] == 1


def test_two_ways_of_counting_popularity_agree(spark, sf001):
    from hubspan.sources import tables

    df = tables.purchases(spark, sf001)
    a = ops.popularity(df)
    b = ops.popularity_from_pairs(ops.distinct_pairs(df).repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.agg({"popularity": "sum"}).first()[0] == ops.pair_count(df).first()["pairs"]


def test_top_h_zero_gives_no_rows(spark):
    df = rows(spark, [("A", 1, 1, "UK")])
    assert ops.top_products(ops.popularity(df), 0).count() == 0
    with pytest.raises(ValueError):
        ops.top_products(ops.popularity(df), -1)


def test_estimates_stay_within_their_bounds(spark, sf001):
    from hubspan.sources import tables

    df = tables.purchases(spark, sf001)
    exact = {r["product_id"]: r["popularity"] for r in ops.popularity(df).collect()}
    est = {r["product_id"]: r["buyers_estimate"] for r in sketches.approx_product_buyers(df).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)
    pairs = ops.pair_count(df).first()["pairs"]
    assert abs(sketches.approx_pair_count(df).first()["pairs_estimate"] - pairs) <= 0.02 * pairs
    top = sketches.approx_top_products(df, 10).collect()
    cut = sorted(exact.values(), reverse=True)[9]
    assert len(top) == 10 and all(exact[r["product_id"]] >= 0.9 * cut for r in top)


def test_feed_listing_and_country(spark, sf0001):
    import duckdb

    from hubspan.plans import ingest_jobs

    report = ingest_jobs.popularity_from_feed(spark, sf0001, country="all", h=0)
    listed = report.ranking.orderBy("position").collect()
    assert [r["product_id"] for r in listed] == sorted(r["product_id"] for r in listed)
    assert sum(r["popularity"] for r in listed) == report.pairs
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{sf0001}/purchase_lines.parquet')").fetchall()[0][0]
    assert report.input_lines == n
    uk = ingest_jobs.popularity_from_feed(spark, sf0001, country="United_Kingdom", h=5).ranking.collect()
    assert len(uk) <= 5
    with pytest.raises(ValueError):
        ingest_jobs.popularity_from_feed(spark, sf0001, h=-1)
    with pytest.raises(ValueError):
        ingest_jobs.popularity_from_feed(spark, sf0001, partitions=0)


def test_approximate_objective_is_within_its_rank_bound(spark, sf001):
    import math

    from hubspan.plans import hub_reports
    from hubspan.operators import proximity as px

    pts = hub_reports._pickups(spark, sf001)
    assigned = px.assign_nearest(pts, hub_reports._centers(spark, sf001, "plan_d"))
    d = sorted((r["distance"] for r in assigned.select("distance").collect()), reverse=True)
    n, z = len(d), 100
    e = math.ceil(0.001 * n)
    est = hub_reports.approx_kcenter_objective(spark, sf001, "plan_d", z).first()["objective_estimate"]
    assert d[min(n, z + 1 + e) - 1] <= est <= d[max(1, z + 1 - e) - 1]


def test_recommendations_move_no_candidates(spark, sf0001):
    """Only purchase pairs are shuffled (to be distinct, then by customer), not the many candidates made from them."""
    plan = purchase_reports.recommend_products(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(product_id") == 2, plan  # links made of the lists, and pairs
    assert plan.count("Exchange hashpartitioning(customer_id") == 1, plan
