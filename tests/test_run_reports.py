"""Jobs leave a one-row report next to their result."""

from hubspan.plans import cluster_reports, ingest_jobs
from hubspan.session import read_latest
from hubspan.sources import tables


def test_two_round_solve_reports_its_run(spark, sf0001, tmp_path):
    centers = cluster_reports.kcenter_outliers_coreset(spark, sf0001, k=3, z=5, out=str(tmp_path))
    schema = "n long, solver_input_size long, k int, z int, num_guesses int, centers int"
    (row,) = read_latest(spark, f"{tmp_path}/report", schema).collect()
    assert row.n == tables.feature_points(spark, sf0001).count() and (row.k, row.z) == (3, 5)
    assert row.centers == centers.count() and row.num_guesses >= 1 and 0 < row.solver_input_size <= 2 * 9


def test_popularity_job_reports_its_counts(spark, sf0001, tmp_path):
    listing = ingest_jobs.popularity_report(spark, sf0001, h=0, out=str(tmp_path))
    (row,) = read_latest(spark, f"{tmp_path}/report", "input_lines long, pair_count long").collect()
    assert row.input_lines == tables.purchase_lines(spark, sf0001).count()
    assert row.pair_count == listing.agg({"popularity": "sum"}).first()[0]
