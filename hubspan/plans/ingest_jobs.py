"""Ingestion jobs: raw purchase feed lines and raw point files into typed tables.

Each job writes its typed table and a quarantine table of rejected lines (with
file_name, line_no and a reason) under an output folder, and returns the typed
table as read back from storage. Appending jobs keep a manifest of finished
files, so a rerun, a restart or a file offered twice adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubspan.operators import purchases as pops
from hubspan.session import cut_lineage, scratch_path, write_attempt
from hubspan.sources import point_files, purchase_feed, tables


@dataclass
class IngestOutput:
    loaded: DataFrame
    rejected: DataFrame
    folder: str


def ingest_purchase_feed(lines: DataFrame, out: str) -> IngestOutput:
    """Load feed lines once per (file_name, line_no) into a typed purchase table plus a quarantine."""
    spark = lines.sparkSession
    loaded, rejected = purchase_feed.load_purchase_lines(lines)
    loaded_path = write_attempt(loaded, f"{out}/purchases", 0)
    rejected_path = write_attempt(rejected, f"{out}/quarantine", 0)
    return IngestOutput(
        spark.read.schema(loaded.schema).parquet(loaded_path), spark.read.schema(rejected.schema).parquet(rejected_path), out
    )


def ingest_purchase_text(spark: SparkSession, path: str, out: str, strip_prefix: str | None = None) -> IngestOutput:
    """Load raw feed text files (headerless, unquoted, 8 fields per line) into typed rows."""
    from hubspan.sources.text_files import read_text_lines

    return ingest_purchase_feed(read_text_lines(spark, path, strip_prefix, recursive=True), out)


def ingest_point_text(spark: SparkSession, path: str, out: str, strip_prefix: str | None = None) -> IngestOutput:
    """Load raw point text files (points/KIND/...) into numbered unit-weight vectors."""
    from hubspan.sources.text_files import read_text_lines

    return ingest_point_lines(read_text_lines(spark, path, strip_prefix, recursive=True), out)


def ingest_purchase_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed purchase rows from the stored raw feed lines."""
    out = out or scratch_path(spark, "purchase-ingest")
    return ingest_purchase_feed(tables.purchase_lines(spark, folder), out).loaded.select(
        *purchase_feed.PURCHASE_COLUMNS, "file_name", "line_no"
    )


def purchase_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable feed lines counted by the first reason that rejects them."""
    return purchase_feed.quarantine_summary(tables.purchase_lines(spark, folder))


@dataclass
class PopularityReport:
    ranking: DataFrame
    input_lines: int
    pairs: int


def popularity_from_feed(
    spark: SparkSession, folder: str, country: str = "all", h: int = 10, partitions: int = 1
) -> PopularityReport:
    """Whole popularity job over raw feed lines.

    ``partitions`` (K) is validated like the other arguments but does not change
    the answer; Spark sizes the partitions itself. Arguments are checked before
    any data is read.
    """
    if partitions < 1:
        raise ValueError("K must be >= 1")
    if h < 0:
        raise ValueError("H must be >= 0")
    lines = tables.purchase_lines(spark, folder)
    input_lines = lines.count()
    pairs = purchase_feed.feed_purchase_pairs(lines, country).distinct()
    pop = cut_lineage(pops.popularity_from_pairs(pairs))  # the feed is parsed once for the count and the ranking
    pair_count = pop.agg(F.coalesce(F.sum("popularity"), F.lit(0))).first()[0]
    ranking = pops.top_products(pop, h) if h > 0 else pops.popularity_listing(pop)
    return PopularityReport(ranking, input_lines, pair_count)


def popularity_report(
    spark: SparkSession, folder: str, country: str = "all", h: int = 10, out: str | None = None
) -> DataFrame:
    """Ranking of the whole popularity job (top H, or the full listing when H = 0).

    The numbers of input lines and distinct pairs are written as a one-row report
    under ``out`` (default: the shared working folder).
    """
    job = popularity_from_feed(spark, folder, country, h)
    counts = spark.createDataFrame([(job.input_lines, job.pairs)], "input_lines long, pair_count long")
    write_attempt(counts, f"{out or scratch_path(spark, 'popularity')}/report", 0)
    return job.ranking


POPULARITY_REPORT_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM purchase_lines),
p AS (SELECT DISTINCT f[2] AS product_id, TRY_CAST(trim(f[7], ' ' || chr(9)) AS BIGINT) AS customer_id FROM f
      WHERE len(f) = 8 AND regexp_matches(f[4], '^[ \t]*[+-]?[0-9]+[ \t]*$')
        AND TRY_CAST(trim(f[4], ' ' || chr(9)) AS INTEGER) > 0
        AND regexp_matches(f[7], '^[ \t]*[+-]?[0-9]+[ \t]*$')
        AND TRY_CAST(trim(f[7], ' ' || chr(9)) AS BIGINT) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS position, product_id,
       count(*) AS popularity
FROM p GROUP BY product_id QUALIFY position <= 10
"""


def ingest_point_lines(lines: DataFrame, out: str) -> IngestOutput:
    """Point table (numbered by file_name, line_no) plus a quarantine of rejected lines."""
    spark = lines.sparkSession
    pts, rejected = point_files.split_point_lines(lines)
    numbered = point_files.number_points(pts)
    points_path = write_attempt(numbered, f"{out}/points", 0)
    rejected_path = write_attempt(rejected, f"{out}/quarantine", 0)
    return IngestOutput(
        spark.read.schema(numbered.schema).parquet(points_path), spark.read.schema(rejected.schema).parquet(rejected_path), out
    )


def ingest_point_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Numbered unit-weight vectors from the stored raw point file lines."""
    out = out or scratch_path(spark, "point-ingest")
    return ingest_point_lines(tables.point_lines(spark, folder), out).loaded.select(*point_files.POINT_COLUMNS)


_PARSED_FEED_SQL = r"""
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM purchase_lines),
s AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM d),
f AS (SELECT file_name, line_no, body, string_split(body, ',') AS f FROM s),
t AS (SELECT *,
        CASE WHEN regexp_matches(f[4], '^[ \t]*[+-]?[0-9]+[ \t]*$')
             THEN TRY_CAST(trim(f[4], ' ' || chr(9)) AS INTEGER) END AS q,
        CASE WHEN regexp_matches(f[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN regexp_matches(f[6], '^[+-]?[0-9]+(\.[0-9]{1,3})?$') THEN TRY_CAST(f[6] AS DECIMAL(12,3)) END AS price,
        CASE WHEN regexp_matches(f[7], '^[ \t]*[+-]?[0-9]+[ \t]*$')
             THEN TRY_CAST(trim(f[7], ' ' || chr(9)) AS BIGINT) END AS cust
      FROM f),
r AS (SELECT *, CASE WHEN body = '' THEN 'empty' WHEN len(f) <> 8 THEN 'field_count'
        WHEN f[1] = '' OR f[2] = '' THEN 'missing_id' WHEN q IS NULL THEN 'quantity'
        WHEN ts IS NULL THEN 'timestamp' WHEN f[6] <> '' AND price IS NULL THEN 'price'
        WHEN f[7] <> '' AND cust IS NULL THEN 'customer' END AS reason FROM t)
"""

INGEST_PURCHASE_FILES_SQL = _PARSED_FEED_SQL + """
SELECT f[1] AS transaction_id, f[2] AS product_id, f[3] AS description, q AS quantity,
       CAST(ts AS TIMESTAMP) AS transaction_ts, price AS unit_price, cust AS customer_id, f[8] AS country,
       file_name, line_no
FROM r WHERE reason IS NULL
"""

PURCHASE_QUARANTINE_SUMMARY_SQL = _PARSED_FEED_SQL + """
SELECT reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY 1
"""

INGEST_POINT_FILES_SQL = r"""
WITH s AS (SELECT file_name, line_no, regexp_extract(file_name, '^points/([^/]+)/', 1) AS kind,
                  list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x, ' ' || chr(9))) AS f,
                  regexp_replace(line, '\r$', '') AS body
           FROM point_lines),
t AS (SELECT *, CASE kind WHEN 'pickup' THEN 2 WHEN 'grid3' THEN 3 WHEN 'sensor' THEN 7 END AS dim,
             list_transform(f, lambda x: CASE WHEN regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                          THEN TRY_CAST(x AS DOUBLE) END) AS v
      FROM s),
ok AS (SELECT * FROM t WHERE body <> '' AND dim IS NOT NULL AND len(f) = dim
         AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS BIGINT) AS point_id, file_name, line_no, kind,
       v AS vec, CAST(1 AS BIGINT) AS weight
FROM ok
"""
