"""Purchase analytics reports over the stored ``purchases`` and ``products`` tables.

Each ``*_SQL`` constant states the same report in plain SQL over tables named
``purchases`` and ``products``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubspan.operators import purchases as ops
from hubspan.operators.asof import latest_before
from hubspan.operators.similar_sets import most_similar_sets
from hubspan.session import cut_lineage
from hubspan.sources import tables

PURCHASE = "quantity > 0 AND customer_id IS NOT NULL"
# Links between products that are sent to every task (about 40 MB).
BROADCAST_LINKS = 500_000


def purchase_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """All stored purchase rows, before any filter."""
    return ops.row_count(tables.purchases(spark, folder))


PURCHASE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM purchases"


def filter_purchases(spark: SparkSession, folder: str, country: str = "Italy") -> DataFrame:
    """Purchases in one country (or 'all'), as a bag of (product_id, customer_id)."""
    return ops.filter_purchases(tables.purchases(spark, folder), country)


FILTER_PURCHASES_SQL = f"SELECT product_id, customer_id FROM purchases WHERE {PURCHASE} AND country = 'Italy'"


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (product_id, customer_id) pairs among purchases in all countries."""
    return ops.distinct_pairs(tables.purchases(spark, folder))


DISTINCT_PAIRS_SQL = f"SELECT DISTINCT product_id, customer_id FROM purchases WHERE {PURCHASE}"


def pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct (product_id, customer_id) pairs, all countries."""
    return ops.pair_count(tables.purchases(spark, folder))


PAIR_COUNT_SQL = (
    f"SELECT count(*) AS pairs FROM (SELECT DISTINCT product_id, customer_id FROM purchases WHERE {PURCHASE})"
)


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per product, all countries."""
    return ops.popularity(tables.purchases(spark, folder))


PRODUCT_POPULARITY_SQL = (
    f"SELECT product_id, count(DISTINCT customer_id) AS popularity FROM purchases WHERE {PURCHASE} GROUP BY 1"
)


def top_products(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """The h products with most distinct buyers, all countries."""
    return ops.top_products(ops.popularity(tables.purchases(spark, folder)), h)


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS position,
       product_id, popularity
FROM ({PRODUCT_POPULARITY_SQL})
QUALIFY position <= 10
"""


def popularity_listing(spark: SparkSession, folder: str, country: str = "Italy") -> DataFrame:
    """Every product bought in one country with its buyers, by ascending product id as text."""
    return ops.popularity_listing(ops.popularity(tables.purchases(spark, folder), country))


POPULARITY_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS position, product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM purchases
      WHERE {PURCHASE} AND country = 'Italy' GROUP BY 1)
"""


def dedupe_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows with repeated deliveries removed."""
    return ops.dedupe_rows(tables.purchases(spark, folder))


DEDUPE_PURCHASE_ROWS_SQL = "SELECT DISTINCT * FROM purchases"


def popularity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per product within each exact country text."""
    return ops.popularity_by_country(tables.purchases(spark, folder))


POPULARITY_BY_COUNTRY_SQL = f"""
SELECT country, product_id, count(DISTINCT customer_id) AS popularity FROM purchases
WHERE {PURCHASE} AND country IS NOT NULL GROUP BY 1, 2
"""


def top_products_per_country(spark: SparkSession, folder: str, h: int = 5) -> DataFrame:
    """The h most popular products in each country."""
    return ops.top_products_per_country(tables.purchases(spark, folder), h)


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS INTEGER)
       AS position, product_id, popularity
FROM ({POPULARITY_BY_COUNTRY_SQL})
QUALIFY position <= 5
"""


def pair_count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pairs within each exact country text."""
    return ops.pair_count_by_country(tables.purchases(spark, folder))


PAIR_COUNT_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS pairs FROM
  (SELECT DISTINCT country, product_id, customer_id FROM purchases WHERE {PURCHASE} AND country IS NOT NULL)
GROUP BY 1
"""


def monthly_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per product per calendar month of the transaction time."""
    return ops.monthly_product_buyers(tables.purchases(spark, folder))


MONTHLY_PRODUCT_BUYERS_SQL = f"""
SELECT CAST(date_trunc('month', transaction_ts) AS DATE) AS month, product_id,
       count(DISTINCT customer_id) AS buyers
FROM purchases WHERE {PURCHASE} GROUP BY 1, 2
"""


def customer_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products bought per customer."""
    return ops.customer_product_counts(tables.purchases(spark, folder))


CUSTOMER_PRODUCT_COUNTS_SQL = f"""
SELECT customer_id, count(DISTINCT product_id) AS products FROM purchases WHERE {PURCHASE} GROUP BY 1
"""


def catalog_popularity_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog product with description and buyers, 0 when never bought."""
    return ops.catalog_popularity_listing(tables.purchases(spark, folder), tables.products(spark, folder))


CATALOG_POPULARITY_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS INTEGER) AS position, p.product_id, p.description,
       CAST(coalesce(q.popularity, 0) AS BIGINT) AS popularity
FROM products p LEFT JOIN ({PRODUCT_POPULARITY_SQL}) q ON p.product_id = q.product_id
"""


def top_products_described(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """The h most popular products with catalog description and list price."""
    return ops.top_products_described(tables.purchases(spark, folder), tables.products(spark, folder), h)


TOP_PRODUCTS_DESCRIBED_SQL = f"""
SELECT t.position, t.product_id, p.description, p.list_price, t.popularity
FROM ({TOP_PRODUCTS_SQL}) t LEFT JOIN products p ON p.product_id = t.product_id
"""


def approx_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per product (within 5%)."""
    from hubspan.operators import sketches

    return sketches.approx_product_buyers(tables.purchases(spark, folder))


def approx_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct pairs (within 2%)."""
    from hubspan.operators import sketches

    return sketches.approx_pair_count(tables.purchases(spark, folder))


def approx_top_products(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """The h products of highest estimated popularity."""
    from hubspan.operators import sketches

    return sketches.approx_top_products(tables.purchases(spark, folder), h)


def repeat_buyer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the share of its buyers who bought it in two or more calendar months."""
    return ops.repeat_buyer_share(tables.purchases(spark, folder))


REPEAT_BUYER_SHARE_SQL = f"""
SELECT product_id, count(*) AS buyers, CAST(sum(CASE WHEN months >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers,
       sum(CASE WHEN months >= 2 THEN 1 ELSE 0 END) / count(*) AS repeat_share
FROM (SELECT product_id, customer_id, count(DISTINCT date_trunc('month', transaction_ts)) AS months
      FROM purchases WHERE {PURCHASE} GROUP BY 1, 2)
GROUP BY 1
"""


RETURN_COLUMNS = ["file_name", "line_no", "transaction_id", "product_id", "customer_id", "quantity", "transaction_ts"]


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Every returned line with the latest earlier purchase of the product by the customer.

    The purchase may have been delivered after its return. Lines delivered twice
    count once; at equal times the largest invoice number is taken.
    """
    lines = tables.purchases(spark, folder)
    returns = lines.where("quantity < 0 and customer_id is not null").select(*RETURN_COLUMNS)
    bought = lines.where(ops.purchase_condition()).select("customer_id", "product_id", "transaction_ts", "transaction_id")
    matched = latest_before(
        returns.dropDuplicates(["file_name", "line_no"]), bought, ["customer_id", "product_id"], "transaction_ts", "transaction_id")
    return matched.select(*RETURN_COLUMNS, F.col("match.tie").alias("purchase_id"), F.col("match.time").alias("purchase_ts"))


MATCH_RETURNS_SQL = f"""
WITH r AS (SELECT DISTINCT {", ".join(RETURN_COLUMNS)} FROM purchases WHERE quantity < 0 AND customer_id IS NOT NULL),
p AS (SELECT DISTINCT customer_id, product_id, transaction_ts, transaction_id FROM purchases WHERE {PURCHASE})
SELECT r.*, p.transaction_id AS purchase_id, p.transaction_ts AS purchase_ts
FROM r LEFT JOIN p ON r.customer_id = p.customer_id AND r.product_id = p.product_id AND p.transaction_ts <= r.transaction_ts
QUALIFY row_number() OVER (PARTITION BY r.file_name, r.line_no ORDER BY p.transaction_ts DESC NULLS LAST, p.transaction_id DESC) = 1
"""


def also_bought(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """For every product, the ``h`` products whose buyers overlap most with its own."""
    pairs = ops.distinct_pairs(tables.purchases(spark, folder)).toDF("set_id", "member")
    return most_similar_sets(pairs, h).toDF("product_id", "position", "other_product_id", "shared_buyers", "similarity")


ALSO_BOUGHT_SQL = f"""
WITH b AS (SELECT DISTINCT product_id, customer_id FROM purchases WHERE {PURCHASE}),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
s AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2),
j AS (SELECT s.*, shared_buyers / (p.buyers + q.buyers - shared_buyers) AS similarity
      FROM s JOIN n p ON p.product_id = s.product_id JOIN n q ON q.product_id = s.other_product_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS INTEGER) AS position,
       other_product_id, shared_buyers, similarity
FROM j QUALIFY position <= 10
"""


def recommend_products(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """For every customer, the ``h`` products not yet bought that are most alike to what the customer bought.

    A candidate scores the sum of its similarities, as listed by :func:`also_bought`,
    to the products bought, rounded to nine decimals. The sum is of whole units of
    1e-15, so its last digit does not depend on the order of rows.
    """
    alike = cut_lineage(also_bought(spark, folder, h).select("product_id", "other_product_id", "similarity"))
    # a product that is listed has a list of its own; linked to itself, it marks what was bought already
    own = alike.select("product_id").distinct().select("product_id", F.col("product_id").alias("other_product_id"), F.lit(None))
    links = alike.union(own)
    if alike.count() <= BROADCAST_LINKS:
        links = F.broadcast(links)
    # dealt by customer once, so that the many candidates are summed and ranked where they arise
    bought = ops.distinct_pairs(tables.purchases(spark, folder)).repartition("customer_id")
    units = F.sum(F.col("similarity").cast("decimal(18,15)"))
    scored = bought.join(links, "product_id").groupBy("customer_id", F.col("other_product_id").alias("product_id")).agg(
        F.round(units, 9).cast("double").alias("score"), F.bool_or(F.col("similarity").isNull()).alias("bought"))
    fresh = scored.where("not bought")
    place = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return fresh.withColumn("position", F.row_number().over(place)).where(F.col("position") <= h).select(
        "customer_id", "position", "product_id", "score")


RECOMMEND_PRODUCTS_SQL = f"""
WITH b AS (SELECT DISTINCT product_id, customer_id FROM purchases WHERE {PURCHASE}),
a AS ({ALSO_BOUGHT_SQL}),
s AS (SELECT b.customer_id, a.other_product_id AS product_id,
             CAST(round(sum(CAST(a.similarity AS DECIMAL(18, 15))), 9) AS DOUBLE) AS score
      FROM b JOIN a USING (product_id) GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS position,
       product_id, score
FROM s ANTI JOIN b USING (customer_id, product_id) QUALIFY position <= 10
"""


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first bought in each month, how many buy again in every later month.

    Months without any such purchase have a row with 0 buyers.
    """
    active = tables.purchases(spark, folder).where(ops.purchase_condition()).select(
        "customer_id", F.trunc("transaction_ts", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = active.join(first, "customer_id").groupBy("cohort", later).agg(F.count(F.lit(1)).alias("buyers"))
    counts = cut_lineage(counts)  # a row per cohort and month
    last = counts.agg(F.max(F.add_months("cohort", F.col("months_later"))).alias("last"))
    cohorts = counts.where("months_later = 0").select("cohort", F.col("buyers").alias("customers"))
    span = F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))
    every = cohorts.join(F.broadcast(last)).select("cohort", "customers", F.explode(span).alias("months_later"))  # last: one row
    buyers = F.coalesce("buyers", F.lit(0).cast("long"))
    return every.join(counts, ["cohort", "months_later"], "left").select(
        "cohort", "months_later", buyers.alias("buyers"), (buyers / F.col("customers")).alias("share"))


BUYER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS month FROM purchases WHERE {PURCHASE}),
f AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY 1),
m AS (SELECT cohort, count(*) AS customers, unnest(range(0, 1 + datediff('month', cohort, (SELECT max(month) FROM a)))) AS later
      FROM f GROUP BY 1),
b AS (SELECT cohort, datediff('month', cohort, month) AS later, count(*) AS buyers FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort, CAST(later AS INTEGER) AS months_later, coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / customers AS share
FROM m LEFT JOIN b USING (cohort, later)
"""


def net_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Units and money net of returns, per month and catalog category, with totals of both and overall."""
    lines = tables.purchases(spark, folder).where("quantity is not null and unit_price is not null").select(
        "file_name", "line_no", "product_id", "transaction_ts", "quantity", "unit_price").dropDuplicates(["file_name", "line_no"])
    sales = lines.groupBy("product_id", F.trunc("transaction_ts", "month").alias("month")).agg(
        F.sum("quantity").alias("units"),
        F.sum((F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(23,3)")).alias("money"))
    categories = tables.products(spark, folder).select("product_id", "category")
    level = F.element_at(F.array(*[F.lit(x) for x in ("month_category", "month", "category", "all")]), (F.grouping_id() + 1).cast("int"))
    return sales.join(categories, "product_id", "left").cube("month", "category").agg(
        level.alias("level"), F.sum("units").alias("units"), F.sum("money").cast("decimal(33,3)").alias("net_sales")
    ).select("level", "month", "category", "units", "net_sales").where("units is not null")


NET_SALES_REPORT_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, product_id, transaction_ts, quantity, unit_price FROM purchases
           WHERE quantity IS NOT NULL AND unit_price IS NOT NULL)
SELECT CASE grouping(month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'all' END AS level,
       month, category, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * unit_price) AS DECIMAL(33, 3)) AS net_sales
FROM (SELECT CAST(date_trunc('month', transaction_ts) AS DATE) AS month, p.category, quantity, unit_price
      FROM l LEFT JOIN products p USING (product_id))
GROUP BY CUBE (month, category) HAVING count(*) > 0
"""
