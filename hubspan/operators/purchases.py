"""Purchase analytics: filters, distinct product/customer pairs and distinct-buyer popularity.

A *purchase* is a purchase row with ``quantity > 0`` (a null quantity is not) and
a known ``customer_id``. Returns are dropped, never netted. The pair key is the
two columns (product_id, customer_id) kept apart, so product '47' bought by
customer 2311 and product '472' bought by customer 311 stay two pairs.
Country and product ids compare exactly: case, blanks and accents count.

Popularity is ``count(DISTINCT customer_id)`` per product. Catalyst plans it as a
map-side dedupe on (product, customer), a shuffle on the pair, and a partial then
final count per product, so one very popular product (freight lines hold a tenth
of all rows) never lands whole in one task before it has been reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubspan.functions.ranking import ordered_positions, top_positions

ALL_COUNTRIES = "all"


def purchase_condition(country: str | None = ALL_COUNTRIES) -> Column:
    cond = (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
    if country is not None and country != ALL_COUNTRIES:
        cond = cond & (F.col("country") == F.lit(country))
    return cond


def filter_purchases(purchases: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Purchase rows in ``country`` (or all), as a bag of (product_id, customer_id)."""
    return purchases.where(purchase_condition(country)).select("product_id", "customer_id")


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows`` = number of input rows, before any filter."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_pairs(purchases: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct (product_id, customer_id) among purchases."""
    return filter_purchases(purchases, country).distinct()


def pair_count(purchases: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row: ``pairs`` = number of distinct (product_id, customer_id) among purchases."""
    return (
        filter_purchases(purchases, country)
        .agg(F.count_distinct("product_id", "customer_id").alias("pairs"))
    )


def popularity(purchases: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct buyers per product: product_id, popularity (never 0)."""
    return (
        filter_purchases(purchases, country)
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )


def popularity_from_pairs(pairs: DataFrame) -> DataFrame:
    """Popularity from distinct pairs: per-partition partial counts summed per product.

    Equal to :func:`popularity`; summing counts of distinct pairs is exact because
    each pair appears once.
    """
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))


def popularity_order() -> list[Column]:
    """Most buyers first; ties by product_id in code-point (UTF-8 byte) order."""
    return [F.col("popularity").desc(), F.col("product_id").asc()]


def top_products(pop: DataFrame, h: int = 10) -> DataFrame:
    """The ``h`` most popular products (all if fewer): position, product_id, popularity."""
    return top_positions(pop, popularity_order(), h).select("position", "product_id", "popularity")


def popularity_listing(pop: DataFrame) -> DataFrame:
    """Every product with its popularity, position by ascending product_id as text."""
    return ordered_positions(pop, [F.col("product_id").asc()]).select(
        F.col("position").cast("int"), "product_id", "popularity"
    )


def popularity_by_country(purchases: DataFrame) -> DataFrame:
    """Distinct buyers per (country, product); null countries are left out."""
    return (
        purchases.where(purchase_condition() & F.col("country").isNotNull())
        .groupBy("country", "product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )


def pair_count_by_country(purchases: DataFrame) -> DataFrame:
    """Distinct (product, customer) pairs within each exact country text."""
    return (
        purchases.where(purchase_condition() & F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count_distinct("product_id", "customer_id").alias("pairs"))
    )


def top_products_per_country(purchases: DataFrame, h: int = 5) -> DataFrame:
    """Per country, its ``h`` most popular products with a 1-based position.

    The window is partitioned by country, so each task ranks only the products of
    the countries it holds.
    """
    from pyspark.sql import Window

    if h < 0:
        raise ValueError("h must be >= 0")
    pop = popularity_by_country(purchases)
    w = Window.partitionBy("country").orderBy(*popularity_order())
    return (
        pop.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= h)
        .select("country", "position", "product_id", "popularity")
    )


def monthly_product_buyers(purchases: DataFrame) -> DataFrame:
    """Distinct buyers per product in each calendar month of transaction_ts."""
    return (
        purchases.where(purchase_condition())
        .select(
            F.trunc(F.to_date("transaction_ts"), "month").alias("month"),
            "product_id",
            "customer_id",
        )
        .groupBy("month", "product_id")
        .agg(F.count_distinct("customer_id").alias("buyers"))
    )


def customer_product_counts(purchases: DataFrame) -> DataFrame:
    """Distinct products bought per customer, all countries."""
    return (
        purchases.where(purchase_condition())
        .groupBy("customer_id")
        .agg(F.count_distinct("product_id").alias("products"))
    )


def dedupe_rows(purchases: DataFrame) -> DataFrame:
    """Each distinct full row once; rows repeated by a second delivery collapse."""
    return purchases.distinct()


def catalog_popularity_listing(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog product with its catalog description and popularity (0 if never bought)."""
    pop = popularity(purchases)
    listed = products.select("product_id", "description").join(pop, "product_id", "left").select(
        "product_id",
        "description",
        F.coalesce(F.col("popularity"), F.lit(0)).cast("long").alias("popularity"),
    )
    return ordered_positions(listed, [F.col("product_id").asc()]).select(
        F.col("position").cast("int"), "product_id", "description", "popularity"
    )


def top_products_described(purchases: DataFrame, products: DataFrame, h: int = 10) -> DataFrame:
    """The ``h`` most popular products with catalog description and list price.

    The catalog join runs after the top-h cut, so it touches at most ``h`` rows.
    """
    top = top_products(popularity(purchases), h)
    catalog = products.select("product_id", "description", "list_price")
    return (
        top.join(catalog, "product_id", "left")
        .select("position", "product_id", "description", "list_price", "popularity")
    )


def repeat_buyer_share(purchases: DataFrame) -> DataFrame:
    """Per product: distinct buyers, buyers in two or more calendar months, and their share.

    A loyalty view beside popularity. The (product, customer) grouping is
    partially aggregated map-side like popularity, so a very popular product is
    reduced before it is shuffled.
    """
    months = (
        purchases.where(purchase_condition())
        .select("product_id", "customer_id", F.trunc(F.to_date("transaction_ts"), "month").alias("month"))
        .groupBy("product_id", "customer_id")
        .agg(F.count_distinct("month").alias("_months"))
    )
    return months.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.when(F.col("_months") >= 2, 1).otherwise(0)).cast("long").alias("repeat_buyers"),
    ).withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
