"""Approximate distinct counts and order statistics from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size register array per
group, merged map-side, so approximate popularity costs one partial and one
final aggregate with no per-pair shuffle. Repeated rows never raise an
estimate: a sketch only remembers which hashes it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.functions.ranking import top_positions
from hubspan.operators.purchases import purchase_condition

# Per product, a sketch of 2^14 registers: nearly exact for few buyers, and six
# standard deviations within the stated 5% for many.
BUYERS_LOG2_REGISTERS = 14
# Relative standard deviation; the stated 2% for all pairs is four of them away.
PAIRS_RSD = 0.005


def approx_product_buyers(purchases: DataFrame, registers: int = BUYERS_LOG2_REGISTERS) -> DataFrame:
    """Estimated distinct buyers per purchased product."""
    return (
        purchases.where(purchase_condition())
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(registers))).cast("double").alias("buyers_estimate"))
    )


def approx_pair_count(purchases: DataFrame, rsd: float = PAIRS_RSD) -> DataFrame:
    """Estimated number of distinct (product_id, customer_id) pairs, the two kept apart."""
    return purchases.where(purchase_condition()).agg(
        F.approx_count_distinct(F.struct("product_id", "customer_id"), rsd).cast("double").alias("pairs_estimate")
    )


def approx_top_products(purchases: DataFrame, h: int = 10, registers: int = BUYERS_LOG2_REGISTERS) -> DataFrame:
    """The h products of highest estimated popularity, position from 1."""
    est = approx_product_buyers(purchases, registers)
    order = [F.col("buyers_estimate").desc(), F.col("product_id").asc()]
    return top_positions(est, order, h).select("position", "product_id", "buyers_estimate")
