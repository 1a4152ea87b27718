"""Stores and jobs that stop in the middle and start again over other input or with other parameters."""

import pytest

from hubspan.operators import sketches


def test_estimates_of_products_with_few_buyers(spark):
    rows = spark.range(3000 * 12).selectExpr(
        "cast(id % 3000 as string) product_id", "id customer_id", "1 quantity", "'France' country")
    off = sketches.approx_product_buyers(rows).where("abs(buyers_estimate - 12) > 0.6")
    assert off.isEmpty()
