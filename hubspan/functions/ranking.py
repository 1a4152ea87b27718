"""Distributed 1-based positions in a total order, without a single-partition window.

A global ``row_number()`` over an unpartitioned window moves every row into one
task. ``ordered_positions`` instead range-partitions the rows, numbers them
inside each sorted partition, and adds each partition's offset -- the running
sum of the sizes of the partitions before it, a table with one row per
partition. The numbered rows are checkpointed first so the two passes see the
same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubspan.session import cut_lineage


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` (long) = 1-based position of each row under ``order`` (must be a total order)."""
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_first", "_offset")
    # one row per partition: a bounded broadcast
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_seq") - F.col("_first") + F.col("_offset") + 1).cast("long"))
        .drop("_part", "_seq", "_first", "_offset")
    )


def top_positions(df: DataFrame, order: list[Column], h: int, name: str = "position") -> DataFrame:
    """The first ``h`` rows under ``order`` with their 1-based position.

    ``limit`` after ``orderBy`` plans a TakeOrderedAndProject that keeps at most
    ``h`` rows per partition, so the window that numbers them sees ``h`` rows.
    """
    if h < 0:
        raise ValueError("h must be >= 0")
    top = df.orderBy(*order).limit(h)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
