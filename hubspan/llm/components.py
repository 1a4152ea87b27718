"""Connected components of a large graph by randomised contraction.

Each step moves every node onto the neighbour, or itself, that comes first in a
fresh random order, and joins the links of nodes that meet. The graph shrinks by
a constant factor a step whatever its shape, so chains and stars of any size end
after a logarithmic number of small shuffles, and no component is ever gathered
in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.llm.frames import stored


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``, longs, either direction).

    Nodes have equal roots exactly if they are connected; which node is the root
    is arbitrary. Nodes without a link to another node have no row.
    """
    both = lambda df: df.union(df.select("b", "a")).where("a <> b").distinct()
    links = stored(both(links.select("a", "b")), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        ranked = lambda node: F.struct(F.xxhash64(node, F.lit(len(moves))).alias("rank"), F.col(node).alias("to"))
        first = F.least(ranked("a"), F.min(ranked("b")))["to"]
        moved = stored(links.groupBy("a").agg(first.alias("to")).withColumnRenamed("a", "node"), "moves")
        moves.append(moved)
        ends = links.join(moved.select(F.col("node").alias("a"), F.col("to").alias("new_a")), "a").join(
            moved.select(F.col("node").alias("b"), F.col("to").alias("new_b")), "b"
        )
        links = stored(ends.select("new_a", "new_b").where("new_a <> new_b").distinct().toDF("a", "b"), "links")

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("to"), F.col("root"))
        return earlier.join(onward, "to", "left").select("node", F.coalesce("root", "to").alias("root"))

    if not moves:
        return links.sparkSession.createDataFrame([], "node long, root long")
    return reduce(follow, reversed(moves[:-1]), moves[-1].withColumnRenamed("to", "root"))
