"""Approximate nearest neighbours through a permutation index.

A vector is represented by its nearest pivots in order of nearness; close vectors
see the pivots in similar order. Each block of vectors posts its members in one
inverted file per pivot, with the pivot's place in their order. A query reads the
files of its own nearest pivots and adds up how far the places differ (the footrule
distance). The closest by footrule are then ranked by the true inner product.

Copies of a vector are indexed once. Blocks are of bounded size, and every block
of queries meets every block of vectors in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubspan.llm.frames import stored

PIVOTS = 512
#: How many of its nearest pivots represent a vector.
ORDER_LENGTH = 128  # at most 255, so that sums of places fit 16 bits
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Ranked by inner product: this share of a block, at least so many.
RERANK_SHARE, RERANK_LEAST = 0.15, 400


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long, so the largest inner product is the nearest vector."""
    rest = np.sqrt(np.maximum(0, longest**2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, rest])


class PivotFiles:
    """Inverted files of one block of vectors: for each pivot, what its place is worth to every member.

    First place is worth the most, one less each place on; 0 for members without the pivot.
    """

    def __init__(self, lifted: np.ndarray, pivots: np.ndarray):
        self.pivots, self.length = pivots, min(ORDER_LENGTH, len(pivots))
        worth = np.arange(self.length, 0, -1, dtype=np.uint16)
        self.files = np.zeros((len(pivots), len(lifted)), np.uint16)
        self.files[self.order(lifted), np.arange(len(lifted))[:, None]] = worth
        self.own = np.repeat(worth[:, None], len(lifted), axis=1)  # written out, as NumPy is slow with one value a row

    def order(self, lifted: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        far = -(lifted @ self.pivots.T)
        near = np.argpartition(far, self.length - 1, axis=1)[:, : self.length]
        return np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1, kind="stable"), 1)

    def footrule(self, query_order: np.ndarray) -> np.ndarray:
        """Footrule distance of each member's pivot order from the query's; a pivot missing in one counts as last there.

        Only pivots in both orders bring it below its maximum, each by twice what its later place is worth.
        """
        shared = np.minimum(self.files[query_order], self.own).sum(axis=0, dtype=np.uint16)
        return self.length * (self.length + 1) - 2 * shared.astype(np.int32)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest found of each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``queries`` holds
    are searched for among all other rows. ``score`` is the inner product of the
    vectors as given, in double precision; ties go to the smaller ``vec_id``. Rows
    that are null, all zero or hold a null or non-finite component take no part,
    nor do vectors of another length than most. With ``k`` other rows or fewer, all
    are returned. A ``vec_id`` given twice is one candidate, with its best vector.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["n"])
    # a query needs at most k copies of a vector besides itself; the cut is made before rows of a common vector meet
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.select("vec_id", "embedding").withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy(
        "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = stored(distinct, "distinct-vectors")
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    size, longest = distinct.agg(F.count(F.lit(1)), F.sqrt(F.max(norm))).first()
    chosen = distinct.orderBy(F.xxhash64(F.col("ids")[0]), F.col("ids")[0]).limit(PIVOTS).select("embedding").collect()
    pivots = spark.sparkContext.broadcast(lift(np.array([r["embedding"] for r in chosen]), longest))
    asked = rows.where("asks").select("vec_id", "embedding")
    blocks, query_blocks = -(-size // BLOCK_VECTORS), max(1, -(-asked.count() // BLOCK_QUERIES))

    def search(_, members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block, query = np.stack(members["embedding"]), np.stack(asking["embedding"])
        ids = members["ids"].to_numpy()

        def closest(near: np.ndarray, vector: np.ndarray) -> np.ndarray:
            """Those of ``near`` with the k + 1 largest inner products, ties and rounding allowed for."""
            rough = block[near] @ vector
            least = np.partition(rough, -min(len(near), k + 1))[-min(len(near), k + 1)]
            return near[rough >= least - 1e-9 * abs(least)]

        files = PivotFiles(lift(block, longest), pivots.value)
        orders = files.order(np.column_stack([query, np.zeros(len(query))]))
        ranked = min(len(block), max(RERANK_LEAST, k + 1, int(RERANK_SHARE * len(block))))
        found = []
        for query_id, vector, order in zip(asking["vec_id"].tolist(), query, orders):
            near = np.argpartition(files.footrule(order), ranked - 1)[:ranked]
            near = closest(near, vector)
            scores = (block[near] * vector).sum(axis=1)  # alike for a pair wherever it is worked out
            pairs = sorted((-scores[i], v) for i in range(len(near)) for v in ids[near[i]] if v != query_id)[:k]
            found.extend((query_id, v, -s) for s, v in pairs)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    members = distinct.select("embedding", "ids", part(F.col("ids")[0], blocks).alias("block"),
                              every(query_blocks).alias("query_block"))
    asking = asked.select("vec_id", "embedding", every(blocks).alias("block"),
                          part(F.col("vec_id"), query_blocks).alias("query_block"))
    keys = ["block", "query_block"]
    found = members.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(search, result)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
