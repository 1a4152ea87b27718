"""For each set, the sets most like it by shared members (Jaccard similarity), exact.

Two sets are compared only where they can matter to each other. Members are
taken in order of how many sets they belong to. The few members that belong to
the most sets come last and never create pairs: each set carries them as the
bits of one number, and two sets share as many of them as the numbers share
bits. All other members pair the sets they belong to, and the counts are summed.

Pairs that share only such common members are left. For a set whose h-th best
partner so far is at least as good as its common members alone could reach, none
of them matters; only the other sets look for partners there, and only among
sets whose own common members could reach as much.

Where members belong to so many sets that these pairs would outnumber the members many
times, sets are dealt into blocks instead, and each two blocks are compared in one group:
it reads which of their sets each member belongs to, counts the shared members in a table
of fixed size, and returns only the best partners of each set.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubspan.functions.ranking import ordered_positions
from hubspan.operators import shared_counts
from hubspan.session import cut_lineage

cloudpickle.register_pickle_by_value(shared_counts)  # executors need no copy of this package

# Members carried as bits instead of creating pairs.
COMMON_MEMBERS = 60
# Pairs of sets, one for each member they share, up to which they are always written as rows.
PAIR_ROWS = 10_000_000
# Sets of a block at most (the counts of two blocks take 32 MB), and blocks at least.
BLOCK_SETS, LEAST_BLOCKS = 2048, 8


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _common(members: DataFrame) -> DataFrame:
    """The members of the most sets: ``member`` and its ``bit``."""
    top = members.groupBy("member").count().where("count > 1").orderBy(F.desc("count"), "member").limit(COMMON_MEMBERS)
    return top.select("member", (F.row_number().over(Window.orderBy(F.desc("count"), "member")) - 1).alias("bit"))


def _ranked(pairs: DataFrame) -> DataFrame:
    place = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return pairs.withColumn("position", F.row_number().over(place))


def _similarity(shared: Column) -> Column:
    return shared / (F.col("a_size") + F.col("b_size") - shared)


def paired_by_rare_members(members: DataFrame, common: DataFrame) -> DataFrame:
    """A row (``a`` < ``b``) for every member, common ones aside, that two sets share."""
    rare = members.join(F.broadcast(common), "member", "left_anti")  # COMMON_MEMBERS rows at most
    return rare.select("member", F.col("set_id").alias("a")).join(
        rare.select("member", F.col("set_id").alias("b")), "member").where("a < b").select("a", "b")


def paired_by_common_members(sets: DataFrame, best: DataFrame) -> DataFrame:
    """Pairs that share common members only, as far as they could be among the best of ``a``.

    ``best`` holds, per set ``a``, the similarity ``least`` that a partner must reach.
    """
    reach = F.bit_count("bits")
    asks = sets.join(best, sets["set_id"] == best["a"], "left").select(
        F.col("set_id").alias("a"), F.col("size").alias("a_size"), F.col("bits").alias("a_bits"),
        F.coalesce("least", F.lit(0.0)).alias("least"), reach.alias("a_reach")
    ).where((F.col("a_reach") > 0) & (F.col("a_reach") / F.col("a_size") >= F.col("least")))
    others = sets.select(F.col("set_id").alias("b"), F.col("size").alias("b_size"), F.col("bits").alias("b_bits"),
                         reach.alias("b_reach")).where("b_reach > 0")
    bits = lambda c: F.explode(F.filter(F.sequence(F.lit(0), F.lit(COMMON_MEMBERS - 1)), lambda i: F.getbit(c, i) == 1))
    could = F.least("a_reach", "b_reach") / F.greatest("a_size", "b_size") >= F.col("least")
    first = F.col("a_bits").bitwiseAND(F.col("b_bits"))
    met = asks.withColumn("bit", bits("a_bits")).join(others.withColumn("bit", bits("b_bits")), "bit").where(
        could & (F.col("a") != F.col("b"))
        & (_bit(F.col("bit")) == first.bitwiseAND(-first))  # once, at the first shared bit
    )
    return met.select("a", "b", "a_size", "b_size", F.bit_count(first).cast("long").alias("shared"))


def block_count(sets: int) -> int:
    return max(LEAST_BLOCKS, -(-sets // BLOCK_SETS))


def best_by_blocks(members: DataFrame, sets: DataFrame, blocks: int, h: int) -> DataFrame:
    """The result of :func:`most_similar_sets`, with shared members counted block by block.

    A member reaches each two blocks once, with the places of its sets in them.
    """
    number = F.col("position") - 1
    numbers = cut_lineage(ordered_positions(sets.select("set_id", "size"), [F.col("set_id")]).withColumn("number", number))
    placed = numbers.select("set_id", "size", (F.col("number") % blocks).cast("int").alias("block"),
                            F.floor(F.col("number") / blocks).cast("int").alias("place"))
    held = members.join(placed.drop("size"), "set_id").repartition("member").groupBy("member", "block").agg(
        F.collect_list("place").alias("values"))
    parts = held.groupBy("member").agg(F.collect_list(F.struct("block", "values")).alias("parts"))
    places = parts.select("parts", F.explode("parts").alias("x")).select("x", F.explode("parts").alias("y"))
    own = F.array_sort(F.collect_list(F.struct("place", F.col("size").cast("int").alias("size"))))["size"]
    sizes = placed.groupBy("block").agg(own.alias("values")).select(F.struct("block", "values").alias("x"))
    sizes = sizes.crossJoin(sizes.withColumnRenamed("x", "y"))  # a row per two blocks
    every = places.withColumn("sizes", F.lit(False)).unionByName(sizes.withColumn("sizes", F.lit(True)))
    every = every.where("x.block < y.block or (x.block = y.block and (sizes or size(x.values) > 1))").select(
        F.col("x.block").alias("i"), F.col("y.block").alias("j"), "sizes", F.col("x.values").alias("x"), F.col("y.values").alias("y"))
    found = every.groupBy("i", "j").applyInArrow(
        shared_counts.best_of_blocks(blocks, -(-numbers.count() // blocks), h), "a long, b long, shared long, similarity double")
    name = lambda number, as_name: numbers.select(F.col("number").alias(number), F.col("set_id").alias(as_name))
    return _ranked(found).where(F.col("position") <= h).join(name("a", "set_id"), "a").join(name("b", "other_id"), "b").select(
        "set_id", "position", "other_id", "shared", "similarity")


def most_similar_sets(members: DataFrame, h: int) -> DataFrame:
    """The ``h`` sets most similar to each set, among those that share a member with it.

    ``members`` holds distinct (``set_id``, ``member``) rows. Returns ``set_id``,
    ``position`` from 1, ``other_id``, ``shared`` and ``similarity`` = shared members
    divided by the members of either; ties go to the smaller ``other_id``.
    """
    if h < 1:
        raise ValueError("h must be >= 1")
    members = cut_lineage(members.select("set_id", "member"))
    common = cut_lineage(_common(members))
    bit = _bit(F.col("bit"))
    sets = cut_lineage(members.join(F.broadcast(common), "member", "left").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("size"), F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias("bits")))

    blocks = block_count(sets.count())
    belongs = members.join(F.broadcast(common), "member", "left_anti").groupBy("member").count()
    rows = belongs.agg(F.sum("count").alias("members"), F.sum(F.expr("count * (count - 1) div 2")).alias("pairs")).first()
    if (rows["pairs"] or 0) > max(PAIR_ROWS, rows["members"] * blocks):
        return best_by_blocks(members, sets, blocks, h)

    counted = paired_by_rare_members(members, common).groupBy("a", "b").agg(F.count(F.lit(1)).alias("rare"))
    side = lambda s: sets.select(F.col("set_id").alias(s), F.col("size").alias(f"{s}_size"), F.col("bits").alias(f"{s}_bits"))
    shared = F.col("rare") + F.bit_count(F.col("a_bits").bitwiseAND(F.col("b_bits")))
    pairs = counted.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_size", "b_size", shared.alias("shared"))
    turned = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("b_size").alias("a_size"),
                          F.col("a_size").alias("b_size"), "shared")
    first = _ranked(pairs.unionByName(turned).withColumn("similarity", _similarity(F.col("shared")))).where(F.col("position") <= h)
    first = cut_lineage(first.select("a", "b", "shared", "similarity", "position"))

    full = first.where(F.col("position") == h).select("a", F.col("similarity").alias("least"))
    more = paired_by_common_members(sets, full).withColumn("similarity", _similarity(F.col("shared")))
    # a pair already counted shares rare members too, and its full count is the larger one
    every = first.drop("position").unionByName(more.select("a", "b", "shared", "similarity"))
    every = every.groupBy("a", "b").agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    return _ranked(every).where(F.col("position") <= h).select(
        F.col("a").alias("set_id"), "position", F.col("b").alias("other_id"), "shared", "similarity")
