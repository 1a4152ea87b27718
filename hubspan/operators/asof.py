"""As-of join: for each row, the latest earlier row of another table with the same keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    rows: DataFrame, options: DataFrame, keys: list[str], time: str, tie: str, period: str = "month", name: str = "match"
) -> DataFrame:
    """``rows`` with ``name``: the (``time``, ``tie``) of the latest of ``options`` not after each row's ``time``.

    Both tables hold ``keys`` and ``time``; of options at one time the largest
    ``tie`` counts. The field is null where no option fits; a null key or time fits nothing.

    Rows and options form one stream per key and ``period``, in which a running
    maximum carries the last option forward: no option is paired with every later
    row. The last options of earlier periods, one row per key and period, are
    carried over separately, so a key with very many rows is spread over tasks.
    """
    last = F.struct(F.col(time).alias("time"), F.col(tie).alias("tie"))
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, time]])
    options = options.where(known).groupBy(*keys, time).agg(F.max(tie).alias(tie))
    key_columns = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    names = [f"_k{i}" for i in range(len(keys))]
    place = [*key_columns, F.date_trunc(period, time).alias("_period"), F.col(time).alias("_at")]
    own = F.struct(*[F.col(c) for c in rows.columns]).alias("_row")
    stream = rows.select(*place, own).unionByName(options.select(*place, last.alias("_last")), allowMissingColumns=True)

    so_far = Window.partitionBy(*names, "_period").orderBy("_at")  # rows of equal time see each other
    within = stream.withColumn("_within", F.max("_last").over(so_far)).where(F.col("_row").isNotNull())

    earlier = Window.partitionBy(*names).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = stream.groupBy(*names, "_period").agg(F.max("_last").alias("_last"))
    carried = carried.select(*names, "_period", F.max("_last").over(earlier).alias("_carried")).where("_carried is not null")

    found = within.join(carried, [*names, "_period"], "left")
    return found.select("_row.*", F.coalesce("_within", "_carried").alias(name))
