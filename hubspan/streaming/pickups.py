"""Streaming pickups: nearest-hub tagging, hub loads, and one-pass k-center clustering.

Hub sets are small, size-checked center tables inlined into the projection, so
tagging a pickup is a stateless per-row expression.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.operators import clustering as cl
from hubspan.operators import kernels
from hubspan.operators import proximity as px
from hubspan.session import committed_attempts, read_committed, write_attempt
from hubspan.streaming.common import commit_each_result, run_to_end


def tagged_pickups(pickups: DataFrame, centers: list) -> DataFrame:
    pts = pickups.select(
        "pickup_id", F.array(F.col("lat").cast("double"), F.col("lon").cast("double")).alias("vec")
    )
    return px.assign_nearest(pts, centers).select("pickup_id", "center_rank", "distance")


def run_nearest_hub(pickups: DataFrame, centers: list, sink: str, checkpoint: str) -> None:
    """Append each arriving pickup with its nearest center to a Parquet table (exactly once)."""
    writer = tagged_pickups(pickups, centers).writeStream.format("parquet").option("path", sink).outputMode("append")
    run_to_end(writer, checkpoint)


def run_hub_loads(pickups: DataFrame, centers: list, sink: str, checkpoint: str) -> None:
    counts = tagged_pickups(pickups, centers).groupBy("center_rank").agg(F.count(F.lit(1)).alias("pickups"))
    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(commit_each_result(sink)), checkpoint)


def _merge_summary(size: int):
    """applyInPandas body: reduce (summary + new coreset rows) to at most ``size`` weighted rows."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("oid", kind="stable").reset_index(drop=True)
        vecs = np.array(pdf["vec"].tolist(), dtype=np.float64).reshape(len(pdf), -1)
        chosen, w = kernels.farthest_first_local(vecs, pdf["weight"].to_numpy(np.int64), size)
        return pd.DataFrame(
            {
                "shard": np.zeros(len(chosen), dtype=np.int32),
                "center_rank": np.arange(len(chosen), dtype=np.int32),
                "point_id": pdf["point_id"].to_numpy(np.int64)[chosen],
                "vec": [vecs[j].tolist() for j in chosen],
                "weight": np.asarray(w, dtype=np.int64),
            }
        )

    return run


CENTER_SCHEMA = "center_rank int, pickup_id long, lat double, lon double"
REPORT_SCHEMA = "n long, summary_rows long, initial_guess double, final_guess double, num_guesses int"


def run_kcenter_outliers(
    pickups: DataFrame, store: str, checkpoint: str, k: int = 10, z: int = 100, shards: int = 8, summary_size: int | None = None
) -> None:
    """One-pass k-center with z outliers over a pickup stream with a bounded weighted summary.

    Each micro-batch is reduced to per-shard weighted coresets (farthest-first,
    one task per shard), merged with the running summary and reduced again to at
    most ``summary_size`` rows (weights summed into the nearest kept point), in
    the merge-and-reduce style of composable coresets. The round-2 solver with
    slack runs on the summary after each batch. The summary, centers and a
    report are committed per micro-batch under ``store``.
    """
    cl.validate(k, z, shards=shards)
    size = summary_size or 4 * (k + z + 1)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pts = batch.select(
            F.col("pickup_id").alias("point_id"),
            F.array(F.col("lat").cast("double"), F.col("lon").cast("double")).alias("vec"),
            F.lit(1).cast("long").alias("weight"),
        )
        fresh = cl.coreset_order(cl.weighted_coreset(pts, k + z + 1, shards, 2)).select(
            (F.col("oid") + F.lit(1 << 62)).alias("oid"), "point_id", "vec", "weight"
        )
        previous = [b for b in committed_attempts(spark, f"{store}/report") if b < batch_id]
        if previous:
            last = max(previous)
            old = cl.coreset_order(read_committed(spark, f"{store}/summary", cl.CORESET_SCHEMA, {last})).select(
                "oid", "point_id", "vec", "weight"
            )
            fresh = old.unionByName(fresh)
            seen = read_committed(spark, f"{store}/report", REPORT_SCHEMA, {last}).first()["n"]
        else:
            seen = 0
        merged = fresh.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(_merge_summary(size), cl.CORESET_SCHEMA)
        summary = spark.read.schema(cl.CORESET_SCHEMA).parquet(write_attempt(merged, f"{store}/summary", batch_id))
        n = seen + pts.count()
        total = summary.agg(F.sum("weight")).first()[0] or 0
        if total > z:
            sol = cl.solve_coreset(summary, k, z, 2.0, n=n, dim=2)
            rows = [(p.center_rank, p.point_id, float(p.vec[0]), float(p.vec[1])) for p in sol.centers]
            guess = (float(sol.initial_guess), float(sol.final_guess), sol.num_guesses)
        else:
            rows, guess = [], (None, None, 0)
        write_attempt(spark.createDataFrame(rows, CENTER_SCHEMA), f"{store}/centers", batch_id)
        # the report commits last: a batch counts as done once its report is committed
        write_attempt(spark.createDataFrame([(n, summary.count()) + guess], REPORT_SCHEMA), f"{store}/report", batch_id)

    run_to_end(pickups.writeStream.foreachBatch(step), checkpoint)


def latest_centers(spark, store: str) -> DataFrame:
    """Centers after the last committed micro-batch of the streaming solver."""
    done = committed_attempts(spark, f"{store}/report")
    if not done:
        return spark.createDataFrame([], CENTER_SCHEMA)
    return read_committed(spark, f"{store}/centers", CENTER_SCHEMA, {max(done)})
