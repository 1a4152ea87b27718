"""Readers for the stored tables, one Parquet dataset per table name.

Each reader takes the folder that holds ``NAME.parquet`` datasets and returns a
DataFrame with the stored schema; projections and filters applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchase lines: one row per line of a shop feed file."""
    return read_table(spark, folder, "purchases")


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines of purchase feed files: file_name, line_no, line."""
    return read_table(spark, folder, "purchase_lines")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def pickups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pickups")


def hub_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hub_sets")


def feature_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_points")


def point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_lines")


def pickup_points(pickups_df: DataFrame) -> DataFrame:
    """Pickups as unit-weight 2-D points: point_id, vec = [lat, lon], weight = 1."""
    return pickups_df.select(
        F.col("pickup_id").alias("point_id"),
        F.array(F.col("lat").cast("double"), F.col("lon").cast("double")).alias("vec"),
        F.lit(1).cast("long").alias("weight"),
    )


def hub_centers(hub_sets_df: DataFrame, set_id: str) -> DataFrame:
    """The centers of one candidate hub set: center_rank, vec = [lat, lon]."""
    return hub_sets_df.where(F.col("set_id") == F.lit(set_id)).select(
        F.col("center_rank").cast("int").alias("center_rank"),
        F.array(F.col("lat").cast("double"), F.col("lon").cast("double")).alias("vec"),
    )
