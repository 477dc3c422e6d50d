"""Pickup records as points.

A record is a valid point when both ``lon`` and ``lat`` are present and finite. Everything else is
quarantined with a reason, so the valid points and the rejects partition the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.functions.geometry import finite

PICKUP_COLUMNS = ["pickup_id", "picked_at", "lon", "lat", "base"]


def read_pickups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def valid_coordinates(lon: str = "lon", lat: str = "lat"):
    return finite(lon) & finite(lat)


def clean_pickups(pickups: DataFrame) -> DataFrame:
    """Valid points: ``id, x, y`` from ``pickup_id, lon, lat``; (0, 0) is a valid fix."""
    return pickups.where(valid_coordinates()).select(
        F.col("pickup_id").alias("id"), F.col("lon").alias("x"), F.col("lat").alias("y")
    )


def clean_pickups_with(pickups: DataFrame, *extra: str) -> DataFrame:
    """Valid points with extra source columns carried along."""
    return pickups.where(valid_coordinates()).select(
        F.col("pickup_id").alias("id"),
        F.col("lon").alias("x"),
        F.col("lat").alias("y"),
        *extra,
    )


def pickup_rejects(pickups: DataFrame) -> DataFrame:
    """Records that are not valid points, unchanged, with ``reason`` 'missing' or 'not_finite'."""
    reason = F.when(
        F.col("lon").isNull() | F.col("lat").isNull(), F.lit("missing")
    ).otherwise(F.lit("not_finite"))
    return pickups.where(~F.coalesce(valid_coordinates(), F.lit(False))).select(
        *PICKUP_COLUMNS, reason.alias("reason")
    )
