"""Outliers among events placed in the (time, value) plane.

An event becomes a point with ``x`` = days since 2024-01-01 00:00:00 (wall clock, as a fraction)
and ``y`` = its value, so the grid approximation finds events whose value is unusual for their
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.functions.geometry import finite
from rarepoint.operators import grid
from rarepoint.plans.tables import load



def event_points(events: DataFrame) -> DataFrame:
    """Events with a time and a finite value as points ``id, x, y``."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2024-01-01 00:00:00', ts)")
    return events.where(F.col("ts").isNotNull() & finite("value")).select(
        F.col("event_id").alias("id"),
        (micros.cast("double") / F.lit(8_640_000_000.0)).alias("x"),
        F.col("value").cast("double").alias("y"),
    )


def event_outlier_summary(
    spark: SparkSession, tables_dir: str, d: float = 20.0, m: int = 10
) -> DataFrame:
    return grid.approx_outlier_summary(event_points(load(spark, tables_dir, "events")), d, m)


EVENT_OUTLIER_SUMMARY_SQL = """
WITH p AS (
  SELECT (epoch_us(ts) - 1704067200000000)::DOUBLE / 8640000000.0::DOUBLE AS x, value AS y
  FROM events WHERE ts IS NOT NULL AND isfinite(value)),
c AS (
  SELECT floor(x / (20.0::DOUBLE / (2 * sqrt(2::DOUBLE))))::BIGINT AS i,
         floor(y / (20.0::DOUBLE / (2 * sqrt(2::DOUBLE))))::BIGINT AS j, count(*) AS size
  FROM p GROUP BY 1, 2),
h AS (
  SELECT a.size,
         sum(b.size) FILTER (WHERE abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1) AS n3,
         sum(b.size) AS n7
  FROM c a JOIN c b ON b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
  GROUP BY a.i, a.j, a.size)
SELECT coalesce(sum(size) FILTER (WHERE n7 <= 10), 0)::BIGINT AS sure_outliers,
       coalesce(sum(size) FILTER (WHERE n3 <= 10 AND n7 > 10), 0)::BIGINT AS uncertain_points
FROM h
"""
