"""Cleaning the pickup records and publishing them as a table by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.operators import exact
from rarepoint.plans.tables import load
from rarepoint.sources.pickups import clean_pickups, valid_coordinates
from rarepoint.workdir import fresh_folder

BROKEN, DOUBLE, OUTLIER, KEPT = "broken", "double", "outlier", "kept"


def judge_pickups(pickups: DataFrame, d: float, m: int) -> DataFrame:
    """Every record with its ``verdict``, the first that fits: 'broken' without finite coordinates, 'double'
    if a record with a lower id has the same time, place and base, 'outlier' if at most ``m`` of the
    records left lie within ``d`` of it, itself included, otherwise 'kept'. Null bases are equal.
    """
    # Grouping merges copies before the shuffle, however many there are of one record.
    firsts = (
        pickups.where(valid_coordinates())
        .groupBy("picked_at", "lon", "lat", "base")
        .agg(F.min("pickup_id").alias("pickup_id"))
    )
    outliers = exact.exact_outliers(clean_pickups(firsts), d, m)
    marks = firsts.select("pickup_id", F.lit(True).alias("_first")).join(
        outliers.select(F.col("id").alias("pickup_id"), F.lit(True).alias("_outlier")),
        "pickup_id",
        "left",
    )
    verdict = (
        F.when(~F.coalesce(valid_coordinates(), F.lit(False)), BROKEN)
        .when(F.col("_first").isNull(), DOUBLE)
        .when(F.col("_outlier"), OUTLIER)
        .otherwise(KEPT)
    )
    return pickups.join(marks, "pickup_id", "left").select(
        *[pickups[c] for c in pickups.columns], verdict.alias("verdict")
    )


def publish(pickups: DataFrame, folder: str, d: float, m: int) -> DataFrame:
    """Write the judged records to the new ``folder`` and report per day how many got each verdict.

    ``folder/verdict=kept`` is the published table, split by day; the removed records lie beside it under
    their verdicts. Days without records have no row.
    """
    judged = judge_pickups(pickups, d, m).withColumn("day", F.to_date("picked_at"))
    # Rebalancing gives a day few files, but splits a day that is too large for one.
    judged.hint("rebalance", "verdict", "day").write.partitionBy("verdict", "day").parquet(folder)
    stored = pickups.sparkSession.read.schema(judged.schema).parquet(folder)

    def n(verdict: str, name: str):
        return F.count(F.when(F.col("verdict") == verdict, True)).alias(name)

    return stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(BROKEN, "n_broken"),
        n(DOUBLE, "n_double"),
        n(OUTLIER, "n_outliers"),
        n(KEPT, "n_kept"),
    )


def publish_pickups(
    spark: SparkSession, tables_dir: str, d: float = 0.02, m: int = 10
) -> DataFrame:
    """Publish the pickups of a folder of tables under the session's checkpoint folder."""
    folder = f"{fresh_folder(spark, 'pickups')}/table"
    return publish(load(spark, tables_dir, "pickups"), folder, d, m)


PUBLISHED_DAYS_SQL = """
WITH r AS (
  SELECT *, coalesce(isfinite(lon) AND isfinite(lat), false) AS ok FROM pickups),
f AS (
  SELECT min(pickup_id) AS id, lon AS x, lat AS y FROM r WHERE ok GROUP BY picked_at, lon, lat, base),
o AS (
  SELECT a.id, count(*) <= 10 AS far FROM f a JOIN f q
    ON q.x BETWEEN a.x - 0.0201 AND a.x + 0.0201
   AND (a.x - q.x) * (a.x - q.x) + (a.y - q.y) * (a.y - q.y) <= 0.02::DOUBLE * 0.02::DOUBLE
  GROUP BY a.id)
SELECT CAST(picked_at AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS n_broken,
       count(*) FILTER (WHERE ok AND id IS NULL)::BIGINT AS n_double,
       count(*) FILTER (WHERE far)::BIGINT AS n_outliers,
       count(*) FILTER (WHERE NOT far)::BIGINT AS n_kept
FROM r LEFT JOIN o ON pickup_id = id GROUP BY 1
"""
