"""Stream jobs over the tables of a folder, each run to the end of the available input.

Each run gets a fresh folder under the session's checkpoint folder for its checkpoint and its
snapshot tables; the result is the final snapshot. Calling the ``rarepoint.streaming`` functions
directly with a fixed folder resumes a stopped job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarepoint.plans.tables import table_path
from rarepoint.streaming import arrivals, cells, items
from rarepoint.workdir import fresh_folder


def item_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_folder(spark, "item-feed")
    return items.ingest_item_feed(spark, table_path(tables_dir, "item_stream"), work)[0]


def streamed_item_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_folder(spark, "item-histogram")
    return items.stream_item_histogram(spark, table_path(tables_dir, "item_stream"), work)


def streamed_frequent_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each item of the feed was frequent."""
    work = fresh_folder(spark, "frequent-periods")
    return items.stream_frequent_periods(spark, table_path(tables_dir, "item_stream"), work)


def streamed_reservoir_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_folder(spark, "reservoir")
    return items.stream_reservoir_sample(spark, table_path(tables_dir, "item_stream"), work)


def streamed_sticky_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_folder(spark, "sticky")
    return items.stream_sticky_counts(spark, table_path(tables_dir, "item_stream"), work)


def streamed_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_folder(spark, "frequent-items")
    return items.stream_frequent_items(spark, table_path(tables_dir, "item_stream"), work)[0]


def streamed_frequent_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per method, the size of its summary and the number of items it reports."""
    work = fresh_folder(spark, "frequent-items")
    return items.stream_frequent_items(spark, table_path(tables_dir, "item_stream"), work)[1]


def streamed_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_folder(spark, "cell-counts")
    return cells.stream_cell_counts(spark, table_path(tables_dir, "pickups"), work)


def streamed_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_folder(spark, "outlier-summary")
    return cells.stream_outlier_summary(spark, table_path(tables_dir, "pickups"), work)


def streamed_new_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups with hardly any earlier pickup near them when they were uploaded."""
    work = fresh_folder(spark, "new-outliers")
    return arrivals.stream_new_outliers(spark, table_path(tables_dir, "pickups"), work)


NEW_OUTLIERS_SQL = """
WITH p AS (SELECT pickup_id AS id, lon AS x, lat AS y FROM pickups WHERE isfinite(lon) AND isfinite(lat))
SELECT a.id, a.x, a.y, count(*)::BIGINT AS neighbors FROM p a JOIN p q
  ON q.id <= a.id AND q.x BETWEEN a.x - 0.0201 AND a.x + 0.0201
 AND (a.x - q.x) * (a.x - q.x) + (a.y - q.y) * (a.y - q.y) <= 0.02::DOUBLE * 0.02::DOUBLE
GROUP BY a.id, a.x, a.y HAVING count(*) <= 10
"""
