"""Pickups as a stream: per-cell counts and the grid outlier summary kept up to date.

Every micro-batch counts its valid points per cell and merges them into the running cell table;
the summary (sure outliers and uncertain points) is recomputed from that table, which is far
smaller than the points. Both are committed together per batch, so a restart from the
checkpoint continues exactly where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarepoint.operators import grid
from rarepoint.sources.pickups import clean_pickups
from rarepoint.streaming.items import merge_counts
from rarepoint.streaming.source import Snapshots, stream_table


def _cell_stream(
    spark: SparkSession, source: str, work_dir: str, d: float, m: int | None,
    max_files_per_trigger: int | None,
) -> Snapshots:
    snaps = Snapshots(spark, f"{work_dir}/snapshots")
    raw = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    stream = raw.select("pickup_id", "lon", "lat")

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = snaps.latest_before(batch_id)
        counts = grid.cell_counts(clean_pickups(batch), d)
        cells = merge_counts(snaps.read("cells", prev), counts, ["i", "j"], "size")
        snaps.write("cells", cells, batch_id)
        if m is not None:
            cells = snaps.read("cells", batch_id)
            snaps.write("summary", grid.class_totals(grid.cell_neighborhoods(cells), m), batch_id)
        snaps.commit(batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snaps


def stream_cell_counts(
    spark: SparkSession, source: str, work_dir: str, d: float = 0.02,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Final ``i, j, size`` of the pickups read as a stream."""
    snaps = _cell_stream(spark, source, work_dir, d, None, max_files_per_trigger)
    out = snaps.latest("cells")
    return out if out is not None else spark.createDataFrame([], "i long, j long, size long")


def stream_outlier_summary(
    spark: SparkSession, source: str, work_dir: str, d: float = 0.02, m: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Final ``sure_outliers, uncertain_points`` of the pickups read as a stream."""
    snaps = _cell_stream(spark, source, work_dir, d, m, max_files_per_trigger)
    out = snaps.latest("summary")
    if out is None:
        return spark.createDataFrame([(0, 0)], "sure_outliers long, uncertain_points long")
    return out
