"""Pickups that were outliers when they were uploaded, from the pickups read as a stream.

Ids rise with upload order, so a point is judged by the points with lower ids alone. The state is the
points that later ones may need, written as one folder per micro-batch; a batch that is run again after
a failure rewrites its own folder.

Two grid facts keep the state small. A cell is settled from id t on if its 3x3 block holds M + 1 points
up to t: all of them lie within D of any point of the cell. And only points of the 7x7 block around a
cell lie within D of its points. So once all 49 cells around a new point were settled before it, neither
that point nor any later one there can decide anything, and it isn't kept: busy places stop growing.
The points that settled a cell are always kept, so results don't depend on read order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarepoint.functions.geometry import squared_distance
from rarepoint.operators.grid import assign_cells
from rarepoint.sources.pickups import clean_pickups
from rarepoint.streaming.source import exists, stream_table

POINT = "id long, x double, y double, i long, j long"


def _around(cells: DataFrame, reach: int) -> DataFrame:
    """Every row once for each cell at most ``reach`` cells away, which replaces ``i, j``."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    rest = [c for c in cells.columns if c not in ("i", "j")]
    return cells.withColumn("_a", F.explode(steps)).withColumn("_b", F.explode(steps)).select(
        *rest, (F.col("i") + F.col("_a")).alias("i"), (F.col("j") + F.col("_b")).alias("j")
    )


def _settled(points: DataFrame, m: int) -> DataFrame:
    """``i, j, settled``: the id from which on no point of the cell can be an outlier."""
    place = F.row_number().over(Window.partitionBy("i", "j").orderBy("id"))
    # No more than the first M + 1 ids of a cell take part, so a busy cell is cut before the shuffle.
    first = points.select("id", "i", "j").withColumn("_place", place).where(F.col("_place") <= m + 1)
    return (
        _around(first.select("id", "i", "j"), 1)
        .withColumn("_place", place)
        .where(F.col("_place") == m + 1)
        .select("i", "j", F.col("id").alias("settled"))
    )


def _still_needed(new: DataFrame, seen: DataFrame, m: int) -> DataFrame:
    """The ``new`` points that a point not settled yet may have as a neighbor."""
    closed = (
        _around(_settled(seen, m), 3)
        .groupBy("i", "j")
        .agg(F.count(F.lit(1)).alias("_cells"), F.max("settled").alias("_last"))
        .where(F.col("_cells") == 49)
    )
    return (
        new.join(closed, ["i", "j"], "left")
        .where(F.col("_last").isNull() | (F.col("id") <= F.col("_last")))
        .select("id", "x", "y", "i", "j")
    )


def early_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """``id, x, y, neighbors`` of the points with at most ``m`` points of no higher id within ``d``,
    themselves included. ``points`` has ``id, x, y`` and the grid cell ``i, j``."""
    # At most M + 1 points a cell are open.
    open_points = points.join(_settled(points, m), ["i", "j"], "left").where(
        F.col("settled").isNull() | (F.col("id") <= F.col("settled"))
    )
    past = points.select("i", "j", F.col("id").alias("_id"), F.col("x").alias("_x"), F.col("y").alias("_y"))
    near = squared_distance(F.col("x"), F.col("y"), F.col("_x"), F.col("_y")) <= F.lit(d) * F.lit(d)
    return (
        _around(open_points.select("id", "x", "y", "i", "j"), 3)
        .join(past, ["i", "j"])
        .where((F.col("_id") <= F.col("id")) & near)
        .groupBy("id", "x", "y")
        .agg(F.count(F.lit(1)).alias("neighbors"))
        .where(F.col("neighbors") <= m)
    )


def stream_new_outliers(
    spark: SparkSession,
    source: str,
    work_dir: str,
    d: float = 0.02,
    m: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read what is new in ``source`` and return all outliers at upload so far: ``id, x, y, neighbors``.

    Called again with the same ``work_dir``, the job goes on where it stopped. Rows delivered twice
    count once; rows without finite coordinates are no points. ``m`` must be at least 1.
    """
    d, m = float(d), int(m)
    state = f"{work_dir}/points"

    def kept(before: int | None = None) -> DataFrame:
        if not exists(spark, state):
            return spark.createDataFrame([], POINT)
        stored = spark.read.schema(f"{POINT}, batch long").parquet(state)
        if before is not None:
            stored = stored.where(F.col("batch") < before)
        return stored.drop("batch").dropDuplicates(["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = assign_cells(clean_pickups(batch), d).select("id", "x", "y", "i", "j")
        seen = kept(batch_id).unionByName(new).dropDuplicates(["id"])
        _still_needed(new, seen, m).write.mode("overwrite").parquet(f"{state}/batch={int(batch_id)}")

    raw = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    query = (
        raw.select("pickup_id", "lon", "lat")
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return early_outliers(kept(), d, m)
