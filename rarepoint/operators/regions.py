"""Regions: the separate areas in which points concentrate.

Points with more than M points within distance D belong to regions, and two of them share one if a chain of
such points, each within D of the next, leads from one to the other. Outliers neither join nor link regions.

A grid cell whose diagonal is below D holds points of a single region, so only cells have to be linked. Most
links show at once: each cell keeps its outermost points in eight directions, and two cells are linked if two
of these lie within D. Only where cells are still in different regions after that, and their boxes are near
enough, are the points between them compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarepoint.functions.geometry import cell_index, squared_distance
from rarepoint.operators.components import components
from rarepoint.operators.exact import sparse_coordinates
from rarepoint.operators.grid import check_distance
from rarepoint.workdir import checkpoint

# One of each two opposite steps to a cell that may hold a point within D.
NEIGHBORS = [(a, b) for a in range(3) for b in range(-2, 3) if a > 0 or b > 0]
DIRECTIONS = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]


def _gap(low: str, high: str, at_low: Column, at_high: Column) -> Column:
    """How far two intervals are apart, 0 if they meet."""
    return F.greatest(F.col(low) - at_high, at_low - F.col(high), F.lit(0.0))


def regions(points: DataFrame, d: float, m: int) -> DataFrame:
    """``region_id, n_points, min_x, max_x, min_y, max_y``, one row per region.

    ``points`` has ``id, x, y`` with finite coordinates; ``region_id`` is the lowest id in the region.
    Points with equal coordinates are separate points; without points there are no rows.
    """
    d = check_distance(d)
    limit = F.lit(d) * F.lit(d)
    coords = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("id"))
    coords = checkpoint(coords)
    outliers = sparse_coordinates(coords.select("x", "y", "w"), d, m).select("x", "y")
    side = d / math.sqrt(2) * (1 - 1e-6)
    core = checkpoint(
        coords.join(outliers, ["x", "y"], "left_anti")
        .withColumn("i", cell_index("x", side))
        .withColumn("j", cell_index("y", side))
    )
    at = F.struct("x", "y")
    outermost = F.array(*[F.max_by(at, F.col("x") * a + F.col("y") * b) for a, b in DIRECTIONS])
    box = [f(c).alias(f"{name}_{c}") for c in ("x", "y") for name, f in (("min", F.min), ("max", F.max))]
    cells = core.groupBy("i", "j").agg(
        F.min("id").alias("cell"), F.sum("w").alias("w"), *box, outermost.alias("outermost")
    )
    cells = checkpoint(cells)

    step = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in NEIGHBORS]))
    shifted = cells.select("*", step.alias("step")).select(
        (F.col("i") + F.col("step.a")).alias("i"),
        (F.col("j") + F.col("step.b")).alias("j"),
        F.col("cell").alias("other"),
        F.struct("min_x", "max_x", "min_y", "max_y", "outermost").alias("o"),
    )
    near_x = _gap("min_x", "max_x", F.col("o.min_x"), F.col("o.max_x"))
    near_y = _gap("min_y", "max_y", F.col("o.min_y"), F.col("o.max_y"))
    touching = F.exists(
        "outermost",
        lambda p: F.exists("o.outermost", lambda q: squared_distance(p["x"], p["y"], q["x"], q["y"]) <= limit),
    )
    pairs = cells.join(shifted, ["i", "j"]).where(near_x * near_x + near_y * near_y <= limit)
    pairs = checkpoint(pairs.select("cell", "other", touching.alias("linked")))
    linked = pairs.where("linked").select("cell", "other")
    first = components(linked)

    # Compare points only between cells that nothing has joined yet.
    def rooted(rows: DataFrame, name: str) -> DataFrame:
        found = first.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
        return rows.join(found, name, "left").withColumn(f"{name}_root", F.coalesce(f"{name}_root", name))

    open_pairs = rooted(rooted(pairs.where("not linked"), "cell"), "other").where("cell_root != other_root")
    members = core.join(cells.select("i", "j", "cell"), ["i", "j"]).select("cell", "x", "y")
    sides = open_pairs.join(members, "cell").join(members.toDF("other", "qx", "qy"), "other")
    close = squared_distance(F.col("x"), F.col("y"), F.col("qx"), F.col("qy")) <= limit
    more = sides.where(close).select("cell_root", "other_root").distinct()
    stars = first.select(F.col("node").alias("cell_root"), F.col("root").alias("other_root"))
    found = components(stars.unionByName(more)).withColumnRenamed("node", "cell")
    region = F.coalesce("root", "cell").alias("region_id")
    return (
        cells.join(found, "cell", "left")
        .groupBy(region)
        .agg(
            F.sum("w").alias("n_points"),
            *(F.min(f"min_{c}").alias(f"min_{c}") if low else F.max(f"max_{c}").alias(f"max_{c}")
              for c in ("x", "y") for low in (True, False)),
        )
    )
