"""Grid approximation of distance-based outliers.

Points fall into square cells of side ``D / (2 * sqrt(2))``, so a cell's diagonal is D/2. For a cell,
N3 and N7 are the point counts of the 3x3 and 7x7 blocks of cells centred on it. Every point of the
3x3 block lies within D of every point of the centre cell, and every point within D lies in the 7x7
block, so

* ``N7 <= M``  means every point of the cell is an (M, D)-outlier (``sure_outlier``);
* ``N3 > M``   means none of them is (``non_outlier``);
* otherwise the points are ``uncertain``.

Only non-empty cells are materialised. N3 and N7 come from one aggregation of the cell table
spread over the 49 offsets, so no cell lookup table has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarepoint.functions.geometry import cell_side

SURE = "sure_outlier"
UNCERTAIN = "uncertain"
NON_OUTLIER = "non_outlier"

# Cell indices beyond 2^53 lose integer precision in a double and are rejected.
MAX_CELL_INDEX = float(2**53)


def param(value: float | int | str) -> Column:
    """A parameter as a column: a number becomes a literal, a string names a column.

    Named parameters let one plan serve many parameter sets at once; such a column must also be
    one of the grouping columns, so that it stays constant within each group.
    """
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def side_of(d: float | str) -> Column:
    """Cell side ``D / (2 * sqrt(2))`` for a number or a per-row column."""
    if isinstance(d, str):
        return F.col(d) / F.lit(2 * math.sqrt(2))
    return F.lit(cell_side(check_distance(d)))


def _checked_index(coord: str, side: Column, rounding: str) -> Column:
    q = F.col(coord) / side
    if rounding == "floor":
        idx = F.floor(q)
    elif rounding == "trunc":
        idx = q.cast("long")
    else:
        raise ValueError(f"rounding must be 'floor' or 'trunc', not {rounding!r}")
    return F.when(
        F.abs(q) >= F.lit(MAX_CELL_INDEX),
        F.raise_error(F.lit(f"coordinate {coord} is too far from the origin for the grid")),
    ).otherwise(idx.cast("long"))


def check_distance(d: float | str) -> float | str:
    if isinstance(d, str):
        return d
    d = float(d)
    if not (d > 0 and d < float("inf")):
        raise ValueError(f"the distance D must be finite and above 0, not {d!r}")
    return d


def assign_cells(points: DataFrame, d: float, rounding: str = "floor") -> DataFrame:
    """Add the cell indices ``i`` and ``j`` of each point for distance D."""
    side = side_of(d)
    return points.withColumn("i", _checked_index("x", side, rounding)).withColumn(
        "j", _checked_index("y", side, rounding)
    )


def cell_counts(
    points: DataFrame,
    d: float,
    rounding: str = "floor",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """One row per non-empty cell: ``by..., i, j, size``. With ``weight``, a row of ``points`` stands
    for as many points as that column says."""
    weights = [weight] if weight else []
    return (
        assign_cells(points.select(*by, "x", "y", *weights), d, rounding)
        .groupBy(*by, "i", "j")
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("size"))
    )


def _offsets(reach: int) -> Column:
    return F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
            for a in range(-reach, reach + 1)
            for b in range(-reach, reach + 1)
        ]
    )


def cell_neighborhoods(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add N3 and N7 to each non-empty cell: ``by..., i, j, size, n3, n7``.

    Each cell sends its size to the 49 cells of its 7x7 block; the receiving cell keeps the
    3x3 part as N3 and the whole as N7. Groups that got nothing from offset (0, 0) are empty
    cells and are dropped. Partial aggregation merges the copies before the shuffle.
    """
    spread = cells.select(*by, "i", "j", "size", F.inline(_offsets(3))).select(
        *by,
        (F.col("i") + F.col("a")).alias("i"),
        (F.col("j") + F.col("b")).alias("j"),
        F.col("size"),
        ((F.abs("a") <= 1) & (F.abs("b") <= 1)).alias("inner"),
        ((F.col("a") == 0) & (F.col("b") == 0)).alias("own"),
    )
    return (
        spread.groupBy(*by, "i", "j")
        .agg(
            F.sum(F.when(F.col("own"), F.col("size"))).alias("size"),
            F.sum(F.when(F.col("inner"), F.col("size"))).alias("n3"),
            F.sum("size").alias("n7"),
        )
        .where(F.col("size").isNotNull())
    )


def label_column(m: int | str) -> Column:
    m = param(m if isinstance(m, str) else int(m))
    return (
        F.when(F.col("n7") <= m, F.lit(SURE))
        .when(F.col("n3") <= m, F.lit(UNCERTAIN))
        .otherwise(F.lit(NON_OUTLIER))
    )


def classify_points(
    points: DataFrame, d: float, m: int, rounding: str = "floor", by: Sequence[str] = ()
) -> DataFrame:
    """Label each point: ``id, x, y, i, j, label`` (plus ``by`` columns first).

    The cell table is joined back to the points on the cell key. Adaptive execution turns it
    into a broadcast join when the measured cell table is small and splits hot cells otherwise.
    """
    pts = assign_cells(points.select(*by, "id", "x", "y"), d, rounding)
    hoods = cell_neighborhoods(cell_counts(points, d, rounding, by), by)
    hoods = hoods.select(
        *by, "i", "j", label_column(m).alias("label")
    )
    return pts.join(hoods, on=[*by, "i", "j"], how="inner").select(
        *by, "id", "x", "y", "i", "j", "label"
    )


def class_totals(hoods: DataFrame, m: int, by: Sequence[str] = ()) -> DataFrame:
    """Count points, not cells, per class: ``by..., sure_outliers, uncertain_points``."""
    m = param(m if isinstance(m, str) else int(m))
    sure = F.coalesce(F.sum(F.when(F.col("n7") <= m, F.col("size"))), F.lit(0)).cast("long")
    unsure = F.coalesce(
        F.sum(F.when((F.col("n3") <= m) & (F.col("n7") > m), F.col("size"))), F.lit(0)
    ).cast("long")
    grouped = hoods.groupBy(*by) if by else hoods
    return grouped.agg(sure.alias("sure_outliers"), unsure.alias("uncertain_points"))


def approx_outlier_summary(
    points: DataFrame, d: float, m: int, rounding: str = "floor"
) -> DataFrame:
    """One row: the number of sure outliers and of uncertain points."""
    return class_totals(cell_neighborhoods(cell_counts(points, d, rounding)), m)


def smallest_cells(cells: DataFrame, k: int) -> DataFrame:
    """The K cells with the fewest points, ties broken by (i, j): ``rank, i, j, size``."""
    k = int(k)
    top = cells.orderBy("size", "i", "j").limit(k)
    # The window only orders the K rows that survived the limit.
    w = Window.orderBy("size", "i", "j")
    return top.select(F.row_number().over(w).alias("rank"), "i", "j", "size")


def smallest_cells_by(cells: DataFrame, key: str, k: str, k_max: int) -> DataFrame:
    """Per ``key``, the ``k`` smallest cells ranked from 1; ``k`` is a column of ``cells``.

    ``k_max`` bounds every group's ``k``; the literal bound lets Spark keep only that many rows
    per group in each task before the shuffle.
    """
    w = Window.partitionBy(key).orderBy("size", "i", "j")
    return (
        cells.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k_max))
        .where(F.col("rank") <= F.col(k))
        .select(key, "rank", "i", "j", "size")
    )
