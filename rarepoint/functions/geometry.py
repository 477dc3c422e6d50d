"""Grid and distance expressions for 2-D points.

All of them are plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite double; NaN compares above it in Spark, so a closed range test rejects
# null, NaN and both infinities in one predicate that parquet can push down.
MAX_DOUBLE = 1.7976931348623157e308


def cell_side(d: float) -> float:
    """Side of a grid cell whose diagonal is d/2: d / (2 * sqrt(2)), in double precision."""
    return d / (2 * math.sqrt(2))


def finite(col: str | Column) -> Column:
    """True when the value is present and finite (not null, NaN or infinite)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(-MAX_DOUBLE, MAX_DOUBLE)


def cell_index(col: str | Column, side: float | Column, rounding: str = "floor") -> Column:
    """Integer cell index of a coordinate.

    ``floor`` rounds toward negative infinity; ``trunc`` drops the fraction toward zero, which
    makes row and column 0 twice as wide.
    """
    c = F.col(col) if isinstance(col, str) else col
    q = c / (side if isinstance(side, Column) else F.lit(float(side)))
    if rounding == "floor":
        return F.floor(q).cast("long")
    if rounding == "trunc":
        return q.cast("long")
    raise ValueError(f"rounding must be 'floor' or 'trunc', not {rounding!r}")


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """(x1 - x2)^2 + (y1 - y2)^2 in double precision."""
    dx = x1 - x2
    dy = y1 - y2
    return dx * dx + dy * dy
