"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold before it is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when a count proves it small; otherwise leave it to a shuffle join.

    The count is one cheap job over what is usually an aggregate. A large side falls back to a
    sort-merge join, where adaptive execution still splits skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
