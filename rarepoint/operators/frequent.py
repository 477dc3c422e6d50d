"""Frequent items of an occurrence table ``seq, item``: exact, reservoir sampling, sticky sampling.

* Exact: an item is frequent when its count reaches ``phi * N`` (a double product).
* Reservoir: a uniform sample of ``m = ceil(1/phi)`` occurrences without replacement; its distinct
  items are the estimate. The sample is the m occurrences with the smallest seeded draw, found
  with a distributed top-m, so no reservoir is passed from batch to batch.
* Sticky: each occurrence is admitted with probability ``rate``; an item counts its occurrences
  from its first admitted one on. Items with an estimate of at least ``(phi - epsilon) * N`` are
  reported. The budget is ``r = ln(1 / (delta * phi)) / epsilon`` and the rate ``min(1, r / N)``.

Draws hash the seed, a method tag and ``seq``, so results do not depend on partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarepoint.functions.draws import uniform_draw
from rarepoint.operators.joins import broadcast_if_small

EXACT = "exact"
RESERVOIR = "reservoir"
STICKY = "sticky"


@dataclass(frozen=True)
class FrequencyParams:
    phi: float = 0.07
    epsilon: float = 0.06
    delta: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        for name in ("phi", "epsilon", "delta"):
            v = float(getattr(self, name))
            if not (0.0 < v < 1.0):
                raise ValueError(f"{name} must lie strictly between 0 and 1, not {v!r}")

    @property
    def m(self) -> int:
        """Reservoir size."""
        return math.ceil(1 / self.phi)

    @property
    def r(self) -> float:
        """Sticky sampling budget; the admission rate is r / n."""
        return math.log(1 / (self.delta * self.phi)) / self.epsilon


def occurrence_count(occ: DataFrame) -> DataFrame:
    """One row ``N``: the number of occurrences."""
    return occ.agg(F.count(F.lit(1)).alias("N"))


def item_histogram(occ: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact count per item: ``item, freq``."""
    return occ.groupBy(*by, "item").agg(F.count(F.lit(1)).alias("freq"))


def _with_total(df: DataFrame, total: DataFrame, by: tuple[str, ...]) -> DataFrame:
    if by:
        return df.join(F.broadcast(total), on=list(by))
    return df.crossJoin(F.broadcast(total))


def frequent_items(
    occ: DataFrame, phi: float, by: tuple[str, ...] = (), total: DataFrame | None = None
) -> DataFrame:
    """Items whose count is at least ``phi * N``: ``item, freq``."""
    if total is None:
        total = occ.groupBy(*by).agg(F.count(F.lit(1)).alias("N"))
    hist = item_histogram(occ, by)
    return (
        _with_total(hist, total, by)
        .where(F.col("freq") >= F.lit(float(phi)) * F.col("N"))
        .select(*by, "item", "freq")
    )


def reservoir_sample(occ: DataFrame, m: int, seed: int = 42) -> DataFrame:
    """A uniform sample of ``min(m, N)`` occurrences without replacement: ``seq, item``."""
    return (
        occ.select("seq", "item", uniform_draw(seed, RESERVOIR, F.col("seq")).alias("u"))
        .orderBy("u", "seq")
        .limit(int(m))
        .select("seq", "item")
    )


def reservoir_frequent_items(sample: DataFrame) -> DataFrame:
    """The distinct items of a reservoir sample: ``item``."""
    return sample.select("item").distinct()


def sticky_counts(
    occ: DataFrame,
    r: float,
    seed: int = 42,
    n: int | None = None,
    by: tuple[str, ...] = (),
    total: DataFrame | None = None,
    r_col: Column | None = None,
) -> DataFrame:
    """Sticky sampling estimates: ``item, est_freq`` for every admitted item.

    The admission rate is ``min(1, r / n)``; with ``n`` omitted, the number of occurrences (per
    ``by`` group) is used. Only admitted occurrences are grouped to find each item's first
    admission; that small table is broadcast back after a size check.
    """
    drawn = occ.withColumn("u", uniform_draw(seed, STICKY, F.col("seq")))
    if n is not None:
        rate = F.least(F.lit(1.0), F.lit(float(r)) / F.lit(float(n)))
        admitted = drawn.where(F.col("u") < rate)
    else:
        if total is None:
            total = occ.groupBy(*by).agg(F.count(F.lit(1)).alias("N"))
        budget = r_col if r_col is not None else F.lit(float(r))
        rate = F.least(F.lit(1.0), budget / F.col("N"))
        admitted = _with_total(drawn, total, by).where(F.col("u") < rate)
    first = admitted.groupBy(*by, "item").agg(F.min("seq").alias("first_seq"))
    first = broadcast_if_small(first)
    return (
        occ.join(first, on=[*by, "item"])
        .where(F.col("seq") >= F.col("first_seq"))
        .groupBy(*by, "item")
        .agg(F.count(F.lit(1)).alias("est_freq"))
    )


def sticky_frequent_items(
    est: DataFrame,
    phi: float,
    epsilon: float,
    n_total: DataFrame,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Admitted items whose estimate is at least ``(phi - epsilon) * N``: ``item, est_freq``."""
    threshold = F.lit(float(phi) - float(epsilon)) * F.col("N")
    return (
        _with_total(est, n_total, by)
        .where(F.col("est_freq") >= threshold)
        .select(*by, "item", "est_freq")
    )


def flag_estimates(
    exact: DataFrame, reservoir_items: DataFrame, sticky_items: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Mark each estimate '+' when it is an exact frequent item, else '-'.

    Returns ``method, item, flag`` (after ``by``); the exact list is small by definition (at most
    1/phi items per group) and is broadcast.
    """
    truth = exact.select(*by, "item").withColumn("_hit", F.lit(True))
    est = reservoir_items.select(*by, "item").withColumn("method", F.lit(RESERVOIR)).unionByName(
        sticky_items.select(*by, "item").withColumn("method", F.lit(STICKY))
    )
    return est.join(F.broadcast(truth), on=[*by, "item"], how="left").select(
        *by,
        "method",
        "item",
        F.when(F.col("_hit"), F.lit("+")).otherwise(F.lit("-")).alias("flag"),
    )


def summary_sizes(
    hist: DataFrame,
    exact: DataFrame,
    m: int,
    sample_items: DataFrame,
    sticky_est: DataFrame,
    sticky_items: DataFrame,
) -> DataFrame:
    """Per method, the summary size and the number of reported items."""

    def n(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1)).alias("c"))

    rows = [
        (EXACT, n(hist), n(exact)),
        (RESERVOIR, None, n(sample_items)),
        (STICKY, n(sticky_est), n(sticky_items)),
    ]
    out = None
    for method, size_df, rep_df in rows:
        size = F.lit(int(m)).cast("long") if size_df is None else F.col("s.c")
        if size_df is None:
            part = rep_df.alias("r").select(
                F.lit(method).alias("method"),
                size.alias("structure_size"),
                F.col("r.c").cast("long").alias("n_reported"),
            )
        else:
            part = size_df.alias("s").crossJoin(rep_df.alias("r")).select(
                F.lit(method).alias("method"),
                size.cast("long").alias("structure_size"),
                F.col("r.c").cast("long").alias("n_reported"),
            )
        out = part if out is None else out.unionByName(part)
    return out
