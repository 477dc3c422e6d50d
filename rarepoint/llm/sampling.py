"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 1 << 30


def bounded_sample(rows: DataFrame, by: str, bound: int) -> DataFrame:
    """At most ``bound`` rows for each value of ``by`` (few, not null), drawn by a hash of ``doc_id``.

    Rows are thinned where they are read, from the counts per value, so little more than the sample
    itself moves. The same rows give the same sample.
    """
    counts = dict(rows.groupBy(by).count().collect())
    if not counts:
        return rows.limit(0)
    shares = F.create_map(
        *[F.lit(x) for value, n in counts.items() for x in (value, int(DRAWS * min(1, bound / n)))]
    )
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(DRAWS))
    thinned = rows.where(draw < F.element_at(shares, F.col(by)))
    # The draw hits the bound on average; the limit makes it strict.
    return thinned.orderBy(draw, "doc_id").limit(bound * len(counts))
