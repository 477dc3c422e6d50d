"""Reproducible uniform draws for sampling.

A draw is a hash of the seed, a method tag and the occurrence's position, so it does not depend
on partitioning, batch boundaries or the order rows are read in. Hashing the occurrence rather
than the item gives one independent draw per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def uniform_draw(seed: int, method: str, key: Column) -> Column:
    """A double in [0, 1): the first 13 hex digits of md5('<seed>:<method>:<key>') over 2^52."""
    text = F.concat(F.lit(f"{int(seed)}:{method}:"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long").cast("double") / F.lit(TWO_POW_52)
