"""The raw item feed: integer items in text form, keyed by their feed position ``seq``.

Rows sharing a ``seq`` are replays of one occurrence and identical, so an occurrence is a distinct
``seq``. An item is valid when, after removing surrounding spaces, tabs, carriage returns and
line feeds, it is an optional sign and ASCII digits whose value fits a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarepoint.functions.parsing import ascii_integer_text, parse_item, strip_feed_spaces


def distinct_positions(feed: DataFrame) -> DataFrame:
    """One row per ``seq``; replays collapse into one row."""
    return feed.dropDuplicates(["seq"])


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Adds ``value``, the parsed integer or null, to each feed row."""
    return feed.withColumn("value", parse_item(F.col("item")))


def occurrences(feed: DataFrame, keep_raw: bool = False, keep_time: bool = False) -> DataFrame:
    """Valid occurrences: ``seq, item`` with the item as a 64-bit integer.

    ``keep_raw`` adds the stored text as ``raw``; ``keep_time`` adds ``arrived_at``.
    """
    cols = ["seq", F.col("value").alias("item")]
    if keep_raw:
        cols.append(F.col("item").alias("raw"))
    if keep_time:
        cols.append("arrived_at")
    # Replays of a position are identical rows, so parsing and filtering before removing them
    # gives the same result while only the narrow valid rows reach the shuffle.
    return distinct_positions(
        parsed_feed(feed.select("seq", "item", "arrived_at"))
        .where(F.col("value").isNotNull())
        .select(*cols)
    )


def item_rejects(feed: DataFrame) -> DataFrame:
    """Positions whose item is not valid: ``seq, item, arrived_at, reason``.

    ``reason`` is 'missing' for null, 'range' for sign-and-digits text too large for 64 bits, and
    'format' for anything else.
    """
    t = strip_feed_spaces(F.col("item"))
    reason = (
        F.when(F.col("item").isNull(), F.lit("missing"))
        .when(ascii_integer_text(t), F.lit("range"))
        .otherwise(F.lit("format"))
    )
    return distinct_positions(
        parsed_feed(feed.select("seq", "item", "arrived_at"))
        .where(F.col("value").isNull())
        .select("seq", "item", "arrived_at", reason.alias("reason"))
    )


def item_spellings(feed: DataFrame) -> DataFrame:
    """How each valid item was written: ``item, raw, n`` per distinct stored text."""
    return (
        occurrences(feed, keep_raw=True)
        .groupBy("item", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
    )
