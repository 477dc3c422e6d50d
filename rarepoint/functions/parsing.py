"""Strict text parsers for raw point lines and raw item feeds, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional fraction or a fraction alone,
# optional exponent. No 'nan', 'inf' or hexadecimal forms.
# Patterns end in \z, the absolute end of the text, so a trailing line break never slips through.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer written with an optional sign and ASCII digits only.
ASCII_INTEGER = r"^[+-]?[0-9]+\z"

# Characters removed around a feed item: space, tab, carriage return and line feed.
FEED_SPACES = " \t\r\n"


def decimal_literal_text(col: Column) -> Column:
    """True when the text is a decimal literal (no surrounding blanks allowed)."""
    return col.rlike(DECIMAL_LITERAL)


def ascii_integer_text(col: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return col.rlike(ASCII_INTEGER)


def strip_feed_spaces(col: Column) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and line feeds."""
    return F.trim(col, F.lit(FEED_SPACES))


def parse_item(col: Column) -> Column:
    """The 64-bit integer value of a raw feed item, or null when it is not a valid integer.

    Leading zeros and a '+' sign are accepted; values outside the signed 64-bit range, decimals,
    exponents and non-ASCII digits give null.
    """
    t = strip_feed_spaces(col)
    return F.when(ascii_integer_text(t), t.try_cast("long"))
