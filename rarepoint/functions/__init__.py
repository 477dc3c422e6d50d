"""Column expressions shared by the operators: geometry, text parsing and seeded draws."""

from rarepoint.functions.draws import uniform_draw
from rarepoint.functions.geometry import cell_index, cell_side, finite, squared_distance
from rarepoint.functions.parsing import (
    ascii_integer_text,
    decimal_literal_text,
    parse_item,
    strip_feed_spaces,
)

__all__ = [
    "ascii_integer_text",
    "cell_index",
    "cell_side",
    "decimal_literal_text",
    "finite",
    "parse_item",
    "squared_distance",
    "strip_feed_spaces",
    "uniform_draw",
]
