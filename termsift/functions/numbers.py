"""Parsing of numbers stored as text in earlier output files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored number: an optional sign, digits with an optional decimal point and
# an optional exponent, or one of the spellings NaN, Infinity, -Infinity.
NUMBER_PATTERN = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"
WHOLE_PATTERN = r"^[0-9]+\z"


def is_number(text: Column) -> Column:
    """True when ``text`` spells a number in the stored layout (null is false)."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(text: Column) -> Column:
    """``text`` as a double when it spells a number, else null."""
    return F.when(is_number(text), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
