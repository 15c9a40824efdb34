"""Numeric expressions: strict number parsing, finiteness and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabspark.functions.text import WHITESPACE

# A decimal number written in ASCII: optional sign, digits with an optional
# fraction (or a fraction alone), optional exponent; or nan / inf / infinity
# in any letter case with an optional sign.
NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))"
)

# The whole text: surrounding white space, then the number as group 1. The
# sign of a signed nan is matched outside the group (Spark's cast only reads
# an unsigned nan); every other sign stays inside.
_NUMBER_TEXT = (
    "^" + WHITESPACE + "*"
    + "(?:[+-](?=(?i:nan)" + WHITESPACE + "*$))?"
    + "(" + NUMBER_PATTERN + ")"
    + WHITESPACE + "*$"
)


def number_text(text: Column) -> Column:
    """The number in ``text`` as written, without surrounding white space; empty when it is none."""
    return F.regexp_extract(text, _NUMBER_TEXT, 1)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double when it is a number per :data:`NUMBER_PATTERN`.

    Surrounding white space is ignored. Anything else gives NULL, including
    text that Spark's own cast would accept (such as ``'1d'``). One regular
    expression pass extracts the number and one cast reads it; an empty
    extraction (no match) casts to NULL.
    """
    return number_text(text).try_cast("double")


def is_finite(col: Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def finite_or_null(col: Column) -> Column:
    """The value when finite, else NULL (NaN and +-Infinity become missing)."""
    return F.when(is_finite(col), col)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
