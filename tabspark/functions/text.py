"""Text cleanup expressions, all evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space
# mark, the en quad..hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_LEADING = "^" + WHITESPACE + "+"
_TRAILING = WHITESPACE + "+$"


def strip_all(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(F.regexp_replace(col, _LEADING, ""), _TRAILING, "")


def text_before(col: Column, delimiter: str) -> Column:
    """Stripped text before the first ``delimiter``, or the whole stripped text."""
    return strip_all(F.substring_index(col, delimiter, 1))


def remove_literal(col: Column, literal: str) -> Column:
    """Delete every occurrence of ``literal``."""
    return F.replace(col, F.lit(literal), F.lit(""))


def alnum_only(col: Column) -> Column:
    """Keep only the ASCII letters and digits; case is kept."""
    return F.regexp_replace(col, "[^A-Za-z0-9]", "")


def name_key(col: Column) -> Column:
    """Join key for animal names: ASCII letters and digits only, lower-cased."""
    return F.lower(alnum_only(col))
