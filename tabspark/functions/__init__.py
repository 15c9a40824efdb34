"""Column expressions: text cleanup, number parsing and grade bands."""

from tabspark.functions.numbers import finite_or_null, parse_number, safe_ratio
from tabspark.functions.text import (
    WHITESPACE,
    alnum_only,
    name_key,
    remove_literal,
    strip_all,
    text_before,
)
from tabspark.functions.grades import GRADE_BANDS, grade_band, report_line

__all__ = [
    "WHITESPACE",
    "alnum_only",
    "name_key",
    "remove_literal",
    "strip_all",
    "text_before",
    "finite_or_null",
    "parse_number",
    "safe_ratio",
    "GRADE_BANDS",
    "grade_band",
    "report_line",
]
