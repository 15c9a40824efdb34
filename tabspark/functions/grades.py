"""Letter grades from marks and the report-card line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade bands: lower bound (inclusive) and letter, best first; below the last
# bound the grade is 'F'.
GRADE_BANDS = [(90, "A+"), (80, "A"), (70, "B"), (60, "C"), (50, "D")]
LOWEST_GRADE = "F"


def grade_band(marks: Column) -> Column:
    """Letter grade for ``marks`` (a double or an exact decimal); NULL or NaN gives NULL."""
    expr = None
    for bound, letter in GRADE_BANDS:
        cond = marks >= F.lit(bound)
        expr = F.when(cond, letter) if expr is None else expr.when(cond, letter)
    return F.when(marks.isNotNull() & ~F.isnan(marks.cast("double")),
                  expr.otherwise(LOWEST_GRADE))


def one_decimal(value: Column) -> Column:
    """``value`` with one decimal, rounded half-to-even on its exact binary value.

    ``format_number`` rounds the double itself rather than its shortest decimal
    form, so 0.35 (stored just below) shows as '0.3' and 0.25 as '0.2'.
    Grouping separators only appear from 1,000 up.
    """
    return F.format_number(value, 1)


def report_line(subject: Column, marks: Column, grade: Column) -> Column:
    """``'<subject left-aligned in 15>: <marks right-aligned in 5, one decimal> -> Grade <grade>'``."""
    shown = one_decimal(marks)
    padded = F.when(F.length(shown) < 5, F.lpad(shown, 5, " ")).otherwise(shown)
    return F.format_string("%-15s: %s -> Grade %s", subject, padded, grade)
