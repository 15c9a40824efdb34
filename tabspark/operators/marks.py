"""Marks validation, latest-mark selection and grade reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabspark.functions.grades import grade_band, one_decimal, report_line
from tabspark.functions.numbers import number_text, parse_number

MARK_RANGE = (0.0, 100.0)
# Exact type of a mark's own digits, and of a student's total and subject count. Their
# quotient keeps 27 fractional digits, so an average just below a grade's bound stays below it.
WRITTEN, TOTAL, SUBJECTS = "decimal(24,20)", "decimal(28,20)", "decimal(6,0)"


def validate_marks(entries: DataFrame, text: str = "marks", lo: float = MARK_RANGE[0],
                   hi: float = MARK_RANGE[1]) -> DataFrame:
    """Add ``value`` and ``reject_reason`` ('not_a_number', 'out_of_range' or NULL).

    NaN and values outside ``lo``..``hi`` (inclusive) are out of range.
    """
    number = F.col("_number")
    reason = (F.when(number.isNull(), "not_a_number")
              .when(F.isnan(number) | (number < lo) | (number > hi), "out_of_range"))
    return (entries.withColumn("_number", parse_number(F.col(text)))
            .withColumn("reject_reason", reason)
            .withColumn("value", F.when(F.col("reject_reason").isNull(), number))
            .drop("_number"))


def latest_marks(validated: DataFrame, text: str | None = None) -> DataFrame:
    """Per (student_id, subject): the valid mark with the largest entry_id.

    Also the first valid entry_id (the subject's position on the report) and
    the count of valid entries. With the column ``text`` of marks as written,
    ``exact`` has the mark's own digits. One aggregation, combined map-side.
    """
    written = [F.max_by(number_text(F.col(text)).try_cast(WRITTEN), "entry_id").alias("exact")] if text else []
    valid = validated.where(F.col("reject_reason").isNull())
    return valid.groupBy("student_id", "subject").agg(
        F.max_by("value", "entry_id").alias("marks"),
        F.min("entry_id").alias("first_entry_id"),
        F.count(F.lit(1)).alias("n_entries"),
        *written,
    )


def subject_grades(latest: DataFrame) -> DataFrame:
    """Report-card lines: grade, 1-based line number and the formatted line."""
    w = Window.partitionBy("student_id").orderBy("first_entry_id")
    graded = latest.withColumn("grade", grade_band(F.col("marks")))
    return graded.select(
        "student_id", "subject",
        F.row_number().over(w).cast("int").alias("line_no"),
        "marks", "grade",
        report_line(F.col("subject"), F.col("marks"), F.col("grade")).alias("line"),
    )


def overall_grades(latest: DataFrame) -> DataFrame:
    """Average over each student's kept subjects and its grade.

    The average is computed in exact decimals from the marks as written
    (``exact`` of :func:`latest_marks`), so
    the grade bands compare it exactly (89.96 grades 'A' though it shows 90.0).
    """
    agg = latest.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.sum("exact").alias("_total"),
    )
    exact_avg = F.col("_total").cast(TOTAL) / F.col("n_subjects").cast(SUBJECTS)
    return agg.select(
        "student_id", "n_subjects",
        exact_avg.cast("double").alias("average"),
        grade_band(exact_avg).alias("grade"),
        one_decimal(exact_avg.cast("double")).alias("average_display"),
    )


def grade_distribution(grades: DataFrame) -> DataFrame:
    """Students per (subject, grade)."""
    return grades.groupBy("subject", "grade").agg(F.count(F.lit(1)).alias("n_students"))
