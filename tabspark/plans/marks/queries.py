"""Report cards from typed mark entries.

Entries are parsed and validated; a re-entered subject replaces its mark with
the later valid entry; grades follow the bands of
:data:`tabspark.functions.grades.GRADE_BANDS`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.operators import marks as ops
from tabspark.sources.tables import read_table


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = read_table(spark, tables_dir, "mark_entries").select(
        "entry_id", "student_id", "subject", "marks")
    return ops.validate_marks(entries)


def mark_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _validated(spark, tables_dir).select(
        "entry_id", "student_id", "subject", "value", "reject_reason")


def latest_mark_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_marks(_validated(spark, tables_dir))


def student_subject_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.subject_grades(ops.latest_marks(_validated(spark, tables_dir)))


def student_overall_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.overall_grades(ops.latest_marks(_validated(spark, tables_dir), "marks"))


def subject_grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    grades = ops.subject_grades(ops.latest_marks(_validated(spark, tables_dir)))
    return ops.grade_distribution(grades)
