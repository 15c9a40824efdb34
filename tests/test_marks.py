"""Marks jobs against SQL, plus made-up edge cases of parsing and grading."""

from __future__ import annotations

import pytest

from tabspark.operators import marks as ops

JOBS = [
    "mark_validation",
    "latest_mark_per_subject",
    "student_subject_grades",
    "student_overall_grades",
    "subject_grade_distribution",
]


def test_parsing_edge_cases(spark):
    cases = {
        "72": (72.0, None), "68.3": (68.3, None), "1e2": (100.0, None), " 85 ": (85.0, None),
        "\t50\n": (50.0, None), ".5": (0.5, None), "0": (0.0, None), "100": (100.0, None),
        "abc": (None, "not_a_number"), "": (None, "not_a_number"), "N/A": (None, "not_a_number"),
        "85,5": (None, "not_a_number"), "9O": (None, "not_a_number"), "1d": (None, "not_a_number"),
        "nan": (None, "out_of_range"), "NaN": (None, "out_of_range"), "-inf": (None, "out_of_range"),
        "Infinity": (None, "out_of_range"), "-1": (None, "out_of_range"),
        "-nan": (None, "out_of_range"), "+NaN": (None, "out_of_range"), "+inf": (None, "out_of_range"),
        "+-nan": (None, "not_a_number"), "1 2": (None, "not_a_number"), "\u00a085\u2003": (85.0, None),
        "100.1": (None, "out_of_range"), "101": (None, "out_of_range"),
    }
    rows = [(i, 1, "s", text) for i, text in enumerate(cases)] + [(99, 1, "s", None)]
    df = spark.createDataFrame(rows, "entry_id long, student_id long, subject string, marks string")
    got = {r.marks: (r.value, r.reject_reason) for r in ops.validate_marks(df).collect()}
    assert got.pop(None) == (None, "not_a_number")
    assert got == cases


def test_exact_average_and_display(spark):
    rows = [(1, "a", "89.96"), (2, "a", "72.25"), (3, "a", "90.0"), (3, "b", "89.9"), (3, "c", "90.1"),
            (4, "a", "89.9999999999996")]
    entries = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                    "entry_id long, student_id long, subject string, marks string")
    latest = ops.latest_marks(ops.validate_marks(entries), "marks")
    got = {r.student_id: (r.grade, r.average_display) for r in ops.overall_grades(latest).collect()}
    assert got == {1: ("A", "90.0"), 2: ("B", "72.2"), 3: ("A+", "90.0"), 4: ("A", "90.0")}
    lines = {r.subject: r.line for r in ops.subject_grades(latest).collect() if r.student_id == 3}
    assert lines["b"] == "b              :  89.9 -> Grade A"
