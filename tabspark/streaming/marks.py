"""Streaming marks report: each student's average and grade kept up to date.

A table holds the latest valid entry of every student and subject; a later
valid entry takes the old mark out of the student's totals and puts the new one in.
Deltas per student (subjects counted, marks summed) are written once per
micro-batch id, and the report sums them in exact decimals, so retractions
cancel exactly and the grade bands compare the exact average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.grades import grade_band
from tabspark.functions.numbers import number_text
from tabspark.operators.marks import SUBJECTS, TOTAL, WRITTEN, validate_marks
from tabspark.sources.tables import SCHEMAS
from tabspark.streaming.common import read_arrivals, replace_versions, start, write_batch_partition


def marks_report_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the marks report over mark-entry files arriving in ``source_dir``."""
    entries = read_arrivals(spark, source_dir, SCHEMAS["mark_entries"], max_files_per_trigger)
    valid = (validate_marks(entries).where(F.col("reject_reason").isNull())
             .select("student_id", "subject", "entry_id", F.abs(number_text(F.col("marks")).try_cast(WRITTEN)).alias("mark")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = replace_versions(batch, f"{out_dir}/latest", batch_id, ["student_id", "subject"], "entry_id")
        summed = changes.groupBy("student_id").agg(
            F.sum("sign").alias("subjects"),
            F.sum(F.when(F.col("sign") > 0, F.col("mark")).otherwise(-F.col("mark"))).alias("marks"))
        write_batch_partition(summed.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/deltas", batch_id)

    writer = valid.writeStream.outputMode("append").foreachBatch(sink)
    return [start(writer, f"{checkpoint_dir}/marks", available_now)]


def marks_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current report: students with at least one kept subject, their average and grade."""
    deltas = spark.read.parquet(f"{out_dir}/deltas")
    totals = deltas.groupBy("student_id").agg(
        F.sum("subjects").cast("bigint").alias("n_subjects"),
        F.sum("marks").alias("_total"))
    exact_avg = F.col("_total").cast(TOTAL) / F.col("n_subjects").cast(SUBJECTS)
    return totals.where(F.col("n_subjects") > 0).select(
        "student_id", "n_subjects", exact_avg.cast("double").alias("average"),
        grade_band(exact_avg).alias("grade"))
