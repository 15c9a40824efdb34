"""Line fits per series: least squares, gradient descent, predictions and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tabspark.sources.tables import read_table


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_points")
