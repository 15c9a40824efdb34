"""Knockout brackets over candidate cohorts, scored by win rate.

A candidate's score is its ``win_rate`` with NaN and infinities read as
missing; exact repeated candidate rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.numbers import finite_or_null
from tabspark.plans.common import output_path, publish
from tabspark.sources.tables import read_table

FIELD = 16
ROUNDS_OF_16 = 4
BRACKET_COLUMNS = ["cohort_id", "round_no", "round", "match_no", "match", "winner",
                   "prob_team1", "prob_team2"]


def scored_candidates(candidates: DataFrame) -> DataFrame:
    """Distinct candidates with ``score`` = finite ``win_rate``."""
    return candidates.distinct().withColumn("score", finite_or_null(F.col("win_rate")))
