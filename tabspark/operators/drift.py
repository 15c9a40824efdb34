"""Distances between the feature values of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions.numbers import finite_or_null
from tabspark.operators.running import in_ranges, running_sums


def feature_drift(training: DataFrame, candidates: DataFrame, numeric: list[str], categorical: str) -> DataFrame:
    """One row per feature: ``n_training``, ``n_candidates``, ``missing_share`` and ``distance``.

    NaN, infinite and NULL values are missing: ``missing_share`` is their share among the
    candidates, and the other columns leave them out. The distance of a numeric
    feature is the largest difference between the two shares of values up to any
    value; that of the categorical one is half the sum of the differences of its
    categories' shares. It is NULL when a side has no values.

    Rows shrink to one per different value before running sums are taken over them in ranges.
    """
    text = F.lit(None).cast("string")
    features = F.array(
        *(F.struct(F.lit(c).alias("feature"), finite_or_null(F.col(c).cast("double")).alias("value"), text.alias("category")) for c in numeric),
        F.struct(F.lit(categorical).alias("feature"), F.lit(None).cast("double").alias("value"), F.col(categorical).alias("category")))
    sides = [df.select(F.inline(features), F.lit(a).alias("a"), F.lit(1 - a).alias("b")) for df, a in ((training, 1), (candidates, 0))]
    counts = sides[0].unionByName(sides[1]).groupBy("feature", "value", "category").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))

    ranged = in_ranges(counts, ["feature"], ["value", "category"])
    present = F.col("value").isNotNull() | F.col("category").isNotNull()
    sizes = ranged.groupBy("feature").agg(
        F.sum(F.when(present, F.col("a"))).alias("n_training"), F.sum(F.when(present, F.col("b"))).alias("n_candidates"), F.sum("b").alias("n"))
    sums = running_sums(ranged.where(present), ["feature"], ["value", "category"], ["a", "b"])
    share = lambda up_to, side: F.try_divide(up_to, F.col(f"{side}_all"))
    step = F.abs(share(F.col("a_below") + F.col("a"), "a") - share(F.col("b_below") + F.col("b"), "b"))
    gap = F.abs(share(F.col("a"), "a") - share(F.col("b"), "b"))
    distances = sums.groupBy("feature").agg(F.when(F.col("feature") == categorical, F.sum(gap) / 2).otherwise(F.max(step)).alias("distance"))

    names = training.sparkSession.createDataFrame([(c,) for c in (*numeric, categorical)], "feature string")
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    return names.join(sizes, "feature", "left").join(distances, "feature", "left").select(
        "feature", known("n_training").alias("n_training"), known("n_candidates").alias("n_candidates"),
        (1 - F.try_divide(known("n_candidates"), known("n"))).alias("missing_share"), "distance")
