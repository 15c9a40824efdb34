"""Missing-value fills: constants, group medians and global medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.functions.numbers import finite_or_null


def median_expr(col: Column, approximate: bool = False, accuracy: int = 10000) -> Column:
    """Exact interpolated median, or ``percentile_approx`` at ``accuracy``.

    The exact median keeps one count per distinct value and group, so it is
    cheap for columns with few distinct values (sizes, counts); the
    approximate one keeps a bounded sketch per group.
    """
    if approximate:
        return F.percentile_approx(col, 0.5, accuracy).cast("double")
    return F.median(col).cast("double")


def fill_group_median(df: DataFrame, col: str, by: str, approximate: bool = False, few_groups: bool = False) -> DataFrame:
    """Fill NULL (and non-finite) ``col`` with the median of its ``by`` group.

    The medians are one row per group, aggregated once and joined back on
    ``by``; groups with no values keep NULL. Where the caller knows that there
    are ``few_groups``, the medians are broadcast and the rows stay in place.
    """
    value = finite_or_null(F.col(col).cast("double"))
    df = df.withColumn(col, value)
    medians = df.groupBy(by).agg(median_expr(F.col(col), approximate).alias("_group_median"))
    if few_groups:
        medians = F.broadcast(medians)
    return (df.join(medians, by, "left")
            .withColumn(col, F.coalesce(F.col(col), F.col("_group_median")))
            .drop("_group_median"))


def fill_global_median(df: DataFrame, col: str, approximate: bool = False) -> DataFrame:
    """Fill NULL ``col`` with the median over all rows; unchanged when all are NULL.

    The median is a single fitted statistic, so it is computed once and
    inlined as a literal.
    """
    value = finite_or_null(F.col(col).cast("double"))
    median = df.select(median_expr(value, approximate).alias("m")).first()["m"]
    filled = F.coalesce(value, F.lit(median).cast("double")) if median is not None else value
    return df.withColumn(col, filled)
