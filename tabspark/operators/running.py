"""Running sums, quantiles and ranks of groups that are too large for one task.

Rows are range-partitioned by group and order. Sums are taken in two levels:
within each range, and over the earlier ranges of the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabspark.session import shared_root


def in_ranges(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` range-partitioned by ``keys`` and ``order``, with the number of each row's ``_range``.

    Range bounds come from a sample that is drawn anew whenever the plan runs,
    so a checkpoint fixes the ranges before several readers use them. Adaptive execution joins neighbouring
    small ranges, so a small table takes few tasks.
    """
    shared_root(rows.sparkSession)
    return (rows.repartitionByRange(*keys, *order)
            .withColumn("_range", F.spark_partition_id()).checkpoint())


def running_sums(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add, for each of ``columns``, its sum over the group's earlier rows (``<c>_below``) and over the group (``<c>_all``).

    ``ranged`` comes from :func:`in_ranges`, with no two rows of a group equal in ``order``.
    No task holds all rows of a group, only a table of groups and ranges is
    ordered as a whole. ``_lower`` holds ``columns`` of the row before, NULL for the first.
    """
    by_group = Window.partitionBy(*keys).orderBy("_range")
    earlier = by_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*columns)
    ranges = ranged.groupBy(*keys, "_range").agg(
        *(F.sum(c).alias(c) for c in columns), F.max_by(values, F.struct(*order)).alias("_top"))
    offsets = ranges.select(
        *(F.col(k).alias(f"_key_{k}") for k in keys), F.col("_range").alias("_at"), F.lag("_top").over(by_group).alias("_before"),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in columns),
        *(F.sum(c).over(whole).alias(f"{c}_all") for c in columns))
    in_range = Window.partitionBy(*keys, "_range").orderBy(*order)
    below = in_range.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", F.lag(values).over(in_range).alias("_local"),
                          *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"_{c}_local") for c in columns))
    same = F.col("_range") == F.col("_at")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return local.join(offsets, same).select(
        *ranged.columns, F.coalesce("_local", "_before").alias("_lower"), *(f"{c}_all" for c in columns),
        *((F.col(f"_{c}_before") + F.col(f"_{c}_local")).alias(f"{c}_below") for c in columns))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly between neighbours.

    ``shares`` names each quantile and gives its share of the way from the lowest to the
    highest value. NULL values don't count; groups without others have no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    below = running_sums(in_ranges(counts, keys, [value]), keys, [value], ["_n"])

    def at(place):
        return F.max(F.when((F.col("_n_below") <= place) & (place < F.col("_n_below") + F.col("_n")), F.col(value)))

    found = []
    for name, share in shares.items():
        place = (F.col("_n_all") - 1) * F.lit(share)
        found += [at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}"), F.max(place - F.floor(place)).alias(f"_part_{name}")]
    return below.groupBy(*keys).agg(*found).select(*keys, *(
        (F.col(f"_low_{name}") * (1 - F.col(f"_part_{name}")) + F.col(f"_high_{name}") * F.col(f"_part_{name}")).alias(name) for name in shares))
