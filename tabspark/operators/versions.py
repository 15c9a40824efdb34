"""Versioned records: keep the newest delivered version of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame,
    key: str = "match_id",
    version: str = "loaded_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in (key, version) must be identical, so exact re-deliveries
    collapse. Only ``columns`` (default: all) are carried, which lets the scan
    prune every other column. Written as a first-row filter over a window on
    ``key``; Spark turns it into a group limit that already keeps one row per
    key in each task before the shuffle, so repeated deliveries shrink
    map-side.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    for c in (key, version):
        if c not in cols:
            cols.append(c)
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        df.select(*cols)
        .withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def version_history(df: DataFrame, key: str = "match_id", version: str = "loaded_at") -> DataFrame:
    """Every delivered version of every ``key``: its number, validity and changed columns.

    Rows equal in (key, version) must be identical and count once. A version is
    valid from its delivery to the next one's; ``valid_to`` is NULL for the newest.
    ``changed_columns`` names, in alphabetical order, the columns that differ
    from the version before.
    """
    others = [c for c in df.columns if c not in (key, version)]
    by_time = Window.partitionBy(key).orderBy(version)
    changed = [F.when((F.lag(version).over(by_time)).isNotNull() & ~F.col(c).eqNullSafe(F.lag(c).over(by_time)), F.lit(c))
               for c in sorted(others)]
    return df.dropDuplicates([key, version]).select(
        key, F.row_number().over(by_time).cast("int").alias("version_no"), F.col(version).alias("valid_from"),
        F.lead(version).over(by_time).alias("valid_to"), F.array_compact(F.array(*changed)).alias("changed_columns"), *others)
