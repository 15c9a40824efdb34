"""Streaming jobs over the match feed.

``land_feed_stream`` lands arriving feed files: valid rows are appended to a
year-partitioned Parquet table and rejected rows to a quarantine table. Each
output is a file sink, which commits every micro-batch's files in its own log,
so a restarted query never writes a row twice and readers only see committed
files.

``team_stats_stream`` keeps team-season totals over the *current* version of
every match. A table holds the newest version seen of each ``match_id``; when a
newer version arrives, the old version's contribution is subtracted and
the new one's added, so corrections, repeats and late rows
all settle to the totals over current matches whatever the arrival order.
The per-batch deltas are written idempotently (one partition per batch id)
and the totals are their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.team_stats import STAT_COLUMNS, complete_matches, side_rows
from tabspark.plans.matches.queries import rejection_reason
from tabspark.sources.tables import SCHEMAS
from tabspark.streaming.common import read_arrivals, replace_versions, run_to_end, start, write_batch_partition

FEED = "match_records"
LANDED_AT_ONCE = 2 ** 28    # bytes of the files that one micro-batch lands

# ---------------------------------------------------------------- landing


def land_feed_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int = LANDED_AT_ONCE):
    """Start the landing of feed files arriving in ``source_dir``.

    A task sorts its rows by year before it writes them, so a large backlog is
    landed in several micro-batches, whose tasks stay small.

    Writes ``<out_dir>/valid`` (partitioned by year) and ``<out_dir>/quarantine``
    (rejected rows with their reason). Returns the two streaming queries.
    """
    feed = read_arrivals(spark, source_dir, SCHEMAS[FEED], max_files_per_trigger, max_bytes_per_trigger)
    checked = feed.withColumn("reason", rejection_reason())
    valid = (checked.where(F.col("reason").isNull()).drop("reason")
             .writeStream.format("parquet").outputMode("append").partitionBy("year")
             .option("path", f"{out_dir}/valid"))
    rejected = (checked.where(F.col("reason").isNotNull())
                .writeStream.format("parquet").outputMode("append")
                .option("path", f"{out_dir}/quarantine"))
    return [
        start(valid, f"{checkpoint_dir}/valid", available_now),
        start(rejected, f"{checkpoint_dir}/quarantine", available_now),
    ]


def landed_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed landed rows, in feed column order."""
    cols = [f.name for f in SCHEMAS[FEED].fields]
    return spark.read.schema(SCHEMAS[FEED]).parquet(f"{out_dir}/valid").select(*cols)


def landed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")


# ---------------------------------------------------------------- team-season totals

TOTALS = ["goals_for", "goals_against", "matches_played", "wins"]


def signed_totals(changes: DataFrame) -> DataFrame:
    """What match versions add to (``sign`` 1) or take from (-1) the totals of each year and team."""
    sides = side_rows(complete_matches(changes), "year", "sign")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    amounts = [F.coalesce(gf, F.lit(0)), F.coalesce(ga, F.lit(0)), F.lit(1), F.when(gf > ga, 1).otherwise(0)]
    return sides.groupBy("year", "team").agg(*(F.sum(F.col("sign") * x).alias(c) for c, x in zip(TOTALS, amounts)))


def team_stats_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the team-season totals stream over feed files arriving in ``source_dir``.

    Per-batch deltas go to ``<out_dir>/deltas``; :func:`team_totals` sums them.
    """
    feed = read_arrivals(spark, source_dir, SCHEMAS[FEED], max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = replace_versions(batch, f"{out_dir}/versions", batch_id, ["match_id"], "loaded_at")
        write_batch_partition(signed_totals(changes).withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/deltas", batch_id)

    writer = feed.select(*STAT_COLUMNS).writeStream.outputMode("append").foreachBatch(sink)
    return [start(writer, f"{checkpoint_dir}/team_stats", available_now)]


def team_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current team-season totals: the sum of all written deltas, settled rows only."""
    deltas = spark.read.parquet(f"{out_dir}/deltas")
    totals = deltas.groupBy("year", "team").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in TOTALS])
    return totals.where(F.col("matches_played") > 0).select(
        F.col("year").cast("int").alias("year"), "team", "goals_for", "goals_against",
        "matches_played", "wins")


def run(queries) -> None:
    run_to_end(queries)
