"""Jobs over the raw match feed.

Most jobs start from the *current matches*: for every ``match_id`` the
delivered row with the latest ``loaded_at`` (see
:func:`tabspark.operators.versions.latest_version`). Each job projects only
the feed columns it needs before that reduction, so the Parquet scan prunes
the rest (``notes`` in particular).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tabspark.functions.text import strip_all
from tabspark.operators import team_stats
from tabspark.operators.running import quantiles
from tabspark.operators.versions import latest_version, version_history
from tabspark.plans.common import output_path, publish
from tabspark.session import fresh_path
from tabspark.sources.tables import SCHEMAS, read_table

FEED = "match_records"
FEED_COLUMNS = [f.name for f in SCHEMAS[FEED].fields]


def current_matches(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Newest delivered version of every match, carrying ``columns``."""
    return latest_version(read_table(spark, tables_dir, FEED), "match_id", "loaded_at", columns)


# ---------------------------------------------------------------- landing

def rejection_reason() -> F.Column:
    """Why a feed row cannot be landed, or NULL for a valid row."""
    return (
        F.when(F.col("home_team_name").isNull() | F.col("away_team_name").isNull(), "missing_team")
        .when(F.col("year").isNull(), "missing_year")
    )


def land_match_feed(spark: SparkSession, source_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land the raw feed at ``source_path`` (Parquet, declared schema).

    Valid rows (year and both team names present) are written unchanged,
    repeats and older versions included, to ``<out_dir>/valid`` partitioned by
    year; every other row goes with its reason to ``<out_dir>/quarantine``.
    Both tables are replaced on a rerun. Returns the valid and rejected rows.
    """
    feed = spark.read.schema(SCHEMAS[FEED]).parquet(source_path)
    checked = feed.withColumn("reason", rejection_reason())
    valid = publish(checked.where(F.col("reason").isNull()).drop("reason"),
                    f"{out_dir}/valid", ["year"])
    rejected = publish(checked.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    return valid, rejected


def read_landed(spark: SparkSession, valid_path: str) -> DataFrame:
    """Read the year-partitioned landed feed back in feed column order."""
    return spark.read.schema(SCHEMAS[FEED]).parquet(valid_path).select(*FEED_COLUMNS)


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    from tabspark.sources.tables import table_path
    return land_match_feed(spark, table_path(tables_dir, FEED),
                           output_path(spark, "match_feed_landing", tables_dir))


def match_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed and return the landed valid rows."""
    valid, _ = _landing(spark, tables_dir)
    return valid


def match_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed and return the rejected rows: match_id, loaded_at, reason."""
    _, rejected = _landing(spark, tables_dir)
    return rejected.select("match_id", "loaded_at", "reason")


# ---------------------------------------------------------------- current state

def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest version of every match in the match-state table."""
    return latest_version(spark.read.schema(SCHEMAS[FEED]).parquet(state_path).select(*FEED_COLUMNS))


def upsert_current_state(spark: SparkSession, state_path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the match-state table at ``state_path`` and return its current rows.

    Only versions newer than the stored ones are appended, so a batch costs a
    write of its own size, and applying it again or late changes nothing. Reads
    keep the newest version of each match. An append becomes visible as a whole,
    so a failed job leaves the table as it was.
    """
    newest = latest_version(batch.select(*FEED_COLUMNS))
    try:
        stored = current_state(spark, state_path)
    except AnalysisException:   # the first batch makes the table
        stored = None
    if stored is not None:
        known = stored.select(F.col("match_id").alias("_id"), F.col("loaded_at").alias("_at"))
        newest = newest.join(known, (F.col("match_id") == F.col("_id")) & (F.col("_at") >= F.col("loaded_at")), "left_anti")
    newest.write.mode("append").parquet(state_path)
    return current_state(spark, state_path)


def match_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the whole feed into a new match-state table and return its rows."""
    return upsert_current_state(spark, fresh_path(spark, "match_current_state"), read_table(spark, tables_dir, FEED))


# ---------------------------------------------------------------- cleaning

def clean_matches(matches: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, then rows missing a team; rename team and goal columns."""
    return (
        matches.dropDuplicates()
        .dropna(subset=["home_team_name", "away_team_name"])
        .withColumnsRenamed({
            "home_team_name": "home_team",
            "away_team_name": "away_team",
            "home_team_goals": "home_goals",
            "away_team_goals": "away_goals",
        })
    )


def match_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_matches(read_table(spark, tables_dir, FEED))


# ---------------------------------------------------------------- records

def match_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner of every current match from its score (NULL on a draw or missing goals)."""
    cur = current_matches(spark, tables_dir, team_stats.STAT_COLUMNS)
    winner = team_stats.match_winner(
        F.col("home_team_name"), F.col("away_team_name"),
        F.col("home_team_goals"), F.col("away_team_goals"))
    return cur.select("match_id", "year", winner.alias("winner"))


def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.head_to_head(current_matches(spark, tables_dir, team_stats.STAT_COLUMNS))


def edition_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = team_stats.STAT_COLUMNS + ["edition_id", "competition", "stage", "win_conditions"]
    return team_stats.edition_results(current_matches(spark, tables_dir, cols))


def edition_bracket_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the knockout matches of every edition form one bracket, to find mislabelled stages."""
    cols = team_stats.STAT_COLUMNS + ["edition_id", "stage", "win_conditions"]
    return team_stats.bracket_consistency(current_matches(spark, tables_dir, cols))


def group_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results, goals, points and position of every team in every group."""
    return team_stats.group_standings(current_matches(spark, tables_dir, team_stats.STAT_COLUMNS + ["edition_id", "stage"]))


def team_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.career_summary(current_matches(spark, tables_dir, team_stats.STAT_COLUMNS))


def team_season_side_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.side_stats(current_matches(spark, tables_dir, team_stats.STAT_COLUMNS))


def wins_per_team_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_stats.wins_per_season(current_matches(spark, tables_dir, team_stats.STAT_COLUMNS))


def years_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons present among current matches, with their match counts."""
    cur = current_matches(spark, tables_dir, ["match_id", "loaded_at", "year"])
    return (cur.where(F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("matches")))


def observed_spans(current: DataFrame) -> DataFrame:
    """First and last season of every team name on either side of ``current``."""
    sides = team_stats.side_rows(current.where(F.col("year").isNotNull()), "year")
    return (sides.where(F.col("team").isNotNull())
            .groupBy("team")
            .agg(F.min("year").alias("observed_first_year"),
                 F.max("year").alias("observed_last_year")))


def registry_span_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows whose first or last year disagrees with the observed seasons."""
    spans = observed_spans(current_matches(spark, tables_dir, team_stats.STAT_COLUMNS))
    registry = read_table(spark, tables_dir, "team_registry").select(
        "team",
        F.col("first_year").alias("registry_first_year"),
        F.col("last_year").alias("registry_last_year"),
    )
    joined = registry.join(spans, "team", "inner")
    differs = (
        (F.col("registry_first_year").isNotNull()
         & (F.col("registry_first_year") != F.col("observed_first_year")))
        | (F.col("registry_last_year").isNotNull()
           & (F.col("registry_last_year") != F.col("observed_last_year")))
    )
    return joined.where(differs).select(
        "team", "registry_first_year", "registry_last_year",
        "observed_first_year", "observed_last_year")


def unmatched_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed team names with no exact registry team, and whether a loose spelling matches.

    ``near_match`` compares names stripped of surrounding white space and
    lower-cased on both sides.
    """
    cur = current_matches(spark, tables_dir, ["match_id", "loaded_at", "home_team_name", "away_team_name"])
    names = (
        cur.select(F.explode(F.array("home_team_name", "away_team_name")).alias("team"))
        .where(F.col("team").isNotNull())
        .groupBy("team").agg(F.count(F.lit(1)).alias("sides"))
    )
    registry = read_table(spark, tables_dir, "team_registry").select("team")
    exact = registry.distinct()
    loose = registry.select(F.lower(strip_all(F.col("team"))).alias("_key")).distinct()
    unmatched = names.join(exact, "team", "left_anti")
    return (
        unmatched.withColumn("_key", F.lower(strip_all(F.col("team"))))
        .join(loose.withColumn("near_match", F.lit(True)), "_key", "left")
        .select("team", "sides", F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match"))
    )


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed team names that differ only by markup, surrounding white space or case.

    One row per loose name (tags removed, stripped, lower-cased) carried by more
    than one stored spelling: the sorted spellings, their count and the match
    sides they appear on. Spellings are first reduced to distinct names, so
    each group's list is bounded by the spellings of one name.
    """
    cur = current_matches(spark, tables_dir, ["match_id", "loaded_at", "home_team_name", "away_team_name"])
    names = (
        cur.select(F.explode(F.array("home_team_name", "away_team_name")).alias("team"))
        .where(F.col("team").isNotNull())
        .groupBy("team").agg(F.count(F.lit(1)).alias("sides"))
        .withColumn("name_key", team_stats.loose_name(F.col("team")))
    )
    return (
        names.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("sides").alias("sides"),
             F.sort_array(F.collect_list("team")).alias("variants"))
        .where(F.col("n_variants") > 1)
        .select("name_key", "n_variants", "sides", "variants")
    )


# ---------------------------------------------------------------- deliveries

LATE_SECONDS = 30 * 24 * 3600


def match_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every delivered version of every match, with what it changed."""
    return publish(version_history(read_table(spark, tables_dir, FEED)), output_path(spark, "match_version_history", tables_dir))


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery lag of feed rows per competition and year: exact median and 95th percentile, and the share later than 30 days.

    It sizes the watermarks and state retention of streams over the feed.
    """
    lag = F.expr("timestampdiff(MICROSECOND, played_at, loaded_at) / 1e6D")
    rows = read_table(spark, tables_dir, FEED).select("competition", "year", lag.alias("lag"))
    keys = ["competition", "year"]
    late = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"), F.avg((F.col("lag") > LATE_SECONDS).cast("int")).alias("late_share"))
    found = quantiles(rows, keys, "lag", {"median_lag_s": 0.5, "p95_lag_s": 0.95}).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = late.competition.eqNullSafe(F.col("_competition")) & late.year.eqNullSafe(F.col("_year"))
    return late.join(found, same, "left").select(*keys, "n_rows", "median_lag_s", "p95_lag_s", "late_share")
