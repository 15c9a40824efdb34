"""Team-season jobs: ETL, enrichment checks, finalist labels and the modeling table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabspark.functions.numbers import finite_or_null
from tabspark.functions.text import strip_all
from tabspark.operators import team_stats
from tabspark.operators.impute import fill_global_median, fill_group_median
from tabspark.operators.versions import latest_version
from tabspark.plans.common import materialize, output_path, publish
from tabspark.plans.matches.queries import current_matches
from tabspark.sources.files import read_exports
from tabspark.sources.tables import SCHEMAS, read_table

MODEL_YEARS = (1998, 2022)
ETL_COLUMNS = [
    "year", "team", "goals_for", "goals_against", "matches_played", "goal_diff",
    "wins", "win_rate", "players_listed", "confederation", "appearances",
]
MODELING_COLUMNS = [
    "year", "team", "goals_for", "goals_against", "matches_played", "goal_diff",
    "wins", "win_rate", "confederation", "appearances", "players_listed", "is_finalist",
]


def season_stats(spark: SparkSession, tables_dir: str, years: tuple[int, int] | None = None,
                 extra_columns: list[str] | None = None) -> DataFrame:
    """Team-season statistics over current matches (optionally only ``years``)."""
    cur = current_matches(spark, tables_dir, team_stats.STAT_COLUMNS + (extra_columns or []))
    if years is not None:
        cur = cur.where(F.col("year").between(*years))
    return team_stats.team_season_stats(cur)


# ---------------------------------------------------------------- ETL

def enrich(stats: DataFrame, squads: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join squad sizes on (year, team) and registry data on team.

    Repeated right keys give one row each; unmatched rows keep NULLs.
    """
    squad_sizes = squads.select("year", "team", "players_listed")
    registry = registry.select("team", "confederation", "appearances")
    return (stats.join(squad_sizes, ["year", "team"], "left")
            .join(registry, "team", "left"))


def build_team_season_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = season_stats(spark, tables_dir)
    enriched = enrich(stats, read_table(spark, tables_dir, "squad_lists"),
                      read_table(spark, tables_dir, "team_registry"))
    return enriched.select(*ETL_COLUMNS)


def run_etl_from_exports(spark: SparkSession, matches: list[str], registry: str, squads: str, out_path: str, multiline: bool = True) -> DataFrame:
    """The ETL job over CSV exports: several match files, whose columns may differ, the registry and the squads.

    Without a file at ``squads``, ``players_listed`` is NULL in every row. Turn ``multiline`` off
    to split large match files among tasks, if none of their fields has a line break.
    """
    current = latest_version(read_exports(spark, matches, SCHEMAS["match_records"], multiline=multiline), columns=team_stats.STAT_COLUMNS)
    enriched = enrich(
        team_stats.team_season_stats(current),
        read_exports(spark, [squads], SCHEMAS["squad_lists"], optional=True),
        read_exports(spark, [registry], SCHEMAS["team_registry"]))
    return publish(enriched.select(*ETL_COLUMNS), out_path)


def import_squads(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Squad sizes from a CSV export, team names without surrounding white space; ``multiline`` as in :func:`read_exports`."""
    return read_exports(spark, [path], SCHEMAS["squad_lists"], multiline=multiline).withColumn("team", strip_all(F.col("team")))


def run_team_season_etl(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """The ETL job: feed, squad sizes and registry from ``tables_dir`` into the
    team-season table at ``out_path`` (replaced on every run)."""
    return publish(build_team_season_table(spark, tables_dir), out_path)


def team_season_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_team_season_etl(spark, tables_dir, output_path(spark, "team_season_etl", tables_dir))


def team_season_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return, month by month, which published team-season totals changed, so that consumers can update their copies."""
    return publish(team_stats.season_restatements(read_table(spark, tables_dir, "match_records")), output_path(spark, "team_season_restatements", tables_dir))


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ETL rows found a squad size, a confederation and appearances."""
    table = build_team_season_table(spark, tables_dir)
    return table.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(ETL_COLUMNS)).alias("n_columns"),
        F.count("players_listed").alias("players_listed_filled"),
        F.count("confederation").alias("confederation_filled"),
        F.count("appearances").alias("appearances_filled"),
    )


def team_season_stats_text_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_matches(spark, tables_dir, team_stats.STAT_COLUMNS + ["win_conditions"])
    return team_stats.team_season_stats_text_wins(cur)


def team_season_stats_home_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "match_records").select(*team_stats.STAT_COLUMNS)
    return team_stats.team_season_stats_home_only(feed, *MODEL_YEARS)


def top_win_rate_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best team-seasons of each year by win rate.

    Ties go to more matches, then the smaller name. The rank filter lets
    Spark cut each year to ``k`` rows before the shuffle.
    """
    stats = season_stats(spark, tables_dir)
    w = Window.partitionBy("year").orderBy(
        F.col("win_rate").desc_nulls_last(), F.col("matches_played").desc(), F.col("team"))
    return (stats.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "team", "win_rate",
                    "matches_played"))


# ---------------------------------------------------------------- finalist labels

def _labels(spark: SparkSession, tables_dir: str, final: Column) -> DataFrame:
    cur = current_matches(spark, tables_dir, team_stats.STAT_COLUMNS + ["stage"])
    return team_stats.labelled_season_stats(cur, final).select("year", "team", "is_finalist")


def finalists_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the sorted distinct names of teams in any match whose stage mentions 'final'."""
    cur = current_matches(spark, tables_dir, team_stats.STAT_COLUMNS + ["stage"])
    finals = cur.where(team_stats.mentions_final(F.col("stage")) & F.col("year").isNotNull())
    return (team_stats.side_rows(finals, "year").where(F.col("team").isNotNull())
            .groupBy("year")
            .agg(F.sort_array(F.collect_set("team")).alias("finalists")))


def finalist_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labels(spark, tables_dir, team_stats.mentions_final(F.col("stage")))


def true_finalist_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labels(spark, tables_dir, team_stats.is_final_stage(F.col("stage")))


# ---------------------------------------------------------------- modeling table

def modeling_base(spark: SparkSession, tables_dir: str, years=MODEL_YEARS) -> DataFrame:
    """Team-season rows of ``years`` with registry and squad enrichment and the label.

    Squad rows need a year; their team names are stripped of surrounding white
    space before the join.
    """
    cur = current_matches(spark, tables_dir, team_stats.STAT_COLUMNS + ["stage"])
    cur = cur.where(F.col("year").between(*years))
    stats = team_stats.labelled_season_stats(cur, team_stats.mentions_final(F.col("stage")))
    squads = (read_table(spark, tables_dir, "squad_lists")
              .where(F.col("year").isNotNull())
              .select("year", strip_all(F.col("team")).alias("team"), "players_listed"))
    registry = read_table(spark, tables_dir, "team_registry").select(
        "team", "confederation", "appearances")
    return stats.join(registry, "team", "left").join(squads, ["year", "team"], "left")


def fill_modeling_table(base: DataFrame, approximate: bool = False) -> DataFrame:
    """Missing-value fills of the modeling table.

    ``players_listed``: the median of its year, then the median over all rows;
    ``confederation``: 'OTHER'; ``goal_diff``, ``win_rate``, ``appearances``: 0.
    Non-finite values count as missing. ``base`` holds a fixed range of years, so their medians are few. It is checkpointed
    first, so the medians and the final table do not each re-run the feature pipeline.
    """
    filled = fill_group_median(materialize(base), "players_listed", "year", approximate, few_groups=True)
    filled = fill_global_median(filled, "players_listed", approximate)
    return filled.select(
        "year", "team", "goals_for", "goals_against", "matches_played",
        F.coalesce(F.col("goal_diff"), F.lit(0)).cast("bigint").alias("goal_diff"),
        "wins",
        F.coalesce(finite_or_null(F.col("win_rate")), F.lit(0.0)).alias("win_rate"),
        F.coalesce(F.col("confederation"), F.lit("OTHER")).alias("confederation"),
        F.coalesce(F.col("appearances"), F.lit(0)).cast("int").alias("appearances"),
        F.col("players_listed").cast("double").alias("players_listed"),
        F.col("is_finalist").cast("int").alias("is_finalist"),
    )


def build_modeling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_modeling_table(modeling_base(spark, tables_dir)).select(*MODELING_COLUMNS)


def finalist_modeling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the modeling table, write it and return the written table.

    So the fits and evaluations that read it do not re-run the feature pipeline.
    """
    return publish(build_modeling_table(spark, tables_dir), output_path(spark, "finalist_modeling_table", tables_dir))


def approx_squad_size_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modeling table's squad-size fill with approximate medians."""
    filled = fill_modeling_table(modeling_base(spark, tables_dir), approximate=True)
    return filled.select("year", "team", "players_listed")
