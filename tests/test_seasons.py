"""Team-season jobs against their SQL statements, and the approximate-median fill."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabspark.operators import team_stats
from tabspark.plans.seasons import queries as q

JOBS = [
    "team_season_etl",
    "enrichment_coverage",
    "team_season_stats_text_wins",
    "team_season_stats_home_only",
    "top_win_rate_per_year",
    "finalists_per_year",
    "finalist_labels",
    "true_finalist_labels",
    "finalist_modeling_table",
    "team_season_restatements",
]


def _within_bound(values, m):
    n = len(values)
    below = sum(1 for v in values if v < m)
    above = sum(1 for v in values if v > m)
    return below <= 0.51 * n + 1 and above <= 0.51 * n + 1


def test_approx_fill_respects_rank_bound(spark, tables_dir):
    base = q.modeling_base(spark, tables_dir).select("year", "team", "players_listed").toPandas()
    got = q.approx_squad_size_fill(spark, tables_dir).toPandas()
    assert len(got) == len(base)
    assert sorted(zip(got.year, got.team)) == sorted(zip(base.year, base.team))
    # Each year's fill value must be an acceptable median of that year's known sizes.
    known = {year: list(grp.players_listed) for year, grp in base.dropna(subset=["players_listed"]).groupby("year")}
    missing = base[base.players_listed.isna()][["year", "team"]].merge(got, on=["year", "team"])
    checked = missing[missing.year.isin(known)]
    assert len(checked)
    for row in checked.itertuples():
        assert _within_bound(known[row.year], row.players_listed)


def test_restatements_follow_corrections(spark):
    # Made-up deliveries: a correction within the month, a late score, a renamed team, and a match that a correction takes away.
    rows = [(1, "2025-01-31 23:59:59", 2024, "a", "b", 1, 0), (1, "2025-02-01 00:00:00", 2024, "a", "b", 0, 0), (1, "2025-02-01 00:00:00", 2024, "a", "b", 0, 0),
            (2, "2025-03-05 00:00:00", 2024, "a", "c", 2, None), (2, "2025-03-06 00:00:00", 2024, "a", "c", 2, 1), (2, "2025-06-01 10:00:00", 2024, "a", "d", 2, 1),
            (3, "2025-03-01 00:00:00", 2020, "e", "f", 0, 0), (3, "2025-04-01 00:00:00", None, "e", "f", 0, 0)]
    feed = spark.createDataFrame(rows, "match_id long, at string, year int, home_team_name string, away_team_name string, home_team_goals int, away_team_goals int")
    found = team_stats.season_restatements(feed.withColumn("loaded_at", F.col("at").cast("timestamp_ntz"))).collect()
    none = (None,) * 4
    assert sorted((str(r[0]), *r[1:]) for r in found) == [
        ("2025-02-01", 2024, "a", "new", 1, 1, 1, 0, *none), ("2025-02-01", 2024, "b", "new", 1, 0, 0, 1, *none),
        ("2025-03-01", 2024, "a", "changed", 1, 0, 0, 0, 1, 1, 1, 0), ("2025-03-01", 2024, "b", "changed", 1, 0, 0, 0, 1, 0, 0, 1),
        ("2025-04-01", 2020, "e", "new", 1, 0, 0, 0, *none), ("2025-04-01", 2020, "f", "new", 1, 0, 0, 0, *none),
        ("2025-04-01", 2024, "a", "changed", 2, 1, 2, 1, 1, 0, 0, 0), ("2025-04-01", 2024, "c", "new", 1, 0, 1, 2, *none),
        ("2025-05-01", 2020, "e", "removed", *none, 1, 0, 0, 0), ("2025-05-01", 2020, "f", "removed", *none, 1, 0, 0, 0),
        ("2025-07-01", 2024, "c", "removed", *none, 1, 0, 1, 2), ("2025-07-01", 2024, "d", "new", 1, 0, 1, 2, *none)]


def test_fills_run_the_feature_pipeline_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(players):
        read.add(1)
        return players

    df = spark.createDataFrame([(2000 + i % 2, f"t{i}", None if i % 3 else i, i) for i in range(30)], "year int, team string, players int, wins int")
    base = df.select("year", "team", counted("players").alias("players_listed"), "wins", *(F.lit(1).alias(c) for c in (
        "goals_for", "goals_against", "matches_played", "goal_diff", "win_rate", "appearances", "is_finalist")), F.lit("a").alias("confederation"))
    assert q.fill_modeling_table(base).where("players_listed IS NOT NULL").count() == 30 and read.value == 30
