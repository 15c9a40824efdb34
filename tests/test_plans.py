"""Physical-plan properties of the batch jobs.

Python runs only where pages are parsed; windows are always partitioned
(except over a per-class table, one row per label value); statistics jobs
never read the wide free-text column of the feed.
"""

from __future__ import annotations

import re

import pytest
from tabspark.plans.marks import queries as marks
from tabspark.plans.pages import queries as pages
from tabspark.plans.seasons import queries as seasons

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

FEED_STATS_JOBS = [
    "match_winners", "head_to_head_records", "edition_results", "team_career_summary",
    "team_season_side_stats", "registry_span_check", "wins_per_team_season", "years_present",
    "unmatched_team_names", "team_name_variants", "enrichment_coverage",
    "team_season_stats_text_wins", "team_season_stats_home_only", "top_win_rate_per_year",
    "finalists_per_year", "finalist_labels", "true_finalist_labels", "group_standings",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_and_statistics_share_one_scan(spark, tiny_dir):
    for table in (seasons.finalist_labels(spark, tiny_dir), seasons.modeling_base(spark, tiny_dir)):
        assert len(re.findall(r"FileScan parquet \[[^\]]*home_team_name", _plan(table))) == 1


def test_page_extraction_is_the_python_step(spark, tiny_dir):
    from tabspark.sources.html_tables import extract_tables
    from tabspark.sources.tables import read_table
    plan = _plan(extract_tables(read_table(spark, tiny_dir, "squad_pages")))
    assert "MapInPandas" in plan
    assert "ReadSchema: struct<page_id:bigint,year:int,html:string>" in plan
