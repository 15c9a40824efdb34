"""Match-feed jobs against their SQL statements, on normal and odd rows."""

from __future__ import annotations

import pytest

from tabspark.operators.versions import version_history
from tabspark.plans import reference_sql
from tabspark.plans.matches import queries as q
from tests.oracle import assert_same

JOBS = [
    "match_winners",
    "head_to_head_records",
    "edition_results",
    "group_standings",
    "team_career_summary",
    "team_season_side_stats",
    "registry_span_check",
    "wins_per_team_season",
    "years_present",
    "unmatched_team_names",
    "team_name_variants",
    "feed_delivery_lag",
    "match_clean",
    "match_feed_ingest",
    "match_feed_quarantine",
    "match_current_state",
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, tables_dir, job):
    df = getattr(q, job)(spark, tables_dir)
    assert_same(df, reference_sql("matches", job), tables_dir)


def test_state_upsert_ignores_batch_order_and_repeats(spark, tiny_dir, tmp_path):
    feed = spark.read.parquet(f"{tiny_dir}/match_records.parquet")
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    want = sorted(tuple(r) for r in q.latest_version(feed).collect())
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        path = str(tmp_path / f"state-{''.join(map(str, order))}")
        for i in order:
            got = q.upsert_current_state(spark, path, parts[i])
        assert sorted(tuple(r) for r in got.collect()) == want
        again = q.upsert_current_state(spark, path, parts[order[0]])
        assert sorted(tuple(r) for r in again.collect()) == want


def test_replaced_input_leaves_no_old_matches(spark, tiny_dir, tmp_path):
    feed = spark.read.parquet(f"{tiny_dir}/match_records.parquet")
    path = str(tmp_path / "match_records.parquet")
    for part in (feed.where("match_id % 2 = 0"), feed.where("match_id % 2 = 1")):
        part.write.mode("overwrite").parquet(path)
        got = [r.match_id for r in q.match_current_state(spark, str(tmp_path)).collect()]
        assert sorted(got) == sorted(r.match_id for r in part.select("match_id").distinct().collect())


def test_landed_tables_hold_every_row_once_after_a_rerun(spark, tiny_dir):
    feed = spark.read.parquet(f"{tiny_dir}/match_records.parquet")
    for _ in range(2):
        valid, rejected = q._landing(spark, tiny_dir)
        assert valid.inputFiles() and valid.count() + rejected.count() == feed.count()


def test_version_history_names_what_changed(spark, tiny_dir):
    rows = [(1, 10, "a", None), (1, 10, "a", None), (1, 20, "b", None), (1, 30, "b", None), (1, 40, "b ", 5), (2, 15, None, 1)]
    df = spark.createDataFrame(rows, "match_id long, loaded_at long, stage string, goals int")
    got = sorted(tuple(r) for r in version_history(df).collect())
    assert got == [
        (1, 1, 10, 20, [], "a", None), (1, 2, 20, 30, ["stage"], "b", None), (1, 3, 30, 40, [], "b", None),
        (1, 4, 40, None, ["goals", "stage"], "b ", 5), (2, 1, 15, None, [], None, 1)]
    history = q.match_version_history(spark, tiny_dir).where("valid_to IS NULL")
    assert sorted(r.match_id for r in history.collect()) == sorted(r.match_id for r in q.match_current_state(spark, tiny_dir).collect())
