"""Streaming jobs resume across restarts and settle to the batch results.

The test cuts each input table into arrival files ordered by time, runs the
stream over the first files, stops, adds the rest and restarts from the same
checkpoint.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabspark.plans.marks import queries as marks_jobs
from tabspark.plans.matches import queries as match_jobs
from tabspark.plans.pages import queries as page_jobs
from tabspark.plans.seasons import queries as season_jobs
from tabspark.sources.tables import read_table
from tabspark.streaming import marks as marks_stream
from tabspark.streaming import match_feed, pages
from tabspark.streaming.common import replace_versions, run_to_end
from tests.oracle import rows


def _arrivals(spark, df, order: str, parts: int, landing: str) -> list[str]:
    """Cut ``df`` into ``parts`` files by ``order`` range; return their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    folders = []
    for p in range(1, parts + 1):
        folder = os.path.join(landing, f"staged-{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _deliver(folder: str, source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(folder, name),
                            os.path.join(source, f"{os.path.basename(folder)}-{name}"))


def _run_in_two_sessions(spark, table, order, start_fn, tmp):
    source, out, ckpt = (os.path.join(tmp, d) for d in ("source", "out", "ckpt"))
    staged = _arrivals(spark, table, order, 3, tmp)
    for folder in staged[:2]:
        _deliver(folder, source)
    run_to_end(start_fn(spark, source, out, ckpt, max_files_per_trigger=1))
    _deliver(staged[2], source)
    run_to_end(start_fn(spark, source, out, ckpt, max_files_per_trigger=1))
    run_to_end(start_fn(spark, source, out, ckpt))  # nothing new: nothing changes
    return out


def test_feed_landing_stream_equals_batch_landing(spark, tables_dir):
    tmp = tempfile.mkdtemp(prefix="tabspark-stream-")
    feed = read_table(spark, tables_dir, "match_records")
    out = _run_in_two_sessions(spark, feed, "loaded_at", match_feed.land_feed_stream, tmp)
    got = match_feed.landed_valid(spark, out).toPandas()
    want = match_jobs.match_feed_ingest(spark, tables_dir).toPandas()
    assert rows(got) == rows(want)
    q = match_feed.landed_quarantine(spark, out).select("match_id", "loaded_at", "reason").toPandas()
    assert rows(q) == rows(match_jobs.match_feed_quarantine(spark, tables_dir).toPandas())


def test_team_stats_stream_settles_to_current_matches(spark, tables_dir):
    tmp = tempfile.mkdtemp(prefix="tabspark-stream-")
    feed = read_table(spark, tables_dir, "match_records")
    out = _run_in_two_sessions(spark, feed, "loaded_at", match_feed.team_stats_stream, tmp)
    got = match_feed.team_totals(spark, out).toPandas()
    want = (season_jobs.season_stats(spark, tables_dir)
            .select("year", "team", "goals_for", "goals_against", "matches_played", "wins").toPandas())
    assert rows(got) == rows(want)


def test_marks_stream_compares_averages_exactly(spark, tmp_path):
    marks = [(1, "a", "80"), (1, "a", "89.9999999999996"), (2, "a", "+90"), (2, "b", " 9e1 "), (3, "a", "-0"), (3, "b", ".1"), (3, "a", "x"), (3, "b", "100")]
    entries = spark.createDataFrame([(i, *m) for i, m in enumerate(marks)], "entry_id long, student_id long, subject string, marks string").withColumn(
        "entered_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    out = _run_in_two_sessions(spark, entries, "entry_id", marks_stream.marks_report_stream, str(tmp_path))
    assert {r.student_id: (r.n_subjects, r.grade) for r in marks_stream.marks_report(spark, out).collect()} == {1: (1, "A"), 2: (2, "A+"), 3: (2, "D")}


def test_marks_stream_equals_batch_report(spark, tables_dir):
    tmp = tempfile.mkdtemp(prefix="tabspark-stream-")
    entries = read_table(spark, tables_dir, "mark_entries")
    out = _run_in_two_sessions(spark, entries, "entry_id", marks_stream.marks_report_stream, tmp)
    got = marks_stream.marks_report(spark, out).toPandas()
    want = marks_jobs.student_overall_grades(spark, tables_dir).drop("average_display").toPandas()
    assert rows(got) == rows(want)


def test_pages_stream_equals_batch_extract(spark, tables_dir):
    tmp = tempfile.mkdtemp(prefix="tabspark-stream-")
    pages_df = read_table(spark, tables_dir, "squad_pages")
    out = _run_in_two_sessions(spark, pages_df, "fetched_at", pages.extract_stream, tmp)
    got = pages.extracted(spark, out).toPandas()
    want = page_jobs.squad_table_extract(spark, tables_dir).toPandas()
    assert rows(got) == rows(want)
    squads = pages.extracted_squad_lists(spark, out).toPandas()
    assert rows(squads) == rows(want.rename(columns={"heading": "team", "n_rows": "players_listed"})[
        ["team", "players_listed", "year"]])


def test_newer_versions_replace_stored_ones_and_a_replay_changes_nothing(spark, tmp_path):
    def changes(batch_id, *versions):
        batch = spark.createDataFrame(versions, "k string, j int, at long, v string")
        return sorted((r.k or "", r["at"], r.v, r.sign) for r in replace_versions(batch, str(tmp_path / "latest"), batch_id, ["k", "j"], "at").collect())

    first = [("a", 1, 5, "old"), ("a", 1, 5, "old"), ("a", 2, 1, "x"), (None, 1, 3, "n")]
    assert changes(0, *first) == [("", 3, "n", 1), ("a", 1, "x", 1), ("a", 5, "old", 1)]
    for _ in range(2):
        assert changes(1, ("a", 1, 4, "late"), ("a", 2, 2, "y"), ("a", 2, 3, "z"), (None, 1, 3, "n")) == [("a", 1, "x", -1), ("a", 3, "z", 1)]
    assert changes(2, ("a", 2, 9, "w"), ("a", 1, 5, "old")) == [("a", 3, "z", -1), ("a", 9, "w", 1)]


def test_streams_keep_no_state_of_each_key_in_memory(spark, tiny_dir, tmp_path):
    for table, start in (("match_records", match_feed.team_stats_stream), ("mark_entries", marks_stream.marks_report_stream)):
        source = str(tmp_path / table / "source")
        read_table(spark, tiny_dir, table).write.parquet(source)
        queries = start(spark, source, str(tmp_path / table / "out"), str(tmp_path / table / "ckpt"))
        run_to_end(queries)
        assert all(p["numInputRows"] == 0 or not p["stateOperators"] for q in queries for p in q.recentProgress) and queries[0].recentProgress


def test_pages_of_one_file_are_parsed_by_several_tasks(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "squad_pages").coalesce(1).write.parquet(str(tmp_path / "source"))
    run_to_end(pages.extract_stream(spark, str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")))
    assert pages.extracted(spark, str(tmp_path / "out")).select(F.input_file_name()).distinct().count() > 1


def test_a_large_backlog_lands_in_several_batches(spark, tiny_dir, tmp_path):
    feed = read_table(spark, tiny_dir, "match_records")
    feed.repartition(6).write.parquet(f"{tmp_path}/source")
    size = max(os.path.getsize(f"{tmp_path}/source/{name}") for name in os.listdir(f"{tmp_path}/source") if name.endswith(".parquet"))
    run_to_end(match_feed.land_feed_stream(spark, f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/ckpt", max_bytes_per_trigger=2 * size))
    assert len([name for name in os.listdir(f"{tmp_path}/ckpt/valid/commits") if name.isdigit()]) >= 3
    assert match_feed.landed_valid(spark, f"{tmp_path}/out").count() + match_feed.landed_quarantine(spark, f"{tmp_path}/out").count() == feed.count()
