"""Forecasts from earlier seasons, drift of features, and forests that see training rows only."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.operators import models, prep, team_stats
from tabspark.operators.drift import feature_drift
from tabspark.plans.modeling import queries as q


@pytest.fixture
def few_trees(monkeypatch):
    monkeypatch.setattr(models, "FOREST_TREES", 5)
    monkeypatch.setattr(models.forest, "__defaults__", (5, 42, 8, "features"))


def forecasts(spark, feed, folder):
    feed.write.parquet(f"{folder}/match_records.parquet")
    return {(r.year, r.team): (r.probability_finalist, r["rank"], r.is_finalist) for r in q.finalist_forecast_backtest(spark, str(folder)).collect()}


def test_later_matches_never_change_a_forecast(spark, few_trees, odd_dir, tmp_path):
    feed = spark.read.parquet(f"{odd_dir}/match_records.parquet")
    before = forecasts(spark, feed, tmp_path / "a")
    changed = feed.withColumns({"home_team_goals": F.when(F.col("year") >= 2018, F.lit(9)).otherwise(F.col("home_team_goals")),
                                "stage": F.when(F.col("year") >= 2018, F.lit("final")).otherwise(F.col("stage"))})
    after = forecasts(spark, changed, tmp_path / "b")
    early = {k for k in before if k[0] <= 2018}
    assert early and {k: before[k][:2] for k in early} == {k: after[k][:2] for k in early}
    assert before != after and all(0 <= p <= 1 for p, _, _ in before.values())
    for year in {y for y, _ in before}:
        ranked = sorted((v[1], -v[0], team) for (y, team), v in before.items() if y == year)
        assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1)) and [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)
    assert forecasts(spark, feed.where("year > 2010").withColumn("stage", F.lit("Group A")), tmp_path / "c") == {}


def test_earlier_seasons_add_up(spark):
    rows = [(2000, "a", 1, 3, 2, 4), (2002, "a", 0, -1, 0, 1), (2001, "a", 0, 5, 1, 1), (2002, "b", 0, 1, 1, 1)]
    df = spark.createDataFrame(rows, "year int, team string, is_finalist int, goal_diff long, wins long, matches_played long")
    found = sorted(map(tuple, team_stats.with_earlier_seasons(df).collect()))
    assert found == [(2000, "a", 1, None, None, 0), (2001, "a", 0, 3, 0.5, 1), (2002, "a", 0, 8, 0.6, 2), (2002, "b", 0, None, None, 0)]


def test_test_rows_never_influence_the_forest(spark, few_trees):
    rng = random.Random(6)
    rows = [(2000, f"t{i}", rng.randrange(9), rng.random(), rng.randrange(5), float(rng.randrange(20)), rng.choice("ab"), int(rng.random() < 0.3)) for i in range(200)]
    df = spark.createDataFrame(rows, "year int, team string, goal_diff int, win_rate double, appearances int, players_listed double, confederation string, is_finalist int")
    test = prep.stratified_split(df, q.LABEL, q.TEST_SIZE, q.SPLIT_SEED).where("split = 'test'")
    seen = []
    for change in (lambda split: split, lambda split: split.withColumns({
            "players_listed": F.when(F.col("split") == "test", 1e6).otherwise(F.col("players_listed")),
            "confederation": F.when(F.col("split") == "test", "only here").otherwise(F.col("confederation"))})):
        original = prep.stratified_split
        try:
            prep.stratified_split = lambda *args: change(original(*args))
            model = q.forest_on_training_rows(df)
        finally:
            prep.stratified_split = original
        seen.append({r.feature: r.importance for r in models.importances(spark, model, df).collect()})
    assert test.count() == 40 and seen[0] == seen[1] and set(seen[0]) == {*q.NUMERIC, "confederation_a", "confederation_b"}


def plain_drift(a, b):
    """Distance of two lists of numbers, or of categories."""
    if not a or not b:
        return None
    if isinstance(a[0], str):
        return sum(abs(a.count(c) / len(a) - b.count(c) / len(b)) for c in {*a, *b}) / 2
    return max(abs(np.mean(np.array(a) <= v) - np.mean(np.array(b) <= v)) for v in {*a, *b})


def test_drift_matches_a_plain_comparison(spark):
    rng = random.Random(7)
    odd = [None, math.nan, math.inf]
    side = lambda n, shift: [(rng.choice([rng.gauss(shift, 1), float(rng.randrange(3)), *odd]), rng.randrange(5) + shift, None, rng.choice(["x", "X ", "OTHER", None][shift:])) for _ in range(n)]
    schema = "v double, w int, gone double, c string"
    tables = side(300, 0), side(200, 1)
    for a, b in (tables, tables[::-1], (tables[0], [])):
        found = {r.feature: tuple(r[1:]) for r in feature_drift(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), ["v", "w", "gone"], "c").collect()}
        for i, name in enumerate(["v", "w", "gone", "c"]):
            x, y = ([r[i] for r in rows if r[i] is not None and (isinstance(r[i], str) or math.isfinite(r[i]))] for rows in (a, b))
            expected = (len(x), len(y), 1 - len(y) / len(b) if b else None, plain_drift(x, y))
            assert found[name] == pytest.approx(expected), name


def test_drift_of_the_candidates(spark, tables_dir):
    found = q.candidate_feature_drift(spark, tables_dir).collect()
    assert {r.feature for r in found} == {*q.NUMERIC, q.CATEGORICAL}
    assert all(0 <= r.distance <= 1 and 0 <= r.missing_share <= 1 for r in found)


def test_forecast_is_compared_within_cohorts(spark):
    rng = random.Random(9)
    # Made-up cohorts and reports: a corrected final, padded names, a missing finalist, one who was no candidate and a cohort without a report.
    reports = [(1, 2023, "a", "b", 1), (1, 2023, " A\t", "c", 2), (1, 2023, " A\t", "c", 2), (2, 2023, "b", None, 1), (3, 2024, "x", "y", 1), (4, 2023, "D", "e", 1)]
    rows = [(c, t, rng.choice([None, math.nan, math.inf, 0.5, 0.25, -1.0]), rng.choice([0.1, 0.2, 0.3])) for c in range(1, 6) for t in "abcde"]
    finals = spark.createDataFrame(reports, "cohort_id long, year int, home_team string, away_team string, reported_at int")
    outcomes = q.forecast_outcomes(spark.createDataFrame(rows, "cohort_id long, team string, win_rate double, probability_finalist double"), finals)
    found = {r.year: tuple(r)[1:] for r in q.evaluate_forecast(outcomes).collect()}
    finalists = {1: "ac", 2: "b", 3: "", 4: "de"}

    def auc(score):
        pairs = [(score(x), score(y)) for x in rows for y in rows if x[0] == y[0] in (1, 2, 4) and x[1] in finalists[x[0]] and y[1] not in finalists[y[0]]]
        return pytest.approx(sum((x > y) + (x == y) / 2 for x, y in pairs) / len(pairs))

    assert found == {2023: (3, 15, 5, auc(lambda r: r[3]), auc(lambda r: r[2] if r[2] is not None and math.isfinite(r[2]) else -math.inf)), 2024: (1, 5, 0, None, None)}


def plain_auc(rows, year, c):
    """ROC AUC of ``year`` under a logistic regression on the other years, by Newton's method on the whole matrix."""
    fitted, scored = [r for r in rows if r[0] != year], [r for r in rows if r[0] == year]
    known = np.array([[math.nan if v is None else v for v in r[2:6]] for r in fitted], float)
    medians = np.nanmedian(known, axis=0)
    filled = np.where(np.isnan(known), medians, known)
    categories = sorted({r[6] for r in fitted})

    def matrix(part):
        numbers = np.array([[m if v is None else v for v, m in zip(r[2:6], medians)] for r in part], float)
        return np.hstack([(numbers - filled.mean(0)) / filled.std(0), [[float(r[6] == k) for k in categories] for r in part], np.ones((len(part), 1))])

    x, y = matrix(fitted), np.array([r[7] for r in fitted])
    weight = len(y) / 2 / np.where(y == 1, y.sum(), len(y) - y.sum())
    w, bend = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (c * weight * p * (1 - p))[:, None]).T @ x + bend, x.T @ (c * weight * (p - y)) + bend @ w)
    scores = matrix(scored) @ w
    pairs = [(a, b) for a, r in zip(scores, scored) for b, q in zip(scores, scored) if r[7] > q[7]]
    return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)


def test_penalties_are_compared_on_unseen_years(spark):
    rng = random.Random(10)
    rows = []
    for i in range(240):
        year, skill = 2000 + i % 4, rng.gauss(0, 1)
        rows.append((year, f"t{i}", int(skill * 5), rng.random(), rng.randrange(9), rng.choice([None, 20.0 + skill + rng.gauss(0, 1)]), rng.choice("ab" if year < 2003 else "abz"), int(year < 2003 and skill + rng.gauss(0, 1) > 1)))
    rows[3] = (*rows[3][:7], 1)
    schema = "year int, team string, goal_diff int, win_rate double, appearances int, players_listed double, confederation string, is_finalist int"
    df = spark.createDataFrame([*rows, (2010, "alone", 0, 0.5, 1, 20.0, "a", 0)], schema)
    rows.append((2010, "alone", 0, 0.5, 1, 20.0, "a", 0))
    found = {(r.c, r.year): r for r in q.compare_penalties(df).collect()}
    assert set(found) == {(c, y) for c in q.PENALTIES for y in range(2000, 2004)}
    assert all(r.n_rows == 60 and r.roc_auc == pytest.approx(plain_auc(rows, y, c), rel=0.01) for (c, y), r in found.items())
    means = {c: math.fsum(r.roc_auc for (k, _), r in found.items() if k == c) for c in q.PENALTIES}
    assert {c for (c, _), r in found.items() if r.chosen} == {min(c for c in means if means[c] == max(means.values()))}
    assert q.compare_penalties(df.where("year = 2000")).count() == 0


def test_passes_do_not_grow_with_the_fits(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(2000 + i % 12, f"t{i}", rng.randrange(-9, 9), rng.random(), rng.randrange(9), 20.0, rng.choice("ab"), int(rng.random() < 0.3)) for i in range(600)]
    df = spark.createDataFrame(rows, "year int, team string, goal_diff int, win_rate double, appearances int, players_listed double, confederation string, is_finalist int")
    monkeypatch.setattr("tabspark.operators.penalties.MAX_PASSES", 12)
    monkeypatch.setattr(models.LogisticRegression, "fit", None)
    assert q.compare_penalties(df).count() == 12 * len(q.PENALTIES)
