"""Modeling jobs: SQL checks, the exact split, a Newton solve of the logistic
optimum, forest invariants and a reloaded model scoring identically."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tabspark.operators import metrics, models, prep
from tabspark.plans.modeling import queries as q

SQL_JOBS = [
    "train_median_imputer",
    "train_standardizer",
    "confederation_one_hot",
    "feature_matrix",
    "balanced_class_weights",
    "classification_metrics_by_year",
    "confusion_matrix_by_year",
    "roc_auc_by_year",
    "roc_curve_points",
]


def test_quotas_follow_largest_remainder():
    assert prep._quotas({0: 121, 1: 40}, 0.2) == {0: 25, 1: 8}
    assert sum(prep._quotas({0: 5, 1: 5, 2: 1}, 0.2).values()) == 3


def test_split_is_exact_and_ignores_partitioning(spark):
    rows = [(i, f"t{i % 37}", 1 if i % 4 == 0 else 0) for i in range(161)]
    rows += [(5, "t5", 0)] * 3  # repeated rows count separately
    df = spark.createDataFrame(rows, "year int, team string, is_finalist int")
    a = prep.stratified_split(df.repartition(1), "is_finalist")
    b = prep.stratified_split(df.repartition(5), "is_finalist")
    ca = sorted(tuple(r) for r in a.collect())
    assert ca == sorted(tuple(r) for r in b.collect())
    n = len(rows)
    test = [r for r in ca if r[3] == "test"]
    assert len(ca) == n and len(test) == math.ceil(0.2 * n)
    n1 = sum(1 for r in rows if r[2] == 1)
    assert sum(1 for r in test if r[2] == 1) in (math.floor(len(test) * n1 / n), math.floor(len(test) * n1 / n) + 1)


def test_split_takes_part_of_a_large_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(prep, "COPIES_AT_ONCE", 7)
    df = spark.createDataFrame([(1, 0)] * 100 + [(i, 1) for i in range(10)] + [(3, None)] * 5, "x int, y int")
    got = {(r.y, r.split): r["count"] for r in prep.stratified_split(df, "y").groupBy("y", "split").count().collect()}
    assert got == {(0, "test"): 20, (0, "train"): 80, (1, "test"): 2, (1, "train"): 8, (None, "test"): 1, (None, "train"): 4}


def test_curve_and_area_agree_over_many_ranges(spark):
    rng = np.random.default_rng(4)
    rows = [(None if i % 5 == 0 else i % 5, int(y), float(s)) for i, (y, s) in enumerate(zip(rng.integers(0, 2, 3000), rng.integers(0, 500, 3000)))]
    df = spark.createDataFrame(rows, "g int, y int, s double")
    area = {r.g: r.roc_auc for r in metrics.roc_auc(df, "y", "s", "g").collect()}
    assert len(area) == 5
    for thin in (True, False):
        curve = metrics.roc_curve(df, "y", "s", "g", drop_intermediate=thin).toPandas()
        for group, points in curve.groupby("g", dropna=False):
            points = points.sort_values("point_no")
            assert list(points.point_no) == list(range(len(points)))
            assert points.threshold.iloc[1:].is_monotonic_decreasing and points.tpr.iloc[-1] == points.fpr.iloc[-1] == 1
            assert np.trapezoid(points.tpr, points.fpr) == pytest.approx(area[None if math.isnan(group) else group])


def test_match_winner_predictions(spark, tables_dir):
    got = q.match_winner_predictions(spark, tables_dir).toPandas()
    assert len(got) and got.match_id.is_unique and got[["prob_home", "prob_away"]].stack().between(0, 1).sum() == 2 * len(got)
    assert (got.predicted_winner == got.home_team.where(got.prob_home > got.prob_away, got.away_team)).all()
    assert got.correct.isna().equals(got.winner.isna())


def test_split_job_counts(spark, tables_dir):
    split = q.stratified_holdout_split(spark, tables_dir).toPandas()
    n = len(split)
    t = math.ceil(0.2 * n)
    assert (split.split == "test").sum() == t
    counts = split.groupby("is_finalist").size().to_dict()
    quotas = prep._quotas(counts, 0.2)
    got = split[split.split == "test"].groupby("is_finalist").size().to_dict()
    assert got == {k: v for k, v in quotas.items() if v}


def _newton(x, y, w):
    """Minimise 1/2 |beta|^2 + sum w log(1 + exp(-s (x beta + b))) by Newton steps."""
    xa = np.hstack([np.ones((x.shape[0], 1)), x])
    theta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = xa.T @ (w * (p - y)) + pen @ theta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


def test_logistic_fit_matches_newton_optimum(spark, tiny_dir):
    fm = q.feature_matrix(spark, tiny_dir).toPandas()
    x = np.array(fm.features.tolist())
    y = fm.is_finalist.to_numpy(dtype=float)
    counts = {c: (y == c).sum() for c in (0.0, 1.0)}
    w = np.array([len(y) / (2 * counts[v]) for v in y])
    want = _newton(x, y, w)
    got = q.finalist_logistic_fit(spark, tiny_dir).toPandas()
    assert got.term.iloc[0] == "intercept"
    for have, expect in zip(got.coefficient, want):
        assert abs(have - expect) <= max(1e-4, 1e-3 * abs(expect)), (have, expect)


def test_importances_are_named_and_sum_to_one(spark, tiny_dir):
    imp = q.forest_feature_importances(spark, tiny_dir).toPandas()
    names = [r.column_name for r in q.confederation_one_hot(spark, tiny_dir).collect()]
    kept = [r.feature for r in q.train_median_imputer(spark, tiny_dir).collect()]
    assert sorted(imp.feature) == sorted(kept + names)
    assert (imp.importance >= 0).all() and abs(imp.importance.sum() - 1) < 1e-9
    assert list(imp.importance) == sorted(imp.importance, reverse=True)


def test_holdout_and_comparison_agree(spark, tiny_dir):
    pred = q.holdout_predictions(spark, tiny_dir)
    split = q.stratified_holdout_split(spark, tiny_dir).where(F.col("split") == "test").toPandas()
    pdf = pred.toPandas()
    assert len(pdf) == len(split)
    assert pdf.y_true.value_counts().to_dict() == split.is_finalist.value_counts().to_dict()
    for m in ("logreg", "rf"):
        assert pdf[f"prob_{m}"].between(0, 1).all()
        assert ((pdf[f"prob_{m}"] > 0.5).astype(int) == pdf[f"pred_{m}"]).all()
    comp = {r.model: r for r in q.model_comparison(spark, tiny_dir).collect()}
    assert set(comp) == {"LogisticRegression", "RandomForest"}
    again = {r.model: r for r in q.compare_models(pred).collect()}
    for name, row in comp.items():
        for col in ("accuracy", "precision", "recall", "f1", "roc_auc"):
            assert 0 <= row[col] <= 1
            assert abs(row[col] - again[name][col]) < 1e-12


def test_reloaded_model_scores_identically(spark, tiny_dir, tmp_path):
    rows = q.modeling_rows(spark, tiny_dir)
    p = prep.fit_preprocessor(rows, q.NUMERIC, q.CATEGORICAL)
    model = q.fit_forest(rows, p)
    path = str(tmp_path / "forest")
    models.save_model(model, path)
    a = models.score(model, rows, "p").orderBy("year", "team", "p").collect()
    b = models.score(models.load_model(path), rows, "p").orderBy("year", "team", "p").collect()
    assert a == b


def test_ranking_is_complete(spark, tiny_dir):
    ranked = q.candidate_finalist_ranking(spark, tiny_dir).toPandas()
    cands = spark.read.parquet(f"{tiny_dir}/finalist_candidates.parquet").distinct().count()
    assert len(ranked) == cands
    assert ranked.probability_finalist.between(0, 1).all()
    for _, grp in ranked.groupby("cohort_id"):
        assert sorted(grp["rank"]) == list(range(1, len(grp) + 1))


def test_auc_equals_pair_counting(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), int(l), float(s)) for g, l, s in
            zip(rng.integers(0, 3, 300), rng.integers(0, 2, 300), rng.choice([0.1, 0.2, 0.5, 0.9], 300))]
    df = spark.createDataFrame(rows, "g int, label int, score double")
    got = {r.g: r.roc_auc for r in metrics.roc_auc(df, "label", "score", "g").collect()}
    for g in range(3):
        pos = [s for gg, l, s in rows if gg == g and l == 1]
        neg = [s for gg, l, s in rows if gg == g and l == 0]
        pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert abs(got[g] - pairs / (len(pos) * len(neg))) < 1e-12


def test_auc_is_exact_with_many_distinct_scores(spark):
    df = spark.range(100_000).selectExpr("id", "(xxhash64(id) & 1048575) / 1048576D + id * 1e-12 AS score",
                                         "CAST((xxhash64(id, 1) & 1023) / 1024D < (xxhash64(id) & 1048575) / 1048576D AS INT) AS label")
    rows = df.orderBy("score").toPandas()
    n_pos = int(rows.label.sum())
    ranks = (rows.index.to_numpy() + 1)[rows.label == 1].sum()
    want = (ranks - n_pos * (n_pos + 1) / 2) / (n_pos * (len(rows) - n_pos))
    for _ in range(2):
        assert abs(metrics.roc_auc(df, "label", "score").first().roc_auc - want) < 1e-12


def test_category_may_hold_a_dot(spark):
    rows = [(float(i), "A.B" if i % 3 else "C`D %", i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "x double, c string, y int").withColumn("w", F.lit(1.0))
    p = prep.fit_preprocessor(df, ["x"], "c")
    model = Pipeline(stages=[*p.stages(), models.logistic("y", "w", 20.0)]).fit(df)
    assert models.feature_names(model, df) == ["x", "c_A.B", "c_C`D %"]


def test_one_hot_columns_of_many_categories(spark):
    df = spark.range(100_000).select(F.sha2(F.col("id").cast("string"), 256).alias("c")).unionByName(spark.createDataFrame([(None,), ("é",), ("é",)], "c string"))
    found = prep.one_hot_columns(df, "c").orderBy("position").toPandas()
    assert list(found.position) == list(range(100_002)) and found.category.is_monotonic_increasing
    assert found.category.iloc[0] < "UNKNOWN" < found.category.iloc[-1] == "é" and found.column_name.iloc[-1] == "c_é"


def test_small_training_tables_take_few_tasks(spark):
    assert models.stable_order(spark.range(30_000)).rdd.getNumPartitions() == 2
