"""Finalist-label models trained on the team-season modeling table.

The modeling table (see :mod:`tabspark.plans.seasons.queries`) is written once
per run and read back, so every fit and evaluation starts from a stored table
rather than re-running the feature pipeline. The model sees four numeric
features (goal difference, win rate, appearances, squad size) and the one-hot
confederation.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabspark.functions.numbers import finite_or_null
from tabspark.functions.text import strip_all
from tabspark.operators import metrics, models, prep, team_stats
from tabspark.operators.drift import feature_drift
from tabspark.operators.penalties import Fold, HeldOutFits
from tabspark.operators.versions import latest_version
from tabspark.plans.common import materialize, new_version, output_path, publish
from tabspark.plans.matches.queries import current_matches
from tabspark.plans.seasons.queries import MODEL_YEARS, finalist_modeling_table
from tabspark.sources.tables import read_table

LABEL = "is_finalist"
NUMERIC = ["goal_diff", "win_rate", "appearances", "players_listed"]
CATEGORICAL = "confederation"
WEIGHT = "class_weight"
SPLIT_SEED = 42
TEST_SIZE = 0.2
THRESHOLD = 0.5
MODEL_NAMES = {"LogisticRegression": "logreg", "RandomForest": "rf"}


def modeling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored modeling table for ``tables_dir`` (built and written first)."""
    return finalist_modeling_table(spark, tables_dir)


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.stratified_split(modeling_rows(spark, tables_dir), LABEL, TEST_SIZE, SPLIT_SEED)


def weighted(df: DataFrame) -> DataFrame:
    """Add the class-balanced weight of every row (class counts fitted on ``df``)."""
    return df.withColumn(WEIGHT, prep.weight_expr(df, LABEL))


# ---------------------------------------------------------------- split and preprocessing

def stratified_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).select("year", "team", LABEL, "split")


def _whole_table_prep(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, prep.Preprocessor]:
    rows = modeling_rows(spark, tables_dir)
    return rows, prep.fit_preprocessor(rows, NUMERIC, CATEGORICAL)


def train_median_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _whole_table_prep(spark, tables_dir)
    return spark.createDataFrame(p.median_rows(), "feature string, median double")


def train_standardizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _whole_table_prep(spark, tables_dir)
    return spark.createDataFrame(p.scaler_rows(), "feature string, mean double, scale double")


def confederation_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.one_hot_columns(modeling_rows(spark, tables_dir), CATEGORICAL)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, p = _whole_table_prep(spark, tables_dir)
    return p.feature_array(rows).select("year", "team", LABEL, "features")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.class_weights(modeling_rows(spark, tables_dir), LABEL)


# ---------------------------------------------------------------- fits

def fit_logistic(train: DataFrame, p: prep.Preprocessor, c: float = models.LOGISTIC_C) -> PipelineModel:
    train = weighted(train)
    total = train.agg(F.sum(WEIGHT)).first()[0]
    return models.fit_pipeline(models.stable_order(train), p, models.logistic(LABEL, WEIGHT, total, c))


def fit_forest(train: DataFrame, p: prep.Preprocessor) -> PipelineModel:
    return models.fit_pipeline(weighted(train), p, models.forest(LABEL, WEIGHT))


def finalist_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression on every modeling row."""
    rows, p = _whole_table_prep(spark, tables_dir)
    model = fit_logistic(rows, p)
    return models.coefficients(spark, model, rows)


def _forest_on_training_split(spark: SparkSession, tables_dir: str):
    """The forest and its preprocessing, both fitted on the training split only, and all modeling rows."""
    rows = modeling_rows(spark, tables_dir)
    return forest_on_training_rows(rows), rows


def forest_on_training_rows(rows: DataFrame) -> PipelineModel:
    split = materialize(prep.stratified_split(rows, LABEL, TEST_SIZE, SPLIT_SEED))
    train = split.where(F.col("split") == "train").drop("split")
    return fit_forest(train, prep.fit_preprocessor(train, NUMERIC, CATEGORICAL))


def finalist_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest, save it with its preprocessing and summarise its trees."""
    model, _ = _forest_on_training_split(spark, tables_dir)
    models.save_model(model, new_version(output_path(spark, "finalist_forest", tables_dir)))
    return model.stages[-1].summary(spark).withColumn("weight", F.lit(1.0))


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the forest, written sorted by importance."""
    model, rows = _forest_on_training_split(spark, tables_dir)
    imp = models.importances(spark, model, rows)
    return publish(imp.coalesce(1).orderBy(F.col("importance").desc(), "feature"),
                   output_path(spark, "forest_feature_importances", tables_dir))


# ---------------------------------------------------------------- comparison on the holdout

def _train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both models on the training split (preprocessing fitted on training rows
    only), save and reload them, and return the test rows with every model's
    probability and predicted class."""
    split = materialize(split_rows(spark, tables_dir))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    p = prep.fit_preprocessor(train, NUMERIC, CATEGORICAL)
    scored = test
    for name, short in MODEL_NAMES.items():
        fitted = fit_logistic(train, p) if short == "logreg" else fit_forest(train, p)
        path = new_version(output_path(spark, f"finalist_model_{short}", tables_dir))
        models.save_model(fitted, path)
        reloaded = models.load_model(path)
        scored = models.score(reloaded, scored, f"prob_{short}", f"pred_{short}")
    return scored


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _train_and_evaluate(spark, tables_dir).select(
        "year", "team", "goal_diff", "win_rate", "appearances", "players_listed", CATEGORICAL,
        F.col(LABEL).alias("y_true"), "pred_logreg", "prob_logreg", "pred_rf", "prob_rf")
    return publish(materialize(scored), output_path(spark, "holdout_predictions", tables_dir))


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with the true label and both models' probabilities and classes (written)."""
    return _holdout(spark, tables_dir)


def compare_models(predictions: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per model from holdout predictions."""
    long = None
    for name, short in MODEL_NAMES.items():
        part = predictions.select(F.lit(name).alias("model"), "y_true",
                                  F.col(f"pred_{short}").alias("pred"), F.col(f"prob_{short}").alias("prob"))
        long = part if long is None else long.unionByName(part)
    cls = metrics.classification_metrics(long, "y_true", "pred", "model")
    auc = metrics.roc_auc(long, "y_true", "prob", "model")
    return cls.join(auc, "model").select("model", "accuracy", "precision", "recall", "f1", "roc_auc")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and evaluate both classifiers; write and return the metrics table."""
    table = compare_models(_holdout(spark, tables_dir))
    return publish(table, output_path(spark, "model_comparison", tables_dir))


# ---------------------------------------------------------------- candidates and champion

def rank_candidates(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    """Score distinct candidates and rank them per cohort by probability, then team."""
    distinct = candidates.distinct()
    scored = models.score(model, distinct, "probability_finalist")
    w = Window.partitionBy("cohort_id").orderBy(F.col("probability_finalist").desc(), F.col("team"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def candidate_finalist_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every candidate with the fitted forest; write and return the ranked table."""
    model, _ = _forest_on_training_split(spark, tables_dir)
    ranked = rank_candidates(model, read_table(spark, tables_dir, "finalist_candidates")).select(
        "cohort_id", "team", "goal_diff", "win_rate", "appearances", "players_listed", CATEGORICAL,
        "probability_finalist", "rank")
    return publish(ranked, output_path(spark, "candidate_finalist_ranking", tables_dir))


def match_winner_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelier winner of every match played, by the two teams' finalist probabilities, beside the real one.

    Equal probabilities go to the away team. Repeated modeling rows of a team
    and year count as one, that of the least probability.
    """
    model, rows = _forest_on_training_split(spark, tables_dir)
    probability = materialize(models.score(model, rows, "prob").groupBy("year", "team").agg(F.min("prob").alias("prob")))
    played = team_stats.complete_matches(current_matches(spark, tables_dir, team_stats.STAT_COLUMNS)).where(F.col("year").between(*MODEL_YEARS))
    for side in ("home", "away"):
        name = f"{side}_team_name"
        played = played.join(probability.withColumnsRenamed({"team": name, "prob": f"prob_{side}"}), ["year", name], "left")
    home, away = F.col("home_team_name"), F.col("away_team_name")
    winner = team_stats.match_winner(home, away, F.col("home_team_goals"), F.col("away_team_goals"))
    return played.select(
        "match_id", "year", home.alias("home_team"), away.alias("away_team"), "prob_home", "prob_away",
        F.when(F.col("prob_home") > F.col("prob_away"), home).otherwise(away).alias("predicted_winner"), winner.alias("winner"),
    ).withColumn("correct", F.col("predicted_winner") == F.col("winner"))


# ---------------------------------------------------------------- choice of the penalty

PENALTIES = [0.01, 0.1, 1.0, 10.0, 100.0]
JOBS_AT_ONCE = 8


def held_out_year(rows: DataFrame, year: int) -> Fold:
    """Preprocessing and class weights for fits on all years but ``year``, which see these rows only."""
    others = rows.where(F.col("year") != year)
    p = prep.fit_preprocessor(others, NUMERIC)
    weights = {r[LABEL]: r.weight for r in prep.class_weights(others, LABEL).collect()}
    # A feature without values is always 0.
    fills, means, scales = (np.array([found.get(c, none) for c in NUMERIC]) for found, none in ((p.medians, 0.0), (p.means, 0.0), (p.scales, math.inf)))
    return Fold(year, fills, means, scales, np.array([weights[0], weights[1]]))


def score_unseen_years(rows: DataFrame, years: list[int]) -> DataFrame:
    """The rows of each of ``years`` scored by one logistic regression per penalty, fitted on all other years.

    Returns ``c``, ``year``, the label and ``score``.
    """
    category = F.coalesce(F.col(CATEGORICAL), F.lit(prep.UNKNOWN_CATEGORY))
    categories = sorted(r[0] for r in rows.select(category).distinct().collect())
    number = F.array_position(F.lit(categories), category) - 1
    with ThreadPool(JOBS_AT_ONCE) as pool:
        folds = pool.map(inheritable_thread_target(rows.sparkSession)(lambda y: held_out_year(rows, y)), years)
    points = materialize(models.stable_order(rows.select(
        F.col("year").alias("group"), F.col(LABEL).cast("int").alias("label"), number.cast("int").alias("category"), *(prep.finite_double(c).alias(c) for c in NUMERIC))))
    fits = HeldOutFits(folds, PENALTIES, NUMERIC, len(categories))
    fits.fit(points)
    return fits.scores(points).withColumnsRenamed({"group": "year", "label": LABEL})


def compare_penalties(rows: DataFrame) -> DataFrame:
    """ROC AUC of every penalty on every year, by models that haven't seen that year.

    ``chosen`` marks the penalty of the highest mean, the smallest ``c`` of equal ones. A year gives no
    rows if it, or all others together, lack one of the labels.
    """
    labels = {(r.year, r[LABEL]): r["count"] for r in rows.groupBy("year", LABEL).count().collect()}
    years = sorted({y for y, _ in labels})
    usable = [y for y in years if all((y, k) in labels and any((z, k) in labels for z in years if z != y) for k in (0, 1))]
    if not usable:
        return rows.sparkSession.createDataFrame([], "c double, year int, n_rows long, roc_auc double, chosen boolean")
    table = materialize(metrics.roc_auc(score_unseen_years(rows, usable), LABEL, "score", ["c", "year"]))
    found = table.select("c", "roc_auc").collect()      # one row per penalty and year
    best = max(PENALTIES, key=lambda c: (math.fsum(r.roc_auc for r in found if r.c == c), -c))
    return table.select("c", "year", (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "roc_auc", (F.col("c") == best).alias("chosen"))


def logistic_penalty_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the penalty of the finalist model by how well it ranks the teams of years it hasn't seen.

    Saves the model with that penalty, fitted on all rows, together with its preprocessing.
    """
    rows = modeling_rows(spark, tables_dir)
    table = compare_penalties(rows)
    chosen = table.where("chosen").first()
    if chosen:
        model = fit_logistic(rows, prep.fit_preprocessor(rows, NUMERIC, CATEGORICAL), chosen.c)
        models.save_model(model, new_version(output_path(spark, "finalist_model_chosen_penalty", tables_dir)))
    return table


# ---------------------------------------------------------------- forecasts and drift

FORECAST_FEATURES = ["goal_diff", "win_rate", "appearances"]
FORECAST_TRAINING, FORECAST_YEARS = (1998, 2014), (2015, 2022)


def finalist_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each later season's finalists from earlier seasons only, beside the actual finalists.

    Writes the forecasts, their ROC AUC per year and the fitted model. Without both labels in the training years there are no forecasts.
    """
    current = current_matches(spark, tables_dir, team_stats.STAT_COLUMNS + ["stage"])
    labelled = team_stats.labelled_season_stats(current, team_stats.is_final_stage(F.col("stage")))
    rows = materialize(team_stats.with_earlier_seasons(labelled).where(F.col("year").between(FORECAST_TRAINING[0], FORECAST_YEARS[1])))
    train = materialize(rows.where(F.col("year").between(*FORECAST_TRAINING)).select("year", "team", LABEL, *FORECAST_FEATURES))
    later = rows.where(F.col("year").between(*FORECAST_YEARS))
    if train.select(LABEL).distinct().count() == 2:
        model = fit_forest(train, prep.fit_preprocessor(train, FORECAST_FEATURES))
        models.save_model(model, new_version(output_path(spark, "finalist_forecast_model", tables_dir)))
        scored = models.score(model, later, "probability_finalist")
    else:
        scored = later.withColumn("probability_finalist", F.lit(0.0)).limit(0)
    best_first = Window.partitionBy("year").orderBy(F.desc("probability_finalist"), "team")
    forecast = publish(
        scored.select("year", "team", "probability_finalist", F.row_number().over(best_first).cast("int").alias("rank"), F.col(LABEL).cast("int").alias(LABEL)),
        output_path(spark, "finalist_forecast_backtest", tables_dir))
    publish(metrics.roc_auc(forecast, LABEL, "probability_finalist", "year"), output_path(spark, "finalist_forecast_auc", tables_dir))
    return forecast


def forecast_outcomes(ranked: DataFrame, finals: DataFrame) -> DataFrame:
    """``ranked`` candidates of cohorts whose final is reported, with its ``year`` and ``is_finalist``.

    The latest report of a cohort's final counts. Names are compared without surrounding white space and case.
    """
    def plain(name: str) -> F.Column:
        return F.lower(strip_all(F.col(name)))

    latest = latest_version(finals, "cohort_id", "reported_at")
    played = latest.select("cohort_id", "year", F.array_compact(F.array(plain("home_team"), plain("away_team"))).alias("finalists"))
    return ranked.join(played, "cohort_id").withColumn(LABEL, F.array_contains("finalists", plain("team")).cast("int")).drop("finalists")


def evaluate_forecast(outcomes: DataFrame) -> DataFrame:
    """Per year, how often a finalist scores higher than another candidate of the same cohort, by model and by win rate."""
    sizes = outcomes.groupBy("year").agg(F.countDistinct("cohort_id").alias("n_cohorts"), F.count("*").alias("n_candidates"), F.sum(LABEL).alias("n_finalists"))
    # A missing win rate ranks below all numbers.
    scores = {"model_auc": F.col("probability_finalist"), "win_rate_auc": F.coalesce(finite_or_null(F.col("win_rate")), F.lit(float("-inf")))}
    for name, score in scores.items():
        cohorts = metrics.roc_auc(outcomes.withColumn("score", score), LABEL, "score", ["year", "cohort_id"])
        pairs = F.col("n_pos") * F.col("n_neg")
        pooled = cohorts.groupBy("year").agg(F.try_divide(F.sum(F.col("roc_auc") * pairs), F.sum(pairs)).alias(name))
        sizes = sizes.join(pooled, "year")
    return sizes


def candidate_forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast of the candidates against the finals played later, beside a plain order by win rate.

    Writes every counted candidate with its probability and outcome.
    """
    outcomes = forecast_outcomes(candidate_finalist_ranking(spark, tables_dir), read_table(spark, tables_dir, "cohort_finals"))
    return evaluate_forecast(publish(outcomes, output_path(spark, "candidate_forecast_outcomes", tables_dir)))


def candidate_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the candidates' features lie from those the finalist model is trained on."""
    candidates = read_table(spark, tables_dir, "finalist_candidates").distinct()
    return feature_drift(modeling_rows(spark, tables_dir), candidates, NUMERIC, CATEGORICAL)


# ---------------------------------------------------------------- win-rate score per season

def _win_rate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = modeling_rows(spark, tables_dir)
    return rows.select("year", F.col(LABEL).alias("label"), F.col("win_rate").alias("score"),
                       (F.col("win_rate") >= THRESHOLD).cast("int").alias("predicted"))


def classification_metrics_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_metrics(_win_rate_scores(spark, tables_dir), "label", "predicted", "year")


def confusion_matrix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_win_rate_scores(spark, tables_dir), "label", "predicted", "year")


def roc_auc_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(_win_rate_scores(spark, tables_dir), "label", "score", "year")


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_curve(_win_rate_scores(spark, tables_dir), "label", "score", "year")
