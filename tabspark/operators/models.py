"""Classifier fitting, scoring, persistence and importances in MLlib pipelines.

Both classifiers train on the class-weighted rows through ``weightCol``. The
logistic regression solves the L2-penalised weighted log-loss with
``C = 1``: MLlib minimises the mean weighted loss plus ``regParam/2 * |beta|^2``,
so ``regParam = 1 / (C * sum of weights)`` gives the same optimum, with the
intercept unpenalised and features used as given (``standardization=False``).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.forest import Forest
from tabspark.operators.prep import FEATURE_PREFIX, Preprocessor

# Forest settings: 200 trees, seed 42, Gini impurity, bootstrap samples and the
# square root of the feature count tried per split. Trees grow until
# their leaves are pure or reach depth 30.
FOREST_TREES = 200
FOREST_SEED = 42
FOREST_MAX_DEPTH = 30
FOREST_MAX_BINS = 64
TASK_ROWS = 20_000    # training rows that a task holds, as long as there are shuffle partitions for more tasks
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 1000


def logistic(label: str, weight: str, total_weight: float, c: float = LOGISTIC_C,
             features: str = "features", tolerance: float = 1e-9) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features, labelCol=label, weightCol=weight,
        regParam=1.0 / (c * total_weight), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=LOGISTIC_MAX_ITER, tol=tolerance, family="binomial",
    )


def forest(label: str, weight: str, n_trees: int = FOREST_TREES, seed: int = FOREST_SEED,
           max_depth: int = FOREST_MAX_DEPTH, features: str = "features") -> Forest:
    return Forest(features, label, weight, n_trees, seed, max_depth, FOREST_MAX_BINS)


def stable_order(df: DataFrame) -> DataFrame:
    """Hash-partition ``df`` by all its columns and sort within partitions.

    Per-partition statistics depend on where and in which order rows sit; this
    makes them depend only on the rows, so a refit on the same rows gives the same model. A fit passes over the rows many times and
    spends its time on the processor, so even a small table is spread over tasks,
    which adaptive execution would put into one.
    """
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(most, df.count() // TASK_ROWS + 1)
    return df.repartition(tasks, *df.columns).sortWithinPartitions(*df.columns)


def fit_pipeline(train: DataFrame, prep: Preprocessor, estimator) -> PipelineModel:
    """Preprocessing stages plus ``estimator``, fitted on ``train``."""
    return Pipeline(stages=[*prep.stages(), estimator]).fit(train)


def positive_probability(scored: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = probability of class 1 from a scored DataFrame."""
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def score(model: PipelineModel, df: DataFrame, prob: str = "prob", pred: str | None = None,
          threshold: float = 0.5) -> DataFrame:
    """Score ``df`` with ``model``: keep its columns and add the class-1 probability
    ``prob`` (and ``pred`` = 1 when it exceeds ``threshold``)."""
    out = positive_probability(model.transform(df), prob).select(*df.columns, prob)
    if pred:
        out = out.withColumn(pred, (F.col(prob) > threshold).cast("int"))
    return out


def save_model(model: PipelineModel, path: str) -> None:
    """Persist the fitted preprocessing and classifier together, in the new folder ``path``."""
    model.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_names(model: PipelineModel, df: DataFrame, features: str = "features") -> list[str]:
    """Names of the feature vector's slots, read from its attribute metadata."""
    meta = model.transform(df.limit(0)).schema[features].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for kind in meta.values() for a in kind)
    return [unquote(name.removeprefix(FEATURE_PREFIX)) for _, name in slots]


def importances(spark: SparkSession, model: PipelineModel, df: DataFrame) -> DataFrame:
    """Impurity importances of a fitted forest pipeline, named, sorted descending."""
    names = feature_names(model, df)
    rows = list(zip(names, model.stages[-1].importances(spark)))
    return (spark.createDataFrame(rows, "feature string, importance double")
            .orderBy(F.col("importance").desc(), F.col("feature")))


def coefficients(spark: SparkSession, model: PipelineModel, df: DataFrame) -> DataFrame:
    """Intercept and named coefficients of a fitted logistic pipeline."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))]
    rows += [(n, float(v)) for n, v in zip(feature_names(model, df), lr.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "term string, coefficient double")
