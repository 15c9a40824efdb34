"""Classification metrics as grouped aggregations.

Threshold metrics are one conditional aggregation. ROC AUC and the ROC curve
first reduce the rows to one row per (group, distinct score) with positive and
negative counts; the ordered passes then run over those distinct scores only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.operators.running import in_ranges, running_sums


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(df: DataFrame, label: str, pred: str, by=None) -> DataFrame:
    """n_rows, accuracy, and precision, recall and F1 of class 1 per ``by``.

    Each of precision, recall and F1 is 0 when its denominator is 0.
    """
    keys = _keys(by)
    y, p = F.col(label), F.col(pred)
    counts = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y == p).alias("_correct"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"),
    )
    precision = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return (counts
            .withColumn("accuracy", _ratio(F.col("_correct"), F.col("n_rows")))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
            .select(*keys, "n_rows", "accuracy", "precision", "recall", "f1"))


def confusion_matrix(df: DataFrame, label: str, pred: str, by=None) -> DataFrame:
    """Rows per (by, actual, predicted) for labels 0/1, zero cells included.

    The 2 x 2 grid is generated per group with ``explode``, then the counts are
    left-joined onto it.
    """
    keys = _keys(by)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"))
                      for a in (0, 1) for b in (0, 1)])
    grid = df.select(*keys).distinct().select(*keys, F.inline(cells))
    counts = (df.select(*keys, F.col(label).cast("int").alias("actual"),
                        F.col(pred).cast("int").alias("predicted"))
              .groupBy(*keys, "actual", "predicted").agg(F.count(F.lit(1)).alias("n")))
    return (grid.join(counts, [*keys, "actual", "predicted"], "left")
            .select(*keys, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def score_counts(df: DataFrame, label: str, score: str, by=None) -> DataFrame:
    """Positives and negatives per (by, distinct non-null score)."""
    keys = _keys(by)
    return (df.where(F.col(score).isNotNull())
            .groupBy(*keys, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def roc_auc(df: DataFrame, label: str, score: str, by=None) -> DataFrame:
    """Exact ROC AUC per ``by``: n_pos, n_neg, roc_auc (tied scores count one half).

    AUC = sum over distinct scores of pos * (negatives scoring lower + neg / 2),
    divided by P * N; NULL when either class is absent.
    """
    keys = _keys(by)
    points = running_sums(in_ranges(score_counts(df, label, score, by), keys, ["score"]), keys, ["score"], ["neg"])
    agg = points.groupBy(*keys).agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_pairs"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_pairs") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*keys, "n_pos", "n_neg", auc.alias("roc_auc"))


def roc_curve(df: DataFrame, label: str, score: str, by=None,
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per ``by``: point_no, threshold, fpr, tpr.

    One point per distinct score from high to low (fp and tp count rows scoring
    at least the threshold), thinned by dropping inner points whose fp and tp
    steps before and after are equal, then (0, 0) with a NULL threshold first.
    Groups without both classes give no rows.
    """
    keys = _keys(by)
    counts = score_counts(df, label, score, by).where(F.col("pos") + F.col("neg") > 0)
    ranged = in_ranges(counts, keys, ["score"])
    points = running_sums(ranged, keys, ["score"], ["pos", "neg"]).where((F.col("pos_all") > 0) & (F.col("neg_all") > 0))
    tp, fp = F.col("pos_all") - F.col("pos_below"), F.col("neg_all") - F.col("neg_below")
    # A point's step is its own counts, the step after it those of the next lower score.
    highest = (tp == F.col("pos")) & (fp == F.col("neg"))
    straight = ~highest & F.coalesce(F.col("_lower") == F.struct("pos", "neg"), F.lit(False))
    kept = F.lit(1) if not drop_intermediate else F.when(straight, 0).otherwise(1)
    points = points.select(*keys, "score", "_range", (tp / F.col("pos_all")).alias("tpr"), (fp / F.col("neg_all")).alias("fpr"), kept.alias("kept"))
    numbered = running_sums(points, keys, ["score"], ["kept"]).where("kept = 1").select(
        *keys, (F.col("kept_all") - F.col("kept_below")).cast("int").alias("point_no"), F.col("score").alias("threshold"), "fpr", "tpr")
    origin = numbered.where("point_no = 1").select(
        *keys, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(numbered)
