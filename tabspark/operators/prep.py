"""Model preparation: exact stratified split, fitted preprocessing and class weights.

Fitted statistics (medians, means, scales, categories, class counts) are the
only values brought to the driver. The preprocessing is expressed as a
``SQLTransformer`` holding those statistics as literals plus a
``VectorAssembler``, so it is saved and reloaded with the model as a stock
``PipelineModel``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabspark.functions.numbers import finite_or_null
from tabspark.operators.running import in_ranges, running_sums

UNKNOWN_CATEGORY = "UNKNOWN"
# Prefix of the preprocessed feature columns added next to the input columns.
FEATURE_PREFIX = "_f_"

# Bits of the row hash that name its bucket when the split looks for a class's boundary.
SPLIT_BUCKET_BITS = 20
COPIES_AT_ONCE = 100_000   # numbers of equal rows that are held at once


# ---------------------------------------------------------------- split

def _quotas(class_counts: dict, test_size: float) -> dict:
    """Test rows per class: floor shares of ceil(test_size * n), the remainder to
    the largest fractional parts (ties broken by class value)."""
    n = sum(class_counts.values())
    total = math.ceil(test_size * n - 1e-12)
    exact = {c: total * k / n for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    rest = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), str(c)))[:rest]:
        quota[c] += 1
    return quota


def _by_class(label: str, values: dict) -> Column:
    """The value of each row's class, NULL for a class without one."""
    found = F.lit(None)
    for c, value in values.items():
        found = F.when(F.col(label).eqNullSafe(F.lit(c)), value).otherwise(found)
    return found


def _edges(counts: DataFrame, label: str, value: str, quota: dict) -> dict:
    """Per class, the ``value`` at which its ``quota`` of rows is reached, and how many of that value's rows it takes."""
    earlier = Window.partitionBy(label).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    take = _by_class(label, quota) - F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    rows = counts.withColumn("_take", take).where((F.col("_take") > 0) & (F.col("_take") <= F.col("_n")))
    return {r[0]: (r[1], r[2]) for r in rows.select(label, value, "_take").collect()}


def stratified_split(df: DataFrame, label: str, test_size: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' or 'train' with exact, stratified test counts.

    Every row gets a 64-bit hash of ``seed`` and its values; within a class the
    rows with the smallest hashes are test rows, so the choice never depends on
    partitioning or row order. Counts per (class, hash bucket), then per hash
    of the bucket where a class's quota ends, give one boundary per class. The
    rows stay in place and are compared with it. Only rows on a boundary,
    which are copies of each other, are counted and written out anew, so that exactly the quota is taken.
    """
    cols = [F.col(c) for c in df.columns]
    hashed = (df.withColumn("_h", F.xxhash64(F.lit(seed), *cols))
              .withColumn("_b", F.shiftright("_h", 64 - SPLIT_BUCKET_BITS)))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    quota = _quotas({r[0]: r[1] for r in counts.groupBy(label).agg(F.sum("_n")).collect()}, test_size)
    buckets = _edges(counts, label, "_b", quota)
    in_bucket = hashed.where(F.col("_b") == _by_class(label, {c: b for c, (b, _) in buckets.items()}))
    hashes = _edges(in_bucket.groupBy(label, "_h").agg(F.count(F.lit(1)).alias("_n")), label, "_h",
                    {c: take for c, (_, take) in buckets.items()})

    edge = _by_class(label, {c: h for c, (h, _) in hashes.items()}).cast("long")
    test = F.lit("test")
    clear = hashed.where(~F.col("_h").eqNullSafe(edge)).withColumn(out, F.when(F.col("_h") < edge, test).otherwise("train"))
    earlier = Window.partitionBy(label).orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    take = _by_class(label, {c: take for c, (_, take) in hashes.items()}) - F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    copies = (
        hashed.where(F.col("_h") == edge).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_take", take)
        .withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_n"), F.lit(COPIES_AT_ONCE))))
        .withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_n"), F.col("_from") + COPIES_AT_ONCE - 1))))
        .withColumn(out, F.when(F.col("_copy") <= F.col("_take"), test).otherwise("train")))
    return clear.select(*df.columns, out).unionByName(copies.select(*df.columns, out))


# ---------------------------------------------------------------- preprocessing

def _lit_double(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _lit_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Preprocessor:
    """Fitted preprocessing: median fill and standard scaling of numerics, then
    one-hot encoding of one categorical column (sorted categories, none dropped,
    unseen values all zeros). Numerics whose training values were all missing
    are dropped."""

    numeric: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    categorical: str | None
    categories: list[str]
    dropped: list[str] = field(default_factory=list)

    def one_hot_names(self) -> list[str]:
        return [f"{self.categorical}_{v}" for v in self.categories]

    def feature_names(self) -> list[str]:
        return list(self.numeric) + self.one_hot_names()

    def columns(self) -> list[str]:
        """Names of the feature columns while features are assembled, without the dots that Spark takes for nesting."""
        return [FEATURE_PREFIX + quote(n, safe=" ").replace(".", "%2E") for n in self.feature_names()]

    def _numeric_sql(self, c: str) -> str:
        x = f"CAST({_ident(c)} AS DOUBLE)"
        finite = f"CASE WHEN isnan({x}) OR abs({x}) = double('infinity') THEN NULL ELSE {x} END"
        return (f"(coalesce({finite}, {_lit_double(self.medians[c])}) - {_lit_double(self.means[c])})"
                f" / {_lit_double(self.scales[c])}")

    def _category_sql(self) -> str:
        return f"coalesce({_ident(self.categorical)}, {_lit_string(UNKNOWN_CATEGORY)})"

    def statement(self) -> str:
        """SQL adding one column per feature to ``__THIS__``."""
        columns = self.columns()
        parts = [f"{self._numeric_sql(c)} AS {_ident(name)}" for c, name in zip(self.numeric, columns)]
        parts += [f"CASE WHEN {self._category_sql()} = {_lit_string(v)} THEN 1.0D ELSE 0.0D END AS {_ident(name)}"
                  for v, name in zip(self.categories, columns[len(self.numeric):])]
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def stages(self, output: str = "features") -> list[Transformer]:
        """Pipeline stages producing the feature vector ``output``.

        The vector's attributes carry the escaped feature names of
        :meth:`columns`, so a fitted model reports importances under recoverable names.
        """
        return [
            SQLTransformer(statement=self.statement()),
            VectorAssembler(inputCols=self.columns(),
                            outputCol=output, handleInvalid="error"),
        ]

    def feature_array(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add ``output`` as array<double> of the features, in feature order."""
        with_cols = SQLTransformer(statement=self.statement()).transform(df)
        names = self.columns()
        arr = F.array(*[F.col(_ident(n)) for n in names])
        return with_cols.withColumn(output, arr).drop(*names)

    def median_rows(self) -> list[tuple[str, float]]:
        return [(c, self.medians[c]) for c in self.numeric]

    def scaler_rows(self) -> list[tuple[str, float, float]]:
        return [(c, self.means[c], self.scales[c]) for c in self.numeric]


def finite_double(c: str) -> Column:
    return finite_or_null(F.col(c).cast("double"))


def fit_preprocessor(train: DataFrame, numeric: list[str], categorical: str | None = None) -> Preprocessor:
    """Fit medians, then mean and population standard deviation of the filled
    values, then the sorted categories if there is a categorical column, on ``train``: two aggregations and one
    distinct, each returning a handful of statistics."""
    med = train.agg(*[F.median(finite_double(c)).alias(c) for c in numeric]).first().asDict()
    kept = [c for c in numeric if med[c] is not None]
    dropped = [c for c in numeric if med[c] is None]
    filled = [F.coalesce(finite_double(c), F.lit(float(med[c]))) for c in kept]
    if kept:
        moments = train.agg(
            *[F.avg(x).alias(f"m_{c}") for c, x in zip(kept, filled)],
            *[F.stddev_pop(x).alias(f"s_{c}") for c, x in zip(kept, filled)],
        ).first().asDict()
    else:
        moments = {}
    means = {c: float(moments[f"m_{c}"]) for c in kept}
    scales = {c: (float(moments[f"s_{c}"]) if moments[f"s_{c}"] else 1.0) for c in kept}
    cats = [] if categorical is None else sorted(
        r[0] for r in train.select(F.coalesce(F.col(categorical), F.lit(UNKNOWN_CATEGORY)).alias("c"))
        .distinct().collect())
    return Preprocessor(kept, {c: float(med[c]) for c in kept}, means, scales, categorical, cats, dropped)


def one_hot_columns(train: DataFrame, categorical: str) -> DataFrame:
    """The one-hot columns of ``categorical``: ``category``, 0-based ``position`` by code point, and ``column_name``.

    The categories stay in a table however many there are, unlike those of a
    :class:`Preprocessor`, which a model keeps with it.
    """
    categories = train.select(F.coalesce(F.col(categorical), F.lit(UNKNOWN_CATEGORY)).alias("category")).distinct().withColumn("n", F.lit(1))
    numbered = running_sums(in_ranges(categories, [], ["category"]), [], ["category"], ["n"])
    return numbered.select("category", F.col("n_below").cast("int").alias("position"), F.concat(F.lit(f"{categorical}_"), "category").alias("column_name"))


# ---------------------------------------------------------------- class weights

def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label value: n_rows and weight = n / (k * n_rows), so classes weigh equally."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = Window.partitionBy()
    return counts.select(
        label, "n_rows",
        (F.sum("n_rows").over(total) / (F.count(F.lit(1)).over(total) * F.col("n_rows"))).alias("weight"))


def weight_expr(df: DataFrame, label: str) -> Column:
    """A column giving every row its class weight (class counts fitted on ``df``)."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    expr = None
    for c, m in counts.items():
        w = F.lit(n / (k * m))
        expr = F.when(F.col(label) == c, w) if expr is None else expr.when(F.col(label) == c, w)
    return expr
