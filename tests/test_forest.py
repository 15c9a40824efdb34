"""Forests whose nodes are split over several tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabspark.operators import forest


@pytest.fixture
def rows(spark):
    """Label 1 where ``a`` and ``b`` lie on the same side of a half, save for a tenth of the rows; ``c`` says nothing."""
    bits = [((F.xxhash64(F.lit(i), "id") / 2.0 ** 64) + 0.5).alias(c) for i, c in enumerate("abc")]
    df = spark.range(6000).select("id", *bits).withColumn("y", (((F.col("a") > 0.5) == (F.col("b") > 0.5)) != (F.pmod(F.xxhash64("id"), F.lit(10)) == 0)).cast("int"))
    return VectorAssembler(inputCols=list("abc"), outputCol="x").transform(df.withColumn("w", F.lit(1.0)))


@pytest.mark.parametrize("node_cells", [300, 10_000])
def test_forest_learns_whatever_a_task_may_hold(spark, rows, monkeypatch, tmp_path, node_cells):
    monkeypatch.setattr(forest, "NODE_CELLS", node_cells)
    train, test = rows.where("id % 3 > 0"), rows.where("id % 3 = 0")
    model = forest.Forest("x", "y", "w", 20, 42, 30, 64).fit(train)
    split = {(r.tree, r.node) for r in model.nodes(spark).where("child IS NULL").collect()}
    assert {t for t, node in split if node == 1} == (set(range(20)) if node_cells == 300 else set())
    found = model.transform(test).select("id", "y", F.col("probability").cast("string").alias("p")).orderBy("id").toPandas()
    chance = found.p.str.strip("[]").str.split(",").str[1].astype(float)
    assert len(found) == 2000 and ((chance > 0.5) == (found.y == 1)).mean() > 0.8
    assert abs(chance.mean() - found.y.mean()) < 0.05
    summary = model.summary(spark).toPandas()
    assert len(summary) == 20 and summary.depth.max() <= 30 and summary.num_nodes.min() > 300
    shares = model.importances(spark)
    assert sum(shares) == pytest.approx(1) and min(shares[:2]) > shares[2]
    model.save(str(tmp_path / "model"))
    again = forest.Forest("x", "y", "w", 20, 42, 30, 64).fit(train)
    for other in (forest.ForestModel.load(str(tmp_path / "model")), again):
        assert other.transform(test).select("id", "y", F.col("probability").cast("string").alias("p")).orderBy("id").toPandas().equals(found)


def test_trees_end_in_pure_leaves():
    x = np.array([[i, j] for i in range(8) for j in range(8)], np.uint8)
    n = np.array([[3, 0] if (i * j) % 3 else [0, 2] for i, j in x.tolist()])
    (feature, cut, child, chance), gains, depth = forest.grow(x, n, np.array([1.0, 2.0]), [8, 8], 30, np.random.default_rng(1))
    nodes = [(1, *(part.tobytes() for part in (feature, cut, child, chance)))]
    assert forest.chances(x, nodes).tolist() == (n[:, 1] > 0).astype(float).tolist()
    a, b = 3.0 * (n[:, 0] > 0).sum(), 4.0 * (n[:, 1] > 0).sum()
    assert gains.sum() == pytest.approx(2 * a * b / (a + b)) and depth < 30


def test_frequent_values_leave_bounds_for_others(spark):
    df = VectorAssembler(inputCols=["v", "k"], outputCol="x").transform(
        spark.range(4000).select(F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("id") / 1.0).alias("v"), (F.col("id") % 3 / 1.0).alias("k")))
    v, k = forest.cut_points(df, "x", 64)
    assert k == [0.5, 1.5] and 40 < len(v) < 64 and v == sorted(v)


def test_counted_rows_have_the_bounds_of_repeated_ones(spark):
    df = VectorAssembler(inputCols=["v", "k"], outputCol="x").transform(
        spark.range(900).select((F.col("id") % 300 / 1.0).alias("v"), (F.col("id") % 3 / 1.0).alias("k"), (F.col("id") % 7 + 1).alias("n")))
    repeated = df.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    found = forest.cut_points(df, "x", 16, "n")
    assert found == forest.cut_points(repeated, "x", 16) and len(found[0]) > 12
    values = np.repeat(*(df.select("v", "n").orderBy("v").toPandas()[c] for c in "vn"))
    assert set(np.quantile(values, [i / 16 for i in range(2, 16, 2)]).round(9)) <= set(np.round(found[0], 9))


def test_values_on_a_bound_lie_below_it(spark):
    df = VectorAssembler(inputCols=["v", "k"], outputCol="x").transform(spark.createDataFrame([(0.4, 1.0), (0.5, 1.0), (0.6, 1.0), (7.0, 1.0)], "v double, k double"))
    assert [tuple(r.cell) for r in forest.with_cells(df, "x", [[0.5, 0.6], []], "cell").collect()] == [(0, 0), (0, 0), (1, 0), (2, 0)]
