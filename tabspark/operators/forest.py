"""A random forest for two classes that is fitted, kept and applied in tasks, however many nodes it has.

Deep trees have about as many nodes as there are different training rows, too many for one
process. So features are cut into bins, and rows equal in all bins, a cell, are counted per class. A
tree's bootstrap sample is drawn from these counts. Nodes of many cells are
split by histograms summed over all tasks, and each smaller node is grown to its end in one task.
The trees stay in a table.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabspark.operators.running import in_ranges, running_sums
from tabspark.session import fresh_path, shared_root
from tabspark.workers import ship_by_value

NODE_CELLS = 200_000    # cells of a node that one task grows to its end
SAMPLE_CELLS = 2_000    # cells of a task that draws samples
GROWN_CELLS = 50_000    # cells of all trees that a task grows, as long as there are trees for more tasks
TREES_AT_ONCE = 8       # trees that a task holds when it applies them
UNIT = 2 ** 40          # probabilities are summed as whole parts of this, in any order alike

TREES = ("tree int, node long, feature binary, cut binary, child binary, chance binary, gains array<double>, depth int")

ship_by_value(__name__)


# ---------------------------------------------------------------- cells

def cut_points(df: DataFrame, features: str, bins: int, rows: str | None = None) -> list[list[float]]:
    """Per feature, the bounds of at most ``bins`` bins: between all its values if there are so few.

    Otherwise they lie in turn at quantiles of the different values and of the rows, so that frequent values don't take most of the bounds.
    Column ``rows`` tells how many rows each row of ``df`` stands for. Only values beside a bound are brought here.
    """
    values = df.select(F.posexplode(vector_to_array(features)).alias("slot", "value"), (F.col(rows) if rows else F.lit(1)).alias("n"))
    counts = values.groupBy("slot", "value").agg(F.sum("n").alias("n"), F.lit(1).alias("one"))
    placed = running_sums(in_ranges(counts, ["slot"], ["value"]), ["slot"], ["value"], ["n", "one"])

    def beside(c: str) -> Column:
        """Whether a quantile lies between the row before this value's first and the one after its last."""
        def share(place: Column) -> Column:
            return F.floor(place * bins / (F.col(f"{c}_all") - 1))

        return share(F.col(f"{c}_below") + F.col(c)) > share(F.col(f"{c}_below") - 1)

    few = F.col("one_all") <= bins
    near = placed.where(F.when(few, True).otherwise(beside("n") | beside("one"))).select("slot", "value", "n_below", "n_all", "one_below", "one_all")
    slots = {}
    for r in sorted(near.collect()):
        slots.setdefault(r.slot, []).append(r)
    return [bounds(slots[s], bins) for s in sorted(slots)]


def bounds(near: list[Row], bins: int) -> list[float]:
    """The bounds of one feature from its values beside them, in order."""
    values, sizes = [r.value for r in near], near[0]
    if sizes.one_all <= bins:
        return [(a + b) / 2 for a, b in zip(values, values[1:])]
    found = set()
    for first, c in ((1, "one"), (2, "n")):
        below = [r[f"{c}_below"] for r in near]
        for i in range(first, bins, 2):
            place = (sizes[f"{c}_all"] - 1) * (i / bins)
            low, high = (values[bisect_right(below, whole(place)) - 1] for whole in (math.floor, math.ceil))
            part = place - math.floor(place)
            found.add(low * (1 - part) + high * part)
    return sorted(found)


def with_cells(df: DataFrame, features: str, cuts: list[list[float]], out: str) -> DataFrame:
    """Add ``out``, the bin of every feature, one byte each. A value equal to a bound lies below it."""
    columns = {i: f"_value_{i}" for i, c in enumerate(cuts) if c}
    split = df.withColumns({name: vector_to_array(features)[i] for i, name in columns.items()})
    if columns:
        splits = [[-math.inf, *(math.nextafter(x, math.inf) for x in cuts[i]), math.inf] for i in columns]
        split = Bucketizer(splitsArray=splits, inputCols=list(columns.values()), outputCols=[f"_bin_{i}" for i in columns]).transform(split)
    digits = [F.lpad(F.hex(F.col(f"_bin_{i}").cast("int")), 2, "0") if i in columns else F.lit("00") for i in range(len(cuts))]
    return split.select(*df.columns, F.unhex(F.concat(*digits)).alias(out))


def unpacked(cells, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(cells), np.uint8).reshape(-1, width)


# ---------------------------------------------------------------- growing

def best_cuts(h0: np.ndarray, h1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of the weighted histograms of both classes, the cut that lowers Gini impurity most, and by how much in all."""
    def purity(a, b):
        return (a * a + b * b) / np.maximum(a + b, 1e-300)

    a, b = h0.cumsum(1), h1.cumsum(1)
    all_a, all_b = a[:, -1:], b[:, -1:]
    a, b = a[:, :-1], b[:, :-1]
    gain = purity(a, b) + purity(all_a - a, all_b - b) - purity(all_a, all_b)
    gain[gain <= 1e-9 * (all_a + all_b)] = 0.0
    cut = gain.argmax(1)
    return cut, gain[np.arange(len(cut)), cut]


def tried(rng: np.random.Generator, nodes: int, width: int) -> np.ndarray:
    """For every node, which features it tries: as many as the square root of their number."""
    order = rng.random((nodes, width)).argsort(1)
    return order < math.ceil(math.sqrt(width))


def grow(x: np.ndarray, n: np.ndarray, weights: np.ndarray, bins: list[int], levels: int, rng: np.random.Generator):
    """The nodes below cells ``x`` with class counts ``n``, level by level, at most ``levels`` deep.

    Returns each node's feature (-1: leaf), cut, first child and probability of class 1, then the impurity removed by each feature, and the depth.
    """
    width, at, size, total = len(bins), np.zeros(len(x), np.int64), 1, 1
    nodes, gains, depth = [], np.zeros(len(bins)), 0
    while True:
        a, b = (np.bincount(at, n[:, c], size) * weights[c] for c in (0, 1))
        feature, cut, best = np.full(size, -1, np.int16), np.zeros(size, np.uint8), np.zeros(size)
        if depth < levels:
            tries = tried(rng, size, width) & ((a > 0) & (b > 0))[:, None]
            for f in (f for f in range(width) if bins[f] > 1):
                of = np.flatnonzero(tries[:, f])
                if not len(of):
                    continue
                rows = tries[at, f]
                place = (tries[:, f].cumsum() - 1)[at[rows]] * bins[f] + x[rows, f]
                h = [np.bincount(place, n[rows, c], len(of) * bins[f]).reshape(-1, bins[f]) * weights[c] for c in (0, 1)]
                where, gain = best_cuts(*h)
                better = gain > best[of]
                best[of[better]], cut[of[better]], feature[of[better]] = gain[better], where[better], f
        split = feature >= 0
        first = 2 * (split.cumsum() - 1)
        nodes.append((feature, cut, np.where(split, total + first, 0).astype(np.int32), b / np.maximum(a + b, 1e-300)))
        if not split.any():
            return [np.concatenate(part) for part in zip(*nodes)], gains, depth
        gains += np.bincount(feature[split], best[split], width)
        rows = split[at]
        x, n, at = x[rows], n[rows], at[rows]
        at = first[at] + (x[np.arange(len(x)), feature[at]] > cut[at])
        size, depth = 2 * int(split.sum()), depth + 1
        total += size


class Sample:
    """The bootstrap samples of all trees, as each task draws them from its cells, split as far as ``splits`` go.

    A tree's nodes are numbered from 1, those below node i are 2i and 2i + 1. ``splits`` maps a tree and node to its feature and cut.
    """

    def __init__(self, trees: int, seed: int, width: int, splits: dict[tuple[int, int], tuple[int, int]]):
        self.trees, self.seed, self.width, self.splits = trees, seed, width, splits

    def parts(self, batches: Iterator[pd.DataFrame]):
        """``tree``, ``node``, cells and class counts, for every batch of cells."""
        for batch in batches:
            x, n = unpacked(batch["cell"], self.width), batch[["n0", "n1"]].to_numpy()
            for tree in range(self.trees):
                drawn = np.random.default_rng([self.seed, tree, zlib.crc32(batch["cell"].iloc[0])]).poisson(n)
                node = np.ones(len(x), np.int64)
                for t, i in sorted(self.splits):
                    if t == tree:
                        feature, cut = self.splits[t, i]
                        rows = node == i
                        node[rows] = 2 * i + (x[rows, feature] > cut)
                node[drawn.sum(1) == 0] = 0
                for i in np.unique(node[node > 0]).tolist():
                    rows = node == i
                    yield tree, i, x[rows], drawn[rows]


def split_large_nodes(cells: DataFrame, trees: int, seed: int, weights: np.ndarray, bins: list[int], levels: int):
    """Split all nodes of more than ``NODE_CELLS`` cells: ``splits`` as in :class:`Sample`, and the impurity each removes."""
    width, most = len(bins), max(bins)
    large = {(t, 1) for t in range(trees)} if cells.count() > NODE_CELLS else set()
    splits, gains = {}, {}

    while large:
        def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {}
            for tree, node, x, n in sample.parts(batches):
                if (tree, node) in large:
                    place = x + np.arange(width) * most
                    h = [np.bincount(place.ravel(), np.repeat(c, width), width * most) for c in (n[:, 0], n[:, 1], np.ones(len(n)))]
                    sums[tree, node] = sums.get((tree, node), 0) + np.array(h)
            yield pd.DataFrame([(*k, h.tobytes()) for k, h in sums.items()], columns=["tree", "node", "sums"])

        def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            h = sum(np.frombuffer(s) for s in parts["sums"]).reshape(3, width, most)
            cut, gain = best_cuts(h[0] * weights[0], h[1] * weights[1])
            gain = np.where(tried(np.random.default_rng([seed, *map(int, key)]), 1, width)[0], gain, 0.0)
            f = int(gain.argmax())
            left = h[2, f, :cut[f] + 1].sum()
            return pd.DataFrame([(*key, f, int(cut[f]), gain[f], int(left), int(h[2, f].sum() - left))], columns=["tree", "node", "feature", "cut", "gain", "left", "right"])

        sample = Sample(trees, seed, width, dict(splits))
        found = (cells.mapInPandas(histograms, "tree int, node long, sums binary").groupBy("tree", "node")
                 .applyInPandas(split, "tree int, node long, feature int, cut int, gain double, left long, right long").where("gain > 0").collect())
        for r in found:
            splits[r.tree, r.node], gains[r.tree, r.node] = (r.feature, r.cut), r.gain
        large = {(r.tree, 2 * r.node + side) for r in found for side in (0, 1)
                 if (r.left, r.right)[side] > NODE_CELLS and r.node.bit_length() < levels}
    return splits, gains


class Forest(Estimator):
    """``trees`` trees of bootstrap samples, each node trying the square root of the feature count.

    ``label`` is 0 or 1, and ``weight`` the weight of a row's class. A node is a leaf if
    it is pure, ``max_depth`` deep or not improved by the features that it tries.
    """

    def __init__(self, features: str, label: str, weight: str, trees: int, seed: int, max_depth: int, max_bins: int):
        super().__init__()
        self.features, self.label, self.weight = features, label, weight
        self.trees, self.seed, self.max_depth, self.max_bins = trees, seed, max_depth, max_bins

    def _fit(self, df: DataFrame) -> ForestModel:
        spark, trees, seed, levels = df.sparkSession, self.trees, self.seed, self.max_depth
        shared_root(spark)
        # Rows of equal features are counted first, so later passes are over different ones only.
        of_class = [F.col(self.label) == c for c in (0, 1)]
        points = df.groupBy(self.features).agg(
            F.count("*").alias("n"), *(F.count_if(of).alias(f"n{c}") for c, of in enumerate(of_class)),
            *(F.max(F.when(of, F.col(self.weight))).alias(f"w{c}") for c, of in enumerate(of_class))).checkpoint()
        weights = np.array([1.0 if w is None else w for w in points.agg(F.max("w0"), F.max("w1")).first()])
        cuts = cut_points(points, self.features, self.max_bins, "n")
        bins, width = [len(c) + 1 for c in cuts], len(cuts)
        cells = with_cells(points, self.features, cuts, "cell").groupBy("cell").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).checkpoint()
        count = cells.count()
        cells = cells.repartition(count // SAMPLE_CELLS + 1, "cell").sortWithinPartitions("cell").checkpoint()
        splits, gains = split_large_nodes(cells, trees, seed, weights, bins, levels)
        sample = Sample(trees, seed, width, splits)

        def samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for tree, node, x, n in sample.parts(batches):
                yield pd.DataFrame([(tree, node, x.tobytes(), n.tobytes())], columns=["tree", "node", "cells", "counts"])

        def grown(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            x, n = unpacked(parts["cells"], width), np.frombuffer(b"".join(parts["counts"]), np.int64).reshape(-1, 2)
            tree, node = map(int, key)
            above = node.bit_length() - 1
            nodes, removed, depth = grow(x, n, weights, bins, levels - above, np.random.default_rng([seed, tree, node]))
            return pd.DataFrame([(tree, node, *(part.tobytes() for part in nodes), removed, above + depth)],
                                columns=["tree", "node", "feature", "cut", "child", "chance", "gains", "depth"])

        tasks = min(trees, trees * count // GROWN_CELLS + 1) + len(splits)
        grown_nodes = (cells.mapInPandas(samples, "tree int, node long, cells binary, counts binary")
                       .repartition(tasks, "tree", "node").groupBy("tree", "node").applyInPandas(grown, TREES))
        path = fresh_path(spark, "forest")
        grown_nodes.write.parquet(path)
        if splits:
            tops = [(t, i, np.int16(f).tobytes(), np.uint8(c).tobytes(), None, None, [gains[t, i] * (f == k) for k in range(width)], i.bit_length())
                    for (t, i), (f, c) in splits.items()]
            spark.createDataFrame(tops, TREES).write.mode("append").parquet(path)
        return ForestModel(path, self.features, cuts, trees)


# ---------------------------------------------------------------- applying

def chances(x: np.ndarray, nodes: list[tuple]) -> np.ndarray:
    """The probability of class 1 that one tree gives to cells ``x``. Its ``nodes`` come in their order, large ones before those below."""
    at, found = np.ones(len(x), np.int64), np.zeros(len(x))
    for node, feature, cut, child, chance in nodes:
        rows = np.flatnonzero(at == node)
        feature, cut = np.frombuffer(feature, np.int16), np.frombuffer(cut, np.uint8)
        if child is None:
            at[rows] = 2 * node + (x[rows, feature[0]] > cut[0])
            continue
        child, place = np.frombuffer(child, np.int32), np.zeros(len(rows), np.int64)
        going = np.arange(len(rows))
        while len(going := going[feature[place[going]] >= 0]):
            i = place[going]
            place[going] = child[i] + (x[rows[going], feature[i]] > cut[i])
        found[rows] = np.frombuffer(chance)[place]
    return found


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted :class:`Forest`: a table of trees in ``path`` and the bins of its features. Adds the vector ``probability``."""

    def __init__(self, path: str, features: str, cuts: list[list[float]], n_trees: int):
        super().__init__()
        self.path, self.features, self.cuts, self.n_trees = path, features, cuts, n_trees

    def nodes(self, spark) -> DataFrame:
        return spark.read.schema(TREES).parquet(self.path)

    def _transform(self, df: DataFrame) -> DataFrame:
        """Each cell among the rows is scored once, by groups of trees whose sums are added."""
        width, trees, groups = len(self.cuts), self.n_trees, math.ceil(self.n_trees / TREES_AT_ONCE)

        def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"cells": [b"".join(batch["_cell"])]})

        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            group, held = None, {}
            for batch in batches:
                for row in batch.itertuples(index=False):
                    if row.group != group:
                        group, held = row.group, {}
                    if row.cells is None:
                        held.setdefault(row.tree, []).append((int(row.node), row.feature, row.cut, row.child, row.chance))
                        continue
                    x = unpacked([row.cells], width)
                    sums = sum(np.round(chances(x, nodes) * UNIT).astype(np.int64) for nodes in held.values())
                    yield pd.DataFrame({"cells": [row.cells], "sums": [sums.tobytes()]})

        def joined(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            sums = sum(np.frombuffer(s, np.int64) for s in parts["sums"])
            return pd.DataFrame({"_cell": [row.tobytes() for row in unpacked(parts["cells"][:1], width)], "_chance": sums / (UNIT * trees)})

        rows = with_cells(df, self.features, self.cuts, "_cell")
        cells = rows.select("_cell").distinct().mapInPandas(packed, "cells binary")
        held = self.nodes(df.sparkSession).select((F.col("tree") % groups).alias("group"), "tree", "node", "feature", "cut", "child", "chance")
        both = held.unionByName(cells.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "cells"), allowMissingColumns=True)
        scored = (both.repartition(groups, "group").sortWithinPartitions("group", F.col("cells").isNotNull(), "tree", "node")
                  .mapInPandas(summed, "cells binary, sums binary").groupBy(F.sha2("cells", 256)).applyInPandas(joined, "_cell binary, _chance double"))
        return (rows.join(scored, "_cell").withColumn("probability", array_to_vector(F.array(1 - F.col("_chance"), "_chance")))
                .select(*df.columns, "probability"))

    def summary(self, spark) -> DataFrame:
        """Per tree, its number of nodes and depth."""
        return self.nodes(spark).groupBy("tree").agg(F.sum(F.length("cut")).cast("int").alias("num_nodes"), F.max("depth").alias("depth"))

    def importances(self, spark) -> list[float]:
        """Each feature's share of the impurity removed, averaged over the trees."""
        gains = np.zeros((self.n_trees, len(self.cuts)))
        for r in self.nodes(spark).select("tree", "gains").orderBy("tree", "node").toLocalIterator():
            gains[r.tree] += r.gains
        shares = (gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)).sum(0)
        return (shares / max(shares.sum(), 1e-300)).tolist()

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model = self.model
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, {"features": model.features, "cuts": model.cuts, "trees": model.n_trees})
        model.nodes(self.sparkSession).write.parquet(f"{path}/trees")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        kept = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return ForestModel(f"{path}/trees", kept["features"], kept["cuts"], kept["trees"])._resetUid(kept["uid"])
