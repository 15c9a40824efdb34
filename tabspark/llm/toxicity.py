"""Toxicity: a text classifier that ignores which identity group a sentence names."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import map_texts
from tabspark.workers import ship_by_value

ship_by_value(__name__)

WORDS = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]+")
STEMS = (4, 5, 6)       # letters of the word beginnings that count as features
CACHED_WORDS = 1 << 20

# Words that name a group of people. A sentence means the same harm, or none, whichever of a set it names.
IDENTITY_SETS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["gay", "lesbian", "straight", "bisexual"], ["transgender", "cisgender"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"], ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"], ["african", "european", "american", "arab"],
    ["immigrants", "refugees", "locals"], ["deaf", "blind", "disabled"], ["old", "young"],
]
SWAPS = {term: [t for t in terms if t != term] for terms in IDENTITY_SETS for term in terms}


def word_features(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def text_features(words: set[str]) -> set[str]:
    return {f for w in words for f in word_features(w)}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def scorer(model: ToxicityModel):
    """A function from a text to its score, which remembers the telling features of words."""
    telling: dict[str, tuple[str, ...]] = {}

    def score(text: str) -> float:
        found: set[str] = set()
        for word in set(WORDS.findall(text.lower())):
            hits = telling.get(word)
            if hits is None:
                if len(telling) >= CACHED_WORDS:
                    telling.clear()
                telling[word] = hits = tuple(f for f in word_features(word) if f in model.weights)
            if hits:
                found.update(hits)
        total = model.bias + sum(model.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    return score


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter((f, y.as_py()) for text, y in zip(batch.column("text"), batch.column("y")) for f in text_features(set(WORDS.findall((text.as_py() or "").lower()))))
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in counts]), pa.array([n * y for (_, y), n in counts.items()]), pa.array([n * (1 - y) for (_, y), n in counts.items()])], ["feature", "toxic", "clean"])


def _select_rows(features: dict[str, int]):
    """Per row: its label and the numbers of the features it has; and what each swap of identity terms changes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for text, y in zip(batch.column("text"), batch.column("y")):
                text = (text.as_py() or "").lower()
                rows.append((y.as_py(), sorted(features[f] for f in text_features(set(WORDS.findall(text))) if f in features), []))
                for sentence in SENTENCE_END.split(text) if any(t in text for t in SWAPS) else []:
                    words = set(WORDS.findall(sentence))
                    for term in words & SWAPS.keys():
                        for other in SWAPS[term]:
                            was, now = text_features(words), text_features(words - {term} | {other})
                            rows.append((-1, sorted(features[f] for f in was - now if f in features), sorted(features[f] for f in now - was if f in features)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))], ["y", "has", "swapped"])

    return run


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_features: int = 600, ridge: float = 1e-4, fairness: float = 1.0) -> ToxicityModel:
    """Fit the classifier to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id.
    Of their words and word beginnings, the ``max_features`` that tell most
    between the labels enter a logistic regression. In every sentence of these rows that
    names an identity group, the term is swapped for the others of its set, and
    the squared change of the score, times ``fairness``, is added to the loss.
    Without labelled rows, every text scores 0.5 or less.
    """
    sample = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("long").alias("y")).orderBy(F.xxhash64("_id"), "_id", "y").limit(max_rows)
    # The sample's size is bounded, so the documents are picked without a shuffle.
    rows = docs.select(F.col("doc_id").alias("_doc"), F.col("text").cast("string").alias("text")).join(F.broadcast(sample), F.col("_doc") == F.col("_id")).select("text", "y")
    counts = rows.mapInArrow(_count_features, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    size = rows.groupBy().agg(F.coalesce(F.sum("y"), F.lit(0)).alias("toxic"), F.count("y").alias("n")).first()
    if not size.toxic or size.toxic == size.n:
        return ToxicityModel({}, -1.0)
    toxic, clean = size.toxic, size.n - size.toxic
    # How far a feature's rows depart from the labels' overall shares: a likelihood ratio.
    seen = F.col("toxic") + F.col("clean")

    def part(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    gain = sum(part(F.col(c), seen * k / size.n) + part(k - F.col(c), (size.n - seen) * k / size.n) for c, k in (("toxic", toxic), ("clean", clean)))
    best = counts.where(seen >= 3).orderBy(gain.desc(), "feature").limit(max_features).select("feature").collect()
    names = sorted({r.feature for r in best} | text_features(set(SWAPS)))
    numbered = {f: i for i, f in enumerate(names)}
    found = rows.mapInArrow(_select_rows(numbered), "y long, has array<int>, swapped array<int>").groupBy("y", "has", "swapped").count().orderBy("y", "has", "swapped").collect()

    x = np.zeros((len(found), len(names) + 1))
    for row, r in zip(x, found):
        row[r.has], row[r.swapped] = 1, -1
    y, n = np.array([r.y for r in found]), np.array([r["count"] for r in found], float)
    x[y >= 0, -1] = 1
    weights = newton(x[y >= 0], y[y >= 0], n[y >= 0], x[y < 0], n[y < 0], ridge, fairness)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) }, float(weights[-1]))


def newton(x: np.ndarray, y: np.ndarray, n: np.ndarray, swaps: np.ndarray, n_swaps: np.ndarray, ridge: float, fairness: float, steps: int = 25) -> np.ndarray:
    """Minimise the log loss with a ridge penalty and the squared score changes of ``swaps``.

    Rows count ``n`` times. The last column is the bias, which is not penalised.
    """
    n = n / n.sum()
    bend = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-9))
    if len(swaps):
        bend += 2 * fairness * (swaps * (n_swaps / n_swaps.sum())[:, None]).T @ swaps
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 50)))
        slope = x.T @ ((p - y) * n) + bend @ w
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + bend, slope)
        w -= step * min(1, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; null texts count as empty.

    Only the text decides. Equal texts score alike, other columns are ignored, and an empty table gives no rows.
    """
    score = scorer(model)
    return map_texts(docs, "score double", lambda text: (score(text),))


def held_out(doc_id: str = "doc_id"):
    """Whether a row's label is kept for evaluation and never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, whatever their ``doc_id``."""
    score = scorer(fit(docs, labels.where(~held_out())))

    def passes(texts: pa.Array) -> pa.Array:
        return pa.array([score(text.as_py() or "") < threshold for text in texts], pa.bool_())

    return docs.where(F.arrow_udf(passes, "boolean")(F.col("text").cast("string")))
