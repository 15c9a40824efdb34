"""Regularized logistic regressions that each leave out one group of rows, fitted together.

Every fit has its own preprocessing and class weights, yet all see nearly the same rows. So one pass
over the rows gives the next Newton step of every fit, and the number of passes doesn't grow with the number of fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.workers import ship_by_value

MAX_PASSES = 200

ship_by_value(__name__)


@dataclass
class Fold:
    """The fits on all rows outside ``group``: how their numbers are filled and scaled, and the weight of either class."""

    group: int
    fills: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray


class HeldOutFits:
    """One fit per fold and penalty ``c``, on rows with ``group``, ``label``, ``category`` (a number below ``categories``) and ``numbers``.

    A fit minimises half the squared coefficients, the intercept left out, plus ``c`` times the weighted log-loss.
    A category that its rows lack has the coefficient 0, as if it were unknown.
    """

    def __init__(self, folds: list[Fold], penalties: list[float], numbers: list[str], categories: int):
        self.folds, self.penalties, self.numbers, self.categories = folds, np.array(penalties), numbers, categories
        self.width = len(numbers) + categories + 1
        self.coefficients = np.zeros((len(folds), len(penalties), self.width))

    def features(self, batch: pd.DataFrame, fold: Fold) -> np.ndarray:
        x = np.zeros((len(batch), self.width))
        numbers = batch[self.numbers].to_numpy(float)
        x[:, :len(self.numbers)] = (np.where(np.isnan(numbers), fold.fills, numbers) - fold.means) / fold.scales
        x[np.arange(len(x)), len(self.numbers) + batch["category"].to_numpy()] = 1.0
        x[:, -1] = 1.0
        return x

    def slopes(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per fold and penalty, the sums over these rows: second derivatives, first derivatives and the loss."""
        n = self.width
        sums = np.zeros((*self.coefficients.shape[:2], n * n + n + 1))
        for batch in batches:
            for f, fold in enumerate(self.folds):
                x, y = self.features(batch, fold), batch["label"].to_numpy()
                weight = fold.weights[y] * (batch["group"].to_numpy() != fold.group)
                for i, b in enumerate(self.coefficients[f]):
                    margin = x @ b
                    p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                    sums[f, i, :n * n] += (x.T @ (x * (weight * p * (1 - p))[:, None])).ravel()
                    sums[f, i, n * n:-1] += (weight * (p - y)) @ x
                    sums[f, i, -1] += weight @ np.logaddexp(0, np.where(y == 1, -margin, margin))
        yield pd.DataFrame({"place": np.arange(sums.size), "value": sums.ravel()})

    def fit(self, rows: DataFrame, tolerance: float = 1e-9) -> None:
        """Newton steps, halved where they don't lower the objective, until each would gain less than ``tolerance`` of it."""
        n, c = self.width, self.penalties[None, :, None]
        shrunk = np.append(np.ones(n - 1), 0.0)
        best, step = np.full(self.coefficients.shape[:2], np.inf), np.zeros_like(self.coefficients)
        for _ in range(MAX_PASSES):
            found = rows.mapInPandas(self.slopes, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
            sums = np.zeros(len(found))
            sums[[r.place for r in found]] = [r.value for r in found]
            sums = c * sums.reshape(*best.shape, -1)
            value = sums[..., -1] + (self.coefficients ** 2 @ shrunk) / 2
            slope = sums[..., n * n:-1] + self.coefficients * shrunk
            curve = sums[..., :n * n].reshape(*best.shape, n, n) + np.diag(shrunk)
            lower = value <= best * (1 + 1e-10)
            following = -np.linalg.solve(curve, slope[..., None])[..., 0]
            done = lower & (-(slope * following).sum(-1) <= tolerance * value)
            # A step that went too far is taken back by half.
            self.coefficients = self.coefficients + np.where(lower[..., None], following, -step / 2)
            step = np.where(lower[..., None], following, step / 2)
            best = np.where(lower, value, best)
            if done.all():
                return
        raise RuntimeError(f"{(~done).sum()} fits have not ended after {MAX_PASSES} passes")

    def scores(self, rows: DataFrame) -> DataFrame:
        """Every fold's own rows scored by its fits: ``c``, ``group``, ``label`` and ``score``, the probability of class 1."""
        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for fold, fits in zip(self.folds, self.coefficients):
                    own = batch[batch["group"] == fold.group]
                    if own.empty:
                        continue
                    margins = self.features(own, fold) @ fits.T
                    for c, margin in zip(self.penalties, margins.T):
                        yield pd.DataFrame({"c": c, "group": own["group"], "label": own["label"], "score": 1 / (1 + np.exp(-np.clip(margin, -500, 500)))})

        return rows.mapInPandas(scored, "c double, group int, label int, score double")
