"""Quality of texts by a factorisation machine.

Every feature, hashed word or structure figure, has a weight and a short
vector; each pair of features of a text adds the product of their vectors. The
sum over all pairs is half the square of the sum less the sum of squares, so a
text is scored in time proportional to its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.text_features import (STRUCTURE, Adam, hashed_words, in_fold, logistic, sampled_features, scored,
                                      structure)

BITS, FACTORS = 16, 4
FOLDS, HELD_OUT = 4, 2


@dataclass
class FactorisationMachine:
    """Weights and factor vectors of all hashed words, then of the structure figures."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def features(self, buckets: np.ndarray, rows: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers, their rows and values: words share a length of 1, figures are standardised."""
        n = np.bincount(rows, minlength=len(figures))
        dense = np.clip((figures - self.centre) / self.spread, -5, 5)
        return (np.append(buckets, np.tile(np.arange(figures.shape[1]) + (1 << BITS), len(figures))),
                np.append(rows, np.repeat(np.arange(len(figures)), figures.shape[1])),
                np.append(1 / np.sqrt(n[rows]), dense.ravel()))

    def margins(self, index: np.ndarray, rows: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Score before the logistic function, and the factor sums of each row."""
        sums = np.stack([np.bincount(rows, f[index] * values, n) for f in self.factors])
        squares = sum(np.bincount(rows, (f[index] * values) ** 2, n) for f in self.factors)
        return self.bias[0] + np.bincount(rows, self.weights[index] * values, n) + ((sums ** 2).sum(0) - squares) / 2, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        figures = structure(texts)
        return logistic(self.margins(*self.features(*hashed_words(texts, BITS), figures), len(figures))[0])


def train(buckets: np.ndarray, rows: np.ndarray, figures: np.ndarray, target: np.ndarray, passes: int = 40,
          batch: int = 256, rate: float = 0.02, shrink: float = 1e-4) -> FactorisationMachine:
    """Fit to 0/1 targets; unless there are rows of both kinds every text scores about one half."""
    random = np.random.default_rng(7)
    size, n = (1 << BITS) + len(STRUCTURE), len(target)
    centre = figures.mean(0) if n else np.zeros(len(STRUCTURE))
    spread = figures.std(0) + 1e-3 if n else np.ones(len(STRUCTURE))
    model = FactorisationMachine(np.zeros(1), np.zeros(size), random.normal(0, 0.01, (FACTORS, size)), centre, spread)
    if len(np.unique(target)) < 2:
        return model
    index, rows, values = model.features(buckets, rows, figures)
    order = np.argsort(rows, kind="stable")
    index, rows, values = index[order], rows[order], values[order]
    begin = np.searchsorted(rows, np.arange(n + 1))
    steps = Adam([model.bias, model.weights, model.factors], rate)
    for _ in range(passes):
        shuffled = random.permutation(n)
        for at in range(0, n, batch):
            some = shuffled[at:at + batch]
            sizes = begin[some + 1] - begin[some]
            take = np.arange(sizes.sum()) + np.repeat(begin[some] - np.cumsum(sizes) + sizes, sizes)
            i, v, r = index[take], values[take], np.repeat(np.arange(len(some)), sizes)
            margin, sums = model.margins(i, r, v, len(some))
            error = (logistic(margin) - target[some]) / len(some)
            pull = error[r] * v
            steps.step([error.sum(keepdims=True), np.bincount(i, pull, size) + shrink * model.weights,
                        np.stack([np.bincount(i, pull * (s[r] - f[i] * v), size) for f, s in zip(model.factors, sums, strict=True)])
                        + shrink * model.factors])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", most_labelled: int = 8000, threshold: float = 0.7, keep_columns: bool = False) -> DataFrame:
    """Score every text from 0 to 1 for quality.

    The model learns from at most ``most_labelled`` labelled rows outside the
    held-out fold, which the CRC-32 of the id decides; NULL labels are ignored.
    Returns one row per input row: the id (with
    ``keep_columns`` all columns), ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on). NULL texts score as empty ones.
    """
    chosen = (labels.where(~in_fold(id_column, FOLDS, HELD_OUT) & F.col(label_column).isin(0, 1))
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("target")))
    model = docs.sparkSession.sparkContext.broadcast(
        train(*sampled_features(docs, chosen, id_column, text_column, BITS, most_labelled, True)))
    return (scored(docs, lambda texts: model.value.score(texts), id_column, text_column, keep_columns)
            .select(*(docs.drop("held_out", "score", "predicted").columns if keep_columns else [id_column]),
                    in_fold(id_column, FOLDS, HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels")))
