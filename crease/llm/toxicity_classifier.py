"""Toxicity of texts, learned from confirmed toxic examples and unlabelled text.

Unlabelled text is a mixture of both kinds. Taking the known share of toxic
text out of its risk leaves the risk on harmless text; where that estimate
falls below zero the model has begun to memorise, and that part counts as zero
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.text_features import Adam, hashed_words, in_fold, logistic, sampled_features, scored

BITS = 20
#: Bytes of the word beginnings that count as words too.
STEMS = (4, 5, 6, 7)
FOLDS, HELD_OUT = 3, 1


def typical_words(positive: tuple[np.ndarray, np.ndarray, int], unlabelled: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """Buckets of words that are clearly more frequent in toxic texts.

    They are in at least 5 of them, 3 times as often as in unlabelled ones, and
    4 standard deviations above what chance gives.
    """
    seen = np.bincount(positive[0], minlength=1 << BITS)
    chance = np.bincount(unlabelled[0], minlength=1 << BITS) * positive[2] / max(1, unlabelled[2])
    return np.flatnonzero((seen >= 5) & (seen >= 3 * chance) & (seen - chance >= 4 * np.sqrt(chance + 1)))


def estimated_prior(positive: tuple[np.ndarray, np.ndarray, int], unlabelled: tuple[np.ndarray, np.ndarray, int]) -> float:
    """The share of toxic texts among unlabelled ones.

    Texts with at least so many typical words are some share of the toxic and
    some share of the unlabelled texts. The second over the first bounds the
    prior from above, and the least such bound is taken, as long as a fifth of
    the toxic texts have that many.
    """
    typical = np.zeros(1 << BITS, bool)
    typical[typical_words(positive, unlabelled)] = True
    toxic, mixed = (np.bincount(rows[typical[buckets]], minlength=max(1, n)) for buckets, rows, n in (positive, unlabelled))
    bounds = [(mixed >= least).mean() / (toxic >= least).mean() for least in range(1, int(toxic.max()) + 1)
              if (toxic >= least).mean() >= 0.2]
    return float(np.clip(min(bounds, default=0), 0.001, 0.99))


def train(positive: tuple[np.ndarray, np.ndarray, int], unlabelled: tuple[np.ndarray, np.ndarray, int], prior: float,
          passes: int = 100, parts: int = 8, rate: float = 0.05, shrink: float = 1e-5) -> tuple[np.ndarray, float]:
    """Word weights and bias from word buckets, their rows and the number of rows of both kinds of text.

    Only typical words of toxic texts get a weight.
    """
    known = typical_words(positive, unlabelled)
    number = np.full(1 << BITS, -1, np.int32)
    number[known] = np.arange(len(known))
    weights, bias = np.zeros(len(known)), np.array([np.log(prior / (1 - prior))])
    steps = Adam([weights, bias], rate)
    random = np.random.default_rng(11)

    def deal(sample: tuple[np.ndarray, np.ndarray, int]) -> list[tuple[np.ndarray, np.ndarray, int]]:
        buckets, rows, n = sample
        keep = number[buckets] >= 0
        buckets, rows = number[buckets[keep]], rows[keep]
        part, place = random.permutation(n) % parts, np.zeros(n, np.int64)
        for p in range(parts):
            place[part == p] = np.arange((part == p).sum())
        return [(buckets[part[rows] == p], place[rows[part[rows] == p]], int((part == p).sum()))
                for p in range(parts)]

    toxic, mixed = deal(positive), deal(unlabelled)
    for _ in range(passes):
        for p in random.permutation(parts):
            (i, r, n), (j, s, m) = toxic[p], mixed[p]
            if not n or not m:
                continue
            on_toxic = np.bincount(r, weights[i], n) + bias
            on_mixed = np.bincount(s, weights[j], m) + bias
            harmless = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_toxic).mean()
            up, down = logistic(on_toxic), logistic(on_mixed) / m
            if harmless >= 0:
                pull_toxic, pull_mixed = prior * (up - 1 - up) / n, down
            else:
                pull_toxic, pull_mixed = prior * (up - 1) / n, np.zeros(m)
            steps.step([np.bincount(i, pull_toxic[r], len(known)) + np.bincount(j, pull_mixed[s], len(known)) + shrink * weights,
                        np.array([pull_toxic.sum() + pull_mixed.sum()])])
    result = np.zeros(1 << BITS)
    result[known] = weights
    return result, float(bias[0])


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", most_toxic: int = 4000, most_unlabelled: int = 16000,
                    threshold: float = 0.7, keep_columns: bool = False, prior: float | None = None) -> DataFrame:
    """Score every text from 0 to 1 for toxicity.

    The model learns from at most ``most_toxic`` texts labelled toxic and
    ``most_unlabelled`` texts taken without their labels, all outside the
    held-out fold, which the CRC-32 of the id decides. ``prior`` is the share of
    toxic text. If it isn't given, it is that among the labelled rows outside
    the fold, or estimated from the unlabelled text if all of these are toxic.
    Without toxic examples every
    text scores 0. Returns one row per input row: the id (with
    ``keep_columns`` all columns), ``held_out``,
    ``score`` and ``predicted`` (1 from ``threshold`` on). NULL texts score as
    empty ones.
    """
    seen = ~in_fold(id_column, FOLDS, HELD_OUT)
    known = labels.where(seen & F.col(label_column).isin(0, 1))
    labelled = known.agg(F.avg(label_column)).first()[0]

    if labelled:
        samples = []
        for chosen, most in ((known.where(F.col(label_column) == 1), most_toxic), (docs.where(seen), most_unlabelled)):
            chosen = chosen.select(F.col(id_column).alias("id"), F.lit(0).alias("target"))
            buckets, rows, _, target = sampled_features(docs, chosen, id_column, text_column, BITS, most, stems=STEMS)
            samples.append((buckets, rows, len(target)))
        if prior is None:
            prior = labelled if labelled < 1 else estimated_prior(*samples)
        weights, bias = train(*samples, float(np.clip(prior, 0.001, 0.99)))
    else:
        weights, bias = np.zeros(1 << BITS), -np.inf
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(texts: pa.Array) -> np.ndarray:
        buckets, rows = hashed_words(texts, BITS, STEMS)
        return logistic(np.bincount(rows, model.value[buckets], len(texts)) + bias) if np.isfinite(bias) else np.zeros(len(texts))

    return (scored(docs, score, id_column, text_column, keep_columns)
            .select(*(docs.drop("held_out", "score", "predicted").columns if keep_columns else [id_column]),
                    in_fold(id_column, FOLDS, HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels")))
