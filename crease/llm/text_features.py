"""Word and structure features of whole texts, and a bounded sample of labelled ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.perplexity_rules import surface_counts
from crease.llm.texts import LOWER_LETTER_VALUES, Runs, mix, slices, split_words
from crease.session import small_batches

#: Bytes of text looked at together; working arrays take some hundred times as much.
SLICE = 1 << 18

#: Bytes that end a word: everything in ASCII but letters and digits.
BREAKS = np.ones(256, bool)
BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

STRUCTURE = ["log_words", "word_length", "symbols", "capitals", "digits", "marks", "repeated_lines", "repeated_words",
             "different_words", "lone_bars"]


def hashed_words(texts: pa.Array, bits: int, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The different words of each text as (bucket, text number), sorted by text; case and marks don't matter.

    With ``stems``, the first so many bytes of longer words are words as well,
    so that inflected forms have something in common.
    """
    words = split_words(texts, lower=True, breaks=BREAKS)
    top = np.uint64(64 - bits)
    both, first = np.unique(words.text.astype(np.int64) << bits | (words.hashes >> top).astype(np.int64), return_index=True)
    if stems:
        runs, parts = Runs(LOWER_LETTER_VALUES[words.data]), [both]
        for size in stems:
            longer = first[(words.ends - words.starts)[first] > size]
            start = words.starts[longer]
            hashes = mix(runs.hashes(start, start + size) + np.uint64(1))
            parts.append(words.text[longer].astype(np.int64) << bits | (hashes >> top).astype(np.int64))
        both = np.unique(np.concatenate(parts))
    return both & ((1 << bits) - 1), both >> bits


def structure(texts: pa.Array) -> np.ndarray:
    """One row of the STRUCTURE figures for each text, each about 0 to 1; an empty text has only zeros."""
    words = split_words(texts)
    data, offsets = words.data, words.offsets
    counts = surface_counts(words)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags, dtype=np.int64))
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(counts["word_chars"], 1)

    n = np.maximum(counts["n_words"], 1)
    both = np.unique(words.text.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24))
    different = np.bincount((both >> np.uint64(40)).astype(np.int64), minlength=words.n_texts)
    bars = (words.ends - words.starts == 1) & (data[words.starts] == ord("|"))
    lines = np.maximum(1, share(data == 10) * counts["word_chars"])
    return np.stack([np.log1p(counts["n_words"]) / 10, counts["word_chars"] / n / 10, counts["n_symbols"] / n,
                     share((data >= 65) & (data < 91)), share((data >= 48) & (data < 58)),
                     share(np.isin(data, list(b"!?"))), counts["n_dup_lines"] / lines, counts["n_repeat_words"] / n,
                     different / n, np.bincount(words.text[bars], minlength=words.n_texts) / n], axis=1)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row is in the given fold by the CRC-32 of its id as text; NULL ids are in none."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sampled_features(docs: DataFrame, chosen: DataFrame, id_column: str, text_column: str, bits: int,
                     most: int, with_structure: bool = False, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of at most ``most`` of the chosen rows (id, target), picked by the hash of the id.

    Returns word buckets, their row numbers, structure figures and targets. The
    picked ids go to the texts, so that no text is shuffled.
    """
    some = (chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(some), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                buckets, text = hashed_words(part["text"], bits, stems)
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(part))))
                figures = structure(part["text"]) if with_structure else np.zeros((len(part), 0))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["target"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets, pa.int32())),
                     pa.array(figures.tolist(), pa.list_(pa.float64()))], ["id", "target", "buckets", "figures"])

    kind = rows.schema["id"].dataType.simpleString()
    with small_batches(docs.sparkSession):
        found = rows.mapInArrow(extract, f"id {kind}, target int, buckets array<int>, figures array<double>").toArrow().sort_by("id")
    if not len(found):
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros((0, len(STRUCTURE))), np.zeros(0)
    lists = found["buckets"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    figures = np.array(found["figures"].to_pylist(), float).reshape(len(found), -1)
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(found), dtype=np.int32), sizes), figures, found["target"].to_numpy()


class Adam:
    """Gradient steps whose size adapts to each weight."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.99 ** self.steps)) + 1e-8)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def scored(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], id_column: str, text_column: str,
           keep_columns: bool) -> DataFrame:
    """The id, or with ``keep_columns`` all columns, and the score that each text gets from a function of Arrow texts."""
    names = [c for c in docs.columns if c != "score"] if keep_columns else [id_column]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, SLICE):
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(score(part[text_column]), pa.float64())],
                                                 [*names, "score"])

    schema = docs.select(*names, F.lit(None).cast("double").alias("score")).schema
    return docs.select(*dict.fromkeys([*names, text_column])).mapInArrow(apply, schema)
