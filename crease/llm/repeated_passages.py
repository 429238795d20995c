"""Removal of passages that repeat across or within documents.

Every run of a few consecutive sentences is hashed and compared with those of
all documents. Sentences that lie in a run seen before, in the order of
document ids and positions, are cut out; the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.ngram_join import _filter, _passes
from crease.llm.texts import Runs, Words, slices, split_words
from crease.session import checkpoint_root

ENDS = np.isin(np.arange(256), list(b".!?"))


def sentences(words: Words, break_every: int = 8) -> np.ndarray:
    """First word of every sentence, and at the end the number of words.

    A sentence ends after a word with a full stop, question or exclamation
    mark at its end, at a line break and at the text's end. A sentence of more
    than ``break_every`` words is also cut after some words, on average one in
    as many, that their hashes pick. Copies that begin or end in mid-sentence so have most of their
    sentences whole.
    """
    n = len(words.text)
    if not n:
        return np.zeros(1, np.int64)
    lines = np.append(0, np.cumsum(words.data == 10))
    ends = ENDS[words.data[words.ends - 1]]
    ends[:-1] |= (lines[words.starts[1:]] > lines[words.ends[:-1]]) | (words.text[1:] != words.text[:-1])
    ends[-1] = True
    last = np.flatnonzero(ends)
    length = np.diff(last, prepend=-1)
    ends |= (words.hashes % np.uint64(break_every) == 0) & np.repeat(length > break_every, length)
    return np.append(0, np.flatnonzero(ends) + 1)


def sentence_runs(words: Words, most: int, enough_words: int) -> tuple[np.ndarray, ...]:
    """Text, place in the text, number of sentences and hash of every run that is compared.

    From each sentence on these are the run of ``most`` sentences, or what is
    left of the text if that is less, and the shortest run of ``enough_words``.
    """
    begin = sentences(words)
    count = len(begin) - 1
    text = words.text[begin[:-1]]
    first = np.searchsorted(text, text)
    last = np.searchsorted(text, text, "right")
    at = np.arange(count)
    full = np.minimum(at + most, last)
    enough = np.searchsorted(begin, begin[:-1] + enough_words)
    short = np.flatnonzero(enough < full)
    start, stop = np.append(at, short), np.append(full, enough[short])
    hashes = Runs(words.hashes).hashes(begin[start], begin[stop])
    return text[start], (start - first[start]), (stop - start), hashes.view(np.int64)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = 3,
                             enough_words: int = 20, least_words: int = 30) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut out of the text.

    A run has ``most`` sentences, or fewer that have ``enough_words`` already
    or end the text. Repeated runs that touch or overlap are one passage, which
    is cut if it has ``least_words``; shorter ones are too common to count. What
    is cut can begin or end in mid-sentence, see ``sentences``.
    Letter case and white space between words don't matter. Adds ``removed``,
    the first byte and the end of every range cut out of the original text. A
    text of ``least_words`` or more that repeats earlier ones altogether becomes
    empty; NULL texts stay NULL. Rows
    with one id count as one document, so exact repeats of a row stay alike;
    rows without id are compared with the others but never changed.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def runs(likely=None) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    text, place, size, hashes = sentence_runs(split_words(part["text"], lower=True), most, enough_words)
                    if likely is not None:
                        keep = _passes(likely.value, hashes)
                        text, place, size, hashes = text[keep], place[keep], size[keep], hashes[keep]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes), part["id"].take(pa.array(text)), pa.array(place, pa.int32()), pa.array(size, pa.int32())],
                        ["run", "id", "place", "size"])
        return rows.mapInArrow(find, f"run long, id {kind}, place int, size int")

    repeated = (runs().groupBy("run").agg(F.min(F.struct("id", "place")).alias("first"), F.max(F.struct("id", "place")).alias("last"))
                .where("first < last").select("run", "first").checkpoint())
    marks = (runs(_filter(spark, repeated.select("run"))).join(repeated, "run")
             .where(F.col("id").isNotNull() & (F.struct("id", "place") > F.col("first")))
             .groupBy("id").agg(F.collect_set(F.struct("place", "size")).alias("_marks")))
    marked = docs.drop("removed").join(marks.withColumnRenamed("id", "_marked"), F.col(id_column) == F.col("_marked"), "left").drop("_marked")
    names = [c for c in marked.columns if c != "_marks"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch[text_column].to_pylist(), [[] for _ in range(len(batch))]
            for i in np.flatnonzero(batch["_marks"].is_valid().to_numpy(zero_copy_only=False)):
                if texts[i] is None:
                    continue
                words = split_words(pa.array([texts[i]]), lower=True)
                begin = sentences(words)
                gone = np.zeros(len(begin), np.int64)
                for mark in batch["_marks"][int(i)].as_py():
                    if mark["place"] + mark["size"] < len(begin):
                        gone[mark["place"]] += 1
                        gone[mark["place"] + mark["size"]] -= 1
                gone = np.append(False, np.cumsum(gone) > 0)
                passages = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
                passages = passages[np.diff(begin[passages])[:, 0] >= least_words]
                edges = np.append(words.starts, len(words.data))[begin[passages]].ravel().tolist()
                data, kept, done = texts[i].encode(), [], 0
                for start, end in zip(edges[::2], edges[1::2], strict=True):
                    kept.append(data[done:start])
                    removed[i].append({"start": start, "end": end})
                    done = end
                texts[i] = b"".join([*kept, data[done:]]).decode()
            columns = [pa.array(texts, pa.string()) if c == text_column else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], [*names, "removed"])

    schema = marked.drop("_marks").withColumn("removed", F.lit(None).cast("array<struct<start: long, end: long>>")).schema
    return marked.mapInArrow(cut, schema)


def documents_without_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages that an earlier one has."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
