"""Phrases whose words stand together far more often than apart.

Phrases are counted as itemsets are in dynamic itemset counting. The documents
are dealt into shards that are read in a cycle. A phrase is counted from the
shard after which the phrases it consists of, without its first and without
its last word, have been seen often enough, so long phrases need not wait for
a full count of short ones. Reading ends when every phrase has been counted
in every shard. A last reading gives the frequent phrases their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.texts import Runs, mix, slices, split_words
from crease.session import scratch_path

LONGEST = 4
#: Bytes that end a piece of text, and those that end a word.
PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\x0b\f\r"))
WORD_END = PIECE_END | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

Bitmaps = list[np.ndarray]


def _bit_is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in a bitmap of 2^n bits held as 64-bit words."""
    at = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def hash_text(text: str) -> int:
    values = np.frombuffer(text.encode(), np.uint8).astype(np.uint64)
    return int(Runs(values + np.uint64(1)).hashes(np.array([0]), np.array([len(values)]))[0])


class Phrases:
    """The phrases of some texts: ranges of words, each with a hash of its language and words."""

    def __init__(self, part: pa.RecordBatch):
        self.words = split_words(part["text"], lower=True, breaks=WORD_END)
        langs = pc.dictionary_encode(part["lang"])
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy()[self.words.text]
        self.lang_hashes = np.array([hash_text(x) for x in self.langs.to_pylist()], np.uint64)
        self.piece = np.append(0, np.cumsum(PIECE_END[self.words.data]))[self.words.starts]
        self.runs = Runs(self.words.hashes)

    def to_count(self, frequent: Bitmaps, before: Bitmaps | None = None, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, first words, hashes) of the phrases whose parts are frequent.

        With ``before``, those are left out that it would have given already.
        """
        n = len(self.lang)
        start, old = np.arange(n), np.full(n, before is not None)
        for size in range(1, longest + 1):
            hashes = mix(self.runs.hashes(start, start + size) ^ self.lang_hashes[self.lang[start]])
            yield size, start[~old], hashes[~old]
            if size == longest:
                return
            known, known_before = np.zeros(n, bool), np.zeros(n, bool)
            known[start[_bit_is_set(frequent[size - 1], hashes)]] = True
            if before is not None:
                known_before[start[old & _bit_is_set(before[size - 1], hashes)]] = True
            start = np.flatnonzero(known[:-1] & known[1:])
            start = start[start + size < n]
            start = start[(self.words.text[start] == self.words.text[start + size]) & (self.piece[start] == self.piece[start + size])]
            old = known_before[start] & known_before[start + 1]

    def texts(self, start: np.ndarray, size: int) -> pa.Array:
        """Phrases in lower case, their words joined by single spaces."""
        words, count = self.words, len(start)
        each = (start[:, None] + np.arange(size)).ravel()
        lengths = words.ends[each] - words.starts[each] + 1
        offsets = np.append(0, np.cumsum(lengths))
        letters = LOWER[np.append(words.data, 32)[np.minimum(
            np.arange(offsets[-1]) + np.repeat(words.starts[each] - offsets[:-1], lengths), len(words.data))]]
        letters[offsets[1:] - 1] = 32
        spaced = pa.LargeStringArray.from_buffers(count, pa.py_buffer(offsets[::size].copy()), pa.py_buffer(letters))
        return pc.utf8_slice_codeunits(spaced, 0, -1).cast(pa.string())


def _sums(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, number = np.unique(hashes, return_inverse=True)
    return hashes, np.bincount(number, counts, len(hashes)).astype(np.int64)


def _packed(size: int, hashes: np.ndarray, counts: np.ndarray, since: int, buckets: int) -> pa.RecordBatch:
    """One row for each bucket, a range of hashes, from sorted hashes."""
    width = np.uint64((1 << 64) // buckets)
    bucket = np.minimum(hashes // width, np.uint64(buckets - 1)).astype(np.int64)
    found, at = np.unique(bucket, return_index=True)
    ends = np.append(at, len(hashes))[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(found), size, np.int32)), pa.array(found), pa.array(np.full(len(found), since, np.int32)),
         pa.array([hashes[i:j].tobytes() for i, j in zip(at, ends, strict=True)], pa.binary()),
         pa.array([counts[i:j].astype(np.int64).tobytes() for i, j in zip(at, ends, strict=True)], pa.binary())],
        ["size", "bucket", "since", "hashes", "counts"])


PACKED = "size int, bucket long, since int, hashes binary, counts binary"


def frequent_phrases(spark: SparkSession, texts: DataFrame, shards: int, least: int, filter_bits: int, folder: str) -> Bitmaps:
    """Bitmaps, one for each size below the longest, with the bits of all phrases seen ``least`` times.

    The shards are read in turn. A phrase that is frequent sets its bit and is
    counted no more; one that is not after a full cycle is forgotten.
    """
    size_of_texts = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 16 + size_of_texts // (32 << 20)
    frequent = [np.zeros(1 << (filter_bits - 6), np.uint64) for _ in range(LONGEST - 1)]
    read_with: dict[int, Bitmaps] = {}
    pending = spark.createDataFrame([], PACKED)
    turn = 0
    # Whether a phrase is counted depends on the shorter ones only.
    while len(read_with) < shards or not all(np.array_equal(a, b) for bits in read_with.values()
                                             for a, b in zip(bits[:-1], frequent[:-1], strict=True)):
        shard = turn % shards
        shared = spark.sparkContext.broadcast((frequent, read_with.get(shard)))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, before = shared.value
            waiting: list[list[np.ndarray]] = [[] for _ in now]

            def flush() -> Iterator[pa.RecordBatch]:
                for size, parts in enumerate(waiting, 1):
                    if parts:
                        hashes, n = np.unique(np.concatenate(parts), return_counts=True)
                        yield _packed(size, hashes, n, turn, buckets)
                        parts.clear()

            for batch in batches:
                for part in slices(batch, "text"):
                    for size, _, hashes in Phrases(part).to_count(now, before, LONGEST - 1):
                        waiting[size - 1].append(hashes[~_bit_is_set(now[size - 1], hashes)])
                    if sum(len(h) for parts in waiting for h in parts) > 4_000_000:
                        yield from flush()
            yield from flush()

        def merge(rows: pa.Table) -> pa.Table:
            hashes = np.concatenate([np.frombuffer(h.as_buffer(), np.uint64) for h in rows["hashes"]])
            counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in rows["counts"]])
            lengths = np.array([len(h.as_buffer()) // 8 for h in rows["hashes"]])
            since = np.repeat(rows["since"].to_numpy(), lengths)
            found, sums = _sums(hashes, counts)
            first = np.full(len(found), turn)
            for t in sorted(set(since.tolist()), reverse=True):
                first[np.searchsorted(found, hashes[since == t])] = t
            often = sums >= least
            size, bucket = (rows[c][0].as_py() for c in ("size", "bucket"))
            parts = [(-1, often)] + [(t, ~often & (first == t)) for t in range(max(0, turn - shards + 2), turn + 1)]
            return pa.table({"size": [size] * len(parts), "bucket": [bucket] * len(parts), "since": [t for t, _ in parts],
                             "hashes": [found[keep].tobytes() for _, keep in parts],
                             "counts": [sums[keep].tobytes() for _, keep in parts]}).cast(rows.schema)

        merged = f"{folder}/turn={turn}"
        (texts.where(F.col("shard") == shard).select("lang", "text").mapInArrow(count, PACKED).union(pending)
         .groupBy("size", "bucket").applyInArrow(merge, PACKED).write.parquet(merged))
        shared.destroy()
        read_with[shard] = frequent
        merged = spark.read.schema(PACKED).parquet(merged)
        pending = merged.where("since >= 0")
        frequent = _with_bits(frequent, merged.where("since = -1"), filter_bits)
        turn += 1
    return frequent


def _with_bits(bitmaps: Bitmaps, rows: DataFrame, bits: int) -> Bitmaps:
    """The bitmaps with the bits of more phrases set; what comes to the driver is never larger than they are."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, hashes in zip(batch["size"].to_pylist(), batch["hashes"], strict=True):
                at = np.frombuffer(hashes.as_buffer(), np.uint64) & np.uint64((1 << bits) - 1)
                word = (at >> np.uint64(6)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), size, np.int32)), pa.array(word), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))],
                    ["size", "word", "bits"])

    found = rows.mapInArrow(words, "size int, word long, bits long").groupBy("size", "word").agg(F.bit_or("bits").alias("bits")).toArrow()
    size, word, more = (found[c].to_numpy() for c in ("size", "word", "bits"))
    result = []
    for i, bitmap in enumerate(bitmaps, 1):
        bitmap = bitmap.copy()
        bitmap[word[size == i]] |= more[size == i].view(np.uint64)
        result.append(bitmap)
    return result


def phrase_counts(docs: DataFrame, least: int = 30, shards: int = 2, filter_bits: int = 25, text_column: str = "text",
                  lang_column: str = "lang") -> DataFrame:
    """How often each phrase of 1 to 4 words that occurs ``least`` times stands in each language.

    Returns ``lang``, ``phrase``, ``size`` (words) and ``n``, and for each
    language a row of size 0 with the number of all its words. A phrase lies
    within a piece of text between ``. , ; : ! ?`` or line breaks; A-Z count as
    a-z, NULL texts as empty and a NULL language as ``und``. Which phrases are
    frequent is found by their hashes and kept in bitmaps of 2^``filter_bits``
    bits; the counts returned are those of the phrases themselves. A bit set
    by chance only makes a phrase be counted that could have been left out.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "phrases")
    (docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
     .withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int"))
     .write.partitionBy("shard").parquet(f"{folder}/texts"))
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
    shared = spark.sparkContext.broadcast(frequent_phrases(spark, texts, shards, least, filter_bits, f"{folder}/counts"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                phrases = Phrases(part)
                times = np.bincount(phrases.lang, minlength=len(phrases.langs))
                yield pa.RecordBatch.from_arrays([phrases.langs, pa.nulls(len(times), pa.string()), pa.array(np.zeros(len(times), np.int32)),
                                                  pa.array(times)], ["lang", "phrase", "size", "n"])
                for size, start, hashes in phrases.to_count(shared.value):
                    if size < LONGEST:
                        often = _bit_is_set(shared.value[size - 1], hashes)
                        start, hashes = start[often], hashes[often]
                    _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [phrases.langs.take(pa.array(phrases.lang[start[first]])), phrases.texts(start[first], size),
                         pa.array(np.full(len(n), size, np.int32)), pa.array(n)], ["lang", "phrase", "size", "n"])

    return (texts.select("lang", "text").mapInArrow(name, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least)))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, text_column: str = "text", lang_column: str = "lang",
                 **counting: int) -> DataFrame:
    """The ``most`` phrases of each language that hold together best.

    Cut after any of its words, a phrase seen ``a`` times falls into parts seen
    ``l`` and ``r`` times; its score is floor(2,000,000 a / (l + r)) for the cut
    where that is least, the earliest such cut on ties. A phrase is left out if
    at least 80 % of its occurrences, as counts tell, lie in one longer phrase.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``, best first; ties go to the more frequent
    phrase, then to the order of bytes.
    """
    counts = phrase_counts(docs, least, text_column=text_column, lang_column=lang_column, **counting).checkpoint()
    totals = counts.where("size = 0").select("lang", "n")
    often = counts.where("size > 0")
    phrases = often.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"), "size")

    def words(start: str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")

    inner = (phrases.where("size > 2")
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .select("lang", words("start", "length").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (phrases.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.expr("100 * cast(longer as decimal(30, 0)) < 80 * cast(a as decimal(30, 0))"))))
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", words("1", "cut").alias("left"), words("cut + 1", "size").alias("right"))
    scored = (cuts.join(often.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(often.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("2000000 * cast(a as decimal(30, 0)) div (cast(l as decimal(30, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
              .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")))


def document_collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2,000 collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
