"""Join of documents whose sets of five-word runs overlap by 75 % or more.

Two linked documents share one of their rarest word runs. Each such run
compares its documents with one of them, and again with another one while that
joins many, which settles groups of near copies. Documents that have too many
runs of their own can't link with those left. The others meet through nodes, one for each group and
size below a shared run. A node holds the OR of its documents' token bitmaps and
their range of sizes, which bound how much any of them can share with one below
another node; pairs of nodes that cannot reach the threshold are left out. What
remains is compared run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.texts import mix, shingles, slices, split_words
from crease.operators.graph import connected_components
from crease.session import checkpoint_root, small_batches

RUN, PERCENT = 5, 75
#: Bits of a document's token bitmap, kept as 64-bit columns.
BITMAP = [f"bits{i}" for i in range(8)]
FILTER_BITS, LEVEL_BITS = 25, 22
#: So many sets with a shared run are compared without counting first how much they have in common with others.
FEW = 16
#: Bytes of text looked at together; working arrays take some hundred times as much.
SLICE = 1 << 18


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run hashes of each text in order, the number of runs of each text, and a hash of each whole set."""
    hashes, text = shingles(split_words(batch["text"], lower=True), RUN)
    n = np.bincount(text, minlength=len(batch))
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64))
    ends = np.cumsum(n)
    whole = mix(sums[ends] - sums[ends - n] + n.astype(np.uint64))
    return hashes, n, whole.astype(np.int64)


def _bitmaps(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One row of eight 64-bit numbers for each text, with a bit for each of its runs."""
    text = np.repeat(np.arange(len(n)), n)
    bits = np.zeros((len(n), 64 * len(BITMAP)), np.uint8)
    bits[text, (hashes & np.uint64(64 * len(BITMAP) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1).view(np.int64)


def _wide_maps(hashes: np.ndarray, n: np.ndarray) -> list[bytes]:
    """A bitmap for each text that has at least twice as many bits as the text has runs."""
    ends, found = np.cumsum(n).tolist(), []
    for size, end in zip(n.tolist(), ends, strict=True):
        bits = np.zeros(max(64, 1 << (2 * size - 1).bit_length()) if size else 8, np.uint8)
        bits[(hashes[end - size:end] & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
        found.append(np.packbits(bits).tobytes())
    return found


def _filter(spark: SparkSession, hashes: DataFrame) -> Broadcast:
    """A bitmap of fixed size (4 MB) in which the bits of all given 64-bit numbers are set.

    It only saves work; a bit that is set by chance changes no result.
    """
    slot = F.col(hashes.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1)
    words = (hashes.select(F.shiftright(slot, 6).alias("word"),
                           F.expr(f"shiftleft(1L, cast({hashes.columns[0]} & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return spark.sparkContext.broadcast(bitmap)


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.astype(np.int64)
    return (bitmap[(hashes & ((1 << FILTER_BITS) - 1)) >> 6] >> (hashes & 63)) & 1 > 0


def _surveyed(rows: DataFrame, kind: str) -> DataFrame:
    """One row per document: id, n, whole and the bitmaps."""
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                hashes, n, whole = _sets(part)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(n), pa.array(whole), *(pa.array(b) for b in _bitmaps(hashes, n).T),
                     pa.array(_wide_maps(hashes, n), pa.binary())], ["id", "n", "whole", *BITMAP, "wide"])

    return rows.mapInArrow(survey, f"id {kind}, n long, whole long, {', '.join(f'{b} long' for b in BITMAP)}, wide binary")


def _levels(rows: DataFrame) -> Broadcast:
    """How common runs are, by the ``LEVEL_BITS`` low bits of their hash: the logarithm of their number in an eighth of the texts.

    It only orders the runs of a document, alike in all documents, so an
    estimate that is off costs work and changes no result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                runs, times = np.unique(_sets(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(times)], ["run", "n"])

    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(8)) == 0).select("text")
    found = (some.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where("n > 1")
             .groupBy(F.col("run").bitwiseAND((1 << LEVEL_BITS) - 1).cast("int").alias("slot"))
             .agg(F.floor(F.log2(F.max("n"))).cast("byte").alias("level")).toArrow())
    levels = np.zeros(1 << LEVEL_BITS, np.int8)
    levels[found["slot"].to_numpy()] = found["level"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(levels)


def _leading_runs(rows: DataFrame, levels: Broadcast, wanted: Broadcast | None = None) -> DataFrame:
    """(run, whole): the rarest quarter of each document's runs and one more.

    Two sets that overlap by 75 % share one of these when all documents order
    their runs alike; common runs come last, so that few documents meet in one.
    """
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                hashes, n, whole = _sets(part)
                text = np.repeat(np.arange(len(n)), n)
                order = np.lexsort((levels.value[(hashes & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.int64)], text))
                place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                least = -(-PERCENT * n // 100)
                order = order[place < (n - least + 1)[text]]
                runs, sets = hashes[order].view(np.int64), whole[text[order]]
                if wanted is not None:
                    keep = _passes(wanted.value, runs)
                    runs, sets = runs[keep], sets[keep]
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(sets)], ["run", "whole"])

    return rows.mapInArrow(lead, "run long, whole long")


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose wide bitmaps leave room for enough overlap.

    Each bit that only one set has is a run that the other lacks.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (a, b, n, m) in enumerate(zip(*(batch[c] for c in ("wide_a", "wide_b", "n_a", "n_b")), strict=True)):
                x, y = sorted((np.unpackbits(np.frombuffer(v.as_buffer(), np.uint8)) for v in (a, b)), key=len)
                # A set's place in a shorter bitmap is its place in the longer one modulo the length.
                y = y.reshape(-1, len(x)).max(0)
                n, m = n.as_py(), m.as_py()
                if len(a.as_buffer()) > len(b.as_buffer()):
                    n, m = m, n
                both = min(n - int((x > y).sum()), m - int((y > x).sum()))
                keep[i] = (100 + PERCENT) * both >= PERCENT * (n + m)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = {s: sets.select(F.col("whole").alias(s), F.col("wide").alias(f"wide_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(compare, "a long, b long").checkpoint()


def _linked(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (a, b) in enumerate(zip(batch["runs_a"], batch["runs_b"], strict=True)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                keep[i] = 100 * both >= PERCENT * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return (pairs.join(runs.withColumnsRenamed({"whole": "a", "runs": "runs_a"}), "a")
            .join(runs.withColumnsRenamed({"whole": "b", "runs": "runs_b"}), "b")
            .select("a", "b", "runs_a", "runs_b").mapInArrow(compare, "a long, b long").checkpoint())


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each text's set, and its runs as one binary value."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            hashes, n, whole = _sets(part)
            ends = np.append(0, np.cumsum(n)) * 8
            runs = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(n), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([pa.array(whole), runs.cast(pa.binary())], ["whole", "runs"])


def _met(texts: DataFrame) -> DataFrame:
    """(whole, met): how many runs of each set are in another of the given texts too, or a few more.

    No two of these sets can have more runs in common than either has met.
    """
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                yield pa.RecordBatch.from_arrays([pa.array(_sets(part)[0].view(np.int64))], ["run"])

    several = texts.mapInArrow(single, "run long").groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = _filter(texts.sparkSession, several.select("run"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                hashes, n, whole = _sets(part)
                sums = np.append(0, np.cumsum(_passes(again.value, hashes)))
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays([pa.array(whole), pa.array(sums[ends] - sums[ends - n])], ["whole", "met"])

    return texts.mapInArrow(count, "whole long, met long").groupBy("whole").agg(F.max("met").alias("met"))


def _different(members: DataFrame, *same: str) -> DataFrame:
    """One run of all those that lead to the same sets, and have the same values in further columns."""
    return (members.groupBy("run", *same).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("whole")).alias("mark"))
            .groupBy(*same, "n", "mark").agg(F.min("run").alias("run")).select("run"))


def _may_link(most: Column, least: Column, left: str, right: str) -> Column:
    """Whether sets below two nodes can overlap enough.

    ``spare`` is how many runs of a set share their bit with another; with the
    bits that both nodes have, it bounds the overlap.
    """
    both = sum((F.bit_count(F.col(f"{left}.{b}").bitwiseAND(F.col(f"{right}.{b}"))) for b in BITMAP), F.lit(0))
    bound = F.least(most, both + F.col(f"{left}.spare"), both + F.col(f"{right}.spare"))
    return bound * (100 + PERCENT) >= PERCENT * least


def ngram_join(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by similar sets of five-word runs.

    Words are lower-cased in A-Z. A text with fewer than five words has its
    whole word sequence as its one run; a text without words, or NULL, links
    with nothing. Returns one row per input row: the id, ``n_shingles`` (size
    of the set) and ``component_id`` (smallest id reachable by links). No link
    is lost: every pair that can reach the threshold is compared or already
    connected.
    """
    with small_batches(docs.sparkSession):
        return _joined(docs, id_column, text_column)


def _joined(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    every = _surveyed(rows, kind).checkpoint()
    levels = _levels(rows)

    # Equal sets are one set from here on, named by its hash.
    bits = sum((F.bit_count(b) for b in BITMAP), F.lit(0))
    sets = every.where("n > 0").groupBy("whole").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("wide").alias("wide"), *(F.first(b).alias(b) for b in BITMAP)
    ).withColumn("spare", F.col("n") - bits)

    shared = (_leading_runs(rows, levels).groupBy("run")
              .agg(F.min("whole").alias("first"), F.max("whole").alias("last"))
              .where("first < last").select("run", "first").checkpoint())
    members = (_leading_runs(rows, levels, _filter(spark, shared.select("run"))).distinct()
               .join(shared, "run").where("whole != first"))
    members = members.join(_different(members, "first"), "run").checkpoint()

    def texts_of(named: DataFrame) -> DataFrame:
        """The texts of one document for each named set, and a few more."""
        likely = _filter(spark, named.join(sets.select("whole", "id"), "whole").select(F.xxhash64("id").alias("key")))

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(["text"]).filter(pa.array(_passes(likely.value, batch["key"].to_numpy())))

        return rows.select("text", F.xxhash64("id").alias("key")).mapInArrow(pick, "text string")

    def sets_of(pairs: DataFrame) -> DataFrame:
        """The sorted runs of all sets named in the pairs, taken from one document each."""
        named = pairs.select(F.explode(F.array("a", "b")).alias("whole")).distinct()
        return texts_of(named).mapInArrow(_sorted_runs, "whole long, runs binary").groupBy("whole").agg(F.first("runs").alias("runs"))

    # Each shared run compares its documents with one of them, then those still apart with one of
    # the largest group below it, and so on while a fourth of these pairs or more are links.
    pairs = members.select(F.col("first").alias("a"), F.col("whole").alias("b"))
    links, turn = None, 0
    while True:
        near = _possible(pairs.distinct(), sets)
        found = _linked(near, sets_of(near))
        links = found if links is None else links.union(found)
        groups = connected_components(links, "a", "b").withColumnsRenamed({"node": "whole", "component": "part"})
        placed = (members.select("run", "whole").join(groups, "whole", "left")
                  .withColumn("part", F.coalesce("part", "whole")).checkpoint())
        if 4 * found.count() <= near.count():
            break
        turn += 1
        any_one = F.min(F.struct(F.xxhash64("whole", F.lit(turn)), "whole")).alias("one")
        centres = (placed.groupBy("run", "part").agg(F.count(F.lit(1)).alias("n"), any_one)
                   .groupBy("run").agg(F.max(F.struct("n", "part", "one.whole")).alias("centre")))
        pairs = (placed.join(centres, "run").where("part != centre.part")
                 .select(F.least("centre.whole", "whole").alias("a"), F.greatest("centre.whole", "whole").alias("b")))

    # What is left goes through the nodes: below each shared run, one for each group found so far and size.
    open_runs = (placed.groupBy("run").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("sets"))
                 .where("low < high").select("run", (F.col("sets") > FEW).alias("crowded")))
    unsettled = placed.join(open_runs, "run").checkpoint()
    # Only where many sets meet it pays to count what each of them has in common with others.
    met = _met(texts_of(unsettled.where("crowded").select("whole").distinct()))
    leaves = (unsettled.join(sets.drop("wide", "id"), "whole").join(met, "whole", "left")
              .withColumn("met", F.when(F.col("crowded"), F.col("met")).otherwise(F.col("n")))
              .where(100 * F.col("met") >= PERCENT * F.col("n"))
              .withColumn("size", F.floor(F.log("n") / float(np.log(100 / PERCENT)))).checkpoint())
    # Runs that lead to the same sets by now would only name the same pairs again.
    leaves = leaves.join(_different(leaves), "run").checkpoint()
    nodes = leaves.groupBy("run", "part", "size").agg(
        F.min("n").alias("least"), F.max("met").alias("most"), F.max("spare").alias("spare"),
        *(F.bit_or(b).alias(b) for b in BITMAP))
    beside = nodes.withColumn("near_size", F.explode(F.array(F.col("size") - 1, F.col("size"), F.col("size") + 1)))
    node_pairs = (nodes.alias("l").join(beside.alias("r"), (F.col("l.run") == F.col("r.run"))
                                        & (F.col("l.size") == F.col("r.near_size")) & (F.col("l.part") < F.col("r.part")))
                  .where(_may_link(F.least("l.most", "r.most"), F.col("l.least") + F.col("r.least"), "l", "r"))
                  .select("l.run", F.col("l.part").alias("part_a"), F.col("l.size").alias("size_a"),
                          F.col("r.part").alias("part_b"), F.col("r.size").alias("size_b")))
    rest = (node_pairs.alias("p")
            .join(leaves.alias("l"), (F.col("p.run") == F.col("l.run")) & (F.col("part_a") == F.col("l.part"))
                  & (F.col("size_a") == F.col("l.size")))
            .join(leaves.alias("r"), (F.col("p.run") == F.col("r.run")) & (F.col("part_b") == F.col("r.part"))
                  & (F.col("size_b") == F.col("r.size")))
            .where(_may_link(F.least("l.met", "r.met"), F.col("l.n") + F.col("r.n"), "l", "r"))
            .select(F.least("l.whole", "r.whole").alias("a"), F.greatest("l.whole", "r.whole").alias("b"))
            .distinct().checkpoint())
    rest = _possible(rest, sets)
    if not rest.isEmpty():
        links = links.union(_linked(rest, sets_of(rest)))
        groups = connected_components(links, "a", "b").withColumnsRenamed({"node": "whole", "component": "part"})

    named = (sets.select("whole", "id").join(groups, "whole", "left")
             .select("whole", "id", F.coalesce("part", "whole").alias("part")))
    smallest = named.groupBy("part").agg(F.min("id").alias("component_id"))
    return (every.select("id", "n", "whole")
            .join(named.select("whole", "part").join(smallest, "part").select("whole", "component_id"), "whole", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def document_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return ngram_join(spark.read.parquet(f"{tables_dir}/documents.parquet"))
