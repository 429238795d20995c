"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are sorted by the cells of a grid laid over their leading
principal directions. The sorted sequence is cut into intervals, and intervals
into blocks; pairs of either whose bounding boxes lie further apart than the
distance that the cosine allows are skipped. The blocks that remain are
compared by one matrix product each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.graph import connected_components
from crease.session import checkpoint_root

DIRECTIONS = 4


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1 in double precision, as bytes; NULL for those that link with nothing."""
    for batch in batches:
        units = []
        for vector in batch["vector"]:
            values = np.array(vector.as_py() or [], dtype=np.float64)
            size = np.abs(values).max(initial=0)
            if size == 0 or not np.isfinite(size):
                units.append(None)
            else:
                values = values / size
                units.append((values / np.sqrt(values @ values)).tobytes())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(units, pa.binary())], ["id", "label", "unit"])


def _second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of each two components, of the vectors of each dimension."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for unit in batch["unit"]:
            v = np.frombuffer(unit.as_buffer())
            sums[len(v)] = sums.get(len(v), 0) + np.outer(v, v)
    for size, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, size)), pa.array(np.arange(size * size)),
                                          pa.array(total.ravel())], ["size", "cell", "total"])


def _local_groups(n: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Smallest position that each of n positions reaches over the given links."""
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, rows, before[columns])
        np.minimum.at(lowest, columns, before[rows])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def embedding_neighbours(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         label_column: str = "label", cosine: float = 0.98, block_bytes: int = 1 << 19) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Vectors that are NULL, zero or hold NULL or non-finite components link with
    nothing, and so do rows with a NULL label; vectors of different dimensions
    never link. Returns one row per vector: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether that is its own). Equal vectors are compared once for all.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    units = rows.mapInArrow(_unit_vectors, f"id {kind}, label string, unit binary").checkpoint()
    distinct = (units.where("unit is not null and label is not null").groupBy("label", "unit")
                .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint())

    # The matrices have one cell for each two components, however many vectors there are.
    moments = (distinct.select("unit").mapInArrow(_second_moments, "size long, cell long, total double")
               .groupBy("size", "cell").agg(F.sum("total").alias("total")).toPandas())
    axes = {}
    for size, cells in moments.groupby("size"):
        matrix = np.zeros(size * size)
        matrix[cells["cell"]] = cells["total"]
        axes[size] = np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1][:, :DIRECTIONS]
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    places = [f"place{i}" for i in range(DIRECTIONS)]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((len(batch), DIRECTIONS))
            for i, unit in enumerate(batch["unit"]):
                v = np.frombuffer(unit.as_buffer())
                at = v @ axes[len(v)]
                found[i, :len(at)] = at
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c) for c in found.T)], [*batch.schema.names, *places])

    located = distinct.mapInArrow(locate, f"label string, unit binary, id {kind}, copies long, "
                                          + ", ".join(f"{p} double" for p in places))
    cells = [F.floor(F.col(p) / reach) for p in places]
    # The id's hash splits cells that hold very many vectors.
    order = [F.col("label"), F.octet_length("unit"), *cells, F.xxhash64("id")]
    ordered = located.repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        interval, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            begin = 0
            labels, sizes = batch["label"].to_pylist(), [len(u) for u in batch["unit"].to_pylist()]
            for at in range(1, len(batch) + 1):
                if at < len(batch) and (labels[at], sizes[at]) == (labels[begin], sizes[begin]) and (at - begin) * sizes[at] < block_bytes:
                    continue
                part = batch.slice(begin, at - begin)
                where = np.stack([part[p].to_numpy() for p in places])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([interval << 32 | number]), pa.array([interval]), pa.array([f"{sizes[begin]}:{labels[begin]}"]),
                     pa.array([where.min(1).tolist()]), pa.array([where.max(1).tolist()]), pa.array([part["id"].to_pylist()], pa.list_(part["id"].type)),
                     pa.array([part["copies"].to_pylist()]), pa.array([b"".join(part["unit"].to_pylist())], pa.binary())],
                    ["block", "interval", "label", "low", "high", "ids", "copies", "units"])
                number += 1
                begin = at

    blocks = ordered.mapInArrow(cut, f"block long, interval long, label string, low array<double>, high array<double>, "
                                     f"ids array<{kind}>, copies array<long>, units binary").checkpoint()

    def within_reach(low: list, high: list) -> F.Column:
        gaps = [F.greatest(F.lit(0.0), low[1][i] - high[0][i], low[0][i] - high[1][i]) for i in range(DIRECTIONS)]
        return sum((g * g for g in gaps), F.lit(0.0)) <= reach * reach

    boxes = blocks.select("block", "interval", "label", "low", "high")
    intervals = boxes.groupBy("interval", "label").agg(
        F.array(*(F.min(F.col("low")[i]) for i in range(DIRECTIONS))).alias("low"),
        F.array(*(F.max(F.col("high")[i]) for i in range(DIRECTIONS))).alias("high"))

    def near(left: DataFrame, right: DataFrame, name: str) -> F.Column:
        return ((F.col("l.label") == F.col("r.label")) & (F.col(f"l.{name}") <= F.col(f"r.{name}"))
                & within_reach([F.col("l.low"), F.col("r.low")], [F.col("l.high"), F.col("r.high")]))

    upper = (intervals.alias("l").join(intervals.alias("r"), near(intervals, intervals, "interval"))
             .select("l.label", F.col("l.interval").alias("interval"), F.col("r.interval").alias("other")))
    pairs = (boxes.join(upper, ["label", "interval"]).alias("l")
             .join(boxes.alias("r"), near(boxes, boxes, "block") & (F.col("l.other") == F.col("r.interval")))
             .select(F.col("l.block").alias("a"), F.col("r.block").alias("b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, copies, units = [], [], []
                for side in "ab":
                    ids.append(batch[f"ids_{side}"][row].values)
                    copies.append(batch[f"copies_{side}"][row].values.to_numpy())
                    units.append(np.frombuffer(batch[f"units_{side}"][row].as_buffer()).reshape(len(ids[-1]), -1))
                linked = units[0] @ units[1].T >= cosine
                same = batch["a"][row] == batch["b"][row]
                if same:
                    np.fill_diagonal(linked, False)
                left, right = np.nonzero(linked)
                if not len(left):
                    continue
                n = len(ids[0])
                groups = _local_groups(n if same else n + len(ids[1]), left, right if same else right + n)
                links = linked @ copies[1]
                everyone = ids[0]
                if not same:
                    links = np.append(links, copies[0] @ linked)
                    everyone = pa.concat_arrays(ids)
                some = pa.array(np.flatnonzero(links))
                yield pa.RecordBatch.from_arrays([everyone.take(some), pa.array(links.astype(np.int64)).take(some),
                                                  everyone.take(pa.array(groups).take(some))], ["id", "links", "group_id"])

    inside = blocks.select("block", "ids", "copies", "units")
    side = {s: inside.withColumnsRenamed({"block": s, **{c: f"{c}_{s}" for c in ("ids", "copies", "units")}}) for s in "ab"}
    found = (pairs.join(side["a"], "a").join(side["b"], "b").repartition("a", "b")
             .mapInArrow(compare, f"id {kind}, links long, group_id {kind}").checkpoint())
    groups = connected_components(found, "id", "group_id").withColumnsRenamed({"node": "id", "component": "component_id"})
    result = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
              .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    own = F.coalesce("component_id", "id")
    return (units.join(result, ["label", "unit"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    own.alias("component_id"), (own == F.col("id")).alias("kept")))


def embedding_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return embedding_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
