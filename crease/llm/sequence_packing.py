"""Best-fit packing of texts into training sequences of several permitted lengths.

Lengths are counted in tokens of the vocabulary that ``piece_codec`` encodes
with. Texts are dealt into shards by the hash of their id. Within a shard the
longest pieces are placed first, each into the fullest open sequence with room
for it. If none has room, the permitted length that costs least for what is
still to be placed is opened. At the end every sequence shrinks to the smallest
permitted length that holds its contents.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.piece_codec import codec_on_executor, share_vocabulary
from crease.llm.texts import slices
from crease.session import checkpoint_root, small_batches

#: Bytes of text encoded together; working arrays take some two hundred times as much.
SLICE = 1 << 19


def attention_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, one by token and one by pair of tokens."""
    return 64 + length + length * length / 8192


def pack_pieces(lengths: Sequence[int], capacities: Sequence[int],
                cost: Callable[[int], float] = attention_cost) -> tuple[list[int], list[int]]:
    """The bin of each piece, and each bin's final capacity.

    Lengths must not exceed the largest capacity. Ties go to the piece that
    comes first and the bin opened last.
    """
    capacities = sorted(capacities)
    left_over = sum(lengths)
    bins, used, opened = [0] * len(lengths), [], []
    free: dict[int, list[int]] = {}
    with_room = 0  # bit r is set while some open bin has room for exactly r more
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[i]
        fitting = with_room >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                with_room &= ~(1 << room)
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: cost(c) / min(c, left_over) if left_over else c)
            chosen = len(opened)
            opened.append(room)
            used.append(0)
        bins[i] = chosen
        used[chosen] += length
        left_over -= length
        room -= length
        free.setdefault(room, []).append(chosen)
        with_room |= 1 << room
    return bins, [next(c for c in capacities if c >= u) for u in used]


def pack_sequences(docs: DataFrame, capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
                   id_column: str = "doc_id", text_column: str = "text", shard_rows: int = 20_000,
                   model_path: str | None = None) -> DataFrame:
    """Pack all tokens of all texts into sequences.

    Tokens are those of ``encode_pieces`` with the vocabulary file
    ``model_path`` (``piece_bpe_32k.model`` in the tokenizer folder if not
    given). A text takes one place per token and one for its end mark; a longer
    text than the largest capacity is cut into pieces of that size and a rest.
    An empty or NULL text has only its end mark. Repeated rows are packed each.
    Returns one row per sequence: ``sequence_id``, ``capacity``, ``used``,
    ``doc_ids`` and ``pieces``, the doc id, first token in the text and number
    of places of each piece in order. Shards hold about ``shard_rows`` texts
    however many there are.
    """
    most = max(capacities)
    vocabulary = share_vocabulary(docs.sparkSession, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                places = codec_on_executor(vocabulary).encode(pc.fill_null(part["text"], "").to_pylist())[1] + 1
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(places, pa.int64())], ["id", "places"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    checkpoint_root(docs.sparkSession)
    with small_batches(docs.sparkSession):
        measured = rows.mapInArrow(measure, f"id {kind}, places long").checkpoint()
    shards = max(1, -(-measured.count() // shard_rows))
    sized = measured.withColumn("shard", F.pmod(F.xxhash64("id", "places"), F.lit(shards)).cast("long"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("places", "descending"), ("id", "ascending")])
        ids, places = table["id"].to_pylist(), table["places"].to_numpy()
        parts = -(-places // most)
        owner = np.repeat(np.arange(len(places)), parts)
        begin = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
        size = np.minimum(places[owner] - begin, most)
        bins, final = pack_pieces(size.tolist(), capacities)
        contents = [[] for _ in final]
        for piece, b in enumerate(bins):
            contents[b].append({"doc_id": ids[owner[piece]], "start": int(begin[piece]), "places": int(size[piece])})
        shard = table["shard"][0].as_py()
        id_type = table.schema.field("id").type
        return pa.table({
            "sequence_id": pa.array([shard << 32 | b for b in range(len(final))], pa.int64()),
            "capacity": pa.array(final, pa.int32()),
            "used": pa.array([sum(p["places"] for p in c) for c in contents], pa.int32()),
            "doc_ids": pa.array([[p["doc_id"] for p in c] for c in contents], pa.list_(id_type)),
            "pieces": pa.array(contents, pa.list_(pa.struct([
                ("doc_id", id_type), ("start", pa.int64()), ("places", pa.int32())])))})

    return sized.groupBy("shard").applyInArrow(
        pack, f"sequence_id long, capacity int, used int, doc_ids array<{kind}>, "
              f"pieces array<struct<doc_id: {kind}, start: long, places: int>>")


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
