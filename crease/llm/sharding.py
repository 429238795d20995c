"""Dealing documents into shards of near-equal bytes, tokens and rows.

Documents with equal texts form a group that stays together. Each group is a
vector of its shares of all bytes, tokens and rows, and goes to the shard whose
residual capacity has the highest dot product with it, largest groups first.
Small groups are placed by the lot that the hash of their text gives, so the
number of placements is bounded however many texts there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.session import checkpoint_root

#: Lots that small groups are dealt into. A group larger than four average lots is placed by itself.
LOTS = 1 << 14
MEASURES = ("size", "tokens", "rows")


def place_vectors(demands: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each demand vector (one row each).

    Every bin has the same share of each measure. A vector that fits in some
    bin goes only to one in which it fits; ties go to the first bin.
    """
    demands = demands / np.maximum(demands.sum(0), 1)
    residual = np.full((bins, demands.shape[1]), 1 / bins)
    found = np.zeros(len(demands), np.int32)
    for i in np.argsort(-demands.max(1), kind="stable"):
        score = residual @ demands[i]
        fits = (residual >= demands[i] - 1e-12).all(1)
        found[i] = np.argmax(np.where(fits, score, -np.inf) if fits.any() else score)
        residual[found[i]] -= demands[i]
    return found


def assign_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard of every row and its place there.

    Returns the id, ``size`` (UTF-8 bytes of the text and one more),
    ``tokens`` (words between white space), ``text_crc32``, ``shard`` and
    ``slot``, which counts each shard's rows from 0 without gaps. NULL texts
    count as empty. Rows with equal texts get one shard; only a group that
    would fill more than half a shard in any measure is split, by the hash of
    its ids. Repeated rows count each. At most some 30,000 rows of sums reach
    the driver, whatever the input.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")).checkpoint()
    sums = [F.sum(m).alias(m) for m in MEASURES]
    total = rows.agg(*sums).first()
    share = F.greatest(*(F.col(m) / float(max(1, total[m] or 0)) for m in MEASURES))
    # Fewer than 3 * LOTS / 4 groups can be as large as this.
    large = (rows.groupBy("group").agg(*sums).where(share > 4 / LOTS)
             .select("group", F.ceil(share * LOTS / 4).alias("parts"), (share > 0.5 / shards).alias("split")))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    alone = F.col("parts").isNotNull()
    placed = rows.join(F.broadcast(large), "group", "left").select(
        "id", *MEASURES, "text_crc32", F.coalesce(part, F.lit(-1).cast("long")).alias("part"),
        F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(LOTS))).alias("lot"),
        F.when(F.col("split"), part).otherwise(F.when(alone, -1).otherwise(-2)).alias("piece"))
    units = placed.groupBy("lot", "piece").agg(*sums).orderBy("lot", "piece").toPandas()
    units["shard"] = place_vectors(units[list(MEASURES)].to_numpy(float), shards)
    chosen = spark.createDataFrame(units[["lot", "piece", "shard"]], "lot long, piece long, shard int")
    placed = placed.join(F.broadcast(chosen), ["lot", "piece"])

    # Rows are numbered within small parts of each shard; the parts' counts give where each begins.
    counted = Window.partitionBy("shard").orderBy("lot", "piece", "part")
    begins = (placed.groupBy("shard", "lot", "piece", "part").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("begin", F.sum("n").over(counted) - F.col("n")).drop("n"))
    within = Window.partitionBy("shard", "lot", "piece", "part").orderBy("id")
    return (placed.join(F.broadcast(begins), ["shard", "lot", "piece", "part"])
            .select(F.col("id").alias(id_column), "size", "tokens", "text_crc32", "shard",
                    (F.col("begin") + F.row_number().over(within) - 1).alias("slot")))


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of near-equal bytes."""
    dealt = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "tokens")
