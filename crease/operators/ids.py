"""Consecutive id assignment without a single-partition window.

New rows get ids ``base + 1, base + 2, ...`` in a total order. A global
``row_number()`` would pull every row into one task, so instead the rows are
range-partitioned and sorted on the order key, each row records its partition
and its position inside it, and a tiny table of per-partition counts (one row
per partition) gives every partition its starting offset. The tagged rows are
checkpointed to the session's checkpoint folder first, so the counts and the
positions come from the same materialised partitioning even if a task is
retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.session import checkpoint_root


def next_id_base(existing: DataFrame, id_col: str = "id") -> int:
    """Largest existing id, or 0 for an empty table (a single aggregate value)."""
    row = existing.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_consecutive_ids(df: DataFrame, order: Sequence[Column | str], base: int | Column,
                           id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = base + 1-based position of each row in ``order``.

    ``order`` must be a total order (unique per row). ``base`` is an integer or
    a literal-valued column.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("bigint"), 33)))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, so the window
    # and the broadcast below stay small whatever the data size.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base_col + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_part", "_pos", "_offset"))
