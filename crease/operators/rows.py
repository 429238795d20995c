"""Row-level de-duplication and ordering helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a narrow input over at least ``min_partitions`` tasks.

    Used before CPU-heavy per-row work (JSON parsing, CSV field splitting).
    A large table is read in many file splits and passes through unchanged;
    only an input that arrives in fewer splits than the cluster has cores
    (one small file, say) is spread, so the parse does not run in one task.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def declare_unique_rows(df: DataFrame) -> DataFrame:
    """Mark a DataFrame as holding no two identical rows (for example a table
    written by a de-duplication job), so :func:`distinct_rows` passes it through."""
    df._crease_unique_rows = True
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL.

    Planned as a hash aggregate on all columns with a map-side partial step, so
    repeats are collapsed before the shuffle and the exchange is keyed by the
    whole row, which spreads a hot player or match evenly. Input declared
    unique with :func:`declare_unique_rows` is returned as it is, saving that
    shuffle.
    """
    if getattr(df, "_crease_unique_rows", False):
        return df
    return df.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending).

    ``min_by`` over a struct of the row is an ordinary aggregate with a partial
    step, so a key with very many rows is reduced on the map side instead of
    being gathered in one task. ``order`` must be unique within a key.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    row = F.struct(*[F.col(c) for c in others])
    picked = (df.groupBy(*keys)
              .agg(F.min_by(row, F.struct(*order_cols)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition in ``order``, numbered from 1.

    The ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so each task ships at most ``k`` rows per group
    and a hot group cannot overload one reducer.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
