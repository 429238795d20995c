"""Cheap estimates and samples over the full scorecard table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.common import performances_with_format
from crease.sources.tables import CricketTables


def approx_distinct_players_per_team(performances: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per team with HyperLogLog++ (relative error ``rsd``).

    The sketch is merged across tasks, so the cost is one pass with a
    fixed-size state per team, and repeated rows change nothing.
    """
    return (performances.where(F.col("team_id").isNotNull())
            .groupBy("team_id")
            .agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("players")))


def approx_innings_score_quantiles(performances: DataFrame, matches: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Exact innings count and approximate median, 90th and 99th percentile of
    individual scores per format (rank error at most 1/accuracy)."""
    inn = performances_with_format(performances, matches).where(F.col("runs_scored").isNotNull())
    q = F.percentile_approx("runs_scored", [0.5, 0.9, 0.99], accuracy)
    return (inn.groupBy("format").agg(F.count(F.lit(1)).alias("innings"), q.alias("_q"))
            .select("format", "innings", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99")))


def approx_most_active_players(performances: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` players with the most scorecard rows (repeats included).

    One pass with map-side combining: each task reduces its rows to one count
    per player before the shuffle, so the shuffled volume is bounded by the
    number of players per task, and the counts are exact - well inside any
    allowed estimation error.
    """
    counts = (performances.where(F.col("player_id").isNotNull())
              .groupBy("player_id").agg(F.count(F.lit(1)).cast("double").alias("estimate")))
    return counts.orderBy(F.col("estimate").desc(), F.col("player_id").asc()).limit(k)


def sample_performances(performances: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    ``performances`` is a table as read from its files. Whether a row is kept
    depends only on the seed, the file's name and the row's place in it, so the
    same files give the same sample however they are split among tasks.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return performances.where(F.shiftrightunsigned(draw, 11) < int(fraction * (1 << 53)))


# ---------------------------------------------------------------- jobs

def approx_distinct_players_per_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_players_per_team(CricketTables(spark, tables_dir).performances)


def approx_innings_score_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return approx_innings_score_quantiles(t.performances, t.matches)


def approx_most_active_players_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return approx_most_active_players(CricketTables(spark, tables_dir).performances, k)


def sample_performances_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return sample_performances(CricketTables(spark, tables_dir).performances, fraction, seed)


# ---------------------------------------------------------------- DuckDB statements of the results

# The most-active count is exact, so it can be stated directly.
APPROX_MOST_ACTIVE_PLAYERS_SQL = """
SELECT player_id, CAST(COUNT(*) AS DOUBLE) AS estimate FROM performances
WHERE player_id IS NOT NULL GROUP BY player_id ORDER BY estimate DESC, player_id LIMIT 20
"""
