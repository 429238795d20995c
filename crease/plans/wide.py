"""One wide table of all performances, with names and results in place of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import full_name
from crease.plans.common import dated_matches, dealt_by_match, unique_performances
from crease.schemas import PERFORMANCE_COLUMNS
from crease.session import scratch_path
from crease.sources.tables import CricketTables, table_path

ADDED = ("player", "team", "opponent_id", "opponent", "venue_name", "match_date", "season", "match_type", "won")


def flat_performances(performances: DataFrame, matches: DataFrame, teams: DataFrame, venues: DataFrame, players: DataFrame) -> DataFrame:
    """Every distinct performance of a stored match with its player, teams, ground, date and result.

    Unknown or missing players, teams, grounds and dates give NULL and drop no
    row. The opponent is the other team of the match, and NULL if the player's
    team is neither or both of them.
    """
    played = dated_matches(matches).select(
        F.col("id").alias("match_id"), "team1_id", "team2_id", "venue_id", "match_date", "match_type", "winning_team_id")
    first, second = (F.coalesce(F.col("team_id") == F.col(c), F.lit(False)) for c in ("team1_id", "team2_id"))
    name = lambda role: teams.select(F.col("id").alias(f"{role}_id"), F.col("name").alias(role))
    return (unique_performances(dealt_by_match(performances)).join(played, "match_id")
            .withColumn("opponent_id", F.when(first & ~second, F.col("team2_id")).when(second & ~first, F.col("team1_id")))
            .join(players.select(F.col("id").alias("player_id"), full_name("first_name", "last_name").alias("player")), "player_id", "left")
            .join(name("team"), "team_id", "left").join(name("opponent"), "opponent_id", "left")
            .join(venues.select(F.col("id").alias("venue_id"), F.col("name").alias("venue_name")), "venue_id", "left")
            .withColumn("season", F.year("match_date")).withColumn("won", F.col("winning_team_id") == F.col("team_id"))
            .select(*PERFORMANCE_COLUMNS, *ADDED))


def flat_performances_into(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the wide table in one folder per season, and how many performances have no stored match.

    The table is ``flat_performances`` in the output folder; the count is the
    one row of ``performances_without_match``. A rerun replaces both. Returns
    the table as written.
    """
    t = CricketTables(spark, tables_dir)
    path = table_path(output_dir, "flat_performances")
    flat = flat_performances(t.performances, t.matches, t.teams, t.venues, t.players)
    flat.write.mode("overwrite").partitionBy("season").parquet(path)
    known = t.matches.select(F.col("id").alias("match_id"))
    # Only the rows left by the join, few as a rule, are compared with each other.
    (unique_performances(t.performances.join(known, "match_id", "left_anti")).agg(F.count(F.lit(1)).alias("performances"))
     .write.mode("overwrite").parquet(table_path(output_dir, "performances_without_match")))
    return spark.read.schema(flat.schema).parquet(path).select(*flat.columns)


def flat_performances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table, written to a new folder under the checkpoint folder."""
    return flat_performances_into(spark, tables_dir, scratch_path(spark, "wide"))
