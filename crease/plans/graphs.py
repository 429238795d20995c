"""Graph views of the cricket tables: teammate communities and team rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.operators.graph import bipartite_components, pagerank
from crease.sources.tables import CricketTables


def teammate_components(performances: DataFrame) -> DataFrame:
    """Communities of players linked by playing for the same team in the same match."""
    players = performances.where(F.col("player_id").isNotNull()).select("player_id")
    memberships = (performances.where(F.col("player_id").isNotNull() & F.col("match_id").isNotNull()
                                      & F.col("team_id").isNotNull())
                   .select("player_id", F.struct("match_id", "team_id").alias("side")))
    labels = bipartite_components(memberships, players, "player_id", "side")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select("player_id", F.col("component").alias("component_id"), "component_size"))


def team_power_ranking(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """PageRank of teams over loser-to-winner edges of decided completed matches."""
    decided = (matches.where((F.col("status") == "completed") & (F.col("team1_id") != F.col("team2_id"))
                             & ((F.col("winning_team_id") == F.col("team1_id"))
                                | (F.col("winning_team_id") == F.col("team2_id"))))
               .join(teams.select(F.col("id").alias("team1_id")), "team1_id", "left_semi")
               .join(teams.select(F.col("id").alias("team2_id")), "team2_id", "left_semi"))
    edges = decided.select(
        F.when(F.col("winning_team_id") == F.col("team1_id"), F.col("team2_id"))
        .otherwise(F.col("team1_id")).alias("src"),
        F.col("winning_team_id").alias("dst"), F.lit(1.0).alias("weight"))
    scores = pagerank(teams.select("id"), edges)
    # One row per team: the ranking window covers the teams table only.
    order = Window.orderBy(F.col("score").desc(), F.col("id").asc())
    return scores.select(F.col("id").alias("team_id"), "score",
                         F.row_number().over(order).cast("int").alias("rank"))


def teammate_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teammate_components(CricketTables(spark, tables_dir).performances)


def team_power_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return team_power_ranking(t.matches, t.teams)
