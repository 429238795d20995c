"""Batting and bowling splits, and readable match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import balls_from_overs
from crease.plans.common import dated_matches, performances_with_format, unique_performances
from crease.plans.sql_text import BALLS_FROM_OVERS_SQL, MATCH_DATE_SQL
from crease.sources.tables import CricketTables


def _ratio(num, den, scale: float = 1.0):
    return F.when(den != 0, F.lit(scale) * num / den)


def bowler_economy_by_format(performances: DataFrame, matches: DataFrame, min_balls: int = 60) -> DataFrame:
    """Bowling per player and format for bowlers with at least ``min_balls`` balls:
    spells, balls, runs conceded, wickets, economy, average and balls per wicket."""
    spells = (performances_with_format(performances, matches)
              .where(F.col("player_id").isNotNull() & F.col("overs_bowled").isNotNull()))
    agg = spells.groupBy("player_id", "format").agg(
        F.count(F.lit(1)).alias("spells"), F.sum(balls_from_overs("overs_bowled")).alias("balls"),
        F.coalesce(F.sum("runs_conceded"), F.lit(0)).cast("bigint").alias("runs_conceded"),
        F.coalesce(F.sum("wickets_taken"), F.lit(0)).cast("bigint").alias("wickets"))
    return (agg.where(F.col("balls") >= min_balls)
            .select("player_id", "format", "spells", "balls", "runs_conceded", "wickets",
                    _ratio(F.col("runs_conceded"), F.col("balls"), 6.0).alias("economy"),
                    _ratio(F.col("runs_conceded"), F.col("wickets")).alias("average"),
                    _ratio(F.col("balls"), F.col("wickets")).alias("balls_per_wicket")))


def player_form_by_venue(performances: DataFrame, matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Batting per player and ground: innings, runs, highest score and strike rate."""
    inn = (unique_performances(performances)
           .where(F.col("player_id").isNotNull() & F.col("runs_scored").isNotNull()))
    m = (matches.select(F.col("id").alias("match_id"), "venue_id")
         .join(venues.select(F.col("id").alias("venue_id")), "venue_id", "left_semi"))
    agg = inn.join(m, "match_id").groupBy("player_id", "venue_id").agg(
        F.count(F.lit(1)).alias("innings"), F.sum("runs_scored").alias("runs"),
        F.max("runs_scored").alias("highest"), F.sum("balls_faced").alias("balls"))
    return agg.select("player_id", "venue_id", "innings", "runs", "highest",
                      _ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"))


def match_results(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """One readable result per completed match between two known teams.

    ``result`` reads '<winner> won by <margin> runs|wickets' (margin and type as
    stored), '<winner> won' when they are missing, or 'No result' when no
    known side won.
    """
    t1 = teams.select(F.col("id").alias("team1_id"), F.col("name").alias("team1"))
    t2 = teams.select(F.col("id").alias("team2_id"), F.col("name").alias("team2"))
    m = (dated_matches(matches).where(F.col("status") == "completed")
         .join(t1, "team1_id").join(t2, "team2_id"))
    w = F.col("winning_team_id")
    winner = (F.when(w == F.col("team1_id"), F.col("team1"))
              .when(w == F.col("team2_id"), F.col("team2")))
    margin = F.when(F.col("win_margin").isNotNull() & F.col("win_type").isin("runs", "wickets"),
                    F.concat(F.lit(" by "), F.col("win_margin").cast("string"), F.lit(" "), F.col("win_type")))
    result = F.when(winner.isNull(), F.lit("No result")).otherwise(
        F.concat(winner, F.lit(" won"), F.coalesce(margin, F.lit(""))))
    return m.select(F.col("id").alias("match_id"), "match_date", "match_type", "team1", "team2",
                    winner.alias("winner"), result.alias("result"))


# ---------------------------------------------------------------- jobs

def bowler_economy_by_format_job(spark: SparkSession, tables_dir: str, min_balls: int = 60) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return bowler_economy_by_format(t.performances, t.matches, min_balls)


def player_form_by_venue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return player_form_by_venue(t.performances, t.matches, t.venues)


def match_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return match_results(t.matches, t.teams)


# ---------------------------------------------------------------- DuckDB statements of the results

BOWLER_ECONOMY_BY_FORMAT_SQL = f"""
WITH s AS (SELECT p.*, m.match_type AS format, {BALLS_FROM_OVERS_SQL.format(col='p.overs_bowled')} AS b
           FROM (SELECT DISTINCT * FROM performances) p JOIN matches m ON m.id = p.match_id
           WHERE m.match_type IN ('Test', 'ODI', 'T20I') AND p.player_id IS NOT NULL AND p.overs_bowled IS NOT NULL),
     a AS (SELECT player_id, format, COUNT(*) AS spells, CAST(SUM(b) AS BIGINT) AS balls,
                  CAST(coalesce(SUM(runs_conceded), 0) AS BIGINT) AS runs_conceded,
                  CAST(coalesce(SUM(wickets_taken), 0) AS BIGINT) AS wickets
           FROM s GROUP BY player_id, format)
SELECT player_id, format, spells, balls, runs_conceded, wickets,
       CASE WHEN balls <> 0 THEN 6.0 * runs_conceded / balls END AS economy,
       CASE WHEN wickets <> 0 THEN runs_conceded / wickets END AS average,
       CASE WHEN wickets <> 0 THEN balls / wickets END AS balls_per_wicket
FROM a WHERE balls >= 60
"""

PLAYER_FORM_BY_VENUE_SQL = """
SELECT p.player_id, m.venue_id, COUNT(*) AS innings, CAST(SUM(p.runs_scored) AS BIGINT) AS runs,
       MAX(p.runs_scored) AS highest,
       CASE WHEN SUM(p.balls_faced) <> 0 THEN 100.0 * SUM(p.runs_scored) / SUM(p.balls_faced) END AS strike_rate
FROM (SELECT DISTINCT * FROM performances) p JOIN matches m ON m.id = p.match_id
WHERE p.player_id IS NOT NULL AND p.runs_scored IS NOT NULL AND m.venue_id IN (SELECT id FROM venues)
GROUP BY p.player_id, m.venue_id
"""

MATCH_RESULTS_SQL = f"""
WITH j AS (SELECT m.*, t1.name AS team1, t2.name AS team2,
                  CASE WHEN m.winning_team_id = m.team1_id THEN t1.name
                       WHEN m.winning_team_id = m.team2_id THEN t2.name END AS winner
           FROM matches m JOIN teams t1 ON t1.id = m.team1_id JOIN teams t2 ON t2.id = m.team2_id
           WHERE m.status = 'completed')
SELECT id AS match_id, {MATCH_DATE_SQL.format(col='match_date')} AS match_date, match_type, team1, team2, winner,
       CASE WHEN winner IS NULL THEN 'No result'
            ELSE winner || ' won' || coalesce(CASE WHEN win_margin IS NOT NULL AND win_type IN ('runs', 'wickets')
                                                   THEN ' by ' || CAST(win_margin AS VARCHAR) || ' ' || win_type END, '')
       END AS result
FROM j
"""
