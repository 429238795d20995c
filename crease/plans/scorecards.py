"""Career, innings and team figures computed from per-innings scorecards.

``performances`` is the largest table and one player may hold a large share
of its rows. Every query here first collapses exact repeats (identical rows
count once) with a whole-row distinct, whose exchange is keyed by the whole
row and therefore balanced, then aggregates with map-side partial
aggregation, so a hot player is reduced to one row per task before any
player-keyed shuffle. Joins to ``matches`` use a narrow projection of it
(id plus the one or two columns needed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import balls_from_overs, full_name
from crease.operators.rows import rank_within
from crease.plans.common import (counted_format, dated_matches, dealt_by_match, performances_with_format,
                                 unique_performances)
from crease.plans.sql_text import BALLS_FROM_OVERS_SQL, MATCH_DATE_SQL
from crease.schemas import PERFORMANCE_COLUMNS
from crease.sources.store import read_stored, replace_table
from crease.sources.tables import CricketTables

_DP = "(SELECT DISTINCT * FROM performances)"
_FMT = "CASE WHEN match_type IN ('Test', 'ODI', 'T20I') THEN match_type END"


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _zero(c: str):
    """Column ``c`` with NULL (nothing counted) as 0."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _ratio(num, den, scale: float = 1.0):
    return F.when(den != 0, F.lit(scale) * num / den)


def attach_player_names(small: DataFrame, players: DataFrame, name_col: str = "full_name") -> DataFrame:
    """Left-join player full names onto a small result keyed by ``player_id``.

    ``players`` is first cut down with a semi-join against the small side's
    ids, so only the matching players are shuffled or broadcast.
    """
    ids = small.select(F.col("player_id").alias("id")).distinct()
    named = (players.join(ids, "id", "left_semi")
             .select(F.col("id").alias("player_id"), full_name("first_name", "last_name").alias(name_col)))
    return small.join(named, "player_id", "left")


# ---------------------------------------------------------------- player careers

def player_batting_summary(performances: DataFrame) -> DataFrame:
    """Career batting per player: innings, runs, balls, highest, 100s, 50s, ducks, strike rate."""
    inn = (unique_performances(performances)
           .where(F.col("player_id").isNotNull() & F.col("runs_scored").isNotNull()))
    r = F.col("runs_scored")
    agg = inn.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("innings"), F.sum(r).alias("runs"),
        F.sum("balls_faced").alias("balls"), F.max(r).alias("highest"),
        F.count(F.when(r >= 100, 1)).alias("hundreds"),
        F.count(F.when((r >= 50) & (r <= 99), 1)).alias("fifties"),
        F.count(F.when(r == 0, 1)).alias("ducks"))
    return agg.withColumn("strike_rate", _ratio(F.col("runs"), F.col("balls"), 100.0))


def player_bowling_summary(performances: DataFrame) -> DataFrame:
    """Career bowling per player: spells, balls, runs, wickets, economy, average, best figures."""
    spells = (unique_performances(performances)
              .where(F.col("player_id").isNotNull() & F.col("overs_bowled").isNotNull()))
    w0 = F.coalesce(F.col("wickets_taken"), F.lit(0))
    rc0 = F.coalesce(F.col("runs_conceded"), F.lit(0))
    agg = spells.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("spells"), F.sum(balls_from_overs("overs_bowled")).alias("balls"),
        _zero_sum("runs_conceded").alias("runs_conceded"), _zero_sum("wickets_taken").alias("wickets"),
        F.max(F.struct(w0.alias("w"), (-rc0).alias("neg_rc"))).alias("best"))
    return agg.select(
        "player_id", "spells", "balls", "runs_conceded", "wickets",
        _ratio(F.col("runs_conceded"), F.col("balls"), 6.0).alias("economy"),
        _ratio(F.col("runs_conceded"), F.col("wickets")).alias("average"),
        F.col("best.w").cast("bigint").alias("best_wickets"),
        (-F.col("best.neg_rc")).cast("bigint").alias("best_runs"))


def player_fielding_summary(performances: DataFrame) -> DataFrame:
    """Career fielding per player: matches, catches, stumpings and dismissals."""
    rows = unique_performances(performances).where(F.col("player_id").isNotNull())
    agg = rows.groupBy("player_id").agg(
        F.countDistinct("match_id").alias("matches"),
        _zero_sum("catches").alias("catches"), _zero_sum("stumpings").alias("stumpings"))
    return agg.withColumn("dismissals", F.col("catches") + F.col("stumpings"))


def player_runs_by_format(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs per player in Tests, ODIs and T20Is side by side, and their total."""
    rows = (performances_with_format(performances, matches)
            .where(F.col("player_id").isNotNull() & F.col("runs_scored").isNotNull()))
    r, f = F.col("runs_scored"), F.col("format")
    return rows.groupBy("player_id").agg(
        F.sum(F.when(f == "Test", r)).alias("test_runs"),
        F.sum(F.when(f == "ODI", r)).alias("odi_runs"),
        F.sum(F.when(f == "T20I", r)).alias("t20i_runs"),
        F.sum(r).alias("total_runs"))


def top_scorers_by_format(performances: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """Per format, the k players with the most runs (ties to the lower id)."""
    rows = (performances_with_format(performances, matches)
            .where(F.col("player_id").isNotNull() & F.col("runs_scored").isNotNull()))
    totals = rows.groupBy("format", "player_id").agg(F.sum("runs_scored").alias("total_runs"))
    ranked = rank_within(totals, ["format"], [F.col("total_runs").desc(), F.col("player_id").asc()], k)
    return ranked.select("format", F.col("rank").cast("int").alias("rank"), "player_id", "total_runs")


def player_career_span(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """First and last match date, distinct matches and span in days per player."""
    appearances = dealt_by_match(performances.where(F.col("player_id").isNotNull())
                                 .select("player_id", "match_id")).distinct()
    dates = (dated_matches(matches).where(F.col("match_date").isNotNull())
             .select(F.col("id").alias("match_id"), "match_date"))
    agg = appearances.join(dates, "match_id").groupBy("player_id").agg(
        F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"),
        F.count(F.lit(1)).alias("matches"))
    return agg.withColumn("span_days", F.datediff("last_date", "first_date"))


def player_profile(players: DataFrame, performances: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per player: identity, scorecard batting, bowling, fielding and stored totals."""
    perf = unique_performances(performances).where(F.col("player_id").isNotNull())
    figures = perf.groupBy("player_id").agg(
        F.count("runs_scored").alias("innings"), F.sum("runs_scored").alias("runs"),
        F.max("runs_scored").alias("highest"), F.sum(balls_from_overs("overs_bowled")).alias("balls_bowled"),
        F.sum("wickets_taken").alias("wickets"), F.sum("catches").alias("catches"),
        F.sum("stumpings").alias("stumpings"))
    stored = stats.groupBy("player_id").agg(F.sum("runs").alias("stored_runs"),
                                            F.sum("wickets").alias("stored_wickets"))
    p = players.select(F.col("id").alias("player_id"), "first_name", "last_name", "country", "playing_role")
    out = p.join(figures, "player_id", "left").join(stored, "player_id", "left")
    return out.select(F.col("player_id").alias("id"), full_name("first_name", "last_name").alias("full_name"),
                      "country", "playing_role", _zero("innings"), _zero("runs"), "highest",
                      _zero("balls_bowled"), _zero("wickets"), _zero("catches"), _zero("stumpings"),
                      "stored_runs", "stored_wickets")


# ---------------------------------------------------------------- innings and records

def match_innings_totals(performances: DataFrame) -> DataFrame:
    """Team totals per (match, team, innings), orphan match ids included."""
    rows = (unique_performances(performances)
            .where(F.col("match_id").isNotNull() & F.col("team_id").isNotNull()
                   & F.col("innings_number").isNotNull()))
    return rows.groupBy("match_id", "team_id", "innings_number").agg(
        _zero_sum("runs_scored").alias("runs"), _zero_sum("balls_faced").alias("balls"),
        _zero_sum("wickets_taken").alias("wickets_taken"), _zero_sum("catches").alias("catches"),
        F.count("runs_scored").alias("batters"), F.count(F.lit(1)).alias("players"))


def highest_individual_scores(performances: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The k highest innings scores (fewer balls first on ties), with the player's name."""
    top = (unique_performances(performances).where(F.col("runs_scored").isNotNull())
           .orderBy(F.col("runs_scored").desc(), F.col("balls_faced").asc_nulls_last(),
                    "match_id", "player_id", "innings_number")
           .limit(k))
    named = attach_player_names(top, players)
    return (named.orderBy(F.col("runs_scored").desc(), F.col("balls_faced").asc_nulls_last(),
                          "match_id", "player_id", "innings_number")
            .select("player_id", "full_name", "match_id", "innings_number", "runs_scored", "balls_faced"))


def best_bowling_figures(performances: DataFrame, k: int = 10) -> DataFrame:
    """The k best single-innings bowling figures: most wickets, then fewest runs."""
    return (unique_performances(performances).where(F.col("wickets_taken").isNotNull())
            .orderBy(F.col("wickets_taken").desc(), F.col("runs_conceded").asc_nulls_last(),
                     "match_id", "player_id", "innings_number")
            .limit(k)
            .select("player_id", "match_id", "innings_number", "wickets_taken", "runs_conceded",
                    "overs_bowled"))


def match_scorecard(performances: DataFrame, players: DataFrame, teams: DataFrame,
                    match_ids: Sequence[int] | None = None) -> DataFrame:
    """Scorecards of the chosen matches (all matches when ``match_ids`` is None)."""
    rows = unique_performances(performances)
    if match_ids is not None:
        rows = rows.where(F.col("match_id").isin([int(m) for m in match_ids]))
    t = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team"))
    p = players.select(F.col("id").alias("player_id"), full_name("first_name", "last_name").alias("player"))
    card = rows.join(t, "team_id", "left").join(p, "player_id", "left")
    return (card.orderBy("match_id", "innings_number", "team", F.col("batting_position").asc_nulls_last(),
                         "player_id")
            .select("match_id", "innings_number", "team", "player_id", "player", "batting_position",
                    "runs_scored", "balls_faced", "overs_bowled", "runs_conceded", "wickets_taken",
                    "catches", "stumpings"))


def batting_vs_opponent(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Each batter's innings, runs, balls, highest and strike rate against each opponent."""
    inn = (unique_performances(performances)
           .where(F.col("player_id").isNotNull() & F.col("runs_scored").isNotNull()))
    sides = (matches.where(F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull()
                           & (F.col("team1_id") != F.col("team2_id")))
             .select(F.col("id").alias("match_id"), "team1_id", "team2_id"))
    j = inn.join(sides, "match_id").where(
        (F.col("team_id") == F.col("team1_id")) | (F.col("team_id") == F.col("team2_id")))
    j = j.withColumn("opponent_id", F.when(F.col("team_id") == F.col("team1_id"), F.col("team2_id"))
                     .otherwise(F.col("team1_id")))
    agg = j.groupBy("player_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("innings"), F.sum("runs_scored").alias("runs"),
        F.sum("balls_faced").alias("balls"), F.max("runs_scored").alias("highest"))
    return agg.withColumn("strike_rate", _ratio(F.col("runs"), F.col("balls"), 100.0))


def venue_scoring(performances: DataFrame, matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Team innings totals per ground and format: count, mean and highest."""
    innings = (unique_performances(performances)
               .where(F.col("match_id").isNotNull() & F.col("team_id").isNotNull()
                      & F.col("innings_number").isNotNull())
               .groupBy("match_id", "team_id", "innings_number")
               .agg(_zero_sum("runs_scored").alias("total")))
    m = (matches.select(F.col("id").alias("match_id"), "venue_id", counted_format().alias("format"))
         .where(F.col("format").isNotNull())
         .join(venues.select(F.col("id").alias("venue_id")), "venue_id", "left_semi"))
    return (innings.join(m, "match_id").groupBy("venue_id", "format")
            .agg(F.count(F.lit(1)).alias("innings"), F.avg("total").alias("avg_total"),
                 F.max("total").alias("max_total")))


def players_missing_stats(players: DataFrame, performances: DataFrame, stats: DataFrame) -> DataFrame:
    """Players with scorecard rows but no stored statistics row, with their appearances."""
    appearances = (unique_performances(performances).where(F.col("player_id").isNotNull())
                   .groupBy("player_id").agg(F.count(F.lit(1)).alias("appearances")))
    p = players.select(F.col("id").alias("player_id"), "first_name", "last_name")
    stored = stats.select("player_id").where(F.col("player_id").isNotNull())
    return (p.join(appearances, "player_id").join(stored, "player_id", "left_anti")
            .select(F.col("player_id").alias("id"), "first_name", "last_name", "appearances"))


# ---------------------------------------------------------------- seasons and teams

def _seasonal_matches(matches: DataFrame) -> DataFrame:
    return (dated_matches(matches)
            .select(F.col("id").alias("match_id"), F.year("match_date").alias("season"),
                    counted_format().alias("format"), "team1_id", "team2_id", "status"))


def season_summary(matches: DataFrame, performances: DataFrame) -> DataFrame:
    """Per season and format: matches, completed matches, teams involved and runs scored."""
    m = _seasonal_matches(matches).where(F.col("season").isNotNull() & F.col("format").isNotNull())
    match_runs = (unique_performances(performances).where(F.col("match_id").isNotNull())
                  .groupBy("match_id").agg(F.sum("runs_scored").alias("runs")))
    per_match = m.join(match_runs, "match_id", "left")
    counts = per_match.groupBy("season", "format").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("status") == "completed", 1)).alias("completed"),
        _zero_sum("runs").alias("runs"))
    teams = (m.select("season", "format", F.explode(F.array("team1_id", "team2_id")).alias("team_id"))
             .where(F.col("team_id").isNotNull())
             .groupBy("season", "format").agg(F.countDistinct("team_id").alias("teams")))
    return (counts.join(teams, ["season", "format"], "left")
            .select("season", "format", "matches", "completed",
                    F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"), "runs"))


def team_runs_rollup(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs by team, season and format with subtotals (levels 3 to 0)."""
    team_match = (unique_performances(performances)
                  .where(F.col("team_id").isNotNull() & F.col("match_id").isNotNull())
                  .groupBy("match_id", "team_id").agg(F.sum("runs_scored").alias("runs")))
    m = (_seasonal_matches(matches).where(F.col("season").isNotNull() & F.col("format").isNotNull())
         .select("match_id", "season", "format"))
    rows = team_match.join(m, "match_id")
    rolled = rows.rollup("team_id", "season", "format").agg(
        _zero_sum("runs").alias("runs"), F.grouping_id().alias("gid"))
    level = (F.lit(3) - F.col("gid").bitwiseAND(1) - F.shiftright(F.col("gid"), 1).bitwiseAND(1)
             - F.shiftright(F.col("gid"), 2).bitwiseAND(1))
    return rolled.select(level.cast("int").alias("level"), "team_id", "season", "format", "runs")


def team_squads(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Every player who appeared for a team in a season, with distinct matches."""
    appearances = dealt_by_match(performances.where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
                                 .select("match_id", "team_id", "player_id")).distinct()
    m = _seasonal_matches(matches).where(F.col("season").isNotNull()).select("match_id", "season")
    return (appearances.join(m, "match_id").groupBy("team_id", "season", "player_id")
            .agg(F.count(F.lit(1)).alias("matches")))


# ---------------------------------------------------------------- stored statistics

def build_player_stats(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Player statistics per player and format rebuilt from the scorecards."""
    rows = performances_with_format(performances, matches).where(F.col("player_id").isNotNull())
    bowled = F.when(F.col("overs_bowled").isNotNull(), balls_from_overs("overs_bowled"))
    agg = rows.groupBy("player_id", "format").agg(
        F.countDistinct("match_id").alias("matches_played"),
        F.sum("runs_scored").alias("runs"), F.sum("wickets_taken").alias("wickets"),
        F.count(F.when(F.col("runs_scored") >= 100, 1)).alias("centuries"),
        F.sum(F.when(F.col("runs_scored").isNotNull(), F.col("balls_faced"))).alias("_bat_balls"),
        F.sum("runs_conceded").alias("_conceded"), F.sum(bowled).alias("_bowl_balls"))
    return agg.select(
        "player_id", "format", "matches_played", "runs", "wickets", "centuries",
        F.lit(None).cast("double").alias("batting_average"),
        _ratio(F.col("_conceded"), F.col("wickets")).alias("bowling_average"),
        _ratio(F.col("runs"), F.col("_bat_balls"), 100.0).alias("strike_rate"),
        _ratio(F.col("_conceded"), F.col("_bowl_balls"), 6.0).alias("economy"))


def reconcile_player_stats(stats: DataFrame, performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Every (player, format) where stored and rebuilt statistics disagree."""
    stored = (stats.where(F.col("player_id").isNotNull() & F.col("format").isNotNull())
              .groupBy("player_id", "format")
              .agg(F.sum("matches_played").alias("stored_matches"), F.sum("runs").alias("stored_runs"),
                   F.sum("wickets").alias("stored_wickets"), F.sum("centuries").alias("stored_centuries")))
    computed = build_player_stats(performances, matches).select(
        "player_id", "format", F.col("matches_played").alias("computed_matches"),
        F.col("runs").alias("computed_runs"), F.col("wickets").alias("computed_wickets"),
        F.col("centuries").alias("computed_centuries"))
    both = stored.join(computed, ["player_id", "format"], "full_outer")
    same = None
    for m in ("matches", "runs", "wickets", "centuries"):
        eq = F.col(f"stored_{m}").eqNullSafe(F.col(f"computed_{m}"))
        same = eq if same is None else same & eq
    return both.where(~same).select(
        "player_id", "format", "stored_matches", "computed_matches", "stored_runs", "computed_runs",
        "stored_wickets", "computed_wickets", "stored_centuries", "computed_centuries")


def merge_player_stats(stats: DataFrame, performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Stored statistics with every rebuilt (player, format) replaced or inserted.

    Stored rows whose key has a rebuilt row are replaced by that one row (their
    repeats collapse); all other stored rows - orphans, NULL or other-case
    formats and repeats included - are kept unchanged.
    """
    computed = build_player_stats(performances, matches)
    kept = stats.join(computed.select("player_id", "format"), ["player_id", "format"], "left_anti")
    return kept.unionByName(computed)


def duplicate_performances(performances: DataFrame) -> DataFrame:
    """Groups of identical scorecard rows with at least two copies."""
    return (performances.groupBy(*PERFORMANCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def dedup_performances(performances: DataFrame) -> DataFrame:
    """Each distinct scorecard row once; conflicting versions of a key are all kept."""
    return unique_performances(performances).select(*PERFORMANCE_COLUMNS)


# ---------------------------------------------------------------- jobs

def player_batting_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_batting_summary(CricketTables(spark, tables_dir).performances)


def player_bowling_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_bowling_summary(CricketTables(spark, tables_dir).performances)


def player_fielding_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_fielding_summary(CricketTables(spark, tables_dir).performances)


def player_runs_by_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return player_runs_by_format(t.performances, t.matches)


def top_scorers_by_format_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return top_scorers_by_format(t.performances, t.matches, k)


def player_career_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return player_career_span(t.performances, t.matches)


def player_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return player_profile(t.players, t.performances, t.player_stats)


def match_innings_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_innings_totals(CricketTables(spark, tables_dir).performances)


def highest_individual_scores_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return highest_individual_scores(t.performances, t.players, k)


def best_bowling_figures_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return best_bowling_figures(CricketTables(spark, tables_dir).performances, k)


def match_scorecard_job(spark: SparkSession, tables_dir: str,
                        match_ids: Sequence[int] | None = None) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return match_scorecard(t.performances, t.players, t.teams, match_ids)


def batting_vs_opponent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return batting_vs_opponent(t.performances, t.matches)


def venue_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return venue_scoring(t.performances, t.matches, t.venues)


def players_missing_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return players_missing_stats(t.players, t.performances, t.player_stats)


def season_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return season_summary(t.matches, t.performances)


def team_runs_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return team_runs_rollup(t.performances, t.matches)


def team_squads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return team_squads(t.performances, t.matches)


def build_player_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return build_player_stats(t.performances, t.matches)


def reconcile_player_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return reconcile_player_stats(t.player_stats, t.performances, t.matches)


def merge_player_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return merge_player_stats(t.player_stats, t.performances, t.matches)


def duplicate_performances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_performances(CricketTables(spark, tables_dir).performances)


def dedup_performances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_performances(CricketTables(spark, tables_dir).performances)


def build_player_stats_into(spark: SparkSession, tables_dir: str, warehouse: str) -> DataFrame:
    """Overwrite the warehouse's player_stats table with statistics rebuilt from scorecards."""
    t = CricketTables(spark, tables_dir)
    return replace_table(spark, warehouse, "player_stats", build_player_stats(t.performances, t.matches))


def merge_player_stats_into(spark: SparkSession, tables_dir: str, warehouse: str) -> DataFrame:
    """Rewrite the warehouse's player_stats table with rebuilt rows merged in.

    Merging is idempotent: a rerun after success, or after a failure, leaves
    the same table.
    """
    t = CricketTables(spark, tables_dir)
    stored = read_stored(spark, warehouse, "player_stats")
    return replace_table(spark, warehouse, "player_stats",
                         merge_player_stats(stored, t.performances, t.matches))


def dedup_performances_into(spark: SparkSession, tables_dir: str, warehouse: str) -> DataFrame:
    """Write the de-duplicated scorecard table as the warehouse's performances table."""
    t = CricketTables(spark, tables_dir)
    return replace_table(spark, warehouse, "performances", dedup_performances(t.performances))


# ---------------------------------------------------------------- DuckDB statements of the results

PLAYER_BATTING_SUMMARY_SQL = f"""
SELECT player_id, COUNT(*) AS innings, CAST(SUM(runs_scored) AS BIGINT) AS runs,
       CAST(SUM(balls_faced) AS BIGINT) AS balls, MAX(runs_scored) AS highest,
       COUNT(*) FILTER (WHERE runs_scored >= 100) AS hundreds,
       COUNT(*) FILTER (WHERE runs_scored BETWEEN 50 AND 99) AS fifties,
       COUNT(*) FILTER (WHERE runs_scored = 0) AS ducks,
       CASE WHEN SUM(balls_faced) <> 0 THEN 100.0 * SUM(runs_scored) / SUM(balls_faced) END AS strike_rate
FROM {_DP} WHERE player_id IS NOT NULL AND runs_scored IS NOT NULL GROUP BY player_id
"""

PLAYER_BOWLING_SUMMARY_SQL = f"""
WITH s AS (SELECT *, {BALLS_FROM_OVERS_SQL.format(col='overs_bowled')} AS b,
                  coalesce(wickets_taken, 0) AS w0, coalesce(runs_conceded, 0) AS r0
           FROM {_DP} WHERE player_id IS NOT NULL AND overs_bowled IS NOT NULL),
     a AS (SELECT player_id, COUNT(*) AS spells, CAST(SUM(b) AS BIGINT) AS balls,
                  CAST(coalesce(SUM(runs_conceded), 0) AS BIGINT) AS runs_conceded,
                  CAST(coalesce(SUM(wickets_taken), 0) AS BIGINT) AS wickets,
                  arg_max(w0, (w0, -r0)) AS best_wickets, arg_max(r0, (w0, -r0)) AS best_runs
           FROM s GROUP BY player_id)
SELECT player_id, spells, balls, runs_conceded, wickets,
       CASE WHEN balls <> 0 THEN 6.0 * runs_conceded / balls END AS economy,
       CASE WHEN wickets <> 0 THEN runs_conceded / wickets END AS average,
       CAST(best_wickets AS BIGINT) AS best_wickets, CAST(best_runs AS BIGINT) AS best_runs
FROM a
"""

PLAYER_FIELDING_SUMMARY_SQL = f"""
SELECT player_id, COUNT(DISTINCT match_id) AS matches,
       CAST(coalesce(SUM(catches), 0) AS BIGINT) AS catches,
       CAST(coalesce(SUM(stumpings), 0) AS BIGINT) AS stumpings,
       CAST(coalesce(SUM(catches), 0) + coalesce(SUM(stumpings), 0) AS BIGINT) AS dismissals
FROM {_DP} WHERE player_id IS NOT NULL GROUP BY player_id
"""

_PF = f"""(SELECT p.*, m.match_type AS format
           FROM {_DP} p JOIN matches m ON m.id = p.match_id
           WHERE m.match_type IN ('Test', 'ODI', 'T20I'))"""

PLAYER_RUNS_BY_FORMAT_SQL = f"""
SELECT player_id,
       CAST(SUM(runs_scored) FILTER (WHERE format = 'Test') AS BIGINT) AS test_runs,
       CAST(SUM(runs_scored) FILTER (WHERE format = 'ODI') AS BIGINT) AS odi_runs,
       CAST(SUM(runs_scored) FILTER (WHERE format = 'T20I') AS BIGINT) AS t20i_runs,
       CAST(SUM(runs_scored) AS BIGINT) AS total_runs
FROM {_PF} WHERE player_id IS NOT NULL AND runs_scored IS NOT NULL GROUP BY player_id
"""

TOP_SCORERS_BY_FORMAT_SQL = f"""
WITH t AS (SELECT format, player_id, CAST(SUM(runs_scored) AS BIGINT) AS total_runs
           FROM {_PF} WHERE player_id IS NOT NULL AND runs_scored IS NOT NULL GROUP BY format, player_id),
     r AS (SELECT format, CAST(row_number() OVER (PARTITION BY format ORDER BY total_runs DESC, player_id) AS INTEGER) AS rank,
                  player_id, total_runs FROM t)
SELECT * FROM r WHERE rank <= 10
"""

PLAYER_CAREER_SPAN_SQL = f"""
WITH m AS (SELECT id, {MATCH_DATE_SQL.format(col='match_date')} AS d FROM matches),
     a AS (SELECT DISTINCT player_id, match_id FROM performances WHERE player_id IS NOT NULL)
SELECT a.player_id, MIN(m.d) AS first_date, MAX(m.d) AS last_date, COUNT(*) AS matches,
       CAST(MAX(m.d) - MIN(m.d) AS INTEGER) AS span_days
FROM a JOIN m ON m.id = a.match_id WHERE m.d IS NOT NULL GROUP BY a.player_id
"""

PLAYER_PROFILE_SQL = f"""
WITH f AS (SELECT player_id, COUNT(runs_scored) AS innings, SUM(runs_scored) AS runs, MAX(runs_scored) AS highest,
                  SUM({BALLS_FROM_OVERS_SQL.format(col='overs_bowled')}) AS balls_bowled,
                  SUM(wickets_taken) AS wickets, SUM(catches) AS catches, SUM(stumpings) AS stumpings
           FROM {_DP} WHERE player_id IS NOT NULL GROUP BY player_id),
     s AS (SELECT player_id, CAST(SUM(runs) AS BIGINT) AS stored_runs, CAST(SUM(wickets) AS BIGINT) AS stored_wickets
           FROM player_stats GROUP BY player_id)
SELECT p.id, p.first_name || ' ' || p.last_name AS full_name, p.country, p.playing_role,
       CAST(coalesce(f.innings, 0) AS BIGINT) AS innings, CAST(coalesce(f.runs, 0) AS BIGINT) AS runs, f.highest,
       CAST(coalesce(f.balls_bowled, 0) AS BIGINT) AS balls_bowled, CAST(coalesce(f.wickets, 0) AS BIGINT) AS wickets,
       CAST(coalesce(f.catches, 0) AS BIGINT) AS catches, CAST(coalesce(f.stumpings, 0) AS BIGINT) AS stumpings,
       s.stored_runs, s.stored_wickets
FROM players p LEFT JOIN f ON f.player_id = p.id LEFT JOIN s ON s.player_id = p.id
"""

MATCH_INNINGS_TOTALS_SQL = f"""
SELECT match_id, team_id, innings_number,
       CAST(coalesce(SUM(runs_scored), 0) AS BIGINT) AS runs, CAST(coalesce(SUM(balls_faced), 0) AS BIGINT) AS balls,
       CAST(coalesce(SUM(wickets_taken), 0) AS BIGINT) AS wickets_taken, CAST(coalesce(SUM(catches), 0) AS BIGINT) AS catches,
       COUNT(runs_scored) AS batters, COUNT(*) AS players
FROM {_DP} WHERE match_id IS NOT NULL AND team_id IS NOT NULL AND innings_number IS NOT NULL
GROUP BY match_id, team_id, innings_number
"""

HIGHEST_INDIVIDUAL_SCORES_SQL = f"""
WITH t AS (SELECT * FROM {_DP} WHERE runs_scored IS NOT NULL
           ORDER BY runs_scored DESC, balls_faced ASC NULLS LAST, match_id, player_id, innings_number LIMIT 10)
SELECT t.player_id, p.first_name || ' ' || p.last_name AS full_name, t.match_id, t.innings_number,
       t.runs_scored, t.balls_faced
FROM t LEFT JOIN players p ON p.id = t.player_id
ORDER BY t.runs_scored DESC, t.balls_faced ASC NULLS LAST, t.match_id, t.player_id, t.innings_number
"""

BEST_BOWLING_FIGURES_SQL = f"""
SELECT player_id, match_id, innings_number, wickets_taken, runs_conceded, overs_bowled
FROM {_DP} WHERE wickets_taken IS NOT NULL
ORDER BY wickets_taken DESC, runs_conceded ASC NULLS LAST, match_id, player_id, innings_number LIMIT 10
"""

MATCH_SCORECARD_SQL = f"""
SELECT p.match_id, p.innings_number, t.name AS team, p.player_id, pl.first_name || ' ' || pl.last_name AS player,
       p.batting_position, p.runs_scored, p.balls_faced, p.overs_bowled, p.runs_conceded, p.wickets_taken,
       p.catches, p.stumpings
FROM {_DP} p LEFT JOIN teams t ON t.id = p.team_id LEFT JOIN players pl ON pl.id = p.player_id
"""

BATTING_VS_OPPONENT_SQL = f"""
WITH j AS (SELECT p.*, CASE WHEN p.team_id = m.team1_id THEN m.team2_id ELSE m.team1_id END AS opponent_id
           FROM {_DP} p JOIN matches m ON m.id = p.match_id
           WHERE p.player_id IS NOT NULL AND p.runs_scored IS NOT NULL
             AND m.team1_id IS NOT NULL AND m.team2_id IS NOT NULL AND m.team1_id <> m.team2_id
             AND (p.team_id = m.team1_id OR p.team_id = m.team2_id))
SELECT player_id, opponent_id, COUNT(*) AS innings, CAST(SUM(runs_scored) AS BIGINT) AS runs,
       CAST(SUM(balls_faced) AS BIGINT) AS balls, MAX(runs_scored) AS highest,
       CASE WHEN SUM(balls_faced) <> 0 THEN 100.0 * SUM(runs_scored) / SUM(balls_faced) END AS strike_rate
FROM j GROUP BY player_id, opponent_id
"""

VENUE_SCORING_SQL = f"""
WITH i AS (SELECT match_id, team_id, innings_number, coalesce(SUM(runs_scored), 0) AS total
           FROM {_DP} WHERE match_id IS NOT NULL AND team_id IS NOT NULL AND innings_number IS NOT NULL
           GROUP BY match_id, team_id, innings_number)
SELECT m.venue_id, m.match_type AS format, COUNT(*) AS innings, AVG(i.total) AS avg_total,
       CAST(MAX(i.total) AS BIGINT) AS max_total
FROM i JOIN matches m ON m.id = i.match_id JOIN venues v ON v.id = m.venue_id
WHERE m.match_type IN ('Test', 'ODI', 'T20I')
GROUP BY m.venue_id, m.match_type
"""

PLAYERS_MISSING_STATS_SQL = f"""
SELECT p.id, p.first_name, p.last_name, COUNT(*) AS appearances
FROM players p JOIN {_DP} d ON d.player_id = p.id
WHERE p.id NOT IN (SELECT player_id FROM player_stats WHERE player_id IS NOT NULL)
GROUP BY p.id, p.first_name, p.last_name
"""

_SM = f"""(SELECT id AS match_id, CAST(year({MATCH_DATE_SQL.format(col='match_date')}) AS INTEGER) AS season,
                  {_FMT} AS format, team1_id, team2_id, status FROM matches)"""

SEASON_SUMMARY_SQL = f"""
WITH m AS (SELECT * FROM {_SM} WHERE season IS NOT NULL AND format IS NOT NULL),
     r AS (SELECT match_id, SUM(runs_scored) AS runs FROM {_DP} WHERE match_id IS NOT NULL GROUP BY match_id),
     c AS (SELECT season, format, COUNT(*) AS matches, COUNT(*) FILTER (WHERE status = 'completed') AS completed,
                  CAST(coalesce(SUM(r.runs), 0) AS BIGINT) AS runs
           FROM m LEFT JOIN r ON r.match_id = m.match_id GROUP BY season, format),
     t AS (SELECT season, format, COUNT(DISTINCT team_id) AS teams FROM
             (SELECT season, format, team1_id AS team_id FROM m UNION ALL SELECT season, format, team2_id FROM m)
           WHERE team_id IS NOT NULL GROUP BY season, format)
SELECT c.season, c.format, c.matches, c.completed, coalesce(t.teams, 0) AS teams, c.runs
FROM c LEFT JOIN t ON t.season = c.season AND t.format = c.format
"""

TEAM_RUNS_ROLLUP_SQL = f"""
WITH r AS (SELECT d.team_id, m.season, m.format, d.runs_scored
           FROM {_DP} d JOIN {_SM} m ON m.match_id = d.match_id
           WHERE d.team_id IS NOT NULL AND m.season IS NOT NULL AND m.format IS NOT NULL)
SELECT CAST(3 - (grouping(team_id) + grouping(season) + grouping(format)) AS INTEGER) AS level,
       team_id, season, format, CAST(coalesce(SUM(runs_scored), 0) AS BIGINT) AS runs
FROM r GROUP BY ROLLUP (team_id, season, format)
"""

TEAM_SQUADS_SQL = f"""
SELECT p.team_id, m.season, p.player_id, COUNT(DISTINCT p.match_id) AS matches
FROM performances p JOIN {_SM} m ON m.match_id = p.match_id
WHERE p.player_id IS NOT NULL AND p.team_id IS NOT NULL AND m.season IS NOT NULL
GROUP BY p.team_id, m.season, p.player_id
"""

BUILD_PLAYER_STATS_SQL = f"""
SELECT player_id, format, COUNT(DISTINCT match_id) AS matches_played,
       CAST(SUM(runs_scored) AS BIGINT) AS runs, CAST(SUM(wickets_taken) AS BIGINT) AS wickets,
       COUNT(*) FILTER (WHERE runs_scored >= 100) AS centuries,
       CAST(NULL AS DOUBLE) AS batting_average,
       CASE WHEN SUM(wickets_taken) <> 0 THEN SUM(runs_conceded) / SUM(wickets_taken) END AS bowling_average,
       CASE WHEN SUM(balls_faced) FILTER (WHERE runs_scored IS NOT NULL) <> 0
            THEN 100.0 * SUM(runs_scored) / SUM(balls_faced) FILTER (WHERE runs_scored IS NOT NULL) END AS strike_rate,
       CASE WHEN SUM({BALLS_FROM_OVERS_SQL.format(col='overs_bowled')}) <> 0
            THEN 6.0 * SUM(runs_conceded) / SUM({BALLS_FROM_OVERS_SQL.format(col='overs_bowled')}) END AS economy
FROM {_PF} WHERE player_id IS NOT NULL GROUP BY player_id, format
"""

RECONCILE_PLAYER_STATS_SQL = f"""
WITH s AS (SELECT player_id, format, CAST(SUM(matches_played) AS BIGINT) AS stored_matches,
                  CAST(SUM(runs) AS BIGINT) AS stored_runs, CAST(SUM(wickets) AS BIGINT) AS stored_wickets,
                  CAST(SUM(centuries) AS BIGINT) AS stored_centuries
           FROM player_stats WHERE player_id IS NOT NULL AND format IS NOT NULL GROUP BY player_id, format),
     c AS ({BUILD_PLAYER_STATS_SQL})
SELECT coalesce(s.player_id, c.player_id) AS player_id, coalesce(s.format, c.format) AS format,
       s.stored_matches, c.matches_played AS computed_matches, s.stored_runs, c.runs AS computed_runs,
       s.stored_wickets, c.wickets AS computed_wickets, s.stored_centuries, c.centuries AS computed_centuries
FROM s FULL OUTER JOIN c ON s.player_id = c.player_id AND s.format = c.format
WHERE s.stored_matches IS DISTINCT FROM c.matches_played OR s.stored_runs IS DISTINCT FROM c.runs
   OR s.stored_wickets IS DISTINCT FROM c.wickets OR s.stored_centuries IS DISTINCT FROM c.centuries
"""

MERGE_PLAYER_STATS_SQL = f"""
WITH c AS ({BUILD_PLAYER_STATS_SQL})
SELECT s.* FROM player_stats s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.player_id = s.player_id AND c.format = s.format)
UNION ALL SELECT * FROM c
"""

DUPLICATE_PERFORMANCES_SQL = """
SELECT *, COUNT(*) AS copies FROM performances
GROUP BY ALL HAVING COUNT(*) >= 2
"""

DEDUP_PERFORMANCES_SQL = "SELECT DISTINCT * FROM performances"
