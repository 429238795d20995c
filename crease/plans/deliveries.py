"""Figures from ball-by-ball logs.

A row is one ball. Logs are loaded more than once, so identical rows count
once. An innings is a side's own innings in a match; a dismissal is a wicket
unless the batter retired hurt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.operators.rows import distinct_rows
from crease.plans.common import counted_format
from crease.schemas import PERFORMANCE_COLUMNS
from crease.sources.tables import CricketTables

INNINGS = ("match_id", "innings_number", "batting_team_id")
#: Dismissals that count for the bowler.
BOWLED_OUT = ("caught", "bowled", "lbw", "stumped", "hit wicket")
#: The last over of the opening phase and of the middle one, by format.
PHASES = {"ODI": (10, 40), "T20I": (6, 15)}


def _is(column: str, *values: str) -> Column:
    """Whether a text is one of the values; NULL is none."""
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def is_wicket() -> Column:
    return F.col("dismissal").isNotNull() & ~_is("dismissal", "retired hurt")


def is_faced() -> Column:
    return ~_is("extra_type", "wide")


def is_legal() -> Column:
    return ~_is("extra_type", "wide", "no-ball")


def scorecards_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """One scorecard row per innings, side and player, in the shape of the performances table.

    Every ball gives a row to each player it involves: batter, non-striker,
    bowler and fielder. These are summed per player with a partial step before
    the shuffle, so a player of very many balls doesn't gather in one task.
    Batting figures are NULL for players who were never at the crease, bowling
    figures for those who never bowled. The batting position follows the first
    ball at the crease, on one ball the batter before the non-striker.
    """
    zero = F.lit(0).cast("long")
    count = lambda condition: F.when(condition, 1).otherwise(0).cast("long")
    figures = ("crease", "runs", "faced", "bowled", "conceded", "wickets", "catches", "stumpings")

    def involved(player: str, team: str, **values: Column) -> Column:
        return F.struct(F.col(player).alias("player_id"), F.col(team).alias("team_id"),
                        *(values.get(f, F.lit(None).cast("long") if f in ("crease", "runs", "faced", "bowled", "conceded", "wickets") else zero)
                          .alias(f) for f in figures))

    at = F.col("delivery_no") * 2
    conceded = F.col("runs_batter") + F.when(is_legal(), 0).otherwise(F.col("extras"))
    rows = distinct_rows(deliveries).select("match_id", "innings_number", F.explode(F.array(
        involved("batter_id", "batting_team_id", crease=at, runs=F.col("runs_batter"), faced=count(is_faced())),
        involved("non_striker_id", "batting_team_id", crease=at + 1, runs=zero, faced=zero),
        involved("bowler_id", "bowling_team_id", bowled=count(is_legal()), conceded=conceded, wickets=count(_is("dismissal", *BOWLED_OUT))),
        involved("fielder_id", "bowling_team_id", catches=count(_is("dismissal", "caught")), stumpings=count(_is("dismissal", "stumped"))),
    )).alias("p")).select("match_id", "innings_number", "p.*").where(F.col("player_id").isNotNull())
    summed = rows.groupBy("match_id", "innings_number", "team_id", "player_id").agg(
        F.min("crease").alias("crease"), *(F.sum(f).alias(f) for f in figures[1:]))
    # A side has few players in an innings, so this window is small.
    order = Window.partitionBy("match_id", "innings_number", "team_id").orderBy(F.col("crease").asc_nulls_last(), "player_id")
    return summed.select(
        "match_id", "player_id", "team_id", F.col("runs").alias("runs_scored"), F.col("faced").alias("balls_faced"),
        F.when(F.col("crease").isNotNull(), F.row_number().over(order)).cast("long").alias("batting_position"),
        ((F.floor(F.col("bowled") / 6) * 10 + F.col("bowled") % 6) / 10.0).alias("overs_bowled"),
        F.col("conceded").alias("runs_conceded"), F.col("wickets").alias("wickets_taken"), "catches", "stumpings",
        "innings_number").select(*PERFORMANCE_COLUMNS)


def partnerships(deliveries: DataFrame) -> DataFrame:
    """One row for each pair of batters of an innings, also if they were parted and met again.

    ``wicket`` is the number of wickets that had fallen before the pair's first
    ball, and one more. ``ended_by`` is the dismissal on its last ball.
    """
    balls = distinct_rows(deliveries)
    pairs = (balls.withColumn("player_a", F.least("batter_id", "non_striker_id"))
             .withColumn("player_b", F.greatest("batter_id", "non_striker_id"))
             .groupBy(*INNINGS, "player_a", "player_b")
             .agg(F.min("delivery_no").alias("_first"), F.sum(F.col("runs_batter") + F.col("extras")).alias("runs"),
                  F.sum(F.when(is_faced(), 1).otherwise(0)).alias("balls"), F.max_by("dismissal", "delivery_no").alias("ended_by")))
    # An innings is over after ten wickets, so the list is short.
    falls = balls.where(is_wicket()).groupBy(*INNINGS).agg(F.collect_list("delivery_no").alias("_falls"))
    before = F.size(F.filter("_falls", lambda fall: fall < F.col("_first")))
    return (pairs.join(falls, list(INNINGS), "left")
            .select(*INNINGS, "player_a", "player_b",
                    (F.when(F.col("_falls").isNull(), 0).otherwise(before) + 1).cast("long").alias("wicket"), "runs", "balls", "ended_by"))


def _with_format(deliveries: DataFrame, matches: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    known = matches.select(F.col("id").alias("match_id"), counted_format().alias("format")).where(F.col("format").isin(*formats))
    return distinct_rows(deliveries).join(known, "match_id")


def player_batting_averages(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Innings, dismissals, runs and runs per dismissal of every player and format.

    A player who was at the crease has an innings, even without facing a ball.
    """
    balls = _with_format(deliveries, matches, ("Test", "ODI", "T20I"))
    def role(player: Column, at_crease: bool, runs: Column, out: int) -> Column:
        return F.struct(player.alias("player_id"), F.lit(at_crease).alias("at_crease"), runs.alias("runs"), F.lit(out).alias("out"))

    none = F.lit(0).cast("long")
    roles = balls.select("format", F.struct(*INNINGS).alias("innings"), F.explode(F.array(
        role(F.col("batter_id"), True, F.col("runs_batter"), 0), role(F.col("non_striker_id"), True, none, 0),
        role(F.when(is_wicket(), F.col("player_out_id")), False, none, 1))).alias("p"))
    per_innings = (roles.select("format", "innings", "p.*").where(F.col("player_id").isNotNull())
                   .groupBy("player_id", "format", "innings")
                   .agg(F.max("at_crease").alias("at_crease"), F.sum("runs").alias("runs"), F.sum("out").alias("out")))
    return (per_innings.groupBy("player_id", "format")
            .agg(F.count_if("at_crease").alias("innings"), F.sum("out").alias("dismissals"), F.sum("runs").alias("runs"))
            .where("innings > 0").withColumn("batting_average", F.try_divide(F.col("runs").cast("double"), "dismissals")))


def phase_scoring(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs, balls, wickets and run rate of each team in the opening, middle and closing overs of limited-overs matches."""
    first, second = (F.coalesce(*(F.when(F.col("format") == f, F.lit(overs[i])) for f, overs in PHASES.items())) for i in (0, 1))
    phase = (F.when(F.col("over_number") <= first, "powerplay").when(F.col("over_number") <= second, "middle").otherwise("death"))
    keys = ("batting_team_id", "format", "phase")
    per_innings = (_with_format(deliveries, matches, tuple(PHASES)).withColumn("phase", phase)
                   .groupBy(*keys, "match_id", "innings_number")
                   .agg(F.sum(F.col("runs_batter") + F.col("extras")).alias("runs"), F.count_if(is_legal()).alias("balls"),
                        F.count_if(is_wicket()).alias("wickets")))
    return (per_innings.groupBy(*keys).agg(F.count(F.lit(1)).alias("innings"), *(F.sum(c).alias(c) for c in ("runs", "balls", "wickets")))
            .withColumn("run_rate", F.try_divide(6.0 * F.col("runs"), "balls")))


def batter_vs_bowler(deliveries: DataFrame) -> DataFrame:
    """Balls, runs and dismissals of every batter against every bowler they have faced."""
    return (distinct_rows(deliveries).groupBy("batter_id", "bowler_id")
            .agg(F.count_if(is_faced()).alias("balls"), F.sum("runs_batter").alias("runs"),
                 F.count_if(_is("dismissal", *BOWLED_OUT)).alias("dismissals"))
            .withColumn("strike_rate", F.try_divide(100.0 * F.col("runs"), "balls"))
            .withColumn("average", F.try_divide(F.col("runs").cast("double"), "dismissals")))


# ---------------------------------------------------------------- jobs

def scorecards_from_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards_from_deliveries(CricketTables(spark, tables_dir).table("deliveries"))


def partnerships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partnerships(CricketTables(spark, tables_dir).table("deliveries"))


def player_batting_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return player_batting_averages(t.table("deliveries"), t.matches)


def phase_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return phase_scoring(t.table("deliveries"), t.matches)


def batter_vs_bowler_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batter_vs_bowler(CricketTables(spark, tables_dir).table("deliveries"))
