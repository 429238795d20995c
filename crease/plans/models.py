"""Learned models on Spark MLlib: match outcomes, innings totals, playing roles and player styles.

Features are aggregated per match or per player with ordinary grouped
aggregates, and the estimators train on the distributed feature tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.functions import balls_from_overs, full_name
from crease.operators.rows import distinct_rows
from crease.plans.common import dated_matches, unique_performances
from crease.plans.deliveries import INNINGS, is_wicket
from crease.schemas import PLAYING_ROLES
from crease.session import checkpoint_root, scratch_path
from crease.sources.tables import CricketTables

# Matches dated before this day train the outcome model; later ones are scored.
OUTCOME_SPLIT = dt.date(2025, 1, 1)
# The last over of the first half of an innings, by format.
FIRST_HALF = {"ODI": 25, "T20I": 10}
HALF_FEATURES = ("runs_so_far", "wickets_so_far", "recent_runs", "recent_wickets")


def labelled_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Completed, dated matches between known teams won by one of the two sides."""
    ids = teams.select("id")
    m = (dated_matches(matches)
         .where((F.col("status") == "completed") & F.col("match_date").isNotNull()
                & ((F.col("winning_team_id") == F.col("team1_id"))
                   | (F.col("winning_team_id") == F.col("team2_id"))))
         .join(ids.withColumnRenamed("id", "team1_id"), "team1_id", "left_semi")
         .join(ids.withColumnRenamed("id", "team2_id"), "team2_id", "left_semi"))
    return m.select(
        F.col("id").alias("match_id"), "match_date", "team1_id", "team2_id",
        F.coalesce(F.col("venue_id"), F.lit(-1)).cast("double").alias("venue"),
        F.coalesce(F.col("match_type"), F.lit("unknown")).alias("match_type"),
        (F.col("toss_winner_id") == F.col("team1_id")).cast("double").alias("_t1"),
        (F.col("toss_winner_id") == F.col("team2_id")).cast("double").alias("_t2"),
        F.coalesce(F.col("toss_decision"), F.lit("unknown")).alias("toss_decision"),
        (F.col("winning_team_id") == F.col("team1_id")).cast("double").alias("label"))


def match_outcome_model(matches: DataFrame, teams: DataFrame,
                        split: dt.date = OUTCOME_SPLIT) -> DataFrame:
    """Probability that the first-named team wins, for labelled matches from ``split`` on.

    A logistic regression over one-hot team identities (one set per side, so
    it learns each team's strength), the toss winner and decision, and the
    format; trained only on matches dated before ``split``.
    """
    data = labelled_matches(matches, teams).withColumn(
        "toss", F.coalesce(F.col("_t1") - F.col("_t2"), F.lit(0.0)))
    train = data.where(F.col("match_date") < F.lit(split))
    test = data.where(F.col("match_date") >= F.lit(split))
    stages = [
        StringIndexer(inputCols=["team1_id", "team2_id", "match_type", "toss_decision"],
                      outputCols=["_i1", "_i2", "_mt", "_td"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_i1", "_i2", "_mt", "_td"],
                      outputCols=["_h1", "_h2", "_hmt", "_htd"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_h1", "_h2", "_hmt", "_htd", "toss"], outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ]
    # A model that was just fitted holds its training summary and with it the session, which tasks can't always be sent.
    folder = scratch_path(matches.sparkSession, "outcome-model")
    Pipeline(stages=stages).fit(train).save(folder)
    scored = PipelineModel.load(folder).transform(test)
    return scored.select("match_id", vector_to_array("probability")[1].alias("p_team1_win"))


def player_profiles(performances: DataFrame) -> DataFrame:
    """Per-player scorecard profile: batting, bowling and fielding rates per row."""
    p = unique_performances(performances).where(F.col("player_id").isNotNull())
    balls = balls_from_overs("overs_bowled")
    return p.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("runs_scored").isNotNull().cast("double")).alias("bat_share"),
        F.coalesce(F.avg("batting_position"), F.lit(12.0)).alias("avg_position"),
        F.coalesce(F.avg("runs_scored"), F.lit(0.0)).alias("avg_runs"),
        F.coalesce(F.avg("balls_faced"), F.lit(0.0)).alias("avg_balls_faced"),
        F.avg(F.col("overs_bowled").isNotNull().cast("double")).alias("bowl_share"),
        F.coalesce(F.avg(balls), F.lit(0.0)).alias("avg_balls_bowled"),
        F.avg(F.coalesce("wickets_taken", F.lit(0))).alias("wickets_per_row"),
        F.avg(F.coalesce("catches", F.lit(0))).alias("catches_per_row"),
        F.avg(F.coalesce("stumpings", F.lit(0))).alias("stumpings_per_row"),
        F.max(F.coalesce("stumpings", F.lit(0)) > 0).cast("double").alias("ever_stumped"))


PROFILE_FEATURES = ("bat_share", "avg_position", "avg_runs", "avg_balls_faced", "bowl_share",
                    "avg_balls_bowled", "wickets_per_row", "catches_per_row", "stumpings_per_row",
                    "ever_stumped")


def player_role_model(players: DataFrame, performances: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predicted playing role of held-out players (id divisible by ``holdout_mod``).

    A random forest learns the four roles from scorecard profiles of the
    other labelled players.
    """
    checkpoint_root(players.sparkSession)
    # Stored, because every pass of the training reads the profiles.
    profiles = player_profiles(performances).checkpoint()
    labels = players.where(F.col("playing_role").isin(*PLAYING_ROLES)).select(
        F.col("id").alias("player_id"), "playing_role")
    held = F.col("player_id") % holdout_mod == 0
    train = profiles.join(labels, "player_id").where(~held)
    test = profiles.where(held)
    indexer = StringIndexer(inputCol="playing_role", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=60, maxDepth=8, seed=7)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    roles = model.stages[0].labelsArray[0]
    names = F.array(*[F.lit(r) for r in roles])
    scored = model.transform(test)
    return scored.select("player_id", F.get(names, F.col("prediction").cast("int")).alias("predicted_role"))


def player_style_clusters(performances: DataFrame, players: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means clusters of players by standardised scorecard profile.

    Returns player_id, full_name, cluster and the profile features used.
    """
    checkpoint_root(players.sparkSession)
    # Stored, because every pass of the training reads the profiles.
    profiles = player_profiles(performances).checkpoint()
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    named = players.select(F.col("id").alias("player_id"), full_name("first_name", "last_name").alias("full_name"))
    return (model.transform(profiles).join(named, "player_id", "left")
            .select("player_id", "full_name", F.col("cluster").cast("int").alias("cluster"), "rows",
                    *PROFILE_FEATURES))


def team_strength_ratings(matches: DataFrame, teams: DataFrame, reg: float = 0.01) -> DataFrame:
    """Team strengths fitted to all decided completed matches (a Bradley-Terry model).

    A logistic regression on one-hot team identities - one block for the
    first-named side, one for the second - learns how each team's presence
    moves the odds that the first-named side wins; a team's strength is the
    mean of its two effects (the second with its sign turned). Unlike a
    sequential rating replay, the fit is a distributed optimisation over the
    whole table. Returns team_id, strength (log-odds scale, centred on 0),
    rank (1 is strongest, ties by team id) and matches.
    """
    spark = matches.sparkSession
    data = labelled_matches(matches, teams)
    index = teams.select(F.col("id").alias("team_id")).distinct().withColumn(
        "idx", F.row_number().over(Window.orderBy("team_id")).cast("double") - 1)
    i1 = index.select(F.col("team_id").alias("team1_id"), F.col("idx").alias("i1"))
    i2 = index.select(F.col("team_id").alias("team2_id"), F.col("idx").alias("i2"))
    feats = data.join(i1, "team1_id").join(i2, "team2_id")
    encoder = OneHotEncoder(inputCols=["i1", "i2"], outputCols=["_h1", "_h2"], dropLast=False)
    encoder.setHandleInvalid("keep")
    stages = [encoder, VectorAssembler(inputCols=["_h1", "_h2"], outputCol="features"),
              LogisticRegression(maxIter=200, regParam=reg, elasticNetParam=0.0)]
    model = Pipeline(stages=stages).fit(feats)
    beta = model.stages[-1].coefficients.toArray().tolist()
    # The model's coefficient vector: one entry per team and side (bounded by the teams table).
    width = len(beta) // 2
    coef = spark.createDataFrame([(float(i), beta[i], beta[width + i]) for i in range(width)],
                                 "idx double, b1 double, b2 double")
    played = (data.select(F.explode(F.array("team1_id", "team2_id")).alias("team_id"))
              .groupBy("team_id").agg(F.count(F.lit(1)).alias("matches")))
    raw = (index.join(coef, "idx", "left").join(played, "team_id", "left")
           .select("team_id", ((F.coalesce("b1", F.lit(0.0)) - F.coalesce("b2", F.lit(0.0))) / 2).alias("s"),
                   F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))
    # Teams-table-sized windows: centre the strengths and rank them.
    everything = Window.partitionBy()
    centred = raw.withColumn("strength", F.col("s") - F.avg("s").over(everything))
    order = Window.orderBy(F.col("strength").desc(), F.col("team_id").asc())
    return centred.select("team_id", "strength", F.row_number().over(order).cast("int").alias("rank"),
                          "matches")


def innings_at_half(deliveries: DataFrame, matches: DataFrame, recent: int = 5) -> DataFrame:
    """Limited-overs innings that went past their first half: the state at that point, and the final total.

    ``recent_`` figures are those of the half's last ``recent`` overs.
    """
    # Overs first: that leaves a sixth of the rows, spread evenly, to meet the matches.
    overs = distinct_rows(deliveries).groupBy(*INNINGS, "over_number").agg(
        F.sum(F.col("runs_batter") + F.col("extras")).alias("runs"), F.sum(is_wicket().cast("long")).alias("wickets"))
    formats = matches.where(F.col("match_type").isin(*FIRST_HALF)).select(F.col("id").alias("match_id"), F.col("match_type").alias("format"))
    half = F.coalesce(*(F.when(F.col("format") == name, last) for name, last in FIRST_HALF.items()))
    first = F.col("over_number") <= half
    late = first & (F.col("over_number") > half - recent)
    sums = [F.coalesce(F.sum(F.when(part, F.col(figure))), F.lit(0)).cast("double").alias(name)
            for name, part, figure in zip(HALF_FEATURES, (first, first, late, late), ("runs", "wickets") * 2, strict=True)]
    return (overs.join(formats, "match_id").groupBy(*INNINGS, "format")
            .agg(F.sum("runs").alias("total"), F.max(~first).alias("_later"), *sums).where("_later").drop("_later"))


def innings_total_forecast(deliveries: DataFrame, matches: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Forecast totals of limited-overs innings in held-out matches (id divisible by ``holdout_mod``).

    One linear regression for each format learns from the other matches how
    the runs and wickets of the first half lead to the total; nothing of the
    second half is a feature. A forecast is never below the runs already made.
    Without any innings to learn from, a format's forecast is twice those runs.
    """
    checkpoint_root(matches.sparkSession)
    innings = (VectorAssembler(inputCols=list(HALF_FEATURES), outputCol="features")
               .transform(innings_at_half(deliveries, matches)).checkpoint())
    held = F.col("match_id") % holdout_mod == 0
    parts = []
    for name in FIRST_HALF:
        of_format = innings.where(F.col("format") == name)
        train, test = of_format.where(~held), of_format.where(held)
        if train.isEmpty():
            scored = test.withColumn("prediction", 2 * F.col("runs_so_far"))
        else:
            scored = LinearRegression(labelCol="total", regParam=0.01).fit(train).transform(test)
        parts.append(scored.select(*INNINGS, "format", "total", F.greatest("prediction", "runs_so_far").alias("forecast")))
    return reduce(DataFrame.union, parts)


# ---------------------------------------------------------------- jobs

def innings_total_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for the held-out matches of the stored ball-by-ball logs."""
    t = CricketTables(spark, tables_dir)
    return innings_total_forecast(t.table("deliveries"), t.matches)


def match_outcome_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return match_outcome_model(t.matches, t.teams)


def player_role_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return player_role_model(t.players, t.performances)


def team_strength_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return team_strength_ratings(t.matches, t.teams)


def player_style_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return player_style_clusters(t.performances, t.players)
