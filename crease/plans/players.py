"""Player-register checks: namesakes, near-duplicate names and country spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import full_name, trim_unicode
from crease.functions.names import casefold, collapse_whitespace
from crease.sources.tables import CricketTables


def namesake_players(players: DataFrame) -> DataFrame:
    """Exact (first_name, last_name) pairs held by two or more players, with their ids."""
    named = players.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    return (named.groupBy("first_name", "last_name")
            .agg(F.count(F.lit(1)).alias("players"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("players") >= 2))


def name_key(first: str = "first_name", last: str = "last_name"):
    """Case-folded full name with white-space runs collapsed and ends trimmed."""
    return collapse_whitespace(casefold(full_name(first, last)))


def player_name_clusters(players: DataFrame) -> DataFrame:
    """Players whose names agree once case and white space are ignored, but are spelled differently."""
    named = (players.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
             .select("id", name_key().alias("name_key"),
                     full_name("first_name", "last_name").alias("spelling"),
                     F.struct("first_name", "last_name").alias("pair")))
    groups = named.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("players"), F.sort_array(F.collect_list("id")).alias("ids"),
        F.sort_array(F.collect_set("spelling")).alias("spellings"),
        F.count_distinct("pair").alias("_pairs"))
    return groups.where((F.col("players") >= 2) & (F.col("_pairs") >= 2)).drop("_pairs")


def country_variants(players: DataFrame) -> DataFrame:
    """Country spellings that differ only by letter case or surrounding white space."""
    c = players.where(F.col("country").isNotNull()).select(
        "country", F.lower(trim_unicode("country")).alias("normalized"))
    per_raw = c.groupBy("normalized", "country").agg(F.count(F.lit(1)).alias("n"))
    return (per_raw.groupBy("normalized")
            .agg(F.sort_array(F.collect_list("country")).alias("variants"), F.sum("n").alias("players"))
            .where(F.size("variants") >= 2))


def reference_counts(source: DataFrame, column: str, target: DataFrame, relation: str) -> DataFrame:
    """Rows, NULL references and dangling references of one reference column.

    The source is first reduced to one row per distinct value with its row
    count (a partial aggregate, so a very frequent value costs one row per
    task); only those distinct values are matched against the target ids.
    """
    per_value = source.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ids = target.select(F.col("id").alias(column), F.lit(True).alias("_known")).distinct()
    j = per_value.join(ids, column, "left")
    return j.agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNotNull() & F.col("_known").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("orphan_rows"))


def referential_integrity_report(matches: DataFrame, teams: DataFrame, venues: DataFrame,
                                 players: DataFrame, stats: DataFrame, performances: DataFrame) -> DataFrame:
    """Rows, NULL references and dangling references for every foreign-key-like column."""
    refs = [(matches, c, teams, f"matches.{c}")
            for c in ("team1_id", "team2_id", "winning_team_id", "toss_winner_id")]
    refs += [(matches, "venue_id", venues, "matches.venue_id"),
             (stats, "player_id", players, "player_stats.player_id"),
             (performances, "match_id", matches, "performances.match_id"),
             (performances, "player_id", players, "performances.player_id"),
             (performances, "team_id", teams, "performances.team_id")]
    parts = [reference_counts(src, col, target, name) for src, col, target, name in refs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Names up to this length are found by their forms with one letter left out, longer ones by their halves.
SHORT_NAME = 40


def _near_keys(name: Column, stored: bool) -> Column:
    """Keys of which two names share one if a single letter tells them apart.

    Of two short names, one without a letter is the other, or both are the
    same without one letter each. Of a long name, one half is whole in the
    other name; its place follows from the lengths, which differ by one at
    most.
    """
    n = F.length(name)
    forms = F.transform(F.sequence(F.lit(0), n), lambda i: F.xxhash64(F.concat(
        F.substring(name, F.lit(1), i), F.substring(name, i + 2, n))))

    def halves(length: Column) -> Column:
        first = F.floor(length / 2).cast("int")
        return F.array(F.xxhash64(F.lit("first"), length, F.left(name, first)), F.xxhash64(F.lit("last"), length, F.right(name, length - first)))

    long = halves(n) if stored else F.flatten(F.array(*(halves(n + d) for d in (-1, 0, 1))))
    # Both ways apply near the limit, where one name may be short and the other long.
    return F.concat(F.when(n <= SHORT_NAME + 1, forms).otherwise(F.array().cast("array<long>")),
                    F.when(n > SHORT_NAME, long).otherwise(F.array().cast("array<long>")))


def player_request_lookalikes(requests: DataFrame, players: DataFrame) -> DataFrame:
    """New-player requests with a stored player whose name is the same or one letter off.

    Letter case and extra white space don't matter; empty names match nothing.
    ``same`` and ``near`` count the stored players with the same name and with
    one that a single inserted, deleted or replaced letter tells apart;
    ``closest_id`` is the closest of them, the smallest id on ties. Names are
    compared once however many players or requests share them, and only where
    they share a key.
    """
    part = lambda c: F.coalesce(F.col(c), F.lit(""))
    name = F.lower(collapse_whitespace(F.concat(part("first_name"), F.lit(" "), part("last_name"))))
    asked = requests.select("request_id", name.alias("name")).where("name != ''")
    stored = (players.select("id", name.alias("name")).where("name != ''")
              .groupBy("name").agg(F.count(F.lit(1)).alias("players"), F.min("id").alias("id")))
    left = asked.select("name").distinct().select("name", F.explode(F.array_distinct(_near_keys(F.col("name"), False))).alias("key"))
    right = stored.select(F.col("name").alias("other"), "players", "id",
                          F.explode(F.array_distinct(_near_keys(F.col("name"), True))).alias("key"))
    pairs = (left.join(right, "key").select("name", "other", "players", "id",
                                            F.levenshtein("name", "other", 1).alias("distance"))
             .where("distance >= 0").distinct())
    found = pairs.groupBy("name").agg(
        F.sum(F.when(F.col("distance") == 0, F.col("players")).otherwise(0)).alias("same"),
        F.sum(F.when(F.col("distance") == 1, F.col("players")).otherwise(0)).alias("near"),
        F.min_by("id", F.struct("distance", "id")).alias("closest_id"))
    return asked.join(found, "name").select("request_id", "same", "near", "closest_id")


# ---------------------------------------------------------------- jobs

def player_request_lookalikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return player_request_lookalikes(t.player_requests, t.players)



def namesake_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namesake_players(CricketTables(spark, tables_dir).players)


def player_name_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_name_clusters(CricketTables(spark, tables_dir).players)


def country_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_variants(CricketTables(spark, tables_dir).players)


def referential_integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return referential_integrity_report(t.matches, t.teams, t.venues, t.players, t.player_stats,
                                        t.performances)


# ---------------------------------------------------------------- DuckDB statements of the results

NAMESAKE_PLAYERS_SQL = """
SELECT first_name, last_name, COUNT(*) AS players, list_sort(list(id)) AS ids
FROM players WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY first_name, last_name HAVING COUNT(*) >= 2
"""

COUNTRY_VARIANTS_SQL = """
WITH c AS (SELECT country, lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS normalized
           FROM players WHERE country IS NOT NULL)
SELECT normalized, list_sort(list(DISTINCT country)) AS variants, COUNT(*) AS players
FROM c GROUP BY normalized HAVING COUNT(DISTINCT country) >= 2
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = """
WITH r(relation, rows, null_rows, orphan_rows) AS (
  SELECT 'matches.team1_id', COUNT(*), COUNT(*) FILTER (WHERE team1_id IS NULL),
         COUNT(*) FILTER (WHERE team1_id IS NOT NULL AND team1_id NOT IN (SELECT id FROM teams)) FROM matches
  UNION ALL SELECT 'matches.team2_id', COUNT(*), COUNT(*) FILTER (WHERE team2_id IS NULL),
         COUNT(*) FILTER (WHERE team2_id IS NOT NULL AND team2_id NOT IN (SELECT id FROM teams)) FROM matches
  UNION ALL SELECT 'matches.winning_team_id', COUNT(*), COUNT(*) FILTER (WHERE winning_team_id IS NULL),
         COUNT(*) FILTER (WHERE winning_team_id IS NOT NULL AND winning_team_id NOT IN (SELECT id FROM teams)) FROM matches
  UNION ALL SELECT 'matches.toss_winner_id', COUNT(*), COUNT(*) FILTER (WHERE toss_winner_id IS NULL),
         COUNT(*) FILTER (WHERE toss_winner_id IS NOT NULL AND toss_winner_id NOT IN (SELECT id FROM teams)) FROM matches
  UNION ALL SELECT 'matches.venue_id', COUNT(*), COUNT(*) FILTER (WHERE venue_id IS NULL),
         COUNT(*) FILTER (WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT id FROM venues)) FROM matches
  UNION ALL SELECT 'player_stats.player_id', COUNT(*), COUNT(*) FILTER (WHERE player_id IS NULL),
         COUNT(*) FILTER (WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT id FROM players)) FROM player_stats
  UNION ALL SELECT 'performances.match_id', COUNT(*), COUNT(*) FILTER (WHERE match_id IS NULL),
         COUNT(*) FILTER (WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT id FROM matches)) FROM performances
  UNION ALL SELECT 'performances.player_id', COUNT(*), COUNT(*) FILTER (WHERE player_id IS NULL),
         COUNT(*) FILTER (WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT id FROM players)) FROM performances
  UNION ALL SELECT 'performances.team_id', COUNT(*), COUNT(*) FILTER (WHERE team_id IS NULL),
         COUNT(*) FILTER (WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams)) FROM performances)
SELECT * FROM r
"""
