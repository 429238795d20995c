"""Ingest jobs: roster imports and new-player and new-match submissions.

Each job has a pure form, which computes the rows to add from the inputs and
the current tables, and a storing form (``*_into``), which appends them to a
warehouse folder exactly once per input even when rerun after a failure.
New ids continue consecutively from the largest stored id in a stated input
order; see :mod:`crease.operators.ids` for how that is done without a
single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.functions import iso_date, parse_match_date
from crease.operators.ids import assign_consecutive_ids, next_id_base
from crease.operators.rows import first_per_key
from crease.plans.common import as_of_column
from crease.plans.sql_text import MATCH_DATE_SQL
from crease.schemas import FORMATS, MATCH_STATUSES
from crease.session import path_exists
from crease.sources import roster
from crease.sources.store import append_logged, append_new, read_stored
from crease.sources.tables import CricketTables

PLAYER_COLUMNS = ("id", "first_name", "last_name", "country", "playing_role", "batting_style",
                  "bowling_style")
MATCH_COLUMNS = ("id", "description", "team1_id", "team2_id", "venue_id", "match_date", "match_type",
                 "status", "winning_team_id", "win_margin", "win_type", "toss_winner_id", "toss_decision")


# ---------------------------------------------------------------- rosters

def _roster_candidates(lines: DataFrame) -> DataFrame:
    return roster.roster_rows(lines).where(F.col("name").isNotNull())


def _as_new_players(rows: DataFrame, base: int) -> DataFrame:
    numbered = assign_consecutive_ids(rows, ["file_name", "line_no"], base)
    return numbered.select("file_name", "line_no", *PLAYER_COLUMNS[:5],
                           F.lit(None).cast("string").alias("batting_style"),
                           F.lit(None).cast("string").alias("bowling_style"))


def roster_new_players(lines: DataFrame, base: int) -> DataFrame:
    """Named roster rows, first per exact name within each file, numbered from ``base + 1``."""
    firsts = first_per_key(_roster_candidates(lines).drop("name"),
                           ["file_name", "first_name", "last_name"], ["line_no"])
    return _as_new_players(firsts, base)


def roster_new_names(lines: DataFrame, players: DataFrame, base: int) -> DataFrame:
    """Named roster rows, first per exact name over all files, without names already stored."""
    firsts = first_per_key(_roster_candidates(lines).drop("name"),
                           ["first_name", "last_name"], ["file_name", "line_no"])
    stored = players.select("first_name", "last_name")
    fresh = firsts.join(stored, ["first_name", "last_name"], "left_anti")
    return _as_new_players(fresh, base)


def import_players(lines: DataFrame, players: DataFrame) -> DataFrame:
    """New players from uploaded rosters, ids after the largest stored id."""
    return roster_new_players(lines, next_id_base(players)).select(*PLAYER_COLUMNS)


def import_players_skip_existing(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Roster import adding only names not yet stored, one player per new name."""
    return roster_new_names(lines, players, next_id_base(players)).select(*PLAYER_COLUMNS)


def import_rosters_into(spark: SparkSession, lines: DataFrame, warehouse: str,
                        skip_existing: bool = False) -> DataFrame:
    """Append imported roster players to the warehouse's players table.

    Each file is imported once: files already in the ``roster_imports`` log
    are skipped, so a rerun appends nothing twice. Rejected files and lines
    are added to ``roster_rejects``, each once. Returns the logged rows of the given
    files (file_name, line_no and the player columns).
    """
    pending_files = lines.select("file_name").distinct()
    players = read_stored(spark, warehouse, "players")

    def make(pending: DataFrame, base: int) -> DataFrame:
        pending_lines = lines.join(pending, "file_name", "left_semi")
        if skip_existing:
            return roster_new_names(pending_lines, players, base)
        return roster_new_players(pending_lines, base)

    logged = append_logged(spark, warehouse, "players", "roster_imports", pending_files, ["file_name"], make)
    append_new(spark, f"{warehouse.rstrip('/')}/roster_rejects.parquet", roster.roster_rejects(lines),
               ["file_name", "line_no"])
    return logged


def import_roster_folder(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Import every roster CSV file of a folder that isn't imported yet, and account for each file.

    Returns ``file_name`` (relative to the folder), ``has_name`` (whether its
    header has a name column), ``records`` (its non-empty lines after the
    header), and what became of them: ``imported`` players, ``unnamed`` ones,
    and ``repeats`` of a name that stands earlier in the file. A missing folder
    imports nothing, and a file without any bytes is passed over.
    """
    counts = ("records", "imported", "unnamed", "repeats")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"file_name string, has_name boolean, {', '.join(f'{c} long' for c in counts)}")
    lines = roster.roster_lines_from_files(spark, folder)
    imported = import_rosters_into(spark, lines, warehouse).groupBy("file_name").agg(F.count(F.lit(1)).alias("imported"))
    named = roster.roster_headers(lines).select("file_name", (F.col("name_pos") > 0).alias("has_name"))
    records = (lines.where((F.col("line_no") > 1) & (F.col("line") != "")).groupBy("file_name").agg(F.count(F.lit(1)).alias("records")))
    nameless = roster.roster_rows(lines).where("name is null").groupBy("file_name").agg(F.count(F.lit(1)).alias("unnamed"))
    found = named
    for part in (records, imported, nameless):
        found = found.join(part, "file_name", "left")
    return (found.fillna(0, ["records", "imported", "unnamed"])
            .withColumn("unnamed", F.when(F.col("has_name"), F.col("unnamed")).otherwise(F.col("records")))
            .withColumn("repeats", F.col("records") - F.col("imported") - F.col("unnamed"))
            .select("file_name", "has_name", *counts))


# ---------------------------------------------------------------- new players

def _players_from_requests(requests: DataFrame, base: int) -> DataFrame:
    numbered = assign_consecutive_ids(requests, ["submitted_at", "request_id"], base)
    return numbered.select("request_id", *PLAYER_COLUMNS)


def insert_players(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Every new-player submission as a player, fields exactly as typed."""
    return _players_from_requests(requests, next_id_base(players)).select(*PLAYER_COLUMNS)


def insert_players_into(spark: SparkSession, requests: DataFrame, warehouse: str) -> DataFrame:
    """Append new-player submissions to the players table, each request once."""
    return append_logged(spark, warehouse, "players", "player_request_log", requests.select(
        "request_id", "submitted_at", *PLAYER_COLUMNS[1:]), ["request_id"], _players_from_requests)


# ---------------------------------------------------------------- new matches

def match_request_reason(as_parsed: Column | None = None) -> Column:
    """Name of the first failing field of a new-match request, NULL when valid."""
    def bad_id(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) < 1)
    parsed = parse_match_date("match_date") if as_parsed is None else as_parsed
    return (F.when(bad_id("team1_id"), F.lit("team1_id"))
            .when(bad_id("team2_id"), F.lit("team2_id"))
            .when(bad_id("venue_id"), F.lit("venue_id"))
            .when(F.col("match_date").isNotNull() & parsed.isNull(), F.lit("match_date"))
            .when(~F.coalesce(F.col("match_type").isin(*FORMATS), F.lit(False)), F.lit("match_type"))
            .when(~F.coalesce(F.col("status").isin(*MATCH_STATUSES), F.lit(False)), F.lit("status")))


def validate_match_requests(requests: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Requests with ``reason`` (NULL when valid) and the normalised ``match_date``
    (a DATE; NULL text becomes ``as_of``; NULL when invalid)."""
    parsed = parse_match_date("match_date")
    reason = match_request_reason(parsed)
    date = F.when(reason.isNull(), F.coalesce(parsed, as_of_column(as_of)))
    return requests.withColumn("reason", reason).withColumn("match_date", date)


def match_request_rejects(requests: DataFrame) -> DataFrame:
    """Requests failing validation, with the first failing field."""
    return (requests.withColumn("reason", match_request_reason())
            .where(F.col("reason").isNotNull()).select("request_id", "reason"))


def _matches_from_requests(valid: DataFrame, base: int) -> DataFrame:
    numbered = assign_consecutive_ids(valid, ["submitted_at", "request_id"], base)
    nulls = {"winning_team_id": "bigint", "win_margin": "bigint", "win_type": "string",
             "toss_winner_id": "bigint", "toss_decision": "string"}
    return numbered.select(
        "request_id", "id", "description", "team1_id", "team2_id", "venue_id",
        iso_date("match_date").alias("match_date"), "match_type", "status",
        *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()])


def insert_matches(requests: DataFrame, matches: DataFrame,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """Valid new-match submissions as matches with consecutive ids and ISO date text."""
    valid = validate_match_requests(requests, as_of).where(F.col("reason").isNull())
    return _matches_from_requests(valid, next_id_base(matches)).select(*MATCH_COLUMNS)


def insert_matches_into(spark: SparkSession, requests: DataFrame, warehouse: str,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Append valid submissions to matches and rejected ones to ``match_request_rejects``,
    each request once."""
    checked = validate_match_requests(requests, as_of)
    append_new(spark, f"{warehouse.rstrip('/')}/match_request_rejects.parquet",
               checked.where(F.col("reason").isNotNull()).select("request_id", "submitted_at", "reason"),
               ["request_id"])
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    return append_logged(spark, warehouse, "matches", "match_request_log", valid, ["request_id"],
                         _matches_from_requests)


REQUEST_FIELDS = ("description", "team1_id", "team2_id", "venue_id", "match_date", "match_type", "status")


def match_request_duplicates(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Requests repeating an earlier identical one within ``window_seconds``,
    with the first request of their chain of repeats.

    Identical requests share the seven form fields (NULL equal to NULL, held
    as one JSON key). Inside such a group, in (submitted_at, request_id)
    order, a request repeats when the one before it was sent at most
    ``window_seconds`` earlier; a chain runs from a non-repeat to the next.
    Windows are partitioned by (group, submission day), so one very common
    request is never gathered into a single task: a per-(group, day) table
    carries the last submission time and the last chain start across day
    boundaries.
    """
    order = [F.col("submitted_at"), F.col("request_id")]
    staged = requests.select(
        F.to_json(F.struct(*REQUEST_FIELDS), {"ignoreNullFields": "false"}).alias("_g"),
        F.unix_date(F.to_date("submitted_at")).alias("_day"), "request_id", "submitted_at",
        F.unix_micros("submitted_at").alias("_t"))
    days = Window.partitionBy("_g").orderBy("_day")
    day_last = (staged.groupBy("_g", "_day").agg(F.max("_t").alias("_last_t"))
                .select("_g", "_day", F.lag("_last_t").over(days).alias("_prev_day_t")))
    within = Window.partitionBy("_g", "_day").orderBy(*order)
    marked = (staged.join(day_last, ["_g", "_day"])
              .withColumn("_prev_t", F.coalesce(F.lag("_t").over(within), F.col("_prev_day_t")))
              .withColumn("_rep", F.coalesce(F.col("_t") - F.col("_prev_t") <= window_seconds * 1_000_000,
                                             F.lit(False))))
    starts = (marked.where(~F.col("_rep")).groupBy("_g", "_day")
              .agg(F.max_by("request_id", F.struct(*order)).alias("_last_start")))
    carried = (day_last.select("_g", "_day").join(starts, ["_g", "_day"], "left")
               .select("_g", "_day", F.last("_last_start", ignorenulls=True).over(
                   days.rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_start")))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = marked.join(carried, ["_g", "_day"]).withColumn(
        "original_id", F.coalesce(F.last(F.when(~F.col("_rep"), F.col("request_id")), ignorenulls=True).over(upto),
                                  F.col("_prior_start")))
    return chained.where(F.col("_rep")).select("request_id", "original_id")


# ---------------------------------------------------------------- jobs

def import_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return import_players(t.roster_lines, t.players)


def import_players_skip_existing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return import_players_skip_existing(t.roster_lines, t.players)


def roster_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.roster_rejects(CricketTables(spark, tables_dir).roster_lines)


def insert_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return insert_players(t.player_requests, t.players)


def insert_matches_job(spark: SparkSession, tables_dir: str,
                       as_of: dt.date | str | None = None) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return insert_matches(t.match_requests, t.matches, as_of)


def match_request_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_request_rejects(CricketTables(spark, tables_dir).match_requests)


def match_request_duplicates_job(spark: SparkSession, tables_dir: str, window_seconds: int = 60) -> DataFrame:
    return match_request_duplicates(CricketTables(spark, tables_dir).match_requests, window_seconds)


# ---------------------------------------------------------------- DuckDB statements of the results

INSERT_PLAYERS_SQL = """
SELECT (SELECT coalesce(MAX(id), 0) FROM players) + row_number() OVER (ORDER BY submitted_at, request_id) AS id,
       first_name, last_name, country, playing_role, batting_style, bowling_style
FROM player_requests
"""

_REASON_SQL = f"""
CASE WHEN team1_id IS NULL OR team1_id < 1 THEN 'team1_id'
     WHEN team2_id IS NULL OR team2_id < 1 THEN 'team2_id'
     WHEN venue_id IS NULL OR venue_id < 1 THEN 'venue_id'
     WHEN match_date IS NOT NULL AND {MATCH_DATE_SQL.format(col='match_date')} IS NULL THEN 'match_date'
     WHEN match_type IS NULL OR match_type NOT IN ('Test', 'ODI', 'T20I') THEN 'match_type'
     WHEN status IS NULL OR status NOT IN ('scheduled', 'in_progress', 'completed') THEN 'status' END
"""

MATCH_REQUEST_REJECTS_SQL = f"""
SELECT request_id, reason FROM (SELECT request_id, {_REASON_SQL} AS reason FROM match_requests)
WHERE reason IS NOT NULL
"""

INSERT_MATCHES_SQL = f"""
WITH v AS (SELECT * FROM match_requests WHERE ({_REASON_SQL}) IS NULL)
SELECT (SELECT coalesce(MAX(id), 0) FROM matches) + row_number() OVER (ORDER BY submitted_at, request_id) AS id,
       description, team1_id, team2_id, venue_id,
       strftime(coalesce({MATCH_DATE_SQL.format(col='match_date')}, current_date), '%Y-%m-%d') AS match_date,
       match_type, status, CAST(NULL AS BIGINT) AS winning_team_id, CAST(NULL AS BIGINT) AS win_margin,
       CAST(NULL AS VARCHAR) AS win_type, CAST(NULL AS BIGINT) AS toss_winner_id, CAST(NULL AS VARCHAR) AS toss_decision
FROM v
"""

MATCH_REQUEST_DUPLICATES_SQL = """
WITH o AS (SELECT *, epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w) AS gap FROM match_requests
           WINDOW w AS (PARTITION BY description, team1_id, team2_id, venue_id, match_date, match_type, status
                        ORDER BY submitted_at, request_id)),
     c AS (SELECT *, coalesce(gap <= 60000000, false) AS rep,
                  SUM(CASE WHEN coalesce(gap <= 60000000, false) THEN 0 ELSE 1 END) OVER (
                      PARTITION BY description, team1_id, team2_id, venue_id, match_date, match_type, status
                      ORDER BY submitted_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
           FROM o)
SELECT request_id, first_value(request_id) OVER (
         PARTITION BY description, team1_id, team2_id, venue_id, match_date, match_type, status, chain
         ORDER BY submitted_at, request_id) AS original_id
FROM c QUALIFY rep
"""

# Roster lines parsed into named rows, in DuckDB's dialect: fields split as in
# crease.sources.roster, white space as Python's str.split sees it.
ROSTER_ROWS_SQL = r"""
WITH l AS (SELECT file_name, line_no, line,
                  regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM roster_lines),
     f AS (SELECT file_name, line_no, line,
                  [CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                        THEN replace(x[2:-2], '""', '"') ELSE x END FOR x IN raw] AS fields FROM l),
     h AS (SELECT file_name, [lower(x) FOR x IN fields] AS hdr FROM f WHERE line_no = 1),
     p AS (SELECT file_name,
                  list_min([q FOR q IN [list_position(hdr, 'player'), list_position(hdr, 'name'),
                                        list_position(hdr, 'player_name')] IF q IS NOT NULL AND q > 0]) AS name_pos,
                  list_min([q FOR q IN [list_position(hdr, 'country')] IF q IS NOT NULL AND q > 0]) AS country_pos,
                  list_min([q FOR q IN [list_position(hdr, 'role'), list_position(hdr, 'playing_role')]
                            IF q IS NOT NULL AND q > 0]) AS role_pos
           FROM h),
     c AS (SELECT f.file_name, f.line_no, p.name_pos,
                  CASE WHEN f.fields[p.name_pos] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                       THEN f.fields[p.name_pos] END AS name,
                  CASE WHEN f.fields[p.country_pos] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                       THEN f.fields[p.country_pos] END AS country,
                  CASE WHEN f.fields[p.role_pos] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                       THEN f.fields[p.role_pos] END AS playing_role
           FROM f JOIN p ON p.file_name = f.file_name
           WHERE f.line_no > 1 AND f.line <> '' AND p.name_pos IS NOT NULL),
     t AS (SELECT *, [x FOR x IN regexp_split_to_array(name,
                  '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')
                  IF x <> ''] AS tokens FROM c WHERE name IS NOT NULL),
     r AS (SELECT file_name, line_no, coalesce(tokens[1], name) AS first_name,
                  array_to_string(tokens[2:], ' ') AS last_name, country, playing_role FROM t)
"""

IMPORT_PLAYERS_SQL = ROSTER_ROWS_SQL + """
, k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY file_name, first_name, last_name ORDER BY line_no) = 1)
SELECT (SELECT coalesce(MAX(id), 0) FROM players) + row_number() OVER (ORDER BY file_name, line_no) AS id,
       first_name, last_name, country, playing_role, CAST(NULL AS VARCHAR) AS batting_style,
       CAST(NULL AS VARCHAR) AS bowling_style
FROM k
"""

IMPORT_PLAYERS_SKIP_EXISTING_SQL = ROSTER_ROWS_SQL + """
, k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY file_name, line_no) = 1),
  n AS (SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM players pl WHERE pl.first_name = k.first_name
                                                                AND pl.last_name = k.last_name))
SELECT (SELECT coalesce(MAX(id), 0) FROM players) + row_number() OVER (ORDER BY file_name, line_no) AS id,
       first_name, last_name, country, playing_role, CAST(NULL AS VARCHAR) AS batting_style,
       CAST(NULL AS VARCHAR) AS bowling_style
FROM n
"""

ROSTER_REJECTS_SQL = ROSTER_ROWS_SQL + """
SELECT file_name, CAST(1 AS BIGINT) AS line_no, 'no name column' AS reason FROM p WHERE name_pos IS NULL
UNION ALL SELECT file_name, line_no, 'missing name' FROM c WHERE name IS NULL
"""
