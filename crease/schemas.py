"""Fixed schemas of the stored cricket tables and the raw inputs.

The six stored tables keep the column order of the scoring database's DDL.
``match_date`` is raw text in the stored ``matches`` table; the date-typed copy
written by ``normalize_match_dates`` uses :data:`MATCHES_DATED`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYERS = _struct(("id", _L), ("first_name", _S), ("last_name", _S), ("country", _S),
                  ("playing_role", _S), ("batting_style", _S), ("bowling_style", _S))
TEAMS = _struct(("id", _L), ("name", _S), ("country", _S))
VENUES = _struct(("id", _L), ("name", _S), ("city", _S), ("country", _S), ("capacity", _L))
MATCHES = _struct(("id", _L), ("description", _S), ("team1_id", _L), ("team2_id", _L),
                  ("venue_id", _L), ("match_date", _S), ("match_type", _S), ("status", _S),
                  ("winning_team_id", _L), ("win_margin", _L), ("win_type", _S),
                  ("toss_winner_id", _L), ("toss_decision", _S))
MATCHES_DATED = T.StructType([f if f.name != "match_date" else T.StructField("match_date", T.DateType(), True)
                              for f in MATCHES.fields])
PLAYER_STATS = _struct(("player_id", _L), ("format", _S), ("matches_played", _L), ("runs", _L),
                       ("wickets", _L), ("centuries", _L), ("batting_average", _D),
                       ("bowling_average", _D), ("strike_rate", _D), ("economy", _D))
PERFORMANCES = _struct(("match_id", _L), ("player_id", _L), ("team_id", _L), ("runs_scored", _L),
                       ("balls_faced", _L), ("batting_position", _L), ("overs_bowled", _D),
                       ("runs_conceded", _L), ("wickets_taken", _L), ("catches", _L),
                       ("stumpings", _L), ("innings_number", _L))

STORED_TABLES: dict[str, T.StructType] = {
    "players": PLAYERS,
    "teams": TEAMS,
    "venues": VENUES,
    "matches": MATCHES,
    "player_stats": PLAYER_STATS,
    "performances": PERFORMANCES,
}

ROSTER_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))
FEED_PAYLOADS = _struct(("payload_id", _L), ("source", _S), ("fetched_at", T.TimestampType()),
                        ("landed_at", T.TimestampType()), ("http_status", T.IntegerType()),
                        ("payload", _S))
MATCH_REQUESTS = _struct(("request_id", _L), ("submitted_at", T.TimestampType()),
                         ("description", _S), ("team1_id", _L), ("team2_id", _L),
                         ("venue_id", _L), ("match_date", _S), ("match_type", _S),
                         ("status", _S))
PLAYER_REQUESTS = _struct(("request_id", _L), ("submitted_at", T.TimestampType()),
                          ("first_name", _S), ("last_name", _S), ("country", _S),
                          ("playing_role", _S), ("batting_style", _S), ("bowling_style", _S))

DELIVERIES = _struct(("match_id", _L), ("innings_number", _L), ("batting_team_id", _L), ("bowling_team_id", _L),
                     ("delivery_no", _L), ("over_number", _L), ("batter_id", _L), ("non_striker_id", _L),
                     ("bowler_id", _L), ("runs_batter", _L), ("extras", _L), ("extra_type", _S), ("dismissal", _S),
                     ("player_out_id", _L), ("fielder_id", _L))
_CHANGE = (("change_id", _L), ("submitted_at", T.TimestampType()), ("action", _S))
PLAYER_CHANGES = _struct(*_CHANGE, ("player_id", _L), *((f.name, f.dataType) for f in PLAYERS.fields[1:]))
MATCH_CHANGES = _struct(*_CHANGE, ("match_id", _L), *((f.name, f.dataType) for f in MATCHES.fields[1:]))

INPUT_TABLES: dict[str, T.StructType] = {
    "roster_lines": ROSTER_LINES,
    "feed_payloads": FEED_PAYLOADS,
    "match_requests": MATCH_REQUESTS,
    "player_requests": PLAYER_REQUESTS,
    "deliveries": DELIVERIES,
    "player_changes": PLAYER_CHANGES,
    "match_changes": MATCH_CHANGES,
}

# Fields of one live-feed match record, in the feed's own order.
FEED_RECORD_FIELDS = ("match_id", "description", "team1", "team2", "venue", "status", "score")

# The formats a match_type must equal exactly to be counted per format.
FORMATS = ("Test", "ODI", "T20I")
# The statuses a new match may be submitted with.
MATCH_STATUSES = ("scheduled", "in_progress", "completed")
# The playing roles used as labels.
PLAYING_ROLES = ("Batter", "Bowler", "All-rounder", "Wicket-keeper")

PERFORMANCE_COLUMNS = tuple(f.name for f in PERFORMANCES.fields)
