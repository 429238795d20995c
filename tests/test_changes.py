"""Changes to stored players and matches, with made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from crease.plans import changes
from crease.schemas import MATCH_CHANGES, MATCHES, PLAYER_CHANGES, PLAYERS

PLAYER_ROWS = [(1, "Ann", "Lee", "India", "Batter", "Right", None), (2, "Bo", "Ray", "Fiji", None, None, None), (3, "Cy", "Fox", None, None, None, None)]


def _at(minute):
    return dt.datetime(2026, 1, 1, 0, minute)


PLAYER_REQUESTS = [
    # id, time, action, player, first, last, country, role, batting, bowling
    (10, _at(5), "update", 1, "Anne", None, "", None, None, "Fast"),
    (11, _at(5), "update", 1, "Anna", None, None, None, None, None),
    (9, _at(6), "update", 1, None, "Li", None, None, None, None),
    (12, _at(1), "Update", 1, "X", None, None, None, None, None),
    (13, _at(1), None, 1, "X", None, None, None, None, None),
    (14, _at(1), "update", None, "X", None, None, None, None, None),
    (15, _at(1), "update", 99, "X", None, None, None, None, None),
    (16, _at(2), "update", 2, "Bob", None, None, None, None, None),
    (17, _at(3), "delete", 2, "ignored", None, None, None, None, None),
    (18, _at(4), "update", 2, "Back", None, None, None, None, None),
    (19, _at(4), "delete", 2, None, None, None, None, None, None),
]
PLAYERS_AFTER = [(1, "Anna", "Li", "", "Batter", "Right", "Fast"), (3, "Cy", "Fox", None, None, None, None)]
REASONS = {12: "action", 13: "action", 14: "unknown id", 15: "unknown id", 18: "deleted", 19: "deleted"}


def test_last_accepted_value_of_each_field_counts(spark):
    players = spark.createDataFrame(PLAYER_ROWS, PLAYERS)
    requests = spark.createDataFrame(PLAYER_REQUESTS, PLAYER_CHANGES)
    assert sorted(map(tuple, changes.apply_player_changes(requests, players).collect())) == PLAYERS_AFTER
    judged = changes.judge_player_changes(requests, players).collect()
    assert {r.change_id: r.reason for r in judged if r.reason} == REASONS and len(judged) == len(PLAYER_REQUESTS)


def test_match_changes_follow_the_rules_for_new_matches(spark):
    row = (5, "Final", 1, 2, 3, "tbc", "odi", "scheduled", None, None, None, None, None)
    matches = spark.createDataFrame([row, (6, *row[1:])], MATCHES)
    none = dict.fromkeys(MATCHES.fieldNames()[1:])
    wanted = [dict(match_date="2026-02-01T23:30:00-05:00", win_margin=-4), dict(team1_id=0, status="completed"), dict(match_date="2026-02-30"),
              dict(match_type="T10"), dict(status="Completed"), dict(status="completed", winning_team_id=1), dict(venue_id=-1), dict(description="")]
    rows = [(i, _at(i), "update", 5, *{**none, **w}.values()) for i, w in enumerate(wanted)]
    rows += [(20, _at(20), "delete", 6, *{**none, "team1_id": 0}.values())]
    requests = spark.createDataFrame(rows, MATCH_CHANGES)
    assert [tuple(r) for r in changes.apply_match_changes(requests, matches).collect()] == [
        (5, "", 1, 2, 3, "2026-02-02", "odi", "completed", 1, -4, None, None, None)]
    reasons = {r.change_id: r.reason for r in changes.judge_match_changes(requests, matches).collect() if r.reason}
    assert reasons == {1: "team1_id", 2: "match_date", 3: "match_type", 4: "status", 6: "venue_id"}


@pytest.mark.parametrize("stop", ["before the table is replaced", "before the batch is marked", None])
def test_a_stopped_run_is_finished_by_the_next(spark, scratch, monkeypatch, stop):
    spark.createDataFrame(PLAYER_ROWS, PLAYERS).write.parquet(f"{scratch}/players.parquet")
    requests = spark.createDataFrame(PLAYER_REQUESTS, PLAYER_CHANGES)

    def fail(*args):
        raise InterruptedError(stop)

    if stop:
        with monkeypatch.context() as patch:
            patch.setattr(changes, "replace_table" if "replaced" in stop else "create_file", fail)
            with pytest.raises(InterruptedError):
                changes.apply_player_changes_into(spark, requests, scratch)
    later = spark.createDataFrame([(30, _at(30), "update", 1, "Zoe", None, None, None, None, None)], PLAYER_CHANGES)
    assert sorted(map(tuple, changes.apply_player_changes_into(spark, requests, scratch).collect())) == PLAYERS_AFTER
    changes.apply_player_changes_into(spark, later, scratch)
    again = changes.apply_player_changes_into(spark, requests, scratch).collect()
    assert sorted(map(tuple, again)) == [(1, "Zoe", *PLAYERS_AFTER[0][2:]), PLAYERS_AFTER[1]]
    rejects = spark.read.parquet(f"{scratch}/player_change_log_rejects.parquet").collect()
    assert len(rejects) == len(REASONS) and {r.change_id: r.reason for r in rejects} == REASONS


def test_player_history_keeps_every_version(spark):
    players = spark.createDataFrame(PLAYER_ROWS, PLAYERS)
    requests = spark.createDataFrame([*PLAYER_REQUESTS, (20, _at(7), "update", 1, "Anna", None, None, None, None, None)], PLAYER_CHANGES)
    ann = ("Batter", "Right")
    assert sorted(map(tuple, changes.player_history(requests, players).collect())) == [
        (1, 1, None, _at(5), "Ann", "Lee", "India", *ann, None), (1, 2, _at(5), _at(6), "Anna", "Lee", "", *ann, "Fast"),
        (1, 3, _at(6), None, "Anna", "Li", "", *ann, "Fast"),
        (2, 1, None, _at(2), "Bo", "Ray", "Fiji", None, None, None), (2, 2, _at(2), _at(3), "Bob", "Ray", "Fiji", None, None, None),
        (3, 1, None, None, "Cy", "Fox", None, None, None, None)]
