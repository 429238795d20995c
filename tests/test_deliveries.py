"""Figures from a hand-built ball-by-ball log of one innings."""

from __future__ import annotations

import pytest

from crease.plans import deliveries
from crease.schemas import DELIVERIES, MATCHES


def ball(number, batter, other, runs=0, extras=0, extra=None, how=None, out=None, fielder=None, bowler=21, over=1, match=1, innings=1):
    return (match, innings, 10, 20, number, over, batter, other, bowler, runs, extras, extra, how, out, fielder)


# Made up: 1 and 2 open, 1 retires hurt, 3 comes in, 2 is run out as non-striker, 1 returns.
LOG = [
    ball(1, 2, 1, runs=4), ball(2, 2, 1, extras=1, extra="wide"), ball(3, 2, 1, runs=1, extras=1, extra="no-ball"),
    ball(4, 1, 2, extras=2, extra="bye"), ball(5, 1, 2, how="retired hurt", out=1), ball(6, 3, 2, runs=1, how="run out", out=2, fielder=22),
    ball(7, 3, 1, runs=6), ball(8, 3, 1, how="caught", out=3, fielder=21), ball(9, 1, 4, extras=1, extra="wide", how="stumped", out=1, fielder=23),
    ball(10, 4, 5, bowler=22, over=16, how="caught", out=4),
]


@pytest.fixture
def log(spark):
    other = ball(1, 2, 1, runs=3, match=9)  # of a match that isn't stored
    return spark.createDataFrame([*LOG, LOG[0], LOG[7], LOG[7], other], DELIVERIES)


@pytest.fixture
def matches(spark):
    return spark.createDataFrame([(1, None, 10, 20, 1, None, "T20I", "completed", *[None] * 5)], MATCHES)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_scorecards(log):
    cards = deliveries.scorecards_from_deliveries(log).where("match_id = 1")
    assert cards.columns[0] == "match_id" and cards.columns[-1] == "innings_number"
    got = {r[0]: r[1:] for r in (tuple(r)[1:-1] for r in cards.collect())}
    assert got == {
        # team, runs, balls, position, overs, conceded, wickets, catches, stumpings
        1: (10, 0, 2, 2, None, None, None, 0, 0), 2: (10, 5, 2, 1, None, None, None, 0, 0), 3: (10, 7, 3, 3, None, None, None, 0, 0),
        4: (10, 0, 1, 4, None, None, None, 0, 0), 5: (10, 0, 0, 5, None, None, None, 0, 0),
        21: (20, None, None, None, 1.0, 15, 2, 1, 0), 22: (20, None, None, None, 0.1, 0, 1, 0, 0), 23: (20, None, None, None, None, None, None, 0, 1)}


def test_partnerships(log):
    assert rows(deliveries.partnerships(log).where("match_id = 1"), "player_a", "player_b", "wicket", "runs", "balls", "ended_by") == [
        (1, 2, 1, 9, 4, "retired hurt"), (1, 3, 2, 6, 2, "caught"), (1, 4, 3, 1, 0, "stumped"), (2, 3, 1, 1, 1, "run out"), (4, 5, 4, 0, 1, "caught")]


def test_batting_averages(log, matches):
    assert rows(deliveries.player_batting_averages(log, matches), "player_id", "innings", "dismissals", "runs", "batting_average") == [
        (1, 1, 1, 0, 0.0), (2, 1, 1, 5, 5.0), (3, 1, 1, 7, 7.0), (4, 1, 1, 0, 0.0), (5, 1, 0, 0, None)]


def test_phases(log, matches):
    assert rows(deliveries.phase_scoring(log, matches), "phase", "innings", "runs", "balls", "wickets", "run_rate") == [
        ("death", 1, 0, 1, 1, 0.0), ("powerplay", 1, 17, 6, 3, 17.0)]


def test_batters_against_bowlers(log):
    assert rows(deliveries.batter_vs_bowler(log), "batter_id", "bowler_id", "balls", "runs", "dismissals", "average") == [
        (1, 21, 2, 0, 1, 0.0), (2, 21, 3, 8, 0, None), (3, 21, 3, 7, 1, 7.0), (4, 22, 1, 0, 1, 0.0)]
