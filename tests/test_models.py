"""Learned models on made-up rows, and their errors on matches they haven't seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crease.plans import models
from crease.schemas import DELIVERIES, MATCHES, TEAMS
from crease.sources.tables import read_table


def over(match, number, runs, kind=None):
    return (match, 1, 10, 20, number, number, 1, 2, 21, runs, 0, None, kind, 1 if kind else None, None)


def a_match(number, kind="T20I", **values):
    row = dict.fromkeys(MATCHES.fieldNames()) | {"id": number, "match_type": kind} | values
    return tuple(row.values())


@pytest.fixture
def made_up(spark):
    """Matches 1 to 30: after ten overs of n runs each, ten more bring as many again; no second half in match 25."""
    balls = [over(m, n, m % 7 + 1, "bowled" if n == m % 9 + 1 else None)
             for m in range(1, 31) for n in range(1, 21) if m != 25 or n <= 10]
    return balls, spark.createDataFrame([*(a_match(m) for m in range(1, 30)), a_match(30, "Test"), a_match(35, "ODI")], MATCHES)


def test_forecast_sees_only_the_first_half(spark, made_up):
    balls, matches = made_up
    balls += [over(35, n, 2) for n in range(1, 27)]
    plain = models.innings_total_forecast(spark.createDataFrame([*balls, *balls[:50]], DELIVERIES), matches).collect()
    assert {(r.match_id, r.format, r.total) for r in plain} == {(m, "T20I", 20 * (m % 7 + 1)) for m in (5, 10, 15, 20)} | {(35, "ODI", 52)}
    for row in plain:
        assert row.forecast == pytest.approx(100 if row.format == "ODI" else row.total, abs=0.5)
    # A held-out innings that ends differently has the same forecast.
    other = [b if b[0] != 5 or b[5] <= 10 else (*b[:9], 6, *b[10:]) for b in balls]
    changed = models.innings_total_forecast(spark.createDataFrame(other, DELIVERIES), matches).collect()
    assert {r.match_id: r.forecast for r in changed} == pytest.approx({r.match_id: r.forecast for r in plain})
    assert {r.total for r in changed if r.match_id == 5} == {10 * 6 + 60}


def test_forecast_beats_the_mean_total(spark, mid_dir):
    deliveries, matches = (read_table(spark, mid_dir, name) for name in ("deliveries", "matches"))
    innings = models.innings_at_half(deliveries, matches).toPandas()
    means = innings[innings.match_id % 5 != 0].groupby("format").total.mean()
    found = models.innings_total_forecast(deliveries, matches).toPandas()
    assert len(found) == (innings.match_id % 5 == 0).sum() > 0
    plain = (found.total - found.format.map(means)).abs().mean()
    assert (found.total - found.forecast).abs().mean() <= 0.75 * plain


def test_outcome_model_takes_ids_of_any_size(spark):
    big = 5_000_000_000
    teams = spark.createDataFrame([tuple({**dict.fromkeys(TEAMS.fieldNames()), "id": i}.values()) for i in (1, 2, big)], TEAMS)
    rows = [a_match(i, status="completed", match_date=f"{2024 + i % 2}-05-0{i % 9 + 1}", team1_id=a, team2_id=b, winning_team_id=max(a, b))
            for i, (a, b) in enumerate([(1, big), (big, 2), (2, 1), (big, 1), (1, 2), (2, big)] * 4)]
    found = models.match_outcome_model(spark.createDataFrame(rows, MATCHES), teams, dt.date(2025, 1, 1)).collect()
    assert len(found) == 12 and all(0 < r.p_team1_win < 1 for r in found)


def test_outcome_model_runs_in_a_session_with_observed_frames(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    test_outcome_model_takes_ids_of_any_size(spark)
