"""Similar names, score texts and the wide table, with made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from crease.plans import players, wide
from crease.schemas import MATCHES, PERFORMANCES, PLAYER_REQUESTS, PLAYERS, TEAMS, VENUES


def one_letter_off(a, b):
    """The distance of two names if it is 0 or 1, else None."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:] else None


def test_lookalikes_equal_a_comparison_of_all_names(spark):
    random.seed(1)
    name = lambda n: "".join(random.choice("abé") for _ in range(n))
    known = [name(n) for n in (1, 2, 3, 3, 4, 39, 40, 41, 42, 43, 80, 300) for _ in range(6)]
    changed = []
    for k in known:
        i = random.randrange(len(k) + 1)
        changed += [k, k[:i] + k[i + 1:], k[:i] + "b" + k[i:], k[:i] + "x" + k[i + 1:], name(3)]
    known += ["  Ann\t Lee ", "ann lee", "", " "]
    changed += ["ANN  LEE", "ann le", "annlee", "", "\u00a0"]
    # The whole name stands in either column.
    stored = spark.createDataFrame([(i + 1, k, None if i % 2 else "", *[None] * 4) for i, k in enumerate(known)], PLAYERS)
    asked = spark.createDataFrame([(i, dt.datetime(2026, 1, 1), "", c, *[""] * 4) for i, c in enumerate(changed)], PLAYER_REQUESTS)
    expected = {}
    for i, c in enumerate(changed):
        c = " ".join(c.lower().split())
        near = [(d, j + 1) for j, k in enumerate(known) if c and k.strip()
                and (d := one_letter_off(c, " ".join(k.lower().split()))) is not None]
        if near:
            expected[i] = (sum(d == 0 for d, _ in near), sum(d == 1 for d, _ in near), min(near)[1])
    assert {r[0]: tuple(r)[1:] for r in players.player_request_lookalikes(asked, stored).collect()} == expected


@pytest.fixture
def stored(spark, scratch):
    match = lambda i, a, b, venue, date, won: (i, None, a, b, venue, date, "ODI", "completed", won, None, None, None, None)
    perf = lambda match_id, player, team: (match_id, player, team, *[1] * 9)
    tables = {
        "teams": ([(1, "Reds", None), (2, "Blues", None)], TEAMS), "venues": ([(1, "Oval", None, None, None)], VENUES),
        "players": ([(1, "Ann", "Lee", *[None] * 4), (2, "Bo", None, *[None] * 4)], PLAYERS),
        "matches": ([match(1, 1, 2, 1, "2020-05-01", 1), match(2, 1, 1, 9, "tbc", None), match(3, 1, 8, None, None, 8)], MATCHES),
        "performances": ([(*perf(1, 1, 1)[:11], 1.0) and (*perf(m, p, t)[:6], 1.0, *[1] * 5) for m, p, t in
                          [(1, 1, 1), (1, 1, 1), (1, 2, 2), (2, 1, 1), (3, 9, 8), (3, 1, None), (4, 1, 1), (4, 1, 1), (None, 1, 1)]], PERFORMANCES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_wide_table_keeps_every_performance_of_stored_matches(spark, stored):
    flat = wide.flat_performances_into(spark, stored, f"{stored}/out")
    rows = [(r.match_id, r.player, r.team, r.opponent_id, r.opponent, r.venue_name, r.season, r.won) for r in flat.collect()]
    assert sorted(rows, key=str) == [
        (1, "Ann Lee", "Reds", 2, "Blues", "Oval", 2020, True), (1, None, "Blues", 1, "Reds", "Oval", 2020, False),
        (2, "Ann Lee", "Reds", None, None, None, None, None), (3, "Ann Lee", None, None, None, None, None, None),
        (3, None, None, 1, "Reds", None, None, True)]
    assert spark.read.parquet(f"{stored}/out/performances_without_match.parquet").first()[0] == 2
