"""Graph results against brute force; estimates within their stated error."""

from __future__ import annotations

import collections

import duckdb
import numpy as np
from pyspark.sql import functions as F

from crease.plans import approx, graphs, players
from crease.schemas import PERFORMANCES, PLAYERS


def test_components_match_union_find(spark, small_dir):
    got = {r.player_id: (r.component_id, r.component_size)
           for r in graphs.teammate_components_job(spark, small_dir).collect()}
    rows = duckdb.connect().execute(
        f"select distinct player_id, match_id, team_id from '{small_dir}/performances.parquet' "
        "where player_id is not null").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    groups = collections.defaultdict(list)
    for p, m, t in rows:
        parent.setdefault(p, p)
        if m is not None and t is not None:
            groups[(m, t)].append(p)
    for g in groups.values():
        for p in g[1:]:
            a, b = find(p), find(g[0])
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(list)
    for p in parent:
        comp[find(p)].append(p)
    exp = {p: (min(ps), len(ps)) for ps in comp.values() for p in ps}
    assert got == exp


def test_components_on_a_chain(spark):
    rows = [(1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1), (3, 3, 1), (4, 3, 1), (5, 9, 2), (6, None, 1)]
    perf = spark.createDataFrame([(m, p, t) + (None,) * 9 for p, m, t in rows], PERFORMANCES)
    got = {r.player_id: (r.component_id, r.component_size) for r in graphs.teammate_components(perf).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def test_pagerank_matches_power_iteration(spark, small_dir):
    got = {r.team_id: r.score for r in graphs.team_power_ranking_job(spark, small_dir).collect()}
    con = duckdb.connect()
    teams = [r[0] for r in con.execute(f"select id from '{small_dir}/teams.parquet' order by id").fetchall()]
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for t1, t2, win in con.execute(
            f"select team1_id, team2_id, winning_team_id from '{small_dir}/matches.parquet' "
            "where status = 'completed' and team1_id <> team2_id and winning_team_id in (team1_id, team2_id) "
            f"and team1_id in (select id from '{small_dir}/teams.parquet') "
            f"and team2_id in (select id from '{small_dir}/teams.parquet')").fetchall():
        w[idx[t2 if win == t1 else t1], idx[win]] += 1
    s = np.full(n, 1 / n)
    out = w.sum(1)
    for _ in range(3000):
        new = np.full(n, 0.15 / n)
        for u in range(n):
            new += 0.85 * s[u] * (w[u] / out[u] if out[u] > 0 else np.full(n, 1 / n))
        s = new
    assert max(abs(got[t] - s[idx[t]]) for t in teams) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_name_clusters_fold_case_and_space(spark):
    # Made-up player names.
    rows = [(1, "Ana", "Roy"), (2, "ANA", "roy"), (3, "Ana ", " Roy"), (4, "Straße", "X"), (5, "STRASSE", "x"),
            (6, "Bo", "Lee"), (7, "Bo", "Lee"), (8, None, "Lee")]
    df = spark.createDataFrame([r + (None,) * 4 for r in rows], PLAYERS)
    got = {r.name_key: (r.players, list(r.ids), list(r.spellings))
           for r in players.player_name_clusters(df).collect()}
    assert got == {"ana roy": (3, [1, 2, 3], ["ANA roy", "Ana   Roy", "Ana Roy"]),
                   "strasse x": (2, [4, 5], ["STRASSE x", "Straße X"])}


def test_estimates_within_bounds(spark, small_dir):
    perf = spark.read.parquet(f"{small_dir}/performances.parquet")
    exact = {r.team_id: r.n for r in perf.where("team_id is not null").groupBy("team_id")
             .agg(F.countDistinct("player_id").alias("n")).collect()}
    est = {r.team_id: r.players for r in approx.approx_distinct_players_per_team(perf).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    top = approx.approx_most_active_players(perf, 5).collect()
    assert len(top) == 5
    n = perf.where("player_id is not null").count()
    sample = approx.sample_performances(perf, 0.1, 3)
    assert abs(sample.count() - 0.1 * perf.count()) <= 5 * (perf.count() * 0.1 * 0.9) ** 0.5
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, approx.sample_performances(perf, 0.1, 3).collect()))
    assert n > 0


def test_quantiles_within_rank_error(spark, small_dir):
    q = approx.approx_innings_score_quantiles_job(spark, small_dir).collect()
    con = duckdb.connect()
    for r in q:
        vals = [v[0] for v in con.execute(
            f"select p.runs_scored from (select distinct * from '{small_dir}/performances.parquet') p "
            f"join '{small_dir}/matches.parquet' m on m.id = p.match_id "
            f"where m.match_type = '{r.format}' and p.runs_scored is not null").fetchall()]
        assert r.innings == len(vals)
        for quant, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= (quant + 0.01) * len(vals) and at_or_below >= (quant - 0.01) * len(vals)


def test_components_of_chains_longer_than_a_hundred_links(spark):
    from crease.operators.graph import connected_components
    chain = [(i, i + 1) for i in range(300)] + [(1000 - i, 999 - i) for i in range(150)] + [(7000, 7000)]
    rows = connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()
    got = {r["node"]: r["component"] for r in rows}
    assert got == {**{i: 0 for i in range(301)}, **{i: 850 for i in range(850, 1001)}}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_sample_does_not_depend_on_input_splits(spark, small_dir):
    found = []
    for size in ("134217728", "20000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = approx.sample_performances_job(spark, small_dir, 0.1, 42)
        found.append(sorted(map(repr, rows.collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]
