"""Roster import, id assignment and new-match validation.

Roster names, form submissions and dates here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from crease.operators.ids import assign_consecutive_ids
from crease.plans import ingest
from crease.schemas import MATCH_REQUESTS, PLAYERS, PLAYER_REQUESTS, ROSTER_LINES
from crease.sources.roster import roster_rejects
from tests import roster_rules as ref


@pytest.mark.parametrize("which", ["small", "odd"])
def test_roster_import_matches_brute_force(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    con = duckdb.connect()
    lines = con.execute(f"select file_name, line_no, line from '{d}/roster_lines.parquet'").fetchall()
    max_id = con.execute(f"select coalesce(max(id), 0) from '{d}/players.parquet'").fetchall()[0][0]
    names = set(con.execute(f"select first_name, last_name from '{d}/players.parquet' "
                            "where first_name is not null and last_name is not null").fetchall())
    got = sorted(tuple(r) for r in ingest.import_players_job(spark, d).collect())
    assert got == sorted(ref.import_players(lines, max_id))
    got = sorted(tuple(r) for r in ingest.import_players_skip_existing_job(spark, d).collect())
    assert got == sorted(ref.import_players_skip_existing(lines, max_id, names))
    got = sorted(tuple(r) for r in ingest.roster_rejects_job(spark, d).collect())
    assert got == sorted(ref.parse_files(lines)[1])


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, content in files.items() for i, line in enumerate(content)]
    return spark.createDataFrame(rows, ROSTER_LINES)


def test_roster_headers_and_first_of_name(spark):
    lines = _lines(spark, {
        "a.csv": ["player_name,Name,ROLE", "Ana Roy,Ignored,Batter", "Ana  Roy,X,Bowler", "ana roy,Y,NA"],
        "b.csv": ["country,role", "India,Batter"],
        "c.csv": ["Player,Country", "Ana Roy,India", ",England", "NA,India", "   ,Ireland", ""],
    })
    players = spark.createDataFrame([(7, "Old", "Timer", None, None, None, None)], PLAYERS)
    out = [tuple(r) for r in ingest.import_players(lines, players).orderBy("id").collect()]
    assert out == [
        (8, "Ana", "Roy", None, "Batter", None, None),
        (9, "ana", "roy", None, None, None, None),
        (10, "Ana", "Roy", "India", None, None, None),
        (11, "   ", "", "Ireland", None, None, None),
    ]
    rej = sorted(tuple(r) for r in roster_rejects(lines).collect())
    assert rej == [("b.csv", 1, "no name column"), ("c.csv", 3, "missing name"), ("c.csv", 4, "missing name")]
    again = ingest.import_players_skip_existing(lines, players.unionByName(
        ingest.import_players_skip_existing(lines, players)))
    assert again.count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_consecutive_ids_do_not_depend_on_partitioning(spark, partitions):
    df = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g")).repartition(partitions)
    out = assign_consecutive_ids(df, ["g", "k"], 41).orderBy("g", "k").collect()
    assert [r.id for r in out] == list(range(42, 1042))


def test_ids_continue_after_largest(spark):
    existing = spark.createDataFrame([(1,), (2,), (7,)], "id long")
    assert ingest.next_id_base(existing) == 7
    assert ingest.next_id_base(spark.createDataFrame([], "id long")) == 0


def test_insert_players_keeps_blanks_and_repeats(spark):
    t = dt.datetime(2026, 1, 1)
    reqs = spark.createDataFrame([(5, t, "", "", "", "", "", ""), (3, t, "Ana", "Roy", "india", "opener", "", ""),
                                  (4, t + dt.timedelta(seconds=1), "Ana", "Roy", "india", "opener", "", "")],
                                 PLAYER_REQUESTS)
    empty = spark.createDataFrame([], PLAYERS)
    out = [tuple(r) for r in ingest.insert_players(reqs, empty).orderBy("id").collect()]
    assert out == [(1, "Ana", "Roy", "india", "opener", "", ""), (2, "", "", "", "", "", ""),
                   (3, "Ana", "Roy", "india", "opener", "", "")]


def test_match_validation_reasons(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, "ok", 1, 2, 3, None, "ODI", "scheduled"),
            (2, t, "bad venue", 1, 2, 0, "2026-01-01", "ODI", "scheduled"),
            (3, t, "bad team", None, 0, 0, "tbc", "T10", None),
            (4, t, "bad date", 1, 2, 3, "2026-02-30", "Test", "completed"),
            (5, t, "bad type", 1, 2, 3, "2026-03-01T10:00:00+10:00", "odi", "scheduled"),
            (6, t, "bad status", 1, 2, 3, "2026-03-01", "T20I", "Delayed")]
    reqs = spark.createDataFrame(rows, MATCH_REQUESTS)
    rej = dict((r.request_id, r.reason) for r in ingest.match_request_rejects(reqs).collect())
    assert rej == {2: "venue_id", 3: "team1_id", 4: "match_date", 5: "match_type", 6: "status"}
    checked = {r.request_id: r.match_date for r in ingest.validate_match_requests(reqs, "2026-05-05").collect()}
    assert checked[1] == dt.date(2026, 5, 5)


def test_double_submissions_chain_to_the_first(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, "x", 1, 2, 3, None, "ODI", "scheduled"),
            (2, t + dt.timedelta(seconds=50), "x", 1, 2, 3, None, "ODI", "scheduled"),
            (3, t + dt.timedelta(seconds=100), "x", 1, 2, 3, None, "ODI", "scheduled"),
            (4, t + dt.timedelta(seconds=500), "x", 1, 2, 3, None, "ODI", "scheduled"),
            (5, t + dt.timedelta(seconds=500), "x", 1, 2, 3, None, "ODI", "scheduled"),
            (6, t + dt.timedelta(seconds=510), "y", 1, 2, 3, None, "ODI", "scheduled")]
    out = sorted(tuple(r) for r in ingest.match_request_duplicates(
        spark.createDataFrame(rows, MATCH_REQUESTS)).collect())
    assert out == [(2, 1), (3, 1), (5, 4)]


def test_double_submission_chain_across_midnight(spark):
    t = dt.datetime(2026, 3, 1, 23, 59, 30)
    rows = [(10, t, None, 1, 2, 3, None, None, None),
            (11, t + dt.timedelta(seconds=50), None, 1, 2, 3, None, None, None),
            (12, t + dt.timedelta(seconds=100), None, 1, 2, 3, None, None, None),
            (13, t + dt.timedelta(days=2), None, 1, 2, 3, None, None, None),
            (14, t + dt.timedelta(days=2, seconds=1), None, 1, 2, 3, None, None, None)]
    out = sorted(tuple(r) for r in ingest.match_request_duplicates(
        spark.createDataFrame(rows, MATCH_REQUESTS)).collect())
    assert out == [(11, 10), (12, 10), (14, 13)]


def test_roster_lines_from_files(spark, scratch):
    from crease.sources.roster import roster_lines_from_files
    # A made-up uploaded roster.
    with open(f"{scratch}/team.csv", "w") as fh:
        fh.write('Player,Country\n"Roy, Ana",India\n\nBo Lee,NA\n')
    lines = roster_lines_from_files(spark, scratch)
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == \
        [(1, "Player,Country"), (2, '"Roy, Ana",India'), (3, ""), (4, "Bo Lee,NA")]
    players = spark.createDataFrame([], PLAYERS)
    out = sorted(tuple(r)[1:5] for r in ingest.import_players(lines, players).collect())
    assert out == [("Bo", "Lee", None, None), ("Roy,", "Ana", "India", None)]


def test_large_roster_file_keeps_its_line_numbers(spark, scratch):
    from crease.sources.roster import roster_lines_from_files
    # A made-up roster that is read in several splits.
    with open(f"{scratch}/long.csv", "w") as fh:
        fh.write("name\n" + "".join(f"Player {i}\n" for i in range(2, 5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = roster_lines_from_files(spark, scratch)
        assert lines.select(F.spark_partition_id()).distinct().count() > 1
        assert {r.line_no: r.line for r in lines.collect()} == {1: "name"} | {i: f"Player {i}" for i in range(2, 5000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_roster_folder_is_accounted_for_file_by_file(spark, scratch):
    import os
    os.makedirs(f"{scratch}/in/20% new")
    # Made-up uploads.
    files = {"a.csv": "Player,Country\nAnn Lee,India\n\nBo Ray,\nAnn  Lee,Fiji\nNA,India\n", "20% new/b+c.csv": "Team,Runs\nReds,4\nBlues,5\n",
             "empty.csv": "", "head.csv": "name"}
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write(text)
    spark.createDataFrame([(7, "Old", "Hand", *[None] * 4)], PLAYERS).write.parquet(f"{scratch}/wh/players.parquet")
    expected = [("20% new/b+c.csv", False, 2, 0, 2, 0), ("a.csv", True, 4, 2, 1, 1), ("head.csv", True, 0, 0, 0, 0)]
    assert sorted(map(tuple, ingest.import_roster_folder(spark, f"{scratch}/in", f"{scratch}/wh").collect())) == expected
    with open(f"{scratch}/in/later.csv", "w") as fh:
        fh.write("name\nCy Fox\n")
    again = ingest.import_roster_folder(spark, f"{scratch}/in", f"{scratch}/wh").collect()
    assert sorted(map(tuple, again)) == [*expected, ("later.csv", True, 1, 1, 0, 0)]
    stored = spark.read.parquet(f"{scratch}/wh/players.parquet").collect()
    assert sorted((r.id, r.first_name) for r in stored) == [(7, "Old"), (8, "Ann"), (9, "Bo"), (10, "Cy")]
    assert ingest.import_roster_folder(spark, f"{scratch}/nowhere", f"{scratch}/wh").count() == 0


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_first_per_key_ignores_partitioning(spark, partitions):
    from crease.operators.rows import first_per_key
    rows = [(k % 5, f"v{i}", i) for i, k in enumerate(range(200))]
    df = spark.createDataFrame(rows, "k long, v string, o long").repartition(partitions)
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect())
    assert got == [(k, f"v{k}", k) for k in range(5)]
