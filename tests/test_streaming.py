"""Streaming jobs agree with the batch queries, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crease.plans import ingest
from crease.schemas import INPUT_TABLES
from crease.sources.tables import read_table
from crease.streaming import requests_stream
from crease.streaming.roster_stream import roster_import_stream


def _split_input(spark, small_dir, folder, name, order_col, parts):
    """Copy a table into a folder as several files, in arrival order."""
    df = read_table(spark, small_dir, name).withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{folder}/{name}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_request_stream_matches_batch_validation(spark, scratch, small_dir):
    src = f"{scratch}/in"
    _split_input(spark, small_dir, src, "match_requests", "submitted_at", 2)
    got = requests_stream.match_request_stream(spark, src, f"{scratch}/r", as_of="2026-06-01")
    exp = ingest.validate_match_requests(read_table(spark, small_dir, "match_requests"), "2026-06-01").select(
        "request_id", F.col("reason").isNull().alias("valid"), "reason", "match_date")
    assert _rows(got) == _rows(exp)


def test_roster_stream_imports_each_file_once(spark, scratch, small_dir):
    from crease.sources.tables import table_path
    from crease.streaming.roster_stream import roster_import_stream
    src = f"{scratch}/in"
    lines = read_table(spark, small_dir, "roster_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    half = set(files[: len(files) // 2])
    lines.where(F.col("file_name").isin(half)).coalesce(1).write.parquet(f"{src}/roster_lines.parquet")
    wh = f"{scratch}/wh"
    players = read_table(spark, small_dir, "players")
    players.write.parquet(table_path(wh, "players"))
    before = players.agg(F.max("id")).first()[0]
    roster_import_stream(spark, src, wh, f"{scratch}/out")
    lines.where(~F.col("file_name").isin(half)).coalesce(1).write.mode("append").parquet(
        f"{src}/roster_lines.parquet")
    out = roster_import_stream(spark, src, wh, f"{scratch}/out")
    batch = ingest.import_players_job(spark, small_dir)
    assert out.count() == batch.count()
    def names(df):
        return sorted(repr((r.first_name, r.last_name, r.country, r.playing_role)) for r in df.collect())
    assert names(out) == names(batch)
    ids = [r.id for r in out.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > before
    per_file = out.groupBy("file_name").agg(F.min("id").alias("lo"), F.max("id").alias("hi"),
                                            F.count("*").alias("n")).collect()
    assert all(r.hi - r.lo + 1 == r.n for r in per_file)
    rejects = spark.read.parquet(f"{wh}/roster_rejects.parquet")
    assert _rows(rejects) == _rows(ingest.roster_rejects_job(spark, small_dir))


def test_request_stream_over_an_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/match_requests.parquet")
    found = requests_stream.match_request_stream(spark, scratch)
    assert found.columns == ["request_id", "valid", "reason", "match_date"] and found.isEmpty()


def _batches(folder, name):
    return [n for n in os.listdir(f"{folder}/_checkpoints/{name}/commits") if n.isdigit()]


@pytest.mark.parametrize("stream, table, order, name", [
    (requests_stream.match_request_stream, "match_requests", "submitted_at", "requests")])
def test_small_files_share_a_batch(spark, scratch, small_dir, stream, table, order, name):
    _split_input(spark, small_dir, f"{scratch}/in", table, order, 3)
    together = stream(spark, f"{scratch}/in", f"{scratch}/a")
    apart = stream(spark, f"{scratch}/in", f"{scratch}/b", files_per_trigger=1)
    assert len(_batches(f"{scratch}/a", name)) == 1 and len(_batches(f"{scratch}/b", name)) == 3
    assert sorted(map(repr, together.collect())) == sorted(map(repr, apart.collect()))


def test_small_roster_files_share_a_batch(spark, scratch, small_dir):
    lines = read_table(spark, small_dir, "roster_lines")
    lines.repartition(3, "file_name").write.parquet(f"{scratch}/in/roster_lines.parquet")
    read_table(spark, small_dir, "players").write.parquet(f"{scratch}/wh/players.parquet")
    found = roster_import_stream(spark, f"{scratch}/in", f"{scratch}/wh", f"{scratch}/out")
    assert len(_batches(f"{scratch}/out", "rosters")) == 1
    assert found.count() == ingest.import_players_job(spark, small_dir).count()
