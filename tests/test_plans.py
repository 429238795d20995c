"""Physical-plan properties: no per-row Python, pushed filters, pruned columns,
and no whole-table single-partition exchange."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from crease.plans import  players
from crease.plans.common import matches_dated


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_clusters_use_arrow_batches_only(spark, small_dir):
    plan = _plan(players.player_name_clusters_job(spark, small_dir))
    assert "BatchEvalPython" not in plan


def test_declared_unique_scorecards_skip_the_distinct(spark, small_dir, scratch):
    from crease.plans import scorecards
    from crease.sources.tables import CricketTables
    scorecards.dedup_performances_into(spark, small_dir, scratch)
    t = CricketTables(spark, scratch, unique_performances=True)
    plan = _plan(scorecards.player_batting_summary(t.performances))
    assert "keys=[match_id" not in plan
    fresh = scorecards.player_batting_summary_job(spark, small_dir)
    assert sorted(map(tuple, scorecards.player_batting_summary(t.performances).collect())) == \
        sorted(map(tuple, fresh.collect()))


def test_spread_input_leaves_wide_inputs_alone(spark):
    from crease.operators.rows import spread_input
    wide = spark.range(0, 1000, numPartitions=16)
    assert spread_input(wide, 8) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread_input(narrow, 8).rdd.getNumPartitions() == 8


def test_date_bounds_keep_dates_with_offsets(spark):
    texts = ["2026-01-09T23:00:00-05:00", "2026-01-09T23:00:00", "2026-01-11T00:30:00+02:00", "2026-01-11", "2026-01-10", "2026-01-08"]
    matches = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, match_date string")
    day = F.lit("2026-01-10").cast("date")
    assert sorted(r.id for r in matches_dated(matches, day, day).collect()) == [0, 2, 4]
    assert sorted(r.id for r in matches_dated(matches, day).collect()) == [0, 2, 3, 4]
