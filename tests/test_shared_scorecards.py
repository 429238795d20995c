"""Scorecards are shuffled and de-duplicated once, also where several steps or queries read them."""

from __future__ import annotations

import pytest

from crease.plans import models, scorecards, wide
from crease.sources.tables import CricketTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    lambda t: scorecards.team_squads(t.performances, t.matches),
    lambda t: scorecards.player_career_span(t.performances, t.matches),
    lambda t: wide.flat_performances(t.performances, t.matches, t.teams, t.venues, t.players)])
def test_rows_are_dealt_by_match_before_repeats_are_collapsed(spark, small_dir, query):
    plan = _plan(query(CricketTables(spark, small_dir)))
    assert plan.rindex("HashAggregate") < plan.find("REPARTITION_BY_COL")


@pytest.mark.parametrize("model", [
    lambda t, rows: models.player_role_model(t.players, rows),
    lambda t, rows: models.player_style_clusters(rows, t.players)])
def test_models_read_the_scorecards_once(spark, small_dir, model):
    t = CricketTables(spark, small_dir)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert model(t, t.performances.mapInArrow(count, t.performances.schema)).count() > 0
    assert read.value == t.performances.count()
