"""Hand-built edge cases for register checks and team records."""

from __future__ import annotations

from crease.plans import players
from crease.schemas import PLAYERS


def test_country_variants_trim_unicode_space(spark):
    countries = ["India", "india", "India\u00a0", " India", "INDIA", "England", "England", None]
    df = spark.createDataFrame([(i, "F", "L", c, None, None, None) for i, c in enumerate(countries)], PLAYERS)
    out = {r.normalized: (list(r.variants), r.players) for r in players.country_variants(df).collect()}
    assert out == {"india": ([" India", "INDIA", "India", "India\u00a0", "india"], 5)}
