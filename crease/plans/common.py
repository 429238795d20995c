"""Small helpers shared by the query modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import parse_match_date
from crease.operators.rows import distinct_rows
from crease.schemas import FORMATS


def as_of_column(as_of: dt.date | str | None) -> Column:
    """A reference date as a literal column; None means today in UTC."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(str(as_of)).cast("date")


def dated_matches(matches: DataFrame) -> DataFrame:
    """Matches with ``match_date`` parsed to a DATE (NULL when unusable)."""
    return matches.withColumn("match_date", parse_match_date("match_date"))


def matches_dated(matches: DataFrame, first: Column, last: Column | None = None) -> DataFrame:
    """Matches with a usable date from ``first`` to ``last``, the date parsed.

    A usable text begins with a date that is the UTC date or next to it, so
    texts outside a range one day wider are left out first. That comparison
    is pushed down to the scan, which can skip whole row groups.
    """
    text = F.col("match_date")
    near = text >= F.date_sub(first, 1).cast("string")
    if last is not None:
        near &= text < F.date_add(last, 2).cast("string")
    dated = dated_matches(matches.where(near)).where(F.col("match_date") >= first)
    return dated if last is None else dated.where(F.col("match_date") <= last)


def counted_format(c: Column | str = "match_type") -> Column:
    """The format of a match when its type is exactly Test, ODI or T20I, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*FORMATS), col)


def unique_performances(performances: DataFrame) -> DataFrame:
    """Scorecard rows with exact repeats collapsed (identical rows count once)."""
    return distinct_rows(performances)


def dealt_by_match(performances: DataFrame) -> DataFrame:
    """Rows with a match id, those of a match together.

    Repeats are then collapsed, and matches joined, without another shuffle. No
    task has to hold the distinct rows of a whole file split, in which hardly
    any row is repeated, before that shuffle.
    """
    return performances.where(F.col("match_id").isNotNull()).repartition("match_id")


def performances_with_format(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct performances joined to their match's counted format.

    Rows whose match is unknown or of another type are dropped. ``matches`` is
    reduced to (id, format) before the join, so only two columns are shuffled
    or broadcast from that side.
    """
    fmt = (matches.select(F.col("id").alias("match_id"), counted_format().alias("format"))
           .where(F.col("format").isNotNull()))
    return unique_performances(performances).join(fmt, "match_id")
