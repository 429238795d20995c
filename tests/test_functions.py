"""Edge cases of the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions import full_name, parse_match_date, split_name, trim_unicode
from crease.sources.roster import csv_fields


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", dt.date(2024, 1, 5)),
    ("2024-01-05 14:30:00", dt.date(2024, 1, 5)),
    ("2024-01-05T23:30:00-05:00", dt.date(2024, 1, 6)),
    ("2024-01-05T23:30:00Z", dt.date(2024, 1, 5)),
    ("2024-01-06T01:30:00+10:00", dt.date(2024, 1, 5)),
    ("2024-1-5", None), ("2024", None), ("2024-02-30", None), ("tbc", None),
    ("05/01/2024", None), ("07/03/2019", None), ("2019-3-7", None), (None, None), ("", None),
])
def test_parse_match_date(spark, text, expected):
    assert _one(spark, parse_match_date, text) == expected


def test_parse_match_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, parse_match_date, "2024-01-05 23:30:00") == dt.date(2024, 1, 5)
        assert _one(spark, parse_match_date, "2024-01-05T23:30:00-05:00") == dt.date(2024, 1, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name,expected", [
    ("Ana Roy", ("Ana", "Roy")),
    ("  Ana  de   Wet ", ("Ana", "de Wet")),
    ("Solo", ("Solo", "")),
    ("   ", ("   ", "")),
    ("Ana Roy", ("Ana", "Roy")),
    ("Ana\tRoy Jr", ("Ana", "Roy Jr")),
    (None, (None, None)),
])
def test_split_name(spark, name, expected):
    df = spark.createDataFrame([(name,)], "v string")
    first, last = split_name(F.col("v"))
    row = df.select(first.alias("f"), last.alias("l")).first()
    assert (row["f"], row["l"]) == expected


WS = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abcXYZé") + list(WS)), max_size=12))
def test_split_name_agrees_with_python(spark, name):
    tokens = name.split()
    expected = (tokens[0] if tokens else name, " ".join(tokens[1:]))
    df = spark.createDataFrame([(name,)], "v string")
    first, last = split_name(F.col("v"))
    row = df.select(first.alias("f"), last.alias("l")).first()
    assert (row["f"], row["l"]) == expected


def test_full_name(spark):
    df = spark.createDataFrame([("Ana", None), ("Solo", ""), ("Ana", "Roy")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == [None, "Solo ", "Ana Roy"]


def test_trim_unicode(spark):
    assert _one(spark, trim_unicode, "  India\t") == "India"


@pytest.mark.parametrize("line,fields", [
    ('a,b,c', ["a", "b", "c"]),
    (',x', ["", "x"]),
    ('a,,b,', ["a", "", "b", ""]),
    ('"Kincott, Roshal",India', ["Kincott, Roshal", "India"]),
    ('"say ""hi""",2', ['say "hi"', "2"]),
    ('""', [""]),
])
def test_csv_fields(spark, line, fields):
    assert _one(spark, csv_fields, line) == fields


def _python_match_date(text):
    """The match-date rule in plain Python: ISO date, optional time, optional zone, UTC day."""
    import re
    if text is None or not re.fullmatch(
            r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?", text):
        return None
    try:
        day = dt.date.fromisoformat(text[:10])
    except ValueError:
        return None
    if len(text) == 10:
        return day
    rest = text[11:]
    m = re.fullmatch(r"(\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}(?::?\d{2})?)?", rest)
    hh, mm, ss, zone = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0), m.group(5)
    if hh > 23 or mm > 59 or ss > 59:
        return None
    moment = dt.datetime.combine(day, dt.time(hh, mm, ss))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
        if offset >= dt.timedelta(hours=18, minutes=1):
            return None
        moment -= sign * offset
    return moment.date()


DATE_TEXT = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030), st.integers(0, 13),
              st.integers(0, 32)),
    st.builds(lambda y, m, d, sep, h, mi, s, z: f"{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{z}",
              st.integers(2015, 2027), st.integers(1, 12), st.integers(1, 31), st.sampled_from([" ", "T"]),
              st.integers(0, 23), st.integers(0, 59), st.integers(0, 59),
              st.sampled_from(["", "Z", "+10:00", "-05:00", "+05:30", "-11:00", "+14:00"])),
    st.sampled_from(["tbc", "2019-3-7", "07/03/2019", "2024", "", "2024-01-05Z", "2024-01-05 1"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=20))
def test_parse_match_date_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_match_date(F.col("v"))).collect()]
    assert got == [_python_match_date(t) for t in texts]


def test_date_followed_by_a_line_break_is_unusable(spark):
    from pyspark.sql import functions as F

    from crease.functions.dates import parse_match_date
    rows = spark.createDataFrame([("2024-01-05\n",), ("2024-01-05",)], "t string").select(parse_match_date(F.col("t")).alias("d"))
    assert [r.d is None for r in rows.collect()] == [True, False]


def test_quoted_cells_of_any_length(spark):
    from pyspark.sql import functions as F

    from crease.sources.roster import csv_fields
    cell = "x" * 200_000 + '""' * 20_000
    row = spark.createDataFrame([(f'a,"{cell}",b',)], "line string").select(csv_fields(F.col("line")).alias("f")).first()
    assert [len(f) for f in row.f] == [1, 220_000, 1]
