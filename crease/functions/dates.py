"""Parsing of raw match-date text.

Match dates are stored as free text. A value is usable only when it is an ISO
calendar date ``YYYY-MM-DD`` naming a real day, optionally followed by a space
or ``T`` and a time, optionally ending in ``Z`` or a UTC offset. The result is
the UTC calendar date of that instant (text without an offset is already UTC).
Everything else - ``2019-3-7``, ``07/03/2019``, ``tbc``, ``2019-02-30`` - is NULL.

The parse is independent of the session time zone: offset-free text is read
as a zone-less timestamp, and offset text as an instant whose UTC day is taken
from its epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a usable date text: the date, then optionally a time and a zone.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
# A date text with a time that ends in a zone designator: Z or a UTC offset.
ZONED_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"

_MICROS_PER_DAY = 86_400_000_000


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_match_date(text: Column | str) -> Column:
    """UTC calendar date of a raw match-date text, NULL when unusable."""
    t = _as_column(text)
    zoned = t.rlike(ZONED_TEXT)
    local_day = t.try_cast("timestamp_ntz").cast("date")
    instant = t.try_cast("timestamp")
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.when(t.rlike(ISO_DATE_TEXT), F.when(zoned, utc_day).otherwise(local_day))


def is_valid_match_date(text: Column | str) -> Column:
    """True when the text parses to a date, false otherwise (NULL text is false)."""
    return parse_match_date(text).isNotNull()


def days_ago(days: int, as_of: Column | None = None) -> Column:
    """The date ``days`` before ``as_of`` (a DATE column; today in UTC when None)."""
    return F.date_sub(F.current_date() if as_of is None else as_of, days)


def iso_date(date: Column | str, as_of: Column | None = None) -> Column:
    """A date as ``YYYY-MM-DD`` text; a NULL date becomes ``as_of`` (today when None)."""
    d = _as_column(date)
    return F.date_format(F.coalesce(d, F.current_date() if as_of is None else as_of), "yyyy-MM-dd")
