"""Column expressions shared by the queries: dates, names and cricket notation."""

from crease.functions.dates import days_ago, iso_date, is_valid_match_date, parse_match_date
from crease.functions.names import full_name, split_name, trim_unicode, WHITESPACE_RUN
from crease.functions.records import row_to_json

__all__ = [
    "days_ago",
    "iso_date",
    "row_to_json",
    "parse_match_date",
    "is_valid_match_date",
    "full_name",
    "split_name",
    "trim_unicode",
    "WHITESPACE_RUN",
]
