"""Player-name expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One run of white space as Python's str.split() sees it: the Unicode White_Space
# characters plus the four information separators U+001C to U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL if either part is NULL.

    An empty last name leaves the trailing space, as string concatenation does.
    """
    return F.concat(_as_column(first), F.lit(" "), _as_column(last))


def name_tokens(name: Column | str) -> Column:
    """The white-space separated tokens of a name, without empty strings."""
    return F.array_remove(F.split(_as_column(name), WHITESPACE_RUN), "")


def split_name(name: Column | str) -> tuple[Column, Column]:
    """Split a roster name into (first_name, last_name).

    The first token is the first name; the remaining tokens joined by single
    spaces form the last name ('' when there is only one token). A name with no
    tokens at all (only white space) is kept unchanged as the first name.
    """
    n = _as_column(name)
    tokens = name_tokens(n)
    first = F.coalesce(F.get(tokens, 0), n)
    last = F.when(n.isNotNull(), F.array_join(F.filter(tokens, lambda x, i: i > 0), " "))
    return first, last


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_as_column(c), rf"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Runs of white space become one space; the ends are trimmed."""
    return trim_unicode(F.regexp_replace(_as_column(c), WHITESPACE_RUN, " "))


@F.pandas_udf(T.StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Full Unicode case folding (e.g. 'ß' folds to 'ss'), batched through Arrow."""
    return s.str.casefold()
