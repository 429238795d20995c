"""Record-level expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_to_json(*cols: Column | str) -> Column:
    """The given columns as one JSON object, in order, NULL fields written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
