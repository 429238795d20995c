"""Access to the stored tables and raw inputs of one warehouse folder.

A warehouse folder holds one Parquet table per name at ``<root>/<name>.parquet``
(a single file or a folder of part files). Reads are lazy and carry the
declared schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crease import schemas
from crease.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder with its declared schema if known."""
    path = table_path(root, name)
    schema = schemas.STORED_TABLES.get(name) or schemas.INPUT_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class CricketTables:
    """Lazy handles on every table of a warehouse folder.

    With ``unique_performances=True`` the scorecard table is declared free of
    identical rows (as written by the de-duplication job), and the queries
    skip their own whole-row de-duplication. Handles given as ``root`` are
    shared, so that several queries can read the same prepared tables.
    """

    def __init__(self, spark: SparkSession, root: str | CricketTables, unique_performances: bool = False):
        if isinstance(root, CricketTables):
            vars(self).update(vars(root))
            return
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")
        self.unique_performances = unique_performances

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def players(self) -> DataFrame:
        return self.table("players")

    @cached_property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @cached_property
    def venues(self) -> DataFrame:
        return self.table("venues")

    @cached_property
    def matches(self) -> DataFrame:
        return self.table("matches")

    @cached_property
    def player_stats(self) -> DataFrame:
        return self.table("player_stats")

    @cached_property
    def performances(self) -> DataFrame:
        df = self.table("performances")
        if self.unique_performances:
            from crease.operators.rows import declare_unique_rows
            df = declare_unique_rows(df)
        return df

    @cached_property
    def roster_lines(self) -> DataFrame:
        return self.table("roster_lines")

    @cached_property
    def feed_payloads(self) -> DataFrame:
        return self.table("feed_payloads")

    @cached_property
    def match_requests(self) -> DataFrame:
        return self.table("match_requests")

    @cached_property
    def player_requests(self) -> DataFrame:
        return self.table("player_requests")
