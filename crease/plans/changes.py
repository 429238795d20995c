"""Requests to change or remove stored players and matches.

A batch of changes takes effect in order of submission. Nothing has to be
replayed one by one: a row is gone if an accepted deletion names it, and each
of its fields holds the last value that an accepted update gave it, so one
aggregate over the changes gives the state after all of them.

The storing jobs first log a batch with the verdict on each change, then
rewrite the table from a staged copy, then mark the batch as done. A run that
stops anywhere is finished by the next one, and changes already logged are
not judged or applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.functions import iso_date, parse_match_date
from crease.plans.ingest import MATCH_COLUMNS, PLAYER_COLUMNS
from crease.schemas import FORMATS, MATCH_STATUSES
from crease.session import create_file, list_children, path_exists
from crease.sources.store import append_new, logged_rows, read_stored, replace_table
from crease.sources.tables import CricketTables, table_path


def submission() -> Column:
    """What changes are ordered by."""
    return F.struct("submitted_at", "change_id")


def _judged(changes: DataFrame, stored: DataFrame, id_column: str, bad_field: Column) -> DataFrame:
    """Changes with ``reason``, NULL if accepted.

    The reason is ``action`` for an unknown action, ``unknown id`` for one that
    is not stored, the name of a field that an update may not set so, or
    ``deleted`` for a change that comes after the deletion of its row.
    """
    ids = stored.select(F.col("id").alias(id_column), F.lit(True).alias("_known")).distinct()
    known = changes.join(ids, id_column, "left").withColumn(
        "reason", F.when(~F.coalesce(F.col("action").isin("update", "delete"), F.lit(False)), "action")
        .when(F.col("_known").isNull(), "unknown id").when(F.col("action") == "update", bad_field))
    ends = (known.where("action = 'delete' and reason is null").groupBy(id_column)
            .agg(F.min(submission()).alias("_end")))
    late = F.col("reason").isNull() & (submission() > F.col("_end"))
    return (known.join(ends, id_column, "left").withColumn("reason", F.when(late, "deleted").otherwise(F.col("reason")))
            .select(*changes.columns, "reason"))


def judge_player_changes(changes: DataFrame, players: DataFrame) -> DataFrame:
    """Player changes with the reason why each is rejected."""
    return _judged(changes, players, "player_id", F.lit(None).cast("string"))


def judge_match_changes(changes: DataFrame, matches: DataFrame) -> DataFrame:
    """Match changes with the reason why each is rejected; fields that a change names follow the rules for new matches."""
    bad = F.coalesce(*(F.when(F.col(c) < 1, c) for c in ("team1_id", "team2_id", "venue_id")),
                     F.when(F.col("match_date").isNotNull() & parse_match_date("match_date").isNull(), "match_date"),
                     F.when(~F.col("match_type").isin(*FORMATS), "match_type"),
                     F.when(~F.col("status").isin(*MATCH_STATUSES), "status"))
    return _judged(changes, matches, "match_id", bad)


def _changed(stored: DataFrame, accepted: DataFrame, id_column: str, values: dict[str, Column]) -> DataFrame:
    """The stored rows after all accepted changes."""
    last = accepted.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.col("action") == "delete").alias("_gone"),
        *(F.max_by(value, F.when((F.col("action") == "update") & value.isNotNull(), submission())).alias(f"_{name}")
          for name, value in values.items()))
    return (stored.join(last, "id", "left").where(~F.coalesce("_gone", F.lit(False)))
            .select("id", *(F.coalesce(f"_{name}", name).alias(name) for name in values)))


def change_players(players: DataFrame, accepted: DataFrame) -> DataFrame:
    """Players after accepted changes: NULL leaves a field as it is, an empty string blanks it."""
    return _changed(players, accepted, "player_id", {c: F.col(c) for c in PLAYER_COLUMNS[1:]})


def change_matches(matches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Matches after accepted changes; a new date is stored in ISO form."""
    date = F.when(F.col("match_date").isNotNull(), iso_date(parse_match_date("match_date")))
    return _changed(matches, accepted, "match_id", {c: date if c == "match_date" else F.col(c) for c in MATCH_COLUMNS[1:]})


def apply_player_changes(changes: DataFrame, players: DataFrame) -> DataFrame:
    """The players after a batch of changes."""
    return change_players(players, judge_player_changes(changes, players).where("reason is null"))


def apply_match_changes(changes: DataFrame, matches: DataFrame) -> DataFrame:
    """The matches after a batch of changes."""
    return change_matches(matches, judge_match_changes(changes, matches).where("reason is null"))


def player_history(changes: DataFrame, players: DataFrame) -> DataFrame:
    """Every version of each player's record with the time during which it was valid.

    ``version`` counts a player's versions from 1. The first has no
    ``valid_from`` and the current one no ``valid_to``; a deletion ends the last
    version. Changes submitted at the same moment take effect together, and
    those that alter nothing begin no version. Rejected changes don't count.
    """
    fields = PLAYER_COLUMNS[1:]
    accepted = judge_player_changes(changes, players).where("reason is null")
    # One row per player and moment, with a partial step before the shuffle.
    steps = accepted.groupBy("player_id", F.col("submitted_at").alias("valid_from")).agg(
        F.max(F.col("action") == "delete").alias("gone"),
        *(F.max_by(c, F.when((F.col("action") == "update") & F.col(c).isNotNull(), F.col("change_id"))).alias(c) for c in fields))
    first = players.select(F.col("id").alias("player_id"), F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("gone"), *fields)
    in_time = Window.partitionBy("player_id").orderBy(F.col("valid_from").asc_nulls_first())
    states = first.union(steps).select("player_id", "valid_from", "gone", *(F.last(c, ignorenulls=True).over(in_time).alias(c) for c in fields))
    record = F.struct(*fields)
    return (states.withColumn("_before", F.lag(record).over(in_time))
            .where(F.col("valid_from").isNull() | F.col("gone") | ~record.eqNullSafe(F.col("_before")))
            .withColumn("version", F.row_number().over(in_time)).withColumn("valid_to", F.lead("valid_from").over(in_time))
            .where(~F.col("gone")).select("player_id", "version", "valid_from", "valid_to", *fields))


# ---------------------------------------------------------------- storing

def _finish_batches(spark: SparkSession, warehouse: str, table: str, log_name: str,
                    change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Apply every logged batch that isn't marked as done; changes that were applied already stay as they are."""
    log_path = table_path(warehouse, log_name)
    children = list_children(spark, log_path)
    for batch in children:
        if f"_{batch}.done" in children or not path_exists(spark, f"{log_path}/{batch}/_SUCCESS"):
            continue
        judged = spark.read.parquet(f"{log_path}/{batch}")
        append_new(spark, table_path(warehouse, f"{log_name}_rejects"), judged.where("reason is not null"), ["change_id"])
        stored = read_stored(spark, warehouse, table)
        replace_table(spark, warehouse, table, change(stored, judged.where("reason is null")))
        create_file(spark, f"{log_path}/_{batch}.done")


def _apply_into(spark: SparkSession, warehouse: str, table: str, log_name: str, changes: DataFrame,
                judge: Callable[[DataFrame, DataFrame], DataFrame], change: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    _finish_batches(spark, warehouse, table, log_name, change)
    log_path = table_path(warehouse, log_name)
    log = logged_rows(spark, log_path)
    if log is not None:
        ids = changes.select("change_id")
        changes = changes.join(log.select("change_id").join(ids, "change_id", "left_semi"), "change_id", "left_anti")
    judge(changes, read_stored(spark, warehouse, table)).write.parquet(f"{log_path}/batch-{uuid.uuid4().hex}")
    _finish_batches(spark, warehouse, table, log_name, change)
    return read_stored(spark, warehouse, table)


def apply_player_changes_into(spark: SparkSession, changes: DataFrame, warehouse: str) -> DataFrame:
    """Apply player changes to the warehouse, each once, and return the players.

    Rejected changes go to ``player_change_log_rejects`` with their reason.
    """
    return _apply_into(spark, warehouse, "players", "player_change_log", changes, judge_player_changes, change_players)


def apply_match_changes_into(spark: SparkSession, changes: DataFrame, warehouse: str) -> DataFrame:
    """Apply match changes to the warehouse, each once, and return the matches.

    Rejected changes go to ``match_change_log_rejects`` with their reason.
    """
    return _apply_into(spark, warehouse, "matches", "match_change_log", changes, judge_match_changes, change_matches)


# ---------------------------------------------------------------- jobs

def apply_player_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return apply_player_changes(t.table("player_changes"), t.players)


def apply_match_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = CricketTables(spark, tables_dir)
    return apply_match_changes(t.table("match_changes"), t.matches)


def player_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the stored players under the landed changes."""
    t = CricketTables(spark, tables_dir)
    return player_history(t.table("player_changes"), t.players)
