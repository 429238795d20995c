"""Streaming validation of new-match submissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.ingest import insert_matches_into, validate_match_requests
from crease.session import path_exists
from crease.streaming.common import batch_folder, output_root, stream_table


def match_request_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         as_of: dt.date | str | None = None, warehouse: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Validate submissions as they arrive.

    Every batch writes its checked requests (request_id, valid, reason,
    match_date) and the invalid ones to a quarantine folder, each under its
    batch id so that a replayed batch overwrites its own output. With a
    ``warehouse``, valid requests are also appended to its matches table
    through the logged insert, which adds each request once. Returns the
    checked requests after all available input passed.
    """
    root = output_root(spark, output_dir, "match-requests")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_match_requests(batch, as_of)
        (checked.select("request_id", F.col("reason").isNull().alias("valid"), "reason", "match_date")
         .write.mode("overwrite").parquet(batch_folder(f"{root}/checked", batch_id)))
        (checked.where(F.col("reason").isNotNull()).select("request_id", "submitted_at", "reason")
         .write.mode("overwrite").parquet(batch_folder(f"{root}/quarantine", batch_id)))
        if warehouse is not None:
            insert_matches_into(spark, batch, warehouse, as_of)

    source = stream_table(spark, tables_dir, "match_requests", files_per_trigger)
    q = (source.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{root}/_checkpoints/requests")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not path_exists(spark, f"{root}/checked"):  # nothing has landed yet
        return spark.createDataFrame([], "request_id long, valid boolean, reason string, match_date date")
    return spark.read.parquet(f"{root}/checked").drop("batch_id")


def match_request_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_request_stream(spark, tables_dir)


def _reason_sql() -> str:
    from crease.plans.ingest import _REASON_SQL
    return _REASON_SQL


def _date_sql() -> str:
    from crease.plans.sql_text import MATCH_DATE_SQL
    return MATCH_DATE_SQL.format(col="match_date")


MATCH_REQUEST_STREAM_SQL = f"""
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN coalesce(d, current_date) END AS match_date
FROM (SELECT request_id, {_reason_sql()} AS reason, {_date_sql()} AS d FROM match_requests)
"""
