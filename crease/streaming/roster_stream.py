"""Streaming roster import: each uploaded file imported once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.sources.store import logged_rows
from crease.sources.tables import table_path
from crease.plans.ingest import import_rosters_into
from crease.streaming.common import output_root, stream_table

IMPORT_COLUMNS = ("file_name", "line_no", "id", "first_name", "last_name", "country", "playing_role")


def roster_import_stream(spark: SparkSession, tables_dir: str, warehouse: str,
                         output_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Import roster files as their lines land, appending players to ``warehouse``.

    Each micro-batch runs the logged roster import, which skips files already
    imported, so a replayed batch adds nothing twice; ids continue after the
    largest stored id. Returns every imported player with its source file and
    line.
    """
    root = output_root(spark, output_dir, "roster-stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        import_rosters_into(spark, batch, warehouse)

    source = stream_table(spark, tables_dir, "roster_lines", files_per_trigger)
    q = (source.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{root}/_checkpoints/rosters")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return logged_rows(spark, table_path(warehouse, "roster_imports")).select(*IMPORT_COLUMNS)
