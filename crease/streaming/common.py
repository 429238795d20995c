"""Stream sources and sink helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crease.schemas import INPUT_TABLES, STORED_TABLES
from crease.session import is_local_dir, list_children, path_exists, scratch_path, use_utc
from crease.sources.tables import table_path


# File sizes that one micro-batch takes in: a batch costs some seconds however small it is.
BATCH_BYTES = 256 << 20


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a table of a warehouse folder as a file stream.

    A table stored as a folder is streamed as new files land in it; a table
    stored as a single file is picked out of its parent folder by name.
    Files are taken in arrival order, in micro-batches of about ``BATCH_BYTES``,
    so that many small files don't make many batches; ``files_per_trigger``
    bounds a batch by its number of files instead.
    """
    use_utc(spark)
    schema = schema or INPUT_TABLES.get(name) or STORED_TABLES[name]
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(tables_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    if is_local_dir(path):
        return True
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def output_root(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """The given output folder, or a new one under the shared checkpoint folder."""
    return output_dir.rstrip("/") if output_dir else scratch_path(spark, prefix)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completely written folder under ``root``."""
    out = []
    for name in list_children(spark, root):
        if name.startswith("batch_id=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)
