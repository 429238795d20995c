"""Uploaded roster CSV files, held one physical line per row.

``roster_lines`` keeps every line of every uploaded file with its 1-based line
number; line 1 is the file's header. Each file is parsed with its own header,
as column expressions: fields are comma-separated, may be quoted with ``"``
(inner quotes doubled) and never span lines. Header names are matched
lower-cased: the leftmost of ``player``, ``name`` or ``player_name`` is the
name, the leftmost ``country`` the country, and the leftmost of ``role`` or
``playing_role`` the playing role; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.functions import split_name
from crease.operators.rows import spread_input

# Header names, lower-cased, that identify each imported column.
NAME_HEADERS = ("player", "name", "player_name")
COUNTRY_HEADERS = ("country",)
ROLE_HEADERS = ("role", "playing_role")

# Cell texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# One CSV field after its leading comma: a quoted field with doubled inner
# quotes, or unquoted text. Lines get a comma prepended, so every field -
# an empty first one included - is matched with its comma.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def _leftmost(headers: Column, names: tuple[str, ...]) -> Column:
    """1-based position of the leftmost header among ``names``, or 0."""
    positions = F.filter(F.array(*[F.array_position(headers, n) for n in names]), lambda p: p > 0)
    return F.coalesce(F.array_min(positions), F.lit(0))


def _cell(fields: Column, position: Column) -> Column:
    """Field at a 1-based position with missing-value tokens as NULL."""
    v = F.when(position > 0, F.get(fields, position - 1))
    return F.when(~v.isin(*NULL_TOKENS), v)


def roster_headers(lines: DataFrame) -> DataFrame:
    """Per file: positions of the name, country and role columns (0 when absent)."""
    h = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(csv_fields(F.col("line")), lambda x: F.lower(x)).alias("_h"))
    return h.select("file_name",
                    _leftmost(F.col("_h"), NAME_HEADERS).alias("name_pos"),
                    _leftmost(F.col("_h"), COUNTRY_HEADERS).alias("country_pos"),
                    _leftmost(F.col("_h"), ROLE_HEADERS).alias("role_pos"))


def roster_rows(lines: DataFrame) -> DataFrame:
    """Every non-empty data line of files that have a name column, parsed.

    Columns: file_name, line_no, name, country, playing_role (NULL tokens and
    missing trailing fields as NULL), first_name, last_name.
    """
    headers = roster_headers(lines).where(F.col("name_pos") > 0)
    data = spread_input(lines).where((F.col("line_no") > 1) & (F.col("line") != ""))
    rows = data.join(headers, "file_name").withColumn("_f", csv_fields(F.col("line")))
    rows = rows.select("file_name", "line_no",
                       _cell(F.col("_f"), F.col("name_pos")).alias("name"),
                       _cell(F.col("_f"), F.col("country_pos")).alias("country"),
                       _cell(F.col("_f"), F.col("role_pos")).alias("playing_role"))
    first, last = split_name(F.col("name"))
    return rows.withColumn("first_name", first).withColumn("last_name", last)


def roster_rejects(lines: DataFrame) -> DataFrame:
    """Files without a name column (line 1) and data lines whose name is missing."""
    no_name = (roster_headers(lines).where(F.col("name_pos") == 0)
               .select("file_name", F.lit(1).cast("bigint").alias("line_no"),
                       F.lit("no name column").alias("reason")))
    missing = (roster_rows(lines).where(F.col("name").isNull())
               .select("file_name", "line_no", F.lit("missing name").alias("reason")))
    return no_name.unionByName(missing)


def _relative_name(spark: SparkSession, folder: str) -> Column:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(jpath).toUri().getPath().rstrip("/")
    # File paths are encoded as in addresses, except that a plus sign stands for itself.
    path = F.url_decode(F.replace(F.parse_url("_metadata.file_path", F.lit("PATH")), F.lit("+"), F.lit("%2B")))
    return F.substring(path, len(root) + 2, 1 << 30)


def roster_lines_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded roster CSV files as the line table (file_name, line_no, line).

    ``file_name`` is relative to the folder. A large file is read in several
    splits; how many lines come before each split gives its first line number.
    A trailing line break does not add an empty last line, and a file without
    any bytes gives no row.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        _relative_name(spark, folder).alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_id"))
    before = Window.partitionBy("file_name").orderBy("_split")
    splits = (lines.groupBy("file_name", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("file_name", "_split", (F.sum("_n").over(before) - F.col("_n") - F.col("_first") + 1).alias("_shift")))
    return (lines.join(splits, ["file_name", "_split"])
            .select("file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"))
