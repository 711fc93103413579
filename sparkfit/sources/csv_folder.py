"""Importing folders of numeric CSV files, each file whole or not at all.

A file may be read in many tasks. Each task numbers the lines of its part, and the
line counts of the earlier parts are added afterwards, so line numbers are true
however files are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.session import bounded_broadcast, reliable_checkpoint
from sparkfit.sources.numeric_csv import STRICT, parsed


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``file_name`` (its full path), ``line_no`` from 1, and what it holds.

    ``ok`` tells whether the line is a row of numbers, and ``values`` has these. Lines end
    at a line feed, a carriage return, or both.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    # Stored, as another reading may deal the parts to other tasks.
    read = reliable_checkpoint(parsed(lines, STRICT).drop("line"))
    parts = read.groupBy("file_name", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("file_name", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = read.join(bounded_broadcast(offsets), ["file_name", "part"])
    return placed.select("file_name", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "ok", "values")


def import_folder(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all files under ``path``: ``file_name``, ``line_no`` and ``features``.

    A file is refused if a line is blank, holds anything but finite numbers, or has
    another width than the first. It gives one row, with its first bad ``line_no`` and
    null ``features``. Other files are not affected; files without lines give no rows.
    """
    lines = numbered_lines(spark, path)
    width = F.when(F.col("ok"), F.size("values")).alias("width")
    widths = lines.groupBy("file_name", width).agg(F.min("line_no").alias("at"))
    # The width of line 1 is right; any other one, and lines that are no numbers, are bad.
    is_bad = F.col("width").isNull() | (F.col("at") > 1)
    refused = widths.where(is_bad).groupBy("file_name").agg(F.min("at").alias("line_no"))
    refused = bounded_broadcast(reliable_checkpoint(refused))
    whole = lines.join(refused.select("file_name"), "file_name", "left_anti")
    return whole.select("file_name", "line_no", F.col("values").alias("features")).union(
        refused.select("file_name", "line_no", F.lit(None).cast("array<double>"))
    )
