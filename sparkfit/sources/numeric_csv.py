"""Numeric CSV points: one vector per line.

Lines reach Spark either as files (``spark.read.text``) or as a table of
``(file_name, line_no, line, loaded_at)`` rows. Three line rules exist:

* **strict**: drop all trailing commas, split, trim
  every character up to and including space from each field, read a number;
  any bad line fails the whole read;
* **lenient**: remove one trailing carriage return and one trailing comma, trim
  spaces and tabs; bad lines are quarantined instead;
* **whitespace**: as lenient, but fields are trimmed of all white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.parsing import (
    ALL_TRAILING_COMMAS, ONE_TRAILING_COMMA, TRIM_CONTROL, TRIM_SPACE_TAB, parse_line,
)

STRICT = dict(strip_cr=False, trailing=ALL_TRAILING_COMMAS, trim=TRIM_CONTROL)
LENIENT = dict(strip_cr=True, trailing=ONE_TRAILING_COMMA, trim=TRIM_SPACE_TAB)
WHITESPACE = dict(strip_cr=True, trailing=ONE_TRAILING_COMMA, trim=TRIM_CONTROL)


class BadLineError(ValueError):
    """A line that does not parse under the strict rule."""


def latest_loads(lines: DataFrame) -> DataFrame:
    """Only the rows of each file's latest load; copies of a line count once."""
    latest = lines.groupBy("file_name").agg(F.max("loaded_at").alias("_latest"))
    return (
        lines.join(latest, "file_name")
        .where(F.col("loaded_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates(["file_name", "line_no", "loaded_at"])
    )


def parsed(lines: DataFrame, rule: dict, line_col: str = "line") -> DataFrame:
    """Lines with ``ok`` and ``values`` columns under a line rule."""
    p = parse_line(line_col, **rule)
    return lines.withColumn("_p", p).select("*", F.col("_p.ok").alias("ok"), F.col("_p.values").alias("values")).drop("_p")


def with_file_mode_width(parsed_lines: DataFrame) -> DataFrame:
    """Mark lines whose width differs from their file's most common width (ties to the smaller) as not ok."""
    ok = parsed_lines.where("ok").withColumn("_w", F.size("values"))
    counts = ok.groupBy("file_name", "_w").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy("file_name").agg(
        F.min_by("_w", F.struct((-F.col("_c")).alias("c"), F.col("_w").alias("w"))).alias("_mode")
    )
    out = parsed_lines.join(best, "file_name", "left")
    keep = F.col("ok") & (F.size("values") == F.col("_mode"))
    return out.withColumn("ok", F.coalesce(keep, F.lit(False))).withColumn(
        "values", F.when(F.col("ok"), F.col("values"))).drop("_mode")


def strict_vectors(lines: DataFrame, file_name: str) -> DataFrame:
    """One file read strictly: ``(line_no, features)``; raises :class:`BadLineError` on the first bad line.

    The first line fixes the width. A check job finds the first bad line (an
    empty line, a non-number, or another width) before any row is returned.
    """
    p = parsed(lines, STRICT).withColumn("_w", F.size("values"))
    first = p.orderBy("line_no").select("line_no", "_w", "ok").first()
    if first is None:
        raise BadLineError(f"{file_name}: no lines")
    width = first["_w"] if first["ok"] else None
    bad = p.where(~F.col("ok") | (F.col("_w") != F.lit(width if width is not None else -1)))
    first_bad = bad.agg(F.min("line_no")).first()[0]
    if first_bad is not None:
        raise BadLineError(f"{file_name}: line {first_bad} is not a row of {width} numbers")
    return p.select("line_no", F.col("values").alias("features"))


def read_text_points(spark: SparkSession, path: str, rule: dict = LENIENT) -> DataFrame:
    """Points from text files: ``(file_name, ok, features, line)``; line order is not kept."""
    lines = spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    return parsed(lines, rule).select("file_name", "ok", F.col("values").alias("features"), "line")

