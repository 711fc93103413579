"""Jobs over raw numeric CSV lines (``point_lines``): parsing, strict scans, labelling and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.operators import kmeans
from sparkfit.plans.clustering import centres_by_segment, start_centres
from sparkfit.session import output_dir, read_table
from sparkfit.sources.numeric_csv import LENIENT, STRICT, WHITESPACE, latest_loads, parsed, strict_vectors, with_file_mode_width

CSV_SEGMENT = "cell_voltage"


def current_lines(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    lines = read_table(spark, base, "point_lines")
    if prefix is not None:
        lines = lines.where(F.col("file_name").startswith(prefix))
    return latest_loads(lines)


def parse_point_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every line of every file's latest load: ``(file_name, line_no, ok, features)``.

    A line parses when all its fields are finite numbers and its width is its
    file's most common width. Parsed points and quarantined lines are written
    under ``out``.
    """
    out = out or output_dir(spark, "parsed_points")
    p = with_file_mode_width(parsed(current_lines(spark, base), LENIENT))
    result = p.select("file_name", "line_no", "ok", F.col("values").alias("features"), "line")
    result.write.parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    stored.where("ok").select("file_name", "line_no", "features").write.parquet(f"{out}/points")
    stored.where(~F.col("ok")).select("file_name", "line_no", "line").write.parquet(f"{out}/quarantine")
    return stored.select("file_name", "line_no", "ok", "features")


def scan_numeric_csv_strict(spark: SparkSession, base: str, file_name: str | None = None) -> DataFrame:
    """One file read strictly, failing with its name and first bad line number: ``(line_no, features)``.

    Without ``file_name`` the first file (by name) without a bad line is read, or the first of all if each has one.
    """
    lines = current_lines(spark, base)
    if file_name is None:
        width = F.size("values")
        files = parsed(lines, STRICT).groupBy("file_name").agg(
            (~F.every("ok") | (F.min(width) != F.max(width))).alias("bad"))
        row = files.orderBy("bad", "file_name").first()
        if row is None:
            raise ValueError("there are no point files")
        file_name = row["file_name"]
    return strict_vectors(lines.where(F.col("file_name") == F.lit(file_name)), file_name)


def label_csv_points(spark: SparkSession, base: str, segment: str = CSV_SEGMENT) -> DataFrame:
    """Parsed lines of a segment's files labelled with the nearest given centre: ``(file_name, line_no, cluster_id, distance)``."""
    centres = start_centres(spark, base).where(F.col("segment") == F.lit(segment))
    start = centres_by_segment(centres, segment)
    if segment not in start:
        raise ValueError(f"no given centres for segment {segment!r}")
    width = len(next(iter(start[segment].values())))
    p = parsed(current_lines(spark, base, f"points/{segment}/"), LENIENT)
    pts = p.where(F.col("ok") & (F.size("values") == width)).select(
        F.lit(segment).alias("segment"), "file_name", "line_no", F.col("values").alias("features")
    )
    labelled = kmeans.final_labels(pts, ["segment"], {segment: kmeans.RunResult(centres=start[segment])})
    return labelled.select("file_name", "line_no", "cluster_id", "distance")


def cluster_csv_files(spark: SparkSession, base: str, prefix: str = f"points/{CSV_SEGMENT}/", k: int = 2,
                      rounds: int = 5, seed: int = 42, out: str | None = None) -> DataFrame:
    """k-means over the parsed lines of the files whose name starts with ``prefix``.

    Lines that do not parse or are not as wide as most of their file are written to
    a quarantine table with file name and line number; files of different widths
    fail the job. Starting centres
    are ``k`` distinct parsed points chosen by ``seed``. Returns the centres
    after every round, ``(iteration, cluster_id, feature, value, size)``, and
    writes the final centres.
    """
    out = out or output_dir(spark, "csv_clusters")
    p = with_file_mode_width(parsed(current_lines(spark, base, prefix), WHITESPACE))
    p.where(~F.col("ok")).select("file_name", "line_no", "line").write.parquet(f"{out}/quarantine")
    good = p.where("ok").select(
        F.lit(0).alias("_run"), F.concat_ws("#", "file_name", F.col("line_no").cast("string")).alias("point_key"),
        F.col("values").alias("features"),
    ).persist()
    widths = good.agg(F.min(F.size("features")).alias("lo"), F.max(F.size("features")).alias("hi")).first()
    if widths["lo"] is None:
        raise ValueError(f"no parsed lines under {prefix!r}")
    if widths["lo"] != widths["hi"]:
        raise ValueError(f"files under {prefix!r} have widths {widths['lo']} and {widths['hi']}")
    pop = good.groupBy("_run", "features").agg(F.min("point_key").alias("point_key"))
    start = kmeans.random_starts(pop, ["_run"], "point_key", k, seed)
    results = kmeans.fit(good, ["_run"], start, rounds)
    rows = [(it, cid, j, v, size) for _, it, cid, j, v, size, _ in kmeans.trace_rows(results)]
    trace = spark.createDataFrame(rows, "iteration int, cluster_id int, feature int, value double, size long")
    final = results[0].centres if 0 in results else {}
    spark.createDataFrame([(int(c), [float(x) for x in v]) for c, v in sorted(final.items())],
                          T.StructType([T.StructField("cluster_id", T.IntegerType()),
                                        T.StructField("centre", T.ArrayType(T.DoubleType()))])) \
        .write.parquet(f"{out}/centres")
    good.unpersist()
    return trace
