"""Generic dataset jobs: keyed loading, ordered export, sinks, custom map/reduce/fold, take and index."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.dataset import aggregate_rows, flat_map, map_rows, reduce_rows, take_ordered
from sparkfit.operators.indexing import zip_with_index
from sparkfit.plans.examples import clean
from sparkfit.session import output_dir, read_table
from sparkfit.sources.synthetic import linear_examples

EXPORT_ORDER = ("dataset", "ingested_at", "example_id", "batch_id")


def load_keyed_dataset(spark: SparkSession, base: str, table: str = "feature_points", key: str = "point_id",
                       columns: Sequence[str] = ("segment", "features")) -> DataFrame:
    """A stored table as ``key`` plus ``columns``, unchanged; fails on a missing column or a null key."""
    df = read_table(spark, base, table)
    missing = [c for c in [key, *columns] if c not in df.columns]
    if missing:
        raise ValueError(f"{table} has no column(s) {missing}")
    nulls = df.where(F.col(key).isNull()).limit(1).count()
    if nulls:
        raise ValueError(f"{table}.{key} holds nulls")
    return df.select(key, *columns)


def export_sorted_rows(spark: SparkSession, base: str, order: Sequence[str] = EXPORT_ORDER,
                       out: str | None = None) -> DataFrame:
    """Write ``examples`` to files in a total order and read them back with a gap-free ``pos``.

    Rows that tie on every key of ``order`` are further ordered by target
    (nulls first), which makes the output deterministic. Positions come from a
    distributed index (no single-process collection);
    rows are range-partitioned on ``pos`` and sorted within partitions, so the
    part files, read in name order, yield the rows in order.
    """
    out = out or output_dir(spark, "sorted_export")
    ex = read_table(spark, base, "examples")
    keys = [F.col(c).asc_nulls_first() for c in [*order, "target"]]
    indexed = zip_with_index(ex, keys, "pos")
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    indexed.repartitionByRange(n, "pos").sortWithinPartitions("pos").write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    return stored.select("pos", "example_id", "dataset", "ingested_at", "batch_id", "target")


def deliver_rows_to_sink(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Post every clean example to an external store and return what this delivery posted.

    The store here is a folder of JSON lines on any file system that Spark writes
    to. Every delivery has a folder of its own there, so a later one neither skips
    nor replaces rows, and Spark's commit makes a retried task post its rows once.
    """
    folder = f"{(out or output_dir(spark, 'sink')).rstrip('/')}/delivery-{uuid.uuid4().hex[:12]}"
    clean(spark, base).select("example_id", "dataset", "target").write.json(folder)
    return spark.read.schema("example_id long, dataset string, target double").json(folder)


def _row_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """A vectorised per-row function: feature count and Euclidean norm of every delivery."""
    present = pdf["features"].notna()
    lengths = pdf["features"].str.len()
    values = pdf.loc[present, "features"].explode().astype(float)
    norm = np.sqrt((values**2).groupby(level=0).sum()).reindex(pdf.index)
    return pd.DataFrame({"example_id": pdf["example_id"], "width": lengths.fillna(-1).astype("int32"), "norm": norm})


def map_rows_custom(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery mapped by a caller-supplied function: ``(example_id, width, norm)``."""
    ex = read_table(spark, base, "examples").select("example_id", "features")
    return map_rows(ex, _row_summary, "example_id long, width int, norm double")


def _bad_values(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row for each feature value that is null, NaN or infinite; none for a row without such values."""
    values = pdf.explode("features")
    values["position"] = values.groupby(level=0).cumcount().astype("int32")
    bad = pdf["features"].notna().reindex(values.index) & ~np.isfinite(values["features"].astype(float))
    return values[bad][["example_id", "position"]]


def flat_map_rows_custom(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery turned into zero or more rows by a caller-supplied function: ``(example_id, position)``."""
    ex = read_table(spark, base, "examples").select("example_id", "features")
    return flat_map(ex, _bad_values, "example_id long, position int")


def _larger_target(a, b):
    """Associative, commutative: the row with the larger finite target (ties to the smaller id)."""
    def key(r):
        t = r.target
        ok = t is not None and not (isinstance(t, float) and not math.isfinite(t))
        return (ok, t if ok else 0.0, -r.example_id)

    return a if key(a) >= key(b) else b


def reduce_rows_custom(spark: SparkSession, base: str) -> DataFrame:
    """All deliveries combined pairwise by a caller-supplied operator: the one with the largest target."""
    ex = read_table(spark, base, "examples").select("example_id", "dataset", "target")
    best = reduce_rows(ex, _larger_target)
    return spark.createDataFrame([(int(best.example_id), best.dataset, float(best.target))],
                                 "example_id long, dataset string, target double")


def _fold_target(state, row):
    n, s, ss, lo, hi = state
    t = row.target
    if t is None or not math.isfinite(t):
        return state
    return (n + 1, s + t, ss + t * t, min(lo, t), max(hi, t))


def _merge_states(a, b):
    return (a[0] + b[0], a[1] + b[1], a[2] + b[2], min(a[3], b[3]), max(a[4], b[4]))


def aggregate_rows_custom(spark: SparkSession, base: str) -> DataFrame:
    """All deliveries folded into a caller-defined state: count, mean, deviation and range of finite targets."""
    ex = read_table(spark, base, "examples").select("target")
    n, s, ss, lo, hi = aggregate_rows(ex, (0, 0.0, 0.0, math.inf, -math.inf), _fold_target, _merge_states)
    mean = s / n if n else None
    sd = math.sqrt(max(0.0, ss / n - mean * mean)) if n else None
    return spark.createDataFrame([(n, mean, sd, lo if n else None, hi if n else None)],
                                 "n long, mean double, stddev double, min double, max double")


def take_first_rows(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The first ``k`` feature points by ``observed_at``, ``point_id``, ``source``, ranked 1..k."""
    fp = read_table(spark, base, "feature_points").select("point_id", "observed_at", "segment", "source")
    top = take_ordered(fp, ["observed_at", "point_id", "source"], k)
    return top.select("rank", "point_id", "observed_at", "segment")


def index_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every feature point with a gap-free 0-based ``idx`` by ``point_id``, ``observed_at``, ``source``."""
    fp = read_table(spark, base, "feature_points").select("point_id", "observed_at", "segment", "source")
    return zip_with_index(fp, ["point_id", "observed_at", "source"], "idx").select(
        "idx", "point_id", "observed_at", "segment")


def generate_linear_data(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """A synthetic ``y = 3 + 10x + noise`` example for every distinct example id of ``examples``."""
    ids = read_table(spark, base, "examples").select(F.col("example_id").alias("id")).distinct()
    return linear_examples(spark, ids, seed).withColumnRenamed("id", "example_id")
