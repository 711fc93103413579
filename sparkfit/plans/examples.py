"""Jobs over raw example deliveries: counts, audits, quarantine and clean views.

Dates and hours are computed from epoch microseconds, so they are UTC whatever
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.vectors import with_intercept
from sparkfit.operators.cleaning import clean_examples, latest_versions, rejection_reason, with_spec
from sparkfit.operators.indexing import zip_with_index
from sparkfit.session import bounded_broadcast, output_dir, read_table

DEFAULT_DATASET = "grid_load_hourly"
DAY_MICROS = 86_400_000_000
QUANTILES = (0.01, 0.5, 0.99)


def examples_and_specs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "examples"), read_table(spark, base, "dataset_specs")


def clean(spark: SparkSession, base: str, dataset: str | None = None) -> DataFrame:
    ex, specs = examples_and_specs(spark, base)
    return clean_examples(ex, specs, dataset)


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))




def count_examples_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries and distinct examples per dataset name."""
    ex = read_table(spark, base, "examples")
    return ex.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("example_id").alias("distinct_examples")
    )


def approx_distinct_examples(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Deliveries (exact) and distinct examples (HyperLogLog++, relative error ``rsd``) per dataset."""
    ex = read_table(spark, base, "examples")
    return ex.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("example_id", rsd).cast("double").alias("approx_distinct"),
    )


def dataset_width_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per declared dataset: deliveries with null, wrong-width and right-width features.

    Deliveries of undeclared datasets are counted together in one extra row
    whose ``dataset`` and ``n_features`` are null.
    """
    ex, specs = examples_and_specs(spark, base)
    tagged = with_spec(ex, specs)
    f = F.col("features")
    counts = tagged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.when(f.isNull(), 1).otherwise(0)).alias("null_features"),
        F.sum(F.when(f.isNotNull() & (F.size(f) != F.col("n_features")), 1).otherwise(0)).alias("wrong_width"),
        F.sum(F.when(f.isNotNull() & (F.size(f) == F.col("n_features")), 1).otherwise(0)).alias("right_width"),
        F.max(F.col("n_features").isNull()).alias("unknown"),
    )
    known = specs.select("dataset", "n_features").join(counts.where(~F.col("unknown")), "dataset", "left")
    metrics = ["deliveries", "null_features", "wrong_width", "right_width"]
    known = known.select("dataset", "n_features", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics])
    unknown = counts.where("unknown").agg(*[F.sum(m).alias(m) for m in metrics]).where(F.col("deliveries").isNotNull())
    unknown = unknown.select(
        F.lit(None).cast("string").alias("dataset"), F.lit(None).cast("int").alias("n_features"),
        *[F.col(m).cast("long") for m in metrics],
    )
    unknown = unknown.withColumn("wrong_width", F.col("deliveries") - F.col("null_features")).withColumn(
        "right_width", F.lit(0).cast("long"))
    return known.unionByName(unknown)


def quarantine_bad_examples(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every rejected delivery with the first check it fails.

    Writes the quarantine table and the counts per dataset and reason under
    ``out`` (a fresh folder by default) and returns the quarantined rows.
    """
    out = out or output_dir(spark, "quarantine")
    ex, specs = examples_and_specs(spark, base)
    judged = with_spec(ex, specs).withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    rejected = judged.select("example_id", "ingested_at", "batch_id", "reason", "dataset")
    rejected.write.parquet(f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/quarantine")
    stored.groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("rows")).write.parquet(
        f"{out}/counts")
    return stored.select("example_id", "ingested_at", "batch_id", "reason")


def late_arrival_report(spark: SparkSession, base: str, late_seconds: int = 86_400) -> DataFrame:
    """Per dataset and UTC event day: rows, rows over ``late_seconds`` late, worst lag, late share."""
    ex = read_table(spark, base, "examples").where(F.col("event_time").isNotNull())
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    per = ex.select("dataset", utc_date("event_time").alias("event_day"), lag_us.alias("lag_us")).groupBy(
        "dataset", "event_day"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("lag_us") > F.lit(late_seconds * 1_000_000), 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("lag_us").alias("max_lag_us"),
    )
    return per.select(
        "dataset", "event_day", "rows", "late_rows",
        F.floor(F.col("max_lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
    )


def add_intercept_examples(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery with a target and features as a training example ``[1.0] + features``."""
    ex = read_table(spark, base, "examples").where(F.col("target").isNotNull() & F.col("features").isNotNull())
    return ex.select("example_id", "target", with_intercept("features").alias("features"))


def explode_features_long(spark: SparkSession, base: str) -> DataFrame:
    """One row per feature element of every delivery: ``(example_id, ingested_at, position, value)``."""
    ex = read_table(spark, base, "examples")
    return ex.select("example_id", "ingested_at", F.posexplode("features").alias("position", "value")).select(
        "example_id", "ingested_at", F.col("position").cast("int"), F.col("value").cast("double")
    )


def _long_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean(spark, base).select("dataset", "example_id", F.posexplode("features").alias("position", "value"))


def feature_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and position of clean features: count, mean, sample deviation, min and max."""
    return _long_clean(spark, base).groupBy("dataset", "position").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    ).select("dataset", F.col("position").cast("int"), "n", "mean", "stddev", "min", "max")


def feature_scales(clean_df: DataFrame) -> DataFrame:
    """Per dataset: ``means`` and population ``deviations`` arrays, by position."""
    long = clean_df.select("dataset", F.posexplode("features").alias("position", "value"))
    per = long.groupBy("dataset", "position").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))
    packed = per.groupBy("dataset").agg(F.array_sort(F.collect_list(F.struct("position", "mean", "sd"))).alias("_s"))
    return packed.select(
        "dataset", F.transform("_s", lambda s: s["mean"]).alias("means"), F.transform("_s", lambda s: s["sd"]).alias("deviations")
    )


def standardized(clean_df: DataFrame, scales: DataFrame) -> F.Column:
    """``(x - mean) / deviation`` per position, or 0 where the deviation is 0 (after a join with ``scales``)."""
    return F.transform(
        "features",
        lambda x, i: F.when(F.get("deviations", i) == 0, F.lit(0.0)).otherwise(
            (x - F.get("means", i)) / F.get("deviations", i)),
    )


def standardize_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean features rescaled to zero mean and unit population deviation per dataset and position.

    The means and deviations are written under ``out`` for reuse at scoring time.
    """
    out = out or output_dir(spark, "feature_scales")
    cl = clean(spark, base)
    feature_scales(cl).write.parquet(f"{out}/scales")
    scales = bounded_broadcast(spark.read.parquet(f"{out}/scales"))
    return cl.join(scales, "dataset").select("example_id", "dataset", "target", standardized(cl, scales).alias("scaled"))


def approx_feature_quantiles(spark: SparkSession, base: str, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per dataset, position and ``q``: a value whose rank is within ``n / accuracy`` of ``q * n``."""
    per = _long_clean(spark, base).groupBy("dataset", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("_v"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per.select(
        "dataset", F.col("position").cast("int"), "n", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("z")
    ).select("dataset", "position", F.col("z.q").alias("q"), "n", F.col("z.value").alias("value"))


def dedupe_feature_points(spark: SparkSession, base: str) -> DataFrame:
    """One current row per ``point_id``: the latest ``observed_at``, all columns unchanged."""
    fp = read_table(spark, base, "feature_points")
    return latest_versions(fp, key="point_id", order=("observed_at",))


def group_examples_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Current examples grouped by dataset, members ordered by ``example_id``.

    Each group becomes one row holding all its members, so a group must fit in
    one task's memory; :func:`list_examples_by_dataset` gives the same order as rows.
    """
    cur = latest_versions(read_table(spark, base, "examples"))
    return cur.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(F.struct("example_id", "target"))).alias("members"),
    )


def list_examples_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Current examples with their 0-based ``position`` in their dataset, by ``example_id``.

    One row for each example, so a dataset may be of any size.
    """
    cur = latest_versions(read_table(spark, base, "examples")).select("dataset", "example_id", "target")
    return zip_with_index(cur, ["example_id"], "position", by=["dataset"]).select("dataset", "position", "example_id", "target")


def sort_examples_by_target(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """A dataset's clean examples ranked by absolute target, largest first, ties by ``example_id``."""
    cl = clean(spark, base, dataset).select("example_id", "target")
    ranked = zip_with_index(cl, [F.abs(F.col("target")).desc(), F.col("example_id").asc()], "idx")
    return ranked.select((F.col("idx") + 1).alias("rank"), "example_id", "target")


def first_row_or_none(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """A dataset's earliest delivery (by ``ingested_at``, ``example_id``, ``batch_id``), or no row."""
    ex = read_table(spark, base, "examples").where(F.col("dataset") == F.lit(dataset))
    return ex.orderBy("ingested_at", "example_id", "batch_id").limit(1).select("example_id", "ingested_at", "target")


# ---------------------------------------------------------------------------
# Keyed clean table, merged idempotently.


def merge_winners(state: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Current versions after merging ``arrivals`` into ``state`` (both raw-shaped).

    Merging is a max per key, so it is idempotent and independent of batch order.
    """
    rows = arrivals if state is None else state.unionByName(arrivals)
    return latest_versions(rows)


def upsert_clean_examples(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge every delivery into a keyed table of current versions; return the clean ones.

    A merge writes a new numbered version of the state (all current versions,
    clean or not) and only then commits it, so a stop leaves the previous
    version intact and a restart repeats the merge harmlessly. Merging is a max
    per key, so merging the same rows again, or in other batches, gives the same
    table; the streaming job of the same name merges arrival by arrival.
    Rejected current versions are written with their reason.
    """
    from sparkfit.sources.keyed_table import KeyedTable

    out = out or output_dir(spark, "clean_examples")
    ex, specs = examples_and_specs(spark, base)
    table = KeyedTable(spark, f"{out}/state")
    table.merge(ex, merge_winners)
    current = with_spec(table.read(), specs).withColumn("reason", rejection_reason())
    current.where(F.col("reason").isNotNull()).select("example_id", "dataset", "ingested_at", "batch_id", "reason") \
        .write.parquet(f"{out}/quarantine")
    return current.where(F.col("reason").isNull()).select(
        "example_id", "dataset", "event_time", "ingested_at", "target", "features"
    )

