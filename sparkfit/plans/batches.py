"""Blocking, mini-batch and sampling jobs over examples and feature points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.rng import STREAM_SPLIT, hash52
from sparkfit.operators import minibatch as mb
from sparkfit.operators.blocks import block_count, pack_blocks as pack
from sparkfit.operators.indexing import zip_with_index
from sparkfit.operators.sampling import (
    exact_sample, sample_fraction, sample_n, sample_with_replacement as draw_with_replacement, stratified_sample,
)
from sparkfit.plans.examples import DEFAULT_DATASET, clean
from sparkfit.session import output_dir, read_table


def blocked(spark: SparkSession, base: str, dataset: str, block_size: int) -> DataFrame:
    """A dataset's clean examples dealt round-robin into blocks (checkpoint-backed)."""
    return pack(clean(spark, base, dataset), "example_id", block_size)


def pack_blocks(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET, block_size: int = 10) -> DataFrame:
    """Each clean example of a dataset with its ``block_id`` and position ``pos`` in the block."""
    return blocked(spark, base, dataset, block_size).select("example_id", "block_id", "pos")


def blocked_dataset_shape(spark: SparkSession, base: str, block_size: int = 10) -> DataFrame:
    """Per dataset with clean rows: examples, blocks ``max(1, N div g)`` and width with intercept."""
    per = clean(spark, base).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("examples"), F.max("n_features").alias("n_features")
    )
    return per.select(
        "dataset", "examples", block_count(F.col("examples"), F.lit(block_size)).alias("blocks"),
        (F.col("n_features") + 1).cast("int").alias("features"),
    )


def block_statistics(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET, block_size: int = 10) -> DataFrame:
    """Rows, target sum and target mean of every block of a dataset."""
    return blocked(spark, base, dataset, block_size).groupBy("block_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").alias("target_sum"), F.avg("target").alias("target_mean")
    )


def _plan(spark: SparkSession, blk: DataFrame, fraction: float, seed: int, t_lo: int, t_hi: int) -> DataFrame:
    mb.validate_fraction(fraction)
    shape = blk.agg(F.max("n_rows").alias("n"), F.max("n_blocks").alias("b")).first()
    if shape["n"] is None:
        raise ValueError("no clean rows to draw from")
    return spark.createDataFrame(
        [(0, int(shape["n"]), int(shape["b"]), float(fraction), int(seed), int(t_lo), int(t_hi))],
        T.StructType([
            T.StructField("_run", T.IntegerType()), T.StructField("n_rows", T.LongType()),
            T.StructField("n_blocks", T.LongType()), T.StructField("fraction", T.DoubleType()),
            T.StructField("seed", T.LongType()), T.StructField("t_lo", T.IntegerType()),
            T.StructField("t_hi", T.IntegerType()),
        ]),
    )


def _mode(plan: DataFrame) -> bool:
    return bool(mb.with_plan_columns(plan).first()["whole_blocks"])


def _one_batch(spark: SparkSession, base: str, dataset: str, block_size: int, fraction: float | None, seed: int,
               whole_blocks: bool) -> DataFrame:
    blk = blocked(spark, base, dataset, block_size).withColumn("_run", F.lit(0))
    if fraction is None:
        fraction = 0.5 / (blk.agg(F.max("n_blocks")).first()[0] or 1)
    # Step 0 with seed s draws exactly as a training step drawing with seed s.
    plan = _plan(spark, blk, fraction, seed, 0, 0)
    if _mode(plan) != whole_blocks:
        kind = "at least" if whole_blocks else "fewer than"
        raise ValueError(f"this draw needs {kind} ceil(1/f) blocks")
    return mb.batch_members(blk, plan, ["_run"])


def minibatch_whole_blocks(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET, block_size: int = 10,
                           fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """One mini-batch of ``floor(f*B + 0.5)`` whole blocks: ``(example_id, block_id)``."""
    return _one_batch(spark, base, dataset, block_size, fraction, seed, True).select("example_id", "block_id")


def minibatch_rows_per_block(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET, block_size: int = 10,
                             fraction: float | None = None, seed: int = 42) -> DataFrame:
    """One mini-batch of ``max(1, floor(f*size + 0.5))`` rows from every block: ``(example_id, block_id, pos)``.

    Without a ``fraction`` it is half of one block's share, so that the draw fits any number of blocks.
    """
    return _one_batch(spark, base, dataset, block_size, fraction, seed, False).select("example_id", "block_id", "pos")


def minibatch_schedule(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET, steps: int = 5,
                       fraction: float = 0.1, block_size: int = 10, seed: int = 123) -> DataFrame:
    """The examples in the batch of every training step ``1..steps``: ``(step, example_id, block_id)``."""
    if steps < 1:
        raise ValueError("steps must be >= 1")
    blk = blocked(spark, base, dataset, block_size).withColumn("_run", F.lit(0))
    plan = _plan(spark, blk, fraction, seed, 1, steps)
    return mb.batch_members(blk, plan, ["_run"]).select(F.col("t").cast("int").alias("step"), "example_id", "block_id")


def _example_ids(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "examples").select("example_id").distinct()


def _point_ids(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feature_points").select("point_id").distinct()


def sample_exact_count(spark: SparkSession, base: str, m: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``m`` distinct example ids, uniformly without replacement: ``(draw, example_id)``."""
    return sample_n(_example_ids(spark, base), m, "example_id", seed)


def sample_with_replacement(spark: SparkSession, base: str, m: int = 100, seed: int = 42) -> DataFrame:
    """``m`` independent uniform draws of example ids: ``(draw, example_id)``."""
    return draw_with_replacement(_example_ids(spark, base), m, "example_id", seed)


def sample_fraction_with_replacement(spark: SparkSession, base: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """``floor(f*N + 0.5)`` independent uniform draws of point ids: ``(draw, point_id)``."""
    return sample_fraction(_point_ids(spark, base), fraction, "point_id", seed, with_replacement=True)


def exact_fraction_sample(spark: SparkSession, base: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """``floor(f*N + 0.5)`` distinct point ids, uniformly without replacement."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be in [0, 1]")
    return exact_sample(_point_ids(spark, base), fraction, "point_id", seed)


def stratified_sample_by_dataset(spark: SparkSession, base: str, m: int = 10, seed: int = 42) -> DataFrame:
    """``min(m, N_d)`` distinct example ids from every dataset: ``(dataset, example_id)``."""
    pop = read_table(spark, base, "examples").select("dataset", "example_id").distinct()
    return stratified_sample(pop, ["dataset"], "example_id", m, seed)


def holdout_split(spark: SparkSession, base: str, fraction: float = 0.2, seed: int = 42,
                  out: str | None = None) -> DataFrame:
    """Every clean example labelled ``test`` or ``train``; exactly ``floor(f*N_d + 0.5)`` tests per dataset.

    Writes the ``train`` and ``test`` tables under ``out``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be in [0, 1]")
    out = out or output_dir(spark, "holdout")
    rows = clean(spark, base).select("example_id", "dataset", hash52(seed, STREAM_SPLIT, F.col("example_id")).alias("_h"))
    ranked = zip_with_index(rows, ["_h", "example_id"], "_rank", by=["dataset"], size_col="_n")
    quota = F.floor(F.lit(float(fraction)) * F.col("_n") + F.lit(0.5))
    split = ranked.select(
        "example_id", "dataset", F.when(F.col("_rank") < quota, "test").otherwise("train").alias("side")
    )
    split.write.partitionBy("side").parquet(f"{out}/split")
    stored = spark.read.parquet(f"{out}/split")
    return stored.select("example_id", "dataset", "side")
