"""Exact-size, seeded sampling.

Every sample has an exact size, and which rows it holds depends only on the seed
and the row keys, never on partitioning:

* without replacement, a row's rank is its hash ``h(seed, 'sample', key)`` (ties
  by key), and the ``m`` smallest ranks are drawn; hashing a unique key gives a
  uniformly random order, so every row is equally likely;
* with replacement, draw ``i`` picks population position ``h(seed, 'draw', i)
  mod N`` from a gap-free index of the population.

Fractions are rounded half up (``floor(f * N + 0.5)``), so 2.5 rows become 3.
Small samples use Spark's top-k (``orderBy().limit()``); large ones are
selected from a gap-free index so that no task holds the whole sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.functions.rng import STREAM_DRAW, STREAM_SAMPLE, hash52, round_half_up
from sparkfit.operators.indexing import top_k_per_group, zip_with_index

# Largest sample drawn through a single top-k task; larger ones go through the index.
TOP_K_MAX = 100_000


def _check_fraction(fraction: float) -> None:
    if fraction is None or fraction < 0:
        raise ValueError(f"sample fraction must be >= 0, got {fraction}")


def sample_n(df: DataFrame, m: int, key: str, seed=42, draw_col: str = "draw") -> DataFrame:
    """Exactly ``m`` distinct rows, uniformly, with ``draw_col`` = 0-based selection order.

    ``key`` must be unique in ``df``. Fails when ``m < 0`` or ``m`` exceeds the rows.
    """
    if m < 0:
        raise ValueError(f"sample size must be >= 0, got {m}")
    n = df.count()
    if m > n:
        raise ValueError(f"cannot draw {m} distinct rows from {n}")
    ranked = df.withColumn("_h", hash52(seed, STREAM_SAMPLE, F.col(key)))
    if m <= TOP_K_MAX:
        picked = ranked.orderBy("_h", key).limit(m)
        out = picked.withColumn(draw_col, F.row_number().over(Window.orderBy("_h", key)) - 1)
    else:
        out = zip_with_index(ranked, ["_h", key], draw_col).where(F.col(draw_col) < m)
    return out.select(F.col(draw_col).cast("long"), *[c for c in df.columns])


def sample_with_replacement(pop: DataFrame, m: int, key: str, seed=42, draw_col: str = "draw") -> DataFrame:
    """Exactly ``m`` independent uniform draws from ``pop`` (unique ``key``); ``m`` may exceed N."""
    if m < 0:
        raise ValueError(f"sample size must be >= 0, got {m}")
    spark = pop.sparkSession
    n = pop.count()
    if n == 0 and m > 0:
        raise ValueError("cannot draw from an empty population")
    if m == 0:
        return pop.limit(0).select(F.lit(0).cast("long").alias(draw_col), *pop.columns)
    indexed = zip_with_index(pop, [key], "_pos")
    draws = spark.range(m).select(
        F.col("id").alias(draw_col),
        F.pmod(hash52(seed, STREAM_DRAW, F.col("id")), F.lit(n)).alias("_pos"),
    )
    return draws.join(indexed, "_pos").select(draw_col, *pop.columns)


def sample_fraction(df: DataFrame, fraction: float, key: str, seed=42, with_replacement: bool = False,
                    draw_col: str = "draw") -> DataFrame:
    """Exactly ``floor(fraction * N + 0.5)`` rows, with or without replacement."""
    _check_fraction(fraction)
    n = df.count()
    m = round_half_up(fraction * n)
    if with_replacement:
        return sample_with_replacement(df, m, key, seed, draw_col)
    if fraction > 1:
        raise ValueError("a sample without replacement needs a fraction <= 1")
    return sample_n(df, m, key, seed, draw_col)


def exact_sample(df: DataFrame, fraction: float, key: str, seed=42) -> DataFrame:
    """The rows of an exact-size sample without replacement (no draw column)."""
    return sample_fraction(df, fraction, key, seed).drop("draw")


def stratified_sample(df: DataFrame, by: Sequence[str], key: str, m: int, seed=42) -> DataFrame:
    """``min(m, N_g)`` distinct rows from every group, uniformly within the group."""
    if m < 0:
        raise ValueError(f"sample size must be >= 0, got {m}")
    ranked = df.withColumn("_h", hash52(seed, STREAM_SAMPLE, F.col(key)))
    if m <= TOP_K_MAX // 10:
        picked = top_k_per_group(ranked, by, ["_h", key], m, rank_col="_rank", salt_key=F.col(key))
    else:
        picked = zip_with_index(ranked, ["_h", key], "_rank", by=by).where(F.col("_rank") < m)
    return picked.select(*df.columns)


def kth_smallest(cand: DataFrame, by: Sequence[str], m_col: str, h_col: str = "_h", tie_col: str = "_key",
                 bucket_rows: int = 50_000, max_group_rows: int | None = None) -> DataFrame:
    """Per group, the ``m``-th smallest ``(h, tie)`` pair as ``(by..., _th, _tk)``.

    ``h`` must be a 52-bit hash. The pairs are first counted in buckets of the
    hash's top bits, sized so that a bucket holds about ``bucket_rows`` rows;
    a window over the small count table finds the bucket holding rank ``m``, and
    only that bucket is sorted. No task ever sorts a whole group. When the
    caller knows that no group exceeds ``bucket_rows`` rows (``max_group_rows``),
    the groups are ranked directly in one window.
    """
    by = list(by)
    if max_group_rows is not None and max_group_rows <= bucket_rows:
        w = Window.partitionBy(*by).orderBy(h_col, tie_col)
        return (
            cand.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == F.col(m_col))
            .select(*by, F.col(h_col).alias("_th"), F.col(tie_col).alias("_tk"))
        )
    sizes = cand.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"), F.max(m_col).alias("_m"))
    bits = F.greatest(F.lit(0), F.least(F.lit(52), F.ceil(F.log2(F.col("_size") / F.lit(float(bucket_rows))))))
    sizes = sizes.withColumn("_shift", (F.lit(52) - bits).cast("int")).where(F.col("_m") >= 1)
    bucketed = cand.select(*by, h_col, tie_col).join(sizes.select(*by, "_shift", "_m"), by)
    # Hashes are below 2**52, so dividing by a power of two is exact in doubles.
    bucketed = bucketed.withColumn("_b", F.floor(F.col(h_col) / F.pow(F.lit(2.0), F.col("_shift"))).cast("long"))
    counts = bucketed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"), F.max("_m").alias("_m"))
    upto = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_c").over(upto))
    boundary = counts.where((F.col("_cum") - F.col("_c") < F.col("_m")) & (F.col("_cum") >= F.col("_m")))
    boundary = boundary.select(*by, "_b", (F.col("_m") - (F.col("_cum") - F.col("_c"))).alias("_rest"))
    inside = bucketed.join(boundary, [*by, "_b"])
    w = Window.partitionBy(*by).orderBy(h_col, tie_col)
    return (
        inside.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == F.col("_rest"))
        .select(*by, F.col(h_col).alias("_th"), F.col(tie_col).alias("_tk"))
    )


def at_or_below(h, key, th, tk):
    """``(h, key) <= (th, tk)`` in lexicographic order."""
    return (h < th) | ((h == th) & (key <= tk))
