"""Mini-batch selection for training steps.

A batch for step ``t`` is drawn with seed ``s + t``:

* **whole blocks** when ``B >= ceil(1/f)``: ``m = floor(f*B + 0.5)`` blocks. Each step
  has its own permutation of the block numbers, ``(stride * block_id + shift) mod B``
  with a stride that has no factor in common with ``B``; the batch is every block whose
  image is below ``m``. A block's membership follows from its number alone, so nothing
  is ranked or joined to draw a batch, however many blocks there are;
* **rows of every block** otherwise: from a block of size ``z`` the
  ``max(1, floor(f*z + 0.5))`` positions with the smallest ``h(s+t, 'row', pos)``.
  Every block uses the same seed, so blocks of equal size give the same
  positions, and there are only two block sizes.

A *plan* frame holds one row per run: its group keys, ``n_rows``, ``n_blocks``,
``fraction``, ``seed``, ``t_lo`` and ``t_hi`` (the steps to draw).
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.rng import STREAM_ROW, STREAM_SHIFT, STREAM_STRIDE, hash52, hash52_value
from sparkfit.session import broadcast_within

DRAWS = "array<struct<t: int, stride: bigint, shift: bigint>>"


def with_plan_columns(plan: DataFrame) -> DataFrame:
    """Derive mode, batch sizes and the two block sizes of every run."""
    f = F.col("fraction")
    b = F.col("n_blocks")
    q = F.floor(F.col("n_rows") / b).cast("long")
    return (
        plan.withColumn("whole_blocks", b >= F.ceil(F.lit(1.0) / f))
        .withColumn("m_blocks", F.floor(f * b + F.lit(0.5)).cast("long"))
        .withColumn("size_small", q)
        .withColumn("n_large", (F.col("n_rows") - q * b).cast("long"))
    )


def validate_fraction(fraction: float) -> None:
    if fraction is None or not (0.0 < fraction <= 1.0):
        raise ValueError(f"mini-batch fraction must be in (0, 1], got {fraction}")


def block_size_of(block_id, plan_cols_prefix: str = "") -> F.Column:
    """Size of a block: one more than ``size_small`` for the first ``n_large`` blocks."""
    return F.when(F.col(block_id) < F.col("n_large"), F.col("size_small") + 1).otherwise(F.col("size_small"))


def _steps() -> F.Column:
    return F.explode(F.sequence(F.col("t_lo"), F.col("t_hi"))).alias("t")


def plan_bounds(plan: DataFrame) -> tuple[int, int, int, int]:
    """``(runs, most steps, most blocks, largest block)`` of a plan, which holds one row per run."""
    row = plan.agg(F.count(F.lit(1)).alias("r"), F.max(F.col("t_hi") - F.col("t_lo") + 1).alias("t"),
                   F.max("n_blocks").alias("b"), F.max(F.floor(F.col("n_rows") / F.col("n_blocks")) + 1).alias("z")).first()
    return int(row["r"]), int(row["t"] or 0), int(row["b"] or 0), int(row["z"] or 0)


def draw_of(seed: int, n_blocks: int) -> tuple[int, int]:
    """Stride and shift of the permutation of ``n_blocks`` blocks that belongs to ``seed``."""
    # Products of a stride and a block number must fit 64 bits.
    stride = 1 + hash52_value(seed, STREAM_STRIDE, n_blocks) % min(n_blocks, 2**62 // n_blocks)
    while math.gcd(stride, n_blocks) > 1:
        stride += 1
    return stride, hash52_value(seed, STREAM_SHIFT, n_blocks) % n_blocks


def is_drawn(block_id, stride, shift, n_blocks, m_blocks) -> Column:
    """Whether a block belongs to the batch with this permutation."""
    return F.pmod(stride * block_id + shift, n_blocks) < m_blocks


def block_draws(plan: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., n_blocks, m_blocks, draws)``: the permutations of all steps of every whole-block run.

    One row per run, marked for broadcast; its size follows from the runs' steps.
    """
    by = list(by)
    runs = with_plan_columns(plan).where("whole_blocks").collect()
    rows = [
        (*[r[c] for c in by], r["n_blocks"], r["m_blocks"],
         [(t, *draw_of(r["seed"] + t, r["n_blocks"])) for t in range(r["t_lo"], r["t_hi"] + 1)])
        for r in runs
    ]
    keys = T.StructType([plan.schema[c] for c in by])
    schema = T.StructType([*keys, *T.StructType.fromDDL(f"n_blocks bigint, m_blocks bigint, draws {DRAWS}")])
    return broadcast_within(plan.sparkSession.createDataFrame(rows, schema), len(rows))


def drawing_steps() -> Column:
    """The steps whose batch holds the row's ``block_id``; the row has the columns of :func:`block_draws`."""
    drawn = lambda d: is_drawn(F.col("block_id"), d["stride"], d["shift"], F.col("n_blocks"), F.col("m_blocks"))
    return F.transform(F.filter("draws", drawn), lambda d: d["t"])


def row_choices(plan: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., t, block_size, pos)`` chosen at every step of every row-wise run.

    Populations are block positions, at most twice the block size, so this
    frame is bounded by the run parameters, not by the data.
    """
    by = list(by)
    p = with_plan_columns(plan).where(~F.col("whole_blocks"))
    classes = p.select(
        *by, "seed", "t_lo", "t_hi", "fraction",
        F.explode(F.array(
            F.struct(F.col("size_small").alias("z"), (F.col("n_blocks") - F.col("n_large")).alias("count")),
            F.struct((F.col("size_small") + 1).alias("z"), F.col("n_large").alias("count")),
        )).alias("cls"),
    ).where("cls.count > 0")
    classes = classes.select(
        *by, "seed", "t_lo", "t_hi",
        F.col("cls.z").alias("block_size"),
        F.greatest(F.lit(1), F.floor(F.col("fraction") * F.col("cls.z") + F.lit(0.5))).cast("long").alias("_c"),
    )
    per_step = classes.select(*by, "seed", "block_size", "_c", _steps())
    cand = per_step.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("block_size") - 1)).alias("pos"))
    cand = cand.withColumn("_h", hash52(F.col("seed") + F.col("t"), STREAM_ROW, F.col("pos")))
    w = Window.partitionBy(*by, "t", "block_size").orderBy("_h", "pos")
    return cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_c")).select(
        *by, "t", "block_size", "pos"
    )


def batch_members(blocked: DataFrame, plan: DataFrame, by: Sequence[str]) -> DataFrame:
    """``blocked`` rows with a ``t`` column: one row per step that draws them.

    Used to list or replay batches. Training does not go through it: it sums
    statistics per block or per position before expanding over steps.
    """
    by = list(by)
    pc = with_plan_columns(plan)
    runs, steps, _, largest = plan_bounds(plan)
    draws = block_draws(plan, by)
    whole = blocked.drop("n_blocks").join(draws, by).withColumn("t", F.explode(drawing_steps()))
    whole = whole.select(*blocked.columns, "t")
    pr = broadcast_within(pc.where(~F.col("whole_blocks")).select(*by, "n_large", "size_small"), runs)
    rows = (
        blocked.join(pr, by)
        .withColumn("block_size", block_size_of("block_id"))
        .join(broadcast_within(row_choices(plan, by), runs * steps * 2 * largest), [*by, "block_size", "pos"])
        .drop("block_size", "n_large", "size_small")
    )
    return whole.unionByName(rows.select(*whole.columns))


def batch_conditions(plan: DataFrame, by: str) -> dict[int, Column]:
    """For a plan of one run, the filter that selects the rows of each step's batch."""
    row = with_plan_columns(plan).first()
    steps = range(row["t_lo"], row["t_hi"] + 1)
    if row["whole_blocks"]:
        n_blocks, m_blocks = F.lit(row["n_blocks"]), F.lit(row["m_blocks"])
        draws = {t: map(F.lit, draw_of(row["seed"] + t, row["n_blocks"])) for t in steps}
        return {t: is_drawn(F.col("block_id"), *draw, n_blocks, m_blocks) for t, draw in draws.items()}
    size = F.when(F.col("block_id") < row["n_large"], row["size_small"] + 1).otherwise(row["size_small"])
    positions: dict = {}
    for r in row_choices(plan, [by]).collect():  # at most two blocks' positions for each step
        positions.setdefault(r["t"], {}).setdefault(r["block_size"], []).append(r["pos"])
    chosen = {t: [(size == z) & F.col("pos").isin(sorted(p)) for z, p in positions[t].items()] for t in steps}
    return {t: functools.reduce(operator.or_, conditions) for t, conditions in chosen.items()}
