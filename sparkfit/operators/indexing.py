"""Gap-free positions and per-group top-k without single-task windows.

``zip_with_index`` numbers rows 0..N-1 in a stated order, optionally restarting
in each group. An unpartitioned window would sort every row in one task, and
``monotonically_increasing_id`` leaves gaps, so instead:

1. range-partition on ``(group, order)`` and sort inside partitions;
2. checkpoint, because range boundaries are sampled and may move between
   actions (and a lost executor must not renumber anything);
3. read each row's position inside its partition from
   ``monotonically_increasing_id`` (partition index in the high bits);
4. count rows per ``(partition, group)`` - at most partitions + groups rows -
   and turn the counts into starting offsets with a window over that small
   table;
5. join the offsets back and add them; they are broadcast, so the rows stay
   where they are.

:func:`sort_into_partitions` does steps 1 and 2, :func:`number_sorted` the rest.
Several selections of one sorted frame can so be numbered without sorting again.

Rows that tie on every order key get consecutive positions in an arbitrary
order among themselves; all other rows get the same position on any input
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.session import bounded_broadcast, reliable_checkpoint

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in (cols or [])]


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sort_into_partitions(df: DataFrame, keys: Sequence, num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``keys``, backed by a checkpoint."""
    keys = _cols(keys)
    n = num_partitions or default_partitions(df)
    return reliable_checkpoint(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))


def zip_with_index(
    df: DataFrame,
    order: Sequence,
    index_col: str = "idx",
    by: Sequence[str] = (),
    num_partitions: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based, gap-free position of each row in ``order``.

    ``order`` holds column names or sort expressions (``F.col('x').desc()``).
    With ``by`` the numbering restarts at 0 in every group. With ``size_col``
    every row also gets its group's row count, taken from the small table of
    per-partition counts rather than another pass over the rows. The result is
    backed by a checkpoint, so it is stable across actions.
    """
    return number_sorted(sort_into_partitions(df, [*by, *order], num_partitions), index_col, by, size_col)


def number_sorted(df: DataFrame, index_col: str = "idx", by: Sequence[str] = (), size_col: str | None = None) -> DataFrame:
    """Number the rows of a frame from :func:`sort_into_partitions`, or of a filter on it, in their order.

    The sort keys must begin with ``by``.
    """
    by = list(by)
    mid = F.monotonically_increasing_id()
    tagged = df.select(
        "*",
        F.shiftright(mid, _LOCAL_BITS).alias("_part"),
        mid.bitwiseAND(F.lit(_LOCAL_MASK)).alias("_local"),
    )
    counts = tagged.groupBy("_part", *by).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = counts.select(
        F.col("_part").alias("_o_part"), *[F.col(c).alias(f"_o_{c}") for c in by], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_total"),
    )
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in by]
    joined = tagged.join(bounded_broadcast(reliable_checkpoint(offsets)), cond, "inner")
    idx = (F.col("_local") - F.col("_first") + F.col("_offset")).alias(index_col)
    extra = [F.col("_total").alias(size_col)] if size_col else []
    return joined.select(*df.columns, idx, *extra)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence,
    k: int,
    rank_col: str = "rank",
    salt_key=None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with ``rank_col`` 1..k.

    A hot group is split ``salt_buckets`` ways by a hash of ``salt_key`` (or of
    the whole row): each salt keeps its own first ``k`` rows, and only those
    ``k * salt_buckets`` candidates per group meet in the final ranking.
    ``order`` must be a total order (end it with a unique key) for stable ranks.
    """
    by = list(by)
    order_cols = _cols(order)
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    salt_src = _cols([salt_key]) if salt_key is not None else [F.col(c) for c in df.columns]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*by, "_salt").orderBy(*order_cols)
    candidates = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*by).orderBy(*order_cols)
    return candidates.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
