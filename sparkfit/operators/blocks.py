"""Round-robin blocks: the vectorised training layout.

The ``N`` rows of a group are ordered by key and numbered ``idx = 0..N-1``; with
a minimum block size ``g`` there are ``B = max(1, N div g)`` blocks, and row
``idx`` goes to ``block_id = idx mod B`` at position ``pos = idx div B``. Block
sizes differ by at most one: the first ``N mod B`` blocks hold ``N div B + 1``
rows, the rest ``N div B``. So 25 rows with ``g = 10`` give blocks of 13 and 12.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.operators.indexing import number_sorted, zip_with_index

ALL = "_all"


def ensure_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped frame a constant group column so that joins have a key."""
    by = list(by)
    if by:
        return df, by
    return df.withColumn(ALL, F.lit(0)), [ALL]


def block_count(n_rows, block_size):
    """``max(1, n_rows div block_size)`` as a column expression."""
    return F.greatest(F.lit(1).cast("long"), F.floor(n_rows / block_size).cast("long"))


def pack_blocks(df: DataFrame, key: str, block_size, by: Sequence[str] = ()) -> DataFrame:
    """Add ``idx``, ``block_id``, ``pos``, ``n_rows`` and ``n_blocks`` to every row.

    ``block_size`` is an int or the name of a column constant within a group.
    ``key`` orders the rows and must be unique within a group.
    """
    src, keys = ensure_group(df, by)
    g = F.col(block_size) if isinstance(block_size, str) else F.lit(int(block_size))
    if not isinstance(block_size, str) and int(block_size) < 1:
        raise ValueError(f"block size must be >= 1, got {block_size}")
    out = _deal(zip_with_index(src.withColumn("_g", g), [key], "idx", by=keys, size_col="n_rows"), F.col("_g")).drop("_g")
    return out.drop(ALL) if not list(by) else out


def pack_sorted_blocks(df: DataFrame, block_size: int, by: Sequence[str]) -> DataFrame:
    """:func:`pack_blocks` for rows already sorted by ``by`` and the key, or for a filter on them.

    ``df`` comes from :func:`~sparkfit.operators.indexing.sort_into_partitions`; no row is moved.
    """
    return _deal(number_sorted(df, "idx", by=by, size_col="n_rows"), F.lit(int(block_size)))


def _deal(indexed: DataFrame, block_size) -> DataFrame:
    return (
        indexed.withColumn("n_blocks", block_count(F.col("n_rows"), block_size))
        .withColumn("block_id", (F.col("idx") % F.col("n_blocks")).cast("long"))
        .withColumn("pos", F.floor(F.col("idx") / F.col("n_blocks")).cast("long"))
    )

