"""Generic dataset operations with caller-supplied functions.

Column expressions are preferred everywhere; these operators exist for
functions Spark cannot express. They run the caller's function on Arrow
batches inside tasks (``mapInPandas``) and merge per-partition partial results,
so only one small value per partition ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce as fold

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One output row per input row from a vectorised ``fn`` over pandas batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("map_rows must return one row per input row")
            yield out

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row from a vectorised ``fn`` over pandas batches.

    Prefer ``explode``/``posexplode``/``where`` when the mapping is expressible
    with columns; this is for opaque functions.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def _partials(df: DataFrame, zero, seq_op, comb_op, has_zero: bool, state_schema: str) -> list:
    import pickle

    from pyspark.sql import Row

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, seen = (zero, True) if has_zero else (None, False)
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                row = Row(**rec)
                if seen:
                    state = seq_op(state, row)
                else:
                    state, seen = row, True
        if seen:
            yield pd.DataFrame({"state": [pickle.dumps(state)]})

    parts = df.mapInPandas(run, state_schema).collect()
    return [pickle.loads(p["state"]) for p in parts]


def reduce_rows(df: DataFrame, op: Callable):
    """Combine all rows with an associative ``op`` and no zero value; fails on empty input.

    Rows arrive as named tuples. Each partition folds its own rows; the
    per-partition results are then folded on the driver.
    """
    parts = _partials(df, None, op, op, False, "state binary")
    if not parts:
        raise ValueError("cannot reduce an empty dataset")
    return fold(op, parts)


def aggregate_rows(df: DataFrame, zero, seq_op: Callable, comb_op: Callable):
    """Fold every row into ``seq_op(state, row)`` from ``zero`` per partition, then merge with ``comb_op``."""
    parts = _partials(df, zero, seq_op, comb_op, True, "state binary")
    return fold(comb_op, parts, zero)


def take_ordered(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``max(0, min(k, N))`` rows in ``order`` with ``rank_col`` 1..; a top-k, not a full sort."""
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("long"))
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
