"""Combining rows in order, exact medians and caller-defined orderings, for groups of any size.

Rows are range-partitioned on their group and order, so a group that holds a third
of the table is spread over many tasks. What a task knows of a group is a *state*:
the caller's summary of a stretch of consecutive rows. States of neighbouring
stretches are joined in order, first within a task, then across the borders between
tasks, where only the first and the last group of each task can continue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.operators.indexing import default_partitions, zip_with_index
from sparkfit.session import reliable_checkpoint

Rows = dict[str, np.ndarray]
State = dict[str, object]

# States that leave a task in one batch.
STATES_AT_ONCE = 10_000


def _stretches(groups: pd.Series) -> np.ndarray:
    """Where consecutive rows of one group begin, and the end of the last one; nulls form a group."""
    codes, _ = pd.factorize(groups, use_na_sentinel=False)
    return np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1, [len(codes)]])


def _same(a, b) -> bool:
    return a == b or (pd.isna(a) and pd.isna(b))


def _reduce_partition(group: str, columns: list[str], fields: list[str], summarise, join):
    def frame(part: int, found: list[tuple], is_border: bool) -> pd.DataFrame:
        rows = [(part, is_border, key, *(state[f] for f in fields)) for key, state in found]
        return pd.DataFrame(rows, columns=["part", "is_border", group, *fields], dtype=object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, done, is_first, last = TaskContext.get().partitionId(), [], True, None
        for batch in batches:
            if batch.empty:
                continue
            values = {c: batch[c].to_numpy() for c in columns}
            edges = _stretches(batch[group])
            for start, end in zip(edges, edges[1:]):
                key, state = batch[group].iat[start], summarise({c: v[start:end] for c, v in values.items()})
                if last and _same(last[0], key):
                    last = key, join(last[1], state)
                    continue
                if last and is_first:
                    yield frame(part, [last], True)
                    is_first = False
                elif last:
                    done.append(last)
                last = key, state
            if len(done) >= STATES_AT_ONCE:
                yield frame(part, done, False)
                done = []
        if done:
            yield frame(part, done, False)
        if last:
            yield frame(part, [last], True)

    return run


def _join_borders(group: str, fields: list[str], join):
    def run(states: pd.DataFrame) -> pd.DataFrame:
        states = states.sort_values("part").astype(object)
        states = states.where(states.notna(), None)
        rows = states[fields].to_dict("records")
        whole = rows[0]
        for state in rows[1:]:
            whole = join(whole, state)
        return pd.DataFrame([{group: states[group].iat[0], **whole}], dtype=object)

    return run


def reduce_in_order(
    df: DataFrame,
    group: Column,
    order: Sequence,
    columns: Sequence[str],
    summarise: Callable[[Rows], State],
    join: Callable[[State, State], State],
    state: str,
    group_name: str = "group",
) -> DataFrame:
    """One row per group: ``group_name`` and the fields of its state.

    ``group`` is any expression, a Python function wrapped as a UDF included; rows where
    it is null form a group. ``summarise`` turns consecutive rows of one group, given as
    NumPy arrays of ``columns``, into a state. ``join`` combines the states of two
    neighbouring stretches, the earlier one first; it must be associative and may depend
    on the sides. ``state`` lists the state's fields and types, as in a schema. Rows that
    tie in ``order`` come in any order. An empty table gives no groups.
    """
    keyed = df.select(group.alias(group_name), *order, *[c for c in columns if c not in order])
    fields = [f.split()[0] for f in state.split(", ")]
    key = f"`{group_name}` {keyed.schema[group_name].dataType.simpleString()}"
    ranged = keyed.repartitionByRange(default_partitions(df), group_name, *order).sortWithinPartitions(group_name, *order)
    run = _reduce_partition(group_name, list(columns), fields, summarise, join)
    # Stored, as the ranges may be drawn anew when the rows are read again.
    states = reliable_checkpoint(ranged.mapInPandas(run, f"part int, is_border boolean, {key}, {state}"))
    inner = states.where("not is_border").select(group_name, *fields)
    borders = states.where("is_border")  # two rows for each task at most
    return inner.union(borders.groupBy(group_name).applyInPandas(_join_borders(group_name, fields, join), f"{key}, {state}"))


def sort_by(df: DataFrame, ordering: Callable[[Column], Column], column: str, ties: Sequence[str], position: str = "pos") -> DataFrame:
    """``df`` with each row's place, from 0, under the caller's ``ordering`` of ``column``.

    ``ordering`` turns the column into a value, often a string of sortable characters,
    whose natural order is the wanted one; a Python function wrapped as a UDF will do.
    Nulls come first. Rows that compare equal are ordered by ``ties``.
    """
    keyed = df.withColumn("_sort_value", ordering(F.col(column)))
    return zip_with_index(keyed, ["_sort_value", *ties], position).drop("_sort_value")


def natural_order(text: Column) -> Column:
    """A sortable form of ``text`` in which runs of the digits 0-9 compare as whole numbers.

    A run becomes ``0``, the number of its digits without leading zeros, and these digits.
    The ``0`` keeps its rank among other characters, which stay as they are.
    """
    digits = lambda run: F.ltrim(run, F.lit("0"))
    number = lambda run: F.concat(F.lit("0"), F.lpad(F.length(digits(run)).cast("string"), 10, "0"), digits(run))
    pieces = F.regexp_extract_all(text, F.lit("[0-9]+|[^0-9]+"), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.when(p.rlike("^[0-9]"), number(p)).otherwise(p)), "")


def exact_medians(df: DataFrame, by: str, value: str) -> DataFrame:
    """``by`` and the ``median`` of ``value`` in each group; the mean of the middle two for even sizes.

    Values are sorted over all tasks, so no group has to fit one.
    """
    ranked = zip_with_index(df.select(by, value), [value], "_at", by=[by], size_col="_n")
    middle = ranked.where("_at = (_n - 1) div 2 or _at = _n div 2")
    return middle.groupBy(by).agg((F.min(value) / 2 + F.max(value) / 2).alias("median"))
