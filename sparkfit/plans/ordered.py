"""Jobs that depend on the order of rows: longest silences and custom sort orders."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators.ordered import Rows, State, natural_order, reduce_in_order, sort_by
from sparkfit.session import read_table

SILENCE = "rows bigint, first bigint, last bigint, gap bigint, gap_start bigint"


def _arrivals(rows: Rows) -> State:
    """Number of rows, first and last time, and the longest gap with its start, in microseconds."""
    times = rows["at"]
    gaps = np.diff(times)
    longest = int(gaps.argmax()) if len(gaps) else None
    return {
        "rows": len(times), "first": int(times[0]), "last": int(times[-1]),
        "gap": None if longest is None else int(gaps[longest]),
        "gap_start": None if longest is None else int(times[longest]),
    }


def _join_arrivals(a: State, b: State) -> State:
    gaps = [(a["gap"], a["gap_start"]), (b["first"] - a["last"], a["last"]), (b["gap"], b["gap_start"])]
    gap, start = max((g for g in gaps if g[0] is not None), key=lambda g: g[0])  # the first of equals
    return {"rows": a["rows"] + b["rows"], "first": a["first"], "last": b["last"], "gap": gap, "gap_start": start}


def reduce_groups_in_order(spark: SparkSession, base: str) -> DataFrame:
    """For every feed of example deliveries: how many there are, from when to when, and the longest silence.

    A feed is the first two parts of the source path.
    """
    deliveries = read_table(spark, base, "examples").select("origin", F.unix_micros("ingested_at").alias("at"))
    feed = F.substring_index("origin", "/", 2)
    found = reduce_in_order(deliveries, feed, ["at"], ["at"], _arrivals, _join_arrivals, SILENCE, "feed")
    time = lambda c: F.timestamp_micros(F.col(c))
    return found.select(
        "feed", "rows", time("first").alias("first_at"), time("last").alias("last_at"),
        (F.col("gap") / F.lit(1e6)).alias("longest_gap"), time("gap_start").alias("gap_start"),
    )


def sort_rows_custom(spark: SparkSession, base: str) -> DataFrame:
    """All web pages in the natural order of their URLs, in which ``item 2`` comes before ``item 10``."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return sort_by(pages, natural_order, "url", ["page_id"]).select("pos", "page_id", "url")
