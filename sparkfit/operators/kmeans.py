"""Lloyd's k-means as Spark jobs, for many independent runs at once.

A *run* is identified by its group keys (a segment, a request, a restart).
Every round:

1. each point is labelled with its run's nearest centre by Euclidean distance,
   ties to the lowest ``cluster_id`` - a map-side step against a broadcast
   table of ``runs x k`` centres, with no shuffle of the points;
2. one partial aggregation per ``(run, cluster)`` returns the count, the
   element-wise sum and the squared error, ``runs x k x d`` numbers in all;
3. each centre moves to the mean of its points. A centre with no points is
   dropped; the others keep their ids.

There is no convergence test: a run does exactly its number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.rng import STREAM_INIT, hash52
from sparkfit.functions.vectors import squared_distance
from sparkfit.operators.indexing import top_k_per_group
from sparkfit.session import bounded_broadcast

CENTRES_TYPE = T.ArrayType(T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("centre", T.ArrayType(T.DoubleType())),
]))


@dataclass
class RunResult:
    """Final state of one run, plus its per-round trace."""

    centres: dict = field(default_factory=dict)     # cluster_id -> centre
    sizes: dict = field(default_factory=dict)       # cluster_id -> points in the last round
    trace: list = field(default_factory=list)       # (iteration, cluster_id, centre, size, round_sse)


def _key_schema(df: DataFrame, by: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(c, df.schema[c].dataType) for c in by]


def centres_frame(spark: SparkSession, key_fields: list[T.StructField], centres: dict) -> DataFrame:
    """One row per run: its keys and ``centres array<struct<cluster_id, centre>>``."""
    schema = T.StructType([*key_fields, T.StructField("centres", CENTRES_TYPE)])
    rows = []
    for key, cs in centres.items():
        key = key if isinstance(key, tuple) else (key,)
        rows.append((*key, [(int(cid), [float(v) for v in vec]) for cid, vec in sorted(cs.items())]))
    return spark.createDataFrame(rows, schema)


def assign(points: DataFrame, centres: DataFrame, by: Sequence[str], features: str = "features",
           bounded: bool = False) -> DataFrame:
    """Points with ``cluster_id`` and ``sq_distance`` of their run's nearest centre.

    Points of runs missing from ``centres`` are dropped. ``bounded`` says the
    centres table was built from model state already held on the driver, so
    its size is known and it is broadcast without a check.
    """
    by = list(by)
    best = F.array_min(F.transform(
        "centres",
        lambda c: F.struct(squared_distance(features, c["centre"]).alias("d"), c["cluster_id"].alias("cluster_id")),
    ))
    return (
        points.join(F.broadcast(centres) if bounded else bounded_broadcast(centres), by)
        .withColumn("_best", best)
        .select(*points.columns, F.col("_best.cluster_id").alias("cluster_id"), F.col("_best.d").alias("sq_distance"))
    )




def _native(v):
    return v.item() if hasattr(v, "item") else v


def _partial_sums(by: list[str], features: str, centres: dict):
    """A ``mapInPandas`` function: per partition, run and cluster, the size, error and vector sum.

    ``centres`` (run key -> {cluster_id: centre}) is model state of at most
    ``runs x k x d`` numbers. Points go to the nearest centre, ties to the
    lowest ``cluster_id``; distances are computed with NumPy one centre at a
    time, so memory stays linear in the batch.
    """
    tables = {}
    for key, cs in centres.items():
        ids = sorted(cs)
        tables[key if isinstance(key, tuple) else (key,)] = (np.array(ids), np.array([cs[i] for i in ids], float))

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, grp in pdf.groupby(by, sort=False):
                key = tuple(_native(k) for k in (key if isinstance(key, tuple) else (key,)))
                if key not in tables:
                    continue
                ids, c = tables[key]
                x = np.vstack(grp[features].to_numpy()).astype(float)
                d = np.empty((x.shape[0], len(ids)))
                for j in range(len(ids)):
                    diff = x - c[j]
                    d[:, j] = np.einsum("ij,ij->i", diff, diff)
                best = d.argmin(axis=1)
                for j, cid in enumerate(ids):
                    mask = best == j
                    if not mask.any():
                        continue
                    slot = acc.setdefault((key, int(cid)), [0, 0.0, np.zeros(x.shape[1])])
                    slot[0] += int(mask.sum())
                    slot[1] += float(d[mask, j].sum())
                    slot[2] = slot[2] + x[mask].sum(axis=0)
        rows = [dict(zip(by, key), cluster_id=cid, size=v[0], sse=v[1], total=v[2].tolist())
                for (key, cid), v in acc.items()]
        if rows:
            yield pd.DataFrame(rows)

    return run


# Most partial rows (partitions x centres) added up on the driver; beyond it Spark adds them.
PARTIALS_ON_DRIVER = 200_000


def round_sums(points: DataFrame, by: Sequence[str], centres: dict, features: str = "features") -> list:
    """One Lloyd round for every run: rows of ``(by..., cluster_id, size, sse, total)``.

    Each partition reduces its points to partial sums with NumPy, at most one
    row per run and centre. When partitions times centres is small the partials
    are added up on the driver; otherwise Spark adds them per run, cluster and
    vector position.
    """
    by = list(by)
    keys = ", ".join(f"{c} {points.schema[c].dataType.simpleString()}" for c in by)
    schema = f"{keys}, cluster_id int, size long, sse double, total array<double>"
    partial = points.select(*by, features).mapInPandas(_partial_sums(by, features, centres), schema)
    n_centres = sum(len(cs) for cs in centres.values())
    acc: dict = {}
    if points.rdd.getNumPartitions() * n_centres <= PARTIALS_ON_DRIVER:
        for r in partial.collect():
            slot = acc.setdefault((tuple(r[c] for c in by), int(r["cluster_id"])), [0, 0.0, None])
            slot[0] += int(r["size"])
            slot[1] += float(r["sse"])
            vec = np.asarray(r["total"], float)
            slot[2] = vec if slot[2] is None else slot[2] + vec
        return [dict(zip(by, key), cluster_id=cid, size=v[0], sse=v[1], total=v[2].tolist())
                for (key, cid), v in acc.items()]
    per_pos = partial.select(*by, "cluster_id", "size", "sse", F.posexplode("total").alias("pos", "v")).groupBy(
        *by, "cluster_id", "pos").agg(F.sum("size").alias("size"), F.sum("sse").alias("sse"), F.sum("v").alias("v"))
    for r in per_pos.collect():
        slot = acc.setdefault((tuple(r[c] for c in by), int(r["cluster_id"])), [int(r["size"]), float(r["sse"]), {}])
        slot[2][int(r["pos"])] = float(r["v"])
    return [dict(zip(by, key), cluster_id=cid, size=v[0], sse=v[1], total=[v[2][i] for i in sorted(v[2])])
            for (key, cid), v in acc.items()]


def _key_of(row, by):
    vals = tuple(row[c] for c in by)
    return vals[0] if len(vals) == 1 else vals


def fit(points: DataFrame, by: Sequence[str], start: dict, rounds, features: str = "features") -> dict:
    """Run k-means for every run in ``start`` (run key -> {cluster_id: centre}).

    ``rounds`` is an int or a dict run key -> rounds. ``points`` holds the
    ``by`` columns and ``features`` (finite, of the run's width). Returns run
    key -> :class:`RunResult`.
    """
    by = list(by)
    per_run = {k: (rounds[k] if isinstance(rounds, dict) else int(rounds)) for k in start}
    results = {k: RunResult(centres={int(c): list(v) for c, v in cs.items()}) for k, cs in start.items()}
    # A round that leaves a run's centres exactly unchanged is a fixed point:
    # every later round repeats it, so those rounds are filled in, not recomputed.
    settled: set = set()
    cached = points.select(*by, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for it in range(1, max(per_run.values(), default=0) + 1):
            for k in settled:
                if per_run[k] >= it:
                    res = results[k]
                    last = [t for t in res.trace if t[0] == it - 1]
                    res.trace.extend((it, cid, centre, size, sse) for _, cid, centre, size, sse in last)
            active = {k: results[k].centres for k in results
                      if per_run[k] >= it and results[k].centres and k not in settled}
            if not active:
                continue
            got: dict = {}
            for row in round_sums(cached, by, active, features):
                got.setdefault(_key_of(row, by), []).append(row)
            for k in active:
                rows = got.get(k, [])
                round_sse = float(sum(r["sse"] for r in rows))
                res = results[k]
                before = res.centres
                res.centres = {}
                res.sizes = {}
                for r in sorted(rows, key=lambda r: r["cluster_id"]):
                    size = int(r["size"])
                    w = len(start[k][next(iter(start[k]))])
                    res.centres[int(r["cluster_id"])] = [float(v) / size for v in r["total"][:w]]
                    res.sizes[int(r["cluster_id"])] = size
                for cid in sorted(res.centres):
                    res.trace.append((it, cid, res.centres[cid], res.sizes[cid], round_sse))
                if res.centres == before:
                    settled.add(k)
    finally:
        cached.unpersist()
    return results


def final_labels(points: DataFrame, by: Sequence[str], results: dict, features: str = "features") -> DataFrame:
    """Every point labelled with its run's nearest final centre and the distance to it."""
    spark = points.sparkSession
    final = {k: r.centres for k, r in results.items() if r.centres}
    centres = centres_frame(spark, _key_schema(points, by), final)
    labelled = assign(points, centres, by, features, bounded=True)
    return labelled.withColumn("distance", F.sqrt("sq_distance"))


def final_summary(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per run and final cluster: ``size`` and ``sse`` of the final assignment."""
    return labelled.groupBy(*by, "cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.sum("sq_distance").alias("sse")
    )


def random_starts(population: DataFrame, by: Sequence[str], key: str, k, seed, features: str = "features") -> dict:
    """Per run, ``min(k, N)`` distinct points chosen by ``h(seed, 'init', key)``.

    ``population`` has one row per ``(by..., key)``. ``k`` and ``seed`` are
    values or column names. ``cluster_id`` is the 0-based selection order.
    Returns run key -> {cluster_id: centre}.
    """
    by = list(by)
    kcol = F.col(k) if isinstance(k, str) else F.lit(int(k))
    scol = F.col(seed) if isinstance(seed, str) else F.lit(seed)
    kmax = population.agg(F.max(kcol)).first()[0] if isinstance(k, str) else int(k)
    if not kmax or kmax < 1:
        return {}
    ranked = population.select(*by, key, features, kcol.alias("_k"), hash52(scol, STREAM_INIT, F.col(key)).alias("_h"))
    top = top_k_per_group(ranked, by, ["_h", key], int(kmax), rank_col="_rank", salt_key=F.col(key))
    out: dict = {}
    for row in top.where(F.col("_rank") <= F.col("_k")).collect():
        out.setdefault(_key_of(row, by), {})[int(row["_rank"]) - 1] = [float(v) for v in row[features]]
    return out


def trace_rows(results: dict) -> list[tuple]:
    """``(run key, iteration, cluster_id, feature, value, size, sse)`` rows of every run."""
    rows = []
    for key, res in results.items():
        for it, cid, centre, size, sse in res.trace:
            for j, v in enumerate(centre):
                rows.append((key, it, cid, j, float(v), int(size), float(sse)))
    return rows
