"""Clustering jobs over ``embeddings``, ``feature_points`` and ``start_centres``.

Each function takes a session and the folder holding the tables, runs the job
on Spark and returns its result as a DataFrame. Points enter a job only when
their features are non-null, finite and as wide as their segment's centres.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.rng import STREAM_INIT, hash52
from sparkfit.functions.vectors import distance_to, finite_vector, sum_elements
from sparkfit.operators import kmeans
from sparkfit.operators.cleaning import latest_versions
from sparkfit.operators.indexing import top_k_per_group
from sparkfit.plans.examples import utc_date
from sparkfit.session import bounded_broadcast, output_dir, read_table, reliable_checkpoint
from sparkfit.sources.keyed_table import PartitionedTable

DEFAULT_SEGMENT = "bearing_vibration"


# ---------------------------------------------------------------------------
# Shared inputs.


def start_centres(spark: SparkSession, base: str) -> DataFrame:
    """Given centres, copies removed: ``(segment, cluster_id, centre)``."""
    return read_table(spark, base, "start_centres").select("segment", "cluster_id", "centre").dropDuplicates(
        ["segment", "cluster_id"]
    )


def centre_widths(centres: DataFrame) -> DataFrame:
    """``(segment, width)``: the vector width each segment's points must have."""
    return centres.groupBy("segment").agg(F.max(F.size("centre")).alias("width"))


def centres_by_segment(centres: DataFrame, segment: str | None = None) -> dict:
    """Segment -> {cluster_id: centre}, read from the small given-centres table."""
    if segment is not None:
        centres = centres.where(F.col("segment") == F.lit(segment))
    out: dict = {}
    for r in centres.collect():
        out.setdefault(r["segment"], {})[int(r["cluster_id"])] = [float(v) for v in r["centre"]]
    return out


def valid_points(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Rows whose features are non-null, finite and as wide as the segment's centres."""
    widths = bounded_broadcast(centre_widths(centres))
    return points.join(widths, "segment").where(finite_vector("features", F.col("width"))).drop("width")


def current_points(points: DataFrame) -> DataFrame:
    """One row per ``point_id``: the latest ``observed_at`` (identical copies count once)."""
    return latest_versions(points, key="point_id", order=("observed_at",))


def segment_points(spark: SparkSession, base: str, segment: str | None, dedupe: bool) -> DataFrame:
    """Valid rows of ``segment`` (or all); with ``dedupe`` only each point's latest row, whatever its segment was before."""
    fp = read_table(spark, base, "feature_points")
    if dedupe:
        fp = current_points(fp)
    if segment is not None:
        fp = fp.where(F.col("segment") == F.lit(segment))
    return valid_points(fp, start_centres(spark, base))


def _check_width(points: DataFrame, features: str = "features") -> int:
    """Fail unless all vectors have one width; return the width."""
    row = points.agg(F.min(F.size(features)).alias("lo"), F.max(F.size(features)).alias("hi")).first()
    if row["hi"] is None:
        raise ValueError("no points to cluster")
    if row["lo"] != row["hi"]:
        raise ValueError(f"points must have one width, found {row['lo']} and {row['hi']}")
    return int(row["hi"])


# ---------------------------------------------------------------------------
# Jobs.


def kmeans_embeddings(spark: SparkSession, base: str, k: int = 2, rounds: int = 5, seed: int = 42,
                      start_ids: list[int] | None = None) -> DataFrame:
    """Cluster every embedding vector into ``k`` groups: ``(cluster_id, size, sse)``.

    Starts from the given ``vec_id`` vectors, else from ``k`` rows chosen by
    ``seed``; after the last round every point is assigned to the final centres.
    Rows without a finite vector cannot be placed and are left out; vectors of
    different widths fail the job.
    """
    emb = read_table(spark, base, "embeddings").select(
        F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("features")
    ).where(finite_vector("features", F.size("features")))
    points = emb.withColumn("_run", F.lit(0))
    _check_width(points)
    if start_ids:
        rows = points.where(F.col("point_id").isin([int(i) for i in start_ids])).collect()
        by_id = {int(r["point_id"]): [float(v) for v in r["features"]] for r in rows}
        start = {0: {cid: by_id[int(i)] for cid, i in enumerate(start_ids)}}
    else:
        start = kmeans.random_starts(points, ["_run"], "point_id", k, seed)
    results = kmeans.fit(points, ["_run"], start, rounds)
    labelled = kmeans.final_labels(points, ["_run"], results)
    return kmeans.final_summary(labelled, ["_run"]).select(
        F.col("cluster_id").cast("int"), F.col("size").cast("long"), F.col("sse").cast("double")
    )


def kmeans_initial_centres(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT, k: int = 3,
                           seed: int = 42) -> DataFrame:
    """``min(k, N)`` distinct points of a segment as starting centres: ``(cluster_id, point_id, centre)``."""
    if k < 1:
        raise ValueError("k must be >= 1")
    pts = current_points(segment_points(spark, base, segment, dedupe=False))
    ranked = pts.withColumn("_h", hash52(seed, STREAM_INIT, F.col("point_id")))
    top = top_k_per_group(ranked, ["segment"], ["_h", "point_id"], k, rank_col="_rank", salt_key=F.col("point_id"))
    return top.select(
        (F.col("_rank") - 1).cast("int").alias("cluster_id"), F.col("point_id"), F.col("features").alias("centre")
    )


def _labelled_by_start(spark: SparkSession, base: str, segment: str | None) -> tuple[DataFrame, DataFrame]:
    centres = start_centres(spark, base)
    pts = segment_points(spark, base, segment, dedupe=False)
    per_seg = centres.groupBy("segment").agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "centre"))).alias("centres")
    )
    if segment is not None:
        per_seg = per_seg.where(F.col("segment") == F.lit(segment))
    return kmeans.assign(pts, per_seg, ["segment"]), centres


def assign_nearest_centre(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT) -> DataFrame:
    """Each valid point of a segment with its nearest given centre: ``(point_id, observed_at, cluster_id, distance)``."""
    labelled, _ = _labelled_by_start(spark, base, segment)
    return labelled.select("point_id", "observed_at", "cluster_id", F.sqrt("sq_distance").alias("distance"))


DEFAULT_VECTOR = (1.0, -1.0, 0.5)


def distance_to_vector(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT,
                       vector=DEFAULT_VECTOR) -> DataFrame:
    """Euclidean distance of every valid point of a segment to a given vector.

    Rows whose features are null, non-finite or not as wide as ``vector`` are
    left out rather than truncated: ``(point_id, observed_at, distance)``.
    """
    v = [float(x) for x in vector]
    fp = read_table(spark, base, "feature_points").where(F.col("segment") == F.lit(segment))
    return fp.where(finite_vector("features", len(v))).select(
        "point_id", "observed_at", distance_to("features", v).alias("distance"))


def update_centres(spark: SparkSession, base: str) -> DataFrame:
    """One update step from the given centres, every segment: ``(segment, cluster_id, size, centre)``."""
    labelled, centres = _labelled_by_start(spark, base, None)
    wmax = centres.agg(F.max(F.size("centre"))).first()[0] or 0
    widths = bounded_broadcast(centre_widths(centres))
    sums = labelled.groupBy("segment", "cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.array(*sum_elements("features", wmax)).alias("total")
    )
    return sums.join(widths, "segment").select(
        "segment", "cluster_id", F.col("size").cast("long"),
        F.transform(F.slice("total", 1, F.col("width")), lambda v: v / F.col("size")).alias("centre"),
    )


def vector_sum_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Element-wise sum of every segment's valid vectors: ``(segment, points, total)``."""
    centres = start_centres(spark, base)
    pts = valid_points(read_table(spark, base, "feature_points"), centres)
    wmax = centres.agg(F.max(F.size("centre"))).first()[0] or 0
    widths = bounded_broadcast(centre_widths(centres))
    sums = pts.groupBy("segment").agg(
        F.count(F.lit(1)).alias("points"), F.array(*sum_elements("features", wmax)).alias("total")
    )
    return sums.join(widths, "segment").select(
        "segment", F.col("points").cast("long"), F.slice("total", 1, F.col("width")).alias("total")
    )


def cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per given centre: ``size``, ``share`` of its segment's points, mean and worst distance."""
    labelled, centres = _labelled_by_start(spark, base, None)
    labelled = labelled.withColumn("distance", F.sqrt("sq_distance"))
    per = labelled.groupBy("segment", "cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance")
    )
    totals = labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("seg_points"))
    out = centres.select("segment", "cluster_id").join(per, ["segment", "cluster_id"], "left").join(totals, "segment", "left")
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    return out.select(
        "segment", "cluster_id", size.alias("size"),
        F.when(F.col("seg_points") > 0, size / F.col("seg_points")).alias("share"),
        "mean_distance", "max_distance",
    )


def _given_runs(spark: SparkSession, base: str, segment: str | None, dedupe: bool, rounds: int):
    centres = start_centres(spark, base)
    pts = segment_points(spark, base, segment, dedupe)
    start = centres_by_segment(centres, segment)
    return pts, kmeans.fit(pts, ["segment"], start, rounds)


def kmeans_round_trace(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT, rounds: int = 5) -> DataFrame:
    """Centres, sizes and error after every round from a segment's given centres.

    ``sse`` is the round's total squared distance of all points to the centres
    they were assigned to, before the move.
    """
    _, results = _given_runs(spark, base, segment, False, rounds)
    rows = [(it, cid, j, v, size, sse) for _, it, cid, j, v, size, sse in kmeans.trace_rows(results)]
    schema = "iteration int, cluster_id int, feature int, value double, size long, sse double"
    return spark.createDataFrame(rows, schema)


def kmeans_per_segment(spark: SparkSession, base: str, rounds: int = 5) -> DataFrame:
    """k-means of every segment from its given centres: ``(segment, cluster_id, size, centre, sse)``."""
    pts, results = _given_runs(spark, base, None, False, rounds)
    labelled = kmeans.final_labels(pts, ["segment"], results)
    summary = kmeans.final_summary(labelled, ["segment"])
    centres = _final_centres_frame(spark, "segment", T.StringType(), results)
    return summary.join(centres, ["segment", "cluster_id"]).select(
        "segment", F.col("cluster_id").cast("int"), F.col("size").cast("long"), "centre", F.col("sse").cast("double")
    )


def _final_centres_frame(spark: SparkSession, key: str, key_type: T.DataType, results: dict) -> DataFrame:
    rows = [(k, int(cid), [float(v) for v in c]) for k, r in results.items() for cid, c in r.centres.items()]
    schema = T.StructType([
        T.StructField(key, key_type), T.StructField("cluster_id", T.IntegerType()),
        T.StructField("centre", T.ArrayType(T.DoubleType())),
    ])
    return spark.createDataFrame(rows, schema)


def flag_outlying_points(spark: SparkSession, base: str, rounds: int = 5, deviations: float = 3.0) -> DataFrame:
    """Measurements that lie unusually far from their cluster's centre, for inspection.

    Every segment's distinct measurements are clustered from its given centres. A
    measurement is listed if its distance exceeds the cluster's mean distance by
    more than ``deviations`` population deviations; ``score`` says by how many.
    """
    centres = start_centres(spark, base)
    measured = read_table(spark, base, "feature_points").select("point_id", "observed_at", "source", "segment", "features")
    points = valid_points(measured.distinct(), centres)
    results = kmeans.fit(points, ["segment"], centres_by_segment(centres), rounds)
    labelled = kmeans.final_labels(points, ["segment"], results)
    usual = labelled.groupBy("segment", "cluster_id").agg(
        F.avg("distance").alias("mean"), F.stddev_pop("distance").alias("deviation"), F.min("distance").alias("least"),
        F.max("distance").alias("most"))
    far = F.col("distance") > F.col("mean") + deviations * F.col("deviation")
    # Rounding can give equal distances a tiny deviation.
    listed = labelled.join(bounded_broadcast(usual.where("least < most")), ["segment", "cluster_id"]).where(far)
    return listed.select("point_id", "observed_at", "source", "segment", F.col("cluster_id").cast("int"), "distance",
                         ((F.col("distance") - F.col("mean")) / F.col("deviation")).alias("score"))


def cluster_point_table(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT, rounds: int = 5,
                        out: str | None = None) -> DataFrame:
    """Cluster a segment's current points from its given centres and write them labelled.

    Writes ``labelled`` points, ``centres`` with sizes and an ``excluded`` count
    under ``out`` (a fresh folder by default); returns ``(point_id, cluster_id, distance)``.
    """
    out = out or output_dir(spark, "cluster_point_table")
    all_current = current_points(read_table(spark, base, "feature_points")).where(F.col("segment") == F.lit(segment))
    pts, results = _given_runs(spark, base, segment, True, rounds)
    labelled = kmeans.final_labels(pts, ["segment"], results).select("point_id", "cluster_id", "distance")
    labelled.write.parquet(f"{out}/labelled")
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    _final_centres_frame(spark, "segment", T.StringType(), results).join(sizes, "cluster_id", "left") \
        .write.parquet(f"{out}/centres")
    kept = spark.read.parquet(f"{out}/labelled")
    excluded = all_current.count() - kept.count()
    spark.createDataFrame([(int(excluded),)], "excluded long").write.parquet(f"{out}/excluded")
    return kept


def _replicated(pts: DataFrame, name: str, count: int) -> DataFrame:
    """Copies of every point, one per run number ``0..count-1`` (no join)."""
    return pts.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))


def kmeans_best_of_restarts(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT, k: int = 3,
                            rounds: int = 5, restarts: int = 4, seed: int = 42) -> DataFrame:
    """Run k-means from several random starts and keep the lowest final error.

    Returns the kept run's clusters: ``(restart, cluster_id, size, centre, sse)``.
    """
    pts = segment_points(spark, base, segment, dedupe=False).select("point_id", "features")
    runs = _replicated(pts, "restart", restarts)
    pop = runs.groupBy("restart", "point_id").agg(F.max("features").alias("features")).withColumn(
        "_seed", F.concat_ws("/", F.lit(str(seed)), F.col("restart").cast("string"))
    )
    start = kmeans.random_starts(pop, ["restart"], "point_id", k, "_seed")
    results = kmeans.fit(runs, ["restart"], start, rounds)
    labelled = kmeans.final_labels(runs, ["restart"], results)
    summary = kmeans.final_summary(labelled, ["restart"])
    totals = {r["restart"]: float(r["t"]) for r in summary.groupBy("restart").agg(F.sum("sse").alias("t")).collect()}
    best = min(sorted(totals), key=lambda r: (totals[r], r))
    centres = _final_centres_frame(spark, "restart", T.IntegerType(), {best: results[best]})
    return summary.where(F.col("restart") == best).join(centres, ["restart", "cluster_id"]).select(
        F.col("restart").cast("int"), F.col("cluster_id").cast("int"), F.col("size").cast("long"), "centre",
        F.col("sse").cast("double"),
    )


def kmeans_cost_by_k(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT, max_k: int = 6,
                     rounds: int = 5, seed: int = 42) -> DataFrame:
    """Final error for every ``k = 1..max_k``: ``(k, clusters, sse)``, to choose ``k``."""
    pts = segment_points(spark, base, segment, dedupe=False).select("point_id", "features")
    runs = _replicated(pts, "_i", max_k).withColumn("k", (F.col("_i") + 1).cast("int")).drop("_i")
    pop = runs.groupBy("k", "point_id").agg(F.max("features").alias("features"))
    start = kmeans.random_starts(pop, ["k"], "point_id", "k", seed)
    results = kmeans.fit(runs, ["k"], start, rounds)
    labelled = kmeans.final_labels(runs, ["k"], results)
    return kmeans.final_summary(labelled, ["k"]).groupBy("k").agg(
        F.count(F.lit(1)).cast("int").alias("clusters"), F.sum("sse").alias("sse")
    ).select(F.col("k").cast("int"), "clusters", "sse")


def adjusted_rand(shared: DataFrame, by: list[str]) -> DataFrame:
    """Adjusted Rand index of two groupings per ``by``, from the rows ``n`` that clusters ``a`` and ``b`` share.

    It is 1 where both groupings are trivial, so that the index is undefined.
    """
    pairs = lambda n: n * (n - 1) / F.lit(2.0)
    total = lambda *side: shared.groupBy(*by, *side).agg(F.sum("n").cast("double").alias("n")).groupBy(*by)
    both = total("a", "b").agg(F.sum(pairs(F.col("n"))).alias("both"), F.sum("n").alias("rows"))
    of_a = total("a").agg(F.sum(pairs(F.col("n"))).alias("of_a"))
    of_b = total("b").agg(F.sum(pairs(F.col("n"))).alias("of_b"))
    expected = F.try_divide(F.col("of_a") * F.col("of_b"), pairs(F.col("rows")))
    index = F.try_divide(F.col("both") - expected, (F.col("of_a") + F.col("of_b")) / 2 - expected)
    return both.join(of_a, by).join(of_b, by).select(*by, F.coalesce(index, F.lit(1.0)).alias("agreement"))


def cluster_stability(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT, max_k: int = 8, restarts: int = 5,
                      rounds: int = 5, seed: int = 42) -> DataFrame:
    """How far k-means restarts agree for each ``k``: ``(k, restart_a, restart_b, agreement)``.

    A ``k`` that suits the data leads most random starts to the same clusters. Every
    restart draws its own distinct rows; agreement is the adjusted Rand index.
    """
    pts = segment_points(spark, base, segment, dedupe=False).select("features")
    pts = reliable_checkpoint(pts.withColumn("row", F.monotonically_increasing_id()))
    runs = _replicated(_replicated(pts, "restart", restarts), "more", max_k - 1).select(
        "row", "features", (F.col("more") + 2).cast("int").alias("k"), "restart")
    drawn = runs.withColumn("_seed", F.concat_ws("/", F.lit(str(seed)), "k", "restart"))
    start = kmeans.random_starts(drawn.withColumn("_size", F.col("k")), ["k", "restart"], "row", "_size", "_seed")
    results = kmeans.fit(runs, ["k", "restart"], start, rounds)
    labels = kmeans.final_labels(runs, ["k", "restart"], results).groupBy("row", "k").agg(
        F.array_sort(F.collect_list(F.struct("restart", "cluster_id"))).alias("labels"))
    one = labels.select("k", "labels", F.explode("labels").alias("one"))
    two = one.select("k", "one", F.explode("labels").alias("two")).where("one.restart < two.restart")
    shared = two.groupBy("k", F.col("one.restart").alias("restart_a"), F.col("two.restart").alias("restart_b"),
                         F.col("one.cluster_id").alias("a"), F.col("two.cluster_id").alias("b")).agg(F.count("*").alias("n"))
    return adjusted_rand(reliable_checkpoint(shared), ["k", "restart_a", "restart_b"])


def run_cluster_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate and run every requested clustering run; write and return final centres per run.

    A run is valid when ``k >= 1``, ``rounds >= 1`` and ``init`` (trimmed, any
    case) is ``given`` or ``random``. Rejected runs give one row with status
    ``rejected``. Results are stored keyed by ``run_id`` under ``out``, so a
    rerun replaces that run's earlier results for readers.
    """
    out = out or output_dir(spark, "cluster_requests")
    reqs = read_table(spark, base, "cluster_runs").withColumn("init_kind", F.lower(F.trim("init")))
    valid = (F.col("k") >= 1) & (F.col("rounds") >= 1) & F.col("init_kind").isin("given", "random")
    req_rows = reqs.select("run_id", "segment", "k", "rounds", "random_state", "init_kind", valid.alias("ok")).collect()
    accepted = [r for r in req_rows if r["ok"]]
    centres = start_centres(spark, base)
    given = centres_by_segment(centres)
    pts = segment_points(spark, base, None, dedupe=True).select("segment", "point_id", "features")
    run_tbl = spark.createDataFrame(
        [(int(r["run_id"]), r["segment"], int(r["k"]), int(r["random_state"]), r["init_kind"]) for r in accepted],
        "run_id long, segment string, k int, random_state long, init_kind string",
    )
    runs_pts = pts.join(bounded_broadcast(run_tbl), "segment")
    start: dict = {}
    for r in accepted:
        if r["init_kind"] == "given" and r["segment"] in given:
            start[int(r["run_id"])] = given[r["segment"]]
    rnd = runs_pts.where(F.col("init_kind") == "random")
    start.update(kmeans.random_starts(rnd, ["run_id"], "point_id", "k", "random_state"))
    rounds = {int(r["run_id"]): int(r["rounds"]) for r in accepted}
    results = kmeans.fit(runs_pts, ["run_id"], start, {k: rounds[k] for k in start})
    labelled = kmeans.final_labels(runs_pts, ["run_id"], results)
    final_sizes = {(int(r["run_id"]), int(r["cluster_id"])): int(r["size"])
                   for r in kmeans.final_summary(labelled, ["run_id"]).collect()}
    rows = []
    for r in req_rows:
        rid = int(r["run_id"])
        res = results.get(rid)
        if not r["ok"]:
            rows.append((rid, "rejected", None, None, None))
        elif res is None or not res.centres:
            rows.append((rid, "ok", None, None, None))
        else:
            for cid in sorted(res.centres):
                rows.append((rid, "ok", cid, final_sizes.get((rid, cid), 0), res.centres[cid]))
    schema = "run_id long, status string, cluster_id int, size long, centre array<double>"
    df = spark.createDataFrame(rows, schema)
    PartitionedTable(spark, f"{out}/centres", "run_id").merge(df, lambda _state, arrivals: arrivals)
    return df


def track_monthly_centres(spark: SparkSession, base: str, rounds: int = 5, out: str | None = None) -> DataFrame:
    """Cluster every segment month by month, each time from the centres of the months before.

    ``moved`` is how far a centre ends from where it began that month. A centre that loses
    all its measurements is missing for the rest of the month and returns in the next one
    at its last known place. Measurements are written by month under ``out``, so that a
    month reads only its own.
    """
    out = out or output_dir(spark, "monthly_points")
    given = start_centres(spark, base)
    measured = read_table(spark, base, "feature_points").distinct()
    month = F.trunc(utc_date("observed_at"), "month").alias("month")
    valid_points(measured, given).select("segment", "features", month).write.partitionBy("month").parquet(f"{out}/points")
    points = spark.read.schema("segment string, features array<double>, month date").parquet(f"{out}/points")

    latest, rows = centres_by_segment(given), []
    segments = points.select("month", "segment").distinct().collect()  # one row for each segment and month
    for now in sorted({r["month"] for r in segments}):
        start = {r["segment"]: dict(latest[r["segment"]]) for r in segments if r["month"] == now}
        for segment, result in kmeans.fit(points.where(F.col("month") == F.lit(now)), ["segment"], start, rounds).items():
            for cluster_id, centre in result.centres.items():
                moved = math.dist(centre, start[segment][cluster_id])
                rows.append((segment, now, cluster_id, int(result.sizes[cluster_id]), [float(v) for v in centre], moved))
            latest[segment].update(result.centres)
    return spark.createDataFrame(rows, "segment string, month date, cluster_id int, size long, centre array<double>, moved double")
