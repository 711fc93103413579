"""Structured Streaming jobs over arriving examples and measured points.

Every job reads a table's files as a file stream (``readStream`` with a file
name pattern, at most ``max_files`` new files per micro-batch), runs with an
``availableNow`` trigger and a checkpoint, and returns its final result table.
Stateless jobs append to a Parquet sink, which the checkpoint makes exactly
once across restarts. Stateful jobs merge every micro-batch into a versioned
:class:`~sparkfit.sources.keyed_table.KeyedTable` keyed by the batch epoch, so a
replayed batch is applied exactly once.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.vectors import dot, finite_vector, with_intercept
from sparkfit.operators import kmeans
from sparkfit.operators.cleaning import clean_condition, latest_versions, rejection_reason, with_spec
from sparkfit.operators.regression import Stats, design_columns, stat_aggregates
from sparkfit.plans.clustering import DEFAULT_SEGMENT, centre_widths, centres_by_segment, start_centres
from sparkfit.plans.examples import utc_date
from sparkfit.plans.regression import valid_models
from sparkfit.session import bounded_broadcast, output_dir, read_table
from sparkfit.sources.keyed_table import KeyedTable, PartitionedTable

DAY_MICROS = 86_400_000_000
STREAM_DATASET = "tide_wear"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The files of table ``name`` in ``folder`` as a stream.

    The table is ``name.parquet`` and every ``name-<number>.parquet`` that lands beside it, each
    a single file or a folder of part files.
    """
    files = f"{folder.rstrip('/')}/{name}{{,-[0-9]*}}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(files)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def once_per_batch(fn):
    """Wrap a ``foreachBatch`` function so that the micro-batch is computed once.

    The functions read their batch several times (touched keys, merge, side
    tables); persisting it keeps the source read and any stateful aggregation
    from running again for each use.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, epoch)
        finally:
            batch.unpersist()

    return run


def _on_time(df: DataFrame, limit_micros: int = DAY_MICROS) -> DataFrame:
    """Rows with an event time that arrived at most ``limit_micros`` after it."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    return df.where(F.col("event_time").isNotNull() & (lag <= F.lit(limit_micros)))


def current_models(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, the latest-trained valid stored model (ties to the larger ``model_id``)."""
    specs = read_table(spark, base, "dataset_specs")
    models = valid_models(read_table(spark, base, "model_weights"), specs).where("valid")
    best = models.groupBy("dataset").agg(F.max(F.struct("trained_at", "model_id", "weights")).alias("_m"))
    return best.select("dataset", F.col("_m.model_id").alias("model_id"), F.col("_m.weights").alias("weights"))


def _clean_scored(stream: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    specs = read_table(spark, base, "dataset_specs")
    rows = with_spec(stream, specs).where(clean_condition())
    scored = rows.join(bounded_broadcast(current_models(spark, base)), "dataset")
    pred = dot(with_intercept("features"), "weights")
    return scored.withColumn("prediction", pred).withColumn("residual", F.col("prediction") - F.col("target"))


# ---------------------------------------------------------------------------
# Stateless streams.


def stream_assign_points(spark: SparkSession, base: str, source: str | None = None, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Label every arriving valid point with its segment's nearest given centre."""
    out = out or output_dir(spark, "stream_assign")
    centres = start_centres(spark, base)
    widths = bounded_broadcast(centre_widths(centres))
    per_seg = centres.groupBy("segment").agg(F.array_sort(F.collect_list(F.struct("cluster_id", "centre"))).alias("centres"))
    pts = table_stream(spark, source or base, "feature_points", max_files)
    pts = pts.join(widths, "segment").where(finite_vector("features", F.col("width")))
    labelled = kmeans.assign(pts, per_seg, ["segment"]).select(
        "point_id", "observed_at", "segment", "cluster_id", F.sqrt("sq_distance").alias("distance"))
    _run(labelled.writeStream.format("parquet").option("path", f"{out}/labelled").outputMode("append"), f"{out}/_checkpoint")
    return spark.read.schema(labelled.schema).parquet(f"{out}/labelled")


def stream_score_examples(spark: SparkSession, base: str, source: str | None = None, out: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Score each arriving clean delivery with its dataset's current stored model; append exactly once."""
    out = out or output_dir(spark, "stream_scores")
    scored = _clean_scored(table_stream(spark, source or base, "examples", max_files), spark, base).select(
        "example_id", "ingested_at", "model_id", "prediction", "residual")
    _run(scored.writeStream.format("parquet").option("path", f"{out}/scores").outputMode("append"), f"{out}/_checkpoint")
    return spark.read.schema(scored.schema).parquet(f"{out}/scores")


# ---------------------------------------------------------------------------
# Stateful streams.


def _sum_by(keys, cols):
    def combine(state, arrivals):
        rows = arrivals if state is None else state.unionByName(arrivals)
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])

    return combine


def stream_dataset_counts(spark: SparkSession, base: str, source: str | None = None, out: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Running deliveries and distinct examples per dataset and UTC event day, dropping rows over a day late.

    The state is one row per ``(dataset, event_day, example_id)`` with its
    delivery count, merged once per micro-batch epoch. It is partitioned by
    event day, and accepted rows are at most a day late, so a micro-batch
    rewrites only the few days it touches.
    """
    out = out or output_dir(spark, "stream_counts")
    table = PartitionedTable(spark, f"{out}/state", "event_day")
    keys = ["dataset", "event_day", "example_id"]

    def merge(batch: DataFrame, epoch: int) -> None:
        per = _on_time(batch).select("dataset", utc_date("event_time").alias("event_day"), "example_id") \
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("deliveries"))
        table.merge(per, _sum_by(keys, ["deliveries"]), epoch)

    _run(table_stream(spark, source or base, "examples", max_files).writeStream.foreachBatch(once_per_batch(merge)), f"{out}/_checkpoint")
    state = table.read()
    return state.groupBy("dataset", "event_day").agg(
        F.sum("deliveries").cast("long").alias("deliveries"), F.count(F.lit(1)).alias("distinct_examples"))


def stream_hourly_cost(spark: SparkSession, base: str, source: str | None = None, out: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Model cost per dataset and event-time hour, accepting rows at most one day late.

    Every micro-batch adds its sums to a result table partitioned by window day,
    so a batch rewrites only the days it touches, and an event time far in the
    future has no effect on other windows. A row is accepted only within a
    day of its event time, so a window is final once deliveries a day past its
    end have arrived: the commit keeps that arrival frontier, and each window is
    appended once to ``closed`` when the frontier first passes it.
    """
    out = out or output_dir(spark, "stream_hourly")
    rows = _on_time(_clean_scored(table_stream(spark, source or base, "examples", max_files), spark, base))
    table = PartitionedTable(spark, f"{out}/state", "window_day")
    window_keys = ["dataset", "window_start", "window_end", "window_day"]

    def add(state, arrivals):
        rows = arrivals if state is None else state.select(*arrivals.columns).unionByName(arrivals)
        return rows.groupBy(*window_keys).agg(
            F.sum("n").alias("n"), F.sum("sse").alias("sse"), F.max("last_arrival").alias("last_arrival"))

    def merge(batch: DataFrame, epoch: int) -> None:
        cur = table.current()
        if cur is not None and cur["epoch"] is not None and epoch <= cur["epoch"]:
            return
        hour = F.window("event_time", "1 hour")
        upd = batch.groupBy("dataset", hour.alias("w")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("residual") * F.col("residual")).alias("sse"),
            F.max("ingested_at").alias("last_arrival"),
        ).select("dataset", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 utc_date("w.start").alias("window_day"), "n", "sse", "last_arrival")
        span = upd.agg(F.max("last_arrival").alias("hi"), F.min("window_start").alias("lo")).first()
        if span["hi"] is None:
            return
        old = table.meta().get("frontier")
        old = dt.datetime.fromisoformat(old) if old else None
        new = max(span["hi"], old) if old else span["hi"]
        # Windows closing in this batch end within (old - 1 day, new - 1 day]; read those days
        # (with a day of margin either side) besides the days the batch touches.
        start = (old - dt.timedelta(days=2)) if old else span["lo"] - dt.timedelta(days=1)
        days = [(start + dt.timedelta(days=i)).date().isoformat() for i in range((new - start).days + 2)]
        window = add(table.read_parts(days), upd.where(F.col("window_day").cast("string").isin(days)))
        final_by = F.col("window_end") + F.expr("INTERVAL 1 DAY")
        closing = window.where((final_by <= F.lit(new)) & ((final_by > F.lit(old)) if old else F.lit(True)))
        table.merge(upd, add, epoch, extras={"closed": closing.select("dataset", "window_start", "n", "sse")},
                    meta={"frontier": new.isoformat()})

    _run(rows.writeStream.foreachBatch(once_per_batch(merge)), f"{out}/_checkpoint")
    return table.read().select(
        "dataset", "window_start", F.col("n").cast("long"), (F.col("sse") / (F.lit(2.0) * F.col("n"))).alias("cost"))


def stream_upsert_examples(spark: SparkSession, base: str, source: str | None = None, out: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Keep a clean keyed examples table current from the delivery stream.

    The state holds every example's current version, clean or not, so a later
    non-clean version removes an example and the result does not depend on
    micro-batch boundaries. Rejected versions of each batch are committed with
    it as a quarantine side table.
    """
    out = out or output_dir(spark, "stream_upsert")
    specs = read_table(spark, base, "dataset_specs")
    table = KeyedTable(spark, f"{out}/state")

    def combine(state, arrivals):
        return latest_versions(arrivals if state is None else state.unionByName(arrivals))

    def merge(batch: DataFrame, epoch: int) -> None:
        rejected = with_spec(batch, specs).withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
        table.merge(batch, combine, epoch,
                    extras={"quarantine": rejected.select("example_id", "ingested_at", "batch_id", "reason")})

    _run(table_stream(spark, source or base, "examples", max_files).writeStream.foreachBatch(once_per_batch(merge)), f"{out}/_checkpoint")
    current = with_spec(table.read(), specs).where(clean_condition())
    return current.select("example_id", "dataset", "ingested_at", "target", "features")


def online_sgd_stream(spark: SparkSession, base: str, dataset: str = STREAM_DATASET, rate: float = 0.1,
                      momentum: float = 0.9, source: str | None = None, out: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Update a dataset's linear model by one SGD step per arriving loader batch.

    Each micro-batch is split by ``batch_id`` (one loader batch per arrival
    hour); one aggregation returns every loader batch's least-squares
    statistics, and the steps ``w <- w - rate * mean gradient + momentum * (w -
    previous w)`` run in arrival order on the driver. The model history is
    merged per epoch, so restarts neither lose nor repeat a step.
    """
    out = out or output_dir(spark, "online_sgd")
    specs = read_table(spark, base, "dataset_specs")
    width = int(specs.where(F.col("dataset") == dataset).first()["n_features"]) + 1
    table = KeyedTable(spark, f"{out}/history")
    x = design_columns("features", width)
    schema = T.StructType([
        T.StructField("step", T.LongType()), T.StructField("batch_id", T.LongType()), T.StructField("n", T.LongType()),
        T.StructField("batch_cost", T.DoubleType()), T.StructField("weights", T.ArrayType(T.DoubleType())),
    ])

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = with_spec(batch.where(F.col("dataset") == dataset), specs).where(clean_condition())
        stats = rows.groupBy("batch_id").agg(*stat_aggregates(x, F.col("target"))).orderBy("batch_id").collect()
        hist = table.read()
        past = [] if hist is None else hist.orderBy(F.desc("step")).limit(2).collect()[::-1]
        w = np.array(past[-1]["weights"]) if past else np.zeros(width)
        prev = np.array(past[-2]["weights"]) if len(past) > 1 else w.copy()
        step = int(past[-1]["step"]) if past else 0
        new = []
        for r in stats:
            st = Stats(r.asDict(), width)
            cost = st.cost(w)
            g = st.gradient(w) / st.n
            w, prev = w - rate * g + momentum * (w - prev), w
            step += 1
            new.append((step, int(r["batch_id"]), int(st.n), float(cost), [float(v) for v in w]))
        arrivals = spark.createDataFrame(new, schema)
        table.merge(arrivals, lambda s, a: a if s is None else s.unionByName(a), epoch)

    _run(table_stream(spark, source or base, "examples", max_files).writeStream.foreachBatch(once_per_batch(merge)), f"{out}/_checkpoint")
    return table.read()


def streaming_kmeans(spark: SparkSession, base: str, segment: str = DEFAULT_SEGMENT, decay: float = 0.5,
                     source: str | None = None, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Move a segment's centres as points arrive, weighting older points down by ``decay`` per week.

    Each arriving week of points (by ``observed_at``) is assigned to the
    current centres; every centre becomes the weighted mean
    ``(decay * n * c + sum) / (decay * n + m)`` of its old position and new
    points. Centres start at the segment's given centres with weight 0.
    """
    out = out or output_dir(spark, "streaming_kmeans")
    centres0 = centres_by_segment(start_centres(spark, base), segment)[segment]
    dim = len(next(iter(centres0.values())))
    table = KeyedTable(spark, f"{out}/centres")
    schema = T.StructType([
        T.StructField("week", T.DateType()), T.StructField("cluster_id", T.IntegerType()),
        T.StructField("centre", T.ArrayType(T.DoubleType())), T.StructField("weight", T.DoubleType()),
    ])

    def merge(batch: DataFrame, epoch: int) -> None:
        pts = batch.where((F.col("segment") == segment) & finite_vector("features", dim)).withColumn(
            "week", F.date_trunc("week", "observed_at").cast("date")).select("week", "features").persist()
        hist = table.read()
        state = {}
        if hist is not None:
            last = hist.agg(F.max("week")).first()[0]
            state = {int(r["cluster_id"]): (list(r["centre"]), float(r["weight"]))
                     for r in hist.where(F.col("week") == F.lit(last)).collect()}
        if not state:
            state = {cid: (c, 0.0) for cid, c in centres0.items()}
        new = []
        for (week,) in pts.select("week").distinct().orderBy("week").collect():
            week_pts = pts.where(F.col("week") == F.lit(week)).withColumn("_run", F.lit(0))
            sums = kmeans.round_sums(week_pts, ["_run"], {0: {k: v[0] for k, v in state.items()}})
            got = {int(r["cluster_id"]): r for r in sums}
            for cid, (c, n) in list(state.items()):
                m = int(got[cid]["size"]) if cid in got else 0
                total = np.array(got[cid]["total"][:dim], float) if cid in got else np.zeros(dim)
                wn = decay * n
                centre = (wn * np.array(c) + total) / (wn + m) if wn + m > 0 else np.array(c)
                state[cid] = ([float(v) for v in centre], wn + m)
                new.append((week, cid, state[cid][0], state[cid][1]))
        pts.unpersist()
        arrivals = spark.createDataFrame(new, schema)
        table.merge(arrivals, lambda s, a: a if s is None else s.unionByName(a), epoch)

    _run(table_stream(spark, source or base, "feature_points", max_files).writeStream.foreachBatch(once_per_batch(merge)),
         f"{out}/_checkpoint")
    return table.read()
