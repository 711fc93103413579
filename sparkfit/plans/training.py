"""Training jobs: fits, comparisons, searches, requests, resumption and histories.

All built-in jobs use the least-squares engine of
:mod:`sparkfit.operators.training`: batch statistics for every step of every
run come out of a few Spark jobs, and the recurrences run on the driver over
``d``-sized model state. Jobs with caller-defined cost or gradient run one
Spark aggregation per step.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.vectors import dot, with_intercept
from sparkfit.operators.blocks import pack_blocks, pack_sorted_blocks
from sparkfit.operators.cleaning import clean_examples
from sparkfit.operators.indexing import sort_into_partitions, zip_with_index
from sparkfit.operators.training import (
    ACCUMULATORS, GRADIENT_MODES, HISTORY_SCHEMA, Batch, Entry, Run, Settings, full_cost, history_frame, history_rows, train_loop,
    train_runs,
)
from sparkfit.plans.examples import clean, examples_and_specs, feature_scales, standardized
from sparkfit.plans.regression import check_weights, declared_width
from sparkfit.functions.rng import STREAM_SPLIT, hash52
from sparkfit.operators.regression import least_squares
from sparkfit.session import bounded_broadcast, output_dir, read_table, reliable_checkpoint
from sparkfit.sources.keyed_table import PartitionedTable

TRAIN_DATASET = "tide_wear"
GRID_OPTIMIZERS = ("sgd", "adagrad")
GRID_RATES = (0.01, 0.1, 1.0)
GRID_MOMENTA = (0.0, 0.9)


# ---------------------------------------------------------------------------
# Shared pieces.


def _blocked_one(spark: SparkSession, base: str, dataset: str, block_size: int) -> tuple[DataFrame, int]:
    width = declared_width(spark, base, dataset) + 1
    rows = clean(spark, base, dataset).select("example_id", "target", "features").withColumn("_data", F.lit(0))
    return pack_blocks(rows, "example_id", block_size, by=["_data"]), width


def _train_one(spark: SparkSession, base: str, dataset: str, settings: Settings) -> Run:
    blk, width = _blocked_one(spark, base, dataset, settings.block_size)
    run = Run(0, settings, width)
    train_runs(blk, [run], "_data")
    return run


def replace_runs(df: DataFrame, path: str, runs: Sequence[int] = ()) -> PartitionedTable:
    """Store ``df`` in a run-keyed table at ``path``; the runs it holds replace their earlier rows.

    Runs named in ``runs`` are replaced even where ``df`` has no row for them.
    Earlier versions are kept, never deleted: readers see each run's latest.
    """
    table = PartitionedTable(df.sparkSession, path, "run_id")
    table.merge(df, lambda _state, arrivals: arrivals, empty=runs)
    return table


def write_history(history: DataFrame, weights: Sequence[float], out: str) -> None:
    """Write a history table and its final weights as the model."""
    history.write.parquet(f"{out}/history")
    history.sparkSession.createDataFrame([([float(w) for w in weights],)], "weights array<double>") \
        .write.parquet(f"{out}/model")


def _fit(spark: SparkSession, base: str, dataset: str, settings: Settings, out: str | None) -> DataFrame:
    run = _train_one(spark, base, dataset, settings)
    out = out or output_dir(spark, f"fit-{settings.optimizer}")
    write_history(history_frame(spark, run.history), run.history[-1].weights, out)
    return spark.read.parquet(f"{out}/history").select(*HISTORY_SCHEMA.fieldNames())


def fit_regression_sgd(spark: SparkSession, base: str, dataset: str = TRAIN_DATASET, steps: int = 199,
                       rate: float = 0.1, momentum: float = 0.9, fraction: float = 0.1, block_size: int = 10,
                       seed: int = 123, gradient_mode: str = "mean", out: str | None = None) -> DataFrame:
    """Train a dataset's linear model by mini-batch SGD with momentum; write and return the history."""
    s = Settings("sgd", steps, rate, momentum, fraction, block_size, seed, gradient_mode)
    return _fit(spark, base, dataset, s, out)


def fit_regression_adagrad(spark: SparkSession, base: str, dataset: str = TRAIN_DATASET, steps: int = 199,
                           rate: float = 0.1, momentum: float = 0.9, fraction: float = 0.1, block_size: int = 10,
                           seed: int = 123, gradient_mode: str = "sum", accumulator: str = "gradient",
                           out: str | None = None) -> DataFrame:
    """Train a dataset's linear model by mini-batch Adagrad with momentum; write and return the history."""
    s = Settings("adagrad", steps, rate, momentum, fraction, block_size, seed, gradient_mode, accumulator)
    return _fit(spark, base, dataset, s, out)


def compare_optimizer_curves(spark: SparkSession, base: str, dataset: str = TRAIN_DATASET, steps: int = 199,
                             rate: float = 0.1, momentum: float = 0.9, fraction: float = 0.1, block_size: int = 10,
                             seed: int = 123, out: str | None = None) -> DataFrame:
    """SGD and Adagrad on one cached input with the same batches: cost curves from entry 3, and final weights.

    A curve that diverges is part of the comparison: its costs become infinite, and the other one stays usable.
    """
    blk, width = _blocked_one(spark, base, dataset, block_size)
    runs = [
        Run(0, Settings("sgd", steps, rate, momentum, fraction, block_size, seed, "mean"), width, keep_diverged=True),
        Run(0, Settings("adagrad", steps, rate, momentum, fraction, block_size, seed, "sum", "gradient"), width,
            keep_diverged=True),
    ]
    train_runs(blk, runs, "_data")
    rows = []
    for name, run in zip(("sgd", "adagrad"), runs):
        final = [float(v) for v in run.history[-1].weights]
        for i, e in enumerate(run.history):
            if i >= 3:
                rows.append((name, i, float(e.batch_cost), [float(v) for v in e.weights], final))
    schema = "optimizer string, entry int, batch_cost double, weights array<double>, final_weights array<double>"
    out = out or output_dir(spark, "optimizer_curves")
    spark.createDataFrame(rows, schema).write.parquet(f"{out}/curves")
    return spark.read.parquet(f"{out}/curves")


def training_grid_search(spark: SparkSession, base: str, dataset: str = TRAIN_DATASET, steps: int = 50,
                         fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """Train one dataset under every optimizer, rate and momentum; rank by final full-data cost."""
    blk, width = _blocked_one(spark, base, dataset, 10)
    runs = []
    for opt in GRID_OPTIMIZERS:
        for rate in GRID_RATES:
            for mom in GRID_MOMENTA:
                s = Settings(opt, steps, rate, mom, fraction, 10, seed, "mean", "gradient",
                             init_weights=[0.0] * width)
                runs.append(Run(0, s, width))
    train_runs(blk, runs, "_data", raise_errors=False)
    rows = []
    for r in runs:
        cost = None
        if r.error is None:
            cost = r.full.cost(np.asarray(r.history[-1].weights, float))
            cost = cost if math.isfinite(cost) else None
        rows.append((r.settings.optimizer, float(r.settings.rate), float(r.settings.momentum), cost))
    df = spark.createDataFrame(rows, "optimizer string, rate double, momentum double, final_cost double")
    w = Window.orderBy(F.col("final_cost").asc_nulls_last(), "optimizer", "rate", "momentum")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def _standardized_clean(spark: SparkSession, base: str) -> DataFrame:
    ex, specs = examples_and_specs(spark, base)
    # The origin, last among the columns, cannot decide between versions that differ in what is used here.
    cl = clean_examples(ex.drop("origin"), specs)
    scales = bounded_broadcast(reliable_checkpoint(feature_scales(cl)))
    return cl.join(scales, "dataset").select(
        "dataset", "example_id", "target", standardized(cl, scales).alias("features"),
        (F.col("n_features") + 1).alias("width"),
    )


def _cost_of(rows: DataFrame, weights: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    resid = dot(with_intercept("features"), "weights") - F.col("target")
    return rows.join(bounded_broadcast(weights), list(key)).groupBy(*key).agg(
        (F.sum(resid * resid) / (F.lit(2.0) * F.count(F.lit(1)))).alias(name)
    )


def _train_every_dataset(rows: DataFrame, steps: int, seed: int) -> DataFrame:
    """``(dataset, weights)`` after SGD on the mean gradient of every dataset in ``rows``."""
    widths = rows.groupBy("dataset").agg(F.max("width").alias("width")).collect()
    runs = [Run(r["dataset"], Settings("sgd", steps, 0.1, 0.9, 0.1, 10, seed, "mean"), int(r["width"]))
            for r in sorted(widths)]
    train_runs(pack_blocks(rows, "example_id", 10, by=["dataset"]), runs, "dataset", raise_errors=False)
    weights = [(r.key, [float(v) for v in r.history[-1].weights]) for r in runs if r.error is None]
    return rows.sparkSession.createDataFrame(weights, "dataset string, weights array<double>")


def fit_quality_check(spark: SparkSession, base: str, steps: int = 199, seed: int = 123) -> DataFrame:
    """Per dataset: the cost that SGD reaches against the exact least-squares cost, on standardised features."""
    rows = reliable_checkpoint(_standardized_clean(spark, base))
    trained = _train_every_dataset(rows, steps, seed)
    optimal = reliable_checkpoint(least_squares(rows, ["dataset"], "width"))
    tc = _cost_of(rows, trained, ["dataset"], "trained_cost")
    oc = _cost_of(rows, optimal.select("dataset", "weights"), ["dataset"], "optimal_cost")
    out = optimal.select("dataset", "n").join(oc, "dataset").join(tc, "dataset", "left")
    return out.select(
        "dataset", F.col("n").cast("long"), "trained_cost", "optimal_cost",
        F.try_divide("trained_cost", "optimal_cost").alias("ratio"),
    )


def train_standardized_model(spark: SparkSession, base: str, steps: int = 199, seed: int = 123,
                             out: str | None = None) -> DataFrame:
    """Every dataset's linear model, trained on standardised features but stated for raw ones.

    Feature scales from 0.1 to thousands make plain SGD diverge; standardised
    features do not. The weights ``u`` of ``(x - m) / s`` become ``u / s``, and the
    intercept takes up the means, so a model scores raw rows. Writes the models
    under ``out`` and returns ``(dataset, n, weights, cost)``.
    """
    out = out or output_dir(spark, "standardized_models")
    trained = _train_every_dataset(_standardized_clean(spark, base), steps, seed)
    cl = clean(spark, base)
    slopes = F.transform(F.slice("weights", 2, F.size("deviations")), lambda u, i: F.when(
        F.get("deviations", i) == 0, F.lit(0.0)).otherwise(u / F.get("deviations", i)))
    shift = F.aggregate(F.zip_with("slopes", "means", lambda w, m: w * m), F.lit(0.0), lambda a, b: a + b)
    models = trained.join(feature_scales(cl), "dataset").withColumn("slopes", slopes).select(
        "dataset", F.concat(F.array(F.col("weights")[0] - shift), "slopes").alias("weights"))
    models.write.parquet(f"{out}/models")
    models = bounded_broadcast(spark.read.parquet(f"{out}/models"))
    resid = dot(with_intercept("features"), "weights") - F.col("target")
    costs = cl.join(models, "dataset").groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"), (F.sum(resid * resid) / (F.lit(2.0) * F.count(F.lit(1)))).alias("cost"))
    return costs.join(models, "dataset").select("dataset", "n", "weights", "cost")


def training_history_summary(spark: SparkSession, base: str) -> DataFrame:
    """How soon each run of ``run_histories`` nears its final cost, and how steady it ends.

    The latest written row of an entry counts; entries without a cost are left out.
    ``steps_to_final`` is the first step within 1% of the final cost, ``tail_spread``
    the deviation of the last 20 costs; both are null where a cost is not finite.
    """
    rows = read_table(spark, base, "run_histories")
    latest = rows.groupBy("run_id", "entry").agg(
        F.max(F.struct("written_at", "batch_cost", "dataset", "optimizer")).alias("row")
    ).select("run_id", "entry", "row.*").where("batch_cost is not null")
    final = latest.groupBy("run_id").agg(F.max(F.struct("entry", "batch_cost", "dataset", "optimizer")).alias("last"))
    last_entries = Window.partitionBy("run_id").orderBy(F.desc("entry"))
    finite = lambda cost: F.abs(cost) < float("inf")  # NaN counts as larger than infinity
    judged = latest.join(final, "run_id").withColumn("place", F.row_number().over(last_entries))
    final_cost = F.col("last.batch_cost")
    near = finite(final_cost) & (F.abs(F.col("batch_cost") - final_cost) <= 0.01 * F.abs(final_cost))
    tail = F.when(F.col("place") <= 20, F.col("batch_cost"))
    return judged.groupBy("run_id", "last").agg(
        F.min(F.when(near, F.greatest(F.col("entry") - 1, F.lit(0)))).cast("int").alias("steps_to_final"),
        F.every(F.coalesce(finite(tail), F.lit(True))).alias("steady"),
        F.stddev_pop(F.when(finite(tail), tail)).alias("spread"),
    ).select(
        "run_id", "last.dataset", F.lower(F.trim("last.optimizer")).alias("optimizer"), F.col("last.entry").alias("last_entry"),
        final_cost.alias("final_cost"), "steps_to_final", F.when(F.col("steady"), F.col("spread")).alias("tail_spread"),
    )


def kfold_cost(spark: SparkSession, base: str, folds: int = 5, steps: int = 199, seed: int = 42) -> DataFrame:
    """Out-of-sample least-squares cost per dataset by ``folds``-fold cross-validation.

    Features are standardised per dataset; every fold is held out once while
    Adagrad (rate 1, momentum 0.9, fraction 0.1) trains on the others. All
    ``datasets x folds`` trainings share one set of Spark jobs. Returns
    ``(dataset, folds, n, train_cost, test_cost, test_cost_sd)``: mean training
    and held-out costs over the folds, and the spread of the held-out costs.
    """
    if folds < 2:
        raise ValueError("k-fold cross-validation needs at least 2 folds")
    rows = _standardized_clean(spark, base).withColumn("_h", hash52(seed, STREAM_SPLIT, F.col("example_id")))
    ranked = zip_with_index(rows, ["_h", "example_id"], "_r", by=["dataset"])
    rows = ranked.withColumn("fold", (F.col("_r") % folds).cast("int")).drop("_h", "_r")
    # Sorted once: the training rows of every fold are the same rows without those held out.
    rows = sort_into_partitions(rows, ["dataset", "example_id"])
    widths = {r["dataset"]: int(r["width"]) for r in rows.groupBy("dataset").agg(F.max("width").alias("width")).collect()}
    blk = functools.reduce(DataFrame.unionByName, [
        pack_sorted_blocks(rows.where(F.col("fold") != k), 10, by=["dataset"]).withColumn(
            "_run", F.concat_ws("#", "dataset", F.lit(str(k))))
        for k in range(folds)])
    runs = [Run(f"{ds}#{k}", Settings("adagrad", steps, 1.0, 0.9, 0.1, 10, seed, "sum", "gradient"), w)
            for ds, w in sorted(widths.items()) for k in range(folds)]
    train_runs(blk, runs, "_run", raise_errors=False)
    models = spark.createDataFrame(
        [(r.key.rsplit("#", 1)[0], int(r.key.rsplit("#", 1)[1]), [float(v) for v in r.history[-1].weights],
          float(full_cost(r, r.history[-1].weights)))
         for r in runs if r.error is None],
        "dataset string, fold int, weights array<double>, train_cost double",
    )
    test = _cost_of(rows, models.select("dataset", "fold", "weights"), ["dataset", "fold"], "test_cost")
    per = test.join(models.select("dataset", "fold", "train_cost"), ["dataset", "fold"])
    sizes = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("int").alias("folds"), F.avg("train_cost").alias("train_cost"),
        F.avg("test_cost").alias("test_cost"), F.stddev_samp("test_cost").alias("test_cost_sd"),
    ).join(sizes, "dataset").select("dataset", "folds", "n", "train_cost", "test_cost", "test_cost_sd")


# ---------------------------------------------------------------------------
# Requested runs.


def _settings_of(row) -> Settings:
    """The settings of a request; SGD has no accumulator, so it ignores what the request says there."""
    adagrad = (row["optimizer"] or "").strip().lower() == "adagrad"
    return Settings(
        optimizer=row["optimizer"], steps=row["steps"], rate=row["learning_rate"], momentum=row["momentum"],
        fraction=row["batch_fraction"], block_size=row["block_size"], seed=row["random_state"],
        gradient_mode=row["gradient_mode"], accumulator=row["accumulator"] if adagrad else None,
        init_weights=list(row["init_weights"]) if row["init_weights"] is not None else None,
    ).normalised()


def request_problem(row, widths: dict, has_rows: set) -> str | None:
    """The first failed check of a training request, or None when it is valid."""
    s = _settings_of(row)
    if s.optimizer not in ("sgd", "adagrad"):
        return "optimizer"
    if s.fraction is None or not (0.0 < s.fraction <= 1.0):
        return "batch_fraction"
    if s.steps is None or s.steps < 1:
        return "steps"
    if s.block_size is None or s.block_size < 1:
        return "block_size"
    if row["dataset"] not in widths:
        return "dataset"
    w = s.init_weights
    if w is not None and (len(w) != widths[row["dataset"]] + 1 or not all(v is not None and math.isfinite(v) for v in w)):
        return "init_weights"
    if row["gradient_mode"] not in GRADIENT_MODES:
        return "gradient_mode"
    if row["dataset"] not in has_rows:
        return "no_clean_rows"
    if s.accumulator not in ACCUMULATORS:
        return "accumulator"
    return None


def run_training_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate and train every requested run; write one history table per run and a final model each.

    Histories and models are stored keyed by ``run_id``, so rerunning a request
    replaces only its own rows. A run whose weights stop
    being finite is reported as rejected with reason ``diverged``.
    """
    out = out or output_dir(spark, "training_requests")
    reqs = read_table(spark, base, "train_runs").collect()
    specs = {r["dataset"]: int(r["n_features"]) for r in read_table(spark, base, "dataset_specs").collect()}
    cl = clean(spark, base)
    has_rows = {r["dataset"] for r in cl.select("dataset").distinct().collect()}
    problems = {int(r["run_id"]): request_problem(r, specs, has_rows) for r in reqs}
    valid = [r for r in reqs if problems[int(r["run_id"])] is None]
    run_tbl = spark.createDataFrame([(int(r["run_id"]), r["dataset"], int(r["block_size"])) for r in valid],
                                    "run_id long, dataset string, block_size int")
    rows = cl.select("dataset", "example_id", "target", "features").join(bounded_broadcast(run_tbl), "dataset")
    blk = pack_blocks(rows, "example_id", "block_size", by=["run_id"])
    runs = [Run(int(r["run_id"]), _settings_of(r), specs[r["dataset"]] + 1) for r in valid]
    train_runs(blk, runs, "run_id", raise_errors=False)
    by_id = {r.key: r for r in runs}
    result, hist = [], []
    for r in reqs:
        rid = int(r["run_id"])
        run = by_id.get(rid)
        if problems[rid] is not None:
            result.append((rid, "rejected", problems[rid], None, None))
        elif run.error is not None:
            result.append((rid, "rejected", "diverged", None, None))
        else:
            w = [float(v) for v in run.history[-1].weights]
            result.append((rid, "ok", None, w, float(full_cost(run, w))))
            hist += [(rid, *h) for h in history_rows(run.history)]
    hist_schema = T.StructType([T.StructField("run_id", T.LongType()), *HISTORY_SCHEMA.fields])
    replace_runs(spark.createDataFrame(hist, hist_schema), f"{out}/history", list(problems))
    df = spark.createDataFrame(result, "run_id long, status string, reason string, final_weights array<double>, final_cost double")
    replace_runs(df, f"{out}/models")
    return df


def _request(spark: SparkSession, base: str, run_id: int):
    row = read_table(spark, base, "train_runs").where(F.col("run_id") == F.lit(run_id)).first()
    if row is None:
        raise ValueError(f"no training request {run_id}")
    return row


def train_from_given_weights(spark: SparkSession, base: str, run_id: int = 10011) -> DataFrame:
    """Train a requested run from its own ``init_weights``: ``(entry, batch_cost, weights)``."""
    row = _request(spark, base, run_id)
    width = declared_width(spark, base, row["dataset"])
    s = _settings_of(row)
    s.init_weights = check_weights(row["init_weights"], width, "init_weights")
    run = _train_one(spark, base, row["dataset"], s)
    return history_frame(spark, run.history).select("entry", "batch_cost", "weights")


# ---------------------------------------------------------------------------
# Checkpointed histories.


def complete_prefix(ckpt: DataFrame) -> DataFrame:
    """Per run: ``last_entry = c`` of the complete prefix 0..c, its row, and ``torn``.

    An entry is complete when it has a row with non-null weights (the latest
    such row counts); a missing or torn entry ends the prefix.
    """
    dedup = ckpt.dropDuplicates()
    good = dedup.where(F.col("weights").isNotNull()).groupBy("run_id", "entry").agg(
        F.max(F.struct("written_at", "batch_cost", "weights", "recorded_step")).alias("_v")
    )
    w = Window.partitionBy("run_id").orderBy("entry")
    good = good.withColumn("_rn", F.row_number().over(w) - 1)
    prefix = good.where(F.col("entry") == F.col("_rn"))
    last = prefix.groupBy("run_id").agg(F.max("entry").alias("last_entry"))
    top = dedup.groupBy("run_id").agg(F.max("entry").alias("_max_entry"))
    chosen = prefix.join(last, "run_id").where(F.col("entry") == F.col("last_entry"))
    return chosen.join(top, "run_id").select(
        "run_id", F.col("last_entry").cast("int"), F.col("_v.weights").alias("weights"),
        F.col("_v.batch_cost").alias("batch_cost"), (F.col("_max_entry") > F.col("last_entry")).alias("torn"),
    )


def final_model_from_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """Each checkpointed run's last usable model: ``(run_id, last_entry, weights, batch_cost, torn)``."""
    return complete_prefix(read_table(spark, base, "run_checkpoints"))


def write_training_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store checkpointed histories in long form, one row per run, entry and feature.

    The table is keyed by ``run_id``: writing a run again replaces exactly its
    rows for readers, while earlier versions stay on disk untouched.
    """
    out = out or output_dir(spark, "training_history")
    ckpt = read_table(spark, base, "run_checkpoints").dropDuplicates()
    latest = ckpt.groupBy("run_id", "entry").agg(
        F.max(F.struct("written_at", "batch_cost", "weights", "recorded_step")).alias("_v")
    ).select("run_id", "entry", "_v.*").where(F.col("weights").isNotNull())
    long = latest.select(
        "run_id", "entry", "batch_cost", "recorded_step", F.posexplode("weights").alias("feature", "weight")
    ).select(
        "run_id", F.col("entry").cast("int"), F.col("feature").cast("int"), "weight",
        F.get("recorded_step", F.col("feature")).alias("recorded_step"), "batch_cost",
    )
    table = replace_runs(long, f"{out}/history")
    return table.read().select("run_id", "entry", "feature", "weight", "recorded_step", "batch_cost")


def resume_stopped_training(spark: SparkSession, base: str, run_id: int = 10022, out: str | None = None,
                            checkpoints: str | None = None) -> DataFrame:
    """Continue a stopped run from its last complete checkpointed entry to its final step.

    Entries are read from the stored ``run_checkpoints`` table, or from
    ``checkpoints``, a checkpoint table written by an earlier resumption. The
    kept prefix and the new entries are written to ``out``/checkpoints in the
    same layout, keyed by run, so a resumption can itself be resumed.
    """
    out = out or output_dir(spark, "resumed")
    row = _request(spark, base, run_id)
    width = declared_width(spark, base, row["dataset"]) + 1
    s = _settings_of(row)
    source = PartitionedTable(spark, checkpoints, "run_id").read() if checkpoints else read_table(spark, base, "run_checkpoints")
    if source is None:
        raise ValueError(f"no checkpoints at {checkpoints}")
    ckpt = source.where(F.col("run_id") == F.lit(run_id))
    last = complete_prefix(ckpt).first()
    if last is None:
        raise ValueError(f"run {run_id} has no complete checkpointed entry")
    c = int(last["last_entry"])
    kept = ckpt.dropDuplicates().where(F.col("weights").isNotNull() & (F.col("entry") <= c)).groupBy("entry").agg(
        F.max(F.struct("written_at", "batch_cost", "weights", "recorded_step")).alias("_v")
    ).orderBy("entry").collect()
    prefix = [Entry(0, float(r["_v"]["batch_cost"]), np.asarray(r["_v"]["weights"], float),
                    np.asarray(r["_v"]["recorded_step"], float)) for r in kept]
    if any(len(e.weights) != width for e in prefix):
        raise ValueError(f"checkpointed weights of run {run_id} do not match the dataset width {width}")
    blk, _ = _blocked_one(spark, base, row["dataset"], s.block_size)
    run = Run(0, s, width)
    train_runs(blk, [run], "_data", resume_from={0: prefix})
    rows = [(i, float(e.batch_cost), [float(v) for v in e.weights], [float(v) for v in e.recorded_step], i > c)
            for i, e in enumerate(run.history)]
    df = spark.createDataFrame(rows, "entry int, batch_cost double, weights array<double>, "
                                     "recorded_step array<double>, resumed boolean")
    replace_runs(df.select(F.lit(run_id).cast("long").alias("run_id"), "entry", "batch_cost", "weights",
                           "recorded_step", F.current_timestamp().alias("written_at")), f"{out}/checkpoints")
    return df


# ---------------------------------------------------------------------------
# Caller-defined pieces.


def huber_cost(delta: float = 1.0):
    """A cost function: mean Huber loss of the residual, ``delta`` the switch point."""

    def cost(x, y, w):
        e = sum((xi * F.lit(float(wi)) for xi, wi in zip(x, w)), F.lit(0.0)) - y
        a = F.abs(e)
        loss = F.when(a <= delta, F.lit(0.5) * e * e).otherwise(F.lit(delta) * (a - F.lit(0.5 * delta)))
        return F.avg(loss)

    return cost


def ridge_gradient(penalty: float = 0.1):
    """A gradient function: least squares plus ``penalty * n * w`` on the non-intercept weights."""

    def grad(x, y, w):
        e = sum((xi * F.lit(float(wi)) for xi, wi in zip(x, w)), F.lit(0.0)) - y
        n = F.count(F.lit(1))
        return [F.sum(e * xj) + (F.lit(penalty * float(wj)) * n if j > 0 else F.lit(0.0))
                for j, (xj, wj) in enumerate(zip(x, w))]

    return grad


def bold_driver_rule(history: list, batch: Batch, t: int, s: Settings) -> Entry:
    """Mean-gradient descent whose rate halves after every step whose batch cost rose, and grows 5% otherwise.

    The rate is read back from the whole history, so the rule needs no state of its own.
    """
    rate = s.rate
    costs = [e.batch_cost for e in history[2:]] + [batch.cost]
    for prev, cur in zip(costs, costs[1:]):
        rate = rate * 0.5 if cur > prev else rate * 1.05
    w = history[-1].weights
    p = s.momentum * (w - history[-2].weights)
    step = rate * batch.gradient / batch.n
    return Entry(batch.n, batch.cost, w - step + p, step + p, batch.gradient)


def custom_cost(spark: SparkSession, base: str, model_id: int = 500000, delta: float = 1.0) -> DataFrame:
    """A stored model's mean Huber loss over its dataset's clean examples: ``(dataset, model_id, n, cost)``."""
    from sparkfit.operators.regression import design_columns

    m = read_table(spark, base, "model_weights").where(F.col("model_id") == F.lit(model_id)).first()
    width = declared_width(spark, base, m["dataset"])
    w = check_weights(m["weights"], width)
    x = design_columns("features", width + 1)
    res = clean(spark, base, m["dataset"]).agg(F.count(F.lit(1)).alias("n"), huber_cost(delta)(x, F.col("target"), w).alias("cost"))
    return res.select(F.lit(m["dataset"]).alias("dataset"), F.lit(model_id).cast("long").alias("model_id"), "n", "cost")


def _loop(spark: SparkSession, base: str, dataset: str, settings: Settings, **kw) -> DataFrame:
    blk, width = _blocked_one(spark, base, dataset, settings.block_size)
    hist = train_loop(blk, width, settings, **kw)
    return history_frame(spark, hist)


def custom_gradient(spark: SparkSession, base: str, dataset: str = TRAIN_DATASET, steps: int = 20,
                    penalty: float = 0.1) -> DataFrame:
    """Adagrad on a ridge-penalised least-squares gradient; one Spark aggregation per step."""
    s = Settings("adagrad", steps, 1.0, 0.9, 0.1, 10, 123, "sum", "gradient")
    return _loop(spark, base, dataset, s, grad_fn=ridge_gradient(penalty))


def custom_update_rule(spark: SparkSession, base: str, dataset: str = TRAIN_DATASET, steps: int = 199) -> DataFrame:
    """Training with a step rule that reads the whole history (a "bold driver" rate)."""
    blk, width = _blocked_one(spark, base, dataset, 10)
    run = Run(0, Settings("sgd", steps, 0.1, 0.5, 0.1, 10, 123, "mean"), width, rule=bold_driver_rule)
    train_runs(blk, [run], "_data")
    return history_frame(spark, run.history)


def zero_init(width: int, seed: int) -> list[float]:
    return [0.0] * width


def train_custom_loop(spark: SparkSession, base: str, dataset: str = TRAIN_DATASET, steps: int = 10) -> DataFrame:
    """The generic loop with caller-supplied Huber cost, ridge gradient, bold-driver rule and zero start."""
    s = Settings("sgd", steps, 0.1, 0.5, 0.1, 10, 123, "mean")
    return _loop(spark, base, dataset, s, cost_fn=huber_cost(1.0), grad_fn=ridge_gradient(0.01),
                 update=bold_driver_rule, init=zero_init)
