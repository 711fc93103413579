"""Least-squares evaluation jobs: scoring, cost, gradient, model comparison and exact fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.functions.vectors import dot, with_intercept
from sparkfit.operators.indexing import top_k_per_group
from sparkfit.operators.regression import cost_and_gradient, least_squares, prediction
from sparkfit.plans.examples import DEFAULT_DATASET, clean
from sparkfit.session import bounded_broadcast, read_table, reliable_checkpoint

DEFAULT_MODEL = 500000
DEFAULT_WEIGHTS = (1.0, 0.5, -0.25, 0.125)


def declared_width(spark: SparkSession, base: str, dataset: str) -> int:
    row = read_table(spark, base, "dataset_specs").where(F.col("dataset") == F.lit(dataset)).select("n_features").first()
    if row is None:
        raise ValueError(f"dataset {dataset!r} is not declared")
    return int(row["n_features"])


def check_weights(weights: Sequence[float] | None, n_features: int, what: str = "weights") -> list[float]:
    """The weights as floats; fails unless there are ``n_features + 1`` finite values."""
    import math

    if weights is None or len(weights) != n_features + 1:
        raise ValueError(f"{what} must have {n_features + 1} values (intercept first)")
    vals = [float(w) if w is not None else float("nan") for w in weights]
    if not all(math.isfinite(w) for w in vals):
        raise ValueError(f"{what} must be finite")
    return vals


def valid_models(models: DataFrame, specs: DataFrame) -> DataFrame:
    """Stored models with a ``valid`` flag: a known dataset and ``n_features + 1`` finite weights."""
    tagged = models.join(bounded_broadcast(specs.select("dataset", "n_features")), "dataset", "left")
    ok = (
        F.col("n_features").isNotNull()
        & (F.size("weights") == F.col("n_features") + 1)
        & F.forall("weights", lambda w: F.coalesce(F.abs(w) < F.lit(float("inf")), F.lit(False)))
    )
    return tagged.withColumn("valid", F.coalesce(ok, F.lit(False)))


def score_examples(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Every clean example of the model's dataset with ``prediction`` and ``residual``."""
    row = read_table(spark, base, "model_weights").where(F.col("model_id") == F.lit(model_id)).first()
    if row is None:
        raise ValueError(f"no model {model_id}")
    width = declared_width(spark, base, row["dataset"])
    w = check_weights(row["weights"], width, f"model {model_id}")
    pred = prediction("features", w)
    return clean(spark, base, row["dataset"]).select(
        "example_id", pred.alias("prediction"), (pred - F.col("target")).alias("residual")
    )


def _cost_gradient(spark: SparkSession, base: str, dataset: str, weights: Sequence[float]) -> DataFrame:
    w = check_weights(weights, declared_width(spark, base, dataset))
    res = cost_and_gradient(clean(spark, base, dataset), "features", "target", w).first()
    if res is None or not res["n"]:
        raise ValueError(f"dataset {dataset!r} has no clean rows")
    return res


def regression_cost(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET,
                    weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """``n`` and ``cost = sum(e^2) / 2n`` of the given weights over a dataset's clean examples."""
    res = _cost_gradient(spark, base, dataset, weights)
    return spark.createDataFrame([(dataset, int(res["n"]), float(res["cost"]))], "dataset string, n long, cost double")


def regression_gradient(spark: SparkSession, base: str, dataset: str = DEFAULT_DATASET,
                        weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """``gradient = sum(e * x_j)`` per position ``j`` (intercept at 0), and ``n``."""
    res = _cost_gradient(spark, base, dataset, weights)
    rows = [(j, float(g), int(res["n"])) for j, g in enumerate(res["gradient"])]
    return spark.createDataFrame(rows, "position int, gradient double, n long")


def _models_on_rows(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Clean rows joined with every valid model of their dataset."""
    specs = read_table(spark, base, "dataset_specs")
    models = valid_models(read_table(spark, base, "model_weights"), specs)
    good = bounded_broadcast(models.where("valid").select("model_id", "dataset", "weights"))
    rows = clean(spark, base).select("dataset", "example_id", "target", "features").join(good, "dataset")
    resid = dot(with_intercept("features"), "weights") - F.col("target")
    return rows.withColumn("residual", resid), models


def model_cost_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Every stored model's cost on its dataset's clean examples, ranked within the dataset."""
    scored, models = _models_on_rows(spark, base)
    costs = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_rows"), (F.sum(F.col("residual") * F.col("residual"))).alias("sse")
    )
    out = models.select("model_id", "dataset", "valid").join(costs, "model_id", "left")
    n = F.when(F.col("valid"), F.coalesce(F.col("n_rows"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    cost = F.when(F.col("valid") & (F.col("n_rows") > 0), F.col("sse") / (F.lit(2.0) * F.col("n_rows")))
    out = out.select("model_id", "dataset", "valid", n.alias("n"), cost.alias("cost"))
    w = Window.partitionBy("dataset", "valid").orderBy(F.col("cost").asc_nulls_last(), "model_id")
    return out.withColumn("rank", F.when(F.col("valid"), F.row_number().over(w).cast("int")))


def residual_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every valid model, its ``k`` clean examples with the largest absolute residual."""
    scored, _ = _models_on_rows(spark, base)
    top = top_k_per_group(
        scored.select("model_id", "example_id", "residual"), ["model_id"],
        [F.abs(F.col("residual")).desc(), F.col("example_id").asc()], k, salt_key=F.col("example_id"),
    )
    return top.select("model_id", F.col("rank").cast("int"), "example_id", "residual")


def least_squares_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Exact least-squares weights per dataset (minimum norm), with ``n`` and the minimum cost."""
    rows = clean(spark, base).select("dataset", "example_id", "target", "features",
                                     (F.col("n_features") + 1).alias("width"))
    fits = bounded_broadcast(reliable_checkpoint(least_squares(rows, ["dataset"], "width")))
    resid = dot(with_intercept("features"), "weights") - F.col("target")
    costs = rows.join(fits.select("dataset", "weights"), "dataset").groupBy("dataset").agg(
        (F.sum(resid * resid) / (F.lit(2.0) * F.count(F.lit(1)))).alias("cost")
    )
    return fits.join(costs, "dataset").select("dataset", F.col("n").cast("long"), "weights", "cost")
