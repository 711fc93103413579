"""Least-squares cost, gradient and exact fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.operators.regression import cost_and_gradient, least_squares


def four_rows(spark, parts=1):
    rows = [(i, float(2 * i + 1), [float(i)]) for i in range(4)]
    return spark.createDataFrame(rows, "id long, target double, features array<double>").repartition(parts)


def test_four_row_cost_and_gradient(spark):
    r = cost_and_gradient(four_rows(spark), "features", "target", [0.0, 0.0]).first()
    assert r["n"] == 4 and r["cost"] == pytest.approx(10.5) and r["gradient"] == pytest.approx([-16.0, -34.0])
    r = cost_and_gradient(four_rows(spark), "features", "target", [1.0, 2.0]).first()
    assert r["cost"] == pytest.approx(0.0) and r["gradient"] == pytest.approx([0.0, 0.0])


def test_gradient_does_not_depend_on_partitioning(spark):
    for parts in (1, 2, 4):
        r = cost_and_gradient(four_rows(spark, parts), "features", "target", [0.0, 0.0]).first()
        assert r["gradient"] == pytest.approx([-16.0, -34.0])


def test_lineitem_derived_regression(spark, data_dir):
    li = spark.read.parquet(f"{data_dir}/sf0.01/lineitem.parquet")
    df = li.select(
        (F.col("l_extendedprice") * (1 - F.col("l_discount")) / 100000).alias("target"),
        F.array(F.col("l_extendedprice") / 100000, 10 * F.col("l_discount")).alias("features"),
    )
    r = cost_and_gradient(df, "features", "target", [0.1, 0.5, -0.1]).first()
    assert r["cost"] == pytest.approx(0.027106, abs=1e-6)
    assert [g / r["n"] for g in r["gradient"]] == pytest.approx([-0.188649, -0.140850, -0.098394], abs=1e-6)


def test_least_squares_matches_numpy_including_rank_deficient(spark):
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(300, 3))
    y = 2.0 + x @ np.array([1.0, -3.0, 0.5]) + rnd.normal(scale=0.01, size=300)
    const = np.column_stack([x[:, :1], np.full(300, 4.0)])  # a constant feature: many minimisers
    rows = [("full", float(t), [float(v) for v in f], 4) for t, f in zip(y, x)]
    rows += [("deficient", float(t), [float(v) for v in f], 3) for t, f in zip(y, const)]
    df = spark.createDataFrame(rows, "g string, target double, features array<double>, width int").repartition(5)
    got = {r["g"]: (r["n"], np.array(r["weights"])) for r in least_squares(df, ["g"], "width").collect()}
    for g, feats in (("full", x), ("deficient", const)):
        design = np.column_stack([np.ones(300), feats])
        want = np.linalg.pinv(design) @ y
        assert got[g][0] == 300
        assert got[g][1] == pytest.approx(want, rel=1e-6, abs=1e-8)
