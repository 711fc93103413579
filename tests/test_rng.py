"""Keyed-hash randomness: fixed values, Spark and driver twins agree."""

import math

import pytest
from pyspark.sql import functions as F

from sparkfit.functions import rng


def test_fixed_values():
    assert rng.hash52_value(42, "sample", 0) == 4006801338211629
    assert rng.hash52_value(42, "sample", 1) == 421955502088090
    assert rng.uniform_value(42, "sample", 0) == pytest.approx(0.889688620156288, abs=1e-15)
    assert rng.uniform_value(42, "x0", 0) == pytest.approx(0.25703031443959545, abs=1e-15)
    assert rng.uniform_value(42, "noise", 0) == pytest.approx(0.16928652959602142, abs=1e-15)
    assert rng.normal_vector(2, 123) == pytest.approx([0.890237401, -1.516282152], abs=1e-9)
    assert rng.normal_vector(2, 124) == pytest.approx([-0.076679226, -0.469838876], abs=1e-9)


def test_spark_matches_driver(spark):
    rows = spark.range(50).select(
        "id", rng.hash52(7, "s", F.col("id")).alias("h"), rng.uniform(7, "s", F.col("id")).alias("u"),
        rng.normal(F.lit(9) + F.lit(1), F.col("id")).alias("z"),
    ).collect()
    for r in rows:
        assert r["h"] == rng.hash52_value(7, "s", r["id"])
        assert r["u"] == pytest.approx(rng.uniform_value(7, "s", r["id"]), abs=0)
        assert r["z"] == pytest.approx(rng.normal_value(10, r["id"]), rel=1e-12)
        assert 0.0 < r["u"] < 1.0


def test_round_half_up():
    assert rng.round_half_up(2.5) == 3
    assert rng.round_half_up(0.4) == 0
    assert rng.round_half_up(0.5) == 1
    assert rng.round_half_up(10 * 0.25) == 3
    assert math.floor(0.04 * 10 + 0.5) == rng.round_half_up(0.4)
