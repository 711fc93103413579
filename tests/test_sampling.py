"""Exact-size seeded samples."""

import pytest
from pyspark.sql import functions as F

from sparkfit.functions.rng import hash52_value
from sparkfit.operators.sampling import (
    exact_sample, kth_smallest, sample_fraction, sample_n, sample_with_replacement, stratified_sample,
)


def ids(spark, n, parts=3):
    return spark.range(n).repartition(parts)


def test_sample_without_replacement(spark):
    got = sample_n(ids(spark, 10), 3, "id", 42).orderBy("draw").collect()
    assert [r["id"] for r in got] == [1, 5, 2]
    assert [r["draw"] for r in got] == [0, 1, 2]
    with pytest.raises(ValueError):
        sample_n(ids(spark, 10), 11, "id", 42)
    with pytest.raises(ValueError):
        sample_n(ids(spark, 10), -1, "id", 42)
    assert sample_n(ids(spark, 10), 0, "id", 42).count() == 0


def test_sample_with_replacement(spark):
    got = sample_with_replacement(ids(spark, 10), 12, "id", 42).orderBy("draw").collect()
    assert [r["id"] for r in got] == [8, 6, 3, 3, 3, 8, 0, 5, 7, 2, 9, 5]
    with pytest.raises(ValueError):
        sample_with_replacement(spark.range(0), 1, "id")
    assert sample_with_replacement(spark.range(0), 0, "id").count() == 0


def test_fraction_sizes_round_half_up(spark):
    assert exact_sample(ids(spark, 10), 0.25, "id").count() == 3
    assert exact_sample(ids(spark, 10), 0.04, "id").count() == 0
    assert sample_fraction(ids(spark, 10), 1.5, "id", with_replacement=True).count() == 15
    with pytest.raises(ValueError):
        sample_fraction(ids(spark, 10), -0.1, "id")


def test_large_sample_goes_through_the_index(spark, monkeypatch):
    from sparkfit.operators import sampling

    monkeypatch.setattr(sampling, "TOP_K_MAX", 5)
    got = sample_n(ids(spark, 100), 40, "id", 42).orderBy("draw").collect()
    want = sorted(range(100), key=lambda i: (hash52_value(42, "sample", i), i))[:40]
    assert [r["id"] for r in got] == want
    assert [r["draw"] for r in got] == list(range(40))


def test_same_sample_on_any_partitioning(spark):
    a = sorted(r["id"] for r in sample_n(ids(spark, 200, 1), 17, "id", 5).collect())
    b = sorted(r["id"] for r in sample_n(ids(spark, 200, 11), 17, "id", 5).collect())
    assert a == b


def test_stratified(spark):
    df = spark.createDataFrame([(g, i) for g, n in (("a", 50), ("b", 3)) for i in range(n)], "g string, id long")
    got = stratified_sample(df, ["g"], "id", 5, 42).collect()
    counts = {}
    for r in got:
        counts[r["g"]] = counts.get(r["g"], 0) + 1
    assert counts == {"a": 5, "b": 3}


def test_kth_smallest_matches_brute_force(spark):
    rows = [(g, k, hash52_value(1, "t", f"{g}{k}")) for g in range(3) for k in range(1000)]
    cand = spark.createDataFrame(rows, "g long, _key long, _h long").withColumn("m", (F.col("g") + 1) * 37)
    got = {r["g"]: (r["_th"], r["_tk"]) for r in kth_smallest(cand, ["g"], "m", bucket_rows=50).collect()}
    for g in range(3):
        ordered = sorted((h, k) for gg, k, h in rows if gg == g)
        assert got[g] == ordered[(g + 1) * 37 - 1]
