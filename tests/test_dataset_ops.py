"""Generic operators with caller functions and vector sums, against brute force."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkfit.functions.vectors import vector_sum
from sparkfit.operators.dataset import aggregate_rows, flat_map, map_rows, reduce_rows, take_ordered


def test_map_and_flat_map(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id long, n long").repartition(4)
    mapped = map_rows(df, lambda p: pd.DataFrame({"id": p["id"], "sq": p["id"] * p["id"]}), "id long, sq long")
    assert sorted(r["sq"] for r in mapped.collect()) == sorted(i * i for i in range(30))

    def repeat(p):
        return p.loc[p.index.repeat(p["n"])][["id"]]

    flat = flat_map(df, repeat, "id long")
    assert flat.count() == sum(i % 3 for i in range(30))


def test_reduce_fold_and_take(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "id long, v double").repartition(7)
    assert reduce_rows(df, lambda a, b: a if a.v >= b.v else b).id == 100
    with pytest.raises(ValueError):
        reduce_rows(df.limit(0), lambda a, b: a)
    total = aggregate_rows(df, (0, 0.0), lambda s, r: (s[0] + 1, s[1] + r.v), lambda a, b: (a[0] + b[0], a[1] + b[1]))
    assert total == (100, 5050.0)
    top = take_ordered(df, [F.col("v").desc()], 3).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 100), (2, 99), (3, 98)]
    assert take_ordered(df, ["v"], 0).count() == 0


def test_vector_sum(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([3.0, 4.0],), ([5.0, 6.0],)], "x array<double>")
    assert df.agg(vector_sum("x", 2).alias("s")).first()["s"] == [9.0, 12.0]
