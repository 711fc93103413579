"""k-means rounds, ties, dropped clusters and the flagship embedding clusters."""

import pytest
from pyspark.sql import functions as F

from sparkfit.operators import kmeans
from sparkfit.plans.clustering import kmeans_embeddings

SIX = [[0, 0], [0, 2], [2, 0], [10, 10], [10, 12], [12, 10]]


def points(spark, pts, run=0):
    return spark.createDataFrame([(run, i, [float(v) for v in p]) for i, p in enumerate(pts)],
                                 "_run int, point_id long, features array<double>")


def test_six_points(spark):
    pts = points(spark, SIX)
    one = kmeans.fit(pts, ["_run"], {0: {0: [0.0, 0.0], 1: [0.0, 2.0]}}, 1)[0]
    assert one.centres[0] == pytest.approx([1.0, 0.0]) and one.centres[1] == pytest.approx([8.0, 8.5])
    assert one.sizes == {0: 2, 1: 4}
    res = kmeans.fit(pts, ["_run"], {0: {0: [0.0, 0.0], 1: [0.0, 2.0]}}, 5)
    assert res[0].centres[0] == pytest.approx([2 / 3, 2 / 3]) and res[0].centres[1] == pytest.approx([32 / 3, 32 / 3])
    labels = kmeans.final_labels(pts, ["_run"], res).orderBy("point_id").collect()
    assert [r["cluster_id"] for r in labels] == [0, 0, 0, 1, 1, 1]
    assert sum(r["sq_distance"] for r in labels) == pytest.approx(32 / 3)


def test_tie_goes_to_lowest_cluster_and_empty_clusters_drop(spark):
    tie = kmeans.final_labels(points(spark, [[0, 1]]), ["_run"], {0: kmeans.RunResult(centres={0: [0, 0], 1: [0, 2]})})
    assert tie.first()["cluster_id"] == 0
    res = kmeans.fit(points(spark, SIX), ["_run"], {0: {0: [0.0, 0.0], 1: [0.0, 2.0], 2: [100.0, 100.0]}}, 2)
    assert sorted(res[0].centres) == [0, 1]


def test_runs_are_independent(spark):
    both = points(spark, SIX, 0).unionByName(points(spark, SIX[:3], 1))
    start = {0: {0: [0.0, 0.0], 1: [0.0, 2.0]}, 1: {0: [0.0, 0.0], 1: [0.0, 2.0]}}
    res = kmeans.fit(both, ["_run"], start, 3)
    alone = kmeans.fit(points(spark, SIX), ["_run"], {0: start[0]}, 3)
    assert res[0].centres == alone[0].centres
    assert sum(res[1].sizes.values()) == 3


def test_error_never_rises(spark, data_dir):
    emb = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select(
        F.lit(0).alias("_run"), F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("features"))
    start = kmeans.random_starts(emb, ["_run"], "point_id", 4, 7)
    res = kmeans.fit(emb, ["_run"], start, 6)
    sse = [t[4] for t in res[0].trace if t[1] == min(res[0].centres)]
    assert all(b <= a + 1e-9 for a, b in zip(sse, sse[1:]))


@pytest.mark.parametrize("sf,sizes,sse", [("sf0.001", [260, 240], 490.829912), ("sf0.01", [258, 242], 489.636422)])
def test_flagship(spark, data_dir, sf, sizes, sse):
    rows = kmeans_embeddings(spark, f"{data_dir}/{sf}").orderBy("cluster_id").collect()
    assert [r["size"] for r in rows] == sizes
    assert sum(r["sse"] for r in rows) == pytest.approx(sse, abs=1e-6)


def test_given_starting_ids_fix_the_result(spark, data_dir):
    rows = kmeans_embeddings(spark, f"{data_dir}/sf0.001", start_ids=[82, 352]).orderBy("cluster_id").collect()
    assert [r["size"] for r in rows] == [260, 240]
    assert sum(r["sse"] for r in rows) == pytest.approx(490.829912, abs=1e-6)
