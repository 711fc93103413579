"""Clusters by cells against plain k-means over the same integers."""

import hashlib

import numpy as np
import pytest

from sparkfit.llm.cell_clustering import Cells, cluster_vectors, nearest


def distances(vectors, centroids):
    return ((vectors[:, None] - centroids) ** 2).sum(2)


@pytest.mark.parametrize("spread", [1, 6, 1000])
def test_cells_never_hide_the_nearest_centroid(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.normal(0, spread, (3000, 7)).astype(int)
    vectors[0] *= 50
    centroids = np.vstack([vectors[:12], vectors[3], rng.normal(0, 9 * spread, (2, 7)).astype(int)])
    cells = Cells.from_sample(vectors[100:400], vectors.min(0), vectors.max(0))
    found, read = nearest(vectors, cells.number(vectors), centroids, cells.tables(centroids))
    assert (found == distances(vectors, centroids).argmin(1)).all()
    assert read < len(vectors)


def by_hand(rows, k, rounds, size):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    vectors = np.floor(64 * np.array([v for _, v in kept], float)).astype(int)
    by_hash = lambda n: (hashlib.sha256(f"1:{kept[n][0]}".encode()).hexdigest(), vectors[n].tolist())
    centroids = vectors[sorted(range(len(kept)), key=by_hash)[:k]]
    for _ in range(rounds):
        found = distances(vectors, centroids).argmin(1)
        for c in set(found):
            centroids[c] = vectors[found == c].sum(0) // (found == c).sum()
    far = distances(vectors, centroids)
    return sorted(zip([i for i, _ in kept], far.argmin(1).tolist(), far.min(1).tolist())), centroids


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(i % 5, 0.4, 6).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)] + rows[:3]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] * 6), (2004, [float("nan")] * 6), (2005, [float("-inf")] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    for parts in (1, 5):
        labels, centroids = cluster_vectors(table.repartition(parts), k=9, rounds=3, size=6)
        wanted, wanted_centroids = by_hand(rows, 9, 3, 6)
        assert sorted(map(tuple, labels.collect())) == wanted
        assert (centroids == wanted_centroids).all()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 1.0])], "vec_id long, embedding array<float>")
    labels, centroids = cluster_vectors(table, k=16, rounds=2, size=2)
    assert sorted(labels.collect(), key=str) == [(1, 0, 0), (None, 0, 0)] and len(centroids) == 2
    labels, centroids = cluster_vectors(table.limit(0), k=16, rounds=2, size=2)
    assert labels.count() == 0 and labels.columns == ["vec_id", "cluster", "distance"] and len(centroids) == 0
    with pytest.raises(Exception, match="would not be exact"):
        cluster_vectors(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>"), k=1, rounds=1, size=1)
