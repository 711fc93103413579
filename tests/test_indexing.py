"""Gap-free positions and per-group top-k, against brute force and on any partitioning."""

import random

from pyspark.sql import functions as F

from sparkfit.operators.indexing import top_k_per_group, zip_with_index


def rows_with_ties(n=500, seed=3):
    rnd = random.Random(seed)
    return [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 60), rnd.random()) for _ in range(n)]


def test_index_is_gap_free_and_ordered(spark):
    data = rows_with_ties()
    df = spark.createDataFrame(data, "g string, k long, v double")
    for parts in (1, 7):
        out = zip_with_index(df.repartition(parts), ["k", "v"], "idx", num_partitions=5).collect()
        assert sorted(r["idx"] for r in out) == list(range(len(data)))
        by_idx = sorted(out, key=lambda r: r["idx"])
        keys = [(r["k"], r["v"]) for r in by_idx]
        assert keys == sorted(keys)


def test_index_per_group_and_descending(spark):
    data = rows_with_ties()
    df = spark.createDataFrame(data, "g string, k long, v double")
    out = zip_with_index(df, [F.col("k").desc(), F.col("v").asc()], "idx", by=["g"]).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["g"], []).append(r)
    for g, rs in groups.items():
        assert sorted(r["idx"] for r in rs) == list(range(len(rs)))
        ordered = [(r["k"], r["v"]) for r in sorted(rs, key=lambda r: r["idx"])]
        assert ordered == sorted(ordered, key=lambda kv: (-kv[0], kv[1]))


def test_same_index_on_any_partitioning(spark):
    data = [(i % 13, float(i)) for i in range(300)]
    df = spark.createDataFrame(data, "k long, v double")
    a = {(r["k"], r["v"]): r["idx"] for r in zip_with_index(df.repartition(1), ["k", "v"]).collect()}
    b = {(r["k"], r["v"]): r["idx"] for r in zip_with_index(df.repartition(9), ["k", "v"], num_partitions=4).collect()}
    assert a == b


def test_top_k_per_group_matches_brute_force(spark):
    data = [(g, i, (i * 7919) % 101) for g in ("hot", "x", "y") for i in range(400 if g == "hot" else 5)]
    df = spark.createDataFrame(data, "g string, id long, score long")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 3, salt_key=F.col("id"), salt_buckets=8)
    got = sorted((r["g"], r["rank"], r["id"]) for r in got.collect())
    want = []
    for g in ("hot", "x", "y"):
        rs = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:3]
        want += [(g, i + 1, d[1]) for i, d in enumerate(rs)]
    assert got == sorted(want)
