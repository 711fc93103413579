"""Round-robin blocks and mini-batch selection."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.operators import minibatch as mb
from sparkfit.operators.blocks import pack_blocks, pack_sorted_blocks
from sparkfit.operators.indexing import sort_into_partitions


def sizes(spark, n, g):
    blk = pack_blocks(spark.range(n).withColumnRenamed("id", "key"), "key", g)
    return sorted((r["count"] for r in blk.groupBy("block_id").count().collect()), reverse=True), blk


def test_block_sizes(spark):
    assert sizes(spark, 1000, 10)[0] == [10] * 100
    assert sizes(spark, 25, 10)[0] == [13, 12]
    assert sizes(spark, 19, 10)[0] == [19]
    assert sizes(spark, 3, 10)[0] == [3]


def test_round_robin_positions(spark):
    _, blk = sizes(spark, 25, 10)
    for r in blk.collect():
        assert r["block_id"] == r["idx"] % 2 and r["pos"] == r["idx"] // 2


def plan(spark, n_rows, n_blocks, f, seed=42, t_lo=0, t_hi=0):
    schema = T.StructType([
        T.StructField("_run", T.IntegerType()), T.StructField("n_rows", T.LongType()), T.StructField("n_blocks", T.LongType()),
        T.StructField("fraction", T.DoubleType()), T.StructField("seed", T.LongType()),
        T.StructField("t_lo", T.IntegerType()), T.StructField("t_hi", T.IntegerType()),
    ])
    return spark.createDataFrame([(0, n_rows, n_blocks, f, seed, t_lo, t_hi)], schema)


def blocked(spark, n, g):
    return pack_blocks(spark.range(n).withColumnRenamed("id", "key"), "key", g).withColumn("_run", F.lit(0))


def test_minibatch_modes(spark):
    whole = mb.batch_members(blocked(spark, 100, 10), plan(spark, 100, 10, 0.1), ["_run"]).collect()
    assert len({r["block_id"] for r in whole}) == 1 and len(whole) == 10
    rows = mb.batch_members(blocked(spark, 90, 10), plan(spark, 90, 9, 0.1), ["_run"]).collect()
    assert len(rows) == 9 and len({r["pos"] for r in rows}) == 1 and len({r["block_id"] for r in rows}) == 9
    tiny = mb.batch_members(blocked(spark, 100, 10), plan(spark, 100, 10, 0.01), ["_run"]).collect()
    assert len(tiny) == 10 and len({r["block_id"] for r in tiny}) == 10


def test_all_steps_have_exact_sizes(spark):
    members = mb.batch_members(blocked(spark, 1000, 10), plan(spark, 1000, 100, 0.1, 123, 1, 30), ["_run"])
    per_step = {r["t"]: r["count"] for r in members.groupBy("t").agg(F.countDistinct("block_id").alias("count")).collect()}
    assert per_step == {t: 10 for t in range(1, 31)}


@pytest.mark.parametrize("n_blocks", [1, 2, 12, 97, 360, 5000])
def test_every_step_permutes_the_blocks(n_blocks):
    drawn = Counter()
    for seed in range(300):
        stride, shift = mb.draw_of(seed, n_blocks)
        images = [(stride * b + shift) % n_blocks for b in range(n_blocks)]
        assert len(set(images)) == n_blocks
        drawn.update(b for b, image in enumerate(images) if image < n_blocks / 4)
    if 1 < n_blocks < 100:
        # Each block is equally likely: the counts stay within five standard deviations.
        share = math.ceil(n_blocks / 4) / n_blocks
        assert all(abs(drawn[b] - 300 * share) < 5 * math.sqrt(300 * share * (1 - share)) for b in range(n_blocks))


def test_products_fit_64_bits():
    for n_blocks in (10**6, 10**10, 10**12):
        stride, shift = mb.draw_of(7, n_blocks)
        assert stride * (n_blocks - 1) + shift < 2**63


def test_batches_are_drawn_without_ranking_or_shuffling(spark):
    ids = spark.range(1000).select(F.lit(0).alias("_run"), F.col("id").alias("block_id"), F.lit(0).alias("pos"), F.lit(1000).alias("n_blocks"))
    chosen = ids.drop("n_blocks").join(mb.block_draws(plan(spark, 1000, 1000, 0.1, 1, 1, 50), ["_run"]), "_run")
    text = chosen.select("block_id", F.explode(mb.drawing_steps()))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text and "Exchange hash" not in text


def test_rows_sorted_once_are_packed_for_any_selection(spark, capsys):
    df = spark.range(300).select((F.col("id") * 7 % 300).alias("id"), (F.col("id") % 3).alias("g"), (F.col("id") % 5).alias("fold"))
    ordered = sort_into_partitions(df, ["g", "id"], 6)
    parts = [(pack_sorted_blocks(ordered.where(F.col("fold") != k), 10, by=["g"]),
              pack_blocks(df.where(F.col("fold") != k), "id", 10, by=["g"])) for k in (0, 3)]
    columns = ["id", "g", "idx", "block_id", "pos", "n_rows", "n_blocks"]
    got = parts[0][0].unionByName(parts[1][0]).select(columns)
    assert sorted(got.collect()) == sorted(parts[0][1].unionByName(parts[1][1]).select(columns).collect())
    capsys.readouterr()
    got.explain()
    assert "hashpartitioning" not in capsys.readouterr().out  # numbering moves no row
