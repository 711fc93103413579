"""Ordered reduction, natural order and medians against plain Python, on any partitioning."""

import functools
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from sparkfit.operators.ordered import exact_medians, natural_order, reduce_in_order, sort_by


@pytest.fixture(scope="module")
def words():
    rng = random.Random(1)
    groups = ["big"] * 700 + [None] * 40 + [f"g{i}" for i in range(60)] * 2 + [""]
    return [(g, i, rng.choice("abcdef")) for i, g in enumerate(rng.sample(groups, len(groups)))]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_joining_in_order_matches_plain_python(spark, words, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        table = spark.createDataFrame(words, "name string, at long, letter string").orderBy("letter")
        join = lambda a, b: {"text": a["text"] + b["text"], "n": a["n"] + b["n"]}
        summarise = lambda rows: {"text": "".join(rows["letter"]), "n": len(rows["letter"])}
        key = F.concat("name", F.lit("!"))
        found = reduce_in_order(table, key, ["at"], ["letter"], summarise, join, "text string, n bigint", "key").collect()
        assert reduce_in_order(table.limit(0), key, ["at"], ["letter"], summarise, join, "text string, n bigint").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted = {}
    for name, _, letter in words:
        wanted[name and name + "!" if name != "" else "!"] = wanted.get(name and name + "!" if name != "" else "!", "") + letter
    assert {r.key: (r.text, r.n) for r in found} == {k: (v, len(v)) for k, v in wanted.items()}
    assert len(found) == len(wanted)


def compare_naturally(a, b):
    pieces = lambda s: re.findall("[0-9]+|[^0-9]", s, re.DOTALL)
    for x, y in zip(pieces(a), pieces(b)):
        both = x[0].isascii() and x[0].isdigit() and y[0].isascii() and y[0].isdigit()
        x, y = (int(x), int(y)) if both else (ord(x[0]), ord(y[0]))
        if x != y:
            return -1 if x < y else 1
    return len(pieces(a)) - len(pieces(b))


def test_natural_order_matches_comparing_piece_by_piece(spark):
    rng = random.Random(2)
    urls = ["item 2", "item 10", "007", "7", "7a", "07/", "", "\n1", "٣", "9" * 400, "1" + "0" * 400, "é10", "é9", "/", ":", "00", "0"]
    urls += ["".join(rng.choices(["0", "1", "10", "a", "/", ":", "é", "𝄞", "￿"], k=rng.randint(1, 6))) for _ in range(300)]
    table = spark.createDataFrame([(i, u) for i, u in enumerate([None, *urls, None])], "id long, url string").repartition(5)
    found = [(r.id, r.url) for r in sort_by(table, natural_order, "url", ["id"]).orderBy("pos").collect()]
    wanted = sorted(enumerate(urls, 1), key=functools.cmp_to_key(lambda a, b: compare_naturally(a[1], b[1]) or a[0] - b[0]))
    assert found == [(0, None), (len(urls) + 1, None), *wanted]


def test_medians_match_statistics(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([rng.gauss(0, 9), 1.5])) for g in ["a"] * 101 + ["b"] * 40 + ["c"] * 2 + ["d"] for _ in range(2)]
    rows = rows[:-1]
    found = dict(exact_medians(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect())
    assert found == pytest.approx({g: statistics.median(v for k, v in rows if k == g) for g in "abcd"})
