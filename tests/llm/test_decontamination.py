"""Benchmark passages: the FM-index and the job against brute force."""

import random

import numpy as np
import pytest

from sparkfit.llm import decontamination as d
from sparkfit.llm.fm_index import FMIndex


def brute_force(text, items, window=10):
    words = d.split_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = d.split_words(item_text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[i : i + window]
            for j in range(len(words) - len(phrase) + 1):
                if words[j : j + len(phrase)] == phrase:
                    hit.update(range(j, j + len(phrase)))
                    found.add(item)
    return len(words), hit, found


@pytest.mark.parametrize("alphabet", [1, 2, 5])
def test_index_finds_every_occurrence(alphabet):
    rng = np.random.default_rng(alphabet)
    text = rng.integers(1, alphabet + 1, 300)
    index = FMIndex(text, sample_every=7)
    patterns = rng.integers(1, alphabet + 2, (50, 4))
    lengths = rng.integers(1, 5, 50)
    low, high = index.search(patterns, lengths)
    for row, length, a, b in zip(patterns, lengths, low, high):
        wanted = [i for i in range(len(text) - length + 1) if (text[i : i + length] == row[4 - length :]).all()]
        assert sorted(index.locate(np.arange(a, b))) == wanted


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = ["alpha", "beta", "Gamma", "été", "7", "x"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [("1", say(14)), ("2", say(10)), ("3", "beta, ALPHA! zeta"), ("4", ""), ("5", None), ("12", say(12))]
    texts = [None, "", "  .,;", say(400), "beta alpha (Zeta)", "no phrase here", items[0][1], items[0][1]]
    texts += [f"{say(5)} new. {rng.choice(items[:3])[1].upper()}!\n{say(3)}" for _ in range(40)]
    texts += [f"{items[1][1]} {items[5][1]}", "beta alpha zeta beta alpha zeta"]
    return texts, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_hits_equal_brute_force(spark, corpus, block_bytes):
    texts, items = corpus
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    found = d.find_benchmark_hits(documents, benchmark, "found", block_bytes=block_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        n_words, hit, names = brute_force(row.text, items)
        assert row.found.n_words == n_words
        assert {w for s in row.found.spans for w in range(s.first, s.last + 1)} == hit
        assert len(row.found.items) == len(names) and set(row.found.items) == names


def test_passages_are_cut_and_the_rest_stays(spark, corpus):
    passage = "one two three four five six seven eight nine ten eleven"
    documents = spark.createDataFrame(
        [(1, f"Été before. {passage.upper()}, after!", "a"), (2, passage, "b"), (3, None, "c"), (4, "", "d"), (5, "clean", "e")],
        "doc_id long, text string, hits string",
    )
    benchmark = spark.createDataFrame([("9", passage)], "item_id string, text string")
    left = {r.doc_id: (r.text, r.hits) for r in d.remove_benchmark_passages(documents, benchmark).collect()}
    assert left == {1: ("Été before. , after!", "a"), 3: (None, "c"), 4: ("", "d"), 5: ("clean", "e")}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert [r.hits.n_words for r in d.find_benchmark_hits(documents, benchmark).collect()] == [2]
    assert d.find_benchmark_hits(documents.limit(0), documents.toDF("item_id", "text")).count() == 0
