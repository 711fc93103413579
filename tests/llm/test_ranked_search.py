"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from sparkfit.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(documents, items, k):
    counted = [(i, Counter(terms(text))) for i, text in documents]
    n_documents = sum(1 for _, found in counted if found)
    n_terms = sum(found.total() for _, found in counted)
    holding = Counter(t for _, found in counted for t in found)
    ranked = []
    for item, text in items:
        scores = []
        for doc_id, found in counted:
            score = 0
            for term in terms(text):
                if found[term]:
                    length = 75 + 25 * found.total() * n_documents // n_terms
                    weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1)))
                    score += weight * (10**9 * found[term] // (1000 * found[term] + 12 * length))
            if score > 0:
                scores.append((-score, doc_id))
        ranked += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    words = [f"w{n}" for n in range(300)] + ["Été", "ß", "7", "THE"]
    say = lambda n: " ".join(words[min(int(rng.expovariate(0.03)), 303)] for _ in range(n))
    documents = [(i, say(rng.choice([1, 5, 40, 200]))) for i in range(900)]
    documents += [(1000, None), (1001, ""), (1002, " .,"), (1003, "w1 " * 70_000), (1004, say(9000))]
    documents += [(2000 + i, documents[3][1]) for i in range(300)]
    items = [(i, say(rng.choice([1, 3, 30]))) for i in range(25)]
    items += [(100, None), (101, ""), (102, "unknown"), (103, "the THE, the! w1"), (104, documents[3][1])]
    return documents, items


@pytest.mark.parametrize("shard, block_bytes", [(16384, 8 << 20), (50, 300)])
def test_every_item_gets_its_best_documents(spark, corpus, shard, block_bytes):
    documents, items = corpus
    texts = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame(items + items[:4], "item_id long, text string")
    found = rank_documents(texts, queries, k=7, shard=shard, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == by_hand(documents, items, 7)


def test_missing_ids_and_empty_tables(spark):
    texts = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (6, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "a"), ("x", "b"), ("x", "c c"), ("x", "c c")], "item_id string, text string")
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rank_documents(texts, queries).collect()}
    assert [found[None, rank][0] for rank in (1, 2, 3)] == [5, 5, None]
    assert found["x", 1][0] == 6 and len(found) == 7
    assert rank_documents(texts.limit(0), queries).count() == 0
    assert rank_documents(texts, queries.limit(0)).count() == 0
