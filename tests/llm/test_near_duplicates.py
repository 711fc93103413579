"""Near duplicates against all pairs in plain Python, and components against union-find."""

import random

import pytest

from sparkfit.llm import near_duplicates as nd
from sparkfit.llm.components import connected_components


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {n: root(n) for n in nodes}


def word_sets(texts):
    def shingles(text):
        words = nd.split_words(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    return {d: shingles(t) for d, t in texts.items()}


def brute_groups(texts, percent):
    sets = word_sets(texts)
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return smallest_reachable(texts, links)


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(60)]
    frame = spark.createDataFrame([*links, links[0], (5, None)], "a long, b long")
    wanted = {n: c for n, c in smallest_reachable({n for e in links for n in e}, links).items() if n != c}
    assert {r.node: r.component for r in connected_components(frame).collect()} == wanted
    assert connected_components(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]

    def edited(n):
        words = list(base)
        for i in rng.sample(range(len(words)), n):
            words[i] = f"e{rng.randrange(10**6)}"
        return " ".join(words)

    rows = [None, "", " \n", "one two", "One  TWO", "one two three", " ".join(base), " ".join(base).upper().replace(" ", "\n")]
    rows += [edited(rng.randrange(1, 9)) for _ in range(120)]  # similarities from far below to far above the limit
    rows += [" ".join(f"u{rng.randrange(10**6)}" for _ in range(80)) for _ in range(20)]
    rng.shuffle(rows)
    return dict(enumerate(rows))


@pytest.mark.parametrize("block, percent", [(200, 85), (16, 85), (200, 80), (16, 80)])
def test_groups_equal_all_pairs(spark, texts, block, percent, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", block)
    documents = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, node int")
    found = {r.doc_id: r for r in nd.add_duplicate_groups(documents, similarity=percent / 100).collect()}
    assert {d: r.component_id for d, r in found.items()} == brute_groups(texts, percent)
    assert {d: r.n_shingles for d, r in found.items()} == {d: len(s) for d, s in word_sets(texts).items()}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e F", "y"), (2, "other", "z"), (None, "a b c d e f", "n"), (4, None, "n"), (2, "other", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, duplicate string")
    left = nd.drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 2, 4]
    assert nd.drop_near_duplicates(documents.limit(0)).count() == 0


def test_copies_at_the_limit_go(spark):
    words = [f"w{i}" for i in range(49)]  # 45 shingles; with the last 5 words changed, 40 of 50 are shared
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:44], *"abcde"]))], "doc_id long, text string")
    assert [r.doc_id for r in nd.drop_near_duplicates(documents).collect()] == [1]
    assert nd.drop_near_duplicates(documents, similarity=0.85).count() == 2


@pytest.mark.parametrize("similarity", [0.05, 0.5, 0.8, 0.85, 0.95, 1.0])
def test_bands_find_pairs_at_the_limit(similarity):
    bands, rows = nd.band_shape(similarity)
    assert (1 - similarity**rows) ** bands <= nd.MISSED
    assert rows == 1 or bands * rows <= nd.FUNCTIONS
