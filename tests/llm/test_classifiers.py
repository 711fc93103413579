"""URL rules and trees, and the ordinal text grader on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.llm.jobs import URL_RULES
from sparkfit.llm.quality_classifier import add_grades, fit_ordinal, train_grader
from sparkfit.llm.url_filter import fit_trees, judge_urls


def split_by_hand(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    cut = lambda text, marks: text[: min([text.find(m) for m in marks if m in text], default=len(text))]
    host = cut(rest, "/?#")
    return "".join(c.lower() if c.isascii() else c for c in host), cut(rest[len(host) :], "?#")


def rule_by_hand(host, path):
    fitting = []
    for rule in URL_RULES:
        rule_host, rule_path = rule.split("/", 1)
        if ("." + host).endswith("." + rule_host) and path.startswith("/" + rule_path):
            fitting.append(rule)
    return max(fitting, key=len, default=None)


@pytest.fixture(scope="module")
def urls():
    odd = [
        None, "", "no scheme", "http://", "http://ÉTÉ.Example.ORG/es/x", "https://example.org/en/12?a=1://b/c", "http://org",
        "http://org/", "http://notorg/", "http://a.com/fr/1#x", "http://a.com/de/?q=1&r=2", "ftp://b.com?x/de/", "x://a.com/de/\n/y",
        "http://net/" + "long/" * 3000,
    ]
    rng = random.Random(4)
    hosts = ["a.example.org", "b.example.com", "c.example.net"]
    return odd + [f"https://{rng.choice(hosts)}/{rng.choice(['fr', 'de', 'en'])}/{rng.randrange(3000)}" for _ in range(400)]


def test_rules_decide_and_every_url_gets_a_verdict(spark, urls):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    assert len(judged) == len(urls)
    for i, url in enumerate(urls):
        host, path = split_by_hand(url)
        rule = rule_by_hand(host, path)
        assert (judged[i].host, judged[i].path, judged[i].rule) == (host, path, rule)
        assert judged[i].verdict in (("allow", "block") if rule is None else ("block" if URL_RULES[rule] else "allow",))
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_trees_learn_the_form_of_blocked_urls(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    spam = lambda host: f"http://{host}/{word(4)}/{rng.randrange(10**12)}?a=1&b=2&c=3"
    plain = lambda host: f"http://{host}/{word(9)}"
    labelled = [spam("bad.test") for _ in range(300)] + [plain("good.test") for _ in range(300)]
    unknown = [(spam("new.example"), "block") for _ in range(50)] + [(plain("new.example"), "allow") for _ in range(50)]
    pages = spark.createDataFrame([(u, None) for u in labelled] + unknown, "url string, wanted string")
    judged = judge_urls(pages, {"bad.test/": True, "good.test/": False}).where("wanted is not null")
    assert judged.where("wanted = verdict").count() >= 90


def test_copies_of_a_url_do_not_fill_the_sample(spark):
    rows = [(f"https://h{i}.test/{'x' * i}", f"h{i}.test", "/" + "x" * i, 0.5, i % 2 == 0) for i in range(30)]
    copies = spark.createDataFrame([r for r in rows for _ in range(40)], "url string, host string, path string, suffix_blocked double, blocked boolean")
    assert fit_trees(copies, sample=30) is not None


def test_ordinal_model_recovers_thresholds():
    rng = np.random.default_rng(1)
    x = rng.normal(size=20_000)
    grades = np.digitize(2 * x + rng.logistic(size=len(x)), [-1.0, 0.5, 2.0])
    model = fit_ordinal(np.zeros(len(x), int), x, np.arange(len(x)), grades, 4, steps=400)
    assert model.weights[0] == pytest.approx(2, abs=0.15)
    assert model.thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.15)
    assert model.chances(np.array([-3.0, 0.0, 9.0])).sum(1) == pytest.approx(1)


def test_grades_of_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    ratings = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).alias("grade"))
    model = train_grader(documents, ratings.where("doc_id % 4 > 0"), n_grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    held_out = ratings.where("doc_id % 4 = 0").join(add_grades(documents, model, wanted=2), "doc_id")
    kept = {r.grade: (r.kept, r.expected) for r in held_out.groupBy("grade").agg(
        F.avg((F.col("grades.tail") >= 0.5).cast("int")).alias("kept"), F.avg("grades.expected").alias("expected")
    ).collect()}
    assert kept[2][0] > 0.97 and kept[1][0] < 0.3 and kept[0][0] < 0.4
    assert max(kept[0][1], kept[1][1]) < kept[2][1]


def test_grader_with_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "a b", 0), (3, "x " * 50_000, 0)], "doc_id long, text string, expected int")
    ratings = spark.createDataFrame([(1, 0), (2, None), (None, 1), (3, 1), (3, 1)], "doc_id long, grade int")
    for rated in (ratings, ratings.limit(0)):
        model = train_grader(documents, rated, n_grades=2)
        rows = add_grades(documents, model, wanted=1).collect()
        assert len(rows) == 4 and all(0 <= r.grades.tail <= 1 for r in rows)
    assert add_grades(documents.limit(0), model, wanted=1).count() == 0
