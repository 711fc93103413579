"""Corpus jobs: each takes ``(spark, folder of tables)`` and returns its full result.

The jobs that tokenize read the tokenizer files in the folder ``tokenizers``, by
default the one that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.cell_clustering import cluster_vectors
from sparkfit.llm.decontamination import find_benchmark_hits
from sparkfit.llm.frames import stored
from sparkfit.llm.line_dedup import add_repeated_lines, kept_text, split_lines
from sparkfit.llm.main_text import add_main_text, train_extractor
from sparkfit.llm.near_duplicates import add_duplicate_groups
from sparkfit.llm.packing import cut_documents, pack_sequences
from sparkfit.llm.page_layouts import labelled_pages
from sparkfit.llm.quality_classifier import add_grades, train_grader
from sparkfit.llm.quality_rules import fails_fixed_rules, judge_quality
from sparkfit.llm.ranked_search import rank_documents
from sparkfit.llm.secrets import add_secret_spans
from sparkfit.llm.token_counts import add_token_counts
from sparkfit.llm.token_files import read_token_files, write_token_files
from sparkfit.llm.url_filter import judge_urls
from sparkfit.session import checkpoint_root, read_table

# Beginnings of URLs whose pages are wanted (False) or blocked (True).
URL_RULES = {"org/": False, "example.org/es/": True, "example.org/en/1": True, "com/fr/": False, "com/de/": True}


def _texts(spark: SparkSession, tables: str, *more: str) -> DataFrame:
    return read_table(spark, tables, "documents").select("doc_id", "text", *more)


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of how many items."""
    found = find_benchmark_hits(_texts(spark, tables), read_table(spark, tables, "benchmark"), "hits")
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Store all documents as token ids and report, from the files, where each one stands."""
    path = f"{checkpoint_root(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(_texts(spark, tables), path, _tokenizer("word_bpe_49k.json", tokenizers), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host and path of each page's URL, the rule that decides it, and whether it is allowed or blocked."""
    return judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), URL_RULES).drop("url")


def quality_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of each document: 0 toxic, 1 of low quality, 2 good; those that are probably good stay."""
    documents = _texts(spark, tables)
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality").isNotNull(), F.col("quality") + 1)
    ratings = read_table(spark, tables, "labels").select("doc_id", grade.alias("grade"))
    graded = add_grades(documents, train_grader(documents, ratings, n_grades=3), wanted=2)
    return graded.select(
        "doc_id",
        F.col("grades.expected").alias("expected_grade"),
        F.col("grades.tail").alias("good_probability"),
        (F.col("grades.tail") >= 0.5).alias("kept"),
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines of each document repeat one of an earlier document, and a digest of what stays."""
    found = add_repeated_lines(_texts(spark, tables), "dropped")
    return found.select(
        "doc_id",
        F.size(split_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("dropped")), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document stands among training sequences of 2048 tokens."""
    pieces = cut_documents(_texts(spark, tables), _tokenizer("byte_bpe_50k.json", tokenizers), end_id=0)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_sequences(digests)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The measures of each document, and whether the fixed and the adaptive rules keep it."""
    judged = judge_quality(_texts(spark, tables, "lang", "source"), "measures", "kept")
    return judged.select("doc_id", "measures.*", fails_fixed_rules(F.col("measures")).alias("base_failed"), "kept")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """The credentials in each document by kind, with their places."""
    found = add_secret_spans(_texts(spark, tables), "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    plain = F.filter("found", lambda s: s["kind"] != "checked")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of documents at least 85% alike that each document belongs to; the smallest id of a group stays."""
    groups = add_duplicate_groups(_texts(spark, tables), similarity=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it has more than ``limit`` tokens."""
    counted = add_token_counts(_texts(spark, tables), _tokenizer("byte_bpe_50k.json", tokenizers), "n_tokens")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of each embedding among 16, its squared distance, and how spread out the clusters are."""
    labels, centroids = cluster_vectors(read_table(spark, tables, "embeddings"), k=16, rounds=3, size=64)
    labels = stored(labels, "clusters")
    spread = dict(labels.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    rows = [(c, inertia, sum(spread.values()), digest(c)) for c, inertia in spread.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labels.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article on each web page, without the menus, adverts, comments and other parts around it."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    extracted = add_main_text(pages, train_extractor(labelled_pages()), "text")
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return rank_documents(_texts(spark, tables), read_table(spark, tables, "benchmark"), k=20)
