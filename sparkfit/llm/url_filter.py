"""Allows or blocks URLs by rules and, where no rule fits, by boosted trees.

The trees see only the form of a URL: lengths, depth, digits, entropy, parameters
and how often labelled URLs under the same host suffix were blocked. They learn from
the URLs that a rule decides. Everything runs as Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.frames import free_name, lower_ascii, stored

# Labelled URLs that the trees learn from, at most.
SAMPLE = 20_000

# A suffix counts as if it had so many more labelled URLs with the average share of blocked ones.
PRIOR_URLS = 20

FEATURES = [
    "url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_ratio", "host_digit_ratio",
    "host_entropy", "path_entropy", "parameters", "hyphens", "suffix_blocked",
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of ``url``; both are empty where it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + F.lit(3))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + F.lit(1)), r"^[^?#]*", 0)
    return lower_ascii(host), path


def fitting_rule(host: Column, path: Column, rules: dict[str, bool]) -> Column:
    """The longest of ``rules`` (``host/path`` to blocked) that fits, or null.

    A rule holds for its host and all hosts below it, and for paths that start with its own.
    """

    def fits(rule: str) -> Column:
        rule_host, _, rule_path = rule.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)], F.lit(None))


def entropy(text: Column) -> Column:
    """Bits per character of ``text``; 0 where it is empty."""
    length = F.char_length(text)

    def bits(character: Column) -> Column:
        share = (length - F.char_length(F.replace(text, character, F.lit("")))) / length
        return -share * F.log2(share)

    characters = F.array_distinct(F.split(text, ""))
    return F.when(length > 0, F.aggregate(characters, F.lit(0.0), lambda total, c: total + bits(c))).otherwise(0.0)


def host_suffix(host: Column) -> Column:
    """The last two labels of ``host``."""
    return F.substring_index(host, ".", -2)


def _add_features(urls: DataFrame) -> DataFrame:
    """Features of the columns ``url``, ``host``, ``path`` and ``suffix_blocked``."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    count = lambda text, characters: F.char_length(text) - F.char_length(F.translate(text, characters, ""))
    ratio = lambda text: F.coalesce(F.try_divide(count(text, "0123456789"), F.char_length(text)), F.lit(0.0))
    return urls.select(
        "*",
        F.char_length(url).alias("url_length"),
        F.char_length(host).alias("host_length"),
        F.char_length(path).alias("path_length"),
        count(host, ".").alias("host_labels"),
        count(path, "/").alias("path_depth"),
        ratio(url).alias("digit_ratio"),
        ratio(host).alias("host_digit_ratio"),
        entropy(host).alias("host_entropy"),
        entropy(path).alias("path_entropy"),
        count(url, "=").alias("parameters"),
        count(url, "-").alias("hyphens"),
    )


def _assemble(urls: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_add_features(urls))


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """For each host suffix the smoothed share of blocked URLs, and for the null suffix that of all."""
    blocked = F.col("blocked").cast("double")
    overall = labelled.agg(F.coalesce(F.avg(blocked), F.lit(0.5))).first()[0]
    share = (F.sum(blocked) + PRIOR_URLS * overall) / (F.count("*") + PRIOR_URLS)
    known = labelled.groupBy(host_suffix(F.col("host")).alias("suffix")).agg(share.alias("suffix_blocked"))
    return known.withColumn("average", F.lit(overall))


def fit_trees(labelled: DataFrame, sample: int = SAMPLE, seed: int = 7) -> GBTClassificationModel | None:
    """Boosted trees for the rows ``url, host, path, suffix_blocked, blocked``; none if all labels are equal.

    At most ``sample`` distinct URLs are used, chosen by a hash.
    """
    chosen = labelled.distinct().orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(sample)
    rows = stored(_assemble(chosen).select("features", F.col("blocked").cast("double").alias("label")), "labelled-urls")
    if rows.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=seed).fit(rows)


def judge_urls(pages: DataFrame, rules: dict[str, bool], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages``.

    ``rules`` is a short list of ``host/path`` beginnings and whether they block. URLs
    that no rule decides get the trees' verdict; without labelled URLs of both kinds,
    that of the more frequent one, or allow. All rows stay, repeated rows included. Of columns
    named like an added one, only the added one is returned.
    """
    added = ("host", "path", "rule", "verdict")
    others = [c for c in pages.columns if c.lower() not in added]
    row = free_name(pages, "page")
    host, path = split_url(F.col(url))
    parts = pages.select(F.struct(*others).alias(row), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(b)) for r, b in rules.items()], F.lit(None).cast("boolean"))
    ruled = ruled.withColumn("blocked", by_rule)

    labelled = ruled.where("blocked is not null").select("url", "host", "path", "blocked")
    suffixes = stored(suffix_statistics(labelled), "url-suffixes")  # its size decides how it is joined
    average = (suffixes.select("average").first() or [0.0])[0]

    def with_suffix(urls: DataFrame) -> DataFrame:
        joined = urls.join(suffixes.drop("average"), host_suffix(F.col("host")) == F.col("suffix"), "left")
        return joined.drop("suffix").fillna(average, ["suffix_blocked"])

    trees = fit_trees(with_suffix(labelled))
    if trees:
        judged = trees.transform(_assemble(with_suffix(ruled)))
        by_form = F.col("prediction") == 1
    else:
        judged, by_form = ruled, F.lit(average > 0.5)
    verdict = F.when(F.coalesce("blocked", by_form), "block").otherwise("allow")
    return judged.select(f"{row}.*", "host", "path", "rule", verdict.alias("verdict"))
