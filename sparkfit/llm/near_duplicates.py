"""Groups documents whose sets of word shingles are nearly the same.

Exact copies are one document from the start. For the others, the minima of many
universal hash functions are cut into bands; documents that share a band are
candidates and form coarse groups. Inside these, signatures are compared first,
and full shingle sets decide. Linked documents then form components.

Large coarse groups are cut into blocks. Each block is first compared with itself
and with the group's first document. Only documents that this leaves apart from the
first one are compared with the other blocks, so a tight group of near copies takes
time in proportion to its size.
"""

from fractions import Fraction
from functools import cache
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkfit.llm.components import connected_components
from sparkfit.llm.frames import free_name, stored

SHINGLE = 5

# Jaccard similarity from which two documents are near duplicates, unless the caller sets another.
SIMILARITY = 0.8

# A pair at the similarity limit shares no band in at most this share of cases.
MISSED = 1 / 85_000

# Bands are as long as this many hash functions allow: long bands join fewer documents that are not similar.
FUNCTIONS = 150

# Documents in a block.
BLOCK = 200

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

SIGNATURE = "struct<n_shingles: bigint, content: binary, minima: binary, bands: array<bigint>>"
SIGNATURE_ARROW = pa.struct([
    ("n_shingles", pa.int64()), ("content", pa.binary()), ("minima", pa.binary()), ("bands", pa.list_(pa.int64())),
])

_random = np.random.default_rng(5)
WORD_FACTORS = _random.integers(1 << 63, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def band_shape(similarity: float) -> tuple[int, int]:
    """Number of bands and of minima in each, so that pairs at the limit ``similarity`` share one."""

    def bands(rows: int) -> int:
        apart = 1 - similarity**rows
        return ceil(log(MISSED) / log(apart)) if apart else 1

    rows = 1
    while rows < FUNCTIONS and (rows + 1) * bands(rows + 1) <= FUNCTIONS:
        rows += 1
    return bands(rows), rows


def least_agreement(similarity: float, functions: int) -> float:
    """Share of equal minima under which a pair cannot be a link: eight standard deviations below the limit."""
    return similarity - 8 * sqrt(similarity * (1 - similarity) / functions)


@cache
def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and addends of ``count`` universal hash functions."""
    factors, addends = np.random.default_rng(6).integers(1 << 63, size=(2, count, 1), dtype=np.uint64)
    return factors * np.uint64(2) + np.uint64(1), addends


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().translate(LOWER).split()


def shingles(words: list[bytes]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words; fewer words are one run."""
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - SHINGLE + 1)
    mixed = np.zeros(runs, np.uint64)
    for factor, start in zip(WORD_FACTORS, range(len(words) - runs + 1)):
        mixed += hashes[start : start + runs] * factor
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * WORD_FACTORS[0])


def minima(hashes: np.ndarray, functions: int) -> np.ndarray:
    """The smallest value of each universal hash function over a set, in 32 bits."""
    factors, addends = hash_functions(functions)
    least = np.full(functions, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(hashes), 2048):
        values = hashes[start : start + 2048] * factors + addends
        np.minimum(least, values.min(1) >> np.uint64(32), out=least)
    return least.astype("<u4")


def signature(text: str | None, similarity: float) -> dict:
    words = split_words(text)
    if not words:
        return {"n_shingles": 0, "content": None, "minima": None, "bands": []}
    found = shingles(words)
    shape = band_shape(similarity)
    least = minima(found, shape[0] * shape[1])
    bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) for i, band in enumerate(least.reshape(shape))]
    return {
        "n_shingles": len(found),
        "content": xxhash.xxh3_128_digest(b" ".join(words)),
        "minima": least.astype(np.uint8).tobytes(),  # the lowest byte of each is enough to compare
        "bands": np.array(bands, np.uint64).view(np.int64).tolist(),
    }


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1  # new numbers for shingles that several sets hold
    held = count[number] > 1
    owners, columns = owners[held], shared[number[held]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        part = slice(*np.searchsorted(columns, [first, first + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owners[part], columns[part] - first] = 1
        common += holds @ holds.T
    return common


def find_links(
    ids: np.ndarray, texts: list[str], minima: np.ndarray, compare: np.ndarray, similarity: float
) -> list[tuple[int, int]]:
    """Links that join all similar documents among those that ``compare`` (a square of booleans) pairs up.

    Linked documents are joined to the smallest id among them, not each to each.
    """
    agreement = np.zeros(compare.shape, np.int32)
    for column in minima.T:
        agreement += column[:, None] == column
    compare = compare & (agreement >= least_agreement(similarity, minima.shape[1]) * minima.shape[1])
    np.fill_diagonal(compare, False)
    near = np.flatnonzero(compare.any(0) | compare.any(1))
    if not len(near):
        return []
    near = near[np.argsort(ids[near], kind="stable")]
    sets = [shingles(split_words(texts[i])) for i in near]
    common, sizes = common_shingles(sets), np.array([len(s) for s in sets])
    limit = Fraction(similarity).limit_denominator(10_000)  # a float would miss some pairs right at the limit
    common = common.astype(np.int64)
    linked = limit.denominator * common >= limit.numerator * (sizes[:, None] + sizes - common)
    linked &= (compare | compare.T)[np.ix_(near, near)]
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(near)), None
    while before is None or (label != before).any():
        before, label = label, np.where(linked, label, len(near)).min(1)
    return [(int(a), int(b)) for a, b in zip(ids[near], ids[near[label]]) if a != b]


def _compare_block(rows: pa.Table, similarity: float) -> pa.Table:
    """Links within one group of rows: documents marked ``left`` against those marked ``right``."""
    column = lambda name: rows.column(name).to_numpy()
    minima = np.array([np.frombuffer(m, np.uint8) for m in rows.column("minima").to_pylist()])
    compare = column("left").astype(bool)[:, None] & column("right").astype(bool)
    links = find_links(column("doc"), rows.column("text").to_pylist(), minima, compare, similarity)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"node": pa.array(a, pa.int64()), "other": pa.array(b, pa.int64())})


def _links(rows: DataFrame, similarity: float, *keys: str) -> DataFrame:
    def compare(block: pa.Table) -> pa.Table:
        return _compare_block(block, similarity)

    # Dealt by all keys, as joins before leave the blocks of one group together.
    return rows.repartition(*keys).groupBy(*keys).applyInArrow(compare, "node bigint, other bigint")


def _block(doc: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(doc), blocks)


def _numbers(blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), blocks - 1)


def candidate_groups(distinct: DataFrame) -> DataFrame:
    """``doc`` and ``group`` of all documents that are joined by shared bands."""
    bands = distinct.select("doc", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub < last")
    joined = bands.join(shared.select("band", "hub"), "band").where("doc > hub").select("doc", "hub").distinct()
    groups = connected_components(joined).toDF("doc", "group")
    return groups.union(groups.select("group", "group").distinct())


def similar_documents(documents: DataFrame, distinct: DataFrame, doc_id: str, text: str, similarity: float) -> DataFrame:
    """Links (``node``, ``other``) that join all similar documents of ``distinct``."""
    groups = candidate_groups(distinct)
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    texts = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    members = groups.join(sizes, "group").join(distinct.select("doc", "minima"), "doc").join(texts, "doc")
    members = stored(members, "near-duplicate-candidates")

    own = F.when(F.col("doc") == F.col("group"), _numbers(F.col("blocks"))).otherwise(F.array(_block("doc", F.col("blocks"))))
    all_sides = members.select("*", F.explode(own).alias("block"), F.lit(True).alias("left"), F.lit(True).alias("right"))
    within = stored(_links(all_sides, similarity, "group", "block"), "links")

    large = members.where("blocks > 1")
    apart = large.join(connected_components(within), F.col("doc") == F.col("node"), "left").where(
        (F.col("doc") != F.col("group")) & ~F.col("component").eqNullSafe(F.col("group"))
    )
    apart = apart.select(*members.columns)
    counts = apart.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("apart_blocks"))
    left = apart.join(counts, "group").select(
        "group", "doc", "minima", "text", _block("doc", F.col("apart_blocks")).alias("apart_block"),
        F.explode(_numbers(F.col("blocks"))).alias("block"), F.lit(True).alias("left"), F.lit(False).alias("right"),
    )
    right = large.join(counts, "group").select(
        "group", "doc", "minima", "text", F.explode(_numbers(F.col("apart_blocks"))).alias("apart_block"),
        _block("doc", F.col("blocks")).alias("block"), F.lit(False).alias("left"), F.lit(True).alias("right"),
    )
    return within.union(_links(left.union(right), similarity, "group", "apart_block", "block"))


def add_duplicate_groups(
    documents: DataFrame,
    n_shingles: str = "n_shingles",
    component: str = "component_id",
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """``doc_id`` with the size of its shingle set and the smallest id among all documents linked to it.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity``; links carry on from document to document. Texts
    without words have an empty set and are linked with nothing. Rows without an id
    are their own group, with a null ``component``. One row for each row of
    ``documents``; rows with the same id must have the same text.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")

    @arrow_udf(SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array((signature(t.as_py(), similarity) for t in texts), SIGNATURE_ARROW)

    signed = documents.select(F.col(doc_id).cast("bigint").alias("doc"), sign(F.col(text)).alias("signature"))
    signed = stored(signed.select("doc", "signature.*"), "signatures")
    distinct = signed.where("doc is not null and content is not null").groupBy("content").agg(
        F.min("doc").alias("doc"), F.first("minima").alias("minima"), F.first("bands").alias("bands")
    )
    distinct = stored(distinct, "distinct-texts")
    components = connected_components(similar_documents(documents, distinct, doc_id, text, similarity))
    of_text = distinct.select("content", F.col("doc").alias("node")).join(components, "node", "left")
    of_text = of_text.select("content", F.coalesce("component", "node").alias("component"))
    return signed.join(of_text, "content", "left").select(
        F.col("doc").alias(doc_id), F.col("n_shingles").alias(n_shingles), F.coalesce("component", "doc").alias(component)
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``documents`` without those that are linked to a smaller id; all else stays as it is."""
    groups = add_duplicate_groups(documents, doc_id=doc_id, text=text, similarity=similarity)
    key = free_name(documents, "duplicate")
    later = groups.where(F.col("component_id") < F.col(doc_id)).select(F.col(doc_id).alias(key)).distinct()
    return documents.join(later, F.col(doc_id) == F.col(key), "left_anti")
