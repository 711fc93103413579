"""Finds and removes benchmark passages in training documents.

Benchmark texts are cut into phrases of ``WINDOW`` consecutive words. Documents
are taken in shards: the words of a shard go into an FM-index, all phrases are
searched in it at once, and the words of their occurrences are merged into spans.
Words outside the phrases' vocabulary only separate occurrences, so a run of them
takes one symbol of the index.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from sparkfit.llm.fm_index import FMIndex
from sparkfit.llm.frames import free_name, stored

WINDOW = 10

# Documents in a shard.
SHARD = 1000

# Bytes of benchmark text whose phrases are broadcast at once.
BLOCK_BYTES = 32 << 20

# Letters A-Z become lower case; ASCII characters other than letters and digits become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
WORD = re.compile(rb"[^ ]+")

HITS = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"
HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])

SEPARATOR = 1


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all other non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers, and the items that hold each one."""

    numbers: dict[bytes, int]
    patterns: np.ndarray
    lengths: np.ndarray
    first_owner: np.ndarray
    owners: np.ndarray
    items: list[str]


def compile_phrases(rows, window: int = WINDOW) -> Phrases:
    """Phrases of ``(item id, text)`` rows; a text of fewer words is one phrase, one without words has none."""
    held: dict[tuple[bytes, ...], set[int]] = {}
    items: dict[str, int] = {}
    for item, text in rows:
        words = tuple(split_words(text))
        owner = None if item is None else items.setdefault(item, len(items))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            held.setdefault(words[i : i + window], set()).update([] if owner is None else [owner])
    numbers = {w: n for n, w in enumerate(sorted({w for phrase in held for w in phrase}), SEPARATOR + 1)}
    patterns = np.zeros((len(held), window), np.int32)
    for row, phrase in zip(patterns, held):
        row[window - len(phrase) :] = [numbers[w] for w in phrase]
    return Phrases(
        numbers,
        patterns,
        np.array([len(p) for p in held], np.int64),
        np.cumsum([0, *(len(o) for o in held.values())]),
        np.array([o for owners in held.values() for o in sorted(owners)], np.int64),
        list(items),
    )


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for each ``i``."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def find_occurrences(words: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Start positions in ``words`` and phrase rows of all occurrences; ``words`` ends with 0."""
    shortest = phrases.lengths.min(initial=len(words) + 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], words > 0, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= shortest
    starts, ends = starts[long_enough], ends[long_enough]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = _spread(starts, ends - starts + 1)  # each run with the word after it as its separator
    symbols = words[places]
    symbols[np.cumsum(ends - starts + 1) - 1] = SEPARATOR
    index = FMIndex(symbols)
    low, high = index.search(phrases.patterns, phrases.lengths)
    found = index.locate(_spread(low, high - low))
    return places[found], np.repeat(np.arange(len(low)), high - low)


def find_in_shard(texts: list[str | None], phrases: Phrases) -> list[dict]:
    """For each text its word count, the merged spans of hit words and the ids of items found."""
    number = phrases.numbers.get
    rows = [np.array([number(w, 0) for w in split_words(t)] + [0], np.int32) for t in texts]
    sizes = np.array([len(r) for r in rows], np.int64)
    offsets = np.cumsum(sizes) - sizes
    at, phrase = find_occurrences(np.concatenate(rows), phrases) if rows else (np.zeros(0, int),) * 2
    change = np.bincount(at, minlength=sizes.sum() + 1) - np.bincount(
        at + phrases.lengths[phrase], minlength=sizes.sum() + 1
    )
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(change) > 0, [False]]).astype(np.int8)))
    out = [{"n_words": int(n) - 1, "spans": [], "items": []} for n in sizes]
    for first, end in zip(edges[::2], edges[1::2]):
        doc = int(np.searchsorted(offsets, first, "right")) - 1
        out[doc]["spans"].append({"first": int(first - offsets[doc]), "last": int(end - offsets[doc]) - 1})
    docs = np.searchsorted(offsets, at, "right") - 1
    doc, phrase = np.divmod(np.unique(docs * len(phrases.lengths) + phrase), max(1, len(phrases.lengths)))
    owned = np.diff(phrases.first_owner)[phrase]
    owner = phrases.owners[_spread(phrases.first_owner[phrase], owned)]
    pairs = np.unique(np.repeat(doc, owned) * (len(phrases.items) + 1) + owner)
    for doc, item in zip(*np.divmod(pairs, len(phrases.items) + 1)):
        out[doc]["items"].append(phrases.items[item])
    return out


def merge_hits(known: dict, new: dict) -> dict:
    """Hits of one text from two blocks of phrases; overlapping and touching spans become one."""
    spans: list[dict] = []
    for span in sorted(known["spans"] + new["spans"], key=lambda s: s["first"]):
        if spans and span["first"] <= spans[-1]["last"] + 1:
            spans[-1]["last"] = max(spans[-1]["last"], span["last"])
        else:
            spans.append(dict(span))
    return {"n_words": new["n_words"], "spans": spans, "items": sorted({*known["items"], *new["items"]})}


def _finder(broadcast):
    @arrow_udf(HITS)
    def find(texts: pa.Array, known: pa.Array) -> pa.Array:
        merged = []
        for first in range(0, len(texts), SHARD):
            found = find_in_shard(texts.slice(first, SHARD).to_pylist(), broadcast.value)
            before = known.slice(first, SHARD).to_pylist()
            merged += [merge_hits(k, f) if k else f for k, f in zip(before, found)]
        return pa.array(merged, HITS_ARROW)

    return find


def find_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    hits: str = "hits",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the column ``hits`` with word count, hit spans (word positions, inclusive) and found item ids.

    All rows and columns of ``documents`` stay, repeated rows included. A null or
    empty text has no words and no hits; a benchmark without words hits nothing.
    Repeated items count once; an item without an id marks words but is not listed.
    ``hits`` must not be a column of ``documents``. Phrases are broadcast in blocks of
    about ``block_bytes`` of benchmark text; beyond one block the documents are read
    once for each, with the hits so far stored in between.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    items = benchmark.select(F.col(item).cast("string"), F.col(item_text))
    found = documents.withColumn(hits, F.lit(None).cast(HITS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block)
        phrases = spark.sparkContext.broadcast(compile_phrases(rows.toLocalIterator()))
        if block:
            found = stored(found, "benchmark-hits")
        found = found.withColumn(hits, _finder(phrases)(F.col(text), F.col(hits)))
    return found


def cut_words(text: str, spans: list[dict]) -> str:
    """``text`` without the characters from the first to the last word of each span."""
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data.translate(WORD_BYTES))]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : places[span["first"]][0]])
        at = places[span["last"]][1]
    return b"".join([*kept, data[at:]]).decode()


@arrow_udf(StringType())
def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    spans = hits.field("spans").to_pylist()
    return pa.array([cut_words(t, s) if s else t for t, s in zip(texts.to_pylist(), spans)], pa.string())


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``documents`` with all benchmark passages cut from their texts.

    A document left without any word goes; documents without a hit stay as they
    are, those with null or empty text included. Options are those of
    ``find_benchmark_hits``.
    """
    hits = free_name(documents, "hits")
    # Stored, as finding and cutting in one task would need twice as many Python processes.
    found = stored(find_benchmark_hits(documents, benchmark, hits, text, **options), "benchmark-hits")
    hit_words = F.aggregate(
        F.col(hits)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1
    )
    left = found.where((F.col(hits)["n_words"] == 0) | (hit_words < F.col(hits)["n_words"]))
    return left.withColumn(text, _cut(F.col(text), F.col(hits))).select(*documents.columns)
