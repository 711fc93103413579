"""Ranks documents for text queries with Block-Max MaxScore over shards of the corpus.

Every task indexes its documents in shards and stores them. Once the counts of all
shards are known, each shard is searched for all queries, and the best documents of
all tasks are merged. The index holds the terms of the queries, as no other can score.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.decontamination import split_words
from sparkfit.llm.frames import stored
from sparkfit.llm.postings import SHARD, Scoring, Searcher, Shard, index_shard, term_weights
from sparkfit.operators.indexing import top_k_per_group

# Bytes of query text whose terms are indexed at once.
BLOCK_BYTES = 8 << 20

# Stands for a missing id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max

PACKED = ("narrow", "wide")
INDEX = "ids array<bigint>, " + ", ".join(
    f"{f.name} {'binary' if f.name in PACKED else 'array<int>'}" for f in fields(Shard)
)
HITS = "query int, doc_id bigint, score bigint"
HITS_ARROW = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _store_shard(ids: pa.Array, shard: Shard) -> pa.RecordBatch:
    columns = {"ids": pa.array([ids], pa.list_(pa.int64()))}
    for field, values in zip(fields(Shard), astuple(shard)):
        if field.name in PACKED:
            columns[field.name] = pa.array([values.tobytes()], pa.binary())
        else:
            columns[field.name] = pa.array([values.astype(np.int32)], pa.list_(pa.int32()))
    return pa.RecordBatch.from_pydict(columns)


def _load_shard(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, Shard]:
    values = {
        "narrow": np.frombuffer(row["narrow"].as_py(), np.uint8),
        "wide": np.frombuffer(row["wide"].as_py(), np.uint32),
    }
    for field in fields(Shard):
        if field.name not in PACKED:
            values[field.name] = row[field.name].values.to_numpy().astype(np.int64)
    values["is_wide"] = values["is_wide"] > 0
    return row["ids"].values.fill_null(NO_ID).to_numpy(), Shard(**values)


def _indexer(numbers, shard: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), shard):
                ids, texts = (column.slice(first, shard) for column in batch.columns)
                yield _store_shard(ids, index_shard(texts.to_pylist(), numbers.value))

    return run


def _searcher(queries, scoring: Scoring, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.value]
        for batch in batches:
            for row in range(len(batch)):
                ids, shard = _load_shard({name: batch.column(name)[row] for name in batch.schema.names})
                searcher = Searcher(shard, scoring)
                for n, (terms, repeats) in enumerate(queries.value):
                    known_ids, known = best[n]
                    least = int(known[-1]) if len(known) == k else 1
                    found, scores = searcher.search(terms, repeats, k, least)
                    if len(found):
                        all_ids, scores = np.append(known_ids, ids[found]), np.append(known, scores)
                        order = np.lexsort((all_ids, -scores))[:k]
                        best[n] = all_ids[order], scores[order]
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*best))
        query = np.repeat(np.arange(len(best)), [len(scores) for _, scores in best])
        columns = [pa.array(query, pa.int32()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, schema=HITS_ARROW)

    return run


def _search_block(documents: DataFrame, items: list[Counter], k: int, shard: int) -> DataFrame:
    """Hits of the queries in ``items``; each counts its terms."""
    spark = documents.sparkSession
    numbers = {term: n for n, term in enumerate(sorted(set().union(*items)))}
    shared = spark.sparkContext.broadcast(numbers)  # bounded by the bytes of a block of queries
    index = stored(documents.mapInArrow(_indexer(shared, shard), INDEX), "search-index")

    total = lambda values: F.coalesce(F.sum(values), F.lit(0)).cast("bigint")
    with_terms = F.size(F.filter("lengths", lambda n: n > 0))
    all_terms = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, more: n + more)
    n_documents, n_terms = index.agg(total(with_terms), total(all_terms)).first()
    lists = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list"))
    counts = np.zeros(len(numbers), np.int64)
    for row in lists.groupBy("list.terms").agg(F.sum("list.sizes").alias("n")).collect():  # one for each query term
        counts[row.terms] = row.n

    scoring = Scoring(term_weights(counts, n_documents), n_documents, n_terms)
    queries = [(np.array([numbers[t] for t in terms], np.int64), np.array([*terms.values()], np.int64)) for terms in items]
    return index.mapInArrow(_searcher(spark.sparkContext.broadcast(queries), scoring, k), HITS)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    shard: int = SHARD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` best documents for every query: ``item``, ``rank`` from 1, ``doc_id``, ``score`` (above 0).

    Terms are runs of ASCII letters, digits and all other non-ASCII characters, with A-Z
    in lower case. Equal scores are ranked by ascending id. Null and empty texts have no
    terms: such documents are never found, such queries find nothing. Repeated documents
    are ranked one by one; texts of repeated queries with one id count as one query, equal
    texts once. An empty table gives no rows. Other columns are ignored. Ids of documents
    are integers. Queries are taken in blocks of about ``block_bytes`` of text, each with
    one pass over the documents.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("bigint"), F.col(text))
    texts = queries.select(F.col(item), F.col(item_text).alias("query_text")).distinct()
    size = texts.agg(F.sum(F.octet_length("query_text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    schema = texts.select(F.lit(0).alias("query"), F.col(item)).schema
    found = None
    for block in range(blocks):
        items: dict[object, Counter] = {}
        for key, query in texts.where(F.pmod(F.xxhash64(item), F.lit(blocks)) == block).toLocalIterator():
            items.setdefault(key, Counter()).update(split_words(query))
        names = spark.createDataFrame([*enumerate(items)], schema)
        hits = _search_block(rows, [*items.values()], k, shard)
        named = hits.join(F.broadcast(names), "query").select(item, "doc_id", "score")  # as small as the block
        found = named if found is None else found.union(named)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = top_k_per_group(found, [item], order, k)
    return ranked.select(item, "rank", F.col("doc_id").alias(doc_id), "score")
