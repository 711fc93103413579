"""Stores a corpus as token ids in a compact binary form and reads it back.

Documents are stored in ascending id order, in blocks. Within a block, ids are
numbered by falling frequency, so that frequent ones take one byte and rare ones
two to four. The byte lengths are kept apart, in two bits for each id; reading
looks up four lengths at once in a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.llm.tokens import encode_text

BLOCK_TOKENS = 1 << 20

# For each control byte, which of the four bytes of each of its four ids are stored.
STORED = np.array(
    [[place <= control >> 2 * i & 3 for i in range(4) for place in range(4)] for control in range(256)]
)

BLOCKS = """part int, before bigint, doc_ids array<bigint>, sizes array<bigint>,
    by_rank binary, control binary, data binary"""
BLOCKS_ARROW = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("by_rank", pa.binary()), ("control", pa.binary()), ("data", pa.binary()),
])
TEXTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
TEXTS_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by falling frequency, the control bytes, and the bytes of each id's rank."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    ranks = np.zeros(len(counts), "<u4")
    ranks[by_rank] = np.arange(len(by_rank))
    codes = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    codes[: len(ids)] = ranks[ids]
    more = (codes > 0xFF).astype(np.uint8) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return by_rank.tobytes(), control.tobytes(), codes.view(np.uint8)[STORED[control].ravel()].tobytes()


def unpack_ids(by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first ``n`` ids of a block."""
    stored = STORED[np.frombuffer(control, np.uint8)].ravel()
    codes = np.zeros(len(stored), np.uint8)
    codes[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(by_rank, "<u4")[codes.view("<u4")[:n]]


def _write_blocks(tokenizer: str, end_id: int):
    end = np.uint32(end_id).tobytes()

    def block(before: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        packed = pack_ids(np.frombuffer(b"".join(texts), "<u4"))
        row = [TaskContext.get().partitionId(), before, doc_ids, [len(t) // 4 for t in texts], *packed]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS_ARROW)], schema=BLOCKS_ARROW)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, size, doc_ids, texts = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                doc_ids.append(doc_id.as_py())
                texts.append(encode_text(tokenizer, text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block(before, doc_ids, texts)
                    before, size, doc_ids, texts = before + size, 0, [], []
        if texts:
            yield block(before, doc_ids, texts)

    return write


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode all texts, each followed by ``end_id``, and store them under ``path`` in ascending id order.

    A null text counts as empty. Rows with the same id follow each other in the
    order of their texts; rows without an id come first. Other columns are not
    stored. Every executor needs the tokenizer file. An empty table gives no blocks.
    """
    rows = documents.select(F.col(doc_id).cast("bigint"), F.col(text))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, F.col(doc_id)).sortWithinPartitions(doc_id, text)
    ordered.mapInArrow(_write_blocks(tokenizer, end_id), BLOCKS).write.parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.array(row["sizes"])
            ids = unpack_ids(row["by_rank"], row["control"], row["data"], sizes.sum())
            starts = np.cumsum(sizes) - sizes
            columns = [
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts + row["before"]),
                pa.array(sizes),
                pa.array([ids[a : a + n].tobytes() for a, n in zip(starts, sizes)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=TEXTS_ARROW)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored text: ``doc_id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part")  # one row for each written partition
    columns = [F.col("before") + F.col("offset") if c == "before" else F.col(c) for c in blocks.columns]
    placed = placed.select(*[c.alias(name) for c, name in zip(columns, blocks.columns)])
    return placed.mapInArrow(_read_blocks, TEXTS)
