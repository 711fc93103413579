"""Packs tokenized documents into training sequences of fixed length.

Only the number of pieces of each length goes to the driver, which plans how the
sequences are filled. The pieces then take their places in the plan by their rank
among those of equal length.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkfit.llm.bin_completion import complete_bins
from sparkfit.llm.frames import free_name, stored
from sparkfit.llm.tokens import encode_text
from sparkfit.operators.indexing import zip_with_index

CAPACITY = 2048

# Documents whose pieces are sent on together.
SLICE = 250

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PIECES_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
])


def cut_ids(ids: bytes, capacity: int) -> list[tuple[int, int, int, bytes]]:
    """Number, start, length and ids of pieces of at most ``capacity`` ids; only the first may be shorter."""
    size = len(ids) // 4
    ends = range((size - 1) % capacity + 1, size + 1, capacity)
    starts = [0, *ends][:-1]
    return [(i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(starts, ends))]


def cut_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize all texts, end each with ``end_id`` and cut those longer than ``capacity``.

    One row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null text is
    an empty one and gives the end id alone; repeated rows are documents of their own.
    """
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                ids, texts = (c.to_pylist() for c in batch.slice(first, SLICE).columns)
                rows = [
                    (doc, *piece) for doc, t in zip(ids, texts) for piece in cut_ids(encode_text(tokenizer, t) + end, capacity)
                ]
                columns = [pa.array(column, f.type) for column, f in zip(zip(*rows), PIECES_ARROW)]
                yield pa.RecordBatch.from_arrays(columns, schema=PIECES_ARROW)

    return documents.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(cut, PIECES)


def _slots(plan) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, rank after the last, sequence of the first, offset)`` of all places in a plan."""
    slots, taken, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = taken.get(length, 0)
            slots.append((length, first, first + times, sequence, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    return slots


def _placer(slots):
    """Finds the place of the piece that is number ``rank`` among those of its size."""

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes, ranks = sizes.to_numpy(), ranks.to_numpy()
        found = np.zeros((2, len(sizes)), np.int64)
        for size in np.unique(sizes):
            of_size = np.flatnonzero(sizes == size)
            first, _, sequence, offset = slots.value[size].T
            at = np.searchsorted(first, ranks[of_size], "right") - 1
            found[:, of_size] = sequence[at] + ranks[of_size] - first[at], offset[at]
        return pa.StructArray.from_arrays([pa.array(column) for column in found], ["sequence_id", "offset"])

    return place


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: in which sequence each piece stands, and where.

    ``length`` must lie between 1 and ``capacity``. All rows and columns stay, also
    repeated rows; ``sequence_id`` and ``offset`` must not be among the columns.
    Sequences have no gaps. ``pieces`` is stored first, so it is computed once. An
    empty table gives an empty result.
    """
    row = free_name(pieces, "row")
    kept = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in kept.groupBy(length).count().collect():  # at most one row for each length
        counts[size] = n
    slots = defaultdict(list)
    for size, *slot in _slots(complete_bins(counts)):  # their number depends on the capacity alone
        slots[size].append(slot)
    shared = kept.sparkSession.sparkContext.broadcast({size: np.array(s, np.int64) for size, s in slots.items()})
    ranked = zip_with_index(kept.select(F.col(row).alias("row"), F.col(length).alias("size")), ["row"], "rank", ["size"])
    places = ranked.select(F.col("row").alias(row), _placer(shared)("size", "rank").alias("at"))
    places = places.select(row, F.col("at.sequence_id").alias("sequence_id"), F.col("at.offset").alias("offset"))
    return kept.join(places, row).select(*pieces.columns, "sequence_id", "offset")
