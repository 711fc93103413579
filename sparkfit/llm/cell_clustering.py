"""k-means of vectors with a VA-file: most distances are decided by a few bits per dimension.

Components are integers, so all sums and distances are exact. Every dimension is cut
into cells at quantiles of a sample, and each vector is stored with the numbers of its
cells. For a centroid, a table gives the least and the greatest squared difference to
every cell; added over the dimensions they enclose the distance. A vector itself is
compared only with the centroids whose interval overlaps that of the closest one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.frames import stored

# Cells per dimension.
CELLS = 16

# Vectors whose quantiles separate the cells, at most; every vector gets its cells.
SAMPLE = 5_000

# Vectors compared at once.
CHUNK = 4096


@dataclass
class Cells:
    """Per dimension the first and the last integer of every cell."""

    first: np.ndarray
    last: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, least: np.ndarray, greatest: np.ndarray, cells: int = CELLS) -> "Cells":
        """Cells with about equally many vectors of ``sample``; together they span ``least`` to ``greatest``."""
        inner = np.quantile(sample, np.arange(1, cells) / cells, axis=0, method="higher").T.astype(np.int64)
        first = np.column_stack([least, np.clip(inner, least[:, None], greatest[:, None])])
        last = np.column_stack([np.maximum(first[:, 1:] - 1, first[:, :-1]), greatest])
        return cls(first, last)

    def number(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the cell that holds each component."""
        columns = [np.searchsorted(edges[1:], column, "right") for edges, column in zip(self.first, vectors.T)]
        return np.column_stack(columns).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared difference for every dimension, cell and centroid."""
        below = self.first[:, :, None] - centroids.T[:, None, :]
        above = centroids.T[:, None, :] - self.last[:, :, None]
        return np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2


def nearest(vectors: np.ndarray, cells: np.ndarray, centroids: np.ndarray, tables) -> tuple[np.ndarray, int]:
    """Number of the nearest centroid of each vector (the smaller one of equals), and how many vectors were read."""
    low, high = (np.zeros((len(cells), len(centroids)), np.int64) for _ in tables)
    for dimension, (least, greatest) in enumerate(zip(*tables)):
        low += least[cells[:, dimension]]
        high += greatest[cells[:, dimension]]
    possible = low <= high.min(1, keepdims=True)
    found = possible.argmax(1)
    unsure = np.flatnonzero(possible.sum(1) > 1)
    fetched = vectors[unsure]
    distances = np.full((len(unsure), len(centroids)), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[unsure, number])
        distances[rows, number] = ((fetched[rows] - centroid) ** 2).sum(1)
    found[unsure] = distances.argmin(1)
    return found, len(unsure)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _quantiser(size: int, scale: int):
    """Keep whole, finite vectors and turn each component into ``floor(scale * x)``."""
    largest = int((2**61 / size) ** 0.5 / 2)  # up to here, squared distances fit 64 bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.equal(batch.column(1).value_lengths().fill_null(-1).to_numpy(), size)
            batch = batch.filter(pa.array(whole))
            # Null components become NaN here.
            values = np.floor(scale * _matrix(batch.column(1), size).astype(np.float64))
            finite = np.isfinite(values).all(1)
            values = values[finite]
            if np.abs(values).max(initial=0) > largest:
                raise ValueError(f"a component times {scale} exceeds {largest}: squared distances would not be exact")
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.astype(np.int32).ravel()), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(finite)), lists.cast(pa.list_(pa.int32()))], ["id", "vector"]
            )

    return run


def _extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least and greatest component of each dimension in a task."""
    spans = []
    for batch in batches:
        if len(batch):
            values = _matrix(batch.column(0), len(batch.column(0)[0]))
            spans.append((values.min(0), values.max(0)))
    if spans:
        least, greatest = (np.array(part) for part in zip(*spans))
        yield pa.RecordBatch.from_pydict({"least": [least.min(0)], "greatest": [greatest.max(0)]})


def _with_cells(cells: Cells):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = cells.number(_matrix(batch.column("vector"), len(cells.first)))
            yield batch.append_column("cells", pa.array([row.tobytes() for row in numbers], pa.binary()))

    return run


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, tables) -> Iterator[tuple]:
    for start in range(0, len(batch), CHUNK):
        part = batch.slice(start, CHUNK)
        vectors = _matrix(part.column("vector"), centroids.shape[1]).astype(np.int64)
        cells = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(vectors.shape)
        yield part, vectors, nearest(vectors, cells, centroids, tables)[0]


def _sums(centroids: np.ndarray, tables):
    """Per task and cluster, the sum of the vectors, followed by their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for _, vectors, found in _assigned(batch, centroids, tables):
                for cluster in np.unique(found):
                    chosen = vectors[found == cluster]
                    totals[cluster, :-1] += chosen.sum(0)
                    totals[cluster, -1] += len(chosen)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(totals)), pa.int32()), "totals": list(totals)})

    return run


def _labels(centroids: np.ndarray, tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors, found in _assigned(batch, centroids, tables):
                distances = ((vectors - centroids[found]) ** 2).sum(1)
                columns = [part.column("id"), pa.array(found, pa.int32()), pa.array(distances)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return run


def _moved(index: DataFrame, centroids: np.ndarray, tables) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; those without vectors stay."""
    partial = index.select("vector", "cells").mapInArrow(_sums(centroids, tables), "cluster int, totals array<bigint>")
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    added = partial.select("cluster", F.posexplode("totals").alias("at", "n")).groupBy("cluster", "at").agg(F.sum("n").alias("n"))
    for row in added.collect():  # as many numbers as the centroids have
        totals[row.cluster, row["at"]] = row.n
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    rounds: int,
    size: int,
    seed: int = 1,
    scale: int = 64,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    sample: int = SAMPLE,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster number and squared distance of every vector, and the final centroids.

    Vectors that are null, have another number of components than ``size``, or hold a null
    or non-finite one are left out. Each component ``x`` counts as ``floor(scale * x)``. The
    ``k`` vectors with the smallest SHA-256 of ``seed:id`` are the first centroids (fewer, if
    there are fewer); rows with the same id are taken in the order of their components, so
    equal rows give equal centroids, of which the first wins. Each round assigns all vectors
    to the nearest centroid, then moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays. The result has the columns ``vec_id``, ``cluster`` and
    ``distance``; an empty table gives no rows and no centroids.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    whole = stored(rows.mapInArrow(_quantiser(size, scale), f"id {id_type}, vector array<int>"), "vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = whole.orderBy(by_hash.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in start], np.int64).reshape(len(start), size)
    if not len(start):
        return whole.select(F.col("id").alias(vec_id), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids

    spans = whole.select("vector").mapInArrow(_extremes, "least array<int>, greatest array<int>")
    pairs = spans.select(F.posexplode(F.arrays_zip("least", "greatest")).alias("at", "span"))
    ends = pairs.groupBy("at").agg(F.min("span.least"), F.max("span.greatest")).orderBy("at").collect()
    _, least, greatest = np.array(ends, np.int64).T
    chosen = whole.orderBy(F.xxhash64("id", "vector")).limit(sample).select("vector").toArrow()
    cells = Cells.from_sample(_matrix(chosen.column(0).combine_chunks(), size), least, greatest)
    index = stored(whole.mapInArrow(_with_cells(cells), f"id {id_type}, vector array<int>, cells binary"), "cells")

    for _ in range(rounds):
        centroids = _moved(index, centroids, cells.tables(centroids))
    labels = index.mapInArrow(_labels(centroids, cells.tables(centroids)), f"id {id_type}, cluster int, distance bigint")
    return labels.withColumnRenamed("id", vec_id), centroids
