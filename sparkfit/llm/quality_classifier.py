"""Grades texts with an ordinal regression that learns from rated documents.

All grades share one set of weights for hashed words and word forms. Ordered
thresholds on the resulting score give the chance of each grade, and from these
the expected grade and the chance to reach a wanted one.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkfit.llm.frames import stored

BUCKETS = 1 << 18

# Rated documents that the regression learns from, at most.
SAMPLE = 20_000

# Words and forms in fewer rated documents say nothing general and get no weight.
MIN_DOCUMENTS = 5

STEPS = 150
LEARNING_RATE = 0.3
PENALTY = 1e-4

# ASCII letters and digits in lower case; bytes of other characters stay; the rest is white space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
# A word's form: capitals as A, digits as 9, punctuation as it is, and no other letters.
FORM_BYTES = bytes(65 if 65 <= b <= 90 else 57 if 48 <= b <= 57 else b for b in range(256))
PLAIN_BYTES = bytes([*range(97, 123), *range(128, 256)])

FEATURES = "struct<buckets: array<int>, shares: array<float>>"
FEATURES_ARROW = pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
GRADES = "struct<expected: double, tail: double>"
GRADES_ARROW = pa.struct([("expected", pa.float64()), ("tail", pa.float64())])


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and their shares: what part of the words has each word or form, in tenths."""
    data = (text or "").encode()
    words = data.translate(WORD_BYTES).split()
    forms = [b"!" + f for f in data.translate(FORM_BYTES, PLAIN_BYTES).split()]
    found = np.array([zlib.crc32(w) % BUCKETS for w in words + forms], np.int64)
    variety = b"?%d" % (10 * len(set(words)) // len(words) if words else -1)
    buckets, counts = np.unique(found, return_counts=True)
    shares = 10 * np.sqrt(counts / max(1, len(words)))
    return np.append(buckets, zlib.crc32(variety) % BUCKETS).astype(np.int32), np.append(shares, 1).astype(np.float32)


@dataclass
class OrdinalModel:
    """Weights of the buckets and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """For each score the chance of every grade."""
        below = _sigmoid(self.thresholds - scores[:, None])
        return np.diff(np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1))), axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ordinal(
    buckets: np.ndarray, shares: np.ndarray, rows: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = STEPS
) -> OrdinalModel:
    """Maximum likelihood by Adam; entry ``i`` says that document ``rows[i]`` has ``shares[i]`` of ``buckets[i]``."""
    frequent = np.bincount(buckets, minlength=BUCKETS)[buckets] >= MIN_DOCUMENTS
    rows, shares = rows[frequent], shares[frequent]
    used, column = np.unique(buckets[frequent], return_inverse=True)
    n = len(grades)
    # Documents start from the frequencies of the grades; gaps between thresholds stay positive as exponentials.
    reached = np.clip(np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / n, 0.01, 0.99)
    start = np.log(reached / (1 - reached))
    gaps = np.log(np.maximum(np.diff(start), 0.1))
    values = np.concatenate([np.zeros(len(used)), start[:1], gaps])
    mean, square = np.zeros_like(values), np.zeros_like(values)

    def thresholds() -> np.ndarray:
        return values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1 :]))])

    for step in range(1, steps + 1):
        scores = np.bincount(rows, shares * values[column], n)
        below = _sigmoid(thresholds() - scores[:, None])
        slopes = np.pad(below * (1 - below), ((0, 0), (1, 1)))
        below = np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
        at = np.arange(n)
        chance = np.maximum(below[at, grades + 1] - below[at, grades], 1e-12)
        of_score = (slopes[at, grades + 1] - slopes[at, grades]) / chance / n
        of_threshold = np.zeros((n, n_grades + 1))
        of_threshold[at, grades + 1] -= slopes[at, grades + 1] / chance / n
        of_threshold[at, grades] += slopes[at, grades] / chance / n
        moved = of_threshold.sum(0)[1:-1]
        gradient = np.concatenate([
            np.bincount(column, shares * of_score[rows], len(used)) + PENALTY * values[: len(used)],
            [moved.sum()],
            np.exp(values[len(used) + 1 :]) * (moved.sum() - np.cumsum(moved)[:-1]),
        ])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        rate = LEARNING_RATE * (1 - step / (steps + 1)) / (1 - 0.9**step)
        values -= rate * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = values[: len(used)]
    return OrdinalModel(weights, thresholds())


def train_grader(documents: DataFrame, ratings: DataFrame, n_grades: int, sample: int = SAMPLE) -> OrdinalModel:
    """Fit the regression to ``ratings`` (``doc_id``, ``grade`` from 0) of ``documents`` (``doc_id``, ``text``).

    At most ``sample`` rated documents are used, chosen by a hash of their ids; rows
    without a grade are left out. Without any rated document all grades are alike.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
    chosen = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample))

    @arrow_udf(FEATURES)
    def features(texts: pa.Array) -> pa.Array:
        rows = [dict(zip(("buckets", "shares"), text_features(t))) for t in texts.to_pylist()]
        return pa.array(rows, FEATURES_ARROW)

    def fit(rows: pa.Table) -> pa.Table:
        flat = [rows.column("features").combine_chunks().field(name) for name in ("buckets", "shares")]
        sizes = flat[0].value_lengths().to_numpy()
        model = fit_ordinal(
            flat[0].flatten().to_numpy(), flat[1].flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
            rows.column("grade").to_numpy(), n_grades,
        )
        columns = [pa.array([v.astype("<f8").tobytes()]) for v in (model.weights, model.thresholds)]
        return pa.table(dict(zip(("weights", "thresholds"), columns)))

    examples = documents.join(chosen, "doc_id").select(
        F.lit(0).alias("all"), "grade", features(F.col("text")).alias("features")
    )
    # One task sees the sample, whose size is bounded.
    fitted = stored(examples.groupBy("all").applyInArrow(fit, "weights binary, thresholds binary"), "grader").first()
    if fitted is None:
        return OrdinalModel(np.zeros(BUCKETS), np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1)))
    return OrdinalModel(*(np.frombuffer(v, "<f8") for v in fitted))


def add_grades(documents: DataFrame, model: OrdinalModel, wanted: int, grades: str = "grades", text: str = "text") -> DataFrame:
    """Add the struct ``grades``: the ``expected`` grade, and in ``tail`` the chance of grade ``wanted`` or better.

    Null and empty texts are graded like any text without words. All rows and other
    columns stay; ``grades`` must not be a column of ``documents``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # as large as the number of buckets

    @arrow_udf(GRADES)
    def grade(texts: pa.Array) -> pa.Array:
        model = shared.value
        found = (text_features(t.as_py()) for t in texts)
        chances = model.chances(np.array([model.weights[buckets] @ shares for buckets, shares in found]))
        expected, tail = chances @ np.arange(chances.shape[1]), chances[:, wanted:].sum(1)
        return pa.StructArray.from_arrays([pa.array(expected), pa.array(tail)], fields=list(GRADES_ARROW))

    return documents.withColumn(grades, grade(F.col(text)))
