"""Quality rules whose thresholds follow the texts of each language and source.

Fixed rules reject texts that are too short or repeat themselves. For the other
measures, quantile sketches per language and source say what is usual there, and
only texts far outside of it go. Sketches merge, so a source with few documents
leans on the threshold of its language, and a rare language on that of all documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkfit.llm.frames import free_name, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# From so many measured documents on, a group's threshold is all its own; with fewer, it is so in proportion.
MIN_GROUP = 200

# A threshold lies this many times the range from the median to the nearer quartile above the median. Unusual
# texts do not move it as long as they are less than half of a group. It is at least twice the median and at
# least the measure's floor, below which a text is never an outlier.
SPREADS = 7.0
FLOORS = {"symbols_per_char": 0.05, "chars_per_word": 10.0, "repeated_lines_per_word": 0.05}

MEASURES = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint>"
MEASURES_ARROW = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of three words that stands in the text more than once."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, run, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[run] > 1)
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[starts + shift] = True
    return int(inside.sum())


def measure(text: str | None) -> dict:
    """Counts for one text; words are runs of anything but ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text or "") - len(data) + sum(map(len, words)),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def add_measures(documents: DataFrame, measures: str = "measures", text: str = "text") -> DataFrame:
    """Add the struct column ``measures``; null and empty texts have no words and only zeros."""

    @arrow_udf(MEASURES)
    def count(texts: pa.Array) -> pa.Array:
        return pa.array((measure(t.as_py()) for t in texts), MEASURES_ARROW)

    return documents.withColumn(measures, count(F.col(text)))


def fails_fixed_rules(measures: Column) -> Column:
    repeats = 100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"]
    return (measures["n_words"] < MIN_WORDS) | repeats


def _rates(measures: Column) -> dict[str, Column]:
    """The measures that have adaptive thresholds, as rates that do not depend on a text's length."""
    words, chars = measures["n_words"].cast("double"), measures["word_chars"].cast("double")
    return {
        "symbols_per_char": F.try_divide(measures["n_symbols"], chars),
        "chars_per_word": F.try_divide(chars, words),
        "repeated_lines_per_word": F.try_divide(measures["n_dup_lines"], words),
    }


def _thresholds(sketched: DataFrame) -> list[Column]:
    def limit(rate: str) -> Column:
        lower, middle, upper = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.5, 0.75))
        spread = F.least(middle - lower, upper - middle)
        return F.greatest(middle + SPREADS * spread, 2 * middle, F.lit(FLOORS[rate])).alias(f"most_{rate}")

    return [limit(rate) for rate in FLOORS]


def group_thresholds(measured: DataFrame, measures: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row for each language and source: the largest usual value of every rate.

    Sketches cover all documents that pass the fixed rules. Null languages and
    sources are groups like any other.
    """
    rates = _rates(F.col(measures))
    passing = measured.where(~fails_fixed_rules(F.col(measures)))
    sketches = passing.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates.items()]
    )
    sketches = stored(sketches, "quality-sketches")
    merged = [F.kll_merge_agg_double(name).alias(name) for name in rates]
    by_lang = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = by_lang.agg(F.sum("n").alias("n"), *merged)
    limits = [f"most_{name}" for name in rates]
    own, of_lang, of_all = (
        level.select(*keys, "n", *_thresholds(level))
        for level, keys in ((sketches, ("lang", "source")), (by_lang, ("lang",)), (overall, ()))
    )
    joined = (
        own.alias("own")
        .join(of_lang.alias("of_lang"), F.col("own.lang").eqNullSafe(F.col("of_lang.lang")))
        .join(F.broadcast(of_all).alias("of_all"))  # a single row
    )

    def blend(level: str, name: str, wider: Column) -> Column:
        weight = F.least(F.col(f"{level}.n") / MIN_GROUP, F.lit(1.0))
        # A group without a value for a measure has no limit of its own.
        return F.coalesce(weight * F.col(f"{level}.{name}") + (1 - weight) * wider, wider)

    blended = [blend("own", name, blend("of_lang", name, F.col(f"of_all.{name}"))).alias(name) for name in limits]
    return joined.select("own.lang", "own.source", *blended)


def judge_quality(
    documents: DataFrame,
    measures: str = "measures",
    kept: str = "kept",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Add ``measures`` and the boolean ``kept``: the text passes the fixed rules and is usual for its group.

    All rows and columns stay, repeated rows included; the new names must not be
    columns of ``documents``. The documents are measured twice, once for the
    thresholds and once for the verdicts, which takes less than storing them.
    """
    measured = add_measures(documents, measures, text)
    limits = stored(group_thresholds(measured, measures, lang, source), "quality-thresholds")
    names = {c: free_name(documents, c) for c in limits.columns}
    limits = limits.select(*[F.col(c).alias(n) for c, n in names.items()])
    same = F.col(lang).eqNullSafe(F.col(names["lang"])) & F.col(source).eqNullSafe(F.col(names["source"]))
    usual = F.lit(True)
    for name, rate in _rates(F.col(measures)).items():
        usual = usual & F.coalesce(rate <= F.col(names[f"most_{name}"]), F.lit(True))
    verdict = (~fails_fixed_rules(F.col(measures)) & usual).alias(kept)
    return measured.join(limits, same, "left").select(*documents.columns, measures, verdict)
