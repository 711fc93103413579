"""Removes lines that repeat across documents, with Spark's own functions only.

Each document sends two hashes of every distinct long line; documents are counted
per line, and only the places of lines to drop travel back to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.frames import free_name, lower_ascii

MIN_CHARS = 10
MIN_DOCUMENTS = 2

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """``line`` without white space at its ends and with A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def split_lines(text: Column) -> Column:
    """All lines of ``text``; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def add_repeated_lines(
    documents: DataFrame,
    places: str = "dropped",
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Add the column ``places``: ascending 0-based places of lines that an earlier document already holds.

    A line counts if its key has at least ``min_chars`` characters and stands in at
    least ``min_documents`` documents; the document with the smallest id keeps it,
    each time it stands there. Rows with the same id count as one document. A row
    without an id keeps all its lines and takes none from others. ``places`` is
    empty where nothing is to drop and must not be a column of ``documents``.
    """
    lines = (
        documents.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("doc"), F.posexplode(split_lines(F.col(text))).alias("place", "line"))
        .select("doc", "place", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))
    )
    first = F.min("doc").alias("keeper")
    if min_documents <= 2:  # two documents differ exactly if the smallest and the largest id do
        held = lines.groupBy("hash", "check").agg(first, F.max("doc").alias("last")).where("keeper < last")
    else:
        holders = lines.select("hash", "check", "doc").distinct()
        held = holders.groupBy("hash", "check").agg(first, F.count("*").alias("n")).where(F.col("n") >= min_documents)
    drops = (
        lines.join(held.select("hash", "check", "keeper"), ["hash", "check"])
        .where("doc > keeper")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set("place")).alias(places))
    )
    key = free_name(documents, "doc")
    joined = documents.join(drops.withColumnRenamed("doc", key), F.col(doc_id) == F.col(key), "left")
    return joined.select(*documents.columns, F.coalesce(places, F.array().cast("array<int>")).alias(places))


def kept_text(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``."""
    lines = split_lines(text)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")


def drop_repeated_lines(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """``documents`` without the lines that ``add_repeated_lines`` finds; texts without such lines stay as they are."""
    places = free_name(documents, "dropped")
    found = add_repeated_lines(documents, places, text=text, **options)
    left = F.when(F.size(places) > 0, kept_text(F.col(text), F.col(places))).otherwise(F.col(text))
    return found.withColumn(text, left).select(*documents.columns)
