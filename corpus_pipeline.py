"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. Its result is stored in the shared
checkpoint folder first, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.decontamination import remove_benchmark_passages
from sparkfit.llm.frames import free_name, stored
from sparkfit.llm.line_dedup import drop_repeated_lines
from sparkfit.llm.near_duplicates import drop_near_duplicates
from sparkfit.llm.packing import cut_documents, pack_sequences
from sparkfit.llm.quality_rules import judge_quality
from sparkfit.session import read_table


def _with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python 1000 at a time: they are long, and the default of 10,000 takes much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the fixed or the adaptive quality rules reject."""
    _small_batches(spark)
    measures, kept = free_name(docs, "measures"), free_name(docs, "kept")
    return judge_quality(docs, measures, kept).where(F.col(kept)).select(*docs.columns)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document already holds."""
    return _with_size(drop_repeated_lines(docs))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark."""
    _small_batches(spark)
    return _with_size(remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and fill training sequences with them."""
    _small_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_sequences(cut_documents(docs, tokenizer, end_id=0))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", dedupe_lines),
    ("near duplicates", dedupe_documents),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
