"""The corpus preparation pipeline: from raw documents to token ids, one stage after another.

Each stage takes the session, the documents kept so far and the folder of the corpus tables, and returns the
documents it keeps (the last one their token ids). ``run`` applies all stages to a folder's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mfgplan.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_rules
from mfgplan.llm.jobs import BYTE_RANKS, read
from mfgplan.llm.vocabulary import vocabulary_file
from mfgplan.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the lines that many of a source's documents repeat."""
    return line_dedup.drop_boilerplate(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return byte_bpe.encode(docs, vocabulary_file(BYTE_RANKS))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_boilerplate),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents. Every stage's result is written to a new folder beside the
    checkpoints and read again by the next, so a failure repeats one stage at most."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
