"""Each operator applied to the tables of one folder, with the parameters used in production.

Every function takes the session and the folder that holds the tables (one ``<name>.parquet`` each).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgplan.llm import (byte_bpe, decontamination, line_dedup, near_duplicates, personal_data, quality_rules,
                         shingle_join, token_counts, token_files, url_filters, vector_codes)
from mfgplan.llm.frames import join_small, materialise
from mfgplan.llm.vocabulary import vocabulary_file
from mfgplan.session import checkpoint_dir

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the strict spans of personal data per document, a digest of these, and all spans found."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def of_kind(kind: int) -> Callable[[Column], Column]:
        return lambda s: F.when(s["kind"] == kind, s["start"])

    counts = [F.size(F.array_compact(F.transform(strict, of_kind(k)))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(told(strict), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))


def drop_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that many documents of their source share, and how many were cut."""
    return line_dedup.drop_boilerplate(read(spark, folder, "documents"), dropped_column="n_dropped_lines")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, list rule and verdict. A page shows the document whose number is the first in its
    path, and is unwanted if that document is labelled toxic or of low quality."""
    pages = read(spark, folder, "pages")
    number = F.regexp_extract(url_filters.host_and_path(F.col("url"))[1], r"/(\d{1,18})\b", 1)
    shown = pages.select("page_id", F.when(number != "", number).cast("long").alias("doc_id"))
    labels = shown.join(read(spark, folder, "labels"), "doc_id").select(
        "page_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    return url_filters.judge_urls(pages, labels)


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files into a new folder beside the checkpoints and reads them back."""
    target = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    manifest = token_files.write_token_files(read(spark, folder, "documents"), vocabulary_file(WORD_TOKENIZER),
                                             target, WORD_END_ID)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return token_counts.count_tokens(read(spark, folder, "documents"), vocabulary_file(BYTE_TOKENIZER))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and edits."""
    return decontamination.passages_in_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    ranks = vocabulary_file(BYTE_RANKS)
    encoded = byte_bpe.encode(read(spark, folder, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, measures and verdict of the quality rules for every document."""
    return quality_rules.judge(read(spark, folder, "documents"))


def code_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, its label's summed error, and a digest of the codebooks."""
    codes, codebooks = vector_codes.quantise(read(spark, folder, "embeddings"))
    codes = materialise(codes)
    labels = materialise(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_small(codes, labels, "label", "inner", ["id"]).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its component of documents with mostly the same shingles."""
    return shingle_join.similar_documents(read(spark, folder, "documents"))
