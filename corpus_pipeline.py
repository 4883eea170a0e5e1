"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the documents that the one before has kept. ``run`` writes each stage's result as a
Parquet table in the session's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.llm import chunk_bpe, golay_simhash, secret_scan, suffix_matches, toxicity
from weft.llm.jobs import table, tokenizer
from weft.session import Stager


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return golay_simhash.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return suffix_matches.without_matches(docs, table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return chunk_bpe.encode_texts(docs, tokenizer("byte_bpe_50k.json")).select("doc_id", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents that pass all stages."""
    docs, stage = table(spark, folder, "documents"), Stager(spark)
    for _, step in STAGES:
        docs = stage(step(spark, docs, folder))
    return docs
