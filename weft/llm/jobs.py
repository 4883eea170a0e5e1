"""The text operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import (
    chunk_bpe,
    extendible_sharding,
    golay_simhash,
    language_id,
    personal_data,
    piecewise_hash,
    secret_scan,
    site_templates,
    suffix_matches,
    token_blocks,
    toxicity,
)
from weft.llm.learning_rows import held_out
from weft.session import new_folder

#: The id that ends each document in token files.
END_ID = 1
#: Text bytes per shard.
SHARD_BYTES = 32 * 1024 * 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    encoded = chunk_bpe.encode_texts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the shard that holds it; no shard exceeds ``SHARD_BYTES`` of text."""
    docs = table(spark, folder, "documents")
    sized = docs.select("doc_id", F.octet_length("text").alias("text_bytes"))
    return extendible_sharding.shard_rows(sized, ["doc_id"], "text_bytes", SHARD_BYTES)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items that have an id."""
    found = suffix_matches.find_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_sort("items")
    n_hit = suffix_matches.words_hit(F.col("hits")).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per document the number of spans of each of ``kinds``, a digest of these spans, and all spans as text."""

    def joined(spans: F.Column) -> F.Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the known patterns and all secret spans of every document."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    return span_report(found, secret_scan.KINDS[:3])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the known patterns and all spans of personal data of every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return span_report(found, personal_data.KINDS[: personal_data.BASE])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the rows that aren't held out."""
    docs = table(spark, folder, "documents")
    model = language_id.fit(docs.where(~held_out()))
    labelled = language_id.predict(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of rows that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_documents(docs, model).withColumn("score", F.col("toxicity.score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the least id of the near-duplicates it is linked with."""
    found = golay_simhash.near_duplicates(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = site_templates.extract_text(table(spark, folder, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def edited_document_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Piecewise fingerprints of every document and of an edited copy, with their likeness."""
    compared = piecewise_hash.compare_with_edits(table(spark, folder, "documents"))
    edited = F.sha2("edited_text", 256).alias("edited_sha256")
    return compared.select("doc_id", "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files and reports every document as read back."""
    path = new_folder(spark, "token-ids")
    token_blocks.write_token_files(table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), END_ID)
    back = token_blocks.read_token_files(spark.read.schema(token_blocks.FRAMES).parquet(path))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return back.select("doc_id", "start", n_tokens, token_blocks.id_checksums(F.col("token_ids")).alias("ids_crc32"))
