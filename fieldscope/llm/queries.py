"""The operators applied to a folder of tables, one ``(spark, folder)`` function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.llm import near_duplicates as duplicates
from fieldscope.llm import embedding_duplicates, lexical_search, license_scan, quality, source_mixing, token_counts, url_templates
from fieldscope.llm import virtual_slots, word_bpe
from fieldscope.sources.sinks import scratch_path

TOKEN_LIMIT = 4096
MAX_REPEATS = 4.0
SHARDS = 8
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return duplicates.near_duplicates(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = word_bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), path)
    decoded = word_bpe.decode_ids(encoded, path)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_templates.judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture: each reading of each document with its place."""
    docs = table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("words"))
    mixed = source_mixing.mix_sources(sized, tokens=F.col("words"), max_repeats=MAX_REPEATS)
    return mixed.select("doc.doc_id", "doc.source", "n_tokens", "reading", "position")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether the quality classifier rejects it."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, all shards holding nearly the same number of bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = virtual_slots.assign_shards(sized, ["doc_id"], "size", SHARDS, scratch_path(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
