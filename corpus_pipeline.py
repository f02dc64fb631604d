"""From raw documents to token ids for training, in four stages.

Each stage reads the whole result of the one before it, written as Parquet. The
first three return the columns of ``documents``; the last one returns ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fieldscope.llm.near_duplicates import without_near_duplicates
from fieldscope.llm.quality import keep_good
from fieldscope.llm.queries import MAX_REPEATS
from fieldscope.llm.source_mixing import mix_sources
from fieldscope.llm.word_bpe import encode_texts
from fieldscope.sources.sinks import scratch_path


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat the documents of small sources, at most four times, to even out the mixture.

    The files hold the documents in the order of the mixture.
    """
    return mix_sources(docs, max_repeats=MAX_REPEATS).orderBy("position").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every text by its token ids."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
