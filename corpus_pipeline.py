"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, source_dir) and returns the documents that go on; the
last returns the index of the token files it wrote. ``run`` writes every stage's result
before the next one reads it, so a stage that fails can start from its own input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailhouse.llm import decontamination, mixing, near_duplicates, token_store, toxicity
from retailhouse.llm.queries import TOKENIZER
from retailhouse.llm.scratch import new_folder, written


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are not predicted toxic, as learned from the labels table."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources uses them."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the token files; (doc_id, start, n_tokens, ids_crc32) as read back from them."""
    folder = new_folder(spark, "tokens")
    index = token_store.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_store.read_tokens(index, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in turn, over the documents table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
