"""The operators applied to the tables of a source folder, each as ``query(spark, source_dir)``.

The folder holds documents, labels, benchmark, pages and embeddings as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse.llm import decontamination, fill_in_middle, fuzzy_lines, mixing, near_duplicates, passages, quality, token_store, toxicity, vector_search, web_archive
from retailhouse.llm.scratch import new_folder

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out() -> F.Column:
    """A quarter of the documents, chosen by id, whose labels are not learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return vector_search.nearest_vectors(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    folder = new_folder(spark, "archive")
    index = web_archive.write_archive(_table(spark, source_dir, "pages"), folder)
    return web_archive.read_archive(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token ids and list them as read back; TOKENIZER_DIR names the tokenizers' folder."""
    folder = new_folder(spark, "tokens")
    index = token_store.write_tokens(_table(spark, source_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_store.read_tokens(index, folder)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return toxicity.toxicity_scores(docs, labels.where(~_held_out())).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of the sources takes of each document."""
    mix = mixing.mix_documents(_table(spark, source_dir, "documents"), F.array("source"), mixing.word_count(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line that has an equal or similar one in the documents, with the one to keep."""
    return fuzzy_lines.repeated_lines(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected quality grade of every document, learned from the rated ones that are not held out."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~_held_out()).select("doc_id", F.col("quality").alias("grade")))
    return quality.quality_grades(docs, model, at_least=1)


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long passages that several documents share."""
    return passages.shared_passages(_table(spark, source_dir, "documents"))


def middle_filling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, with digests of the result and of the text restored from it."""
    moved = fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(_table(spark, source_dir, "documents")))
    digests = (F.sha2(text, 256).alias(f"{text}_sha256") for text in ("output", "restored"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
