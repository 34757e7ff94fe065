"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retailhouse.plans.store import work_root


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for one run's files below ``spark.checkpoint.dir``; nothing is there yet."""
    return f"{work_root(spark)}/llm/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor lose it with an executor."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids`` (doc_id); rows with a null id stay, and no column changes."""
    listed = ids.select(ids["doc_id"].alias("listed"))
    return docs.join(listed, docs["doc_id"] == listed["listed"], "left_anti")
