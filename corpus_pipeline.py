"""The corpus pipeline: from raw documents to encoded training text.

``STAGES`` lists its stages in order.  Each takes the documents that the one
before it kept, and each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplayer.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from shoplayer.llm.common import stored


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def encoded_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document with its token ids."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_ranks())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
