"""Prepares a document corpus for training: from raw texts to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept. Results are written as Parquet in the shared checkpoint folder
and read again, so a stage that fails can be run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontamination import remove_leaked_documents
from tarmac.llm.packing import pack_documents
from tarmac.llm.personal_data import mask_personal_data
from tarmac.llm.quality import keep_good
from tarmac.llm.similarity_join import keep_first
from tarmac.llm.storage import settled


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def different_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_first(docs)


def unseen_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_leaked_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def anonymous_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 1024, one row for each piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_texts),
    ("near duplicates", different_texts),
    ("benchmark passages", unseen_texts),
    ("personal data", anonymous_texts),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
