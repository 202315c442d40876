"""The corpus operators over a folder of tables, one function for each.

Each takes a session and the folder that holds ``documents``, ``benchmark``,
``labels``, ``embeddings`` and ``pages``, and returns a DataFrame over all
rows of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (decontamination, language, neighbours, packing, personal_data, quality,
                        similarity_join, token_blocks, toxicity, warc)
from tarmac.llm.storage import new_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document, with a digest of the
    items that occur."""
    found = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "runs")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 1024, one row for each piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC archives in the shared folder and read back."""
    pages = warc.with_revisits(_table(spark, data_dir, "pages"))
    folder = new_folder(pages, "archives")
    warc.write_archives(pages, folder)
    kind = pages.schema["page"].dataType
    return warc.read_archives(spark, folder).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "problem")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similarity_join.similar_groups(_table(spark, data_dir, "documents"), size=4, percent=85)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the fixed kinds and
    all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(personal_data.as_text(base).cast("binary"), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("spans")).alias("spans"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written as coded blocks in the shared folder
    and read back."""
    documents = _table(spark, data_dir, "documents")
    folder = new_folder(documents, "tokens")
    token_blocks.write_tokens(documents, folder)
    return token_blocks.read_tokens(spark, folder, with_ids=False).drop("ids")
