"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept. ``run`` writes
every stage's result as Parquet and reads it back, so a lost executor never
repeats more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.llm import decontaminate, languages, mixing, shingle_join, token_files
from resaleflow.session import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labels name; texts without a letter go."""
    found = languages.predict(docs, languages.fit(docs)).where(F.col("lang_pred") != languages.UNKNOWN)
    return docs.join(found.select(F.col("doc_id").alias("_found")), docs["doc_id"] == F.col("_found"), "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as the weighted mix of sources takes them: whole, cut to the blocks taken, or twice over."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token-id files of all documents, and each document's place and checksum as read back from them."""
    at = job_dir(spark, "corpus-token-ids")
    token_files.write_token_files(docs, at, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_files.read_token_index(spark, at)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token-id output", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    at = job_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{at}/{number}")
        docs = spark.read.parquet(f"{at}/{number}")
    return docs
