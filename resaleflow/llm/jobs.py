"""Runnable corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.llm import collocations, decontaminate, languages, licenses, mixing, shingle_join, text_likelihood, text_quality, token_files, top_inner_products, toxicity, warc, whitening
from resaleflow.session import job_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: the checksum of its id leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mixture_report(_table(spark, data_dir, "documents"))


def join_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more on five-word shingles."""
    return shingle_join.near_copies(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with a gzip member per record, and read their index back."""
    at = job_dir(spark, "warc")
    warc.write_pages(_table(spark, data_dir, "pages"), f"{at}/streams")
    index = warc.normalise(spark, f"{at}/streams", f"{at}/records")
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset", "length")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = top_inner_products.integer_vectors(_table(spark, data_dir, "embeddings"))
    return top_inner_products.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def encode_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token-id files, and read positions and checksums back from them."""
    at = job_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(_table(spark, data_dir, "documents"), at, tokenizer, end_id=2)
    return token_files.read_token_index(spark, at)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = languages.fit(docs.where(~_held_out(3, 1)))
    return languages.predict(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document under a byte model and a word baseline learnt from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    training = ~_held_out(7, 2)
    scores = text_likelihood.likelihoods(docs, text_likelihood.fit(docs.where(training)))
    return text_likelihood.word_baseline(docs, training).join(scores, "doc_id").select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs.where(~_held_out(5, 0)), _table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, learnt from heuristics alone."""
    return text_quality.score_quality(_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, word for word or reworded, with the passage."""
    return decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where."""
    return licenses.license_report(_table(spark, data_dir, "documents"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most unusually often."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 32 uncorrelated axes of equal variance."""
    return whitening.whiten(whitening.integer_vectors(_table(spark, data_dir, "embeddings")))
