"""One job per query over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabflow.llm import (decontaminate, embedding_links, jaccard, line_dedup, mixing, pseudonyms, quality, resampling,
                          token_files, toxicity, warc)
from slabflow.session import read_table


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of distinct 5-word shingles and its group of similar documents."""
    return jaccard.jaccard_components(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and similarity."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, none over more than two passes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def token_files_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from token files."""
    return token_files.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record as read back from WARC archives."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str = "example-key") -> DataFrame:
    """Documents whose personal data is replaced by keyed pseudonyms of the same format."""
    return pseudonyms.pseudonymize(read_table(spark, tables_dir, "documents"), key)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates and its group."""
    return embedding_links.embedding_groups(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good, and whether it is kept."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return quality.perplexities(read_table(spark, tables_dir, "documents"), good)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier line already holds, equal or one character or word apart."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts, and the rank of the tenth that is drawn."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
