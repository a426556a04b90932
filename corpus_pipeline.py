"""From raw documents to token files, in five stages over whole tables.

Each stage is written to the shared work folder and read again by the next, so a lost
executor repeats only the tasks of its own stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabflow.llm import decontaminate, jaccard, mixing, token_files, toxicity
from slabflow.llm.queries import tokenizer_path
from slabflow.session import materialize, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, learned from the labelled ones, finds toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones."""
    return jaccard.first_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontaminate.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to two passes; every document stays."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mixture into token files and list what they hold."""
    return token_files.encode_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; returns the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
