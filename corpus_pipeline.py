"""Prepares a document corpus for training: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import decontamination, language, mixing, near_duplicates, secrets
from playmart.session import ensure_checkpoint_dir, run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents without text or in no known language."""
    return language.in_known_languages(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str
                                ) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group. Documents are alike
    when their sets of five-word shingles overlap by 80%."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, edited or not."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.without_leaks(docs, items)


def remove_live_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces credentials that look live and leaves widely copied examples."""
    return secrets.without_live_secrets(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Chooses documents so that each source comes to its target share, with ``epochs``, how often
    each document is to be read."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", remove_live_secrets),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents table. Every stage is stored before the next one reads
    it, so a lost executor costs at most one stage's tasks."""
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
