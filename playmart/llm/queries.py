"""The corpus jobs over stored tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (decontamination, language, manifest, mixing, near_duplicates, neighbours,
                          pages, passages, phrases, pieces, quality, secrets, toxicity)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language, confidence and decision for every document."""
    docs = _table(spark, source_dir, "documents")
    return language.identify_languages(language.document_evidence(docs)).drop("text_hash")


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, address suffix and host."""
    table = _table(spark, source_dir, "pages")
    return (language.identify_languages(language.page_evidence(table)).drop("text_hash")
            .withColumnRenamed("doc_id", "page_id"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and the one that stays."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents")).drop(
        "text_hash")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.benchmark_leaks(_table(spark, source_dir, "documents"),
                                           _table(spark, source_dir, "benchmark"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document, and how many look live."""
    return secrets.span_report(secrets.secret_scan(_table(spark, source_dir, "documents")))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixing.mix_sources(mixing.sized(_table(spark, source_dir, "documents")))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of each document that repeat a passage of another one."""
    return passages.repeated_passages(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(_table(spark, source_dir, "documents"),
                                 _table(spark, source_dir, "labels"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, source_dir, "documents"),
                                   _table(spark, source_dir, "labels"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article text of every web page."""
    return pages.main_text(_table(spark, source_dir, "pages"))


def verified_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proof of every document against the dataset's root digest, with a drill: every document whose
    id has a CRC-32 divisible by three is presented in small letters, which its proof must expose."""
    def leaf(text: Column) -> Column:
        return manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"),
                                    F.col("n_chars"), text])

    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    docs = _table(spark, source_dir, "documents")
    proofs = manifest.build_manifest(
        docs, leaf(F.col("text")), keep={"altered": F.when(altered, leaf(lower))}).proofs()
    folded = manifest.folded_roots(
        proofs.withColumn("presented", F.coalesce("altered", "leaf")), "presented")

    def text(c: str) -> Column:
        return F.lower(F.hex(c))
    return folded.select(
        "doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"),
        text("root").alias("root"),
        F.sha2(text("proof").cast("binary"), 256).alias("proof_sha256"),
        text("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def language_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of every language that hold together best."""
    return phrases.collocations(_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
                      ) -> DataFrame:
    """Digests of every document's pieces and of the text they decode to. The model is
    ``piece_bpe_32k.model`` in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = Path(folder, "piece_bpe_32k.model").read_bytes()
    encoded = pieces.encode_pieces(_table(spark, source_dir, "documents"), model)
    return pieces.decode_pieces(encoded.select("doc_id", "ids"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
