"""Labelled samples and small numpy helpers for the text models that are trained here."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    rows: int, encode: Callable[[Iterator[pa.RecordBatch]],
                                                Iterator[pa.RecordBatch]], schema: str) -> list:
    """Encoded documents with their label, at most ``rows``, in an order that depends only on the
    ids. Only the encoded form of the sample reaches the driver."""
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
              .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    return (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "label", "text").mapInArrow(encode, schema)
            .orderBy(F.xxhash64("doc_id"), "doc_id").collect())


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                   part_rows: int, encode: Callable[[Iterator[pa.RecordBatch]],
                                                    Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """All encoded documents with a label outside the held-out fold, stored in parts of about
    ``part_rows``. Parts and their order depend only on the rows."""
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), folds, fold)).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    return (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "label", "text").mapInArrow(encode, schema)
            .repartition(chosen.count() // part_rows + 1, "doc_id")
            .sortWithinPartitions(F.xxhash64(F.lit(1), "doc_id"), "doc_id", "label", "words").checkpoint())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps for a dictionary of parameters, in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            up = self.mean[k] / (1 - 0.9 ** self.steps)
            self.parameters[k] -= self.rate * up / (np.sqrt(
                self.square[k] / (1 - 0.999 ** self.steps)) + 1e-8)
