"""Near-duplicate documents through an inverted index of MinHash signature coordinates.

Every document is posted under the values of its signature coordinates. Two documents whose
shingle sets overlap by 80% agree in about 80% of the coordinates, so a pair that agrees in
fewer than ``LEAST_SHARED`` is not looked at (one true pair in a million is lost). A pair
with that many agreements still shares a value when each document leaves out its
``LEAST_SHARED - 1`` most common ones. So long posting lists, such as those of a line that
stands in many documents, are skipped, and documents whose values are nearly all unique are never
joined. Candidates are then confirmed on their full shingle sets.

Documents with equal shingle sets are one class from the start, so copies cost nothing further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.linking import clusters
from playmart.llm.words import shingles, word_blocks
from playmart.session import ensure_checkpoint_dir, stored

#: Coordinates of a signature: the first INDEXED are posted, two bits of each are compared.
COORDINATES, INDEXED, LEAST_SHARED = 128, 32, 14
#: A pair at 80% overlap differs in 19 of the 128 two-bit values on average, in over 38 in one
#: of a million cases.
MOST_DIFFERENT = 38
_RND = np.random.default_rng(7)
_TIMES = _RND.integers(0, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RND.integers(0, 2**32, COORDINATES, dtype=np.uint32)

SIGNATURES = "doc_id long, text_hash long, n_shingles long, class binary, posted array<long>, " \
             "bits array<long>"


def signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """MinHash values, a row per coordinate and a column per non-empty set of ``hashes``."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((COORDINATES, len(begin)), np.uint32)
    for k in range(COORDINATES):
        np.minimum.reduceat(short * _TIMES[k] + _PLUS[k], begin, out=out[k])
    return out


def _lists(values: np.ndarray, full: np.ndarray) -> pa.Array:
    """A list column with the rows of ``values`` where ``full`` is set, empty ones elsewhere."""
    ends = np.concatenate([[0], np.cumsum(full * values.shape[1])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()))


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    high = np.arange(INDEXED, dtype=np.int64) << 32
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    for batch in batches:
        for words in word_blocks(batch.column("text")):
            hashes, begin = shingles(words, size)
            full = np.diff(begin) > 0
            sets = [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
            sig = signatures(hashes, begin[:-1][full]) if full.any() else \
                np.zeros((COORDINATES, 0), np.uint32)
            posted = sig[:INDEXED].T.astype(np.int64) + high
            bits = ((sig.T & np.uint32(3)).astype(np.uint64).reshape(-1, COORDINATES // 32, 32)
                    << shifts).sum(axis=2, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).slice(words.lo, words.hi - words.lo)
                  for c in ("doc_id", "text_hash")),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                          for s in sets], pa.binary()),
                _lists(posted, full), _lists(bits, full),
            ], names=["doc_id", "text_hash", "n_shingles", "class", "posted", "bits"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_blocks(batch.column("text")):
            hashes, begin = shingles(words, size)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array(sets, pa.binary())], names=["class", "hashes"])


def bits_apart(a: Column, b: Column, words: int = COORDINATES // 32) -> Column:
    """In how many coordinates two documents' two-bit values differ."""
    def one(i: int) -> Column:
        x = a["bits"][i].bitwiseXOR(b["bits"][i])
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1))
                           .bitwiseAND(F.lit(0x5555555555555555)))
    return sum((one(i) for i in range(1, words)), one(0))


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles overlap, directly or through
    other documents, by at least ``percent`` of their union.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per input row:
    ``doc_id, n_shingles, component_id, kept, text_hash``. ``component_id`` is the smallest ``doc_id`` of the
    group and ``kept`` marks that document. ASCII capitals count as small letters; words end at
    ASCII white space. A text with fewer words than ``size`` is one shingle. A null, empty or
    blank text has no shingles and is in no group: it keeps its own id. Repeated rows are
    copies of each other, and rows that repeat an id with another text are judged by their text.
    A null id never names a group; a group of nothing else has a null ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("text_hash"))
    signed = texts.mapInArrow(partial(_sign, size=size), SIGNATURES).transform(stored)
    classes = (signed.where("class is not null").groupBy("class")
               .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                    F.first("n_shingles").alias("n"), F.first("posted").alias("posted"),
                    F.first("bits").alias("bits"))).transform(stored)

    posted = classes.select("class", F.explode("posted").alias("value"))
    common = posted.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = (posted.join(common, "value").groupBy("class")
              .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"))
              .where(F.size("shared") >= LEAST_SHARED))
    members = (ranked.join(classes, "class").select(
        F.explode(F.slice("shared", F.lit(1), F.size("shared") - (LEAST_SHARED - 1))).alias("s"),
        F.col("class").alias("node"), F.struct("n", "bits").alias("about"))
        .select(F.col("s.value").alias("bucket"), "node", "about")).transform(stored)

    wanted = (members.select(F.col("node").alias("class")).distinct()
              .join(classes.select("class", "doc_id"), "class").select("doc_id", "class")
              .transform(stored))
    sets = (texts.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(partial(_sets, size=size), "class binary, hashes binary")
            .join(wanted.select("class"), "class", "left_semi").dropDuplicates(["class"])
            .withColumnRenamed("class", "node").transform(stored))

    def distance(a: Column, b: Column) -> Column:
        fits = 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])
        return F.when(fits, bits_apart(a, b))

    groups = clusters(members, distance, MOST_DIFFERENT, sets, percent)
    grouped = classes.select("class", "doc_id", "copies").join(
        groups.withColumnRenamed("node", "class"), "class", "left")
    smallest = (grouped.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("smallest")))
    named = (grouped.where("copies > 1 or component is not null").join(smallest, "component", "left")
             .select("class", F.coalesce("smallest", "doc_id").alias("component_id"),
                     F.lit(True).alias("grouped")))
    return (signed.select("doc_id", "text_hash", "n_shingles", "class").join(named, "class", "left")
            .withColumn("component_id", F.when(F.col("grouped"), F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that repeat another one. Rows equal in id and text are one
    document, and all of them stay or go."""
    gone = near_duplicates(docs, size, percent).where("not kept").select(
        F.col("doc_id").alias("_judged_doc_id"), F.col("text_hash").alias("_judged_text_hash")).distinct().transform(stored)
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_judged_doc_id"))
                     & (F.xxhash64("text") == F.col("_judged_text_hash")), "left_anti")
