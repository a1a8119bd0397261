"""Passages that repeat across documents, found as near-duplicate paragraphs.

A passage that was pasted into another text keeps its words but not its line breaks. So texts are cut
into paragraphs by their own words: a cut is where the hash of two neighbouring words is the smallest
within ``REACH`` words on either side. The same passage is cut the same way wherever it stands.

Every paragraph gets a MinHash signature of ``BANDS`` bands of one value each: two paragraphs that
overlap by 80% share a band in 99 of 100 cases. Only paragraphs that collide are looked at
again; their overlap is computed exactly, and connected ones form a cluster whose first occurrence
stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.linking import clusters
from playmart.llm.words import Words, mix, word_blocks
from playmart.session import ensure_checkpoint_dir, stored

REACH, BANDS = 4, 3
KEYS = [f"key{i}" for i in range(BANDS)]
_SALTS = np.random.default_rng(5).integers(1, 2**63, BANDS, dtype=np.uint64)


def paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where the paragraphs of a block begin and end, as word numbers. None spans two texts."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pair = mix(words.hashes + np.roll(words.hashes, 1) * np.uint64(3))
    padded = np.concatenate([np.full(REACH, ~np.uint64(0)), pair, np.full(REACH, ~np.uint64(0))])
    smallest = np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1)
    lowest = smallest[:, 0].copy()
    for k in range(1, 2 * REACH + 1):
        np.minimum(lowest, smallest[:, k], out=lowest)
    cut = pair == lowest
    cut[words.first[:-1][words.first[:-1] < n]] = True
    begin = np.flatnonzero(cut)
    return begin, np.append(begin[1:], n)


def _shingled(words: Words, size: int, least: int):
    """Paragraphs of at least ``least`` words: begin, end, row, shingle hashes and where each
    paragraph's hashes begin."""
    begin, end = paragraphs(words)
    long = end - begin >= least
    begin, end = begin[long], end[long]
    runs = end - begin - size + 1
    first = np.cumsum(runs) - runs
    at = np.repeat(begin - first, runs) + np.arange(runs.sum())
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = mix(total + words.hashes[at + k])
    row = np.searchsorted(words.first, begin, "right") - 1
    return begin, end, row, total, first


def _band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of band keys for each paragraph."""
    if not len(first):
        return np.zeros((0, BANDS), np.int64)
    return np.stack([mix(np.minimum.reduceat(mix(hashes ^ s), first) + s) for s in _SALTS],
                    axis=1).view(np.int64)


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each paragraph in order, and where each paragraph's begin (one entry
    more than paragraphs)."""
    owner = np.repeat(np.arange(len(first)), np.diff(first, append=len(hashes)))
    hashes = hashes[np.lexsort((hashes, owner))]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(first))))


def _cut_out(batches: Iterator[pa.RecordBatch], size: int, least: int, whole: bool
             ) -> Iterator[pa.RecordBatch]:
    """The paragraphs of each text: where they stand and their band keys or, if ``whole``, their
    hashes. Paragraphs with the same set of hashes have the same ``node``."""
    for batch in batches:
        for words in word_blocks(batch.column("text")):
            begin, end, row, hashes, first = _shingled(words, size, least)
            if not len(begin):
                continue
            values, at = _distinct(hashes, first)
            node = pa.array(np.add.reduceat(mix(values), at[:-1]).view(np.int64))
            if whole:
                sets = pa.Array.from_buffers(pa.binary(), len(begin), [
                    None, pa.py_buffer((at * 8).astype(np.int32)), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([node, sets], ["node", "hashes"])
                continue
            where = pa.array(row + words.lo)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(where), batch.column("text_hash").take(where),
                pa.array((begin - words.first[row]).astype(np.int32)),
                pa.array((end - begin).astype(np.int32)), node,
                pa.array(np.diff(at).astype(np.int32)),
                *(pa.array(k) for k in _band_keys(hashes, first).T.copy()),
            ], names=["doc_id", "text_hash", "at_word", "words", "node", "n", *KEYS])


def repeated_passages(docs: DataFrame, size: int = 5, percent: int = 80, least: int = 6,
                      shortest: int = 12) -> DataFrame:
    """Passages of each document that repeat an earlier one elsewhere.

    Takes ``doc_id`` and ``text``. Returns a row for each stretch of repeated words: ``doc_id,
    at_word, words, first_doc_id, repeats``. ``first_doc_id`` is the document, smallest id first,
    that holds the passage first and keeps it; ``repeats`` tells the other occurrences, which can be
    removed, from that one. Paragraphs count as repeated when their sets of ``size``-word shingles
    overlap by ``percent``; those of fewer than ``least`` words never do, nor does what repeats only
    within one document, and stretches of fewer than ``shortest`` words are left out. Null and empty
    texts have no rows. Rows that repeat an id are one document. Rows without an id may repeat others
    and never hold a passage first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("text_hash")).where("text is not null")
    pieces = given.mapInArrow(
        partial(_cut_out, size=size, least=least, whole=False),
        "doc_id long, text_hash long, at_word int, words int, node long, n int, "
        + ", ".join(f"{k} long" for k in KEYS)).transform(stored)
    # Equal paragraphs are one node from here on, so a passage that everyone copied is one row.
    nodes = pieces.groupBy("node").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"),
        *(F.min(c).alias(c) for c in ("n", *KEYS))).transform(stored)
    posted = nodes.select(F.explode(F.array(*KEYS)).alias("bucket"), "node", "n")
    met = (posted.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b"))
           .where("a <> b").select("bucket")).transform(stored)
    members = posted.join(met, "bucket", "left_semi").select(
        "bucket", "node", F.struct("n").alias("about")).transform(stored)
    compared = nodes.join(members, "node", "left_semi").select("node", "first_doc_id").transform(stored)
    sets = (given.join(compared.select(F.col("first_doc_id").alias("doc_id")).distinct(), "doc_id",
                       "left_semi")
            .mapInArrow(partial(_cut_out, size=size, least=least, whole=True),
                        "node long, hashes binary")
            .join(compared, "node", "left_semi").dropDuplicates(["node"]).transform(stored))

    def distance(a: Column, b: Column) -> Column:
        return F.when(100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]),
                      F.abs(a["n"] - b["n"]))

    linked = clusters(members, distance, 1 << 30, sets, percent)
    named = nodes.select("node", "first_doc_id", "last_doc_id").join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("cluster"), "first_doc_id", "last_doc_id")
    spans = named.groupBy("cluster").agg(
        F.min("first_doc_id").alias("first_doc_id"), F.max("last_doc_id").alias("last_doc_id")
    ).where("first_doc_id < last_doc_id").drop("last_doc_id")
    repeated = named.select("node", "cluster").join(spans, "cluster").transform(stored)
    found = (pieces.select("doc_id", "text_hash", "at_word", "words", "node").join(repeated, "node")
             .drop("node").repartition("doc_id").distinct())
    earliest = F.min("at_word").over(Window.partitionBy("doc_id", "cluster"))
    marked = found.withColumn("repeats", ~(F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
                                           & (F.col("at_word") == earliest)))
    own = Window.partitionBy("doc_id", "text_hash").orderBy("at_word")
    before = F.lag(F.struct(F.col("at_word") + F.col("words"), "first_doc_id", "repeats")).over(own)
    # Paragraphs too short to be compared do not part a passage.
    joins = ((F.col("at_word") - before["col1"] < least)
             & before["first_doc_id"].eqNullSafe(F.col("first_doc_id"))
             & (before["repeats"] == F.col("repeats")))
    end = F.max(F.col("at_word") + F.col("words"))
    return (marked.withColumn("run", F.sum(F.when(joins, 0).otherwise(1)).over(own))
            .groupBy("doc_id", "text_hash", "run", "first_doc_id", "repeats")
            .agg(F.min("at_word").alias("at_word"), (end - F.min("at_word")).alias("words"))
            .where(F.col("words") >= shortest)
            .select("doc_id", F.col("at_word").cast("long").alias("at_word"),
                    F.col("words").cast("long").alias("words"), "first_doc_id", "repeats"))
