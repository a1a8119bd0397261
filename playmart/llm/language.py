"""Language identification that weighs the text against what its page and host declare.

Four kinds of evidence are combined by Bayes' rule:

* the text: likelihood of its letter triples under each language;
* the declared language: how often pages of each language make that declaration;
* the host: the share of each language among the host's texts, smoothed towards that of its address
  suffix, and that in turn towards the whole corpus, so a host with few pages borrows from the rest;
* a uniform model of letter triples, which wins for text in none of the known languages.

All counts are grouped aggregations over the whole corpus. Only the letter profiles are learned from
a sample, whose size is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import BLOCK_BYTES, string_bytes
from playmart.session import ensure_checkpoint_dir

TRIPLES = 1 << 15
#: 5-bit letter classes: 1-26 for ASCII letters in either case, 27-31 for bytes of other characters.
_CLASS = np.zeros(256, np.uint16)
_CLASS[0x41:0x5B] = _CLASS[0x61:0x7B] = np.arange(1, 27)
_CLASS[0x80:] = 27 + np.arange(128) % 5
#: Log probability of a triple in unknown text. A text in a known language lies well above it.
UNKNOWN = np.log(1 / 9000)
#: Neighbouring triples repeat each other's evidence, so each counts for a part, and a long text for
#: no more than this many triples.
TEMPER, MOST_TRIPLES = 0.3, 400


def _triples(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of rows: the first row, the triple ending at every letter, and their row."""
    data, at = string_bytes(column)
    lo = 0
    while lo < len(at) - 1:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + BLOCK_BYTES, "right")) - 1)
        c = _CLASS[data[at[lo]:at[hi]]]
        code = c.copy()
        code[1:] |= c[:-1] << 5
        code[2:] |= c[:-2] << 10
        letters = np.flatnonzero(c)
        rows = np.repeat(np.arange(hi - lo), np.diff(at[lo:hi + 1]))
        yield lo, hi, code[letters], rows[letters]
        lo = hi


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of triples by declared language, summed over the task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        declared = batch.column("declared").to_pylist()
        for lo, hi, code, rows in _triples(batch.column("text")):
            names = np.array(declared[lo:hi], object)
            for name in set(declared[lo:hi]):
                own = np.bincount(code[(names == name)[rows]], minlength=TRIPLES)
                totals[name] = totals.get(name, 0) + own
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()),
             pa.array(counts[seen], pa.int64())], names=["declared", "triple", "n"])


def _likelihoods(batches: Iterator[pa.RecordBatch], profiles: np.ndarray, keep: list[str]
                 ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = np.zeros((batch.num_rows, len(profiles)))
        letters = np.zeros(batch.num_rows, np.int64)
        for lo, hi, code, rows in _triples(batch.column("text")):
            letters[lo:hi] = np.bincount(rows, minlength=hi - lo)
            for k, profile in enumerate(profiles):
                sums[lo:hi, k] = np.bincount(rows, profile[code], hi - lo)
        mean = sums / np.maximum(letters, 1)[:, None]
        score = mean * TEMPER * np.minimum(letters, MOST_TRIPLES)[:, None]
        ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(profiles)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), pa.array(letters),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(score.ravel()))],
            names=[*keep, "letters", "likelihood"])


def learn_profiles(docs: DataFrame, sample_texts: int) -> tuple[list[str], np.ndarray]:
    """All declared languages, most frequent first, and their log probabilities of letter triples,
    with those of unknown text as a last row. Each is learned from about ``sample_texts`` of its own
    texts, or from all where it has fewer, so a rare language is known as well as a common one."""
    known = docs.where("declared is not null and text is not null").select("declared", "text")
    sizes = {r["declared"]: r["count"] for r in known.groupBy("declared").count().collect()}
    shares = [F.lit(x) for name, n in sizes.items() if n >= 2 * sample_texts
              for x in (name, n // sample_texts)]
    if shares:
        share = F.coalesce(F.try_element_at(F.create_map(*shares), F.col("declared")), F.lit(1))
        known = known.where(F.pmod(F.xxhash64("text"), share) == 0)
    totals = (known.mapInArrow(_count, "declared string, triple int, n long")
              .groupBy("declared").agg(F.collect_list(F.struct("triple", "n")).alias("triples"))
              .collect())
    counts = sorted(totals, key=lambda r: (-sizes[r.declared], r.declared))
    profiles = np.full((len(counts) + 1, TRIPLES), UNKNOWN)
    for k, row in enumerate(counts):
        seen = np.full(TRIPLES, 0.05)
        for triple, n in row.triples:
            seen[triple] += n
        profiles[k] = np.log(seen / seen.sum())
    return [r.declared for r in counts], profiles


def _shares(rows: DataFrame, key: str, n: int, towards: Column, weight: float) -> DataFrame:
    """For each value of ``key`` the languages' shares among its texts, smoothed by ``weight`` texts
    that follow ``towards``."""
    counts = F.array(*[F.sum(F.when(F.col("best") == k, 1.0).otherwise(0.0)) for k in range(n)])
    prior = F.first(towards)
    return rows.groupBy(key).agg(F.transform(
        F.arrays_zip(counts.alias("c"), prior.alias("p")),
        lambda x: x["c"] + weight * x["p"]).alias("s")).select(
        F.col(key).alias(f"{key}_"), F.transform("s", lambda x: x / F.aggregate(
            "s", F.lit(0.0), lambda a, b: a + b)).alias(f"{key}_share"))


def identify_languages(docs: DataFrame, sample_texts: int = 3_000,
                       least: float = 0.5, weight: float = 5.0) -> DataFrame:
    """The language of every text, and whether it is sure enough to keep.

    Takes ``doc_id, text, declared, suffix, host``; each of the last three may be null and then says
    nothing beyond the corpus average. Returns a row per input row: ``doc_id, text_hash, language,
    confidence, kept``. ``language`` is one of the declared languages, or null for text in none of
    them or without letters, which is not kept; neither is a text whose most likely language has
    a probability under ``least``. Where no row declares a language there is nothing to tell, and
    every text with letters is kept with a null language. Repeated rows count as often as they
    occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names, profiles = learn_profiles(docs, sample_texts)
    n, keep = len(profiles), ["doc_id", "text_hash", "declared", "suffix", "host"]
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("text_hash"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in keep[2:]])
    rows = given.mapInArrow(
        partial(_likelihoods, profiles=profiles, keep=keep),
        "doc_id long, text_hash long, declared string, suffix string, host string, letters long, "
        "likelihood array<double>").withColumn(
        "best", F.array_position("likelihood", F.array_max("likelihood")) - 1).checkpoint()
    if not names:
        return rows.select("doc_id", "text_hash", F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("confidence"), (F.col("letters") > 0).alias("kept"))

    even = F.array(*[F.lit(1.0 / n)] * n)
    voters = rows.where("letters > 0").select("declared", "suffix", "host", "best")
    overall = _shares(voters.withColumn("all", F.lit(1)), "all", n, even, weight).first()
    overall = F.array(*[F.lit(float(x)) for x in (overall["all_share"] if overall else [1 / n] * n)])
    by_suffix = _shares(voters, "suffix", n, overall, weight).checkpoint()
    by_host = _shares(voters.join(by_suffix, F.col("suffix") == F.col("suffix_")), "host", n,
                      F.col("suffix_share"), weight).checkpoint()
    by_declared = _shares(voters, "declared", n, overall, weight).checkpoint()
    joined = rows
    for table, key in ((by_host, "host"), (by_declared, "declared")):
        joined = joined.join(table, F.col(key) == F.col(f"{key}_"), "left")
    # P(language | host) times P(declared | language), which is P(language | declared) over the
    # language's overall share, up to a factor that all languages have in common.
    score = F.transform(
        F.arrays_zip(F.col("likelihood").alias("t"), F.coalesce("host_share", overall).alias("h"),
                     F.coalesce("declared_share", overall).alias("d"), overall.alias("o")),
        lambda x: x["t"] + F.log(x["h"]) + F.log(x["d"]) - F.log(x["o"]))
    scored = joined.select("doc_id", "text_hash", "letters", score.alias("score")).withColumn(
        "top", F.array_max("score"))
    sure = 1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    known = F.when(F.col("letters") > 0, F.element_at(
        F.array(*[F.lit(x) for x in [*names, None]]),
        F.array_position("score", F.col("top")).cast("int")))
    return (scored.select("doc_id", "text_hash", known.alias("language"),
                          F.when(F.col("letters") > 0, sure).otherwise(0.0).alias("confidence"))
            .withColumn("kept", F.col("language").isNotNull() & (F.col("confidence") >= least)))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents with a declared language and a source, which stands for the host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages with the language that their markup declares, their host and its last label."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    lang = F.lower(F.regexp_extract("html", r"""<html[^>]*?\slang\s*=\s*["']?([A-Za-z]+)""", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return pages.select(F.col("page_id").alias("doc_id"), text.alias("text"),
                        F.nullif(lang, F.lit("")).alias("declared"),
                        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
                        F.nullif(host, F.lit("")).alias("host"))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is known and sure."""
    found = identify_languages(document_evidence(docs)).where("not kept")
    rejected = found.select(F.col("doc_id").alias("_judged_doc_id"), F.col("text_hash").alias("_judged_text_hash"))
    return docs.join(rejected.checkpoint(), F.col("doc_id").eqNullSafe(F.col("_judged_doc_id"))
                     & (F.xxhash64("text") == F.col("_judged_text_hash")), "left_anti")
