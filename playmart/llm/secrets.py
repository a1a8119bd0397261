"""Secrets in texts, told apart from examples by how many owners share them.

Patterns find candidates in every text. A credential that stands in the files of many owners is an
example from a manual that everyone copied; one that stands with a single owner and looks random is
likely live. So candidate hashes are counted by distinct repositories and owners over the whole
corpus, and only hashes, never the secrets, leave the task that found them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
#: The words that ASSIGN starts with, as a quick test of whole texts.
ASSIGNED = ("passw", "secret", "token", "apikey", "api_key")
#: kind: a string that every match holds, the pattern, the shortest match.
PATTERNS = {
    "access": ("AKIA", re.compile(r"AKIA[A-Z0-9]+"), 16),
    "hex": ("", re.compile(r"[0-9a-f]{32,}"), 32),
    "private": ("-----BEGIN ", re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]+"), 64),
    "github": ("gh", re.compile(r"gh[oprsu]_[A-Za-z0-9]{36,}"), 40),
    "slack": ("xox", re.compile(r"xox[abprs]-[A-Za-z0-9-]+"), 20),
    "jwt": ("eyJ", re.compile(r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", re.ASCII), 40),
}
BASE = ("assign", "access", "hex")
PLACEHOLDER = re.compile(r"example|sample|change_?me|your|dummy|test|xxxx|1234567", re.IGNORECASE)

FOUND = "array<struct<kind: string, start: int, end: int, value: long, random: boolean>>"


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """All candidates as ``kind, start, end, value``, by start and then by kind."""
    found = []
    small = text.lower()
    if any(word in small for word in ASSIGNED):
        found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text)
                 if len(m[2]) >= 8]
    for kind, (part, pattern, least) in PATTERNS.items():
        if part in text:
            found += [(kind, m.start(), m.end(), m[0]) for m in pattern.finditer(text)
                      if m.end() - m.start() >= least]
    kinds = ["assign", *PATTERNS]
    return sorted(found, key=lambda x: (x[1], kinds.index(x[0])))


def looks_random(value: str) -> bool:
    """Whether a value is as varied as a generated credential and names no placeholder."""
    return len(set(value)) >= min(8, len(value) * 2 // 3) and not PLACEHOLDER.search(value)


def _scan(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("value", pa.int64()), ("random", pa.bool_())]))
    for batch in batches:
        spans = []
        for text in batch.column("text"):
            spans.append([{
                "kind": k, "start": a, "end": b, "random": looks_random(v),
                "value": int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), signed=True),
            } for k, a, b, v in find_secrets(text.as_py() or "")])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(spans, kind)],
                                         names=[*keep, "found"])


def secret_scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                example_owners: int = 4, example_repositories: int = 20) -> DataFrame:
    """The secrets of every document, each judged live or a copied example.

    Takes ``doc_id``, ``text`` and the columns that name a text's owner and repository. Returns a
    row per input row: ``doc_id, text_hash, found``. ``found`` has the spans in code points by start:
    ``kind, start, end, owners, repositories, live``. A value is live when fewer than
    ``example_owners`` owners and fewer than ``example_repositories`` repositories have it and it
    looks random. Null, empty and clean texts have no
    spans. A null owner or repository counts as none, so a value seen only there may be live.
    Repeated rows add nothing to the counts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("text_hash"),
                        F.col(owner).cast("string").alias("owner"),
                        F.col(repository).cast("string").alias("repository"))
    keep = ["doc_id", "text_hash", "owner", "repository"]
    scanned = given.mapInArrow(
        partial(_scan, keep=keep),
        f"doc_id long, text_hash long, owner string, repository string, found {FOUND}"
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    seen = scanned.where(F.size("found") > 0).select(
        "row", "owner", "repository", F.explode("found").alias("f")).select(
        "row", "owner", "repository", "f.*")
    # Distinct pairs first, so a value that everyone copied is counted by many tasks.
    owners = (seen.select("value", "owner").distinct().groupBy("value")
              .agg(F.count("owner").alias("owners")))
    repositories = (seen.select("value", "repository").distinct().groupBy("value")
                    .agg(F.count("repository").alias("repositories")))
    judged = (seen.join(owners, "value").join(repositories, "value").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(
            "start", "kind", "end", "owners", "repositories",
            (F.col("random") & (F.col("owners") < example_owners)
             & (F.col("repositories") < example_repositories)).alias("live")))).alias("judged")))
    return (scanned.select("row", "doc_id", "text_hash", "found").join(judged, "row", "left")
            .select("doc_id", "text_hash", F.col("found").alias("spans"),
                    F.coalesce("judged", F.array().cast(
                        "array<struct<start: int, kind: string, end: int, owners: long, "
                        "repositories: long, live: boolean>>")).alias("found")))


def span_report(scan: DataFrame) -> DataFrame:
    """Counts and positions of ``secret_scan``'s spans per document.

    ``base_sha256`` is the hash of the positions of assignments, access keys and long hexadecimal
    numbers, written ``kind:start:end`` and joined by commas; ``spans`` lists those of all kinds.
    """
    def text(c: Column) -> Column:
        return F.array_join(F.transform(c, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return scan.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"))


def _between(spans: str) -> Column:
    """The stretches ``at, length`` of a text that lie between its spans, which may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<at: int, length: int>>")
                     .alias("parts"))

    def step(state: Column, s: Column) -> Column:
        gap = F.array(F.struct(state["end"].alias("at"), (s["start"] - state["end"])
                               .alias("length")))
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), F.when(
            s["start"] >= state["end"], F.concat(state["parts"], gap)).otherwise(state["parts"])
                        .alias("parts"))

    rest = F.lit(2**31 - 1)
    return F.aggregate(spans, start, step, lambda state: F.concat(state["parts"], F.array(
        F.struct(state["end"].alias("at"), (rest - state["end"]).alias("length")))))


def without_live_secrets(docs: DataFrame, mark: str = "<secret removed>") -> DataFrame:
    """The documents with every live secret replaced by ``mark``; all else stays as it is.
    ``n_chars``, where present, is counted anew for changed texts."""
    live = (secret_scan(docs).select(
        F.col("doc_id").alias("_judged_doc_id"), F.col("text_hash").alias("_judged_text_hash"),
        F.filter("found", lambda s: s["live"]).alias("_spans")).where(F.size("_spans") > 0)
        .select("_judged_doc_id", "_judged_text_hash", _between("_spans").alias("_parts"))
        .dropDuplicates(["_judged_doc_id", "_judged_text_hash"])).checkpoint()
    joined = docs.join(live, F.col("doc_id").eqNullSafe(F.col("_judged_doc_id"))
                       & (F.xxhash64("text") == F.col("_judged_text_hash")), "left")
    # A plain name would mean the new text where n_chars is counted.
    old = docs["text"]
    text = F.when(F.col("_parts").isNull(), old).otherwise(F.array_join(F.transform(
        "_parts", lambda p: F.substring(old, p["at"] + 1, p["length"])), mark))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_parts").isNull(), F.col("n_chars")).otherwise(
            F.length(text)).cast(docs.schema["n_chars"].dataType)
    return joined.select([changed[c].alias(c) if c in changed else docs[c] for c in docs.columns])
