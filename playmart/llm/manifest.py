"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for every row.

Rows are leaves. The leaves of one language, in the order of their ids, form a tree in which each
node is the digest of eight consecutive nodes below it; the trees' tops, in the order of the
languages, form one more tree, whose top is the root. A proof lists the digests that, together with
a row, give the root, so anyone who holds the root can tell whether a row was changed.

Proofs of many rows share most of their digests. Leaves are therefore kept in chunks of
consecutive positions. A chunk works out which nodes its wanted leaves need and cannot derive from
each other (the least such set), fetches each of them once, derives the nodes between, and writes
out the single proofs on the spot. A chunk has at most 4,096 leaves, however large a language is.

A digest is the SHA-256 of its inputs' lower-case hexadecimal text, joined without a separator.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

RUN = 8
#: Levels of a chunk, which has up to 8 to that power leaves.
DEPTH = 4

NODES = "tree string, level int, position long, n long, digest binary"
PROOFS = ("position long, n long, tree_position long, n_trees long, leaf binary, subroot binary, "
          "root binary, proof binary")


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and its text, or ``-`` for
    null. The lengths keep values from running into each other."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                                F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def _joined(digests: Sequence[bytes]) -> bytes:
    return sha256(b"".join(digests).hex().encode()).digest()


def _above(n: int) -> int:
    return -(-n // RUN)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``position`` within its ``tree`` and the tree's size ``n``.

    Rows are dealt over ranges of (tree, order), so a tree that holds most rows is spread over many
    tasks, and only the sizes of the ranges are added up.
    """
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    keys = ["tree", *order, "_row"]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row").checkpoint()
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).withColumn(
        "_range", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("tree", "_range").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size")).select(
        "tree", "_range", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first"))
        .alias("_shift"), F.sum("_size").over(tree).alias("n"))
    return (placed.join(starts, ["tree", "_range"])
            .withColumn("position", F.col("_at") + F.col("_shift"))
            .drop("_at", "_range", "_shift").checkpoint())


def _chunk(depth: int) -> Column:
    return F.floor(F.col("position") / RUN ** depth).alias("chunk")


def _grow(table: pa.Table, depth: int) -> pa.Table:
    """All nodes above one chunk's nodes, up to the chunk's top or the tree's."""
    table = table.sort_by("position")
    tree, level, n = (table[c][0].as_py() for c in ("tree", "level", "n"))
    at, digests = table["position"][0].as_py(), table["digest"].to_pylist()
    out = []
    for _ in range(depth):
        if n == 1:
            break
        digests = [_joined(digests[i:i + RUN]) for i in range(0, len(digests), RUN)]
        at, level, n = at // RUN, level + 1, _above(n)
        out += [(tree, level, at + i, n, d) for i, d in enumerate(digests)]
    names = [c.split()[0] for c in NODES.split(", ")]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*out)) or [()] * len(names)
    return pa.table({c: pa.array(v, t) for c, v, t in zip(names, columns, types)})


def _tree_nodes(leaves: DataFrame, depth: int) -> DataFrame:
    """Every node of every tree, the leaves as level 0. One pass per ``depth`` levels."""
    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "n", "digest")
    passes, top = [nodes], nodes
    while True:
        grown = (top.where("n > 1").groupBy("tree", _chunk(depth))
                 .applyInArrow(lambda t: _grow(t, depth), NODES).checkpoint())
        if grown.isEmpty():
            return reduce(DataFrame.unionByName, passes)
        passes.append(grown)
        top = grown.where(F.col("level") == depth * (len(passes) - 1))


def _missing(table: pa.Table) -> pa.Table:
    """The nodes that the proofs of a chunk's wanted leaves need and cannot derive."""
    tree, chunk, n = (table[c][0].as_py() for c in ("tree", "chunk", "n"))
    known, level, levels, positions = np.unique(table["position"].to_numpy()), 0, [], []
    while n > 1:
        runs = np.unique(known // RUN)
        needed = (runs[:, None] * RUN + np.arange(RUN)).ravel()
        fetch = np.setdiff1d(needed[needed < n], known, assume_unique=True)
        levels.append(np.full(len(fetch), level, np.int32))
        positions.append(fetch)
        known, level, n = runs, level + 1, _above(n)
    at = np.concatenate([np.zeros(0, np.int64), *positions])
    return pa.table({"tree": pa.array([tree] * len(at), pa.string()),
                     "chunk": pa.array(np.full(len(at), chunk), pa.int64()),
                     "level": pa.array(np.concatenate([np.zeros(0, np.int32), *levels])),
                     "position": pa.array(at)})


def _expand(leaves: pa.Table, shared: pa.Table) -> pa.Table:
    """One proof per wanted leaf of a chunk, from its leaves and the nodes fetched for it."""
    places, digests = leaves["position"].to_pylist(), leaves["digest"].to_pylist()
    above = {c: shared[c][0].as_py() for c in shared.column_names}
    size = leaves["n"][0].as_py()
    nodes = {(f["level"], f["position"]): f["digest"] for f in above["fetched"] or ()}
    nodes.update(((0, p), d) for p, d in zip(places, digests))
    steps, known, level, n = [], sorted(set(places)), 0, size
    while n > 1:
        runs = sorted({p // RUN for p in known})
        steps.append((level, known, n))
        for r in runs:
            nodes[level + 1, r] = _joined([nodes[level, p] for p in
                                           range(r * RUN, min(n, (r + 1) * RUN))])
        known, level, n = runs, level + 1, _above(n)
    proofs = {known[0]: above["proof"]}
    for level, known, n in reversed(steps):  # a run's members share all that lies above them
        proofs = {p: b"".join(nodes[level, q] for q in
                              range(p // RUN * RUN, min(n, (p // RUN + 1) * RUN)) if q != p)
                  + proofs[p // RUN] for p in known}
    rows = len(places)
    same = {"tree_position": above["position"], "n_trees": above["n"]}
    out = leaves.drop_columns(["tree", "chunk", "digest"])
    for name, value in same.items():
        out = out.append_column(name, pa.array([value] * rows, pa.int64()))
    for name, value in (("leaf", digests), ("subroot", [above["subroot"]] * rows),
                        ("root", [above["root"]] * rows), ("proof", [proofs[p] for p in places])):
        out = out.append_column(name, pa.array(value, pa.binary()))
    return out


def _prove(leaves: DataFrame, nodes: DataFrame, above: DataFrame, extra: Sequence[str],
           depth: int) -> DataFrame:
    """Proofs of ``leaves``. ``above`` has, per tree, how its top reaches the root."""
    wanted = leaves.withColumn("chunk", _chunk(depth))
    asked = (wanted.select("tree", "chunk", "position", "n").groupBy("tree", "chunk")
             .applyInArrow(_missing, "tree string, chunk long, level int, position long"))
    fetched = (asked.join(nodes.select("tree", "level", "position", "digest"),
                          ["tree", "level", "position"]).groupBy("tree", "chunk")
               .agg(F.collect_list(F.struct("level", "position", "digest")).alias("fetched")))
    shared = (wanted.select("tree", "chunk").distinct().join(above, "tree")
              .join(fetched, ["tree", "chunk"], "left")
              .withColumnsRenamed({"tree": "of_tree", "chunk": "of_chunk"}))
    types = dict(leaves.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in extra)
    return (wanted.select("tree", "chunk", *extra, "position", "n", "digest")
            .groupBy("tree", "chunk").cogroup(shared.groupBy("of_tree", "of_chunk"))
            .applyInArrow(_expand, f"{schema}, {PROOFS}"))


def _tops(nodes: DataFrame) -> DataFrame:
    return nodes.where("n = 1").groupBy("tree").agg(
        F.max(F.struct("level", "digest")).alias("top")).select(
        "tree", F.col("top.digest").alias("digest"))


@dataclass(frozen=True)
class Manifest:
    """The leaves, all nodes, and for each tree its top and the proof from there to the root."""

    leaves: DataFrame
    nodes: DataFrame
    above: DataFrame
    columns: list[str]
    depth: int

    def proofs(self, wanted: Column | None = None) -> DataFrame:
        """A proof for every leaf, or for those that meet ``wanted``, a condition on the columns
        given to ``build_manifest``.

        Returns those columns and ``leaf``, ``subroot`` (the top of the language's tree), ``root``
        and ``proof``: the digests beside the path to the root, level by level and left to right,
        32 bytes each. ``position`` of ``n`` leaves and ``tree_position`` of ``n_trees`` say where
        the path runs.
        """
        leaves = self.leaves if wanted is None else self.leaves.where(wanted)
        return _prove(leaves, self.nodes, self.above, self.columns, self.depth)


def build_manifest(rows: DataFrame, leaf: Column, tree: str = "lang", key: str = "doc_id",
                   keep: dict[str, Column] | None = None, depth: int = DEPTH) -> Manifest:
    """The manifest of ``rows``, whose digests are ``leaf`` (see ``row_digest``).

    There is one tree per value of ``tree``, null first and then by UTF-8 bytes, with the leaves in
    the order of ``key``, null first. Rows with equal keys follow in the order of their digests, so
    the root does not depend on how rows are stored; equal rows are leaves of their own. ``keep``
    names values to carry along for each leaf; ``depth`` is the number of levels that one chunk
    covers. Only digests, keys and kept values are moved, never
    texts, so very long ones cost their reading alone. No rows give no leaves and no root.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    columns = [key, *(keep or {})]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(name.alias("tree"), F.col(key), leaf.alias("digest"),
                                   *(v.alias(k) for k, v in (keep or {}).items())),
                       [key, "digest"])
    nodes = _tree_nodes(leaves, depth)
    trees = _numbered(_tops(nodes).select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                          "digest"), ["name"])
    tree_nodes = _tree_nodes(trees, depth)
    root = _tops(tree_nodes).select(
        "tree", F.lit(0).cast("long").alias("position"), F.lit(1).cast("long").alias("n"),
        F.col("digest").alias("subroot"), F.col("digest").alias("root"),
        F.lit(b"").alias("proof"))
    above = _prove(trees, tree_nodes, root, ["name"], depth).select(
        F.col("name").alias("tree"), "position", "n", F.col("leaf").alias("subroot"), "root",
        "proof").checkpoint()
    return Manifest(leaves, nodes, above, columns, depth)


def _path(position: int, n: int) -> list[tuple[int, int]]:
    """A leaf's place in its run, and the run's length, at every level of a tree."""
    steps = []
    while n > 1:
        start = position // RUN * RUN
        steps.append((position - start, min(n - start, RUN)))
        position, n = position // RUN, _above(n)
    return steps


def fold(leaf: bytes, proof: bytes, position: int, n: int, tree_position: int, n_trees: int
         ) -> bytes:
    """The root that a row's digest and its proof lead to."""
    at = 0
    for place, length in _path(position, n) + _path(tree_position, n_trees):
        left, right = at + 32 * place, at + 32 * (length - 1)
        leaf = _joined([proof[at:left], leaf, proof[left:right]])
        at = right
    return leaf


def folded_roots(proofs: DataFrame, presented: str) -> DataFrame:
    """Adds ``folded``, the root that each row's digest in column ``presented`` leads to by the
    row's proof. It equals ``root`` exactly when the row is the one in the manifest."""
    path = ["proof", "position", "n", "tree_position", "n_trees"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            folded = [fold(*v) for v in zip(*(b.column(c).to_pylist() for c in [presented, *path]))]
            yield b.append_column("folded", pa.array(folded, pa.binary()))

    schema = ", ".join(f"`{c}` {t}" for c, t in proofs.dtypes)
    return proofs.mapInArrow(run, f"{schema}, folded binary")
