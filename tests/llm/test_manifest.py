"""Merkle proofs against a direct computation of the whole tree, on rows made up here."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playmart.llm import manifest

SCHEMA = "doc_id long, lang string, text string, position string, tree string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def brute_force(rows):
    """Per row (leaf, subtree top, root, proof as text), by building every level in full."""
    def climb(nodes):
        """The top, and for each node the digests beside its path."""
        beside, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, k in enumerate(at):
                run = range(k // 8 * 8, min(len(nodes), k // 8 * 8 + 8))
                beside[i] += [nodes[j] for j in run if j != k]
            nodes = [h(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
            at = [k // 8 for k in at]
        return nodes[0], beside

    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted(((r[0] is not None, r[0] or 0, h([value(r[0]), value(r[1]), value(r[2])]), r[0])
                         for r in rows if r[1] == lang))
        trees.append((leaves, *climb([x[2] for x in leaves])))
    root, above = climb([t[1] for t in trees])
    return sorted((str(leaf[3]), leaf[2], top, root, "".join(own + up))
                  for (leaves, top, beside), up in zip(trees, above)
                  for leaf, own in zip(leaves, beside))


def built(spark, rows, depth=4, **keep):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    leaf = manifest.row_digest([F.col("doc_id"), F.col("lang"), F.col("text")])
    return manifest.build_manifest(docs, leaf, keep=keep, depth=depth)


def texts(rows):
    return sorted((str(r.doc_id), r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.proof.hex())
                  for r in rows)


@pytest.mark.parametrize("depth", [1, 4])
def test_proofs_match_a_whole_tree(spark, depth):
    rows = [(i, "en", f"text {i}") for i in range(150)]
    rows += [(1000 + i, "de", "ü" * i) for i in range(9)]
    rows += [(5, None, None), (None, "en", ""), (7, "", "z" * 100_000), (3, "en", "text 3"),
             (3, "en", "another text with the same id")]
    proofs = built(spark, rows, depth).proofs().collect()
    assert texts(proofs) == brute_force(rows)


def test_proofs_of_chosen_rows_equal_those_of_all(spark):
    rows = [(i, "en" if i % 3 else "fr", f"text {i}") for i in range(200)]
    chosen = built(spark, rows).proofs(F.col("doc_id") % 17 == 0).collect()
    assert texts(chosen) == [r for r in brute_force(rows) if int(r[0]) % 17 == 0]


def test_altered_rows_are_exposed(spark):
    rows = [(i, "en", f"Text {i}") for i in range(70)]
    other = manifest.row_digest([F.col("doc_id"), F.col("lang"), F.lower("text")])
    proofs = built(spark, rows, shown=F.when(F.col("doc_id") % 2 == 0, other)).proofs()
    checked = manifest.folded_roots(proofs.withColumn("shown", F.coalesce("shown", "leaf")), "shown")
    assert {(r.doc_id, r.folded == r.root) for r in checked.collect()} == {
        (i, i % 2 == 1) for i in range(70)}


def test_no_rows_and_one_row(spark):
    assert built(spark, []).proofs().count() == 0
    one = built(spark, [(1, "en", "only")]).proofs().first()
    assert one.root == one.subroot == one.leaf and one.proof == b""
