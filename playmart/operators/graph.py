"""Iterative graph algorithms over edge DataFrames: weighted PageRank and connected components.

Each iteration is a join of the current node values with the edges and an aggregate per node,
so the work is spread over the edge partitions. Every few iterations the node values are
checkpointed to ``spark.checkpoint.dir`` so the lineage stays short and a lost executor
recomputes at most one stretch of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def symmetric(edges: DataFrame, src: str = "src", dst: str = "dst",
              weight: str | None = "weight") -> DataFrame:
    """Both directions of undirected edges: ``src, dst[, weight]``."""
    cols = [src, dst] + ([weight] if weight else [])
    fwd = edges.select(*[F.col(c) for c in cols])
    back = edges.select(F.col(dst).alias(src), F.col(src).alias(dst),
                        *([F.col(weight)] if weight else []))
    return fwd.unionByName(back)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 500, checkpoint_every: int = 10) -> DataFrame:
    """PageRank of an undirected weighted graph given as ``src, dst, weight`` (one row per
    edge). Returns ``node, rank``; ranks sum to 1. Ranks that still change after ``max_iter``
    iterations are an error, never a result.

    ``rank(v) = (1 - d) / N + d * sum_u rank(u) * w(u, v) / W(u)`` where ``W(u)`` is the total
    edge weight of ``u``; iterates until the total absolute change is below ``tol``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = symmetric(edges)
    out_w = both.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = both.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("_w")).alias("_p")).checkpoint()
    nodes = links.select(F.col("src").alias("node")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))

    def step(ranks: DataFrame) -> DataFrame:
        # Every node of an undirected graph has an incoming edge, so the contributions reach
        # every node and no join back to the node list is needed.
        contrib = ranks.join(links, ranks["node"] == links["src"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("_p")).alias("_c"))
        return contrib.select(F.col("dst").alias("node"),
                              ((1.0 - damping) / n + damping * F.col("_c")).alias("rank"))

    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    for i in range(1, max_iter + 1):
        if i % checkpoint_every and i < max_iter:
            ranks = step(ranks)
            continue
        # The ranks before this step are checkpointed too, so comparing them does not repeat
        # the steps since the last checkpoint.
        before = ranks.checkpoint()
        ranks = step(before).checkpoint()
        delta = ranks.join(before.withColumnRenamed("rank", "_old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        if delta < tol:
            return ranks
    raise RuntimeError(f"PageRank still changes by {delta:g} after {max_iter} iterations; "
                       "raise max_iter or tol, or lower the damping")


#: Edges that one task of a round can take.
EDGES_PER_TASK = 500_000


def _star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's edges by one star around the smallest node of each of their components.

    Works on at most ``EDGES_PER_TASK`` edges at a time, so memory stays bounded.
    """
    parent: dict = {}

    def root(node):
        top = node
        while parent[top] != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    def stars(schema: pa.Schema) -> pa.RecordBatch:
        found = [(n, root(n)) for n in parent]
        u, v = zip(*[(n, r) for n, r in found if n != r])
        return pa.RecordBatch.from_arrays([pa.array(u, schema.field("u").type),
                                           pa.array(v, schema.field("v").type)], ["u", "v"])

    seen, schema = 0, None
    for batch in batches:
        schema = batch.schema
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            parent.setdefault(u, u)
            parent.setdefault(v, v)
            a, b = root(u), root(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
        seen += batch.num_rows
        if seen >= EDGES_PER_TASK:
            yield stars(schema)
            parent.clear()
            seen = 0
    if seen:
        yield stars(schema)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Smallest node id reachable from each node: ``node, component``.

    Every task first reduces its own edges to stars, which have fewer edges than nodes however
    densely a group is linked. Then two rewrites of the edge set alternate until only separate stars
    are left: every node hands its larger neighbours to its smallest neighbour, then every node hands
    its smaller neighbours and itself to the smallest of them. All of this keeps what is connected,
    and the edges end as one star around the smallest node of each component. The number of rounds
    grows with the logarithm of the longest path, so there is no limit on rounds that could leave a
    component unfinished. Edges with a null end are ignored; a self-loop makes a component of its own.

    Rounds use as many tasks as the edges need, whatever the number of shuffle partitions. Up to
    ``EDGES_PER_TASK`` edges take one task, which finishes without a round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna().checkpoint()
    tasks = ceil(given.count() / EDGES_PER_TASK) or 1
    given = given.coalesce(tasks)
    loops = given.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))

    def reduced(rows: DataFrame) -> DataFrame:
        return rows.coalesce(tasks).mapInArrow(_star_edges, given.schema).checkpoint().coalesce(tasks)

    def settled(rows: DataFrame) -> bool:
        # Every node has one smaller neighbour or is itself the centre of a star.
        ends = rows.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("centre")
                           ).unionByName(rows.select(F.col("v").alias("node"), F.lit(0).alias("up"),
                                                     F.lit(1).alias("centre")))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("centre").alias("centre")
                                        ).where(F.col("up") + F.col("centre") > 1).isEmpty()

    stars = reduced(given.where("u <> v"))
    while tasks > 1 and not settled(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.where("v > u").join(least, "u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).coalesce(tasks)
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        handed = larger.join(least, "u")
        stars = reduced(handed.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .unionByName(handed.select("u", F.col("m").alias("v"))).distinct())
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return (found.unionByName(centres).unionByName(loops)
            .groupBy("node").agg(F.min("component").alias("component")))
