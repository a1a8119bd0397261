"""Approximate nearest neighbours by a neighbour graph (NN-descent) and greedy search in it.

A neighbour of a neighbour is likely a neighbour. The graph starts from vectors that lie on the same
side of random planes, and every round lets the neighbours of each vector, in both directions,
meet each other and keep who is nearer than before, until hardly anything changes. A search walks
from a query's own place to the neighbours of the nearest vectors found, until all of these have been
visited. Equal vectors are one node, so a vector with a million copies has no million neighbours.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

#: Neighbours per node, random partitions to start from, nodes that are compared at once.
NEAR, STARTS, TILE = 24, 16, 1000
#: Rounds end when fewer than this share of all neighbours changes.
SETTLED = 0.05
#: The nearest vectors whose neighbours a search visits.
BEAM = 120


def _vectors(blobs: pa.ChunkedArray) -> np.ndarray:
    """Vectors stored as their length in single precision and their direction in half precision, so
    that one large vector takes no digits from the others."""
    data = np.frombuffer(b"".join(blobs.to_pylist()), np.uint8).reshape(len(blobs), -1)
    length = np.ascontiguousarray(data[:, :4]).view(np.float32)
    return np.ascontiguousarray(data[:, 4:]).view(np.float16).astype(np.float32) * length


def _pairs(u: np.ndarray, w: np.ndarray, d: np.ndarray) -> pa.Table:
    return pa.table({"u": pa.array(u, pa.int64()), "w": pa.array(w, pa.int64()),
                     "d": pa.array(d, pa.float32())})


def _halves(batches, centre: np.ndarray, bits: int):
    """Puts every vector in one bucket of each of STARTS random partitions."""
    planes = np.random.default_rng(17).normal(size=(len(centre), STARTS, bits))
    for batch in batches:
        x = _vectors(pa.chunked_array([batch.column("v")])) - centre
        side = (x @ planes.reshape(len(centre), STARTS * bits)).reshape(len(x), STARTS, bits) > 0
        code = (side << np.arange(bits)).sum(axis=2) * STARTS + np.arange(STARTS)
        rows = np.repeat(np.arange(batch.num_rows), STARTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(code.ravel(), pa.int64()), batch.column("id").take(pa.array(rows)),
             batch.column("v").take(pa.array(rows))], names=["bucket", "id", "v"])


def _meet_in_bucket(table: pa.Table) -> pa.Table:
    """The nearest of each vector within a tile of neighbours along a random line."""
    ids, x = table["id"].to_numpy(), _vectors(table["v"])
    order = np.argsort(x @ np.random.default_rng(table["bucket"][0].as_py()).normal(size=x.shape[1]), kind="stable")
    found = []
    for tile in np.array_split(order, -(-len(order) // TILE)):
        own, k = x[tile], min(NEAR, len(tile) - 1)
        if k:
            square = (own ** 2).sum(axis=1)
            d = square[:, None] + square - 2 * own @ own.T
            np.fill_diagonal(d, np.inf)
            best = np.argpartition(d, k - 1, axis=1)[:, :k]
            found.append((np.repeat(ids[tile], k), ids[tile][best].ravel(),
                          np.take_along_axis(d, best, 1).ravel()))
    return _pairs(*(np.concatenate(c) for c in zip(*found))) if found else _pairs([], [], [])


def _meet_sample(batches, ids: np.ndarray, x: np.ndarray):
    """The nearest of each vector within a sample."""
    square, k = (x ** 2).sum(axis=1), min(NEAR, len(ids) - 1)
    for batch in batches:
        own, v = batch.column("id").to_numpy(), _vectors(pa.chunked_array([batch.column("v")]))
        d = np.maximum((v ** 2).sum(axis=1)[:, None] + square - 2 * v @ x.T, 0)
        d[own[:, None] == ids] = np.inf
        best = np.argsort(d, axis=1, kind="stable")[:, :k]
        yield from _pairs(np.repeat(own, k), ids[best].ravel(),
                          np.take_along_axis(d, best, 1).ravel()).to_batches()


def _meet_at_nodes(table: pa.Table) -> pa.Table:
    """Lets all that meet at a node look at each other; returns who is nearer than before."""
    table = table.sort_by([("at", "ascending"), ("id", "ascending")])
    at, ids = table["at"].to_numpy(), table["id"].to_numpy()
    x, reach = _vectors(table["v"]), table["reach"].to_numpy()
    begin = np.flatnonzero(np.diff(at, prepend=at[0] - 1))
    counts = np.diff(np.append(begin, len(at)))
    found = []
    for part in np.array_split(np.arange(len(begin)), -(-len(begin) // 512)):
        width = counts[part].max()
        row = begin[part][:, None] + np.minimum(np.arange(width), counts[part][:, None] - 1)
        real = np.arange(width) < counts[part][:, None]
        own = x[row]
        square = (own ** 2).sum(axis=2)
        d = square[:, :, None] + square[:, None] - 2 * own @ own.transpose(0, 2, 1)
        d[~(real[:, :, None] & real[:, None]) | (ids[row][:, :, None] == ids[row][:, None])] = np.inf
        if width > NEAR:
            d[d > np.partition(d, NEAR - 1, axis=2)[:, :, NEAR - 1:NEAR]] = np.inf
        i, j, k = np.nonzero(d < reach[row][:, :, None])
        found.append((ids[row[i, j]], ids[row[i, k]], d[i, j, k]))
    u, w, d = (np.concatenate(c) for c in zip(*found))
    _, once = np.unique(np.stack([u, w]), axis=1, return_index=True)
    return _pairs(u[once], w[once], d[once])


def _nearest(edges: DataFrame, key: str, other: str, n: int) -> DataFrame:
    """The ``n`` nearest rows of each ``key``. Tasks drop what cannot be among them before the
    shuffle."""
    order = Window.partitionBy(key).orderBy("d", other)
    return edges.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).drop("_r")


def neighbour_graph(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Edges ``u, w, d`` from each node to its nearest ones, ``d`` being the squared distance.
    Takes ``id`` and ``v``, the vector as ``_packed`` bytes."""
    n = nodes.count()
    bits = max(0, int(np.ceil(np.log2(max(n, 1) / TILE))))
    sample = nodes.orderBy(F.xxhash64("id")).limit(1000).select("id", "v").toArrow()
    known = _vectors(sample["v"]) if n else np.zeros((0, dimensions))
    centre = np.median(known, axis=0) if n else np.zeros(dimensions)
    start = (nodes.mapInArrow(partial(_halves, centre=centre, bits=bits),
                              "bucket long, id long, v binary")
             .groupBy("bucket").applyInArrow(_meet_in_bucket, "u long, w long, d float"))
    edges = _nearest(start.groupBy("u", "w").agg(F.min("d").alias("d")), "u", "w",
                     NEAR).checkpoint()
    if n > 1:
        # A vector alone on its side of all planes starts from the sample.
        lonely = nodes.join(edges.select(F.col("u").alias("id")).distinct(), "id", "left_anti")
        edges = edges.unionByName(lonely.mapInArrow(
            partial(_meet_sample, ids=sample["id"].to_numpy(), x=known),
            "u long, w long, d float")).checkpoint()
    blocks = max(1, n * 2 * NEAR // 40_000)
    while n > NEAR + 1:
        reach = edges.groupBy("u").agg(F.when(F.count("w") >= NEAR, F.max("d")).otherwise(
            F.lit(float("inf"))).cast("float").alias("reach"))
        known = nodes.join(reach, F.col("id") == F.col("u"), "left").select(
            "id", "v", F.coalesce("reach", F.lit(float("inf")).cast("float")).alias("reach"))
        back = _nearest(edges, "w", "u", NEAR).select(F.col("w").alias("at"), F.col("u").alias("id"))
        meet = (edges.select(F.col("u").alias("at"), F.col("w").alias("id")).unionByName(back)
                .unionByName(nodes.select(F.col("id").alias("at"), "id")).distinct())
        offers = (meet.join(known, "id")
                  .groupBy(F.pmod(F.xxhash64("at"), F.lit(blocks)).alias("block"))
                  .applyInArrow(_meet_at_nodes, "u long, w long, d float"))
        marked = edges.withColumn("old", F.lit(1)).unionByName(offers.withColumn("old", F.lit(0)))
        merged = marked.groupBy("u", "w").agg(F.min("d").alias("d"), F.max("old").alias("old"))
        better = _nearest(merged, "u", "w", NEAR).checkpoint()
        changed = better.where("old = 0").count()
        edges = better.drop("old")
        if changed <= SETTLED * n * NEAR:
            break
    return edges


def _distance(a: str, b: str) -> F.Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                              lambda s, x: s + x))


def _packed(batches):
    for batch in batches:
        blobs = []
        for v in batch.column("e").to_pylist():
            v = np.array(v, float)
            most = np.abs(v).max()
            length = np.linalg.norm(v / most)
            # Squares of these lengths stay within single precision.
            blobs.append(np.clip(most * length, 1e-15, 1e15).astype(np.float32).tobytes()
                         + (v / most / length).astype(np.float16).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(blobs, pa.binary())],
                                         names=["id", "v"])


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every vector whose id is divisible by ``every``.

    Takes ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``, nearest first
    and equally near ones by id; ``score`` is the Euclidean distance in double precision. Vectors that
    are null, zero, of another length than most, or hold a null or non-finite number take no part,
    nor do null ids. Repeated rows are one vector. Of an id with several vectors, each takes part.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    e = F.transform("embedding", lambda x: x.cast("double"))
    clean = vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), e.alias("e")).where(
        F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("e", lambda x: x != 0)).distinct()
    length = clean.groupBy(F.size("e").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = length["n"] if length else 0
    clean = clean.where(F.size("e") == dimensions)
    # A query needs at most k copies of any vector beside itself.
    copies = (clean.withColumn("copy", F.row_number().over(
        Window.partitionBy("e").orderBy("vec_id"))).where(F.col("copy") <= k + 1))
    named = copies.groupBy("e").agg(F.min("vec_id").alias("first"), F.sort_array(
        F.collect_list("vec_id")).alias("ids"))
    # An id may have several vectors, so nodes are named by the vector as well.
    nodes = named.select(F.xxhash64("first", "e").alias("id"), "e", "ids").checkpoint()
    scale = nodes.agg(F.percentile_approx(F.array_max(F.transform("e", F.abs)), 0.5)).first()[0] or 1.0
    packed = nodes.select("id", F.transform("e", lambda x: x / scale).alias("e")).mapInArrow(
        _packed, "id long, v binary").checkpoint()
    graph = neighbour_graph(packed, dimensions).select("u", "w")
    graph = graph.unionByName(graph.select(F.col("w").alias("u"), F.col("u").alias("w"))
                              ).distinct().checkpoint()

    queries = (clean.where(F.col("vec_id") % every == 0)
               .join(nodes.select("id", "e"), "e").select(
                   F.col("vec_id").alias("query_id"), F.col("id").alias("own"),
                   F.col("e").alias("q"))).checkpoint()
    starts = queries.select("own", "q").distinct().checkpoint()
    place = nodes.select(F.col("id").alias("w"), "e")
    seen = starts.select("own", F.col("own").alias("w"), F.lit(0.0).alias("d"),
                         F.lit(False).alias("visited")).checkpoint()
    while True:
        best = F.row_number().over(Window.partitionBy("own").orderBy("d", "w"))
        ranked = seen.withColumn("visit", (best <= BEAM) & ~F.col("visited")).checkpoint()
        front = ranked.where("visit").select("own", F.col("w").alias("u"))
        if front.isEmpty():
            break
        new = (front.join(graph, "u").select("own", "w").distinct()
               .join(ranked.select("own", "w"), ["own", "w"], "left_anti"))
        measured = new.join(starts, "own").join(place, "w").select(
            "own", "w", _distance("q", "e").alias("d"), F.lit(False).alias("visited"))
        seen = ranked.select("own", "w", "d", (F.col("visited") | F.col("visit")).alias("visited")
                             ).unionByName(measured)
    reached = _nearest(ranked.select("own", "w", "d"), "own", "w", k + 1)
    answer = (queries.select("query_id", "own").join(reached, "own")
              .join(nodes.select(F.col("id").alias("w"), "ids"), "w")
              .select("query_id", "own", "d", F.explode("ids").alias("vec_id"))
              .where(F.col("vec_id") != F.col("query_id")))
    order = Window.partitionBy("query_id", "own").orderBy("d", "vec_id")
    return (answer.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id",
                    F.col("d").alias("score")))
