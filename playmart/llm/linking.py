"""Clusters of similar sets that share buckets, without comparing all pairs of a bucket.

Similar items meet in buckets, and a group of a million copies fills buckets of a million
items. What is wanted are the clusters, so most of their pairs tell nothing new. The work goes in
two steps, and together they find the same clusters as comparing all pairs would:

1. Every item is compared with a few pivots, the smallest items of its buckets. What is confirmed
   is merged into clusters. A group of copies collapses here, with work linear in its size.
2. Clusters that met in a bucket without being merged may still hold a pair of similar items. Each of
   their items gets keys made of several MinHash values at once, so many that a similar pair has one
   in common, while items that only have common lines or passages alike hardly ever do. Clusters
   that share a key are joined to families. The items outside a family's largest cluster are compared
   with all of the family's items, in tiles of bounded size, and a tile returns at most one link from
   an item to each other cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import mix
from playmart.operators.graph import connected_components
from playmart.session import stored

PIVOTS, TILE = 3, 400
#: MinHash values in a key, and the share of similar pairs that may have no key in common.
KEY_VALUES, MISSED = 8, 1e-9
#: Sets whose keys are computed together, so that their hashes stay in the processor's cache.
KEYED_SETS = 200
#: Parts into which the items of each cluster and family are split when they are joined.
PARTS = 32


def _overlapping(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def overlapping_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets overlap by ``percent`` of their union."""
    x = sets.select(F.col("node").alias("a"), F.col("hashes").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("hashes").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(
        partial(_overlapping, percent=percent), _links(sets))


def _links(sets: DataFrame) -> str:
    kind = sets.schema["node"].dataType.simpleString()
    return f"a {kind}, b {kind}"


def _compare_tile(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Links from the items on the left to clusters of the items on the right."""
    found = []
    if left.num_rows and right.num_rows:
        nodes, clusters = right["node"].to_pylist(), right["component"].to_pylist()
        blobs = right["hashes"].to_pylist()
        values = np.frombuffer(b"".join(blobs), np.uint64)
        sizes = np.array([len(b) // 8 for b in blobs])
        begin = np.cumsum(sizes) - sizes
        for node, own, blob in zip(*(left[c].to_pylist() for c in ("node", "component", "hashes"))):
            mine = np.frombuffer(blob, np.uint64)
            at = np.minimum(np.searchsorted(mine, values), len(mine) - 1)
            both = np.add.reduceat((mine[at] == values).astype(np.int64), begin)
            linked = np.flatnonzero(100 * both >= percent * (len(mine) + sizes - both))
            found += {clusters[i]: (node, nodes[i]) for i in linked if clusters[i] != own}.values()
    a, b = zip(*found) if found else ((), ())
    kind = left.schema.field("node").type
    return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})


def _spread(rows: DataFrame, own: str, others: str, count: str) -> DataFrame:
    """Puts each row in one tile row of its own and in all of the other side's."""
    return (rows.withColumn(own, F.pmod(F.xxhash64("node"), F.ceil(F.col(f"n_{own}") / TILE)))
            .withColumn(others, F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / TILE) - 1)))
            .select("family", "i", "j", "node", "component", "hashes"))


def key_count(percent: int) -> int:
    """How many keys two sets that overlap by ``percent`` need to have one in common."""
    alike = (percent / 100) ** KEY_VALUES
    return ceil(log(MISSED) / log1p(-alike)) if alike < 1 else 1


def _keys(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` keys of each set, a row per set."""
    rnd = np.random.default_rng(11)
    times = rnd.integers(0, 2**31, (count, KEY_VALUES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    plus = rnd.integers(0, 2**32, (count, KEY_VALUES), dtype=np.uint32)
    out = np.zeros((len(sets), count), np.uint64)
    for lo in range(0, len(sets), KEYED_SETS):
        some = sets[lo:lo + KEYED_SETS]
        short = (np.concatenate(some) >> np.uint64(32)).astype(np.uint32)
        begin = np.cumsum([0] + [len(s) for s in some[:-1]])
        for k in range(count):
            key = np.full(len(some), k, np.uint64)
            for a, b in zip(times[k], plus[k]):
                key = mix(key ^ np.minimum.reduceat(short * a + b, begin))
            out[lo:lo + KEYED_SETS, k] = key
    return out


def _keyed(items: DataFrame, percent: int) -> DataFrame:
    """``component, key`` for the keys of each item."""
    count = key_count(percent)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = _keys([np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column("hashes")],
                             count)
                for k in range(count):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("component"), pa.array(keys[:, k].view(np.int64))],
                        ["component", "key"])
    kind = items.schema["component"].dataType.simpleString()
    return items.select("component", "hashes").mapInArrow(keyed, f"component {kind}, key long")


def _described(items: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Items with the columns of their group. A group may hold most items, so each is split."""
    part = F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int")
    parts = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return items.withColumn("_part", part).join(parts, [key, "_part"]).drop("_part")


def clusters(members: DataFrame, distance: Callable[[Column, Column], Column], limit: int,
             sets: DataFrame, percent: int) -> DataFrame:
    """Clusters of items whose sets overlap by ``percent``: ``node, component``. Items without a
    link may be left out.

    ``members`` has ``bucket, node, about``, a row for each bucket an item lies in; ``about`` is a
    small struct, the same for all rows of a node. ``distance`` estimates from two such structs
    how far two items are apart; pivots beyond ``limit`` are not tried. ``sets`` has ``node`` and
    ``hashes``, the item's sorted distinct 64-bit hashes as bytes. Nodes are numbers or binary.
    """
    members = members.transform(stored)
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct("node", "about")).alias("p"), F.count("node").alias("n")).where("n > 1")
    met = members.join(pivots, "bucket").where(F.col("node") != F.col("p.node")).select(
        "bucket", "node", F.col("p.node").alias("pivot"),
        distance(F.col("p.about"), F.col("about")).alias("d")).transform(stored)
    first = (met.where(F.col("d") <= limit).groupBy("node")
             .agg(F.array_sort(F.collect_set(F.struct("d", "pivot"))).alias("found"))
             .select(F.explode(F.slice("found", 1, PIVOTS)).alias("f"), F.col("node").alias("b")))
    links = overlapping_pairs(first.select(F.col("f.pivot").alias("a"), "b"), sets,
                              percent).transform(stored)
    merged = connected_components(links, "a", "b").transform(stored)

    def labelled(rows: DataFrame, node: str, label: str) -> DataFrame:
        names = merged.select(F.col("node").alias("_n"), F.col("component").alias("_c"))
        return rows.join(names, F.col(node) == F.col("_n"), "left").withColumn(
            label, F.coalesce("_c", node)).drop("_n", "_c")

    # A bucket is settled when all its items are in its pivot's cluster.
    sides = labelled(labelled(met.select("bucket", "node", "pivot"), "node", "x"), "pivot", "y")
    unsettled = sides.where("x <> y").select("x", "y").distinct().transform(stored)
    if unsettled.isEmpty():
        return merged
    open_clusters = (unsettled.select(F.col("x").alias("component")).unionByName(
        unsettled.select(F.col("y").alias("component"))).distinct())
    items = labelled(members.select("node").distinct(), "node", "component").join(
        open_clusters, "component", "left_semi").join(sets, "node").transform(stored)
    keyed = _keyed(items, percent).transform(stored)
    shared = keyed.groupBy("key").agg(
        F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    alike = keyed.join(shared, "key").select("component", "x").where(
        "component <> x").distinct().transform(stored)
    if alike.isEmpty():
        return merged
    families = connected_components(alike, "component", "x").select(
        F.col("node").alias("component"), F.col("component").alias("family"))
    nodes = _described(items.select("node", "component"), families, "component").transform(stored)
    sizes = nodes.groupBy("family", "component").agg(F.count("node").alias("n"))
    largest = sizes.groupBy("family").agg(
        F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n_j")).select(
        "family", "n_j", F.col("top.component").alias("largest"),
        (F.col("n_j") - F.col("top.n")).alias("n_i"))
    filled = _described(nodes, largest, "family").join(sets, "node").transform(stored)
    outside = _spread(filled.where("component <> largest"), "i", "j", "n_j")
    inside = _spread(filled, "j", "i", "n_i")
    key = ["family", "i", "j"]
    late = outside.groupBy(*key).cogroup(inside.groupBy(*key)).applyInArrow(
        lambda left, right: _compare_tile(left, right, percent), _links(sets)).transform(stored)
    if late.isEmpty():
        return merged
    known = merged.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.unionByName(late), "a", "b")
