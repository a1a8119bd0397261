"""Co-listening networks: artist pairs, song transitions and graph features on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.graph import connected_components, weighted_pagerank
from playmart.operators.keys import dense_ids
from playmart.session import ensure_checkpoint_dir, stored

#: Candidate pairs that one task makes or counts, however many there are in all.
PART_PAIRS = 1 << 18


def artist_coplay_pairs(fact: DataFrame, min_sessions: int = 5,
                        artists_per_task: int = 512) -> DataFrame:
    """Unordered artist pairs played in at least ``min_sessions`` common sessions.

    Sessions are reduced to distinct (session, artist) rows, and artists heard in fewer than
    ``min_sessions`` sessions are dropped first, since no pair with them can qualify. The others are
    numbered in the order of their ids, and pairs are made and counted by these short numbers.

    A session with ``k`` artists yields ``k(k-1)/2`` candidate pairs, so sessions with more than
    ``artists_per_task`` artists are split: their artists are spread over ``ceil(k / limit)``
    salt buckets on one side and replicated to every bucket on the other, so no task generates
    more than about ``k * limit`` pairs of one session. Ordinary sessions keep a single bucket
    and are not replicated.

    Most candidate pairs are rare, so counting them where they are made would hold nearly all of them
    in memory to merge few. They are dealt out first, to as many tasks as their number needs. A pair has
    one row per session at most, so a task can take all rows of a very common one.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    session = ["user_id", "session_id"]
    sa = fact.select(*session, "artist_id").dropna().distinct().checkpoint()
    freq = sa.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_s")) \
        .where(F.col("_s") >= min_sessions).select("artist_id")
    artists = dense_ids(freq, ["artist_id"], "artist")
    in_session = F.count(F.lit(1)).over(Window.partitionBy(*session))
    sized = stored(sa.join(artists.hint("shuffle_hash"), "artist_id").select(
        *session, "artist", in_session.alias("_size")))
    pairs_made = sized.agg(F.sum(F.col("_size") - 1)).first()[0] or 0
    parts = max(pairs_made // 2 // PART_PAIRS, fact.sparkSession.sparkContext.defaultParallelism)

    salts = F.ceil(F.col("_size") / artists_per_task).cast("int")
    left = sized.select(*session, F.col("artist").alias("a"),
                        F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt"))
    right = sized.select(*session, F.col("artist").alias("b"),
                         F.pmod(F.xxhash64("artist"), salts).cast("int").alias("_salt"))
    key = [*session, "_salt"]
    pairs = left.repartition(parts, *key).join(right.repartition(parts, *key), key).where("a < b")
    counts = pairs.select("a", "b").repartition(parts, "a", "b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_sessions)
    for number, name in (("a", "artist_a"), ("b", "artist_b")):
        names = artists.select(F.col("artist").alias(number), F.col("artist_id").alias(name))
        counts = counts.join(names, number)
    return counts.select("artist_a", "artist_b", "sessions")


def song_transitions(fact: DataFrame) -> DataFrame:
    """Counts of consecutive song pairs within sessions (order: start time, then song id).

    Consecutive pairs are found inside (session, hour) chunks; the same window pass marks each
    chunk's last play and carries the chunk's first song, and the pairs that cross a chunk
    border come from those few rows per session. A very long session is thus spread over many
    window tasks, and the plays are computed once for both kinds of pair.
    """
    p = fact.where(F.col("song_id").isNotNull()).select(
        "user_id", "session_id", "start_time", "song_id",
        F.date_format("start_time", "yyyyMMddHH").cast("long").alias("_chunk"))
    key = ["user_id", "session_id"]
    w = Window.partitionBy(*key, "_chunk").orderBy(F.col("start_time"), F.col("song_id"))
    marked = p.select(*key, "_chunk", "song_id", F.lead("song_id").over(w).alias("_next"),
                      F.first("song_id").over(w).alias("_chunk_first"))
    inner = marked.where(F.col("_next").isNotNull()).select(
        F.col("song_id").alias("from_song_id"), F.col("_next").alias("to_song_id"))
    lasts = marked.where(F.col("_next").isNull())
    wc = Window.partitionBy(*key).orderBy("_chunk")
    cross = lasts.select(F.col("song_id").alias("from_song_id"),
                         F.lead("_chunk_first").over(wc).alias("to_song_id")).where(
        F.col("to_song_id").isNotNull())
    return inner.unionByName(cross).groupBy("from_song_id", "to_song_id").agg(
        F.count(F.lit(1)).alias("n"))


def artist_similarity_rank(pairs: DataFrame) -> DataFrame:
    """Weighted PageRank of the co-play graph (weights: common sessions)."""
    edges = pairs.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"),
                         F.col("sessions").cast("double").alias("weight"))
    return weighted_pagerank(edges).select(F.col("node").alias("artist_id"), "rank")


def artist_communities(pairs: DataFrame) -> DataFrame:
    """Connected communities of the co-play graph, labelled by their smallest artist id."""
    edges = pairs.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("community_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("community"),
        "community_size")
