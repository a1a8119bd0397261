"""Graph algorithms against brute force, and sketches against exact answers and their bounds."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.operators import graph
from playmart.operators.graph import connected_components, weighted_pagerank
from playmart.plans import approx, network, star
from playmart.sources.tables import read_source, typed_events, typed_songs


def _random_graph(seed=3, n=30, m=60):
    rnd = random.Random(seed)
    edges = set()
    while len(edges) < m:
        a, b = rnd.sample(range(n), 2)
        edges.add((min(a, b), max(a, b)))
    return [(f"n{a:02d}", f"n{b:02d}", float(rnd.randint(1, 9))) for a, b in sorted(edges)]


def _numpy_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, x in edges:
        w[ix[a], ix[b]] += x
        w[ix[b], ix[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        r = (1 - d) / len(nodes) + d * p.T @ r
    return dict(zip(nodes, r))


def test_weighted_pagerank_matches_power_iteration(spark):
    edges = _random_graph()
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in weighted_pagerank(df).collect()}
    want = _numpy_pagerank(edges)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "f"), ("c", "i")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {v: find(v) for v in got} and len(got) == 9


def test_a_long_path_is_one_component(spark):
    path = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (201, 200), (None, 7)]
    df = spark.createDataFrame(path, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 200: 200, 201: 200}


def test_a_dense_group_is_reduced_before_it_is_joined():
    pairs = [(a, b) for a in range(60) for b in range(a)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], ["u", "v"])
    stars = pa.Table.from_batches(graph._star_edges(iter([batch.slice(0, 900), batch.slice(900)])))
    assert sorted(stars.to_pydict()["u"]) == list(range(1, 60))
    assert set(stars.to_pydict()["v"]) == {0}


def test_components_over_several_tasks(spark, monkeypatch):
    edges = _random_graph(n=90, m=80) + [(f"p{i:02d}", f"p{i + 1:02d}", 1.0) for i in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    whole = {r.node: r.component for r in graph.connected_components(df).collect()}
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 20)
    assert whole == {r.node: r.component for r in graph.connected_components(df).collect()}
    assert {whole[f"p{i:02d}"] for i in range(41)} == {"p00"}


def test_unfinished_ranks_are_an_error(spark):
    df = spark.createDataFrame(_random_graph(), "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="still changes"):
        weighted_pagerank(df, max_iter=2)


def _fact_rows(spark, d):
    ev = typed_events(read_source(spark, d, "log_events"))
    so = typed_songs(read_source(spark, d, "song_records"))
    return star.matched_plays(ev, so).distinct().cache()


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    fact = _fact_rows(spark, sf001).where(F.col("song_id").isNotNull())
    n = fact.count()
    exact = {r.song_id: r["count"] for r in fact.groupBy("song_id").count().collect()}
    # A small summary makes the error bound bite; the guarantees must still hold.
    got = {r.song_id: r.plays_est for r in
           approx.approx_heavy_hitter_songs(fact, tracked=4000).collect()}
    for song, c in exact.items():
        if c >= 0.01 * n:
            assert song in got
        if c < 0.009 * n:
            assert song not in got
    for song, est in got.items():
        assert abs(est - exact[song]) <= 0.001 * n


def test_approx_distinct_and_quantiles_within_bounds(spark, sf001):
    got = {r.artist_id: r.listeners_est for r in jobs.approx_listeners_per_artist(spark, sf001)
           .collect()}
    exact = {r.artist_id: r.listeners for r in jobs.artist_reach(spark, sf001).collect()}
    errs = sorted(abs(got[a] - exact[a]) / exact[a] for a in exact)
    assert errs[-1] <= 0.15 and errs[int(0.99 * (len(errs) - 1))] <= 0.05
    durations = sorted(r.duration_s for r in jobs.session_summary(spark, sf001).collect())
    n = len(durations)
    for r in jobs.approx_session_length_quantiles(spark, sf001).collect():
        lo = durations[max(math.ceil((r.quantile - 0.01) * n), 1) - 1]
        hi = durations[min(math.ceil((r.quantile + 0.01) * n), n) - 1]
        assert lo <= r.duration_s <= hi
    days = {r.day: r.active_users for r in jobs.daily_active_users(spark, sf001).collect()}
    for r in jobs.approx_daily_active_users(spark, sf001).collect():
        assert abs(r.active_users_est - days[r.day]) <= 0.03 * days[r.day]


def test_similarity_rank_and_communities_on_coplay_graph(spark, sf001):
    pairs = network.artist_coplay_pairs(_fact_rows(spark, sf001))
    edges = [(r.artist_a, r.artist_b, float(r.sessions)) for r in pairs.collect()]
    want = _numpy_pagerank(edges)
    got = {r.artist_id: r.rank for r in network.artist_similarity_rank(pairs).collect()}
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
    comm = network.artist_communities(pairs).collect()
    assert len(comm) == len(want)
    sizes = {}
    for r in comm:
        sizes[r.community] = sizes.get(r.community, 0) + 1
        assert r.community <= r.artist_id
    assert all(r.community_size == sizes[r.community] for r in comm)


def test_salted_pairs_equal_unsalted_pairs(spark, sf001):
    fact = _fact_rows(spark, sf001)
    split = network.artist_coplay_pairs(fact, artists_per_task=2)
    whole = network.artist_coplay_pairs(fact, artists_per_task=10_000)
    assert sorted(split.collect()) == sorted(whole.collect())


def test_tasks_for_artist_pairs_follow_their_number(spark, monkeypatch):
    rnd = random.Random(5)
    plays = [(u, rnd.choice([1, 2, None]), rnd.choice([None, "", *"abcdeABCDEéz"]))
             for u in range(60) for _ in range(14)]
    heard = {}
    for user, session, artist in plays:
        if session is not None and artist is not None:
            heard.setdefault((user, session), set()).add(artist)
    found = Counter(pair for names in heard.values() for pair in combinations(sorted(names), 2))
    want = {pair: n for pair, n in found.items() if n >= 5}

    frame, parts = type(spark.range(0)), []
    deal = frame.repartition

    def noted(df, n, *by):
        parts.append(n)
        return deal(df, n, *by)

    monkeypatch.setattr(network, "PART_PAIRS", 20, raising=False)
    monkeypatch.setattr(frame, "repartition", noted)
    fact = spark.createDataFrame(plays, "user_id int, session_id int, artist_id string")
    pairs = network.artist_coplay_pairs(fact)
    assert {(r.artist_a, r.artist_b): r.sessions for r in pairs.collect()} == want
    # Pairs are made in so many tasks, and counted in so many.
    assert parts == [found.total() // 20] * 3 and parts[0] > spark.sparkContext.defaultParallelism
    assert network.artist_coplay_pairs(fact.where("artist_id is null")).count() == 0


def test_monthly_listener_rollup_is_close_to_exact(spark, sf001):
    fact = _fact_rows(spark, sf001)
    got = {(r.month, r.artist_id): (r.plays, r.listeners_est) for r in
           approx.monthly_artist_listeners(approx.artist_daily_sketches(fact)).collect()}
    exact = (fact.where(F.col("artist_id").isNotNull())
             .groupBy(F.date_format("start_time", "yyyy-MM").alias("month"), "artist_id")
             .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("n"))
             .collect())
    assert len(exact) == len(got)
    for r in exact:
        plays, est = got[(r.month, r.artist_id)]
        assert plays == r.plays and abs(est - r.n) <= 0.05 * r.n
