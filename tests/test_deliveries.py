"""Corrected files, accounting of lines, published changes and unified songs, on rows made up here."""

import json
import random
import unicodedata

from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.plans import etl, quality, redelivery, star
from playmart.sources.warehouse import Warehouse

COLUMNS = [c for c, _ in schemas.staging_events().columns]


def raw_inputs(spark, lines, songs=("s1", "s2")):
    manifest = [(i + 1, f"$.{c}") for i, c in enumerate(COLUMNS)]
    files = [(s, json.dumps({"song_id": s, "artist_id": "a", "title": s, "artist_name": "n",
                             "duration": 10.5})) for s in songs]
    return etl.RawInputs(spark.createDataFrame(lines, "path string, line_no long, line string"),
                         spark.createDataFrame(manifest, "pos long, json_path string"),
                         spark.createDataFrame(files, "path string, body string"))


def play(ts, song="s1", user="7", **more):
    return json.dumps({"page": "NextSong", "ts": ts, "userId": user, "song": song, "artist": "n",
                       "length": 10.5, "level": "free", "sessionId": 1} | more)


def fact(wh):
    rows = wh.table("fact_songplay").collect()
    assert len({r.id for r in rows}) == len(rows)
    return {tuple(r)[1:]: r.id for r in rows}


def test_corrected_files_replace_what_they_brought(spark, tmp_path):
    day = 86_400_000
    first = [("a", i, play(1000 * i)) for i in range(1, 6)] + [("b", 1, play(2000)), ("b", 2, play(day)),
             ("c", 1, play(5 * day, "s2")), ("a", 6, "broken"), ("c", 2, "broken")]
    again = [("a", 1, play(1000)), ("a", 2, play(9 * day)), ("a", 3, "{")]
    wh = Warehouse(spark, str(tmp_path), "corrected_files")
    redelivery.load_files(wh, raw_inputs(spark, first))
    before = fact(wh)
    new = raw_inputs(spark, again)
    files = spark.createDataFrame([("a",), ("gone",)], "path string")
    redelivery.replace_files(wh, new, files)
    after = fact(wh)
    valid = raw_inputs(spark, again + [r for r in first if r[0] != "a"])
    want = star.matched_plays(etl.staging_events_rows(valid), etl.staging_songs_rows(valid))
    assert set(after) == {tuple(r) for r in want.distinct().collect()} and len(after) == 5
    assert all(after[k] == before[k] for k in after if k in before)
    assert {(r.path, r.line) for r in wh.table("staging_events_rejects").collect()} == {
        ("a", "{"), ("c", "broken")}
    assert wh.table("dim_time").count() == 5
    redelivery.replace_files(wh, new, files)
    assert fact(wh) == after


def test_every_line_is_accounted_for(spark):
    lines = [("a", 1, ""), ("a", 2, None), ("a", 3, "{"), ("a", 4, play(1, page="Home")),
             ("a", 5, play(1, page=None)), ("a", 6, play(None)), ("a", 7, play(1, user="")),
             ("a", 8, play(1, "unknown")), ("b", 1, play(5000)), ("a", 9, play(5001)),
             ("a", 9, play(5001)), ("b", 2, play(9000)), (None, 1, play(9000))]
    got = {(r.path, r.outcome): r.n_lines for r in etl.reconcile_load(raw_inputs(spark, lines)).collect()}
    assert got == {("a", "blank"): 2, ("a", "rejected"): 1, ("a", "not_a_play"): 2,
                   ("a", "no_time_or_user"): 2, ("a", "unmatched"): 1, ("a", "loaded"): 1,
                   ("a", "merged"): 1, ("b", "merged"): 1, ("b", "loaded"): 1, (None, "merged"): 1}


def test_lines_of_a_whole_load(spark, sf0001):
    got = jobs.reconcile_load(spark, sf0001)
    n = {r.outcome: r.n for r in got.groupBy("outcome").agg(F.sum("n_lines").alias("n")).collect()}
    stored = {r.table: r.n_rows for r in jobs.run_etl(spark, sf0001).collect()}
    assert n["loaded"] == stored["fact_songplay"]
    assert sum(n.values()) == spark.read.parquet(f"{sf0001}/log_lines.parquet").count()


def test_changes_bring_a_copy_up_to_date(spark):
    old = [(1, "a", None), (2, None, None), (3, "c", 1), (4, "d", 2)]
    new = [(1, "a", None), (2, "", None), (3, "C", None), (4, "d", 2), (5, None, 3)]
    before, after = (spark.createDataFrame(rows, "id int, name string, length int").withColumn(
        "length", F.col("length").cast("decimal(18,5)")) for rows in (old, new))
    got = {r.id: (r.table, r.change, r.changed, r.new_values)
           for r in etl.dimension_changes(before, after, "t").collect()}
    assert got == {"2": ("t", "update", ["name"], [""]),
                   "3": ("t", "update", ["name", "length"], ["C", None]),
                   "5": ("t", "insert", ["name", "length"], [None, "3.00000"])}
    assert etl.dimension_changes(after, after, "t").count() == 0


def test_songs_unite_like_brute_force(spark):
    rnd = random.Random(3)
    titles = ["Café", "CAFÉ ", unicodedata.normalize("NFD", "café"), "other", None]
    rows = [(rnd.choice([None, *(f"S{k}" for k in range(60))]), rnd.choice(titles), rnd.choice(["x", " X"]),
             rnd.choice([None, rnd.randrange(0, 400) / 1.0, rnd.randrange(0, 4000) / 10]))
            for _ in range(90)] + [("T1", "t", "x", 10.0), ("T2", "t", "x", 12.0), ("T3", "t", "x", 14.000014),
                                   ("U", None, None, None), ("U", None, None, None)]
    known = [r for r in rows if r[0]]

    def text(s):
        return unicodedata.normalize("NFC", s).strip().lower()

    name = {r[0]: r[0] for r in known}
    changed = True
    while changed:
        changed = False
        for a in known:
            for b in known:
                if (None not in a + b and text(a[1]) == text(b[1]) and text(a[2]) == text(b[2])
                        and abs(round(a[3] * 1e5) - round(b[3] * 1e5)) <= 200_000 and name[a[0]] < name[b[0]]):
                    name[b[0]], changed = name[a[0]], True
    own = {s: [r[0] for r in known if name[r[0]] == name[s]] for s in name}
    want = {s: (name[s], len(set(own[s])), len(own[s])) for s in name}
    df = spark.createDataFrame(rows, "song_id string, title string, artist_name string, duration double")
    got = {r.song_id: tuple(r)[1:] for r in quality.unify_songs(df).collect()}
    assert got == want and got["T2"][0] == "T1" and got["T3"][0] == "T3"


def test_only_songs_that_share_a_recording_are_linked(spark, monkeypatch):
    rows = [(f"S{k:02d}", f"title {k}", "x", 100.0) for k in range(40)]
    rows += [("S07", "title 7", "x", 100.0), ("T", "Title 7 ", "X", 101.0), ("t", "title 7", "x", 103.0),
             ("V", "title 7", "x", 105.5), ("W", "", "", 0.0), ("X", " ", "", 1.0), ("Y", "title 7", None, 100.0)]
    df = spark.createDataFrame(rows, "song_id string, title string, artist_name string, duration double")
    given, components = [], quality.connected_components

    def noted(edges):
        given.append(edges.count())
        return components(edges)

    monkeypatch.setattr(quality, "connected_components", noted)
    got = {r.song_id: tuple(r)[1:] for r in quality.unify_songs(df).collect()}
    want = {r[0]: (r[0], 1, 1) for r in rows} | {s: ("S07", 3, 4) for s in ("S07", "T", "t")}
    assert got == want | {s: ("W", 2, 2) for s in "WX"}
    assert given == [3]
    assert quality.unify_songs(df.limit(0)).count() == 0
