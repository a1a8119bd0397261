"""Concurrent streams, recovered plays, payouts and erasure against brute force on made-up plays."""

import datetime
import random
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from playmart import schemas
from playmart.plans import engagement, erasure, quality
from playmart.sources.warehouse import OldVersionsRemain, Warehouse

DAY = 86_400_000
EVENTS, SONGS = schemas.staging_events(), schemas.staging_songs()


def events(spark, rows):
    """Plays from (ts, user, song, artist, length), other columns alike."""
    base = dict.fromkeys(EVENTS.names) | {"page": "NextSong", "level": "free", "sessionId": 1}
    full = [base | dict(zip(("ts", "userId", "song", "artist", "length"), r)) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in EVENTS.names) for r in full], EVENTS.schema())


def songs(spark, rows):
    """Catalogue records from (song_id, artist_id, title, artist_name, duration)."""
    base = dict.fromkeys(SONGS.names)
    full = [base | dict(zip(("song_id", "artist_id", "title", "artist_name", "duration"), r))
            for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in SONGS.names) for r in full], SONGS.schema())


def test_peak_of_concurrent_streams(spark):
    rnd = random.Random(1)
    rows = [(rnd.randrange(0, 3 * DAY, 1000), rnd.randrange(9), "a", "b",
             Decimal(rnd.choice(["0.00000", "200.00000", "3600.00001", "0.00100", "95000.5"])))
            for _ in range(300)]
    rows += [(5 * DAY, 1, "a", "b", Decimal("3.00000")), (5 * DAY + 3000, 2, "a", "b", Decimal(3)),
             (7 * DAY, None, "a", "b", Decimal(3)), (None, 1, "a", "b", Decimal(3)), (9, 1, "a", "b", None)]
    spans = [(r[0] * 100, r[0] * 100 + int(r[4] * 100_000)) for r in set(rows)
             if None not in (r[0], r[1], r[4])]
    want = {}
    for d in range(12):
        moments = sorted({d * DAY * 100} | {s for s, _ in spans if s // (DAY * 100) == d})
        n, at = max(((sum(s <= m < e for s, e in spans), -m) for m in moments))
        if n:
            want[datetime.date(1970, 1, 1 + d)] = (
                n, datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=-at // 100))
    got = engagement.peak_concurrent_streams(events(spark, rows + rows[:50])).collect()
    assert {r.day: (r.peak, r.peak_at) for r in got} == want and len(got) == len(want)


def test_recovered_plays_match_brute_force(spark):
    rnd = random.Random(2)

    def variant(text):
        return rnd.choice([text, text.upper(), text + " ", unicodedata.normalize("NFD", text)])

    names = ["Café", "Straße 5", "loop"]
    catalogue = [(rnd.choice([f"S{rnd.randrange(40)}", None]), rnd.choice(["A1", "A2", None]),
                  variant(rnd.choice(names)), variant("Ünit"),
                  Decimal(rnd.randrange(100_00000, 112_00000, 50000)) / 100000) for _ in range(80)]
    played = [(i, 1, variant(rnd.choice(names + ["gone"])), variant("Ünit"),
               Decimal(rnd.randrange(98_00000, 114_00000, 50000)) / 100000) for i in range(250)]
    played += [(1000, 1, None, "x", Decimal(5)), (1001, 1, "loop", "Ünit", None)]
    exact = {c[2:] for c in catalogue}

    def loose(t):
        return unicodedata.normalize("NFC", t).strip().lower()
    want = {}
    for triple, n in Counter(p[2:] for p in played).items():
        if triple in exact:
            continue
        found = [(abs(c[4] - triple[2]), c[0], c[1] is None, c[1] or "") for c in catalogue
                 if c[0] and None not in triple and loose(c[2]) == loose(triple[0])
                 and loose(c[3]) == loose(triple[1]) and abs(c[4] - triple[2]) <= 2]
        diff, song, _, artist = min(found, default=(None, None, None, None))
        want[triple] = (n, song, artist or None, diff)
    got = quality.recover_unmatched_plays(events(spark, played + played[:9]), songs(spark, catalogue))
    assert {(r.song, r.artist, r.length): (r.plays, r.song_id, r.artist_id, r.difference)
            for r in got.collect()} == want
    assert any(v[3] == 2 for v in want.values())


def test_payouts_add_up_to_the_payers(spark):
    rnd = random.Random(3)
    rows = [(datetime.datetime(2025, rnd.choice([11, 12]), 1 + rnd.randrange(28)), rnd.randrange(6),
             rnd.choice(["paid", "paid", "free"]), rnd.choice(["A", "B", "C", None])) for _ in range(200)]
    fact = spark.createDataFrame(rows, "start_time timestamp_ntz, user_id int, level string, artist_id string")
    artists = spark.createDataFrame([("A", "Ann"), ("B", None)], "id string, name string")
    counts, want = Counter(), defaultdict(float)
    for t, u, level, a in rows:
        if level == "paid" and a:
            counts[t.month, u, a] += 1
    for (m, u, a), n in counts.items():
        want[m, a] += n / sum(v for k, v in counts.items() if k[:2] == (m, u))
    got = engagement.monthly_artist_payouts(fact, artists).collect()
    assert {(int(r.month[-2:]), r.artist_id): round(r.payout, 9) for r in got} == {
        k: round(v, 9) for k, v in want.items()}
    assert {r.artist_id: r.artist_name for r in got} == {"A": "Ann", "B": None, "C": None}


def test_erased_users_are_in_no_file(spark, tmp_path):
    rows = [("1", "Home"), ("1", erasure.CANCELLED), ("2", "Home"), ("", erasure.CANCELLED), ("3", "x")]
    log = schemas.TableSpec("staging_events", (("userId", "string"), ("page", "string")))
    wh = Warehouse(spark, str(tmp_path), "erasure")
    wh.replace(log, spark.createDataFrame(rows, log.schema()))
    wh.replace(log, wh.table("staging_events"))
    users = schemas.dim_user()
    wh.replace(users, spark.createDataFrame([(1, "A", "B", "F", "free"), (2, "C", "D", "M", "paid")],
                                            users.schema()))

    def erase(warehouse):
        return erasure.erase_users(warehouse, erasure.cancelled_users(warehouse.table("staging_events")),
                                   [(log, "userId"), (users, "id")]).collect()
    assert sorted(map(tuple, erase(wh))) == [("dim_user", 2, 1), ("staging_events", 5, 3)]
    files = [str(p) for p in tmp_path.rglob("*.parquet")]
    texts = {str(v) for f in files for r in spark.read.parquet(f).collect() for v in r}
    assert "1" not in texts and {"2", "3", ""} <= texts
    assert sorted(map(tuple, erase(wh))) == [("dim_user", 1, 1), ("staging_events", 3, 3)]
    # Another object did not write the stored versions, so it names them instead of deleting them.
    with pytest.raises(OldVersionsRemain):
        erase(Warehouse(spark, str(tmp_path), "erasure"))


def test_stored_rows_are_not_shuffled_to_erase_users(spark, tmp_path, monkeypatch, capsys):
    wh = Warehouse(spark, str(tmp_path), "erasure_plan")
    users = schemas.dim_user()
    wh.replace(users, spark.range(100).selectExpr("id", "'A'", "'B'", "'F'", "'free'").toDF(*users.names))
    replace = Warehouse.replace

    def noted(self, spec, df, arranged=False):
        assert arranged
        df.explain()
        replace(self, spec, df, arranged)

    monkeypatch.setattr(Warehouse, "replace", noted)
    gone = spark.range(3).distinct()
    assert [tuple(r) for r in erasure.erase_users(wh, gone, [(users, "id")]).collect()] == [("dim_user", 100, 97)]
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
