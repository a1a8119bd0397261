"""The warehouse load end to end: reruns, restart after a stop, incremental merges."""

from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.operators import keys
from playmart.plans import etl, star
from playmart.sources.tables import read_source, typed_events, typed_songs
from playmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of_spark


def _raw(spark, d):
    return etl.RawInputs(read_source(spark, d, "log_lines"), read_source(spark, d, "log_jsonpaths"),
                         read_source(spark, d, "song_files"))


def _counts(df):
    return {r.table: r.n_rows for r in df.collect()}


def test_run_etl_rerun_and_restart_give_one_clean_run(spark, sf0001, tmp_path):
    raw = _raw(spark, sf0001)
    wh = Warehouse(spark, str(tmp_path / "a"), "etl_clean")
    clean = _counts(etl.run_etl(wh, raw, max_rejects=None))
    staging_ev = wh.table("staging_events")
    expected_fact = star.build_fact_songplay(staging_ev, wh.table("staging_songs"))
    assert clean["fact_songplay"] == expected_fact.count()
    assert clean["staging_events"] == etl.staging_events_rows(raw).count()
    fact_rows = rows_of_spark(wh.table("fact_songplay").drop("id"))
    assert _counts(etl.run_etl(wh, raw, max_rejects=None)) == clean

    wh2 = Warehouse(spark, str(tmp_path / "b"), "etl_restart")
    assert _counts(etl.rerun_after_stop(wh2, raw, stop_after="dim_user")) == clean
    assert_same_rows(rows_of_spark(wh2.table("fact_songplay").drop("id")), fact_rows)
    ids = sorted(r.id for r in wh2.table("fact_songplay").select("id").collect())
    assert ids == list(range(len(ids)))


def test_literal_rerun_doubles_and_keeps_ids_unique(spark, sf0001, tmp_path):
    raw = _raw(spark, sf0001)
    wh = Warehouse(spark, str(tmp_path / "lit"), "etl_literal")
    etl.reset_warehouse(wh, literal=True)
    once = _counts(etl.run_etl(wh, raw, schemas.LITERAL, append=True, max_rejects=None))
    twice = _counts(etl.run_etl(wh, raw, schemas.LITERAL, append=True, max_rejects=None))
    assert twice == {k: 2 * v for k, v in once.items()}
    ids = [r.id for r in wh.table("fact_songplay").select("id").collect()]
    assert len(set(ids)) == len(ids) == twice["fact_songplay"]


def test_load_fails_over_the_error_limit_and_keeps_staging(spark, sf0001, tmp_path):
    raw = _raw(spark, sf0001)
    wh = Warehouse(spark, str(tmp_path / "lim"), "etl_limit")
    etl.reset_warehouse(wh)
    rejects = etl.event_rejects(raw).count()
    if rejects:
        try:
            etl.load_staging(wh, raw, max_rejects=0)
            raise AssertionError("load should have failed")
        except etl.TooManyRejects:
            pass
        assert wh.table("staging_events").count() == 0


def test_incremental_fact_keeps_stored_ids(spark, sf0001, tmp_path):
    ev = typed_events(read_source(spark, sf0001, "log_events"))
    so = typed_songs(read_source(spark, sf0001, "song_records"))
    stored = star.build_fact_songplay(ev, so).cache()
    raw = _raw(spark, sf0001)
    new = etl.append_songplays(stored, etl.staging_events_rows(raw),
                               so.unionByName(etl.staging_songs_rows(raw))).cache()
    top = stored.agg(F.max("id")).first()[0]
    assert new.where(F.col("id") <= top).count() == 0
    assert new.select("id").distinct().count() == new.count()
    cols = star.FACT_COLUMNS
    assert new.join(stored, [new[c].eqNullSafe(stored[c]) for c in cols], "left_semi").count() == 0
    assert new.select(*cols).distinct().count() == new.count()


def _plays(spark, *rows):
    """Events of one song: ``ts, userId, level, sessionId, location``."""
    events = spark.createDataFrame(rows, "ts bigint, userId int, level string, sessionId int, location string")
    given = {"page": "NextSong", "song": "Tide", "artist": "Ada", "length": 200}
    return events.select(*[
        (F.col(c) if c in events.columns else F.lit(given.get(c))).cast(t).alias(c)
        for c, t in schemas.staging_events().columns])


def _tide(spark):
    given = {"song_id": "S1", "artist_id": "A1", "title": "Tide", "artist_name": "Ada", "duration": 200}
    return spark.range(1).select(*[F.lit(given.get(c)).cast(t).alias(c)
                                   for c, t in schemas.staging_songs().columns])


def test_append_adds_each_new_play_once_and_numbers_stored_rows(spark, monkeypatch):
    songs = _tide(spark)
    stored = star.build_fact_songplay(
        _plays(spark, (1000, 1, None, 7, None), (5000, 2, "free", 7, "Rome")), songs)
    batch = _plays(spark, (1400, 1, None, 7, None), (1000, 1, None, None, None), (1000, 1, None, None, None),
                   (9000, 2, "free", 7, "Rome"), (9999, 2, "free", 7, "Rome"), (5000, 2, "free", 7, None),
                   (None, 3, "free", 7, "Rome"), (9000, None, "free", 7, "Rome"))
    plans, number = [], keys.dense_ids

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return number(df, *args, **kwargs)

    monkeypatch.setattr(keys, "dense_ids", noted)
    new = etl.append_songplays(stored, batch, songs)
    got = [(r.id, r.start_time.second, r.user_id, r.session_id, r.location) for r in new.collect()]
    assert sorted(got) == [(2, 1, 1, None, None), (3, 5, 2, 7, None), (4, 9, 2, 7, "Rome")]
    # Numbering reads its rows twice, so it must not find them by a join.
    assert len(plans) == 1 and "Join" not in plans[0]
    assert etl.append_songplays(stored, batch.where("userId is null"), songs).count() == 0


def test_incremental_job_deals_plays_out_by_time_only(spark, sf0001, monkeypatch):
    frame, dealt = type(spark.range(0)), []
    deal = frame.repartitionByRange

    def noted(df, *by):
        dealt.append(str(by))
        return deal(df, *by)

    monkeypatch.setattr(frame, "repartitionByRange", noted)
    jobs.append_songplays_incremental(spark, sf0001)
    assert len(dealt) == 2 and all("start_time" in by for by in dealt)


def test_upserts_equal_a_build_over_both_sources(spark, sf0001):
    merged = jobs.upsert_dim_user(spark, sf0001)
    raw = _raw(spark, sf0001)
    ev = typed_events(read_source(spark, sf0001, "log_events"))
    both = ev.unionByName(etl.staging_events_rows(raw))
    assert_same_rows(rows_of_spark(merged), rows_of_spark(star.build_dim_user(both)))
    songs = jobs.upsert_dim_song(spark, sf0001)
    assert songs.select("id").distinct().count() == songs.count()
    batch = star.build_dim_song(etl.staging_songs_rows(raw))
    joined = songs.join(batch, "id", "left_semi")
    assert_same_rows(rows_of_spark(joined), rows_of_spark(batch))
