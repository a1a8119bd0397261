"""The star schema and example analytics, compared with reference SQL at sf0.01 and on the odd
tables (nulls, repeated rows, repeated keys)."""

import pytest

from playmart import jobs
from playmart.plans import star_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for, scale_dir

CASES = [
    ("build_dim_user", star_sql.DIM_USER_SQL),
    ("build_dim_user_literal", star_sql.DIM_USER_LITERAL_SQL),
    ("build_dim_song", star_sql.DIM_SONG_SQL),
    ("build_dim_song_literal", star_sql.DIM_SONG_LITERAL_SQL),
    ("build_dim_artist", star_sql.DIM_ARTIST_SQL),
    ("build_dim_artist_literal", star_sql.DIM_ARTIST_LITERAL_SQL),
    ("build_dim_time", star_sql.DIM_TIME_SQL),
    ("event_song_matches", star_sql.EVENT_SONG_MATCHES_SQL),
    ("top_artists", star_sql.TOP_ARTISTS_SQL),
    ("top_artists_literal", star_sql.TOP_ARTISTS_LITERAL_SQL),
    ("top_release_year", star_sql.TOP_RELEASE_YEAR_SQL),
    ("top_song_year", star_sql.TOP_SONG_YEAR_SQL),
    ("avg_plays_per_weekday", star_sql.AVG_PLAYS_PER_WEEKDAY_SQL),
    ("avg_plays_per_weekday_literal", star_sql.AVG_PLAYS_PER_WEEKDAY_LITERAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    source = scale_dir(scale)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck_for(source), sql))


@pytest.mark.parametrize("name,sql", [
    ("build_fact_songplay", star_sql.FACT_SONGPLAY_ROWS_SQL),
    ("build_fact_songplay_literal", star_sql.FACT_SONGPLAY_LITERAL_ROWS_SQL),
])
def test_fact_rows_and_dense_ids(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001).cache()
    rows = rows_of_spark(df.drop("id"))
    assert_same_rows(rows, rows_of_duck(duck_for(sf001), sql))
    ids = sorted(r.id for r in df.select("id").collect())
    assert ids == list(range(len(rows)))
    df.unpersist()


def test_plays_are_dealt_out_before_repeats_are_removed(spark, sf001, capsys):
    jobs._fact_rows(spark, sf001).explain()
    plan = capsys.readouterr().out.splitlines()
    dealt = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(start_time" in line)
    assert "Aggregate" in plan[dealt - 1] and "Aggregate" not in plan[dealt + 1]


def test_plays_are_not_sorted_to_meet_the_catalogue(spark, sf001, capsys):
    jobs._fact_rows(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_parts_of_distinct_plays_follow_the_events(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "PART_EVENTS", 500)
    events = jobs._events(spark, sf001).count()
    assert jobs._fact_rows(spark, sf001).rdd.getNumPartitions() == events // 500
