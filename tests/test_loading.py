"""Strict JSON loading: framing, binding, conversion, widths and rejects, on rows built here."""

import gzip

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans.etl import folder_inputs
from playmart.plans.quality import arrival_date
from playmart.sources import json_records as jr
from playmart.sources.tables import read_source, typed_events

EVENT_KEYS = schemas.staging_events().names
PATHS = ["$['" + k + "']" for k in EVENT_KEYS]


def _line(**kv):
    import json
    return json.dumps(kv)


def _bind(spark, lines):
    df = spark.createDataFrame([("f.json", i + 1, l) for i, l in enumerate(lines)],
                               "path string, line_no bigint, line string")
    return jr.event_records(df, PATHS, schemas.staging_events())


def test_numbers_strings_and_blanks(spark):
    # Made up for the test: events with numbers as text, blanks and empty values.
    lines = [
        _line(userId="39", ts=1, itemInSession="7", length="200.123456", method="PUT"),
        _line(userId=39, ts="2", length=158.12067, gender="F"),
        _line(userId="", ts=3, length=""),
        "   ",
        "",
    ]
    rows = {r.ts: r for r in jr.accepted(_bind(spark, lines), schemas.staging_events()).collect()}
    assert len(rows) == 3
    assert rows[1].userId == 39 and rows[1].itemInSession == 7
    assert str(rows[1].length) == "200.12346"
    assert rows[2].userId == 39 and str(rows[2].length) == "158.12067"
    assert rows[3].userId is None and rows[3].length is None


def test_reject_reasons_in_order(spark):
    # Made up for the test: deliberately broken or invalid log lines.
    lines = [
        '{"userId": "1", "ts": 5',                            # cut off
        '{"ts": 1}{"ts": 2}',                                 # two objects run together
        '{"ts": 1}, {"ts": 2}',                               # two objects with a comma
        '[1, 2]',                                             # not an object
        _line(userId="n/a", ts=1),                            # bad value
        _line(ts=1, method="POST"),                           # too wide
        _line(ts=1, gender="female", userId="x"),             # bad value wins over width
        _line(ts=9, extra="ignored", userId="12"),            # accepted; extra key ignored
    ]
    bound = _bind(spark, lines)
    rej = {r.line_no: r.reason for r in jr.rejected(bound, ["line_no"]).collect()}
    assert rej == {1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed",
                   5: "bad_value", 6: "too_wide", 7: "bad_value"}
    ok = jr.accepted(bound, schemas.staging_events()).collect()
    assert [(r.ts, r.userId) for r in ok] == [(9, 12)]


def test_repeated_keys_are_one_object_and_hidden_endings_are_not(spark):
    # Made up for the test: an object with a key given twice, and text that closes the array early.
    lines = ['{"ts": 1, "page": "Home", "extra": 1, "extra": 2}',
             '{"ts": 2, "x": 1, "x": 2}] {"ts": 3}', '{"ts": 4, "x": 1, "x": 2},0]}',
             '{"ts": 5}] x', '{"ts": 6}]', '{"ts": 7}] , {"ts": 8}', '{"ts": 9},0] {}',
             '{"ts": 10, "x": ["]"]}']
    bound = _bind(spark, lines)
    assert [r.ts for r in jr.accepted(bound, schemas.staging_events()).collect()] == [1, 10]
    assert {r.line_no: r.reason for r in jr.rejected(bound, ["line_no"]).collect()} == \
        dict.fromkeys(range(2, 8), "malformed")


def test_blank_song_files_are_rejected(spark):
    # Made up for the test: song files without content.
    files = spark.createDataFrame([("a", ""), ("b", " \n"), ("c", None), ("d", '{"song_id": "S"}')],
                                  "path string, body string")
    bound = jr.song_records_from_files(files, schemas.staging_songs())
    assert {(r.path, r.reason) for r in jr.rejected(bound, ["path"]).collect()} == \
        {(p, "malformed") for p in "abc"}
    assert [r.song_id for r in jr.accepted(bound, schemas.staging_songs()).collect()] == ["S"]


def test_manifest_must_cover_every_column(spark):
    short = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PATHS[:-1])],
                                  "pos bigint, json_path string")
    with pytest.raises(jr.ManifestError):
        jr.manifest_paths(short, schemas.staging_events())
    full = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PATHS)],
                                 "pos bigint, json_path string")
    assert jr.manifest_paths(full, schemas.staging_events()) == PATHS


def test_nested_manifest_path(spark):
    paths = list(PATHS)
    paths[EVENT_KEYS.index("userId")] = "$.user.id"
    df = spark.createDataFrame([("f", 1, '{"user": {"id": "77"}, "ts": 1}')],
                               "path string, line_no bigint, line string")
    bound = jr.event_records(df, paths, schemas.staging_events())
    assert jr.accepted(bound, schemas.staging_events()).first().userId == 77


def test_pretty_printed_song_file_is_one_record(spark):
    # Made up for the test: one pretty-printed song file and one with a bad value.
    body = '{\n  "num_songs": 1,\n  "song_id": "SO1",\n  "title": "A",\n  "duration": "200.5",\n' \
           '  "year": "1998",\n  "track_id": "TR1"\n}'
    bad = '{"num_songs": "one", "song_id": "SO2", "title": "B", "duration": 1, "year": 1}'
    df = spark.createDataFrame([("a.json", body), ("b.json", bad)], "path string, body string")
    bound = jr.song_records_from_files(df, schemas.staging_songs())
    ok = jr.accepted(bound, schemas.staging_songs()).collect()
    assert len(ok) == 1 and ok[0].year == 1998 and str(ok[0].duration) == "200.50000"
    assert [r.reason for r in jr.rejected(bound, ["path"]).collect()] == ["bad_value"]


def test_literal_profile_truncates_measures(spark):
    df = spark.createDataFrame([("f", 1, _line(ts=1, length=200.75)),
                                ("f", 2, _line(ts=2, length=-12.75))],
                               "path string, line_no bigint, line string")
    spec = schemas.staging_events(literal=True)
    rows = jr.accepted(jr.event_records(df, PATHS, spec, literal=True), spec).collect()
    assert sorted(str(r.length) for r in rows) == ["-12", "200"]


def test_many_small_song_files_are_read_by_few_tasks(spark, tmp_path):
    for i in range(40 * spark.sparkContext.defaultParallelism):
        folder = tmp_path / "songs" / str(i % 9)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i}.json").write_text(f'{{"year": {i},\n "title": "é"}}\n')
    (tmp_path / "songs" / "packed.json.gz").write_bytes(gzip.compress(b'{"year": -1}'))
    (tmp_path / "manifest.json").write_text('{"jsonpaths": ["$.ts"]}')
    songs = folder_inputs(spark, str(tmp_path / "songs"), str(tmp_path / "manifest.json"),
                          str(tmp_path / "songs")).song_files
    assert songs.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    bodies = {r.body for r in songs.collect()}
    assert len(bodies) == i + 2 and {'{"year": -1}', '{"year": 7,\n "title": "é"}\n'} <= bodies


def test_numbers_are_converted_once(spark):
    raw = spark.createDataFrame([("39.0", "200.1234549999996"), ("39.5", "199.99999999999")],
                                "whole string, measure string")
    whole, failed = jr._typed_value(F.col("whole"), "int", False)
    rounded, _ = jr._typed_value(F.col("measure"), "decimal(18,5)", False)
    cut, _ = jr._typed_value(F.col("measure"), "decimal(18,0)", True)
    rows = raw.select(whole, failed, rounded.cast("string"), cut.cast("string")).collect()
    assert [tuple(r) for r in rows] == [(39, False, "200.12345", "200"),
                                        (None, True, "200.00000", "199")]


def test_the_arrival_date_is_that_of_the_file_name(spark):
    df = spark.createDataFrame([("log_data/2025-01-01/2025-11-03-events-a.json",)], "path string")
    assert str(df.select(arrival_date(F.col("path"))).first()[0]) == "2025-11-03"


def test_large_session_ids_stay_apart(spark, odd_dir):
    events = read_source(spark, odd_dir, "log_events").withColumn(
        "sessionId", F.col("sessionId") + 2**31)
    assert typed_events(events).where("sessionId is null").count() == 0
