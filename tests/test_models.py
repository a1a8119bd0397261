"""Learned scores: fixed labels, held-out quality, and recommendations against brute force."""

import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa

from playmart import jobs
from playmart.plans import approx, star
from playmart.sources.tables import read_source, typed_events, typed_songs
from playmart.sources.warehouse import Warehouse


def test_recommended_songs_are_new_to_the_user(spark, sf0001):
    fact = star.matched_plays(typed_events(read_source(spark, sf0001, "log_events")),
                              typed_songs(read_source(spark, sf0001, "song_records")))
    played = {(r.user_id, r.song_id) for r in fact.select("user_id", "song_id").distinct().collect()}
    got = jobs.song_recommendations(spark, sf0001).collect()
    assert got and not {(r.user_id, r.song_id) for r in got} & played


def test_new_days_are_added_to_stored_sketches(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "sketches")
    day = dt.datetime(2025, 11, 1)
    rows = [(day + dt.timedelta(days=d), u, "A") for d in range(4) for u in range(d, d + 3)]
    fact = spark.createDataFrame(rows, "start_time timestamp_ntz, user_id int, artist_id string")
    approx.add_sketch_days(wh, fact, through=dt.date(2025, 11, 2))
    # The days already stored are not read again: had they been, their plays would count twice.
    approx.add_sketch_days(wh, fact)
    row = approx.monthly_artist_listeners(wh.table(approx.DAILY_SKETCHES.name)).first()
    assert row.plays == 12 and math.isclose(row.listeners_est, 6, rel_tol=0.01)
