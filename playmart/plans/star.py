"""Star-schema builders over the typed staging tables.

``events`` has the staging_events columns and ``songs`` the staging_songs columns (see
``playmart.schemas``). Under the corrected profile every dimension has one row per key and a
play links to one catalogue record; the literal profile keeps the whole-row ``DISTINCT``
semantics of plain SQL ``DISTINCT`` inserts, where a key can repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import calendar_parts, epoch_to_second, millis_to_seconds, \
    seconds_to_ntz
from playmart.operators.dedup import first_by_order
from playmart.operators.keys import dense_ids

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]
PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """Song plays: ``NextSong`` events with a time and a known user."""
    return events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()
                        & F.col("userId").isNotNull())


def catalogue_match_keys(songs: DataFrame) -> DataFrame:
    """One catalogue record per join key ``(title, artist_name, duration)``.

    When several records share a key the smallest ``song_id``, then ``artist_id`` (nulls last)
    wins, so a play never turns into two fact rows. The result is an aggregate that combines
    map-side and has at most one row per distinct catalogue song.
    """
    keyed = songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                        & F.col("duration").isNotNull())
    return first_by_order(keyed, ["title", "artist_name", "duration"],
                          ["song_id", "artist_id"], ["song_id", "artist_id"])


def _fact_projection(matched: DataFrame, song_id_col: str, keep: list[str]) -> DataFrame:
    """The fact's columns. A session id above the int range is null; the play stays."""
    return matched.select(
        epoch_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col(song_id_col).alias("song_id"),
        "artist_id",
        F.col("sessionId").try_cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    )


def matched_plays(events: DataFrame, songs: DataFrame, literal: bool = False,
                  keep: list[str] | None = None) -> DataFrame:
    """Plays joined to the catalogue on exact title, artist name and duration.

    Corrected: each play meets at most one record (see ``catalogue_match_keys``). Literal: each
    play meets every record with its key, one row per distinct artist id, and keeps the title in
    ``song_id``. Unmatched plays drop out, as in an inner join. ``keep`` names further columns of the
    events to carry along.

    Plays stream past a hash table of their part of the catalogue. A merge join would sort them first,
    and one hit song can be a tenth of all plays, all in one task's memory.
    """
    keep = keep or []
    p = plays(events).select("ts", "userId", "level", "song", "artist", "length", "sessionId",
                             "location", "userAgent", *keep)
    if literal:
        cat = (songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                            F.col("duration").alias("length"), "artist_id")
               .where(F.col("song").isNotNull() & F.col("artist").isNotNull()
                      & F.col("length").isNotNull())
               .distinct())
        return _fact_projection(p.join(cat.hint("shuffle_hash"), ["song", "artist", "length"]),
                                "song", keep)
    cat = catalogue_match_keys(songs).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"), F.col("song_id").alias("cat_song_id"), "artist_id")
    return _fact_projection(p.join(cat.hint("shuffle_hash"), ["song", "artist", "length"]),
                            "cat_song_id", keep)


def build_fact_songplay(events: DataFrame, songs: DataFrame, profile: str = schemas.CORRECTED,
                        id_start=0) -> DataFrame:
    """The song-play fact: distinct matched plays to the second, numbered densely from 0 in the order
    of time.

    Repeated records and repeats within one second collapse in the distinct. Ids come from
    ``dense_ids``, which shares its shuffle with the distinct and leaves the rows sorted by id.
    """
    literal = schemas.check_profile(profile)
    matched = matched_plays(events, songs, literal)
    return dense_ids(matched, FACT_COLUMNS, start=id_start, distinct=True)


def build_dim_user(events: DataFrame, profile: str = schemas.CORRECTED) -> DataFrame:
    """Users from every event with a user id, whatever the page.

    Corrected: one row per id with the attributes of the latest event (null times last; ties by
    level, first name, last name, gender). Literal: every distinct attribute tuple.
    """
    literal = schemas.check_profile(profile)
    users = events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("id"), "ts", F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")
    out = ["id", "first_name", "last_name", "gender", "level"]
    if literal:
        return users.select(*out).distinct()
    picked = first_by_order(users, ["id"],
                            [("ts", "desc"), "level", "first_name", "last_name", "gender"],
                            ["first_name", "last_name", "gender", "level"])
    return picked.select(*out)


def build_dim_song(songs: DataFrame, profile: str = schemas.CORRECTED) -> DataFrame:
    """Catalogue songs with an id, played or not.

    Corrected: one row per id, from the record first by title, artist id, year, duration.
    Literal: every distinct tuple, so a re-issued song id appears twice.
    """
    literal = schemas.check_profile(profile)
    s = songs.where(F.col("song_id").isNotNull()).select(
        F.col("song_id").alias("id"), "title", "artist_id", "year", "duration")
    out = ["id", "title", "artist_id", "year", "duration"]
    if literal:
        return s.distinct()
    return first_by_order(s, ["id"], ["title", "artist_id", "year", "duration"],
                          ["title", "artist_id", "year", "duration"]).select(*out)


def build_dim_artist(songs: DataFrame, profile: str = schemas.CORRECTED) -> DataFrame:
    """Catalogue artists with an id.

    Corrected: one row per id, from the record first by location, latitude, longitude, name
    (nulls last, so a located record beats an unlocated one). Literal: every distinct tuple.
    """
    literal = schemas.check_profile(profile)
    a = songs.where(F.col("artist_id").isNotNull()).select(
        F.col("artist_id").alias("id"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"))
    out = ["id", "name", "location", "latitude", "longitude"]
    if literal:
        return a.distinct()
    return first_by_order(a, ["id"], ["location", "latitude", "longitude", "name"],
                          ["name", "location", "latitude", "longitude"]).select(*out)


def build_dim_time(events: DataFrame) -> DataFrame:
    """Every second in which any event happened, with its calendar parts.

    Seconds are deduplicated as one ``bigint`` column before any part is computed, so the
    shuffle carries 8 bytes per row.
    """
    seconds = events.where(F.col("ts").isNotNull()).select(
        millis_to_seconds("ts").alias("_s")).distinct()
    t = seconds_to_ntz("_s").alias("start_time")
    return seconds.select(t).select("start_time", *calendar_parts("start_time"))


def event_song_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per distinct played ``(song, artist, length)``: plays, matching records and song ids.

    Repeated identical records count as one play. A triple with more than one song id is
    ambiguous; one with no record is missing from the catalogue. Plays are reduced to distinct
    triples before they meet the catalogue, so the join sees one row per triple.
    """
    p = plays(events).distinct()
    triples = p.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    recs = (songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                        & F.col("duration").isNotNull())
            .groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                     F.col("duration").alias("length"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("song_id").alias("n_song_ids")))
    joined = triples.join(recs, ["song", "artist", "length"], "left")
    return joined.select("song", "artist", "length", "plays",
                         F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                         F.coalesce("n_song_ids", F.lit(0)).cast("bigint").alias("n_song_ids"))
