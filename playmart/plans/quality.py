"""Data-quality reports on the raw inputs and the catalogue.

They explain what the star schema loses or merges: repeated records, late arrivals, plays that
find no catalogue song, and catalogue records that disagree with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.decimals import round5
from playmart.functions.text import loose_key
from playmart.functions.time import utc_date
from playmart.operators.dedup import first_by_order
from playmart.operators.graph import connected_components
from playmart.plans.star import catalogue_match_keys, plays
from playmart.plans.star import build_dim_artist
from playmart.session import stored


def _rows() -> F.Column:
    """Number of rows in a group."""
    return F.count(F.lit(1))


def duplicate_event_report(raw_events: DataFrame) -> DataFrame:
    """Per UTC date of ts: rows, distinct records and repeats (nulls equal, all columns)."""
    copies = raw_events.groupBy(*raw_events.columns).agg(_rows().alias("_copies"))
    return copies.groupBy(utc_date("ts").alias("day")).agg(
        F.sum("_copies").alias("n_rows"), _rows().alias("n_distinct")).withColumn(
        "n_repeats", F.col("n_rows") - F.col("n_distinct"))


def arrival_date(path: F.Column) -> F.Column:
    """The ``YYYY-MM-DD`` date in a log file name."""
    return F.to_date(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1), "yyyy-MM-dd")


def late_event_report(bound_events: DataFrame) -> DataFrame:
    """Per arrival date (from the file name): records, late records and the largest lateness.

    ``bound_events`` are accepted log records that still carry their ``path``.
    """
    rows = bound_events.where(F.col("ts").isNotNull()).select(
        arrival_date(F.col("path")).alias("arrival_date"), utc_date("ts").alias("_d"))
    lag_days = F.datediff("arrival_date", "_d")
    return rows.groupBy("arrival_date").agg(
        _rows().alias("n_records"), F.count(F.when(lag_days > 0, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(lag_days > 0, lag_days)), F.lit(0)).cast("int")
        .alias("max_days_late"))


def _catalogue_keys(songs: DataFrame) -> DataFrame:
    return catalogue_match_keys(songs).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"), F.lit(True).alias("_matched"))


def match_rate_by_day(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC date: distinct plays, those with a catalogue match, and the share matched."""
    counted = plays(events).distinct().groupBy(
        utc_date("ts").alias("day"), "song", "artist", "length").agg(_rows().alias("_plays"))
    tagged = counted.join(_catalogue_keys(songs), ["song", "artist", "length"], "left")
    daily = tagged.groupBy("day").agg(
        F.sum("_plays").alias("plays"),
        F.sum(F.when(F.col("_matched"), F.col("_plays")).otherwise(0)).alias("matched"))
    return daily.withColumn("match_rate",
                            F.col("matched").cast("double") / F.col("plays").cast("double"))


def unmatched_plays_report(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Why plays find no catalogue song: ``near_length``, ``text_variant`` or ``unknown``.

    Plays are reduced to distinct (song, artist, length) triples with their play counts before
    they meet the catalogue, so a hot song is one row in every join and the Python step sees each
    triple once.
    """
    played = plays(events).distinct().groupBy("song", "artist", "length").agg(
        _rows().alias("_plays"))
    triples = played.join(_catalogue_keys(songs), ["song", "artist", "length"], "left_anti")
    cat = songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    exact_pairs = cat.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                             F.lit(True).alias("_near")).distinct()
    loose = cat.where(F.col("duration").isNotNull()).select(
        loose_key(F.col("title")).alias("_ls"), loose_key(F.col("artist_name")).alias("_la"),
        F.col("duration").alias("length"), F.lit(True).alias("_variant")).distinct()
    keyed = triples.withColumn("_ls", loose_key(F.col("song"))) \
        .withColumn("_la", loose_key(F.col("artist")))
    tagged = (keyed.join(exact_pairs, ["song", "artist"], "left")
              .join(loose, ["_ls", "_la", "length"], "left"))
    reason = (F.when(F.col("_near"), "near_length").when(F.col("_variant"), "text_variant")
              .otherwise("unknown"))
    return tagged.groupBy(reason.alias("reason")).agg(
        F.sum("_plays").cast("bigint").alias("n_plays"),
        F.count_distinct(F.struct("song", "artist")).alias("n_pairs"))


def recover_unmatched_plays(events: DataFrame, songs: DataFrame, tolerance: str = "2"
                            ) -> DataFrame:
    """For every played (song, artist, length) without an exact catalogue match, the song most
    likely meant: equal title and artist but for case, outer white space and Unicode form, and the
    nearest duration within ``tolerance`` seconds. Ties go to the smallest song id, then artist id.

    Durations fall into buckets as wide as the tolerance, so a record is compared with plays of its
    own and the two neighbouring buckets, and not with every version of a common title.
    """
    played = plays(events).distinct().groupBy("song", "artist", "length").agg(_rows().alias("plays"))
    lost = played.join(_catalogue_keys(songs), ["song", "artist", "length"], "left_anti").select(
        "*", loose_key(F.col("song")).alias("_title"), loose_key(F.col("artist")).alias("_name"))
    limit = F.lit(tolerance).cast("decimal(18,5)")
    width = F.greatest(limit, F.lit("0.00001").cast("decimal(18,5)"))

    def bucket(seconds: str) -> F.Column:
        return F.floor(F.col(seconds) / width).cast("bigint")

    known = first_by_order(
        songs.where("song_id is not null and title is not null and artist_name is not null "
                    "and duration is not null")
        .select(loose_key(F.col("title")).alias("_title"),
                loose_key(F.col("artist_name")).alias("_name"), "duration", "song_id", "artist_id"),
        ["_title", "_name", "duration"], ["song_id", "artist_id"], ["song_id", "artist_id"]
    ).withColumn("_bucket", bucket("duration"))
    tried = lost.withColumn("_bucket", F.explode(F.sequence(bucket("length") - 1,
                                                            bucket("length") + 1)))
    difference = F.abs(F.col("duration") - F.col("length")).cast("decimal(18,5)")
    near = (tried.join(known, ["_title", "_name", "_bucket"])
            .withColumn("difference", difference).where(F.col("difference") <= limit))
    best = first_by_order(near, ["song", "artist", "length"], ["difference", "song_id", "artist_id"],
                          ["song_id", "artist_id", "difference"])
    return lost.join(best, ["song", "artist", "length"], "left").select(
        "song", "artist", "length", "plays", "song_id", "artist_id", "difference")


def unify_songs(song_records: DataFrame, within: int = 2) -> DataFrame:
    """Song ids that mean the same recording: ``song_id, recording_id, n_song_ids, n_records``.

    Records are one recording when they share their id, or their title and artist but for case, outer
    white space and Unicode form, with durations at most ``within`` seconds apart. Such links
    carry on, and the smallest id names the recording.

    Records are not compared with each other. Durations are cut into steps of ``within`` seconds: all
    records of a title in one step are near each other, and two steps next to each other are linked when
    the end of one is near the start of the other. The smallest song of a step stands for it, so only
    songs that share a recording become links; a song alone in its step needs none.
    """
    known = song_records.where("song_id is not null")
    described = known.select("song_id", "title", "artist_name", round5(F.col("duration")).alias("duration")
                             ).dropna().distinct()
    keyed = stored(described.select("song_id", "duration", loose_key(F.col("title")).alias("title"),
                                    loose_key(F.col("artist_name")).alias("artist"),
                                    F.floor(F.col("duration") / within).cast("long").alias("step")))
    steps = keyed.groupBy("title", "artist", "step").agg(
        F.min("duration").alias("low"), F.max("duration").alias("high"),
        F.min("song_id").alias("first"), F.max("song_id").alias("last"))
    by_step = Window.partitionBy("title", "artist").orderBy("step")
    near = F.col("low") - F.lag("high").over(by_step) <= within
    linked = stored(steps.withColumn("before", F.when(near, F.lag("first").over(by_step)))
                    .where("first <> last or before is not null"))
    # Records stream past the few steps with several songs; a merge join would sort all of them.
    shared = linked.where("first <> last").select("title", "artist", "step", "first").hint("shuffle_hash")
    edges = keyed.join(shared, ["title", "artist", "step"]).select(
        F.col("song_id").alias("src"), F.col("first").alias("dst")).unionByName(
        linked.select(F.col("first").alias("src"), F.col("before").alias("dst"))).where("src <> dst")
    found = connected_components(edges).select(F.col("node").alias("song_id"),
                                               F.col("component").alias("_first"))
    songs = known.groupBy("song_id").agg(_rows().alias("_n")).join(found, "song_id", "left").select(
        "song_id", F.coalesce("_first", "song_id").alias("recording_id"), "_n")
    sizes = songs.groupBy("recording_id").agg(_rows().alias("n_song_ids"), F.sum("_n").alias("n_records"))
    return songs.join(sizes, "recording_id").select("song_id", "recording_id", "n_song_ids", "n_records")


def song_id_conflicts(song_records: DataFrame) -> DataFrame:
    """Song ids whose records disagree on title, artist, year or duration."""
    s = song_records.where(F.col("song_id").isNotNull())
    tup = F.struct("title", "artist_id", "artist_name", "year", "duration")
    return s.groupBy("song_id").agg(_rows().alias("n_records"),
                                    F.count_distinct(tup).alias("n_variants")) \
        .where(F.col("n_variants") > 1)


def join_key_conflicts(song_records: DataFrame) -> DataFrame:
    """Play-matching keys (title, artist name, 5-decimal duration) held by several song ids."""
    s = song_records.where(F.col("song_id").isNotNull())
    return s.groupBy("title", "artist_name", round5(F.col("duration")).alias("duration")).agg(
        F.count_distinct("song_id").alias("n_song_ids"),
        F.min("song_id").alias("first_song_id")).where(F.col("n_song_ids") > 1)


def artist_location_conflicts(song_records: DataFrame, typed_songs: DataFrame) -> DataFrame:
    """Artists whose records disagree, with the location the artist dimension keeps."""
    s = song_records.where(F.col("artist_id").isNotNull())
    tup = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    conflicts = s.groupBy("artist_id").agg(F.count_distinct(tup).alias("n_variants")) \
        .where(F.col("n_variants") > 1)
    kept = build_dim_artist(typed_songs).select(F.col("id").alias("artist_id"),
                                                F.col("location").alias("kept_location"))
    return conflicts.join(kept, "artist_id", "left")
