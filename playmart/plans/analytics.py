"""Analytic queries over the star schema.

Each query first counts fact rows per join key (a map-side-combined aggregate with one row per
artist, song or second) and only then meets the dimension, so the join carries one row per key
instead of one per play, and a hot song or artist never reaches a join task as a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import weekday_sunday0
from playmart.operators.topk import top_k


def _plays_per(fact: DataFrame, key: str) -> DataFrame:
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def top_artists(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artist names with most plays; ids sharing a name merge, ties by name.

    Every dimension row with the play's artist id counts, so under the literal profile an artist
    with several attribute tuples counts each play once per tuple.
    """
    per_artist = _plays_per(fact, "artist_id")
    named = per_artist.join(artists.select(F.col("id").alias("artist_id"), "name"), "artist_id")
    per_name = named.groupBy("name").agg(F.sum("_n").cast("bigint").alias("plays"))
    return top_k(per_name, k, [F.col("plays").desc(), F.col("name").asc_nulls_last()])


def song_play_counts(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per song id joined to the song dimension: ``song_id, year, plays``."""
    per_song = _plays_per(fact, "song_id")
    return per_song.join(songs.select(F.col("id").alias("song_id"), "year"), "song_id") \
        .select("song_id", "year", F.col("_n").alias("plays"))


def top_release_year(fact: DataFrame, songs: DataFrame, k: int = 1) -> DataFrame:
    """Release years by plays of their songs, the top ``k``; ties to the smallest year."""
    per_year = song_play_counts(fact, songs).groupBy("year").agg(
        F.sum("plays").cast("bigint").alias("plays"))
    return top_k(per_year, k, [F.col("plays").desc(), F.col("year").asc_nulls_last()])


def top_song_year(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """The most played song (ties to the smallest id), its release year and plays.

    If the dimension holds several tuples for the id, each counts as its own (id, year) row.
    """
    per_song = song_play_counts(fact, songs).groupBy("song_id", "year").agg(
        F.sum("plays").cast("bigint").alias("plays"))
    return top_k(per_song, 1, [F.col("plays").desc(), F.col("song_id").asc_nulls_last(),
                               F.col("year").asc_nulls_last()])


def avg_plays_per_weekday(fact: DataFrame) -> DataFrame:
    """Per weekday (0 Sunday), plays divided by the distinct calendar dates with plays."""
    per_date = fact.groupBy(F.col("start_time").cast("date").alias("d")).agg(
        F.count(F.lit(1)).alias("_n"))
    per_day = per_date.groupBy(weekday_sunday0("d").alias("weekday")).agg(
        (F.sum("_n").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_plays"))
    return per_day.orderBy("weekday")


def avg_plays_per_weekday_literal(fact: DataFrame, times: DataFrame) -> DataFrame:
    """The literal weekday average: fact joined to ``dim_time`` on the exact second, plays
    divided by the distinct day-of-month numbers, so the 4th of two months counts once."""
    per_second = fact.groupBy("start_time").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_second.join(times.select("start_time", "weekday", "day"), "start_time")
    per_day = joined.groupBy("weekday").agg(
        (F.sum("_n").cast("double") / F.count_distinct("day").cast("double")).alias("avg_plays"))
    return per_day.orderBy("weekday")
