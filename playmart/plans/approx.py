"""Approximate dashboard metrics with bounded error and bounded memory.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which are exact in their
list and set modes for small groups and mergeable, so daily sketches can be rolled up over any
period; quantiles use the Greenwald-Khanna based ``percentile_approx``; heavy hitters the frequent-items
sketch of ``approx_top_k``. Each keeps a fixed-size sketch per group instead of the set of
values, so hot groups cost no more memory than cold ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.plans.engagement import active_rows, session_summary
from playmart.schemas import TableSpec
from playmart.sources.warehouse import Warehouse

DAILY_SKETCHES = TableSpec("artist_daily_sketches", (
    ("day", "date"), ("artist_id", "string"), ("plays", "bigint"), ("listeners", "binary")))

# log2 of the HLL sketch size: relative standard error about 1.04 / sqrt(2^k), 0.4% at 16
# (32 KiB per group), so a 3% bound is more than seven standard errors away.
DISTINCT_LG_K = 16
QUANTILES = (0.5, 0.9, 0.99)


def distinct_estimate(c: str, lg_k: int = DISTINCT_LG_K) -> F.Column:
    """Estimated number of distinct non-null values of ``c`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_listeners_per_artist(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    f = fact.where(F.col("artist_id").isNotNull())
    return f.groupBy("artist_id").agg(distinct_estimate("user_id", lg_k).alias("listeners_est"))


def approx_daily_active_users(events: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return active_rows(events).groupBy(utc_date("ts").alias("day")).agg(
        distinct_estimate("userId", lg_k).alias("active_users_est"))


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of session duration (rank error about 1/accuracy)."""
    s = session_summary(events)
    qs = s.agg(F.percentile_approx("duration_s", list(QUANTILES), accuracy).alias("_v"))
    return qs.select(F.posexplode("_v").alias("_i", "duration_s")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1)
        .alias("quantile"), F.col("duration_s").cast("double"))


def approx_heavy_hitter_songs(fact: DataFrame, support: float = 0.01,
                              tracked: int = 10_000) -> DataFrame:
    """Songs with at least ``support`` of all plays, from one pass with ``tracked`` counters.

    A song's estimate lies above its count by at most ``3.5 / tracked`` of all plays. The threshold
    is 95% of the support, so every song with the full support is reported and none below 90%.
    """
    most = int(1 / (0.9 * support)) + 1  # more songs cannot have that share each
    found = fact.where(F.col("song_id").isNotNull()).agg(
        F.call_function("approx_top_k", F.col("song_id"), F.lit(most), F.lit(tracked)).alias("top"),
        F.count(F.lit(1)).alias("n"))
    return found.select("n", F.explode("top").alias("t")).where(
        F.col("t.count") >= 0.95 * support * F.col("n")).select(
        F.col("t.item").alias("song_id"), F.col("t.count").cast("double").alias("plays_est"))


def artist_daily_sketches(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day and artist: plays and an HLL sketch of listeners, a compact table that
    answers distinct-listener questions over any range of days without the plays."""
    f = fact.where(F.col("artist_id").isNotNull())
    return f.groupBy(F.col("start_time").cast("date").alias("day"), "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg("user_id", lg_k).alias("listeners"))


def add_sketch_days(wh: Warehouse, fact: DataFrame, through: dt.date | None = None) -> None:
    """Add the days after the last stored one, up to ``through``, to the stored daily sketches.

    Only plays of the new days are read, and stored days stay as they are. A day should therefore be
    added when its late plays have arrived.
    """
    wh.create_empty(DAILY_SKETCHES)
    last = wh.table(DAILY_SKETCHES.name).agg(F.max("day")).first()[0]
    day = F.col("start_time").cast("date")
    new = fact if last is None else fact.where(day > F.lit(last))
    wh.append(DAILY_SKETCHES, artist_daily_sketches(
        new if through is None else new.where(day <= F.lit(through))))


def monthly_artist_listeners(daily: DataFrame) -> DataFrame:
    """Monthly plays and estimated distinct listeners per artist, rolled up from daily
    sketches: sketch unions count a listener once across the days of the month."""
    return daily.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "artist_id").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).cast("double")
        .alias("listeners_est"))
