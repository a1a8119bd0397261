"""Listening and engagement metrics over the typed events and the star schema.

``events`` has the staging_events columns (integer ``userId``, null for logged-out and guest
rows). Where a metric counts identical repeated records once, the rows are deduplicated on all
columns first; the deduplication is a map-side-combined aggregate, and hot users or songs only
ever appear inside aggregates, never as the single key of a window over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import agent_client, agent_platform, state_codes
from playmart.functions.time import epoch_to_millis_ntz, epoch_to_second, utc_date, utc_month, \
    week_monday, weekday_sunday0
from playmart.operators.dedup import first_by_order, order_key
from playmart.operators.topk import top_k_per_group
from playmart.plans.star import PLAY_PAGE, plays



def _rows() -> F.Column:
    """Number of rows in a group."""
    return F.count(F.lit(1))


def active_rows(events: DataFrame) -> DataFrame:
    """Rows of known users with a time, any page."""
    return events.where(F.col("ts").isNotNull() & F.col("userId").isNotNull())


def distinct_plays(events: DataFrame) -> DataFrame:
    """Plays, identical repeated records counted once."""
    return plays(events).distinct()


def _share(df: DataFrame, col: str = "plays") -> Column:
    # The frame is an aggregate with a handful of rows, so one window over all of it is cheap.
    return (F.col(col).cast("double") / F.sum(col).over(Window.partitionBy()).cast("double"))


def listening_time_by_level(events: DataFrame) -> DataFrame:
    p = distinct_plays(events)
    return p.groupBy(utc_month("ts").alias("month"), "level").agg(
        _rows().alias("plays"),
        (F.coalesce(F.sum("length"), F.lit(0)).cast("double") / 3600.0).alias("listening_hours"))


def plays_per_day_by_level(events: DataFrame) -> DataFrame:
    p = distinct_plays(events)
    return p.groupBy(utc_date("ts").alias("day"), "level").agg(
        _rows().alias("plays"), F.count_distinct("userId").alias("listeners"))


def peak_concurrent_streams(events: DataFrame) -> DataFrame:
    """Per UTC date the largest number of plays in progress at one moment, and its first moment.

    Starts add one and ends take one; the number in progress is their running sum. The sum runs
    within hours, and each hour begins with what all hours before it add up to, so no task holds more
    than one hour's moments. Midnights within a play are moments of their own, which carries plays
    into the next day. Times are in hundredths of a millisecond, the precision of lengths.
    """
    day, hour = 8_640_000_000, 360_000_000
    p = distinct_plays(events).where("length > 0").select(
        (F.col("ts") * 100).alias("start"),
        (F.col("ts") * 100 + (F.col("length") * 100_000).cast("bigint")).alias("end"))
    first, last = F.floor(F.col("start") / day) + 1, F.floor((F.col("end") - 1) / day)
    midnights = p.where(first <= last).select(
        F.explode(F.transform(F.sequence(first, last), lambda d: d * day)).alias("at"),
        F.lit(0).alias("change")).distinct()
    moments = (p.select(F.col("start").alias("at"), F.lit(1).alias("change"))
               .unionByName(p.select(F.col("end").alias("at"), F.lit(-1).alias("change")))
               .unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
               .withColumn("hour", F.floor(F.col("at") / hour)))
    # One row per hour with plays: the running sum over them is short even over decades.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    playing = moments.join(carried, "hour").select(
        "at", (F.col("carried") + F.sum("change").over(within)).alias("n")).where("n > 0")
    top = playing.groupBy(F.floor(F.col("at") / day).alias("_day")).agg(
        F.max(F.struct("n", -F.col("at"))).alias("top"))
    at = F.floor(-F.col("top.col2") / 100)
    return top.select(utc_date(at).alias("day"), F.col("top.n").alias("peak"),
                      epoch_to_millis_ntz(at).alias("peak_at"))


def monthly_artist_payouts(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Each paying listener's monthly fee of 1, shared among artists by that listener's plays.

    Plays are first counted per listener and artist, so a listener who plays all day is a few rows.
    """
    paid = fact.where((F.col("level") == "paid") & F.col("artist_id").isNotNull())
    counts = paid.groupBy(F.date_format("start_time", "yyyy-MM").alias("month"), "user_id",
                          "artist_id").agg(_rows().alias("plays"))
    fees = counts.groupBy("month", "user_id").agg(F.sum("plays").alias("_all"))
    shares = counts.join(fees, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        _rows().alias("payers"), F.sum("plays").alias("plays"),
        F.sum(F.col("plays").cast("double") / F.col("_all")).alias("payout"))
    names = artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    return shares.join(names, "artist_id", "left").select(
        "month", "artist_id", "artist_name", "payers", "plays", "payout")


def hourly_play_profile(events: DataFrame) -> DataFrame:
    p = distinct_plays(events).select(epoch_to_second("ts").alias("t"))
    cells = p.groupBy(weekday_sunday0("t").alias("weekday"),
                      F.hour("t").cast("int").alias("hour")).agg(_rows().alias("plays"))
    return cells.select("weekday", "hour", "plays", _share(cells).alias("share"))


def plays_by_user_state(events: DataFrame) -> DataFrame:
    p = distinct_plays(events).select("userId", state_codes(F.col("location")).alias("codes"))
    exploded = p.select("userId", F.explode_outer("codes").alias("state"))
    return exploded.groupBy("state").agg(_rows().alias("plays"),
                                         F.count_distinct("userId").alias("listeners"))


def user_agent_platforms(raw_events: DataFrame) -> DataFrame:
    """Client and platform per user agent, over raw rows whose ``userId`` is not ``''``."""
    rows = raw_events.where(F.col("userId") != "")
    return rows.groupBy(agent_client(F.col("userAgent")).alias("client"),
                        agent_platform(F.col("userAgent")).alias("platform")).agg(
        _rows().alias("events"), F.count_distinct("userId").alias("users"))


def page_activity_daily(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull()).distinct()
    return rows.groupBy(utc_date("ts").alias("day"), "page").agg(
        _rows().alias("events"), F.count_distinct("userId").alias("users"),
        F.count(F.when(F.col("status") == 404, 1)).alias("errors"))


def adverts_per_free_user(events: DataFrame) -> DataFrame:
    rows = active_rows(events).where(F.col("level") == "free").distinct()
    daily = rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count_distinct("userId").alias("free_users"),
        F.count(F.when(F.col("page") == "Roll Advert", 1)).alias("adverts"))
    return daily.withColumn("adverts_per_user",
                            F.col("adverts").cast("double") / F.col("free_users").cast("double"))


def daily_active_users(events: DataFrame) -> DataFrame:
    rows = active_rows(events)
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"))


def upgrade_funnel(events: DataFrame) -> DataFrame:
    rows = active_rows(events).where(F.col("page").isin("Upgrade", "Submit Upgrade"))
    per_user = rows.groupBy(utc_month("ts").alias("month"), "userId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_visit"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit"))
    monthly = per_user.groupBy("month").agg(
        F.count("first_visit").alias("visitors"),
        F.count("last_submit").alias("submitters"),
        F.count(F.when(F.col("last_submit") >= F.col("first_visit"), 1)).alias("converted"))
    return monthly.withColumn(
        "conversion", F.when(F.col("visitors") > 0,
                             F.col("converted").cast("double") / F.col("visitors")))


def session_summary(events: DataFrame) -> DataFrame:
    rows = active_rows(events).distinct()
    s = rows.groupBy(F.col("sessionId").cast("bigint").alias("session_id"),
                     F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("_min"), F.max("ts").alias("_max"), _rows().alias("n_events"),
        F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("n_plays"))
    return s.select("session_id", "user_id", epoch_to_millis_ntz("_min").alias("started"),
                    epoch_to_millis_ntz("_max").alias("ended"), "n_events", "n_plays",
                    ((F.col("_max") - F.col("_min")).cast("double") / 1000.0).alias("duration_s"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per-user activity in one aggregate over the distinct records.

    The current level is picked in the same aggregate as the counts: the latest record under
    the user dimension's order is the same whether or not repeats were removed.
    """
    rows = events.where(F.col("userId").isNotNull()).distinct()
    latest = F.min(F.struct(*order_key(
        [("ts", "desc"), "level", "firstName", "lastName", "gender"]), F.col("level")))
    s = rows.groupBy("userId").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count_distinct("sessionId").alias("n_sessions"),
        F.count(F.when((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull(), 1))
        .alias("n_plays"),
        F.count(F.when(F.col("page") == "Thumbs Up", 1)).alias("n_thumbs_up"),
        F.count(F.when(F.col("page") == "Thumbs Down", 1)).alias("n_thumbs_down"),
        latest.alias("_latest"))
    return s.select(
        F.col("userId").alias("user_id"), epoch_to_millis_ntz("_first").alias("first_seen"),
        epoch_to_millis_ntz("_last").alias("last_seen"), "n_sessions", "n_plays",
        "n_thumbs_up", "n_thumbs_down", F.col("_latest.level").alias("level"))


CANCELLED = "Cancellation Confirmation"


def churned_users(events: DataFrame) -> DataFrame:
    cancels = active_rows(events).where(F.col("page") == CANCELLED)
    churn = first_by_order(cancels, ["userId"], ["ts", "level"], ["ts", "level"]) \
        .withColumnRenamed("ts", "churn_ts")
    # Few users cancel, so the others' rows leave before repeats are removed.
    rows = (active_rows(events).join(churn.select("userId"), "userId", "left_semi").distinct()
            .join(churn.select("userId", "churn_ts"), "userId"))
    before = rows.groupBy("userId").agg(
        F.count(F.when((F.col("page") == PLAY_PAGE) & (F.col("ts") < F.col("churn_ts")), 1))
        .alias("n_plays_before"),
        F.count_distinct(F.when(F.col("ts") <= F.col("churn_ts"), utc_date("ts")))
        .alias("active_days"))
    return churn.join(before, "userId").select(
        F.col("userId").alias("user_id"), epoch_to_millis_ntz("churn_ts").alias("churned_at"),
        "level", "n_plays_before", "active_days")


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    weeks = active_rows(events).select("userId", week_monday(utc_date("ts")).alias("week")) \
        .distinct()
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(_rows().alias("cohort_size"))
    active = weeks.join(cohort, "userId").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "userId")
    counts = active.groupBy("cohort_week", "week_offset").agg(_rows().alias("active_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users").cast("double") / F.col("cohort_size")).alias("retention"))


def rolling_7day_active_users(events: DataFrame) -> DataFrame:
    """Distinct users over each 7-day window ending on a day with activity.

    Each distinct (user, day) pair is expanded to the seven windows it belongs to, so the
    distinct count per window is an ordinary grouped aggregate; the expansion's first position
    marks the days that had activity themselves.
    """
    pairs = active_rows(events).select("userId", utc_date("ts").alias("d")).distinct()
    spread = pairs.select("userId", F.posexplode(F.sequence(F.col("d"), F.date_add("d", 6)))
                          .alias("_k", "day"))
    counts = spread.groupBy("day").agg(F.count_distinct("userId").alias("active_7d"),
                                       F.max(F.col("_k") == 0).alias("_active"))
    return counts.where("_active").select("day", "active_7d")


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    """Per day, active users seen for the first time and those seen before.

    The window per user runs over distinct (user, day) pairs, at most one row per day of
    history for any user, however active.
    """
    pairs = active_rows(events).select("userId", utc_date("ts").alias("day")).distinct()
    tagged = pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("userId")))
    return tagged.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_users"),
        F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("returning_users"))


def level_transitions(history: DataFrame) -> DataFrame:
    """Upgrades and downgrades per month from level validity periods."""
    w = Window.partitionBy("user_id").orderBy("valid_from", "level")
    changes = history.withColumn("_prev", F.lag("level").over(w)).where(
        F.col("_prev").isNotNull())
    direction = (F.when((F.col("_prev") == "free") & (F.col("level") == "paid"), "upgrade")
                 .when((F.col("_prev") == "paid") & (F.col("level") == "free"), "downgrade"))
    tagged = changes.select("user_id", F.date_format("valid_from", "yyyy-MM").alias("month"),
                            direction.alias("direction")).where(F.col("direction").isNotNull())
    return tagged.groupBy("month", "direction").agg(
        _rows().alias("n_changes"), F.count_distinct("user_id").alias("n_users"))


# --- over the fact -----------------------------------------------------------------------

def artist_reach(fact: DataFrame) -> DataFrame:
    f = fact.where(F.col("artist_id").isNotNull())
    return f.groupBy("artist_id").agg(
        _rows().alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("user_id", "session_id").alias("sessions"))


def release_decade_share(fact: DataFrame, songs: DataFrame) -> DataFrame:
    per_song = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(_rows().alias("_n"))
    joined = per_song.join(songs.select(F.col("id").alias("song_id"), "year"), "song_id")
    decade = F.when(F.col("year") != 0, (F.floor(F.col("year") / 10) * 10).cast("int"))
    per_decade = joined.groupBy(decade.alias("decade")).agg(
        F.sum("_n").cast("bigint").alias("plays"))
    return per_decade.select("decade", "plays", _share(per_decade).alias("share"))


def top_songs_per_week(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each Monday-started week (ties by song id).

    Plays are counted per (week, song) first; the ranking spreads each week over hash buckets
    of the song id, so no single window task holds every song of a week.
    """
    per = fact.where(F.col("song_id").isNotNull()).groupBy(
        week_monday("start_time").alias("week_start"), "song_id").agg(_rows().alias("plays"))
    ranked = top_k_per_group(per, ["week_start"], k,
                             [F.col("plays").desc(), F.col("song_id").asc()],
                             spread_by="song_id")
    titles = songs.select(F.col("id").alias("song_id"), "title")
    return ranked.join(titles, "song_id", "left").select(
        "week_start", "rank", "song_id", "title", "plays")


def favourite_artist_per_user(fact: DataFrame, artists: DataFrame) -> DataFrame:
    per = fact.where(F.col("artist_id").isNotNull()).groupBy("user_id", "artist_id").agg(
        _rows().alias("plays"))
    totals = per.groupBy("user_id").agg(F.sum("plays").alias("_total"))
    best = first_by_order(per, ["user_id"], [("plays", "desc"), "artist_id"],
                          ["artist_id", "plays"])
    names = artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    return best.join(totals, "user_id").join(names, "artist_id", "left").select(
        "user_id", "artist_id", "artist_name", "plays",
        (F.col("plays").cast("double") / F.col("_total").cast("double")).alias("share"))


# Lower edges, in minutes, of the inactivity-gap bins; the last bin is open-ended.
GAP_BINS_MINUTES = [0, 1, 5, 15, 30, 60, 120, 360, 1440]


def session_gap_distribution(events: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """How long users pause between consecutive events, binned in minutes.

    Gaps are taken between a user's consecutive distinct event times. They are found inside
    (user, hour) chunks and, for the gap across a chunk border, from each chunk's first and
    last time, so a very active user is spread over many window tasks. Rows: ``bin_start``,
    ``bin_end`` (null for the last, open bin), ``gaps`` and ``share`` of all gaps.
    """
    times = active_rows(events).select("userId", "ts").distinct().withColumn(
        "_chunk", F.floor(F.col("ts") / chunk_ms))
    w = Window.partitionBy("userId", "_chunk").orderBy("ts")
    inner = times.select((F.col("ts") - F.lag("ts").over(w)).alias("gap_ms"))
    ends = times.groupBy("userId", "_chunk").agg(F.min("ts").alias("_first"),
                                                 F.max("ts").alias("_last"))
    wc = Window.partitionBy("userId").orderBy("_chunk")
    cross = ends.select((F.col("_first") - F.lag("_last").over(wc)).alias("gap_ms"))
    gaps = inner.unionByName(cross).where(F.col("gap_ms").isNotNull())
    minutes = F.col("gap_ms") / 60_000.0
    start = F.lit(None).cast("int")
    for lo in GAP_BINS_MINUTES:  # the last matching (largest) lower edge wins
        start = F.when(minutes >= lo, F.lit(lo)).otherwise(start)
    upper = F.create_map(*[F.lit(x) for lo, hi in zip(GAP_BINS_MINUTES, GAP_BINS_MINUTES[1:])
                           for x in (lo, hi)])
    binned = gaps.groupBy(start.alias("bin_start")).agg(_rows().alias("gaps"))
    return binned.select("bin_start", upper[F.col("bin_start")].cast("int").alias("bin_end"),
                         "gaps", _share(binned, "gaps").alias("share"))
