"""Runnable jobs: each reads the source tables under ``source_dir`` and returns its result.

The source folder holds one Parquet table per source (``log_events``, ``song_records``,
``log_lines``, ``log_jsonpaths``, ``song_files``). Every job is lazy: it returns a DataFrame
whose plan starts at those scans, so its work grows with the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.operators.keys import audit_key
from playmart.plans import analytics, approx, engagement, erasure, etl, models, network, quality, star
from playmart.session import ensure_checkpoint_dir, run_folder
from playmart.sources.json_tree import tree_inventory
from playmart.sources.tables import read_source, typed_events, typed_songs
from playmart.sources.warehouse import Warehouse

CORRECTED, LITERAL = schemas.CORRECTED, schemas.LITERAL
#: Distinct plays are found in parts of about this many events.
PART_EVENTS = 1 << 18


def _events(spark: SparkSession, source_dir: str, literal: bool = False) -> DataFrame:
    return typed_events(read_source(spark, source_dir, "log_events"), literal)


def _songs(spark: SparkSession, source_dir: str, literal: bool = False) -> DataFrame:
    return typed_songs(read_source(spark, source_dir, "song_records"), literal)


def _fact(spark, source_dir, profile=CORRECTED):
    lit = profile == LITERAL
    return star.build_fact_songplay(_events(spark, source_dir, lit), _songs(spark, source_dir, lit),
                                    profile)


# --- star schema -------------------------------------------------------------------------

def _stored(spark: SparkSession, spec: schemas.TableSpec, df: DataFrame, arranged: bool = False
            ) -> DataFrame:
    """Store ``df`` as table ``spec`` in a fresh warehouse (with the spec's layout and
    required-column checks) and return the stored table."""
    wh = _warehouse(spark)
    wh.replace(spec, df, arranged)
    return wh.table(spec.name)


def build_fact_songplay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song-play fact, corrected profile, stored sorted by id."""
    return _stored(spark, schemas.fact_songplay(), _fact(spark, source_dir), arranged=True)


def build_fact_songplay_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song-play fact under the literal profile, stored sorted by id."""
    return _stored(spark, schemas.fact_songplay(), _fact(spark, source_dir, LITERAL),
                   arranged=True)


def build_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, schemas.dim_user(), star.build_dim_user(_events(spark, source_dir)))


def build_dim_user_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, schemas.dim_user(),
                   star.build_dim_user(_events(spark, source_dir, True), LITERAL))


def build_dim_song(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, schemas.dim_song(), star.build_dim_song(_songs(spark, source_dir)))


def build_dim_song_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, schemas.dim_song(True),
                   star.build_dim_song(_songs(spark, source_dir, True), LITERAL))


def build_dim_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, schemas.dim_artist(),
                   star.build_dim_artist(_songs(spark, source_dir)))


def build_dim_artist_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, schemas.dim_artist(True),
                   star.build_dim_artist(_songs(spark, source_dir, True), LITERAL))


def build_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event second with calendar parts, stored bucketed and sorted by start_time."""
    return _stored(spark, schemas.dim_time(), star.build_dim_time(_events(spark, source_dir)))


def event_song_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.event_song_matches(_events(spark, source_dir), _songs(spark, source_dir))


# --- example analytics -------------------------------------------------------------------

def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_artists(_fact_rows(spark, source_dir),
                                 star.build_dim_artist(_songs(spark, source_dir)))


def top_artists_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_artists(_fact_rows(spark, source_dir, LITERAL),
                                 star.build_dim_artist(_songs(spark, source_dir, True), LITERAL))


def top_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_release_year(_fact_rows(spark, source_dir),
                                      star.build_dim_song(_songs(spark, source_dir)))


def top_song_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_song_year(_fact_rows(spark, source_dir),
                                   star.build_dim_song(_songs(spark, source_dir)))


def avg_plays_per_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.avg_plays_per_weekday(_fact_rows(spark, source_dir))


def avg_plays_per_weekday_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.avg_plays_per_weekday_literal(
        _fact_rows(spark, source_dir, LITERAL),
        star.build_dim_time(_events(spark, source_dir, True)))


# --- raw JSON loading --------------------------------------------------------------------

def _raw(spark: SparkSession, source_dir: str) -> etl.RawInputs:
    return etl.RawInputs(read_source(spark, source_dir, "log_lines"),
                         read_source(spark, source_dir, "log_jsonpaths"),
                         read_source(spark, source_dir, "song_files"))


def _warehouse(spark: SparkSession) -> Warehouse:
    tag = uuid.uuid4().hex[:12]
    return Warehouse(spark, run_folder(spark, "warehouse"), f"playmart_{tag}")


def scan_json_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory of raw log and song files with line counts."""
    return tree_inventory(read_source(spark, source_dir, "log_lines"),
                          read_source(spark, source_dir, "song_files"))


def load_staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted event records, typed through the path manifest and written to staging_events
    (no error limit; refused lines go to the quarantine)."""
    wh = _warehouse(spark)
    etl.load_events(wh, _raw(spark, source_dir), max_rejects=None)
    return wh.table("staging_events")


def load_staging_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted song records, typed by key name and written to staging_songs (no error
    limit)."""
    wh = _warehouse(spark)
    etl.load_songs(wh, _raw(spark, source_dir), max_rejects=None)
    return wh.table("staging_songs")


def event_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl.event_rejects(_raw(spark, source_dir))


def song_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl.song_rejects(_raw(spark, source_dir))


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads both staging tables into a fresh warehouse; reports accepted and refused counts."""
    return etl.load_staging(_warehouse(spark), _raw(spark, source_dir), max_rejects=None)


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job into a fresh warehouse; row counts of the seven stored tables."""
    return etl.run_etl(_warehouse(spark), _raw(spark, source_dir), max_rejects=None)


def run_etl_literal_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl.run_twice_appending(_warehouse(spark), _raw(spark, source_dir))


def rerun_etl_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl.rerun_after_stop(_warehouse(spark), _raw(spark, source_dir))


def load_warehouse_from_folders(spark: SparkSession, log_root: str, manifest_file: str,
                                song_root: str) -> DataFrame:
    """The whole load from three locations into a fresh warehouse, read back as complete plays.
    Refused records are kept with their reason, whatever their number."""
    wh = _warehouse(spark)
    etl.run_etl(wh, etl.folder_inputs(spark, log_root, manifest_file, song_root), max_rejects=None)
    return etl.complete_plays(wh)


def erase_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores events, fact and users, erases all users who cancelled, and reports row counts."""
    wh = _warehouse(spark)
    raw = read_source(spark, source_dir, "log_events")
    events = schemas.TableSpec("staging_events", tuple(raw.dtypes))
    wh.replace(events, raw)
    wh.replace(schemas.fact_songplay(), _fact(spark, source_dir), arranged=True)
    wh.replace(schemas.dim_user(), star.build_dim_user(_events(spark, source_dir)))
    return erasure.erase_users(wh, erasure.cancelled_users(wh.table("staging_events")), [
        (events, "userId"), (schemas.fact_songplay(), "user_id"), (schemas.dim_user(), "id")])


def audit_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated declared keys of the literal star tables."""
    ev, so = _events(spark, source_dir, True), _songs(spark, source_dir, True)
    tables = [
        ("fact_songplay", "id", star.build_fact_songplay(ev, so, LITERAL)),
        ("dim_user", "id", star.build_dim_user(ev, LITERAL)),
        ("dim_song", "id", star.build_dim_song(so, LITERAL)),
        ("dim_artist", "id", star.build_dim_artist(so, LITERAL)),
        ("dim_time", "start_time", star.build_dim_time(ev)),
    ]
    out = None
    for name, key, df in tables:
        a = audit_key(df, key, name)
        out = a if out is None else out.unionByName(a)
    return out


# --- incremental loads and history --------------------------------------------------------

def append_songplays_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the fact of ``log_events``, appends the plays of the raw log batch, returns it."""
    wh = _warehouse(spark)
    raw = _raw(spark, source_dir)
    wh.replace(schemas.fact_songplay(), _fact(spark, source_dir), arranged=True)
    catalogue = _songs(spark, source_dir).unionByName(etl.staging_songs_rows(raw))
    new_rows = etl.append_songplays(wh.table("fact_songplay"), etl.staging_events_rows(raw),
                                    catalogue)
    wh.append(schemas.fact_songplay(), new_rows)
    return wh.table("fact_songplay")


def _deliver_users(spark: SparkSession, source_dir: str, wh: Warehouse
                   ) -> tuple[DataFrame, DataFrame]:
    """Merges the users of the raw log batch into the stored ones; the dimension before and after."""
    state_spec = schemas.TableSpec(
        "dim_user_state", (("id", "int"), ("ts", "bigint"), ("first_name", "string"),
                           ("last_name", "string"), ("gender", "string"), ("level", "string")),
        key=("id",), sort_by=("id",))
    wh.replace(state_spec, etl.user_state(_events(spark, source_dir)))
    before = wh.table("dim_user_state")
    batch = etl.user_state(etl.staging_events_rows(_raw(spark, source_dir)))
    wh.replace(state_spec, etl.merge_user_state(before, batch))
    wh.replace(schemas.dim_user(), wh.table("dim_user_state").drop("ts"))
    return before.drop("ts"), wh.table("dim_user")


def _deliver_songs(spark: SparkSession, source_dir: str, wh: Warehouse
                   ) -> tuple[DataFrame, DataFrame]:
    """Merges newly delivered song files into the stored songs; the dimension before and after."""
    wh.replace(schemas.dim_song(), star.build_dim_song(_songs(spark, source_dir)))
    before = wh.table("dim_song")
    wh.replace(schemas.dim_song(),
               etl.upsert_songs(before, etl.staging_songs_rows(_raw(spark, source_dir))))
    return before, wh.table("dim_song")


def upsert_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension after the raw log batch."""
    return _deliver_users(spark, source_dir, _warehouse(spark))[1]


def upsert_dim_song(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song dimension after the newly delivered song files."""
    return _deliver_songs(spark, source_dir, _warehouse(spark))[1]


def publish_dimension_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivers the raw batch and lists what it changed in the user and song dimensions."""
    wh = _warehouse(spark)
    users = etl.dimension_changes(*_deliver_users(spark, source_dir, wh), "dim_user")
    return users.unionByName(
        etl.dimension_changes(*_deliver_songs(spark, source_dir, wh), "dim_song"))


def reconcile_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts for every raw log line after a load."""
    return etl.reconcile_load(_raw(spark, source_dir))


def unify_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One recording id for all song ids that mean the same recording."""
    return quality.unify_songs(read_source(spark, source_dir, "song_records"))


def dim_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level validity periods per user, stored as a history table and read back."""
    wh = _warehouse(spark)
    spec = schemas.TableSpec(
        "dim_user_history", (("user_id", "int"), ("level", "string"),
                             ("valid_from", "timestamp_ntz"), ("valid_to", "timestamp_ntz"),
                             ("is_current", "boolean")),
        key=("user_id", "valid_from"), sort_by=("user_id", "valid_from"))
    wh.replace(spec, etl.level_history(_events(spark, source_dir)))
    return wh.table("dim_user_history")


# --- engagement --------------------------------------------------------------------------

def _dim_song(spark, source_dir):
    return star.build_dim_song(_songs(spark, source_dir))


def _dim_artist(spark, source_dir):
    return star.build_dim_artist(_songs(spark, source_dir))


def _fact_rows(spark, source_dir, profile=CORRECTED):
    """Distinct matched plays without ids, for queries that only count fact rows.

    Plays rarely repeat, so they are dealt out first: looking for repeats in each part of the input
    would hold nearly all of its plays in memory and remove next to none. The number of parts follows
    the number of events, so that a part takes the same memory however many there are.
    """
    lit = profile == LITERAL
    events = _events(spark, source_dir, lit)
    parts = max(events.count() // PART_EVENTS, spark.sparkContext.defaultParallelism)
    return star.matched_plays(events, _songs(spark, source_dir, lit), lit).repartition(
        parts, *star.FACT_COLUMNS).distinct()


def listening_time_by_level(spark, source_dir):
    return engagement.listening_time_by_level(_events(spark, source_dir))


def plays_per_day_by_level(spark, source_dir):
    return engagement.plays_per_day_by_level(_events(spark, source_dir))


def hourly_play_profile(spark, source_dir):
    return engagement.hourly_play_profile(_events(spark, source_dir))


def plays_by_user_state(spark, source_dir):
    return engagement.plays_by_user_state(_events(spark, source_dir))


def user_agent_platforms(spark, source_dir):
    return engagement.user_agent_platforms(read_source(spark, source_dir, "log_events"))


def page_activity_daily(spark, source_dir):
    return engagement.page_activity_daily(_events(spark, source_dir))


def adverts_per_free_user(spark, source_dir):
    return engagement.adverts_per_free_user(_events(spark, source_dir))


def peak_concurrent_streams(spark, source_dir):
    return engagement.peak_concurrent_streams(_events(spark, source_dir))


def monthly_artist_payouts(spark, source_dir):
    return engagement.monthly_artist_payouts(_fact_rows(spark, source_dir),
                                             _dim_artist(spark, source_dir))


def daily_active_users(spark, source_dir):
    return engagement.daily_active_users(_events(spark, source_dir))


def upgrade_funnel(spark, source_dir):
    return engagement.upgrade_funnel(_events(spark, source_dir))


def session_summary(spark, source_dir):
    return engagement.session_summary(_events(spark, source_dir))


def user_activity_summary(spark, source_dir):
    return engagement.user_activity_summary(_events(spark, source_dir))


def churned_users(spark, source_dir):
    return engagement.churned_users(_events(spark, source_dir))


def weekly_cohort_retention(spark, source_dir):
    return engagement.weekly_cohort_retention(_events(spark, source_dir))


def rolling_7day_active_users(spark, source_dir):
    return engagement.rolling_7day_active_users(_events(spark, source_dir))


def new_vs_returning_users(spark, source_dir):
    return engagement.new_vs_returning_users(_events(spark, source_dir))


def level_transitions(spark, source_dir):
    return engagement.level_transitions(etl.level_history(_events(spark, source_dir)))


def artist_reach(spark, source_dir):
    return engagement.artist_reach(_fact_rows(spark, source_dir))


def release_decade_share(spark, source_dir):
    return engagement.release_decade_share(_fact_rows(spark, source_dir),
                                           _dim_song(spark, source_dir))


def top_songs_per_week(spark, source_dir):
    return engagement.top_songs_per_week(_fact_rows(spark, source_dir),
                                         _dim_song(spark, source_dir))


def favourite_artist_per_user(spark, source_dir):
    return engagement.favourite_artist_per_user(_fact_rows(spark, source_dir),
                                                _dim_artist(spark, source_dir))


# --- data quality ------------------------------------------------------------------------

def duplicate_event_report(spark, source_dir):
    return quality.duplicate_event_report(read_source(spark, source_dir, "log_events"))


def late_event_report(spark, source_dir):
    raw = _raw(spark, source_dir)
    bound = etl.bound_events(raw)
    return quality.late_event_report(bound.where(bound["_reason"].isNull()))


def match_rate_by_day(spark, source_dir):
    return quality.match_rate_by_day(_events(spark, source_dir), _songs(spark, source_dir))


def unmatched_plays_report(spark, source_dir):
    return quality.unmatched_plays_report(_events(spark, source_dir), _songs(spark, source_dir))


def recover_unmatched_plays(spark, source_dir):
    return quality.recover_unmatched_plays(_events(spark, source_dir), _songs(spark, source_dir))


def song_id_conflicts(spark, source_dir):
    return quality.song_id_conflicts(read_source(spark, source_dir, "song_records"))


def join_key_conflicts(spark, source_dir):
    return quality.join_key_conflicts(read_source(spark, source_dir, "song_records"))


def artist_location_conflicts(spark, source_dir):
    return quality.artist_location_conflicts(read_source(spark, source_dir, "song_records"),
                                             _songs(spark, source_dir))


# --- networks ----------------------------------------------------------------------------

def artist_coplay_pairs(spark, source_dir):
    return network.artist_coplay_pairs(_fact_rows(spark, source_dir))


def song_transitions(spark, source_dir):
    return network.song_transitions(_fact_rows(spark, source_dir))


def artist_similarity_rank(spark, source_dir):
    ensure_checkpoint_dir(spark)
    pairs = network.artist_coplay_pairs(_fact_rows(spark, source_dir))
    return network.artist_similarity_rank(pairs)


def artist_communities(spark, source_dir):
    ensure_checkpoint_dir(spark)
    pairs = network.artist_coplay_pairs(_fact_rows(spark, source_dir))
    return network.artist_communities(pairs)


# --- approximate metrics -----------------------------------------------------------------

def approx_listeners_per_artist(spark, source_dir):
    return approx.approx_listeners_per_artist(_fact_rows(spark, source_dir))


def approx_daily_active_users(spark, source_dir):
    return approx.approx_daily_active_users(_events(spark, source_dir))


def approx_session_length_quantiles(spark, source_dir):
    return approx.approx_session_length_quantiles(_events(spark, source_dir))


def approx_heavy_hitter_songs(spark, source_dir):
    ensure_checkpoint_dir(spark)
    return approx.approx_heavy_hitter_songs(_fact_rows(spark, source_dir))


# --- models ------------------------------------------------------------------------------

def churn_prediction(spark, source_dir):
    """Churn scores per user; the held-out AUC is logged by the model step."""
    return models.churn_prediction(_events(spark, source_dir)).scores


def upgrade_propensity(spark, source_dir):
    """Upgrade scores of free users, from the events of listeners with lasting habits."""
    return models.upgrade_propensity(
        typed_events(read_source(spark, source_dir, "listener_events"))).scores


def song_recommendations(spark, source_dir):
    ensure_checkpoint_dir(spark)
    return models.song_recommendations(_fact_rows(spark, source_dir))


def artist_location_clusters(spark, source_dir):
    return models.artist_location_clusters(_dim_artist(spark, source_dir))


def monthly_artist_listeners(spark, source_dir):
    """Monthly plays and estimated listeners per artist, from a stored table of daily sketches."""
    wh = _warehouse(spark)
    approx.add_sketch_days(wh, _fact_rows(spark, source_dir))
    return approx.monthly_artist_listeners(wh.table(approx.DAILY_SKETCHES.name))


def session_gap_distribution(spark, source_dir):
    """Distribution of pauses between a user's consecutive events, in minute bins."""
    return engagement.session_gap_distribution(_events(spark, source_dir))
