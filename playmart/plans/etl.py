"""The warehouse load: staging from raw JSON, then the star schema, with reruns and merges.

``load_staging`` binds raw event-log lines through the path manifest and song files by key
name, checks every record and writes the two staging tables plus a quarantine of rejects.
``run_etl`` then builds the fact and four dimensions from staging and stores them. Under the
corrected profile every table is replaced atomically, so a rerun, or a restart after a stop,
gives exactly the tables of one clean run; the literal profile appends, like plain SQL inserts,
so a rerun without a reset doubles every table while fact ids stay unique.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.dedup import first_by_order
from playmart.plans import star
from playmart.session import stored
from playmart.sources import json_records as jr
from playmart.sources.json_tree import read_json_tree, read_manifest
from playmart.sources.warehouse import Warehouse

STAR_TABLES = ["fact_songplay", "dim_user", "dim_song", "dim_artist", "dim_time"]
ALL_TABLES = ["staging_events", "staging_songs"] + STAR_TABLES

EVENT_REJECTS = schemas.TableSpec(
    "staging_events_rejects",
    (("path", "string"), ("line_no", "bigint"), ("line", "string"), ("reason", "string")))
SONG_REJECTS = schemas.TableSpec(
    "staging_songs_rejects", (("path", "string"), ("body", "string"), ("reason", "string")))

#: Spark plans a part for about 32 small files, whatever they hold; a task takes this many parts.
SONG_PARTS = 64


class TooManyRejects(RuntimeError):
    """More records were refused than the load's error limit allows."""


@dataclass(frozen=True)
class RawInputs:
    """Raw inputs of one load: event-log lines (``path, line_no, line``), the path manifest
    (``pos, json_path``) and song files (``path, body``)."""

    log_lines: DataFrame
    manifest: DataFrame
    song_files: DataFrame


def folder_inputs(spark: SparkSession, log_root: str, manifest_file: str, song_root: str
                  ) -> RawInputs:
    """Raw inputs from their locations: a folder of event logs, a manifest file and a folder of song
    files, nested folders included.

    Log files are split between tasks at any line, so one large file is no bottleneck; lines
    therefore have no number, and a refused line is kept with its file and text. Song files hold one
    record each, so a task reads many of them and the staging table does not get a file for every few.
    """
    lines = read_json_tree(spark, log_root).select(
        "path", F.lit(None).cast("bigint").alias("line_no"), "line")
    songs = read_json_tree(spark, song_root, whole_file=True)
    parts = max(spark.sparkContext.defaultParallelism, songs.rdd.getNumPartitions() // SONG_PARTS)
    return RawInputs(lines, read_manifest(spark, manifest_file), songs.coalesce(parts))


def complete_plays(wh: Warehouse) -> DataFrame:
    """The stored fact without its id, with the weekday, the user's names, the song's title and the
    artist's name from the stored dimensions. Every fact row stays, whatever a dimension lacks."""
    times = wh.table("dim_time").select("start_time", "weekday")
    users = wh.table("dim_user").select(F.col("id").alias("user_id"), "first_name", "last_name")
    songs = wh.table("dim_song").select(F.col("id").alias("song_id"), "title")
    artists = wh.table("dim_artist").select(F.col("id").alias("artist_id"),
                                            F.col("name").alias("artist_name"))
    rows = wh.table("fact_songplay")
    for dim, key in ((times, "start_time"), (users, "user_id"), (songs, "song_id"),
                     (artists, "artist_id")):
        rows = rows.join(dim, key, "left")
    return rows.select(*star.FACT_COLUMNS, "weekday", "first_name", "last_name", "title",
                       "artist_name")


def reset_warehouse(wh: Warehouse, literal: bool = False) -> None:
    """Drop all seven tables, then create them empty."""
    for spec in schemas.warehouse_tables(literal):
        wh.drop(spec.name)
    for spec in schemas.warehouse_tables(literal):
        wh.create_empty(spec)


def bound_events(raw: RawInputs, literal: bool = False) -> DataFrame:
    """Event-log lines parsed and checked (fails first if the manifest is not one path per
    column)."""
    spec = schemas.staging_events(literal)
    paths = jr.manifest_paths(raw.manifest, spec)
    return jr.event_records(raw.log_lines, paths, spec, literal)


def bound_songs(raw: RawInputs, literal: bool = False) -> DataFrame:
    """Song files parsed and checked."""
    return jr.song_records_from_files(raw.song_files, schemas.staging_songs(literal), literal)


def staging_events_rows(raw: RawInputs, literal: bool = False) -> DataFrame:
    """Accepted event records in manifest order, repeats kept."""
    return jr.accepted(bound_events(raw, literal), schemas.staging_events(literal))


def staging_songs_rows(raw: RawInputs, literal: bool = False) -> DataFrame:
    """Accepted song records, one per file."""
    return jr.accepted(bound_songs(raw, literal), schemas.staging_songs(literal))


def event_rejects(raw: RawInputs) -> DataFrame:
    """Refused non-blank event lines: ``path, line_no, line, reason``."""
    return jr.rejected(bound_events(raw), ["path", "line_no", "line"])


def song_rejects(raw: RawInputs) -> DataFrame:
    """Refused song files: ``path, body, reason``."""
    return jr.rejected(bound_songs(raw), ["path", "body"])


def _written(spark, path: str, spec: schemas.TableSpec) -> DataFrame:
    """Rows written under ``path``, or no rows if the load produced none of this outcome."""
    try:
        return spark.read.schema(spec.schema()).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], spec.schema())


def _load_one(wh: Warehouse, bound: DataFrame, spec, reject_spec, keep, max_rejects,
              append: bool) -> tuple[int, int]:
    """Parse once, write once, publish only if the rejects are within the limit.

    Every record is written in a single pass into an unpublished load folder, split by outcome
    (accepted rows with their typed columns, refused ones with their raw text and reason).
    Counts come from the written files. Over the limit, nothing is published and the staging
    table keeps its previous content; otherwise the accepted files become the new staging
    version as they are, without a copy.
    """
    spark = wh.spark
    area = wh.scratch_path(spec.name)
    reason = F.col("_reason")
    outcome = F.when(reason.isNull(), "accepted").otherwise("rejected").alias("_outcome")
    raw = [F.when(reason.isNotNull(), F.col(c)).alias(c) for c in keep]
    (bound.select(*spec.names, *raw, reason.alias("reason"), outcome)
     .write.partitionBy("_outcome").parquet(area))
    ok_rows = _written(spark, f"{area}/_outcome=accepted", spec)
    bad_rows = _written(spark, f"{area}/_outcome=rejected", reject_spec)
    n_ok, n_bad = ok_rows.count(), bad_rows.count()
    if max_rejects is not None and n_bad > max_rejects:
        raise TooManyRejects(f"{spec.name}: {n_bad} records refused, limit {max_rejects}")
    if append:
        wh.append(spec, ok_rows)
        wh.append(reject_spec, bad_rows)
    else:
        for sp, rows, part in ((spec, ok_rows, "accepted"), (reject_spec, bad_rows, "rejected")):
            if rows.isEmpty():
                wh.replace(sp, rows)
            else:
                wh.adopt(sp, f"{area}/_outcome={part}")
    return n_ok, n_bad


def load_events(wh: Warehouse, raw: RawInputs, literal: bool = False,
                max_rejects: int | None = 0, append: bool = False) -> tuple[int, int]:
    """Load event-log lines into staging_events; return (accepted, refused) counts."""
    return _load_one(wh, bound_events(raw, literal), schemas.staging_events(literal),
                     EVENT_REJECTS, ["path", "line_no", "line"], max_rejects, append)


def load_songs(wh: Warehouse, raw: RawInputs, literal: bool = False,
               max_rejects: int | None = 0, append: bool = False) -> tuple[int, int]:
    """Load song files into staging_songs; return (accepted, refused) counts."""
    return _load_one(wh, bound_songs(raw, literal), schemas.staging_songs(literal),
                     SONG_REJECTS, ["path", "body"], max_rejects, append)


def load_staging(wh: Warehouse, raw: RawInputs, literal: bool = False,
                 max_rejects: int | None = 0, append: bool = False) -> DataFrame:
    """Load events, then songs, into staging; report ``table, n_rows, n_rejected``.

    Every record is checked before anything is written. When rejects exceed ``max_rejects``
    the load fails and the staging table keeps its previous content; ``None`` means no limit.
    Refused records are kept, with their reason, in ``staging_events_rejects`` and
    ``staging_songs_rejects``.
    """
    ev = load_events(wh, raw, literal, max_rejects, append)
    so = load_songs(wh, raw, literal, max_rejects, append)
    spark = wh.spark
    return spark.createDataFrame(
        [("staging_events", ev[0], ev[1]), ("staging_songs", so[0], so[1])],
        "table string, n_rows bigint, n_rejected bigint")


def _max_fact_id(wh: Warehouse) -> int:
    if not wh.exists("fact_songplay"):
        return -1
    m = wh.table("fact_songplay").agg(F.max("id")).first()[0]
    return -1 if m is None else int(m)


def build_star(wh: Warehouse, profile: str = schemas.CORRECTED, append: bool = False,
               on_step: Callable[[str], None] | None = None) -> None:
    """Build the fact and four dimensions from the stored staging tables and store them.

    Appending continues fact ids after the largest stored id (one writer at a time).
    """
    literal = schemas.check_profile(profile)
    events, songs = wh.table("staging_events"), wh.table("staging_songs")
    start = _max_fact_id(wh) + 1 if append else 0
    built = {
        "fact_songplay": (schemas.fact_songplay(),
                          lambda: star.build_fact_songplay(events, songs, profile, start)),
        "dim_user": (schemas.dim_user(), lambda: star.build_dim_user(events, profile)),
        "dim_song": (schemas.dim_song(literal), lambda: star.build_dim_song(songs, profile)),
        "dim_artist": (schemas.dim_artist(literal),
                       lambda: star.build_dim_artist(songs, profile)),
        "dim_time": (schemas.dim_time(), lambda: star.build_dim_time(events)),
    }
    for name in STAR_TABLES:
        spec, make = built[name]
        if append:
            wh.append(spec, make())
        else:
            wh.replace(spec, make(), arranged=name == "fact_songplay")
        if on_step:
            on_step(name)


def run_etl(wh: Warehouse, raw: RawInputs, profile: str = schemas.CORRECTED,
            append: bool | None = None, max_rejects: int | None = 0,
            on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Load staging, build and store the star schema, and return ``table, n_rows``.

    ``append`` defaults to the profile's behaviour: replace under corrected, append under
    literal. ``on_step`` is called with each table name after that table is stored.
    """
    literal = schemas.check_profile(profile)
    append = literal if append is None else append
    load_staging(wh, raw, literal, max_rejects, append)
    if on_step:
        on_step("staging")
    build_star(wh, profile, append, on_step)
    return wh.row_counts(ALL_TABLES)


def run_twice_appending(wh: Warehouse, raw: RawInputs) -> DataFrame:
    """A rerun without a reset: reset once, then two literal runs that both append."""
    reset_warehouse(wh, literal=True)
    run_etl(wh, raw, schemas.LITERAL, append=True, max_rejects=None)
    return run_etl(wh, raw, schemas.LITERAL, append=True, max_rejects=None)


class StopRequested(RuntimeError):
    """Raised by a step callback to stop a run part-way."""


def rerun_after_stop(wh: Warehouse, raw: RawInputs, stop_after: str = "dim_song",
                     max_rejects: int | None = None) -> DataFrame:
    """Run the ETL, stop it after the ``stop_after`` step, and run it again from the start.

    Every table is replaced whole by the rerun, so the result equals one clean run with no
    cleanup in between.
    """
    def stop(step: str) -> None:
        if step == stop_after:
            raise StopRequested(f"stopped after {step}")

    try:
        run_etl(wh, raw, schemas.CORRECTED, max_rejects=max_rejects, on_step=stop)
    except StopRequested:
        pass
    return run_etl(wh, raw, schemas.CORRECTED, max_rejects=max_rejects)


# --- incremental loads --------------------------------------------------------------------

def append_songplays(stored_fact: DataFrame, new_events: DataFrame, catalogue: DataFrame
                     ) -> DataFrame:
    """Rows to add to a stored fact for a new batch of events.

    The batch is matched like ``build_fact_songplay``; rows equal (nulls equal) to a stored row
    in all eight non-id columns, or to each other, are added once or not at all. Ids continue
    after the largest stored id.
    """
    from playmart.operators.keys import dense_ids

    cols = star.FACT_COLUMNS
    # Numbering reads its input twice. Files of the batch's size spare it a second pass over the join
    # with the stored plays, and the batch is parsed once for its time range and for its rows.
    new_rows = stored(star.matched_plays(new_events, catalogue))
    # Only stored plays of the batch's own time range can be equal to one of its rows.
    known = stored_fact.select(*cols).where(F.col("start_time").between(
        new_rows.agg(F.min("start_time")).scalar(), new_rows.agg(F.max("start_time")).scalar()))
    cond = [new_rows[c].eqNullSafe(known[c]) for c in cols]
    fresh = stored(new_rows.join(known, cond, "left_anti"))
    start = stored_fact.agg(F.max("id")).first()[0]
    start = 0 if start is None else int(start) + 1
    return dense_ids(fresh, cols, start=start, distinct=True)


def user_state(events: DataFrame) -> DataFrame:
    """Per user, the latest event's attributes and its time: the state a user merge needs."""
    users = events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("id"), "ts", F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")
    return first_by_order(users, ["id"],
                          [("ts", "desc"), "level", "first_name", "last_name", "gender"],
                          ["ts", "first_name", "last_name", "gender", "level"])


def merge_user_state(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two user states (``id, ts, first_name, last_name, gender, level``).

    The winner of a union is the better of the two winners under the same total order, so the
    merge equals building the state over both sources at once.
    """
    both = stored.unionByName(batch)
    return first_by_order(both, ["id"],
                          [("ts", "desc"), "level", "first_name", "last_name", "gender"],
                          ["ts", "first_name", "last_name", "gender", "level"])


def upsert_songs(stored_dim: DataFrame, batch_songs: DataFrame) -> DataFrame:
    """Song dimension after a delivery: batch ids take the batch's values, new ids are added
    and all other stored ids keep theirs."""
    batch_dim = star.build_dim_song(batch_songs)
    kept = stored_dim.join(batch_dim.select("id"), "id", "left_anti")
    return kept.unionByName(batch_dim)


def dimension_changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Rows of a dimension that are new or differ: ``table, id, change, changed, new_values``.

    ``changed`` names the columns with another value, in the dimension's order, and ``new_values``
    holds what they are now, as text. Null equals null. A copy of ``before`` that takes over these
    values equals ``after``, as dimensions never lose an id.
    """
    columns = [c for c in after.columns if c != "id"]
    old = before.select("id", F.struct(*columns).alias("old"))
    both = after.select("id", F.struct(*columns).alias("new")).join(old, "id", "left")
    fields = F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"new.{c}").cast("string").alias("value"),
                 (F.col("old").isNull() | ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))).alias("differs"))
        for c in columns])
    changes = both.select("id", "old", F.filter(fields, lambda f: f["differs"]).alias("f"))
    return changes.where(F.size("f") > 0).select(
        F.lit(table).alias("table"), F.col("id").cast("string").alias("id"),
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.col("f.name").alias("changed"), F.col("f.value").alias("new_values"))


def reconcile_load(raw: RawInputs) -> DataFrame:
    """What became of every raw log line: ``path, outcome, n_lines``.

    A line is ``blank``, ``rejected``, ``not_a_play``, ``no_time_or_user``, ``unmatched`` (no song of
    the catalogue fits), ``loaded`` or ``merged``. Of the lines that give the same fact row, one of the
    first file by path is loaded and the others are merged into it, so the loaded lines are as many as
    the fact's rows.
    """
    def lines() -> F.Column:
        return F.count(F.lit(1)).alias("n")

    blank = raw.log_lines.where(F.coalesce(jr.is_blank(F.col("line")), F.lit(True)))
    bound = stored(bound_events(raw).drop("line_no", "line"))
    outcome = (F.when(F.col("_reason").isNotNull(), "rejected")
               .when(~F.col("page").eqNullSafe(star.PLAY_PAGE), "not_a_play")
               .when(F.col("ts").isNull() | F.col("userId").isNull(), "no_time_or_user")
               .otherwise("unmatched"))
    found = stored(star.matched_plays(bound.where("_reason is null"), staging_songs_rows(raw),
                                      keep=["path"]).groupBy(*star.FACT_COLUMNS, "path").agg(lines()))
    by_path = found.groupBy("path").agg(F.sum("n").alias("n"))
    loaded = found.groupBy(*star.FACT_COLUMNS).agg(F.min("path").alias("path")).groupBy("path").agg(lines())
    # Matched lines leave the unmatched ones, and loaded lines leave the merged ones.
    parts = [blank.groupBy("path").agg(lines()).select("path", F.lit("blank").alias("outcome"), "n"),
             bound.groupBy("path", outcome.alias("outcome")).agg(lines())]
    for rows, name, sign in ((by_path, "unmatched", -1), (by_path, "merged", 1), (loaded, "merged", -1),
                             (loaded, "loaded", 1)):
        parts.append(rows.select("path", F.lit(name).alias("outcome"), (sign * F.col("n")).alias("n")))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return (counts.groupBy("path", "outcome").agg(F.sum("n").alias("n_lines"))
            .where(F.col("n_lines") > 0))


def level_history(events: DataFrame) -> DataFrame:
    """Validity periods of each user's subscription level (a slowly changing dimension).

    See ``playmart.operators.runs`` for how runs are found without one task per user.
    """
    from playmart.operators.runs import value_runs
    from playmart.functions.time import epoch_to_millis_ntz

    ev = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", "level").distinct()
    periods = value_runs(ev, "user_id", "ts", "level")
    return periods.select(
        "user_id", "level", epoch_to_millis_ntz("start_ts").alias("valid_from"),
        epoch_to_millis_ntz("next_start_ts").alias("valid_to"),
        F.col("next_start_ts").isNull().alias("is_current"))
