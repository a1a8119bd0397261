"""Continuous ingestion and windowed metrics over arriving event-log files.

Raw log files land anywhere under a landing folder. The stream picks them up a few files per
micro-batch, binds every line with the same strict loader as the batch job
(``playmart.sources.json_records``), and:

* appends accepted records to staging and refused lines, with their reason, to a quarantine;
  each micro-batch writes its own output folder and overwrites it when replayed, so a crash at
  any point followed by a restart from the checkpoint yields every file exactly once;
* keeps hourly play counts, inactivity sessions and a duplicate filter with event-time
  watermarks, so state stays bounded however long the stream runs;
* merges each micro-batch into the user dimension, so it always holds the latest attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart import schemas
from playmart.functions.time import epoch_to_millis_ntz
from playmart.plans.etl import merge_user_state, user_state
from playmart.session import ensure_checkpoint_dir
from playmart.plans.star import PLAY_PAGE
from playmart.sources import json_records as jr
from playmart.sources.warehouse import Warehouse

LATE_TOLERANCE = "4 days"


def log_line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 16) -> DataFrame:
    """Lines of raw log files arriving under ``landing`` (nested folders included):
    ``path, line``."""
    raw = (spark.readStream.format("text").option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", files_per_trigger).load(landing))
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def bound_stream(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Lines parsed and checked like the batch loader (``_reason`` null when accepted)."""
    return jr.bind_records(lines, "line", paths, schemas.staging_events())


def accepted_events(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Accepted records, typed as staging_events, plus ``event_time`` (an instant for
    watermarks)."""
    rows = jr.accepted(bound_stream(lines, paths), schemas.staging_events())
    return rows.withColumn("event_time", F.timestamp_millis("ts"))


def run_until_caught_up(df: DataFrame, checkpoint: str, sink, output_mode: str = "append",
                        fmt: str | None = None, path: str | None = None,
                        partitions: int | None = None) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop; return the query.

    ``sink`` is a ``foreachBatch`` function, or None to use the file sink ``fmt`` at ``path``.
    ``partitions`` is the number of parts the stream's state is kept in, by default one per core. Every
    part writes files in every micro-batch, whether it has rows or not, so many small parts cost more
    than the rows themselves. A restarted stream keeps the number that it began with.
    Unlike an ``availableNow`` trigger, waiting for the stream to go idle also runs the final
    no-data batch, which emits the windows that the last watermark advance has closed.
    """
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.foreachBatch(sink) if sink else w.format(fmt).option("path", path)
    spark, setting = df.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, partitions or spark.sparkContext.defaultParallelism)
    try:
        q = w.trigger(processingTime="0 seconds").start()  # takes its own copy of the settings
    finally:
        spark.conf.set(setting, before)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return q


def ingest_batches(paths: Sequence[str], out_dir: str):
    """A ``foreachBatch`` writer of staging rows and quarantined lines per micro-batch."""
    spec = schemas.staging_events()

    def write(batch: DataFrame, batch_id: int) -> None:
        bound = jr.bind_records(batch, "line", paths, spec).persist()
        try:
            (jr.accepted(bound, spec).write.mode("overwrite")
             .parquet(f"{out_dir}/staging_events/batch={batch_id}"))
            (jr.rejected(bound, ["path", "line"]).write.mode("overwrite")
             .parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        finally:
            bound.unpersist()
    return write


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staging rows written by the ingest stream, in manifest order."""
    return spark.read.parquet(f"{out_dir}/staging_events").select(*schemas.staging_events().names)


def hourly_window_start() -> F.Column:
    return epoch_to_millis_ntz(F.unix_millis(F.col("window.start"))).alias("window_start")


def _is_play() -> F.Column:
    return (F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull()


# Filters that do not mention the event time are pushed below the watermark by the optimizer,
# and rows removed there never advance it. The windowed queries therefore aggregate every
# record, count plays conditionally, and drop groups without plays after the aggregation.

def plays_per_artist_hourly(events: DataFrame, late: str = LATE_TOLERANCE) -> DataFrame:
    """Plays per artist text in hourly event-time windows, each window emitted once, when the
    watermark (latest event time minus ``late``) has passed it."""
    agg = events.withWatermark("event_time", late).groupBy(
        F.window("event_time", "1 hour"), "artist").agg(
        F.count(F.when(_is_play(), 1)).alias("plays"))
    return agg.where(F.col("plays") > 0).select(hourly_window_start(), "artist", "plays")


def hourly_plays(events: DataFrame, late: str = "1 hour") -> DataFrame:
    """Plays per hourly window with a short watermark: later events are dropped, so a dashboard
    sees each hour soon after it ends."""
    agg = events.withWatermark("event_time", late).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.when(_is_play(), 1)).alias("plays"))
    return agg.where(F.col("plays") > 0).select(hourly_window_start(), "plays")


def sessions(events: DataFrame, gap: str = "1799999 milliseconds",
             late: str = LATE_TOLERANCE) -> DataFrame:
    """Per user, sessions separated by more than ``gap`` without events, which by default is 30
    minutes or more, as times are whole milliseconds; repeated records count once. Records without a user form their own groups and are dropped after the aggregation."""
    cols = schemas.staging_events().names
    rows = events.withWatermark("event_time", late).dropDuplicatesWithinWatermark(cols)
    agg = rows.groupBy("userId", F.session_window("event_time", gap)).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("n_plays"))
    return agg.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), epoch_to_millis_ntz("_first").alias("session_start"),
        epoch_to_millis_ntz("_last").alias("session_end"), "n_events", "n_plays")


def distinct_events(events: DataFrame, late: str = LATE_TOLERANCE) -> DataFrame:
    """Records with repeats removed: equal in all typed columns within ``late`` of event time.

    Records without a time cannot be placed on the watermark; they are deduplicated without
    expiry, which stays small because such records are rare.
    """
    cols = schemas.staging_events().names
    timed = events.where(F.col("ts").isNotNull()).withWatermark("event_time", late) \
        .dropDuplicatesWithinWatermark(cols)
    untimed = events.where(F.col("ts").isNull()).dropDuplicates(cols)
    return timed.select(*cols).unionByName(untimed.select(*cols))


def _current_folders(spark: SparkSession, commits: str) -> tuple[int, dict[int, str]]:
    """The last committed version of the user state and the folder of each of its buckets."""
    try:
        rows = spark.read.schema("version bigint, bucket int, folder string").parquet(commits)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    # One row per bucket, a number that the caller fixes.
    latest = rows.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("l")).collect()
    return max((r.l.version for r in latest), default=0), {r.bucket: r.l.folder for r in latest}


def user_merge_batches(wh: Warehouse, buckets: int = 64):
    """A ``foreachBatch`` merge of each micro-batch into the user state and dimension.

    The state (each user's latest event time and attributes) is split into ``buckets`` hash buckets
    of the user id. A micro-batch reads only the buckets its users fall in and writes their merged
    rows to a new folder, so the cost of a batch follows the batch, not the whole dimension. Only
    when that write has succeeded does a commit record, a single file, name the new folders; stored
    buckets are never overwritten. A stop at any point leaves the state as it was before or after
    the micro-batch. The merge keeps, per user, the better of the stored and the new latest event, so
    replaying a micro-batch changes nothing. ``dim_user`` is a view of the current folders without
    the event time; older folders are left to the retention policy.
    """
    spark = wh.spark
    root = f"{wh.root}/dim_user_state"
    state_schema = ("id int, ts bigint, first_name string, last_name string, gender string, "
                    "level string")
    ensure_checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        version, folders = _current_folders(spark, f"{root}/commits")
        fresh = user_state(batch).withColumn("_bucket", bucket).checkpoint()
        touched = [r[0] for r in fresh.select("_bucket").distinct().collect()]
        if touched:
            merged = fresh.drop("_bucket")
            stored = [f"{root}/{folders[b]}" for b in touched if b in folders]
            if stored:
                merged = merge_user_state(spark.read.schema(state_schema).parquet(*stored), merged)
            target = wh.new_version("users")
            # One task per bucket, so that each bucket is one file.
            (merged.withColumn("_bucket", bucket).repartition("_bucket")
             .write.partitionBy("_bucket").parquet(f"{root}/{target}"))
            changed = {b: f"{target}/_bucket={b}" for b in touched}
            (spark.createDataFrame([(version + 1, b, f) for b, f in changed.items()],
                                   "version bigint, bucket int, folder string")
             .coalesce(1).write.mode("append").parquet(f"{root}/commits"))
            folders |= changed
        if not folders:
            wh.create_empty(schemas.dim_user())
        else:
            names = ",".join(sorted(folders.values()))
            wh.publish_files(schemas.dim_user(), f"{root}/{{{names}}}")
    return merge
