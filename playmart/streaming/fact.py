"""The song-play fact kept current while plays and catalogue songs both keep arriving.

A play may arrive before its song, and a later song record may be the better match, so neither can be
forgotten. All plays are stored by day, matched or not, each with the song ids it has now. A
micro-batch writes anew only the days that it changes: those of its plays, and those with stored plays
that its songs match for the first time or better. ``fact_songplay`` is a view of the matched plays.

Days are written to new folders, and one small file per micro-batch then names the current folder of
every day. A stop before that file leaves the fact as it was, and a repeated micro-batch changes
nothing, so the result depends only on which plays and songs have arrived, not on their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.dedup import first_by_order
from playmart.operators.keys import dense_ids
from playmart.plans.star import catalogue_match_keys, plays
from playmart.functions.time import epoch_to_second
from playmart.session import ensure_checkpoint_dir
from playmart.sources import json_records as jr
from playmart.sources.warehouse import Warehouse

KEY = ["song", "artist", "length"]
PLAY = ["start_time", "user_id", "level", "session_id", "location", "user_agent", *KEY]
STORED = ("start_time timestamp_ntz, user_id int, level string, session_id int, location string, "
          "user_agent string, song string, artist string, length decimal(18,5), song_id string, "
          "artist_id string, id bigint, day date")
#: Files of one day, so that a busy day is written by several tasks.
PARTS = 4
#: What a record of the joint stream is.
EVENT, SONG = "event", "song"


def arrivals(event_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """One stream of ``kind, record`` from event lines (``line``) and song files (``body``)."""
    return event_lines.select(F.lit(EVENT).alias("kind"), F.col("line").alias("record")).unionByName(
        song_files.select(F.lit(SONG).alias("kind"), F.col("body").alias("record")))


def _keyed(songs: DataFrame) -> DataFrame:
    return catalogue_match_keys(songs).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"), "song_id", "artist_id")


class FactStream:
    """A ``foreachBatch`` writer of ``arrivals`` that keeps ``fact_songplay`` in ``wh`` current.

    ``catalogue`` has the songs known from the start, ``paths`` binds event records to columns. The
    state is under the warehouse's root; a new object over the same warehouse goes on from there.
    """

    def __init__(self, wh: Warehouse, paths: Sequence[str], catalogue: DataFrame):
        self.wh, self.spark, self.paths = wh, wh.spark, paths
        self.catalogue = catalogue.select(schemas.staging_songs().names)
        self.root = f"{wh.root}/fact_stream"
        ensure_checkpoint_dir(self.spark)
        self.version, self.next_id, self.days = self._committed()

    def _committed(self) -> tuple[int, int, dict]:
        """The last commit: its number, the next free id and the folder of every day."""
        try:
            rows = self.spark.read.schema("version int, next_id bigint, day date, folder string"
                                          ).parquet(f"{self.root}/commits/*")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, 0, {}
        last = rows.agg(F.max("version")).first()[0]
        if last is None:  # stopped while the first commit was written
            return 0, 0, {}
        current = rows.where(F.col("version") == last).collect()  # a row per day
        return last, current[0].next_id, {r.day: r.folder for r in current}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(*(f"{self.root}/{f}" for f in folders))

    def _songs(self) -> DataFrame:
        """The catalogue with all songs that have arrived."""
        spec = schemas.staging_songs()
        try:
            arrived = self.spark.read.schema(spec.schema()).parquet(f"{self.root}/songs/*")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.catalogue
        return self.catalogue.unionByName(arrived)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spec, songs = schemas.staging_events(), schemas.staging_songs()
        events = jr.accepted(jr.bind_records(batch.where(F.col("kind") == EVENT), "record",
                                             self.paths, spec), spec)
        fresh = plays(events).select(
            epoch_to_second("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
            F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
            *KEY).distinct().withColumn("day", F.to_date("start_time")).checkpoint()
        files = jr.bind_records(batch.where(F.col("kind") == SONG), "record", jr.key_paths(songs),
                                songs, skip_blank=False)
        arrived = f"{self.root}/songs/batch={batch_id}"
        jr.accepted(files, songs).write.mode("overwrite").parquet(arrived)
        new_songs = _keyed(self.spark.read.schema(songs.schema()).parquet(arrived))

        # Days of plays, a list that grows with the calendar alone.
        changed = {r.day for r in fresh.select("day").distinct().collect()}
        if self.days and not new_songs.isEmpty():
            better = new_songs.withColumnsRenamed({"song_id": "_song", "artist_id": "_artist"})
            now, new = (F.struct(*(f for c in names for f in (F.col(c).isNull(), F.col(c))))
                        for names in (("song_id", "artist_id"), ("_song", "_artist")))
            changed |= {r.day for r in self._read(sorted(set(self.days.values())))
                        .join(better, KEY).where(F.col("id").isNull() | (new < now))
                        .select("day").distinct().collect()}
        if changed:
            self._rewrite(changed, fresh)
        if self.days:
            names = ",".join(sorted(self.days.values()))
            self.wh.publish_files(schemas.fact_songplay(), f"{self.root}/{{{names}}}",
                                  "id IS NOT NULL")
        else:
            self.wh.create_empty(schemas.fact_songplay())

    def _rewrite(self, changed: set, fresh: DataFrame) -> None:
        """Store the changed days anew, with their plays matched to all songs known now."""
        stored = self._read([self.days[d] for d in sorted(changed) if d in self.days])
        every = stored.select(*PLAY, "day").unionByName(fresh.select(*PLAY, "day")).distinct()
        found = _keyed(self._songs()).withColumn("_found", F.lit(True))
        tagged = every.join(found, KEY, "left").checkpoint()
        fact = ["start_time", "user_id", "level", "session_id", "location", "user_agent", "song_id",
                "artist_id"]
        # Two recordings of one song can give equal fact rows; the first of them stands for both.
        shown = first_by_order(tagged.where("_found"), fact, KEY, KEY)
        numbered = dense_ids(shown, [*fact, *KEY], start=self.next_id).checkpoint()
        named = numbered.select("id", *(F.col(c).alias(f"_{c}") for c in [*fact, *KEY]))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*fact, *KEY]]
        rows = tagged.join(named, same, "left").select(*PLAY, "song_id", "artist_id", "id", "day")
        version = self.version + 1
        folder = self.wh.new_version("plays")
        (rows.withColumn("_day", F.col("day"))
         .repartition("_day", F.pmod(F.xxhash64("user_id"), F.lit(PARTS)))
         .write.partitionBy("_day").parquet(f"{self.root}/{folder}"))
        days = self.days | {d: f"{folder}/_day={d}" for d in changed}
        next_id = self.next_id + numbered.count()
        (self.spark.createDataFrame([(version, next_id, d, f) for d, f in days.items()],
                                    "version int, next_id bigint, day date, folder string")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/version={version}"))
        self.version, self.next_id, self.days = version, next_id, days
