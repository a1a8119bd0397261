"""Corrected log files: what a file brought into the warehouse is replaced when it comes again.

Staged events keep the file they came from. A new delivery of some files swaps their records in
staging, and the fact is matched again only for the days that the old or the new records touch. Plays
that are still held by a valid line keep their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import epoch_to_second
from playmart.operators.keys import dense_ids
from playmart.plans import etl, star
from playmart.session import stored
from playmart.sources.warehouse import Warehouse

_EVENTS = schemas.staging_events()
FILED_EVENTS = schemas.TableSpec(_EVENTS.name, (("path", "string"), *_EVENTS.columns))


def _split(raw: etl.RawInputs) -> tuple[DataFrame, DataFrame]:
    """Accepted events with their file, and refused lines with their reason."""
    bound = stored(etl.bound_events(raw))
    return (bound.where("_reason is null").select(*FILED_EVENTS.names),
            bound.where("_reason is not null").select("path", "line_no", "line",
                                                      F.col("_reason").alias("reason")))


def load_files(wh: Warehouse, raw: etl.RawInputs) -> None:
    """First load: staging with the file of every event, then the star schema."""
    events, refused = _split(raw)
    wh.replace(FILED_EVENTS, events)
    wh.replace(etl.EVENT_REJECTS, refused)
    etl.load_songs(wh, raw, max_rejects=None)
    etl.build_star(wh)


def _days(events: DataFrame) -> DataFrame:
    return star.plays(events).select(F.to_date(epoch_to_second("ts")).alias("_day"))


def replace_files(wh: Warehouse, raw: etl.RawInputs, files: DataFrame) -> None:
    """Put the lines of ``raw.log_lines`` in the place of all that the ``files`` brought before.

    ``files`` has the ``path`` of every file that was delivered again, also of those now empty. Only
    their lines are parsed. The songs stay as they are. The same delivery again changes nothing.
    """
    files = files.select("path").distinct()
    events, refused = _split(raw)
    before, fact = wh.table(FILED_EVENTS.name), wh.table("fact_songplay")
    days = stored(_days(before.join(files, "path", "left_semi")).unionByName(_days(events)).distinct())
    for spec, new in ((FILED_EVENTS, events), (etl.EVENT_REJECTS, refused)):
        wh.replace(spec, wh.table(spec.name).join(files, "path", "left_anti").unionByName(new))

    now = wh.table(FILED_EVENTS.name)
    played = now.withColumn("_day", F.to_date(epoch_to_second("ts"))).join(days, "_day", "left_semi")
    valid = star.matched_plays(played, wh.table("staging_songs")).distinct()
    dated = fact.withColumn("_day", F.to_date("start_time"))
    known = dated.join(days, "_day", "left_semi").drop("_day")
    same = [valid[c].eqNullSafe(known[c]) for c in star.FACT_COLUMNS]
    matched = stored(valid.join(known, same, "left").select(
        "id", *[valid[c] for c in star.FACT_COLUMNS]))
    last = fact.agg(F.max("id")).first()[0]
    added = dense_ids(matched.where("id is null").drop("id"), star.FACT_COLUMNS,
                      start=0 if last is None else last + 1)
    wh.replace(schemas.fact_songplay(), dated.join(days, "_day", "left_anti").drop("_day")
               .unionByName(matched.where("id is not null")).unionByName(added))
    wh.replace(schemas.dim_user(), star.build_dim_user(now))
    wh.replace(schemas.dim_time(), star.build_dim_time(now))
