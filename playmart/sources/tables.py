"""Source tables already split into columns, and their conversion to the staging types.

``log_events`` and ``song_records`` hold the app events and catalogue records as the JSON values
arrived (user ids as text, measures as doubles). The builders of the star schema work on the
typed staging form, so both sources are converted here once, the same way the JSON loader types
its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.decimals import for_profile

SOURCE_TABLES = ("log_events", "listener_events", "log_lines", "log_jsonpaths", "song_records",
                 "song_files")

# Declared schemas of the source tables, as the values arrive (ids as text, measures as
# doubles). Supplying them skips schema inference and fails fast on a changed source.
SOURCE_SCHEMAS = {
    "log_events": "artist string, auth string, firstName string, gender string, "
                  "itemInSession bigint, lastName string, length double, level string, "
                  "location string, method string, page string, registration double, "
                  "sessionId bigint, song string, status bigint, ts bigint, userAgent string, "
                  "userId string",
    "song_records": "num_songs bigint, artist_id string, artist_latitude double, "
                    "artist_longitude double, artist_location string, artist_name string, "
                    "song_id string, title string, duration double, year bigint",
    "log_lines": "path string, line_no bigint, line string",
    "log_jsonpaths": "pos bigint, json_path string",
    "song_files": "path string, body string",
}
SOURCE_SCHEMAS["listener_events"] = SOURCE_SCHEMAS["log_events"]


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<source_dir>/<name>.parquet`` with its declared
    schema."""
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def user_id(c) -> F.Column:
    """A textual user id as an integer; ``''`` (logged out or guest) gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit("")).try_cast("int")


def typed_events(log_events: DataFrame, literal: bool = False) -> DataFrame:
    """``log_events`` in the staging_events types: integer ids, measured length per profile."""
    spec = schemas.staging_events(literal)
    exprs = {
        "userId": user_id("userId"),
        "sessionId": F.col("sessionId").cast("bigint"),  # narrowed only where the fact declares it
        "length": for_profile(F.col("length"), literal),
        "registration": F.col("registration").cast("decimal(20,1)").cast("string"),
    }
    cols = []
    for name, typ in spec.columns:
        e = exprs.get(name, F.col(name).try_cast(typ))
        cols.append(e.alias(name))
    return log_events.select(*cols)


def typed_songs(song_records: DataFrame, literal: bool = False) -> DataFrame:
    """``song_records`` in the staging_songs types, measures per profile."""
    spec = schemas.staging_songs(literal)
    measured = {"artist_latitude", "artist_longitude", "duration"}
    cols = []
    for name, typ in spec.columns:
        e = for_profile(F.col(name), literal) if name in measured else F.col(name).try_cast(typ)
        cols.append(e.alias(name))
    return song_records.select(*cols)
