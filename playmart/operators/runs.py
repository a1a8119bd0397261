"""Runs of equal values along time, found chunk by chunk.

A window over all of an entity's rows would put a very active entity (one user can hold a
third of all events) into a single task. Runs are found instead in two passes: first within
(entity, time chunk) windows, which keeps only the rows where the value changes plus each
chunk's first row; then over those few rows per entity, where a chunk's first row starts a run
only if its value differs from the value at the end of the previous chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def value_runs(df: DataFrame, entity: str, ts: str, value: str,
               chunk_ms: int = HOUR_MS) -> DataFrame:
    """Maximal runs of equal ``value`` per ``entity`` in ``ts`` order (ties by value).

    Returns ``entity, value, start_ts, next_start_ts`` (null for the entity's last run).
    """
    order = [F.col(ts), F.col(value).asc_nulls_last()]
    chunked = df.select(entity, ts, value, F.floor(F.col(ts) / chunk_ms).alias("_chunk"))
    w_chunk = Window.partitionBy(entity, "_chunk").orderBy(*order)
    prev = F.lag(value).over(w_chunk)
    first_in_chunk = F.row_number().over(w_chunk) == 1
    starts = (chunked.withColumn("_first", first_in_chunk).withColumn("_prev", prev)
              .where(F.col("_first") | ~F.col("_prev").eqNullSafe(F.col(value))))
    w_entity = Window.partitionBy(entity).orderBy(*order)
    real = starts.withColumn("_p", F.lag(value).over(w_entity)) \
        .withColumn("_r", F.row_number().over(w_entity)) \
        .where((F.col("_r") == 1) | ~F.col("_p").eqNullSafe(F.col(value)))
    return real.select(
        entity, value, F.col(ts).alias("start_ts"),
        F.lead(ts).over(w_entity).alias("next_start_ts"))
