"""Keys and constraints: dense surrogate ids, required columns and primary-key audits.

Parquet tables accept ``NOT NULL`` in their DDL and store nulls anyway, and they refuse
``PRIMARY KEY`` and identity columns, so the warehouse enforces these itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def dense_ids(df: DataFrame, order_by: Sequence[str], id_col: str = "id", start=0,
              parts: int | None = None, distinct: bool = False) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps, in the order of ``order_by``, nulls last.

    Rows are dealt over ranges of their ordering columns and sorted within each, which is the only
    time they are shuffled; ``distinct`` removes repeated rows within the same ranges. The sorted rows
    are checkpointed, so a lost task reads the same ranges again. A row's id is its place in its range
    plus the sizes of the ranges before, a table with one row per range. The result is still in
    ranges and sorted by id, so it can be stored as it is. ``order_by`` should make rows unique (for
    example all columns of a distinct result) so that every id is reproducible. ``start`` is a number
    or a one-value column expression.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_last() for c in order_by]
    ranged = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    rows = (ranged.distinct() if distinct else ranged).sortWithinPartitions(*order).checkpoint()
    placed = rows.withColumn("_at", F.monotonically_increasing_id()).withColumn(
        "_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("_range").agg(F.min("_at").alias("_a"), F.count(F.lit(1)).alias("_n")).select(
        "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_a")).alias("_shift"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    numbered = placed.join(F.broadcast(shifts), "_range")
    return numbered.select((start_col + F.col("_at") + F.col("_shift")).cast("bigint").alias(id_col),
                           *df.columns)


def enforce_not_null(df: DataFrame, cols: Sequence[str], table: str = "table") -> DataFrame:
    """Fail the job when a required column holds a null; otherwise pass rows unchanged."""
    checked = [
        F.when(F.col(c).isNull(),
               F.raise_error(F.lit(f"{table}.{c} is required but a row holds null")))
        .otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ]
    return df.select(*checked)


def audit_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values that are null or held by more than one row: ``table, key_value, n_rows``."""
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.where(F.col("_key").isNull() | (F.col("n_rows") > 1))
    return bad.select(F.lit(table).alias("table"),
                      F.col("_key").cast("string").alias("key_value"), "n_rows")
