"""Erasing users from a stored warehouse, earlier versions of its tables included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.sources.warehouse import Warehouse

CANCELLED = "Cancellation Confirmation"


def cancelled_users(events: DataFrame) -> DataFrame:
    """Known users who confirmed their cancellation, with or without a time: ``userId``."""
    return events.where((F.col("page") == CANCELLED) & (F.col("userId").cast("string") != "")
                        ).select("userId").distinct()


def erase_users(wh: Warehouse, users: DataFrame,
                tables: list[tuple[schemas.TableSpec, str]]) -> DataFrame:
    """Removes all rows of ``users`` (one column of ids) from ``tables``, given as their spec and
    the column that holds the user, and reports ``table, n_before, n_after``.

    Every table is written anew without the users and then switched to in one step, so a stop leaves
    each table whole, with or without them, and a second call finishes the work. Rows without a user
    stay, and so do all values of the rows that remain. Only when all tables are switched are their
    older versions and unpublished files deleted (see ``Warehouse.delete_old_versions``).
    """
    spark = wh.spark
    # Read from the tables that are about to change, so fixed first. As a file its size is known, and a
    # short list goes to the stored rows, not they to it. The file is deleted with the old versions.
    listed = wh.scratch_path("erased")
    users.select(F.col(users.columns[0]).try_cast("bigint").alias("_gone")).where(
        "_gone is not null").distinct().write.parquet(listed)
    gone = spark.read.schema("_gone bigint").parquet(listed)
    report = []
    for spec, column in tables:
        stored = wh.table(spec.name)
        before = stored.count()
        # The rows that remain keep the order in which they are stored.
        wh.replace(spec, stored.join(gone, F.col(column).try_cast("bigint") == F.col("_gone"),
                                     "left_anti"), arranged=True)
        report.append((spec.name, before, wh.table(spec.name).count()))
    wh.delete_old_versions([spec.name for spec, _ in tables])
    return spark.createDataFrame(report, "table string, n_before bigint, n_after bigint")
