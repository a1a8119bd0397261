"""Top-k selection with explicit tie-breaking, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``by``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each task keeps its
    own best ``k`` and only those reach the final merge.
    """
    return df.orderBy(*by).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, by: Sequence[Column],
                    rank_col: str = "rank", spread_by: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group under ``by``, numbered 1..k in ``rank_col``.

    With ``spread_by``, rows are first cut to ``k`` inside ``buckets`` hash buckets of that
    column within each group, so no window task ever holds a whole large group; the final
    ranking sees at most ``k`` rows per bucket. ``by`` must order rows totally (end it with a
    unique column) for the result to be deterministic.
    """
    if spread_by:
        salted = df.withColumn("_b", F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
        w1 = Window.partitionBy(*group, "_b").orderBy(*by)
        df = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k) \
            .drop("_b", "_r")
    w = Window.partitionBy(*group).orderBy(*by)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
