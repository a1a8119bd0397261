"""Keyed deduplication that keeps a chosen row per key.

``dropDuplicates(key)`` keeps an arbitrary row. ``first_by_order`` keeps the row that sorts
first under an explicit order with nulls last, and does it as an aggregate of ``min(struct)``:
the aggregate combines map-side, so a key holding a third of all rows is reduced in every task
before the shuffle instead of being sent to a single window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(order: Sequence[str | tuple[str, str]]) -> list[Column]:
    """Struct fields that sort ascending like ``ORDER BY ... NULLS LAST``.

    Each entry is a column name (ascending) or ``(name, 'desc')``. Descending order negates
    numeric columns, so it only applies to numbers.
    """
    fields = []
    for i, o in enumerate(order):
        name, direction = (o, "asc") if isinstance(o, str) else o
        c = F.col(name)
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append((-c if direction == "desc" else c).alias(f"_v{i}"))
    return fields


def first_by_order(df: DataFrame, key: Sequence[str], order: Sequence[str | tuple[str, str]],
                   keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the row that sorts first by ``order``.

    Ties in ``order`` are broken by the kept columns themselves, so the result is deterministic.
    """
    fields = order_key(order) + [F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)]
    picked = df.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(*key, *[F.col(f"_pick._k{i}").alias(c) for i, c in enumerate(keep)])
