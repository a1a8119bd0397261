"""Decimal conversions for the two warehouse profiles.

The corrected profile keeps durations and coordinates to 5 decimals, rounded half up. The
literal profile reproduces a bare ``numeric`` column, which keeps whole numbers only and
truncates toward zero. Neither path goes through ``double`` arithmetic after the first cast, so
two sides converted the same way compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column

FINE = "decimal(18,5)"
WHOLE = "decimal(18,0)"


def round5(c: Column) -> Column:
    """Round half up to 5 decimals, as ``decimal(18,5)``; a value that does not convert gives null."""
    return c.try_cast(FINE)


def truncate_whole(c: Column) -> Column:
    """Truncate toward zero to a whole number, as ``decimal(18,0)`` (-12.75 gives -12)."""
    wide = c.try_cast("decimal(38,18)")
    return (wide - wide % 1).try_cast(WHOLE)


def for_profile(c: Column, literal: bool) -> Column:
    """The stored form of a measured value under the literal or corrected profile."""
    return truncate_whole(c) if literal else round5(c)
