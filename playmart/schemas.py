"""Table specifications of the warehouse.

One spec per table drives its DDL, the typing of loaded records, the width checks, the required
columns and the storage layout, so that these never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

CORRECTED = "corrected"
LITERAL = "literal"
PROFILES = (CORRECTED, LITERAL)


def check_profile(profile: str) -> bool:
    """Validate a profile name and return True for the literal profile."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return profile == LITERAL


@dataclass(frozen=True)
class TableSpec:
    """Columns, key, constraints and layout of one warehouse table."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl())

    def with_types(self, **types: str) -> "TableSpec":
        cols = tuple((c, types.get(c, t)) for c, t in self.columns)
        return TableSpec(self.name, cols, self.key, self.required, self.widths, self.sort_by,
                         self.bucket_by)


def _measure(literal: bool) -> str:
    return "decimal(18,0)" if literal else "decimal(18,5)"


def staging_events(literal: bool = False) -> TableSpec:
    """Raw app events in manifest order; gender and method have declared widths."""
    return TableSpec(
        "staging_events",
        (("artist", "string"), ("auth", "string"), ("firstName", "string"),
         ("gender", "string"), ("itemInSession", "int"), ("lastName", "string"),
         ("length", _measure(literal)), ("level", "string"), ("location", "string"),
         ("method", "string"), ("page", "string"), ("registration", "string"),
         ("sessionId", "int"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
         ("userAgent", "string"), ("userId", "int")),
        widths={"gender": 1, "method": 3},
    )


def staging_songs(literal: bool = False) -> TableSpec:
    """Raw catalogue records, one per song file."""
    m = _measure(literal)
    return TableSpec(
        "staging_songs",
        (("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", m),
         ("artist_longitude", m), ("artist_location", "string"), ("artist_name", "string"),
         ("song_id", "string"), ("title", "string"), ("duration", m), ("year", "int")),
    )


def fact_songplay() -> TableSpec:
    return TableSpec(
        "fact_songplay",
        (("id", "bigint"), ("start_time", "timestamp_ntz"), ("user_id", "int"),
         ("level", "string"), ("song_id", "string"), ("artist_id", "string"),
         ("session_id", "int"), ("location", "string"), ("user_agent", "string")),
        key=("id",), required=("start_time", "user_id"), sort_by=("id",),
    )


def dim_user() -> TableSpec:
    return TableSpec(
        "dim_user",
        (("id", "int"), ("first_name", "string"), ("last_name", "string"),
         ("gender", "string"), ("level", "string")),
        key=("id",), sort_by=("id",),
    )


def dim_song(literal: bool = False) -> TableSpec:
    return TableSpec(
        "dim_song",
        (("id", "string"), ("title", "string"), ("artist_id", "string"), ("year", "int"),
         ("duration", _measure(literal))),
        key=("id",), sort_by=("id",),
    )


def dim_artist(literal: bool = False) -> TableSpec:
    m = _measure(literal)
    return TableSpec(
        "dim_artist",
        (("id", "string"), ("name", "string"), ("location", "string"), ("latitude", m),
         ("longitude", m)),
        key=("id",), sort_by=("id",),
    )


def dim_time() -> TableSpec:
    return TableSpec(
        "dim_time",
        (("start_time", "timestamp_ntz"), ("hour", "int"), ("day", "int"), ("week", "int"),
         ("month", "int"), ("year", "int"), ("weekday", "int")),
        key=("start_time",), sort_by=("start_time",), bucket_by=("start_time",),
    )


def warehouse_tables(literal: bool = False) -> list[TableSpec]:
    """The seven tables in load order: two staging tables, the fact, four dimensions."""
    return [staging_events(literal), staging_songs(literal), fact_songplay(), dim_user(),
            dim_song(literal), dim_artist(literal), dim_time()]
