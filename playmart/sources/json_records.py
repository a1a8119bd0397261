"""Strict JSON record loading into typed staging tables.

Spark's JSON reader loses data silently on the inputs an app's log shippers produce: two objects
run together on one line keep only the first, a numeric string such as ``"39"`` becomes null
for an integer field, and pretty-printed files read as null rows. This loader therefore parses
each record itself, once, as a variant:

* ``try_parse_json('[' || record || ']')`` is null for text that is not valid JSON (cut off, or
  two objects run together), and an array of more than one element for ``{..}, {..}``; exactly
  one element that is an object is a well-formed record; an object that repeats a key, which
  variants refuse, is told from broken text by its length as an array; text with a bracket that
  could close the array itself, and hide what follows, is measured with an element added behind it;
* values at top-level keys are then read as text in one pass of the JSON parser
  (``json_tuple``), so JSON numbers and numeric strings convert the same way and ``''`` is
  null; deeper paths such as ``$.user.id`` are read from the parsed variant;
* a value that is present but does not convert, or a text wider than its declared width,
  rejects the record with a reason instead of being silently nulled.

All of it is built-in expressions inside whole-stage code generation; no row reaches Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.decimals import for_profile
from playmart.schemas import TableSpec

MALFORMED, BAD_VALUE, TOO_WIDE = "malformed", "bad_value", "too_wide"
REASONS = (MALFORMED, BAD_VALUE, TOO_WIDE)
MEASURED = "decimal"


class ManifestError(ValueError):
    """The path manifest does not give exactly one path per target column."""


def is_blank(text: Column) -> Column:
    """True for a record that is empty or only white space."""
    return text.rlike(r"^\s*$")


def manifest_paths(manifest: DataFrame, spec: TableSpec) -> list[str]:
    """The manifest's JSON paths in column order, checked before any record is read.

    The manifest is a small configuration table (one row per target column, ``pos`` 1..n and
    ``json_path``), so it is collected to the driver.
    """
    rows = manifest.select("pos", "json_path").collect()
    n = len(spec.columns)
    by_pos = {}
    for r in rows:
        if r.pos is None or r.json_path is None or r.pos in by_pos:
            raise ManifestError(f"manifest row {r} is null or repeats a position")
        by_pos[int(r.pos)] = r.json_path
    if sorted(by_pos) != list(range(1, n + 1)):
        raise ManifestError(
            f"manifest has positions {sorted(by_pos)}; {spec.name} needs exactly 1..{n}")
    return [by_pos[i] for i in range(1, n + 1)]


def key_paths(spec: TableSpec) -> list[str]:
    """Paths that bind each column to the top-level key of the same name (case-sensitive)."""
    return ["$['" + c.replace("'", "\\'") + "']" for c in spec.names]


def _element_path(path: str) -> str:
    if not path.startswith("$"):
        raise ManifestError(f"JSON path {path!r} must start with '$'")
    return "$[0]" + path[1:]


_STEP = re.compile(r"""\.([A-Za-z_][A-Za-z0-9_]*)|\[\s*'((?:[^'\\]|\\.)*)'\s*\]|\[\s*"((?:[^"\\]|\\.)*)"\s*\]""")


def object_keys(path: str) -> list[str] | None:
    """The object keys of a path made only of key steps (``$.a.b``, ``$['a']``), else None."""
    if not path.startswith("$"):
        raise ManifestError(f"JSON path {path!r} must start with '$'")
    keys, pos = [], 1
    while pos < len(path):
        m = _STEP.match(path, pos)
        if not m:
            return None
        key = next(g for g in m.groups() if g is not None)
        keys.append(re.sub(r"\\(.)", r"\1", key))
        pos = m.end()
    return keys or None


def _with_texts(parsed: DataFrame, text: Column, paths: Sequence[str], keep: Sequence[str]
                ) -> DataFrame:
    """Add each path's value as text, ``_raw0`` ... ``_rawN``.

    Top-level keys come from one ``json_tuple`` pass over the record (a generator: the parser
    runs once per record, and filters on its outputs stay above it); other paths are read from
    the parsed variant.
    """
    plan = [object_keys(p) for p in paths]
    top = sorted({k[0] for k in plan if k and len(k) == 1})
    if top:
        names = [f"_k{i}" for i in range(len(top))]
        parsed = parsed.select(*keep, "_v", F.json_tuple(text, *top).alias(*names))
    index = {k: f"_k{i}" for i, k in enumerate(top)}
    raws = []
    for i, (path, keys) in enumerate(zip(paths, plan)):
        if keys and len(keys) == 1:
            raws.append(F.col(index[keys[0]]).alias(f"_raw{i}"))
        else:
            value = F.try_variant_get("_v", _element_path(path), "string")
            raws.append(F.when(F.col("_v").isNotNull(), value)
                        .otherwise(F.get_json_object(text, path)).alias(f"_raw{i}"))
    return parsed.select(*keep, "_v", *raws)


def _typed_value(raw: Column, typ: str, literal: bool) -> tuple[Column, Column]:
    """(typed value, conversion failed) for one column's text."""
    if typ == "string":
        return raw, F.lit(False)
    present = raw.isNotNull() & (raw != F.lit(""))
    if typ.startswith(MEASURED):
        typed = for_profile(raw, literal)
    else:
        number = raw.try_cast("decimal(38,10)")  # 39.0 is a whole number too
        typed = F.coalesce(raw.try_cast(typ), F.when(number % 1 == 0, number.try_cast(typ)))
    return F.when(present, typed), present & typed.isNull()


def _is_one_value(text: Column) -> Column:
    """True for text that is one JSON value, repeated keys allowed.

    The reader stops at the end of the array, so text that closes the array itself would pass as
    one element. Such text hides an element added behind it; a true value does not.
    """
    def length(tail: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(tail)))
    return F.coalesce((length("]") == 1) & (length(",0]") == 2), F.lit(False))


def bind_records(records: DataFrame, text_col: str, paths: Sequence[str], spec: TableSpec,
                 literal: bool = False, skip_blank: bool = True) -> DataFrame:
    """Parse and type every record; add ``_reason`` (null when the record is accepted).

    Keeps the columns of ``records`` and appends the typed columns of ``spec``. Blank records
    (null, empty or only white space) are neither rows nor rejects; without ``skip_blank`` they are
    malformed.
    """
    if len(paths) != len(spec.columns):
        raise ManifestError(f"{len(paths)} paths for {len(spec.columns)} columns of {spec.name}")
    text = F.col(text_col)
    given = records.where(~is_blank(text)) if skip_blank else records
    parsed = given.withColumn("_v", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    # Only a closing bracket can end the array early, so most records are parsed once.
    one_value = F.when(F.col("_v").isNotNull() & ~F.contains(text, F.lit("]")),
                       F.try_variant_get("_v", "$[1]", "variant").isNull()).otherwise(
        _is_one_value(text))
    one_object = F.coalesce(one_value & text.rlike(r"^\s*\{"), F.lit(False))
    texts = _with_texts(parsed, text, paths, records.columns)
    staged = texts.select(*records.columns, one_object.alias("_ok"),
                          *[f"_raw{i}" for i in range(len(paths))])
    typed_cols, bad_flags = [], []
    for i, (name, typ) in enumerate(spec.columns):
        val, bad = _typed_value(F.col(f"_raw{i}"), typ, literal)
        typed_cols.append(val.alias(name))
        bad_flags.append(bad)
    typed = staged.select(*records.columns, "_ok", *typed_cols,
                          F.greatest(*bad_flags, F.lit(False)).alias("_bad"))
    wide = [F.length(F.col(c)) > F.lit(w) for c, w in spec.widths.items()]
    too_wide = F.greatest(*wide, F.lit(False)) if wide else F.lit(False)
    reason = (F.when(~F.col("_ok"), F.lit(MALFORMED))
              .when(F.col("_bad"), F.lit(BAD_VALUE))
              .when(too_wide, F.lit(TOO_WIDE)))
    out = typed.withColumn("_reason", reason)
    nulled = [F.when(F.col("_ok"), F.col(c)).alias(c) for c in spec.names]
    return out.select(*records.columns, *nulled, "_reason")


def accepted(bound: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted records in the column order of ``spec``."""
    return bound.where(F.col("_reason").isNull()).select(*spec.names)


def rejected(bound: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rejected records: the ``keep`` columns of the raw record plus ``reason``."""
    return bound.where(F.col("_reason").isNotNull()).select(
        *keep, F.col("_reason").alias("reason"))


def event_records(log_lines: DataFrame, paths: Sequence[str], spec: TableSpec,
                  literal: bool = False) -> DataFrame:
    """Bound event log lines (``path, line_no, line`` plus typed columns and ``_reason``)."""
    return bind_records(log_lines, "line", paths, spec, literal)


def song_records_from_files(song_files: DataFrame, spec: TableSpec,
                            literal: bool = False) -> DataFrame:
    """Bound song files (``path, body`` plus typed columns and ``_reason``); one body is one
    record, pretty-printed or not, and a blank body is a malformed one."""
    return bind_records(song_files, "body", key_paths(spec), spec, literal, skip_blank=False)
