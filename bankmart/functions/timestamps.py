"""Coercion of load-mark columns to UTC wall-clock timestamps.

Results are ``TIMESTAMP_NTZ`` values holding UTC wall-clock time, and never depend
on the session time zone: text without a zone is read as UTC, an offset is
subtracted arithmetically, dates become midnight and instants (``TIMESTAMP``)
are shifted by their epoch value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text forms: YYYY-MM-DD, optionally followed by a space or 'T' and
# HH:MM:SS, an optional 1-6 digit fraction and an optional 'Z' or +HH:MM/-HH:MM.
TIMESTAMP_TEXT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?\z"
)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_utc_text(text: Column) -> Column:
    """Parse delivered timestamp text to a UTC ``TIMESTAMP_NTZ``; NULL when invalid.

    Impossible dates such as ``2024-02-30`` and any other form give NULL; nothing
    raises, even with ANSI mode on.
    """
    pattern = TIMESTAMP_TEXT_PATTERN
    matches = text.rlike(TIMESTAMP_TEXT_PATTERN)
    day = F.regexp_extract(text, pattern, 1)
    clock = F.regexp_extract(text, pattern, 2)
    zone = F.regexp_extract(text, pattern, 3)
    local_text = F.when(clock == "", day).otherwise(F.concat_ws(" ", day, clock))
    local = local_text.try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(matches, utc)


def parse_declared(text: Column, form: str) -> Column:
    """Parse text of one declared form, such as ``dd/MM/yyyy HH:mm``, as UTC; NULL when invalid.

    ``yyyy``, ``MM`` and ``dd`` are needed, ``HH``, ``mm`` and ``ss`` default to zero; all other
    characters stand for themselves, and the whole text must match.
    """
    pieces = re.split("(yyyy|MM|dd|HH|mm|ss)", form)
    names = pieces[1::2]
    pattern = "^" + "".join(rf"(\d{{{len(piece)}}})" if i % 2 else re.escape(piece)
                            for i, piece in enumerate(pieces)) + r"\z"
    part = {name: F.regexp_extract(text, pattern, i + 1) for i, name in enumerate(names)}
    day = F.concat_ws("-", part["yyyy"], part["MM"], part["dd"])
    clock = F.concat_ws(":", *[part.get(name, F.lit("00")) for name in ("HH", "mm", "ss")])
    return F.when(text.rlike(pattern), F.concat_ws(" ", day, clock).try_cast("timestamp_ntz"))


def instant_to_utc(ts: Column) -> Column:
    """A ``TIMESTAMP`` instant as its UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ`` value (zone-free)."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts_ntz)


def coerce_utc(column: str, data_type: T.DataType) -> Column:
    """Coerce one column of the given type to a UTC ``TIMESTAMP_NTZ``."""
    col = F.col(column)
    if isinstance(data_type, T.TimestampNTZType):
        return col
    if isinstance(data_type, T.TimestampType):
        return instant_to_utc(col)
    if isinstance(data_type, T.DateType):
        return col.cast("timestamp_ntz")
    if isinstance(data_type, T.StringType):
        return parse_utc_text(col)
    if isinstance(data_type, T.NullType):
        return F.lit(None).cast("timestamp_ntz")
    raise TypeError(
        f"column {column!r} of type {data_type.simpleString()} cannot be read as a timestamp")


def coerce_columns(df: DataFrame, columns, formats=()) -> DataFrame:
    """Coerce the listed columns in place; listed columns that are absent are skipped.

    ``formats`` holds (column, form) pairs that text columns accept besides the usual forms.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    if not present:
        return df
    return df.withColumns({c: F.coalesce(coerce_utc(c, types[c]), *[
        parse_declared(F.col(c), form) for name, form in formats
        if name == c and isinstance(types[c], T.StringType)]) for c in present})
