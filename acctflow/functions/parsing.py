"""Column expressions that decode raw message fields.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed 32-bit integer written as an optional sign and ASCII digits only. The
# patterns end in \z: $ would also match before a line feed at the end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# ISO local date-time with minutes, optional seconds and a 1-9 digit fraction,
# followed by Z or a numeric offset. Group 1 is the date-time, group 3 the
# seconds, group 4 the fraction and group 5 the offset.
_DATE_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:([0-9]{2})(\.[0-9]{1,9})?)?)"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"
LOCAL_TIME_PATTERN = "^" + _DATE_TIME + _OFFSET + r"\z"
# Instants may also carry a bracketed region name after the offset, ignored.
INSTANT_PATTERN = "^" + _DATE_TIME + _OFFSET + r"(\[[^\]]*\])?\z"


def split_fields(value: Column) -> Column:
    """Fields of a raw line: trailing commas removed, then split at each comma.

    No trimming and no quote handling. An empty line gives one empty field and a
    line of only commas gives no fields; a null line gives null.
    """
    trimmed = F.rtrim(value, F.lit(","))
    return (F.when(value.isNull(), F.lit(None))
            .when((trimmed == "") & (value != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ",", -1)))


def field(fields: Column, index: int) -> Column:
    """The 1-based field of a split line, null when it is missing."""
    return F.get(fields, index - 1)


def parse_int32(text: Column) -> Column:
    """Strict 32-bit integer: optional sign, ASCII digits, in range; else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_flag(text: Column) -> Column:
    """True exactly when the text is ``true`` in any ASCII letter case."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def _canonical_local(text: Column) -> Column:
    """The written date-time of a text already matching a time pattern, without its
    offset or region, and with ``:00`` seconds added to a minutes-only time.

    Substring arithmetic, not further regular expressions: the offset is either
    ``Z`` or six characters.
    """
    bare = F.substring_index(text, "[", 1)
    n = F.length(bare)
    date_time = F.when(bare.endswith("Z"), bare.substr(F.lit(1), n - 1)).otherwise(
        bare.substr(F.lit(1), n - 6))
    return F.when(F.length(date_time) == 16, F.concat(date_time, F.lit(":00"))).otherwise(date_time)


def _offset(text: Column) -> Column:
    """The offset of a text already matching a time pattern: ``Z`` or ``±hh:mm``."""
    bare = F.substring_index(text, "[", 1)
    return F.when(bare.endswith("Z"), F.lit("Z")).otherwise(F.substring(bare, -6, 6))


def parse_local_time(text: Column) -> Column:
    """Wall-clock time written before a required offset; the offset is dropped.

    Null unless the text is a real calendar date-time in the ISO form; kept to
    the microsecond.
    """
    return F.when(text.rlike(LOCAL_TIME_PATTERN), _canonical_local(text).try_cast("timestamp_ntz"))


def parse_instant(text: Column) -> Column:
    """The instant written, with its offset applied and any region name ignored."""
    return F.when(text.rlike(INSTANT_PATTERN),
                  F.concat(_canonical_local(text), _offset(text)).try_cast("timestamp"))


def local_epoch_micros(local: Column) -> Column:
    """Microseconds from 1970-01-01T00:00:00 to a wall-clock time, read as UTC.

    Computed on the wall-clock value itself, so the session time zone plays no
    part.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            local)


def _whole(micros: Column, unit: int) -> Column:
    """``micros`` in whole units, rounded down, in integer arithmetic: a double can't hold far dates."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def epoch_millis(local: Column) -> Column:
    """Whole milliseconds since 1970-01-01T00:00:00 of a wall-clock time read as UTC."""
    return _whole(local_epoch_micros(local), 1000)


def epoch_seconds(local: Column) -> Column:
    """Whole seconds since 1970-01-01T00:00:00 of a wall-clock time read as UTC."""
    return _whole(local_epoch_micros(local), 1_000_000)
