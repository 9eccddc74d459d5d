"""Column expressions that render stored and printed text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fraction_digits(ts: Column) -> Column:
    micros = F.date_format(ts, "SSSSSS")
    return (F.when(micros == "000000", F.lit(""))
            .when(F.substring(micros, 4, 3) == "000", F.concat(F.lit("."), F.substring(micros, 1, 3)))
            .otherwise(F.concat(F.lit("."), micros)))


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, a 3- or 6-digit fraction only when non-zero, then ``Z``."""
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_digits(ts), F.lit("Z")))


def iso_local_text(ts: Column) -> Column:
    """The shortest ISO local form: seconds only when seconds or fraction are non-zero.

    This is how a local date-time prints as text: ``2026-03-02T10:00``,
    ``2026-03-02T10:00:05`` or ``2026-03-02T10:00:05.250``.
    """
    whole_minute = (F.date_format(ts, "ss") == "00") & (F.date_format(ts, "SSSSSS") == "000000")
    return F.when(ts.isNotNull(), F.when(
        whole_minute, F.date_format(ts, "yyyy-MM-dd'T'HH:mm")
    ).otherwise(F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_digits(ts))))


def decimal3(x: Column) -> Column:
    """A double with exactly three decimals, halves rounded up (0.0625 gives 0.063).

    Spark's ``format_string`` rounds the shortest decimal form of the double
    half-up, which is the rule the printed reports follow.
    """
    return F.format_string("%.3f", x)


def bracket_list(values: Column) -> Column:
    """``[1, 2, 3]`` from an array of integers."""
    return F.concat(F.lit("["), F.array_join(values.cast("array<string>"), ", "), F.lit("]"))
