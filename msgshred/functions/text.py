"""Text forms of message values: UTC time stamps, row bodies and cast text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Times are rendered from epoch microseconds, so the result is
the UTC form whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, then '.' and the fraction without trailing zeros."""
    micros = F.unix_micros(ts)
    day_micros = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = F.floor(day_micros / F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"), "0+$", "")
    clock = F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("int"),
        F.pmod(seconds / 60, F.lit(60)).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
    )
    base = F.concat_ws(" ", utc_date(ts).cast("string"), clock)
    return F.when(ts.isNotNull(), F.when(fraction == "", base).otherwise(F.concat(base, F.lit("."), fraction)))


def value_text(value: Column) -> Column:
    """A value as a message body shows it: its string cast, or ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def row_text(*values: Column) -> Column:
    """'[' + the values joined by ',' + ']', unquoted and unescaped; NULL is written null."""
    return F.concat(F.lit("["), F.concat_ws(",", *[value_text(v) for v in values]), F.lit("]"))


def struct_text(*values: Column) -> Column:
    """'{' + the values joined by ', ' + '}', as Spark casts a struct to text; NULL is null."""
    return F.concat(F.lit("{"), F.concat_ws(", ", *[value_text(v) for v in values]), F.lit("}"))
