"""UTC calendar expressions that do not depend on the session time zone.

Day, month and hour buckets are computed from epoch microseconds, so a job
gives the same buckets whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def epoch_seconds_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))


def iso_instant(text: Column) -> Column:
    """Read ISO-8601 text as an instant.

    A trailing 'Z' or a numeric offset is honoured; text without an offset
    is UTC, and a date alone is midnight UTC.  Unparsable text gives null.
    """
    trimmed = F.trim(text)
    with_zone = F.when(trimmed.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    normalised = F.regexp_replace(F.regexp_replace(with_zone, r"Z$", "+00:00"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.coalesce(
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mmXXX")),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-ddXXX")),
    )
