"""Time handling that does not depend on the session time zone.

``event_time`` (epoch milliseconds) is the only clock the detectors use.
The ``timestamp`` text is kept as written; it is parsed only for storage and
for the night-time term of the risk score, which reads the hour as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a zone: a UTC offset or Z, optional fraction.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def parse_iso(text: Column) -> Column:
    """ISO-8601 text with an offset to a UTC instant; null if it does not parse."""
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(text, F.lit(ISO_FORMAT)))


def written_hour(text: Column) -> Column:
    """Hour of day as written in a valid ISO timestamp (local to its offset)."""
    return F.when(parse_iso(text).isNotNull(), F.substring(text, 12, 2).cast("int"))


def millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (truncating)."""
    return F.unix_millis(ts)


def from_millis(ms: Column) -> Column:
    """Timestamp of epoch milliseconds."""
    return F.timestamp_millis(ms)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_millis(F.unix_millis(ts))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day of a timestamp."""
    return (F.pmod(F.unix_millis(ts), F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def bucket_start(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned, half-open bucket ``[k*w, (k+1)*w)`` holding ``ms``."""
    return (ms - F.pmod(ms, F.lit(width_ms))).cast("long")
