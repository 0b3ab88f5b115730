"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: yyyy-MM-ddTHH:mm:ss, optional fraction, optional zone Z or +hh:mm.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
ISO_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date-time to a timestamp; a value without zone is UTC.

    Anything else (null, empty, ``not-a-time``, an impossible date) gives null
    and never fails the job.
    """
    s = _col(text)
    with_zone = F.when(s.rlike(ISO_ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_DATETIME), F.try_to_timestamp(with_zone))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) in UTC, whatever the session time zone."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_wallclock(ts: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp as a zone-less timestamp, so that
    formatting gives UTC in any session time zone. Counted from the epoch, since
    local time names one hour a year twice where clocks change."""
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds.cast("decimal(18,6)"))


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC with a datetime pattern."""
    return F.date_format(utc_wallclock(ts), pattern)


def iso_utc(ts: Column | str) -> Column:
    """ISO 8601 text with microseconds and an explicit ``+00:00`` offset."""
    return F.concat(format_utc(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def last_update_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss UTC`` (seconds truncated), or ``-`` for null."""
    return F.coalesce(F.concat(format_utc(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")), F.lit("-"))
