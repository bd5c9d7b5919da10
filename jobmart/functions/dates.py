"""ISO-8601 parsing with the strict rules used for publication dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally T HH:mm, optional :ss with 1-9 fraction digits, and an
# optional zone Z or +-HH:mm. Nothing else is accepted: no compact forms, no
# surrounding spaces, no day-first dates.
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:T(\d{2}:\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def _group(text: Column, idx: int) -> Column:
    return F.regexp_extract(text, ISO_PATTERN, idx)


def iso_instant(text: Column) -> Column:
    """The instant an ISO-8601 text denotes, or null when it is not valid.

    No zone means UTC and a date alone means midnight UTC. Impossible calendar
    days and times (month 13, November 31, 24:00) give null.
    """
    hhmm = _group(text, 2)
    secs = _group(text, 3)
    zone = _group(text, 5)
    canonical = F.concat(
        _group(text, 1),
        F.lit("T"),
        F.when(hhmm == "", F.lit("00:00")).otherwise(hhmm),
        F.lit(":"),
        F.when(secs == "", F.lit("00")).otherwise(secs),
        _group(text, 4),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(text.rlike(ISO_PATTERN), canonical.try_cast("timestamp"))


def iso_calendar_date(text: Column) -> Column:
    """The date written in the first 10 characters of a valid ISO-8601 text.

    The date is taken as written; its zone does not shift it.
    """
    return F.when(iso_instant(text).isNotNull(), F.substring(text, 1, 10).try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC (the library runs with a UTC clock)."""
    return F.to_date(ts)
