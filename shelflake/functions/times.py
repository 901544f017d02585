"""Date and time functions that use UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def utc_timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO 8601 date or datetime string. Assumes UTC if there is no offset."""
    timestamp = datetime.fromisoformat(text)
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_date(instant), "month")


def batch_id(started_at: Column) -> Column:
    """Format a crawler run's start time as a batch id, such as 20260501T093005Z."""
    without_fraction = F.substring_index(_to_utc_ntz(started_at).cast("string"), ".", 1)
    return F.concat(F.translate(without_fraction, " -:", "T"), F.lit("Z"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime to a timestamp, or null if invalid. Assumes UTC if there is no offset."""
    with_seconds = F.regexp_replace(text, r"(T[0-9]{2}:[0-9]{2})(?=[Z+-]|\z)", "$1:00")
    return (
        F.when(with_seconds.rlike(rf"{_DATE}{_TIME}{_OFFSET}\z"), with_seconds)
        .when(
            with_seconds.rlike(rf"{_DATE}{_TIME}\z"), F.concat(with_seconds, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def _to_utc_ntz(instant: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
