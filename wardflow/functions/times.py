"""Time expressions evaluated in UTC regardless of the session time zone.

Keys and partition dates are derived from timestamps, so they must not depend on where a job runs.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Regex components of an ISO-8601 timestamp.
_DATE_TO_MINUTE_PATTERN = r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)"
_SECONDS_PATTERN = r"(:\d\d(?:\.\d+)?)"
_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit((aware_dt - EPOCH) // timedelta(microseconds=1)))


def from_micros(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert ``ts`` to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to ``ts``, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(hours).cast("long") * MICROS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days(micros: Column) -> Column:
    """Convert microseconds to whole 24-hour days by integer division, truncating towards zero."""
    return F.call_function("div", micros, F.lit(MICROS_PER_DAY)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def stay_hours(start: Column | str, end: Column | str) -> Column:
    """Return the length of stay in hours, at whole-second precision."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def period_number(ts: str, cutoffs: Sequence[datetime]) -> Column:
    """Return the 1-based period of ``ts``, treating each cutoff as an inclusive upper bound."""
    return sum(
        ((F.col(ts) > timestamp_literal(dt)).cast("int") for dt in cutoffs), F.lit(1)
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Other text yields null.

    A plain cast would use the session time zone when the offset is missing. It would also accept
    a year alone, or a time alone, which it resolves against the current date.
    """

    def extract(group: int, default: str | None) -> Column:
        value = F.regexp_extract(
            text,
            f"^{_DATE_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}?{_OFFSET_PATTERN}?$",
            group,
        )
        return F.coalesce(F.nullif(value, F.lit("")), F.lit(default))

    is_complete = text.rlike(
        f"^{_DATE_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}$"
    )
    normalized = F.concat(extract(1, None), extract(2, ":00"), extract(3, "Z"))
    return F.when(is_complete, text).otherwise(normalized).try_cast("timestamp")
