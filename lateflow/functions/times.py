"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex components of an ISO 8601 timestamp.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division. ``divisor`` must be positive."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket(ts: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length ``interval`` that contains ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(interval))


def time_bucket_start(bucket: Column, interval: timedelta) -> Column:
    """Return the start timestamp for a bucket index; the inverse of :func:`time_bucket`."""
    return F.timestamp_micros(bucket * to_micros(interval))


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Floor ``ts`` to the start of its epoch-aligned bucket of length ``interval``."""
    return time_bucket_start(time_bucket(ts, interval), interval)


def shift_time(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed, possibly negative, duration to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def date_literal(day: date | None) -> Column:
    """Build a date literal. ``lit`` alone fails for years before 1000, which a faulty clock can produce."""
    return F.lit(day and day.isoformat()).cast("date")


def utc_hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR), F.lit(24)).cast("int")


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_NTZ_EPOCH))


def from_utc_ntz(ts_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    seconds = (ts_ntz - F.expr(_NTZ_EPOCH)).cast("decimal(18,6)")
    return F.timestamp_seconds(seconds)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC. Malformed or out-of-range values return null.

    Spark's cast alone is too lenient: it parses ``2025`` as a year and ``10:30`` as a time today.
    """
    trimmed = F.trim(text)
    with_zone = (
        F.when(
            trimmed.rlike(rf"^{_DATE}{_TIME_OF_DAY}\z"), F.concat(trimmed, F.lit("Z"))
        )
        .when(trimmed.rlike(rf"^{_DATE}{_TIME_OF_DAY}{_ZONE}\z"), trimmed)
        .when(trimmed.rlike(rf"^{_DATE}\z"), F.concat(trimmed, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with no zone suffix, and six fractional digits unless all are zero."""
    text = F.replace(to_utc_ntz(ts).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)
