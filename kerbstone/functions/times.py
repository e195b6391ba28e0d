"""UTC time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_LAP_TIME_PATTERN = r"\A\d{1,2}:[0-5]\d\.\d{3}\z"


def utc_now() -> datetime:
    """Return the current UTC time, truncated to milliseconds to match stored timestamps."""
    now = datetime.now(UTC)
    return now - timedelta(microseconds=now.microsecond % 1000)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    return (as_utc(dt) - _EPOCH) // _MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def processing_timestamp() -> Column:
    """Return each row's processing time, unlike ``current_timestamp``, which is fixed per query."""
    return F.expr(
        "timestamp_millis(bigint(java_method('java.lang.System', 'currentTimeMillis')))"
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration. Unlike a day interval, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // _MICROSECOND)


def floor_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC second, minute or hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(unit // SECOND)))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as a ``yyyyMM`` integer, such as 202503."""
    day = utc_date(timestamp)
    return F.year(day) * 100 + F.month(day)


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def parse_lap_time(text: Column) -> Column:
    """Parse a lap time such as ``1:26.572`` to milliseconds. Return null for any other format."""
    minutes = F.substring_index(text, ":", 1).cast("bigint")
    milliseconds = F.translate(F.substring_index(text, ":", -1), ".", "").cast("bigint")
    return F.when(text.rlike(_LAP_TIME_PATTERN), minutes * 60_000 + milliseconds)
