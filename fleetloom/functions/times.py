"""Epoch, timestamp and date helpers. All use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

# Default reporting date, since jobs never read the wall clock.
DEFAULT_AS_OF = date(2025, 7, 1)
DEFAULT_CLOCK = datetime.combine(DEFAULT_AS_OF, datetime.min.time(), UTC)

# Sources send sentinel values such as year 1, and epochs in the wrong unit. Only epochs in the
# years 1678 to 2261 are considered valid.
MIN_EPOCH_SECONDS = int(datetime(1678, 1, 1, tzinfo=UTC).timestamp())
MAX_EPOCH_SECONDS = int(datetime(2262, 1, 1, tzinfo=UTC).timestamp()) - 1
MIN_EPOCH_MILLIS = MIN_EPOCH_SECONDS * 1000
MAX_EPOCH_MILLIS = MAX_EPOCH_SECONDS * 1000 + 999

MILLIS_PER_MINUTE = 60_000
MILLIS_PER_DAY = 86_400_000

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(time: datetime) -> datetime:
    """Convert ``time`` to UTC. A naive datetime is assumed to be in UTC already."""
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def epoch_second(time: datetime) -> int:
    """Convert ``time`` to whole seconds since the Unix epoch."""
    return int(to_utc(time).replace(microsecond=0).timestamp())


def from_epoch_seconds(epoch: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    is_valid = epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(is_valid, epoch))


def from_epoch_millis(epoch: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    is_valid = epoch.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return timestamp_millis(when(is_valid, epoch))


def floor_timestamp(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval`` since the Unix epoch."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_millis(start: Column | str, end: Column | str) -> Column:
    """Return the duration in milliseconds, or null if ``end`` is before ``start``."""
    duration_millis = unix_millis(end) - unix_millis(start)
    return when(duration_millis >= 0, duration_millis)


def to_utc_ntz(time: Column | str) -> Column:
    """Convert ``time`` to a TIMESTAMP_NTZ in UTC, truncated to the second."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(time), epoch)


def format_utc_timestamp(time: Column | str) -> Column:
    """Format ``time`` as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return to_utc_ntz(time).cast("string")


def to_utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def iso_date(text: Column) -> Column:
    """Parse a strict 'yyyy-MM-dd' date string, or return null if it is invalid."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text).try_cast("date")


def spoken_date(day: Column) -> Column:
    """Format a date in long form with an ordinal suffix, e.g. 'March 21st, 2025'."""
    day_of_month = dayofmonth(day)
    suffix = (
        when(day_of_month.isin(1, 21, 31), "st")
        .when(day_of_month.isin(2, 22), "nd")
        .when(day_of_month.isin(3, 23), "rd")
        .otherwise("th")
    )
    return concat(date_format(day, "MMMM d"), suffix, date_format(day, ", y"))


def bucket_planning_horizon(days_left: Column) -> Column:
    """Bucket the days left until an upcoming deadline into a planning horizon."""
    return (
        when(days_left.isNull(), "unknown")
        .when(days_left <= 90, "within_90_days")
        .when(days_left <= 365, "within_365_days")
        .otherwise("later")
    )
