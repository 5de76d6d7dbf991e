"""Calendar arithmetic and formatting in UTC.

Spark's `to_date`, `date_trunc` and `date_format` depend on the session time zone. These helpers use
epoch arithmetic instead, so partition dates are consistent across clusters.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    struct,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_subtract,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from eventlake.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

GRAINS = {"hour": HOUR, "day": DAY, "week": WEEK}

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# The epoch is a Thursday. Buckets are aligned to the preceding Monday so weeks start on Monday.
_MONDAY_TO_EPOCH = 3 * DAY


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(aware_dt - EPOCH)))


def shift_timestamp(ts: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, which may be negative."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in microseconds, or null on 64-bit overflow."""
    return try_subtract(unix_micros(end), unix_micros(start))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta = SECOND) -> Column:
    """Return `end` minus `start` as a fractional number of units."""
    return micros_between(start, end) / to_micros(unit)


def bucket_start(ts: ColumnOrName, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its minute, hour, day, week or other fixed bucket."""
    micros = unix_micros(ts)
    return timestamp_micros(
        micros - pmod(micros + to_micros(_MONDAY_TO_EPOCH), to_micros(duration))
    )


def grain_buckets(ts: ColumnOrName) -> Column:
    """Return a timestamp's hour, day and week as an array of (grain, bucket_start) structs."""
    return array(
        *(
            struct(
                lit(grain).alias("grain"),
                bucket_start(ts, duration).alias("bucket_start"),
            )
            for grain, duration in GRAINS.items()
        )
    )


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(floor(unix_seconds(ts) / HOUR.total_seconds()), 24).cast("int")


def utc_weekday(ts: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 1 for Monday to 7 for Sunday."""
    return weekday(utc_date(ts)) + 1


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_micros(unix_date(date) * to_micros(DAY))


def ntz_to_utc(ntz_ts: ColumnOrName) -> Column:
    """Interpret a `TIMESTAMP_NTZ` as a UTC timestamp."""
    since_epoch = as_column(ntz_ts) - expr(_NTZ_EPOCH_SQL)
    return timestamp_seconds(since_epoch.cast("DECIMAL(19, 6)"))


def format_utc_timestamp(ts: ColumnOrName, separator: str = " ") -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS` in UTC, dropping fractional seconds."""
    ntz_ts = timestamp_add("SECOND", unix_seconds(ts), expr(_NTZ_EPOCH_SQL))
    text = ntz_ts.cast("string")
    return text if separator == " " else replace(text, lit(" "), lit(separator))


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with six fractional digits unless all are zero."""
    fraction = pmod(unix_micros(ts), to_micros(SECOND))
    digits = concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    return concat(
        format_utc_timestamp(ts, "T"),
        when(fraction > 0, digits).otherwise(""),
        lit("Z"),
    )
