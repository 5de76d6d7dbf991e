"""Date and timestamp parsing. Invalid input returns null instead of raising an error."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from eventlake.functions.times import MINUTE, ntz_to_utc, timestamp_literal, to_micros

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_HOURS_PATTERN = r"[+-](?:[01]\d|2[0-3])"
_AFTER_TIME_LOOKBEHIND = r"(?<!-\d\d)"

# Formats accepted in client requests. Group 1 is the part before the time zone.
STRICT_ISO_PATTERN = rf"\A({_DATE_PATTERN}(?:{_TIME_PATTERN})?)(?:{_AFTER_TIME_LOOKBEHIND}(?:Z|{_OFFSET_HOURS_PATTERN}:[0-5]\d))?\z"
# Log messages may also use a bare year or year-month, a signed five-digit year and short offsets.
LENIENT_ISO_PATTERN = (
    rf"\A((?!0000)(?:\d{{4}}|\+\d{{5}})(?:(?:-\d\d)?\z|-\d\d-\d\d(?:{_TIME_PATTERN})?))"
    rf"(?:{_AFTER_TIME_LOOKBEHIND}(?:Z|{_OFFSET_HOURS_PATTERN}(?::?[0-5]\d)?))?\z"
)

# Request epoch values of greater magnitude are milliseconds; as seconds they would be past 2603.
MAX_EPOCH_SECONDS = 20_000_000_000
# About +/-285,000 years: the timestamp range, minus some headroom for window arithmetic.
_MAX_TIMESTAMP_SECONDS = 9 * 10**12
# Applied in order to convert basic and abbreviated ISO 8601 formats to the extended format.
_EXTENDED_ISO_REPLACEMENTS = (
    (r"\A(\d{4})(\d\d)(\d\d)(?=T|\z)", "$1-$2-$3"),
    (r"T(\d\d)(\d\d)(\d\d)(?![\d:])", "T$1:$2:$3"),
    (r"T(\d\d)(\d\d)(?![\d:])", "T$1:$2"),
    (r"T(\d\d)(?![\d:])", "T$1:00"),
    (",", "."),
)


def parse_date(text: Column) -> Column:
    """Parse a date in the exact format `YYYY-MM-DD`."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in the exact format `YYYY-MM-DD HH:MM:SS`."""
    matches_format = text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z")
    return when(matches_format, ntz_to_utc(text.try_cast("timestamp_ntz")))


def parse_iso(text: Column, pattern: str = STRICT_ISO_PATTERN) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC and truncating to microseconds.

    The offset is applied manually because Spark's cast rejects one after `HH:MM` or over 18 hours.
    """
    local_text = regexp_extract(text, pattern, 1)
    local_micros = unix_micros(ntz_to_utc(local_text.try_cast("timestamp_ntz")))
    offset_minutes = when(text.endswith("Z"), 0).otherwise(_parse_offset_minutes(text))
    return timestamp_micros(local_micros - offset_minutes * to_micros(MINUTE))


def to_extended_iso(text: Column) -> Column:
    """Convert forms like `20250401T100000Z`, `2025-04-01T10` or decimal commas to extended ISO."""
    normalized = text
    for pattern, replacement in _EXTENDED_ISO_REPLACEMENTS:
        normalized = regexp_replace(normalized, pattern, replacement)
    is_extended = (substring(text, 14, 1) == ":") & ~text.contains(",")
    return when(is_extended, text).otherwise(normalized)


def _parse_offset_minutes(text: Column) -> Column:
    offset_text = regexp_extract(text, r"[T ][\d:.]+([+-][\d:]+)\z", 1)
    signed_hhmm = rpad(replace(offset_text, lit(":")), 5, "0").try_cast("long")
    return (signed_hhmm / 100).cast("long") * 60 + signed_hhmm % 100


def parse_epoch_seconds(text: Column) -> Column:
    """Parse an integer as epoch seconds, without inferring the unit from its magnitude."""
    seconds = text.try_cast("long")
    in_range = seconds.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS)
    return timestamp_seconds(when(in_range, seconds))


def parse_epoch_number(text: Column) -> Column:
    """Parse epoch seconds or milliseconds as a decimal to avoid floating-point precision loss."""
    return text.try_cast("DECIMAL(38, 22)")


def is_epoch_millis(epoch: Column) -> Column:
    """Return whether an epoch value's magnitude is too large to be interpreted as seconds."""
    return F.abs(epoch) > lit(MAX_EPOCH_SECONDS).cast("DECIMAL(38, 22)")


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, rounded to the nearest microsecond."""
    from_millis = epoch.cast("DECIMAL(20, 3)") * 1_000
    from_seconds = epoch.cast("DECIMAL(23, 6)") * 1_000_000
    micros = when(is_epoch_millis(epoch), from_millis).otherwise(from_seconds)
    return timestamp_micros(micros.try_cast("long"))


def has_four_digit_year(ts: Column) -> Column:
    """Return whether a timestamp falls in the years 1 to 9999."""
    return ts.between(timestamp_literal(datetime.min), timestamp_literal(datetime.max))
