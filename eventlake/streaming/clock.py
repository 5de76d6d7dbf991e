"""Shifted event time for streaming watermarks and windows.

Spark's watermark starts at the Unix epoch, so even the first micro-batch would drop events from a
device whose clock was reset to the epoch or earlier. The watermark is therefore set on a copy of
the event time shifted exactly 2,000 years forward. The shift never appears in results, but it does
in Spark's progress reports, which show the correct day and time in the year 4025 for 2025.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import window

from eventlake.functions.columns import ColumnOrName
from eventlake.functions.times import to_micros, shift_timestamp

WATERMARK_COLUMN = "clock"

# Five 400-year cycles of the Gregorian calendar, which is also a whole number of weeks.
_TIME_SHIFT = timedelta(days=5 * 146_097)


def with_shifted_watermark(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Add `WATERMARK_COLUMN` and set the watermark on it. Requires a non-null `event_time`."""
    shifted_df = events.withColumn(WATERMARK_COLUMN, to_shifted_time("event_time"))
    return shifted_df.withWatermark(WATERMARK_COLUMN, format_duration(lateness))


def shifted_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    """Build a grouping `window` over shifted time. Its state is evicted once the window closes."""
    return window(
        WATERMARK_COLUMN, format_duration(duration), format_duration(slide or duration)
    )


def to_shifted_time(event_time: ColumnOrName) -> Column:
    """Convert an event time to shifted time."""
    return shift_timestamp(event_time, _TIME_SHIFT)


def to_event_time(shifted_time: ColumnOrName) -> Column:
    """Convert a shifted time, such as a window bound, back to event time."""
    return shift_timestamp(shifted_time, -_TIME_SHIFT)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{to_micros(duration)} microseconds"
