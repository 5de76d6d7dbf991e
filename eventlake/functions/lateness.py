"""The watermark rule for dropping late events from the per-minute counts."""

from pyspark.sql import Column

from eventlake.functions.columns import ColumnOrName, as_column
from eventlake.functions.times import MINUTE, bucket_start, shift_timestamp

# How far the watermark lags behind the maximum event time that a stream has seen.
ALLOWED_LATENESS = 2 * MINUTE


def is_late(event_time: ColumnOrName, watermark: ColumnOrName) -> Column:
    """Return whether the event's one-minute window ends at or before the watermark."""
    return shift_timestamp(bucket_start(event_time, MINUTE), MINUTE) <= as_column(
        watermark
    )
