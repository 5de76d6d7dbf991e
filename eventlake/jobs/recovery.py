"""Recover a lake after its streams have lost their checkpoints."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from eventlake.functions.lateness import ALLOWED_LATENESS, is_late
from eventlake.functions.times import timestamp_literal, shift_timestamp
from eventlake.jobs.reprocessing import merge_messages
from eventlake.operators.codec import decode_timestamped_events
from eventlake.operators.serving import find_repairs_from_silver
from eventlake.operators.windows import to_silver, count_per_window
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.workspace import scratch_table
from eventlake.streaming.progress import Checkpoint

_DECODED_COLUMNS = ("event_time", "readable", "value")


def recover(
    log: MessageLog,
    lake: Lake,
    before: datetime,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Backfill the live tables from the log so the three main streams can resume.

    Messages appended earlier than `before` are merged into bronze by event id. Silver and the
    serving store are recomputed from all of bronze, including late events. The streams then get new
    checkpoints that skip those messages and carry over the counts of open one-minute windows.

    The streams must be stopped, and `before` must be later than every message they have read.
    They cannot start until recovery completes, and it is safe to rerun.
    Returns the merge action for each message.
    """
    commits_by_checkpoint = {
        Checkpoint(lake, "bronze"): lake.bronze.commits,
        Checkpoint(lake, "silver"): lake.silver.commits,
        Checkpoint(lake, "running_counts"): lake.running_counts.revisions.commits,
    }
    for checkpoint, commits in commits_by_checkpoint.items():
        checkpoint.retire()
        commits.lock()

    messages = log.read().filter(col("appended_at") < timestamp_literal(before))
    merged = merge_messages(messages, lake, keep=_DECODED_COLUMNS)
    cutoffs = timestamp_literal(before), shift_timestamp(F.max("event_time"), -lateness)
    appended_before, watermark = (
        _extract_event_times(merged).agg(*map(unix_micros, cutoffs)).first()
    )
    is_closed = is_late("window_start", timestamp_micros(lit(watermark))).eqNullSafe(
        True
    )
    with scratch_table(count_per_window(lake.bronze.read())) as counts:
        lake.silver.replace_dates(to_silver(counts.filter(is_closed)))
        serving_store = lake.running_counts
        serving_store.upsert(
            find_repairs_from_silver(serving_store.read(), to_silver(counts))
        )
        with scratch_table(counts.filter(~is_closed)) as open_windows:
            for checkpoint, commits in commits_by_checkpoint.items():
                checkpoint.start_over(commits, appended_before, watermark, open_windows)
    return merged.drop(*_DECODED_COLUMNS)


def _extract_event_times(merged: DataFrame) -> DataFrame:
    """Return the event times of merged messages, reparsing only the unreadable ones.

    A field that exceeds the parser's size limit makes the whole message unreadable. The aggregation
    streams skip such fields, so the message's event time still advances their watermark.
    """
    unreadable = merged.filter(~col("readable")).select("value")
    return merged.select("event_time").union(
        decode_timestamped_events(unreadable).select("event_time")
    )
