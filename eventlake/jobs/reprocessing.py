"""Jobs that derive and repair lake tables from raw data. All jobs are safe to rerun."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlake import schemas
from eventlake.functions.columns import is_non_empty
from eventlake.operators.codec import decode_events
from eventlake.operators.estimates import daily_sketches
from eventlake.operators.frames import with_event_date
from eventlake.operators.quality import deduplicate_by_event_id, classify_merge_actions
from eventlake.operators.windows import to_silver, count_per_window, roll_up
from eventlake.sources.lake import Lake
from eventlake.sources.tables import LakeTable
from eventlake.sources.workspace import materialize, scratch_table


def backfill(
    bronze_df: DataFrame, silver_table: LakeTable, start_date: date, end_date: date
) -> None:
    """Recompute silver counts for an inclusive date range from raw events, including late arrivals.

    Only the bronze partitions in the range are read, and only the matching silver partitions are
    overwritten. If a stream writes to the table, windows after its latest one are left to it.
    """
    if start_date > end_date:
        raise ValueError(f"the range from {start_date} through {end_date} is empty")
    counts_df = count_per_window(
        bronze_df.filter(col("date").between(start_date, end_date))
    )
    if silver_table.commits.settle().progress:
        existing_df = silver_table.read().filter(col("date") >= start_date)
        counts_df = counts_df.filter(
            col("window_start") <= existing_df.agg(F.max("window.start")).scalar()
        )
    with scratch_table(to_silver(counts_df)) as staged_df:
        silver_table.replace_dates(staged_df, (start_date, end_date))


def merge_messages(
    messages_df: DataFrame, lake: Lake, keep: Sequence[str] = ()
) -> DataFrame:
    """Insert log events missing from bronze and return the merge action for each message.

    Events are matched by id, and messages without one are quarantined with their payload. Existing
    rows are never updated. A stream would ingest the inserted events again, so after any insert it
    refuses to start until the lake has been recovered.

    `keep` lists additional columns of the decoded messages to return. `key` and `value` are
    populated only for messages without an id.
    """
    position_cols = list(schemas.LOG_POSITION)
    is_missing_id = ~is_non_empty("event_id")
    decoded_df = decode_events(
        messages_df.select(*position_cols, "appended_at", "key", "value")
    )
    payload_cols = {name: when(is_missing_id, col(name)) for name in ("key", "value")}
    events_df = materialize(decoded_df.withColumns(payload_cols))
    lake.bronze.commits.settle()
    # Materialize the actions before writing to bronze, since they depend on its current contents.
    actions_df = materialize(classify_merge_actions(events_df, lake.bronze.read()))
    if not (inserts_df := actions_df.filter(col("action") == "inserted")).isEmpty():
        lake.bronze.commits.lock()
        lake.bronze.append(with_event_date(inserts_df))
    # Unlike a check on the id's length, this filter is pushed down to Parquet to skip other files.
    quarantine_table = open_unidentified_messages(lake)
    missing_id_df = actions_df.filter(col("action") == "no_id")
    quarantine_table.append(
        missing_id_df.join(quarantine_table.read(), position_cols, "left_anti")
    )
    return actions_df.select(*position_cols, "event_id", "action", "bronze_rows", *keep)


def open_unidentified_messages(lake: Lake) -> LakeTable:
    """Open the quarantine table for messages that have no event id to merge on."""
    return lake.table(
        "rejected/unidentified_messages", schemas.MESSAGE_SCHEMA, partition_by=()
    )


def write_deduplicated_events(bronze_df: DataFrame, path: str) -> LakeTable:
    """Write a new table with one row per event id, its number of copies and a conflict flag."""
    schema = f"{schemas.BRONZE_SCHEMA}, copies BIGINT, conflicting BOOLEAN"
    table = LakeTable(bronze_df.sparkSession, path, schema)
    table.create(deduplicate_by_event_id(bronze_df))
    return table


def write_rollups(silver_df: DataFrame, lake: Lake) -> LakeTable:
    """Rebuild the hourly, daily and weekly rollups from all of silver, partitioned by grain."""
    schema = (
        "grain STRING, bucket_start TIMESTAMP, event_type STRING, events BIGINT, "
        "active_minutes BIGINT, peak_count BIGINT, peak_minute TIMESTAMP"
    )
    table = lake.table("gold/rollups", schema, partition_by=("grain",))
    table.replace_partitions(roll_up(silver_df))
    return table


def write_user_sketches(bronze_df: DataFrame, lake: Lake) -> LakeTable:
    """Overwrite the user sketch for each date in `bronze_df`, leaving other dates unchanged."""
    table = lake.table(
        "gold/daily_user_sketches", "date DATE, events BIGINT, users BINARY"
    )
    table.replace_partitions(daily_sketches(bronze_df))
    return table
