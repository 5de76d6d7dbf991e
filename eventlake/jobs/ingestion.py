"""Ingest events from HTTP requests, the lake or an external table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.types import TimestampNTZType

from eventlake.functions.columns import all_not_null
from eventlake.functions.times import ntz_to_utc
from eventlake.operators.codec import decode_events, encode_events, get_header
from eventlake.operators.frames import with_event_date
from eventlake.operators.json_objects import (
    TEXT_MAP,
    unescape_map_numbers,
    escape_numbers,
    with_json_object,
)
from eventlake.operators.validation import (
    encode_accepted_requests,
    is_valid,
    rejected_requests,
    normalize_requests,
)
from eventlake.operators.windows import to_silver, count_per_window
from eventlake.schemas import EVENT_FIELDS, REQUIRED_FIELDS
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.tables import LakeTable
from eventlake.sources.workspace import scratch_table

# HTTP response status codes.
STATUS_ACCEPTED = 201
STATUS_REJECTED = 422


def ingest(requests: DataFrame, log: MessageLog, rejects: LakeTable) -> None:
    """Publish valid requests as messages keyed by user, and store rejects with their reasons.

    Each request is parsed once into a scratch table partitioned by status, with no shuffle.
    Re-ingesting the same requests republishes them with the same ids.
    """
    status = when(is_valid(), STATUS_ACCEPTED).otherwise(STATUS_REJECTED)
    with scratch_table(
        normalize_requests(requests).withColumn("status", status), ["status"]
    ) as staged:
        log.publish(
            encode_accepted_requests(staged.filter(col("status") == STATUS_ACCEPTED))
        )
        rejects.append(
            rejected_requests(staged.filter(col("status") == STATUS_REJECTED))
        )


def get_request_statuses(log: MessageLog, rejects: LakeTable) -> DataFrame:
    """Read each request's `status` and its event or `problems` from the log and rejects table."""
    published = decode_events(log.read()).select(
        get_header("request_id").cast("long").alias("request_id"),
        lit(STATUS_ACCEPTED).alias("status"),
        col("key").cast("string").alias("message_key"),
        get_header("id_assigned").cast("boolean").alias("id_assigned"),
        *EVENT_FIELDS,
    )
    rejected = rejects.read().select(
        "request_id", lit(STATUS_REJECTED).alias("status"), "problems"
    )
    return published.unionByName(rejected, allowMissingColumns=True)


def republish(bronze: DataFrame, log: MessageLog) -> None:
    """Republish events with all required fields, unchanged, so consumers can reprocess history."""
    log.publish(encode_events(bronze.filter(all_not_null(*REQUIRED_FIELDS))))


def import_events(df: DataFrame, lake: Lake) -> None:
    """Populate a new lake's bronze and silver tables from a typed event table.

    The input has `event_id` and `user_id` of any type, `event_type`, the timestamp `ts` (treated as
    UTC if it has no time zone) and `props`, a JSON object string.
    """
    is_ntz = isinstance(df.schema["ts"].dataType, TimestampNTZType)
    entries = from_json(
        when(all_not_null("_object"), escape_numbers(col("props"))), TEXT_MAP
    )
    parsed = with_json_object(df, "_object", col("props"), {}).withColumn(
        "_entries", entries
    )
    events = parsed.select(
        col("event_id").cast("string").alias("event_id"),
        "event_type",
        col("user_id").cast("string").alias("user_id"),
        lit(None).cast("string").alias("source"),
        (ntz_to_utc("ts") if is_ntz else col("ts")).alias("event_time"),
        unescape_map_numbers(col("_entries")).alias("metadata"),
    )
    lake.bronze.create(with_event_date(events))
    lake.silver.create(to_silver(count_per_window(lake.bronze.read())))
