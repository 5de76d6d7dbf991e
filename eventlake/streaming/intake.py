"""Stateless streams for incoming data: ingestion, quarantine and enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from eventlake import schemas
from eventlake.operators.attributes import ENRICHED_COLUMNS, enrich
from eventlake.operators.codec import decode_events
from eventlake.operators.frames import with_event_date
from eventlake.operators.quality import quarantine_reason
from eventlake.operators.revenue import with_amount_usd, with_campaign_channel
from eventlake.operators.validation import (
    encode_accepted_requests,
    rejected_requests,
    normalize_requests,
)
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.tables import LakeTable
from eventlake.streaming.runner import Output


def ingestion_outputs(requests: DataFrame, log: MessageLog, lake: Lake) -> list[Output]:
    """Publish a stream's valid requests to the log, and store rejected ones with their reasons."""
    normalized = normalize_requests(requests)
    return [
        Output(
            lake, "published", log.publish_stream(encode_accepted_requests(normalized))
        ),
        Output(
            lake,
            "rejected",
            lake.rejected_requests.append_stream(rejected_requests(normalized)),
        ),
    ]


def open_valid_events(lake: Lake) -> LakeTable:
    """Open the table of complete events whose message key matches their user ID."""
    return lake.table("bronze/valid_events", schemas.BRONZE_SCHEMA)


def open_quarantine(lake: Lake) -> LakeTable:
    """Open the table of invalid messages, each with its raw bytes and a quarantine reason."""
    return lake.table(
        "rejected/messages", f"{schemas.MESSAGE_SCHEMA}, reason STRING", partition_by=()
    )


def valid_events_output(log: MessageLog, lake: Lake) -> Output:
    """Write the decoded events of all messages that are not quarantined."""
    valid_df = with_event_date(
        decode_events(log.read_stream()).filter(quarantine_reason().isNull())
    )
    return Output(lake, "valid_events", open_valid_events(lake).append_stream(valid_df))


def quarantine_output(log: MessageLog, lake: Lake) -> Output:
    """Quarantine invalid messages with their raw payload, since bronze stores them as nulls."""
    decoded_df = decode_events(log.read_stream(), schemas.SCALAR_FIELDS)
    invalid_df = decoded_df.withColumn("reason", quarantine_reason()).filter(
        isnotnull("reason")
    )
    return Output(lake, "quarantine", open_quarantine(lake).append_stream(invalid_df))


def open_enriched_events(lake: Lake) -> LakeTable:
    """Open the table of events with derived attributes and their log partition and offset."""
    event_ddl = f"log_partition BIGINT, log_offset BIGINT, {schemas.BRONZE_SCHEMA}, {ENRICHED_COLUMNS}"
    lookup_ddl = "campaign_channel STRING, amount_usd DOUBLE"
    return lake.table("bronze/enriched_events", f"{event_ddl}, {lookup_ddl}")


def enrichment_output(log: MessageLog, lake: Lake) -> Output:
    """Write one row per message, with typed and normalised attributes alongside the raw fields.

    Campaign channels and USD amounts come from the lake's lookup tables as of stream startup.
    """
    events = enrich(with_event_date(decode_events(log.read_stream())))
    events = with_campaign_channel(events, lake.campaigns.read())
    events = with_amount_usd(events, lake.exchange_rates.read())
    return Output(
        lake, "enriched_events", open_enriched_events(lake).append_stream(events)
    )
