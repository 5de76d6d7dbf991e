"""Spark DDL schemas for the datasets in the event pipeline."""

SCALAR_FIELDS = ("event_id", "event_type", "user_id", "source", "event_time")
EVENT_FIELDS = (*SCALAR_FIELDS, "metadata")
REQUIRED_FIELDS = ("user_id", "event_type", "source", "event_time")
LOG_POSITION = ("log_partition", "log_offset")
WINDOW_KEY = ("window_start", "event_type")

# The user id shared by all unauthenticated users.
ANONYMOUS_USER_ID = "guest"

REQUEST_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, body STRING"

REJECTED_REQUEST_SCHEMA = (
    f"{REQUEST_SCHEMA}, problems ARRAY<STRUCT<field: STRING, problem: STRING>>"
)

MESSAGE_SCHEMA = "log_partition BIGINT, log_offset BIGINT, appended_at TIMESTAMP, key BINARY, value BINARY"

BRONZE_SCHEMA = (
    "event_id STRING, event_type STRING, user_id STRING, source STRING, event_time TIMESTAMP, "
    "metadata MAP<STRING, STRING>, date DATE"
)

SILVER_SCHEMA = (
    "window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, event_type STRING, event_count BIGINT, "
    "date DATE"
)

SERVING_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, event_type STRING, event_count BIGINT, date DATE"

INDEX_DOCUMENT_SCHEMA = (
    "seq_no BIGINT, event_type STRING, event_count BIGINT, date STRING, window_start STRING, "
    "window_end STRING"
)

LAKE_OBJECT_SCHEMA = "path STRING, last_modified TIMESTAMP, size_bytes BIGINT"

BULK_RESPONSE_SCHEMA = (
    "call_id BIGINT, batch_id BIGINT, sent_at TIMESTAMP, http_status INT, body STRING"
)

CAMPAIGN_SCHEMA = "campaign_id BIGINT, name STRING, channel STRING"

EXCHANGE_RATE_SCHEMA = (
    "rate_id BIGINT, currency STRING, valid_from TIMESTAMP, usd_per_unit DOUBLE"
)
