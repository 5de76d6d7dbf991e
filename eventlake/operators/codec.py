"""Events to log messages and back. Both directions work on batches and streams alike."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_element_at,
    try_validate_utf8,
    when,
)

from eventlake.functions import time_parsing
from eventlake.functions.times import format_iso_timestamp
from eventlake.operators.frames import select_with_pushdown_barrier
from eventlake.operators.json_objects import (
    TEXT,
    TEXT_MAP,
    unescape_numbers,
    unescape_map_numbers,
    escape_numbers,
    with_json_object,
)
from eventlake.schemas import EVENT_FIELDS


def encode_events(events: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Make one message per event: the user id as key and the six fields as UTF-8 JSON.

    Nulls are written out and times keep their microseconds, so decoding gives the event back.
    The columns named in `headers` travel beside the event as text.
    """
    time = format_iso_timestamp("event_time").alias("event_time")
    event = struct("event_id", "user_id", "event_type", "source", time, "metadata")
    entries = (struct(lit(name), col(name).cast("string")) for name in headers)
    return events.select(
        col("user_id").cast("binary").alias("key"),
        to_json(event, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        array(*entries)
        .cast("ARRAY<STRUCT<key: STRING, value: BINARY>>")
        .alias("headers"),
    )


def get_header(name: str) -> Column:
    """Return the text of a message's last header with this name, or null."""
    named = F.filter("headers", lambda entry: entry.key == name)
    return try_element_at(named, lit(-1)).value.cast("string")


def decode_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add event fields to each message, and `readable`: whether `value` is a UTF-8 JSON object.

    Decoding is lenient, because producers can bypass validation and no message may stop a stream.
    An unreadable message gives nulls, and an unreadable field is null by itself. Other JSON values
    in text fields become their JSON text, with numbers spelled as they were sent, and a whole
    number as time counts seconds since 1970.

    Ask only for the `fields` you need: the parser skips the others.
    """
    text = escape_numbers(try_validate_utf8(col("value").cast("string")))
    parsed = with_json_object(messages, "_event", text, json_types(fields))
    values = {name: _decode_field(name) for name in fields}
    if "event_time" in fields:
        parsed = parsed.withColumn(
            "_iso", time_parsing.to_extended_iso(col("_event.event_time"))
        )
    return select_with_pushdown_barrier(
        parsed, messages.columns, {"readable": isnotnull("_event"), **values}
    )


@functools.cache
def _decode_field(name: str) -> Column:
    value = col("_event")[name]
    if name == "metadata":
        return unescape_map_numbers(value)
    return (
        _parse_event_time(unescape_numbers(value))
        if name == "event_time"
        else unescape_numbers(value)
    )


def _parse_event_time(text: Column) -> Column:
    # Digits may have been a number or a string. Only such messages are parsed a second time.
    sent = from_json(col("value").cast("string"), "event_time VARIANT").event_time
    all_digits = ~text.contains(":") & text.rlike(r"\A-?\d+\z")
    is_number = when(all_digits, schema_of_variant(sent) != "STRING")
    iso = time_parsing.parse_iso(col("_iso"), time_parsing.LENIENT_ISO_PATTERN)
    return when(is_number, time_parsing.parse_epoch_seconds(text)).otherwise(iso)


def json_types(fields: Sequence[str]) -> dict[str, str]:
    """Tell the JSON reader how to take event fields: the metadata as a map, all else as text."""
    return {name: TEXT_MAP if name == "metadata" else TEXT for name in fields}


def decode_timestamped_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode `event_time` and some other fields, and keep the messages that have a time."""
    return decode_events(messages, ("event_time", *fields)).filter(
        isnotnull("event_time")
    )
