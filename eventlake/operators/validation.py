"""Strict row-level validation of posted events, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    forall,
    from_json,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_values,
    size,
    struct,
    transform_keys,
    transform_values,
    unix_micros,
    when,
    xxhash64,
)

from eventlake.functions import time_parsing
from eventlake.functions.columns import is_non_empty, all_not_null
from eventlake.functions.ids import deterministic_uuid
from eventlake.functions.maps import deduplicate_map_keys
from eventlake.functions.times import HOUR, bucket_start, utc_date
from eventlake.operators.codec import encode_events, json_types
from eventlake.operators.frames import select_with_pushdown_barrier
from eventlake.operators.json_objects import (
    as_string,
    is_string,
    with_marked_json_object,
)
from eventlake.schemas import EVENT_FIELDS, REQUIRED_FIELDS

_TEXT_FIELDS = ("event_id", "event_type", "user_id", "source")
_PLAIN_NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse each `body` into the six event fields and add `problems`, which is empty if it is valid.

    A valid body is a single JSON object with string `user_id`, `event_type` and `source` fields and
    a parseable `event_time`. `event_id` (a string or null) and `metadata` (an object of strings)
    are optional. Values are not coerced to strings, unknown fields are ignored, and duplicate keys
    keep their last value. Each problem gives a `field` and whether it is missing or invalid.
    """
    raw_metadata = deduplicate_map_keys(_raw_field("metadata"))
    attributes = transform_keys(raw_metadata, lambda key, _: as_string(key))
    attributes = transform_values(attributes, lambda _, value: as_string(value))
    # The parser returns null for both absent and null fields; the JSON keys distinguish them.
    any_null = ~all_not_null(
        *(f"_sent.{name}" for name in (*REQUIRED_FIELDS, "metadata"))
    )
    keys = when(any_null & all_not_null("_sent"), json_object_keys("body"))
    parsed = _parse_requests(requests, EVENT_FIELDS).withColumns(
        {"_attributes": attributes, "_keys": keys}
    )
    fields = {name: as_string(_raw_field(name)) for name in _TEXT_FIELDS}
    fields["event_time"] = col("_time")
    fields["metadata"] = col("_attributes")
    return select_with_pushdown_barrier(
        parsed, requests.columns, {**fields, "problems": _validation_problems()}
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, fill in optional fields, and keep `body` only for invalid requests.

    Missing metadata defaults to an empty map. A missing or empty id is replaced by a UUID derived
    from the request, so task and batch retries are idempotent. `id_assigned` flags generated ids.
    """
    has_id = is_non_empty("event_id")
    generated_id = deterministic_uuid(
        col("request_id"), unix_micros("received_at"), xxhash64("body")
    )
    return check_requests(requests).withColumns(
        {
            "id_assigned": ~has_id,
            "event_id": when(has_id, col("event_id")).otherwise(generated_id),
            "metadata": coalesce("metadata", create_map().cast("MAP<STRING, STRING>")),
            "body": when(~is_valid(), col("body")),
        }
    )


def is_valid() -> Column:
    """Return whether a validated request has no problems."""
    return size("problems") == 0


def encode_accepted_requests(normalized_requests: DataFrame) -> DataFrame:
    """Encode valid normalized requests, with headers that trace each event to its request."""
    return encode_events(
        normalized_requests.filter(is_valid()), headers=("request_id", "id_assigned")
    )


def rejected_requests(normalized_requests: DataFrame) -> DataFrame:
    """Return the invalid normalized requests, with their bodies and problems."""
    return normalized_requests.filter(~is_valid()).drop(*EVENT_FIELDS, "id_assigned")


def request_problems(requests: DataFrame) -> DataFrame:
    """Return one row per request and field that failed validation."""
    return check_requests(requests).select("request_id", inline("problems"))


def hourly_acceptance(requests: DataFrame) -> DataFrame:
    """Count requests, rejections and per-field validation failures for each hour."""
    rejected_count = count_if(~is_valid())
    failed_fields = col("problems.field")
    by_hour = check_requests(requests).groupBy(
        bucket_start("received_at", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        count("*").alias("requests"),
        rejected_count.alias("rejected"),
        (rejected_count / count("*")).alias("rejected_share"),
        *(
            count_if(array_contains(failed_fields, field)).alias(f"bad_{field}")
            for field in ("body", *EVENT_FIELDS)
        ),
    )


def posted_times(requests: DataFrame) -> DataFrame:
    """Return the format and parsed timestamp of each request's `event_time`."""
    time_format = (
        when(isnull("_time"), "invalid")
        .when(isnull("_number"), "iso")
        .when(time_parsing.is_epoch_millis(col("_number")), "epoch_millis")
        .otherwise("epoch_seconds")
    )
    parsed = select_with_pushdown_barrier(
        _parse_requests(requests, ["event_time"]),
        ["request_id"],
        {
            "form": when(_raw_field("event_time").isNotNull(), time_format),
            "event_time": col("_time"),
        },
    )
    return parsed.filter(isnotnull("form")).withColumn("date", utc_date("event_time"))


def _raw_field(field: str) -> Column:
    return col("_sent")[field]


def _is_absent(field: str) -> Column:
    return array_contains("_keys", field).eqNullSafe(False)


def _parse_requests(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the marked JSON fields as `_sent`, and parse `_time` from ISO text or the epoch `_number`."""
    raw_time = _raw_field("event_time")
    text = col("_text")
    epoch = col("_number")
    # Fractional JSON numbers were parsed as doubles; reparse as a variant to keep full precision.
    full_precision = from_json("body", "event_time VARIANT").event_time.try_cast(
        "string"
    )
    epoch_text = (
        when(text.isNotNull(), when(text.rlike(_PLAIN_NUMBER_PATTERN), text))
        .when(raw_time.rlike(r"\A-?\d+\z"), raw_time)
        .when(raw_time.rlike(r"\A-?\d"), coalesce(full_precision, raw_time))
    )
    parsed_time = when(epoch.isNull(), time_parsing.parse_iso(text)).otherwise(
        time_parsing.epoch_to_timestamp(epoch)
    )
    valid_time = when(time_parsing.has_four_digit_year(col("_time")), col("_time"))
    return (
        with_marked_json_object(requests, "_sent", col("body"), json_types(fields))
        .withColumn("_text", as_string(raw_time))
        .withColumn("_number", time_parsing.parse_epoch_number(epoch_text))
        .withColumn("_time", parsed_time)
        .withColumn("_time", valid_time)
    )


def _validation_problems() -> Column:
    has_only_strings = forall(map_values("_attributes"), isnotnull).eqNullSafe(True)
    checks = {
        "event_id": _raw_field("event_id").isNull() | is_string(_raw_field("event_id")),
        "event_type": is_string(_raw_field("event_type")),
        "user_id": is_string(_raw_field("user_id")),
        "source": is_string(_raw_field("source")),
        "event_time": isnotnull("_time"),
        "metadata": has_only_strings | _is_absent("metadata"),
    }

    def build_problem(field: str) -> Column:
        kind = lit("invalid")
        if field in REQUIRED_FIELDS:
            kind = when(_is_absent(field), "missing").otherwise(kind)
        return struct(lit(field).alias("field"), kind.alias("problem"))

    problems = array_compact(
        array(*(when(~check, build_problem(name)) for name, check in checks.items()))
    )
    return when(isnull("_sent"), array(build_problem("body"))).otherwise(problems)
