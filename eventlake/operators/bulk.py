"""Build requests for the search index's bulk API and parse its responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    col,
    concat_ws,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from eventlake.functions.ids import hash_columns
from eventlake.functions.times import format_utc_timestamp
from eventlake.operators.frames import select_with_pushdown_barrier
from eventlake.operators.joins import salted_lookup
from eventlake.operators.json_objects import with_json_object
from eventlake.sources.workspace import materialize

DEFAULT_INDEX = "user_metrics_silver"
DOCUMENT_SCHEMA = "event_type STRING, event_count BIGINT, date STRING, window_start STRING, window_end STRING"

_MIN_FAILURE_STATUS = 300
_RESPONSE_ITEM_SCHEMA = "STRUCT<index: STRUCT<status: STRING, error: STRING>>"


def build_bulk_entries(
    counts: DataFrame, index: str = DEFAULT_INDEX, keyed: bool = False
) -> DataFrame:
    """Serialize each count as an `entry`: an action line and a document line, newline-separated.

    Without `keyed`, every entry is indexed as a new document. With it, the document id is derived
    from the window and event type, so revised or resent entries are upserted.
    """
    action_metadata = [lit(index).alias("_index")]
    if keyed:
        action_metadata.append(
            hash_columns(unix_micros("window_start"), col("event_type")).alias("_id")
        )
    action = to_json(struct(struct(*action_metadata).alias("index")))
    fields = struct(
        "event_type",
        "event_count",
        col("date").cast("string").alias("date"),
        format_utc_timestamp("window_start").alias("window_start"),
        format_utc_timestamp("window_end").alias("window_end"),
    )
    document = to_json(fields, {"ignoreNullFields": "false"})
    return counts.select(concat_ws("\n", action, document).alias("entry"))


def with_outcome(calls: DataFrame) -> DataFrame:
    """Classify each bulk call by its `http_status` and `body`.

    The `outcome` is refused (no response or an error status), unreadable (no items array), partial
    (an item failed despite a success status) or stored. The response's `errors` flag is not
    trusted. Parseable responses also get `items`, `failed_items` and the `first_error` type.
    """
    is_accepted = (col("http_status") < _MIN_FAILURE_STATUS).eqNullSafe(True)
    # If item schemas differ, parse each item separately so a malformed one does not hide the rest.
    raw_items = from_json("body", "items ARRAY<STRING>")["items"]
    fallback_items = transform(
        raw_items, lambda raw_item: from_json(raw_item, _RESPONSE_ITEM_SCHEMA)
    )
    response = col("_reply")
    parsed = (
        with_json_object(
            calls,
            "_reply",
            when(is_accepted, col("body")),
            {"items": f"ARRAY<{_RESPONSE_ITEM_SCHEMA}>"},
        )
        .withColumn(
            "_items",
            when(response.exact, response["items"]).when(
                ~response.exact, fallback_items
            ),
        )
        .withColumn("_failed", F.filter("_items", _has_failed))
    )
    outcome = (
        when(~is_accepted, "refused")
        .when(isnull("_items"), "unreadable")
        .when(array_size("_failed") > 0, "partial")
        .otherwise("stored")
    )
    outcome_columns = {
        "outcome": outcome,
        "items": array_size("_items").cast("long"),
        "failed_items": array_size("_failed").cast("long"),
        "first_error": from_json(get("_failed", 0)["index"].error, "type STRING").type,
    }
    return select_with_pushdown_barrier(parsed, calls.columns, outcome_columns)


def audit_calls(calls: DataFrame) -> DataFrame:
    """Classify every call, and set `resend` if no call fully stored its batch."""
    outcome_columns = ("outcome", "items", "failed_items", "first_error")
    classified = materialize(
        with_outcome(calls).select("call_id", "batch_id", *outcome_columns)
    )
    never_stored = bool_and(col("outcome") != "stored").alias("resend")
    batches = classified.groupBy("batch_id").agg(never_stored)
    return salted_lookup(classified, batches, ["batch_id"], spread_by=["call_id"])


def _has_failed(item: Column) -> Column:
    return item["index"].status.try_cast("double") >= _MIN_FAILURE_STATUS
