"""Additional sinks for the running counts: an upserted table and a search index."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from eventlake import schemas
from eventlake.functions.lateness import ALLOWED_LATENESS
from eventlake.functions.times import utc_hour
from eventlake.operators.bulk import DEFAULT_INDEX, build_bulk_entries, with_outcome
from eventlake.operators.frames import cached
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.search_index import Sender, post_entries
from eventlake.sources.tables import LakeTable, Sink
from eventlake.streaming.pipeline import running_counts
from eventlake.streaming.runner import Output


class DeliveryError(RuntimeError):
    """Raised when the search index fails to store one or more documents in a batch."""


def upsert_output(
    log: MessageLog, lake: Lake, lateness: timedelta = ALLOWED_LATENESS
) -> Output:
    """Upsert one row per minute and event type. Cumulative counts make replays idempotent."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(
            updates_df.withColumn("hour", utc_hour("window_start"))
        ) as cached_df:
            lake.current_counts.upsert(cached_df, schemas.WINDOW_KEY)

    writer = running_counts(log.read_stream(), lateness).writeStream.outputMode(
        "update"
    )
    sink = Sink(writer.foreachBatch(upsert_batch), lake.current_counts.commits)
    return Output(lake, "current_counts", sink, small_state=True)


def index_output(
    log: MessageLog,
    lake: Lake,
    sender: Sender,
    index: str = DEFAULT_INDEX,
    lateness: timedelta = ALLOWED_LATENESS,
) -> Output:
    """Post updated counts to a search index. After a failure, the next run retries the batch."""

    def index_batch(updates_df: DataFrame, batch_id: int) -> None:
        deliver_counts(updates_df, batch_id, sender, open_index_calls(lake), index)

    writer = running_counts(log.read_stream(), lateness).writeStream.outputMode(
        "update"
    )
    return Output(
        lake, "search_index", Sink(writer.foreachBatch(index_batch)), small_state=True
    )


def open_index_calls(lake: Lake) -> LakeTable:
    """Open the audit table of bulk API calls and their responses."""
    schema = f"{schemas.BULK_RESPONSE_SCHEMA}, documents BIGINT"
    return lake.table("serving/index_calls", schema, partition_by=())


def deliver_counts(
    counts_df: DataFrame,
    batch_id: int,
    sender: Sender,
    audit_table: LakeTable,
    index: str = DEFAULT_INDEX,
) -> None:
    """Post counts from the executors, log every call, and raise `DeliveryError` if any failed.

    Documents are keyed by window and event type, so retries do not create duplicates.
    """
    calls_df = with_outcome(
        post_entries(build_bulk_entries(counts_df, index, keyed=True), sender)
    )
    call_id = xxhash64("sent_at", monotonically_increasing_id())
    calls_df = calls_df.withColumns(
        {"call_id": call_id, "batch_id": lit(batch_id).cast("long")}
    )
    observation = Observation()
    audit_table.append(
        calls_df.observe(
            observation, count_if(col("outcome") != "stored").alias("failed")
        )
    )
    if failed_count := observation.get.get("failed"):
        raise DeliveryError(
            f"{failed_count} bulk calls of batch {batch_id} failed; see {audit_table.path}"
        )
