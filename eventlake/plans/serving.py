"""Serving metrics and maintenance of the underlying search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from eventlake.jobs.serving import (
    export_payloads,
    read_payloads,
    repair_from_silver,
    write_latest_documents,
)
from eventlake.operators import bulk, metrics
from eventlake.operators.serving import (
    get_latest_documents,
    overcount_by_day,
    totals_by_type,
)
from eventlake.operators.windows import with_bounds
from eventlake.sources.extracts import extract_path, read_extract
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import FileLog
from eventlake.sources.workspace import new_scratch_path
from eventlake.streaming.pipeline import changelog_output
from eventlake.streaming.runner import run


def active_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index's "active users" metric: the documents with a positive count."""
    return metrics.active_windows(_read_documents(spark, data_dir))


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total event counts for the top ten event types by document count."""
    return metrics.events_by_type(_read_documents(spark, data_dir))


def activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly histogram of document dates."""
    return metrics.activity_histogram(_read_documents(spark, data_dir))


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index's "event count" metric: the document count, capped at 10,000."""
    return metrics.document_count(_read_documents(spark, data_dir))


def serving_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest document per window and event type to a table and return its rows."""
    table = write_latest_documents(
        _read_documents(spark, data_dir), new_scratch_path(spark, "current")
    )
    return table.read().drop("window_end", "date")


def current_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event totals per type, using only the latest document for each window."""
    return totals_by_type(get_latest_documents(_read_documents(spark, data_dir)))


def current_served_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four serving metrics from documents deduplicated by window and event type."""
    table = write_latest_documents(
        _read_documents(spark, data_dir), new_scratch_path(spark, "current")
    )
    return metrics.served_metrics(table.read())


def current_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly event-time histogram, counting each window once."""
    latest_documents = get_latest_documents(_read_documents(spark, data_dir))
    return metrics.activity_histogram(latest_documents, col("window_start"))


def index_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcount caused by stale and duplicate documents, per day and event type."""
    return overcount_by_day(_read_documents(spark, data_dir))


def rebuild_serving_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest documents into the serving store, repair it from silver and return it."""
    store = Lake.scratch(spark).running_counts
    store.upsert(with_bounds(get_latest_documents(_read_documents(spark, data_dir))))
    return repair_from_silver(read_extract(spark, data_dir, "silver_counts"), store)


def repair_served_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four serving metrics before repair, after repair and after streaming resumes."""
    lake = Lake.scratch(spark)
    store = lake.running_counts

    def get_stage_metrics(stage: str) -> DataFrame:
        return metrics.served_metrics(store.read()).select(
            lit(stage).alias("stage"), "*"
        )

    store.upsert(with_bounds(get_latest_documents(_read_documents(spark, data_dir))))
    damaged_metrics = get_stage_metrics("damaged")
    repair_from_silver(read_extract(spark, data_dir, "silver_counts"), store)
    repaired_metrics = get_stage_metrics("repaired")
    run(
        changelog_output(FileLog(spark, extract_path(data_dir, "topic_messages")), lake)
    )
    return damaged_metrics.union(repaired_metrics).union(get_stage_metrics("resumed"))


def bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as bulk payloads and return each action/document pair with parsed fields."""
    output_dir = new_scratch_path(spark, "payloads")
    export_payloads(read_extract(spark, data_dir, "silver_counts"), output_dir)
    document = from_json("document_line", bulk.DOCUMENT_SCHEMA)
    line_pairs = read_payloads(spark, output_dir).withColumn("document", document)
    return line_pairs.select("action_line", "document_line", "document.*")


def bulk_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every recorded bulk call and flag the batches that still need a retry."""
    return bulk.audit_calls(read_extract(spark, data_dir, "bulk_responses"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "index_documents")
