"""Serving store maintenance jobs: index compaction, repair and bulk export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

from eventlake import schemas
from eventlake.operators.bulk import DEFAULT_INDEX, build_bulk_entries
from eventlake.operators.joins import null_safe_join
from eventlake.operators.serving import get_latest_documents, find_repairs_from_silver
from eventlake.operators.windows import flatten_silver, with_bounds
from eventlake.sources.changelog import Changelog
from eventlake.sources.filesystem import Location
from eventlake.sources.tables import LakeTable, create_empty_df
from eventlake.sources.workspace import materialize


def write_latest_documents(documents_df: DataFrame, path: str) -> LakeTable:
    """Write a new serving table with the latest raw index document for each key."""
    schema = f"{schemas.SERVING_SCHEMA}, seq_no BIGINT, documents BIGINT"
    table = LakeTable(documents_df.sparkSession, path, schema)
    table.create(with_bounds(get_latest_documents(documents_df)))
    return table


def repair_from_silver(silver_df: DataFrame, serving: Changelog) -> DataFrame:
    """Upsert silver counts into the serving table, writing only the rows that differ.

    Returns the repaired table with each row's `previous_count` and the `action` taken on it.
    """
    join_keys = schemas.WINDOW_KEY
    repairs_df = materialize(find_repairs_from_silver(serving.read(), silver_df))
    serving.upsert(repairs_df)
    action = (
        when(isnull("previous_count"), "inserted").otherwise("updated").alias("action")
    )
    joined_df = null_safe_join(
        serving.read(),
        repairs_df.select(*join_keys, "previous_count", action),
        join_keys,
        "left",
    )
    previous_count = when(isnull("action"), col("event_count")).otherwise(
        col("previous_count")
    )
    return joined_df.select(
        *join_keys,
        "event_count",
        previous_count.alias("previous_count"),
        coalesce("action", lit("kept")).alias("action"),
    )


def export_payloads(
    silver_df: DataFrame,
    path: str,
    index: str = DEFAULT_INDEX,
    documents_per_file: int = 20_000,
) -> None:
    """Write silver rows to a new directory as files that can each be posted as one bulk request.

    Each action and its document are written as one record, so they are never split across files.
    """
    if not silver_df.isEmpty():
        writer = build_bulk_entries(flatten_silver(silver_df), index).write
        writer.option("maxRecordsPerFile", documents_per_file).text(path, lineSep="\n")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files back as pairs of `action_line` and `document_line`."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, "action_line STRING, document_line STRING")
    entries = regexp_extract_all("value", lit(r"([^\n]*\n[^\n]*)\n"))
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(explode(entries).alias("entry")).select(
        substring_index("entry", "\n", 1).alias("action_line"),
        substring_index("entry", "\n", -1).alias("document_line"),
    )
