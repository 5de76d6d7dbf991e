"""Compact the small files written by a stream into fewer, larger files."""

from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    struct,
    unix_date,
    when,
)

from eventlake.operators.joins import null_safe_join
from eventlake.session import copy_session
from eventlake.sources.catalog import discover_schema
from eventlake.sources.filesystem import Location
from eventlake.sources.tables import LakeTable
from eventlake.sources.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Each date is a separate scan, so this bounds the query plan size of a write.
_DATES_PER_WRITE = 100
# A date partition or row group is only split once it reaches this multiple of the target size.
_OVERSIZE_FACTOR = 1.5


class CompactionError(RuntimeError):
    """Raised when the compacted table's row counts do not match the source."""


@dataclass(frozen=True)
class CompactionResult:
    """A validated, compacted table and its `files_before` and `files_after` counts per date."""

    table: LakeTable
    files: DataFrame


def compact(
    source: LakeTable,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    dates: tuple[date, date] | None = None,
) -> CompactionResult:
    """Copy a table, or a range of its `dates`, to a new path in files of about `target_bytes`.

    The source is never modified, so an interruption cannot lose or duplicate data. The call returns
    once the row counts match for every date; only then should readers switch to the new path and
    the old files be deleted. The rewrite needs no shuffle: each task reads about `target_bytes`
    from one date and writes one file, so a large partition is written by multiple tasks.
    """
    # Preserve columns added in newer files, even if they are missing from the declared schema.
    partition_dirs = dates and source.folders_of(
        source.read().filter(col("date").between(*dates))
    )
    source = replace(source, schema=discover_schema(source, partition_dirs).toDDL())
    # Count and copy from the same file listing, so they agree even while a stream adds files.
    df = _scan(replace(source, spark=copy_session(source.spark)))
    df = df.filter(col("date").between(*dates)) if dates else df
    before = materialize(_get_partition_stats(df))
    _write_compacted(df, before, path, target_bytes)

    target = replace(source, path=path)
    after = materialize(_get_partition_stats(_scan(target)))
    _validate_row_counts(before, after)
    if source.commits.last().progress or source.has_sink_log():
        # Lock the copy, since a new stream would write duplicates of its rows.
        target.commits.lock()
    file_counts = null_safe_join(
        after.select("date", col("files").alias("files_after")),
        before.select("date", col("files").alias("files_before")),
        ["date"],
    )
    return CompactionResult(
        target, file_counts.select("date", "files_before", "files_after")
    )


def compact_in_place(
    table: LakeTable,
    target_bytes: int = TARGET_FILE_BYTES,
    dates: tuple[date, date] | None = None,
) -> CompactionResult:
    """Compact a live table between runs of its stream, which can then resume writing to it.

    Each date partition is replaced by its validated copy, and the old directory is kept under
    `_retired/`. An interrupted swap is completed by the table's next writer.
    """
    with table.commits.staging(replacing=True) as staging_dir:
        result = compact(table, f"{staging_dir}/copy", target_bytes, dates)
        compacted_dir = Location(table.spark, result.table.path)
        partition_names = {
            file.partition("/")[0] for file in compacted_dir.data_files()
        }
        compacted_dir.move_content(sorted(partition_names), staging_dir)
    return CompactionResult(replace(result.table, path=table.path), result.files)


def _scan(table: LakeTable) -> DataFrame:
    return table.spark.read.schema(table.schema).parquet(table.path)


def _get_partition_stats(df: DataFrame) -> DataFrame:
    """Count files, bytes and rows per date without reading any data column."""
    file_stats = df.groupBy(
        "date", "_metadata.file_name", "_metadata.file_size"
    ).count()
    return file_stats.groupBy("date").agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def _write_compacted(
    df: DataFrame, partition_stats: DataFrame, path: str, target_bytes: int
) -> None:
    """Bin-pack each date's files into tasks and write them. Modifies the session config of `df`."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.files.openCostInBytes", 0)
    conf.set("spark.sql.files.minPartitionNum", 1)
    conf.unset("spark.sql.files.maxPartitionNum")
    # Each task handles one date; a spare concurrent writer lets Spark skip sorting by date.
    conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)

    epoch_day = unix_date("date")
    max_bytes = int(_OVERSIZE_FACTOR * target_bytes)
    split_size = when(col("bytes") < max_bytes, max_bytes).otherwise(target_bytes)
    # A scan cannot split a row group, so oversized groups are split by row count on write.
    max_rows = ceil(F.max(col("rows") / col("bytes")) * max_bytes)
    # Safe to collect: one entry per partition directory, which Spark's file index already lists.
    plan = (
        partition_stats.groupBy(split_size)
        .agg(max_rows, collect_list(struct(epoch_day)))
        .collect()
    )
    # Fail if the path already exists, and create the directory even for an empty table.
    df.limit(0).write.partitionBy("date").parquet(path)
    for task_bytes, rows_per_file, days in plan:
        conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
        conf.set("spark.sql.files.maxRecordsPerFile", rows_per_file)
        for start in range(0, len(days), _DATES_PER_WRITE):
            batch_days = days[start : start + _DATES_PER_WRITE]
            scans = (df.filter(epoch_day.eqNullSafe(day)) for (day,) in batch_days)
            reduce(DataFrame.union, scans).write.partitionBy("date").mode(
                "append"
            ).parquet(path)


def _validate_row_counts(before: DataFrame, after: DataFrame) -> None:
    signed_counts = before.select("date", -col("rows")).union(
        after.select("date", "rows")
    )
    diffs = (
        signed_counts.toDF("date", "rows")
        .groupBy("date")
        .agg(F.sum("rows").alias("gained"))
    )
    if (
        mismatch := diffs.filter("gained != 0")
        .selectExpr("string(date)", "gained")
        .first()
    ):
        raise CompactionError(
            f"the copy differs by {mismatch.gained} rows on the date {mismatch.date}"
        )
