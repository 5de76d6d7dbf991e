"""Plain partitioned Parquet tables, readable by any engine and shared by streams and batch jobs."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, nvl
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventlake.operators.joins import null_safe_join
from eventlake.sources.commits import CommitLog
from eventlake.sources.filesystem import Location
from eventlake.sources.workspace import ScratchFolder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Sink:
    """A configured stream writer, and the commit log of its target table, if any."""

    writer: DataStreamWriter
    commits: CommitLog | None = None


@dataclass(frozen=True)
class LakeTable:
    """A Parquet directory with a declared schema. Assumes a single writer at a time."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ("date",)

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return StructType.fromDDL(self.schema).names

    @property
    def commits(self) -> CommitLog:
        """The commit log that makes writes to the table crash-safe."""
        return CommitLog(self.spark, self.path)

    def has_sink_log(self) -> bool:
        """Return whether Spark's file sink metadata log determines which files are in the table."""
        return Location(self.spark, f"{self.path}/_spark_metadata").exists()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not Location(self.spark, self.path).exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(self.columns)
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """List the existing partition paths that match `df` on the partition columns it has."""
        columns = [name for name in self.partition_by if name in df.columns]
        values = (
            nvl(col(name).cast("string"), lit(_NULL_PARTITION)) for name in columns
        )
        partition_paths = (
            "/".join(
                [
                    self.path,
                    *(f"{name}={value}" for name, value in zip(columns, partition)),
                ]
            )
            for partition in df.select(columns).distinct().select(*values).collect()
        )
        return [path for path in partition_paths if Location(self.spark, path).exists()]

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that match `df`, without listing any other partitions."""
        if not (partition_paths := self.folders_of(df)):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(self.columns)

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream an unpartitioned table from its earliest file, including subdirectories."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        if Location(self.spark, self.path).is_file():
            # The file source requires a directory or a glob, so pass a single file as a glob.
            parent, slash, name = self.path.rpartition("/")
            return reader.parquet(f"{parent}{slash}{{{name}}}")
        return reader.parquet(self.path)

    def create(self, df: DataFrame) -> None:
        """Write a new table. Fails without overwriting if the table already exists."""
        self._writer(df).mode("errorifexists").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows in an all-or-nothing commit, keeping the number of new files low."""
        self.append_once(self._balanced(df))

    def append_once(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows in an all-or-nothing commit, without a shuffle. Idempotent per `batch_id`."""
        if batch_id is not None and not self.commits.is_new(batch_id):
            # Spark commits streaming state only when the micro-batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return
        with self.commits.staging(batch_id) as staging_path:
            writer = df.select(self.columns).write.partitionBy(*self.partition_by)
            writer.mode("append").parquet(staging_path)

    def append_stream(self, df: DataFrame) -> Sink:
        """Build a streaming sink that appends each row exactly once and never rewrites a file."""
        writer = df.select(self.columns).writeStream.outputMode("append")
        return Sink(writer.foreachBatch(self.append_once), self.commits)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(
                f"{self.path} has no partitions, so all of it would be replaced"
            )
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace_dates(
        self, df: DataFrame, date_range: tuple[date, date] | None = None
    ) -> None:
        """Overwrite a date range with `df`, or the whole table if no range is given.

        An existing date partition that gets no rows is moved under `_retired/`, which readers
        ignore. It is retained because an accidentally empty input would otherwise erase the range.

        `df` is evaluated twice, first for its dates only, so materialize it beforehand if it is
        expensive to compute or can change between reads.
        """
        self.commits.settle()
        in_range = col("date").between(*date_range) if date_range else lit(True)
        new_df = df.filter(in_range)
        existing_dates = self.read().filter(in_range).select("date").distinct()
        stale_paths = self.folders_of(
            existing_dates.subtract(new_df.select("date").distinct())
        )
        self.replace_partitions(new_df)
        stale_partitions = [path.rpartition("/")[2] for path in stale_paths]
        retired_path = f"{self.path}/_retired/{uuid.uuid4().hex}"
        Location(self.spark, self.path).move_content(stale_partitions, retired_path)

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions.

        `updates` must have one row per key, and a key must never move between partitions. Key
        matching is null-safe. The merged partitions are staged and marked as pending before any of
        them is swapped in, so an upsert interrupted during the swap is completed by the next one.
        """
        self._swap_in_staged()
        unchanged = null_safe_join(
            self.read_partitions_of(updates), updates, keys, "left_anti"
        )
        staging_dir = ScratchFolder(self.spark, f"{self.path}/_staged")
        unchanged.unionByName(updates.select(self.columns)).write.mode(
            "append"
        ).parquet(staging_dir.path)
        self._note.write_text(staging_dir.name)
        self._swap_in_staged()
        staging_dir.remove()

    @property
    def _note(self) -> Location:
        return Location(self.spark, f"{self.path}/_staged/pending")

    def _swap_in_staged(self) -> None:
        pending_marker = self._note
        if staging_name := pending_marker.read_text():
            reader = self.spark.read.schema(self.schema)
            self.replace_partitions(
                reader.parquet(f"{self.path}/_staged/{staging_name}")
            )
            pending_marker.write_text("")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self.commits.settle()
        return self._balanced(df).write.partitionBy(*self.partition_by)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to coalesce small partitions and split skewed ones."""
        df = df.select(self.columns)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    fields = StructType.fromDDL(schema).fields
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)
