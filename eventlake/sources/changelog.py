"""Append-only tables that store streaming micro-batches and repairs as numbered revisions.

Each table assigns its own revision numbers, so ordering is preserved across repairs and after
checkpoint loss, which resets a stream's batch ids.
"""

import contextlib
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, zeroifnull
from pyspark.sql.types import StructType

from eventlake.sources.commits import CommitLog
from eventlake.sources.filesystem import Location
from eventlake.sources.tables import LakeTable, Sink, create_empty_df
from eventlake.sources.workspace import ScratchFolder

_REVISIONS_PER_BLOCK = 100


@dataclass(frozen=True)
class BatchedTable:
    """A Parquet table with one `revision` per write, partitioned into blocks of 100 revisions.

    Partitioning lets readers of recent revisions avoid listing the files in older blocks.
    """

    spark: SparkSession
    path: str
    schema: str

    @property
    def commits(self) -> CommitLog:
        """The commit log that tracks revision numbers."""
        return CommitLog(self.spark, self.path)

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows as the next revision, skipping micro-batches that are already committed."""
        revision = self.commits.last().number + 1
        revision_values = {
            "revision": revision,
            "block": revision // _REVISIONS_PER_BLOCK,
        }
        versioned_df = df.withColumns(
            {name: lit(value).cast("long") for name, value in revision_values.items()}
        )
        schema = f"{self.schema}, revision BIGINT, block BIGINT"
        LakeTable(self.spark, self.path, schema, ("block",)).append_once(
            versioned_df, batch_id
        )

    def read(self, first_revision: int = 0) -> DataFrame:
        """Read all rows from `first_revision` onward, including the `revision` column."""
        block_paths = [
            block_path
            for block_path in Location(self.spark, f"{self.path}/block=*").matches()
            if int(block_path.rpartition("=")[2])
            >= first_revision // _REVISIONS_PER_BLOCK
        ]
        schema = f"{self.schema}, revision BIGINT"
        if not block_paths:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*block_paths)
        return df.filter(col("revision") >= first_revision)


@dataclass(frozen=True)
class Changelog:
    """A keyed merge-on-read table whose upsert cost is proportional to the changed rows.

    A snapshot is written every `snapshot_every` revisions, and later reads start from it.
    `section` is an integer SQL expression derived from the key, such as its day, that partitions
    the snapshots. A snapshot writes only the changed partitions and references earlier snapshots
    for the rest. A writer deletes its own obsolete snapshots, but not those from earlier runs.
    """

    revisions: BatchedTable
    keys: tuple[str, ...]
    section: str = "0"
    snapshot_every: int = _REVISIONS_PER_BLOCK
    _own_snapshots: list[ScratchFolder] = field(
        default_factory=list, init=False, compare=False
    )

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows, one per key, filling missing columns with null.

        Only the table's streaming writer passes a `batch_id`.
        """
        declared_schema = StructType.fromDDL(self.revisions.schema)
        missing_fields = (
            column for column in declared_schema if column.name not in changes.columns
        )
        null_cols = {
            column.name: lit(None).cast(column.dataType) for column in missing_fields
        }
        self.revisions.write(changes.withColumns(null_cols), batch_id)
        latest_revision = self.revisions.commits.last().number
        if (latest_revision + 1) % self.snapshot_every == 0:
            self._save_snapshot(latest_revision)

    def upsert_stream(self, changes: DataFrame) -> Sink:
        """Build a sink that upserts the updated rows of a streaming aggregation."""
        writer = changes.writeStream.outputMode("update").foreachBatch(self.upsert)
        return Sink(writer, self.revisions.commits)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        snapshot_revision, manifest = self._last_snapshot()
        return self._merged(
            self.revisions.read(first_revision=snapshot_revision + 1), manifest
        )

    def _merged(self, changes: DataFrame, manifest: dict[str, str]) -> DataFrame:
        """Merge changes with the partitions in `manifest`, which maps each to its snapshot."""
        df = changes
        if manifest:
            paths = (
                f"{self._root}/{snapshot_name}/section={partition}"
                for partition, snapshot_name in manifest.items()
            )
            snapshot_df = self.revisions.spark.read.schema(
                self.revisions.schema
            ).parquet(*paths)
            df = df.unionByName(snapshot_df.withColumn("revision", lit(-1)))
        output_cols = [name for name in df.columns if name != "revision"]
        latest_values = (
            max_by(name, "revision").alias(name)
            for name in output_cols
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*latest_values).select(output_cols)

    def _save_snapshot(self, latest_revision: int) -> None:
        spark, (snapshot_revision, manifest) = (
            self.revisions.spark,
            self._last_snapshot(),
        )
        if snapshot_revision == latest_revision:
            return
        partition_expr = zeroifnull(expr(self.section))
        changes = self.revisions.read(snapshot_revision + 1)
        changed_partitions = {
            str(partition)
            for (partition,) in changes.select(partition_expr).distinct().collect()
        }
        merged_df = self._merged(
            changes,
            {
                partition: manifest[partition]
                for partition in changed_partitions & manifest.keys()
            },
        )
        snapshot_dir = ScratchFolder(spark, self._root, latest_revision)
        partitioned_df = merged_df.withColumn("section", partition_expr).hint(
            "rebalance", "section"
        )
        partitioned_df.write.partitionBy("section").mode("append").parquet(
            snapshot_dir.path
        )
        manifest_json = json.dumps(
            manifest | dict.fromkeys(changed_partitions, snapshot_dir.name)
        )
        Location(spark, f"{snapshot_dir.path}/_contents").write_text(manifest_json)
        # Retain everything the previous manifest references, since it may still have readers.
        for obsolete in [
            snapshot
            for snapshot in self._own_snapshots
            if snapshot.name not in manifest.values()
        ]:
            self._own_snapshots.remove(obsolete)
            obsolete.remove()
        self._own_snapshots.append(snapshot_dir)

    def _last_snapshot(self) -> tuple[int, dict[str, str]]:
        """Return the latest complete snapshot's revision and partition-to-directory manifest."""
        spark = self.revisions.spark
        manifest_paths = Location(spark, f"{self._root}/*/_contents").matches()
        versioned_paths = (
            (int(path.split("/")[-2].partition("-")[0]), path)
            for path in manifest_paths
        )
        for revision, path in sorted(versioned_paths, reverse=True):
            with contextlib.suppress(json.JSONDecodeError):
                return revision, json.loads(Location(spark, path).read_text())
        return -1, {}

    @property
    def _root(self) -> str:
        return f"{self.revisions.path}/_snapshots"
