"""An output folder of task-written binary files, with a manifest listing the committed ones.

Each task attempt writes to unique file names and returns them as rows. Spark commits the rows of
only one attempt per task, so orphaned files from a lost executor are never read.
"""

import uuid
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.filesystem import Location


@dataclass(frozen=True)
class OutputFolder:
    """An output folder on a filesystem accessible to both Spark and Arrow."""

    spark: SparkSession
    path: str

    def uri(self) -> str:
        """Return the URI that tasks use to access the folder."""
        return Location(self.spark, self.path).uri()

    def is_complete(self) -> bool:
        """Return whether the folder contains a committed write."""
        return Location(self.spark, f"{self._manifest}/_SUCCESS").exists()

    def require_unused(self) -> None:
        """Raise `FileExistsError` if committed output exists, since it is never overwritten."""
        if self.is_complete():
            raise FileExistsError(f"{self.path} already holds finished output")

    def commit(self, manifest: DataFrame) -> None:
        """Commit the output by atomically writing its file manifest."""
        write_atomically(manifest, self._manifest)

    def manifest(self, schema: str) -> DataFrame:
        """Read the file manifest with the given schema."""
        return self.spark.read.schema(schema).parquet(self._manifest)

    @property
    def _manifest(self) -> str:
        return f"{self.path.rstrip('/')}/manifest"


def write_atomically(df: DataFrame, path: str) -> None:
    """Write Parquet to a staging path and rename it, so an interrupted run publishes no rows."""
    if Location(df.sparkSession, path).exists():
        raise FileExistsError(f"{path} exists already")
    staging_path = f"{path}.unfinished-{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    Location(df.sparkSession, staging_path).move_to(path)


def get_task_attempt_filename() -> str:
    """Return a file name unique to the current task attempt. Names sort by partition ID."""
    context = TaskContext.get()
    return f"part-{context.partitionId():010d}-{context.taskAttemptId()}"
