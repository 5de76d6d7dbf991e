"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import atexit
import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from eventlake.session import is_local
from eventlake.sources.filesystem import Location


class ScratchFolder(Location):
    """A uniquely named temporary directory: the only kind of path that the library ever deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, label: str | int = "eventlake"
    ):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._store.delete(self._path, True)


_process_folders: dict[str, ScratchFolder] = {}
_process_folders_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access. It is deleted at process exit."""
    return f"{_process_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and store them in a scratch table that survives executor loss."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows, and return them with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextlib.contextmanager
def scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize rows and delete them on context exit, so long-running jobs do not leak files."""
    spark = rows.sparkSession
    scratch_dir = ScratchFolder(spark, _process_folder(spark), "table")
    try:
        rows.write.partitionBy(*partition_by).mode("append").parquet(scratch_dir.path)
        yield spark.read.schema(rows.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.remove()


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def _process_folder(spark: SparkSession) -> str:
    root = shared_root(spark)
    with _process_folders_lock:
        if root not in _process_folders:
            _process_folders[root] = ScratchFolder(spark, root)
    return _process_folders[root].path


@atexit.register
def _remove_process_folders() -> None:
    for scratch_dir in _process_folders.values():
        with contextlib.suppress(Py4JError, ConnectionError):
            scratch_dir.remove()
