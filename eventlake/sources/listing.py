"""Recursive directory listing in the format of an object store inventory."""

from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake import schemas
from eventlake.operators.frames import create_literal_df
from eventlake.session import shuffle_partitions
from eventlake.sources.filesystem import Location
from eventlake.sources.task_files import resolve_uri
from eventlake.sources.workspace import materialize
from eventlake.tasks import Batches, map_batches

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "last_modified": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Recursively list all files whose path, relative to `root`, starts with `prefix`.

    Includes hidden and empty files, which Spark's own listing skips. No file is opened, and a
    missing directory yields no rows. The directories at each depth are distributed across the
    executors, and the entries are written directly to shared scratch space.
    """
    list_fn = partial(_list_folders, Location(spark, root).uri())
    dirs_df = create_literal_df(spark, [(prefix.rpartition("/")[0],)], "path STRING")
    levels = []
    while True:
        entries = map_batches(
            dirs_df, list_fn, f"{schemas.LAKE_OBJECT_SCHEMA}, is_folder BOOLEAN"
        )
        levels.append(materialize(entries.filter(col("path").startswith(prefix))))
        dirs_df = levels[-1].filter("is_folder").select("path")
        if dirs_df.isEmpty():
            return (
                reduce(DataFrame.union, levels)
                .filter(~col("is_folder"))
                .drop("is_folder")
            )
        dirs_df = dirs_df.repartition(shuffle_partitions(spark), "path")


def _list_folders(root: str, batches: Batches) -> Batches:
    store, base = resolve_uri(root)
    base = base.rstrip("/")
    for batch in batches:
        for subdir in batch["path"].to_pylist():
            infos = store.get_file_info(
                fs.FileSelector(f"{base}/{subdir}", allow_not_found=True)
            )
            entries = [
                {
                    "path": info.path[len(base) + 1 :],
                    "last_modified": info.mtime_ns and info.mtime_ns // 1000,
                    "size_bytes": info.size,
                    "is_folder": not info.is_file,
                }
                for info in infos
                if info.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
