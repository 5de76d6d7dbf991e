"""Find WARC record boundaries in parallel by verifying chains of candidate offsets.

A task that starts mid-archive can only search for the magic bytes, but a payload may contain those
bytes or even a nested archive. Each task therefore emits candidate records with their successor
offsets, and only the candidates reachable from offset 0 are valid.

Chains are traversed by pointer jumping, which doubles the distance each pointer covers per
iteration: first locally within each split, then across splits using joins. An archive with n
splits takes log2(n) join iterations over about n rows.
"""

import io
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
)

from eventlake.llm.warc_records import GZIP_MAGIC, PLAIN_MAGIC, find_record_end
from eventlake.session import shuffle_partitions
from eventlake.sources.task_files import open_file
from eventlake.sources.workspace import materialize
from eventlake.tasks import Batches, map_batches

_CANDIDATE_SCHEMA = "path STRING, offset BIGINT, exit BIGINT"
_BUFFER_BYTES = 256 * 1024


def find_verified_runs(archives: DataFrame, split_bytes: int) -> DataFrame:
    """Return the runs of verified records in each archive (`path`, `size`), at most one per split.

    A run is the byte range [`offset`, `exit`). The last run's exit equals the archive size unless
    the record chain is broken.
    """
    non_empty = archives.filter("size > 0")
    starts = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits = non_empty.withColumn("start", starts)
    splits = splits.withColumn("stop", least(col("start") + split_bytes, "size"))
    repartitioned = splits.repartition(
        shuffle_partitions(archives.sparkSession), "path", "start"
    )
    candidates = materialize(
        map_batches(repartitioned, _scan_splits, _CANDIDATE_SCHEMA)
    )

    # A chain can enter a split only at the start of the archive or at a candidate's exit offset.
    entry_offsets = candidates.select(
        "path", explode(array(lit(0), "exit")).alias("offset")
    )
    entries = candidates.join(entry_offsets.distinct(), ["path", "offset"], "left_semi")
    links = materialize(
        entries.selectExpr("*", "exit AS jump", "offset = 0 AS reached")
    )
    (max_size,) = non_empty.agg(F.max("size")).first()
    for _ in range((((max_size or 1) - 1) // split_bytes).bit_length()):
        links = materialize(_jump_pointers(links))
    return links.filter("reached").select("path", "offset", "exit")


def open_archive(path: str) -> tuple[io.BufferedReader, bool]:
    """Open an archive in a task and return the file and whether its records are gzip members."""
    file = io.BufferedReader(open_file(path), _BUFFER_BYTES)
    return file, file.raw.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC


def _jump_pointers(links: DataFrame) -> DataFrame:
    """Mark the targets of reached entries as reached, then double each pointer's distance."""
    targets = (
        links.filter("reached").select("path", col("jump").alias("offset")).distinct()
    )
    next_hops = links.select(
        "path", col("offset").alias("jump"), col("jump").alias("onward")
    )
    marked = links.join(
        targets.withColumn("landed", lit(True)), ["path", "offset"], "left"
    )
    return marked.join(next_hops, ["path", "jump"], "left").select(
        "path",
        "offset",
        "exit",
        coalesce("onward", "jump").alias("jump"),
        (col("reached") | isnotnull("landed")).alias("reached"),
    )


def _scan_splits(batches: Batches) -> Batches:
    for batch in batches:
        for split in batch.to_pylist():
            offsets, successors = _find_candidate_records(**split)
            paths = pa.repeat(split["path"], len(offsets))
            exit_offsets = _compute_exit_offsets(offsets, successors)
            yield pa.record_batch(
                {"path": paths, "offset": offsets, "exit": exit_offsets}
            )


def _find_candidate_records(path: str, size: int, start: int, stop: int) -> np.ndarray:
    """Return the start and end offsets of the candidate records that begin in a split."""
    file, compressed = open_archive(path)
    with file:
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        file.seek(start)
        buffer = file.read(stop - start + len(magic) - 1)
        offsets = (
            start + match.start() for match in re.finditer(re.escape(magic), buffer)
        )
        links = [
            (offset, end)
            for offset in offsets
            if (end := find_record_end(file, offset, size, compressed))
        ]
    return np.array(links, np.int64).reshape(-1, 2).T


def _compute_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset in each candidate's chain that is not a candidate in this split."""
    indices = np.arange(len(offsets))
    pointers = np.where(
        np.isin(successors, offsets), np.searchsorted(offsets, successors), indices
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]
