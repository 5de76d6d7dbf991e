"""Crash-safe commit protocol for plain Parquet directories: no lost or duplicated rows.

New files are written under `_staged/`, which readers ignore. A small commit record is then written,
and only after that are the files renamed into the table. The next writer first completes any
pending renames from the last commit. The record also stores the last streaming batch ID, so that
replayed batches are detected. The protocol is transparent to readers.
"""

import contextlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from eventlake.sources.filesystem import Location
from eventlake.sources.workspace import ScratchFolder


class UnsafeWriteError(RuntimeError):
    """Raised when writing to a table would hide, skip or duplicate rows."""


@dataclass(frozen=True)
class Commit:
    """The record of a table's latest commit."""

    number: int = -1
    # Identifies the checkpoint of the table's stream, and the last batch that it committed.
    progress: str | None = None
    batch_id: int = -1
    # The staging directory with pending renames, and whether its files overwrite their partitions.
    staged: str | None = None
    replacing: bool = False


@dataclass(frozen=True)
class CommitLog:
    """The commit log of a table directory. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def last(self) -> Commit:
        """Read the latest valid commit. Two files alternate, so one survives a partial write."""
        commits = [Commit()]
        for slot in (0, 1):
            with contextlib.suppress(json.JSONDecodeError):
                commits.append(
                    Commit(**json.loads(self._at(f"_commits/{slot}").read_text()))
                )
        return max(commits, key=lambda commit: commit.number)

    def settle(self) -> Commit:
        """Roll the latest commit forward if it was interrupted, and return it."""
        if self._at("_spark_metadata").exists():
            raise UnsafeWriteError(
                f"readers of {self.path} see only what Spark's file sink has committed there; "
                "compact it into a table of its own first"
            )
        last_commit = self.last()
        if last_commit.staged and self._at(f"_staged/{last_commit.staged}").exists():
            self._move_in(last_commit)
        return last_commit

    def is_new(self, batch_id: int) -> bool:
        """Return whether a micro-batch is uncommitted. Only the latest batch can be replayed."""
        last_commit = self.settle()
        if batch_id < last_commit.batch_id:
            raise UnsafeWriteError(
                f"{self.path} is ahead of the progress that its stream saved"
            )
        return batch_id > last_commit.batch_id

    def bind(self, progress: str) -> None:
        """Bind the table to the stream with this checkpoint, whose batch IDs start from 0."""
        self._write(Commit(self.settle().number + 1, progress))

    def lock(self) -> None:
        """Block all streams from writing until the table is bound to one again."""
        self.bind("locked")

    @contextlib.contextmanager
    def staging(
        self, batch_id: int | None = None, replacing: bool = False
    ) -> Iterator[str]:
        """Yield a staging directory, and commit its files if the block exits without an error.

        When `replacing`, existing partitions with the same names are moved to `_retired/`.
        """
        previous = self.settle()
        staging_dir = ScratchFolder(
            self.spark, f"{self.path}/_staged", previous.number + 1
        )
        try:
            yield staging_dir.path
            if self.last() != previous:
                raise UnsafeWriteError(
                    f"another job wrote to {self.path} meanwhile; try again"
                )
        except Exception:
            staging_dir.remove()
            raise
        fields = {
            "number": previous.number + 1,
            "staged": staging_dir.name,
            "replacing": replacing,
        }
        commit = replace(previous, **fields)
        self._write(commit if batch_id is None else replace(commit, batch_id=batch_id))
        self._move_in(commit)
        staging_dir.remove()

    def _write(self, commit: Commit) -> None:
        self._at(f"_commits/{commit.number % 2}").write_text(json.dumps(asdict(commit)))

    def _move_in(self, commit: Commit) -> None:
        staging_dir = self._at(f"_staged/{commit.staged}")
        files = staging_dir.data_files()
        if commit.replacing:
            partitions = sorted({file.rpartition("/")[0] for file in files})
            existing = [
                partition for partition in partitions if self._at(partition).exists()
            ]
            self._at("").move_content(existing, f"{self.path}/_retired/{commit.staged}")
            staging_dir.move_content(partitions, self.path)
        else:
            staging_dir.move_content(files, self.path)

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")
