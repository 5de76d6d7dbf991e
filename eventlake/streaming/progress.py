"""Streaming checkpoints: their IDs, target table bindings and resume points.

Batch IDs are only meaningful within the checkpoint that issued them. Each table therefore records
its stream's checkpoint ID, and a stream with a different checkpoint fails to start.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from eventlake.functions.lateness import is_late
from eventlake.sources.commits import CommitLog, UnsafeWriteError
from eventlake.sources.filesystem import Location
from eventlake.sources.lake import Lake
from eventlake.sources.tables import LakeTable

_OPEN_COUNT_SCHEMA = "window_start TIMESTAMP, event_type STRING, event_count BIGINT"


@dataclass(frozen=True)
class ResumePoint:
    """The time bounds of a recovery, in epoch microseconds, and the counts of its open windows."""

    appended_before: int
    # Windows that end at or before this time are closed.
    cutoff: int | None
    open_counts: LakeTable

    def later_messages(self, messages_df: DataFrame) -> DataFrame:
        """Filter out messages already merged by the recovery."""
        resume_time = timestamp_micros(lit(self.appended_before))
        return messages_df.filter(col("appended_at") >= resume_time)

    def punctual_events(self, events_df: DataFrame) -> DataFrame:
        """Filter out events in closed windows, since a new stream lacks the previous watermark."""
        if self.cutoff is None:
            return events_df
        return events_df.filter(
            ~is_late("event_time", timestamp_micros(lit(self.cutoff)))
        )


@dataclass(frozen=True)
class Checkpoint:
    """The checkpoint directory that stores the offsets and state of one lake output."""

    lake: Lake
    stream: str

    @property
    def path(self) -> str:
        """Path to the checkpoint directory."""
        return self.lake.progress(self.stream)

    def claim(self, commit_log: CommitLog) -> None:
        """Verify that the table is bound to this checkpoint, or bind it if both are unused."""
        checkpoint_id = self._file("identity").read_text()
        owner_id = commit_log.settle().progress
        if owner_id == checkpoint_id:
            return
        if owner_id or self._file("offsets").exists():
            raise UnsafeWriteError(
                f"{commit_log.path} does not belong to the progress in {self.path}, so streaming into "
                "it would skip or double rows; recover the lake first"
            )
        self._issue_identity(commit_log)

    def resume_point(self) -> ResumePoint | None:
        """Return the resume point written by a recovery, or None if there is none."""
        resume_json = self._file("resume.json").read_text()
        return (
            ResumePoint(**json.loads(resume_json), open_counts=self._open_counts)
            if resume_json
            else None
        )

    def retire(self) -> None:
        """Archive the checkpoint, if any. The target table stays locked until `start_over`."""
        if (checkpoint_dir := Location(self.lake.spark, self.path)).exists():
            checkpoint_dir.move_to(
                self.lake.progress(f"_retired/{self.stream}-{uuid.uuid4().hex}")
            )

    def start_over(
        self,
        commit_log: CommitLog,
        appended_before: int,
        cutoff: int | None,
        open_counts_df: DataFrame,
    ) -> None:
        """Create a new checkpoint that resumes after a recovery, and bind the table to it."""
        self.retire()
        self._open_counts.create(open_counts_df)
        resume_metadata = {"appended_before": appended_before, "cutoff": cutoff}
        self._file("resume.json").write_text(json.dumps(resume_metadata))
        self._issue_identity(commit_log)

    def _issue_identity(self, commit_log: CommitLog) -> None:
        checkpoint_id = uuid.uuid4().hex
        self._file("identity").write_text(checkpoint_id)
        commit_log.bind(checkpoint_id)

    @property
    def _open_counts(self) -> LakeTable:
        return LakeTable(
            self.lake.spark,
            f"{self.path}/open_counts",
            _OPEN_COUNT_SCHEMA,
            partition_by=(),
        )

    def _file(self, name: str) -> Location:
        return Location(self.lake.spark, f"{self.path}/{name}")
