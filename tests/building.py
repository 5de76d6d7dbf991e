"""Shorthands for building small inputs, all made up for the tests, and for reading results."""

import io
import json
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout, suppress
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.message_log import FileLog
from tests.samples import COLUMNS, utc, write_table

DAY_ONE = utc(2024, 1, 1)


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return the UTC datetime for HH:MM[:SS[.ffffff]], `day` days after 2024-01-01."""
    return datetime.fromisoformat(f"2024-01-01T{time_of_day}Z") + timedelta(days=day)


def create_df(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named extract; omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name]))
    )


def event(
    time: datetime | None, event_type: str | None = "view", user_id="u1", **others
) -> dict:
    """Build a bronze event record."""
    row = {
        "event_time": time,
        "event_type": event_type,
        "user_id": user_id,
        "source": "web",
    }
    return {**row, "date": time and time.date(), **others}


def bronze(spark: SparkSession, events: list[dict]) -> DataFrame:
    return create_df(spark, "bronze_events", events)


def silver(
    spark: SparkSession, counts: list[tuple[datetime, str | None, int]]
) -> DataFrame:
    records = [
        {
            "window": {"start": start, "end": start + timedelta(minutes=1)},
            "event_type": event_type,
            "event_count": event_count,
            "date": start.date(),
        }
        for start, event_type, event_count in counts
    ]
    return create_df(spark, "silver_counts", records)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, with UTC timestamps and nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of input records its tasks read."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records its tasks wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the Spark metrics for each of its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_metrics = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions evict skipped stages from the status store; their metrics are zero anyway.
        with suppress(Py4JJavaError):
            stage_metrics.append(jvm_sc.statusStore().lastStageAttempt(stage_id))
    assert stage_metrics
    return stage_metrics


def data_files(directory: str) -> set[Path]:
    """Return the relative paths of the Parquet files visible to readers of `directory`."""
    relative_paths = (
        path.relative_to(directory) for path in Path(directory).rglob("*.parquet")
    )
    return {
        path
        for path in relative_paths
        if not any(part[0] in "_." for part in path.parts)
    }


class Topic:
    """A file-backed test topic. Each `send` call appends one file."""

    def __init__(self, spark: SparkSession, directory: Path):
        directory.mkdir()
        self.log = FileLog(spark, str(directory))
        self._folder, self._offsets = directory, count()

    def send(self, *events: dict | bytes, arrival: datetime = DAY_ONE) -> None:
        messages = []
        for payload in events:
            is_raw = isinstance(payload, bytes)
            key = None if is_raw else payload["user_id"].encode()
            value = payload if is_raw else json.dumps(payload, default=str).encode()
            messages.append((0, next(self._offsets), arrival, key, value))
        write_table(
            self._folder / f"{messages[0][1]}.parquet", "topic_messages", messages
        )
