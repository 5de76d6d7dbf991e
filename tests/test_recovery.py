"""Tests for streams and batch jobs sharing a lake: lost checkpoints, repairs and partial writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, timestamp_seconds

from eventlake.jobs import compaction, daily_metrics, reprocessing
from eventlake.jobs.recovery import recover
from eventlake.jobs.serving import repair_from_silver
from eventlake.operators.metrics import served_metrics
from eventlake.operators.windows import flatten_silver
from eventlake.sources.commits import UnsafeWriteError
from eventlake.sources.filesystem import Location
from eventlake.sources.lake import Lake
from eventlake.sources.workspace import new_scratch_path
from eventlake.streaming import late_events, live_metrics, pipeline
from eventlake.streaming.progress import Checkpoint
from eventlake.streaming.runner import StateOptions, run
from tests.building import DAY_ONE, at, bronze, data_files, event, rows, count_rows_read

COUNT_COLUMNS = ("window_start", "event_count")


def make_events_with_ids(*times: str) -> list[dict]:
    return [event(at(time), event_id=time) for time in times]


def stream(topic, lake, **options) -> None:
    run(*pipeline.pipeline_outputs(topic.log, lake), **options)


@pytest.fixture
def failing_move(monkeypatch):
    """Make the next move into a given directory fail after moving its first entry."""

    def inject_failure(directory: str) -> None:
        original_move = Location.move_content

        def move_one_then_fail(self, names, target) -> None:
            if target != directory:
                return original_move(self, names, target)
            original_move(self, names[:1], target)
            monkeypatch.undo()
            raise OSError("a crash that is made up for the test")

        monkeypatch.setattr(Location, "move_content", move_one_then_fail)

    return inject_failure


def test_recovery_resumes_streaming_after_checkpoint_loss(spark, topic, lake):
    lake.bronze.create(
        bronze(spark, [*make_events_with_ids("08:00"), event(at("10:00", day=900))])
    )
    topic.send(*make_events_with_ids("10:00", "10:05"))
    stream(topic, lake)
    assert lake.bronze.read().count() == 4

    shutil.rmtree(lake.path("checkpoints"))
    topic.send(*make_events_with_ids("10:00:30", "10:10", "10:11"))
    with pytest.raises(UnsafeWriteError, match="recover the lake"):
        stream(topic, lake)
    for _ in range(2):
        recover(topic.log, lake, before=at("12:00"))
    reprocessing.backfill(
        lake.bronze.read(), lake.silver, DAY_ONE.date(), DAY_ONE.date()
    )
    compaction.compact_in_place(lake.bronze)
    assert len(data_files(lake.bronze.path)) == 2

    topic.send(
        *make_events_with_ids("10:05:30", "10:10:30", "10:20"), arrival=at("12:00")
    )
    for _ in range(2):
        stream(topic, lake)
        assert (
            rows(lake.bronze.read().groupBy("event_id").count(), "count") == [(1,)] * 10
        )
        counts = {"08:00": 1, "10:00": 2, "10:05": 1, "10:10": 2, "10:11": 1}
        closed_windows = [(at(time), count) for time, count in counts.items()]
        assert (
            rows(flatten_silver(lake.silver.read()), *COUNT_COLUMNS) == closed_windows
        )
        open_windows = [(at("10:20"), 1), (at("10:00", day=900), 1)]
        assert (
            rows(lake.running_counts.read(), *COUNT_COLUMNS)
            == closed_windows + open_windows
        )


def test_recovery_scans_log_once(spark, topic, lake):
    topic.send(*make_events_with_ids("10:00", "10:05", "10:10"))
    messages_df = topic.log.read()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    log = SimpleNamespace(
        read=lambda: messages_df.mapInArrow(count_rows, messages_df.schema)
    )
    actions_df = recover(log, lake, before=at("12:00"))
    assert rows_read.value == 3
    assert actions_df.columns == [
        "log_partition",
        "log_offset",
        "event_id",
        "action",
        "bronze_rows",
    ]


def test_recovery_scans_recomputed_counts_once_per_use(spark, topic, lake):
    minutes = 5000
    times_df = spark.range(minutes).select(
        timestamp_seconds(col("id") * 60).alias("event_time")
    )
    history_df = times_df.selectExpr(
        "uuid() AS event_id", "event_time", "date'1970-01-01' AS date"
    )
    history_df.write.partitionBy("date").parquet(lake.bronze.path)
    topic.send(*make_events_with_ids("10:00"))
    # Bronze is scanned twice (event IDs and counts). The recomputed counts are scanned four times
    # (dates, silver, serving and open windows).
    assert (
        count_rows_read(spark, lambda: recover(topic.log, lake, before=at("12:00")))
        // minutes
        == 6
    )


def test_recovery_cutoff_considers_every_message_with_event_time(topic, lake):
    # The malformed, duplicate and oversized messages are synthetic test data.
    oversized = event(
        at("10:30"), event_id="large", metadata={"trace": "x" * 20_100_000}
    )
    for messages, cutoff in (
        ([b"", b"junk", event(None, event_id="again")], None),
        ([event(at("10:10"), event_id="again")] * 2, at("10:08")),
        (
            [event(at("10:20"), None, event_id=None), event(at("10:19"), event_id="")],
            at("10:18"),
        ),
        ([oversized], at("10:28")),
    ):
        topic.send(*messages)
        recover(topic.log, lake, before=at("12:00"))
        resume_point = Checkpoint(lake, "silver").resume_point()
        assert resume_point.cutoff == (cutoff and cutoff.timestamp() * 10**6)


def test_backfill_skips_open_streaming_windows(topic, lake):
    for batch in (
        make_events_with_ids("10:00", "10:10"),
        make_events_with_ids("10:00:30"),
    ):
        topic.send(*batch)
        stream(topic, lake)
    reprocessing.backfill(
        lake.bronze.read(), lake.silver, DAY_ONE.date(), DAY_ONE.date()
    )
    topic.send(*make_events_with_ids("10:20"))
    stream(topic, lake)
    assert rows(flatten_silver(lake.silver.read()), *COUNT_COLUMNS) == [
        (at("10:00"), 2),
        (at("10:10"), 1),
    ]


def test_stream_rejects_reingesting_merged_or_copied_events(
    spark, topic, lake, tmp_path
):
    topic.send(*make_events_with_ids("10:00"))
    reprocessing.merge_messages(topic.log.read(), lake)
    copied_lake = Lake(spark, str(tmp_path / "other"))
    compaction.compact(lake.bronze, copied_lake.bronze.path)
    for target_lake in (lake, copied_lake):
        with pytest.raises(UnsafeWriteError, match="recover the lake"):
            stream(topic, target_lake)


def test_checkpoint_for_deleted_table_is_rejected(topic, lake):
    topic.send(*make_events_with_ids("10:00"))
    run(pipeline.bronze_output(topic.log, lake))
    shutil.rmtree(lake.bronze.path)
    with pytest.raises(UnsafeWriteError, match="does not belong"):
        run(pipeline.bronze_output(topic.log, lake))


def test_spark_file_sink_table_must_be_copied_before_writing(
    spark, topic, lake, tmp_path
):
    bronze(spark, make_events_with_ids("10:00")).write.parquet(str(tmp_path / "events"))
    events_df = spark.readStream.schema(lake.bronze.schema).parquet(
        str(tmp_path / "events")
    )
    writer = events_df.writeStream.partitionBy("date").trigger(availableNow=True)
    writer.start(
        lake.bronze.path, checkpointLocation=str(tmp_path / "own")
    ).awaitTermination()
    with pytest.raises(UnsafeWriteError, match="file sink"):
        lake.bronze.append(bronze(spark, make_events_with_ids("11:00")))
    with pytest.raises(UnsafeWriteError, match="file sink"):
        run(pipeline.bronze_output(topic.log, lake))
    copied_table = compaction.compact(lake.bronze, lake.path("copy")).table
    copied_table.append(bronze(spark, make_events_with_ids("11:00")))
    assert copied_table.read().count() == 2


def test_partially_committed_batch_completes_without_duplicates(
    topic, lake, failing_move
):
    topic.send(*(event(at("10:00", day)) for day in range(3)))
    failing_move(lake.bronze.path)
    with pytest.raises(StreamingQueryException):
        run(pipeline.bronze_output(topic.log, lake))
    assert lake.bronze.read().count() == 1
    run(pipeline.bronze_output(topic.log, lake))
    assert rows(lake.bronze.read(), "event_time") == [
        (at("10:00", day),) for day in range(3)
    ]


def test_interrupted_compaction_completes_on_next_write(spark, lake, failing_move):
    for _ in range(2):
        lake.bronze.append(
            bronze(spark, [event(DAY_ONE), event(at("10:00", 1)), event(None)])
        )
    failing_move(lake.bronze.path)
    with pytest.raises(OSError, match="made up"):
        compaction.compact_in_place(lake.bronze)
    lake.bronze.append(bronze(spark, [event(DAY_ONE)]))
    assert lake.bronze.read().count() == 7
    assert len(data_files(lake.bronze.path)) == 4


def test_truncated_commit_file_falls_back_to_previous_commit(spark, lake):
    for batch_id in (0, 1):
        lake.bronze.append_once(bronze(spark, make_events_with_ids("10:00")), batch_id)
    Location(spark, f"{lake.bronze.path}/_commits/0").write_text(
        '{"number": 2, "cut off by a t'
    )
    assert lake.bronze.commits.last().batch_id == 1
    with pytest.raises(UnsafeWriteError, match="ahead"):
        lake.bronze.append_once(bronze(spark, make_events_with_ids("10:00")), 0)


def test_concurrent_write_aborts_overwrite(spark, lake):
    with pytest.raises(UnsafeWriteError, match="meanwhile"):
        with lake.bronze.commits.staging(replacing=True):
            lake.bronze.append_once(bronze(spark, make_events_with_ids("10:00")), 0)
    assert lake.bronze.read().count() == 1


def test_repair_restores_metrics_and_persists_after_next_batch(topic, lake):
    def read_metrics() -> dict:
        return {
            metric: value for metric, _, value in rows(served_metrics(store.read()))
        }

    store = lake.running_counts
    topic.send(*make_events_with_ids("10:00", "10:00:30", "10:01"))
    stream(topic, lake)
    files_to_delete = data_files(store.revisions.path)
    topic.send(*make_events_with_ids("10:30"))
    stream(topic, lake)
    baseline = read_metrics()
    for file in files_to_delete:
        Path(store.revisions.path, file).unlink()
    assert all(value < baseline[metric] for metric, value in read_metrics().items())

    repair_from_silver(lake.silver.read(), store)
    assert read_metrics() == baseline
    topic.send(*make_events_with_ids("10:31"))
    stream(topic, lake)
    assert read_metrics() == {metric: value + 1 for metric, value in baseline.items()}


def test_daily_stream_extends_loaded_history_and_cleans_up_scratch(spark, topic, lake):
    history_df = bronze(spark, [event(DAY_ONE, user_id=f"u{i}") for i in range(5)])
    daily_metrics.apply_delivery(history_df, 0, "bronze", lake)
    scratch_dir = Path(new_scratch_path(spark, "probe")).parent
    paths_before = set(scratch_dir.iterdir())
    topic.send(event(DAY_ONE, user_id="new"))
    run(live_metrics.daily_metrics_output(topic.log, lake))
    assert rows(daily_metrics.open_daily_metrics(lake).read(), "events", "users") == [
        (6, 6)
    ]
    assert set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "stepwise", [pipeline.bronze_output, pipeline.changelog_output]
)
def test_corrections_are_independent_of_batch_boundaries(topic, lake, stepwise):
    for batch in (
        make_events_with_ids("10:00", "10:30"),
        make_events_with_ids("10:00:30"),
    ):
        topic.send(*batch)
        run(stepwise(topic.log, lake))
    run(
        pipeline.bronze_output(topic.log, lake),
        pipeline.changelog_output(topic.log, lake),
    )
    counts = dict(rows(lake.running_counts.read(), *COUNT_COLUMNS))
    counts |= dict(rows(late_events.corrected_counts(lake), *COUNT_COLUMNS))
    assert counts == {at("10:00"): 2, at("10:30"): 1}


def test_rocksdb_state_store_preserves_counts_across_restart(topic, lake):
    state = StateOptions(window_store="rocksdb", window_partitions=3)
    for batch in (
        make_events_with_ids("10:00"),
        make_events_with_ids("10:00:30", "10:10"),
    ):
        topic.send(*batch)
        stream(topic, lake, state=state)
    assert rows(flatten_silver(lake.silver.read()), *COUNT_COLUMNS) == [
        (at("10:00"), 2)
    ]
    snapshots = Path(lake.progress("silver")).glob("state/0/*/*.zip")
    assert {snapshot.parent.name for snapshot in snapshots} == {"0", "1", "2"}
