"""Test the streaming applications across micro-batches, restarts and crashes."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import year

from eventlake import schemas
from eventlake.jobs.daily_metrics import open_daily_metrics
from eventlake.jobs.ingestion import get_request_statuses
from eventlake.sources.changelog import BatchedTable
from eventlake.sources.message_log import FileLog
from eventlake.sources.tables import LakeTable, Sink
from eventlake.streaming import (
    intake,
    late_events,
    live_metrics,
    pipeline,
    serving,
    users,
)
from eventlake.streaming.runner import NO_TRIGGER_DELAY, Output, run
from tests.building import DAY_ONE, at, data_files, event, rows
from tests.samples import utc, write_table

COUNT_COLUMNS = ("window_start", "event_type", "event_count")


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Run an output so that it fails after writing its batch but before the checkpoint commit."""

    def run_and_crash(
        output: Output, table_cls: type = BatchedTable, method: str = "write"
    ) -> None:
        original_write = getattr(table_cls, method)

        def write_then_fail(*args) -> None:
            original_write(*args)
            raise OSError("a crash that is made up for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(table_cls, method, write_then_fail)
            run(output)

    return run_and_crash


def test_outputs_handle_watermarks_and_late_events_across_batches(topic, lake):
    outputs = pipeline.pipeline_outputs(topic.log, lake)
    outputs += [
        serving.upsert_output(topic.log, lake),
        late_events.late_output(topic.log, lake),
    ]
    for batch in (
        {"10:00:10": "click", "10:00:50": "click", "10:01:00": "view"},
        {"10:00:30": "click", "10:05:00": "view"},
        {
            "10:00:40": "click",
            "10:02:59": "click",
            "10:03:00": None,
            "10:05:30": "view",
        },
        {"10:03:10": None, "10:09:00": "view"},
    ):
        topic.send(*(event(at(time), event_type) for time, event_type in batch.items()))
        run(*outputs)

    finalized = [(at("10:00"), "click", 3), (at("10:01"), "view", 1)]
    finalized += [(at("10:03"), None, 2), (at("10:05"), "view", 2)]
    assert lake.bronze.read().count() == 11
    assert rows(lake.silver.read(), "window.start", *COUNT_COLUMNS[1:]) == finalized
    assert rows(lake.running_counts.read(), *COUNT_COLUMNS) == [
        *finalized,
        (at("10:09"), "view", 1),
    ]
    assert rows(lake.current_counts.read(), *COUNT_COLUMNS) == [
        *finalized,
        (at("10:09"), "view", 1),
    ]
    clicks_df = lake.running_counts.revisions.read().filter("event_type = 'click'")
    assert rows(clicks_df, "revision", "event_count") == [(1, 2), (2, 3)]
    assert rows(late_events.open_late_events(lake).read(), "event_time", "cutoff") == [
        (at("10:00:40"), at("10:03")),
        (at("10:02:59"), at("10:03")),
    ]


def test_rerun_is_idempotent_and_preserves_existing_files(topic, lake):
    outputs = pipeline.pipeline_outputs(topic.log, lake)
    outputs.append(intake.quarantine_output(topic.log, lake))
    topic.send(event(at("10:00")), event(at("10:30")), b"made-up junk")
    run(*outputs)
    initial_files = data_files(lake.root)
    run(*outputs)
    assert data_files(lake.root) == initial_files

    topic.send(event(at("09:00")))
    run(*outputs)
    assert data_files(lake.root) > initial_files
    assert rows(lake.running_counts.revisions.read(), "revision") == [(1,), (1,)]


def test_first_batch_counts_events_of_any_age(topic, lake):
    times = [utc(1, 1, 1), utc(1969, 12, 31, 23, 59), utc(1970, 1, 1), DAY_ONE]
    topic.send(*map(event, times))
    run(*pipeline.pipeline_outputs(topic.log, lake))
    assert rows(lake.running_counts.read(), "window_start") == [
        (time,) for time in times
    ]
    assert rows(lake.silver.read(), "date") == [(time.date(),) for time in times[:-1]]


def test_milliseconds_sent_as_seconds_do_not_stop_the_stream(topic, lake):
    future_events = [
        {"user_id": "u1", "event_time": time} for time in (1704103200000, 9 * 10**12)
    ]
    topic.send(*future_events, event(DAY_ONE))
    run(
        *pipeline.pipeline_outputs(topic.log, lake),
        serving.upsert_output(topic.log, lake),
    )
    for table in (lake.bronze, lake.current_counts):
        assert rows(table.read().select(year("date"))) == [(2024,), (55970,), (287168,)]


def test_one_failing_output_stops_the_others(spark, topic, lake):
    def fail_batch(batch_df, batch_id):
        raise OSError("a failure that is made up for the test")

    topic.send(event(DAY_ONE))
    failing_output = Output(
        lake,
        "broken",
        Sink(topic.log.read_stream().writeStream.foreachBatch(fail_batch)),
    )
    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run(
            pipeline.silver_output(topic.log, lake),
            failing_output,
            every=NO_TRIGGER_DELAY,
        )
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_upsert_is_idempotent_on_replay(topic, lake, crash_after_writing):
    output = serving.upsert_output(topic.log, lake)
    topic.send(event(at("23:59"), None), event(at("00:00", day=1), None))
    run(output)
    first_day_files = data_files(f"{lake.current_counts.path}/date=2024-01-01")
    topic.send(event(at("00:00:30", day=1), None))
    crash_after_writing(output, LakeTable, "upsert")
    run(output)
    expected = [(at("23:59"), None, 1), (at("00:00", day=1), None, 2)]
    assert rows(lake.current_counts.read(), *COUNT_COLUMNS) == expected
    assert data_files(f"{lake.current_counts.path}/date=2024-01-01") == first_day_files


def test_upsert_rewrites_only_affected_hour_partitions(topic, lake):
    output = serving.upsert_output(topic.log, lake)
    topic.send(event(at("09:00")), event(at("10:00")))
    run(output)
    initial_files = data_files(lake.current_counts.path)
    topic.send(event(at("10:00:30")))
    run(output)
    unchanged_files = initial_files & data_files(lake.current_counts.path)
    assert [file.parent.name for file in unchanged_files] == ["hour=9"]


def test_deduplication_state_survives_crash_and_is_evicted_after_window_closes(
    spark, topic, lake, crash_after_writing, tmp_path
):
    output = live_metrics.distinct_counts_output(topic.log, lake)
    event_a = event(at("10:00"), event_id="a")
    empty_id_event = event(at("10:00"), event_id="")
    topic.send(event_a, event_a, empty_id_event)
    run(output)
    same_id_other_time = event(at("10:00:01"), event_id="a")
    topic.send(
        event_a, empty_id_event, same_id_other_time, event(at("10:30"), event_id="b")
    )
    crash_after_writing(output)
    run(output)
    topic.send(event_a)
    run(output)
    expected = [(at("10:00"), "view", 4), (at("10:30"), "view", 1)]
    assert rows(live_metrics.read_distinct_counts(lake)) == expected
    # Copy the checkpoint: the lake path contains a space, which Spark's state reader cannot handle.
    checkpoint_dir = shutil.copytree(lake.progress(output.name), tmp_path / "progress")
    state_df = spark.read.format("statestore").load(str(checkpoint_dir))
    assert rows(state_df, "key.event_id") == [("b",)]


def test_daily_metrics_count_partially_applied_batch_once(
    topic, lake, crash_after_writing
):
    output = live_metrics.daily_metrics_output(topic.log, lake)
    topic.send(event(at("10:00")))
    run(output)
    topic.send(event(at("01:00")), event(at("11:00"), user_id="u2"))
    crash_after_writing(output, LakeTable, "replace_partitions")
    run(output)
    assert rows(open_daily_metrics(lake).read(), "events", "users") == [(3, 2)]


def test_live_metrics_are_updated_across_batches(topic, lake):
    for batch in (
        [event(DAY_ONE, user_id=""), event(DAY_ONE)],
        [event(DAY_ONE, "error")],
    ):
        topic.send(*batch)
        run(live_metrics.live_users_output(topic.log, lake))
        run(live_metrics.live_trends_output(topic.log, lake))
    estimates = rows(
        live_metrics.open_live_users(lake).read(), "grain", "events", "active_users"
    )
    assert estimates == [("hour", 3, 2), ("minute", 3, 2)]
    assert (
        rows(live_metrics.open_live_trends(lake).read(), "events", "errors")
        == [(3, 1)] * 5
    )


def test_session_is_appended_only_after_it_closes(topic, lake):
    def send_and_read_sessions(*events):
        topic.send(*events)
        run(users.sessions_output(topic.log, lake))
        return rows(users.open_finished_sessions(lake).read())

    assert send_and_read_sessions(event(at("10:00"))) == []
    event_before_close = event(at("11:01:59.999"), user_id="u2")
    assert (
        send_and_read_sessions(event(at("10:30"), "purchase"), event_before_close) == []
    )
    session = ("u1", at("10:00"), at("10:30"), 2, 1)
    assert send_and_read_sessions(event(at("11:02"), user_id="u2")) == [session]


def test_out_of_order_event_does_not_overwrite_latest_event(
    topic, lake, crash_after_writing
):
    output = users.user_states_output(topic.log, lake)
    topic.send(event(at("10:00"), "view"), event(at("10:00"), None))
    run(output)
    topic.send(event(utc(1960, 1, 1), "click"))
    crash_after_writing(output)
    run(output)
    expected = ("u1", 3, utc(1960, 1, 1), at("10:00"), None, "web")
    assert rows(users.open_user_states(lake).read()) == [expected]


def test_purchases_are_attributed_to_clicks_across_batches(
    topic, lake, crash_after_writing
):
    output = users.attribution_output(topic.log, lake)

    def send_and_read_attributions(batch: dict[str, str]):
        topic.send(*(event(at(time), event_type) for time, event_type in batch.items()))
        crash_after_writing(output)
        run(output)
        attributed_df = users.open_attributed_purchases(lake).read()
        return rows(attributed_df, "purchase_time", "click_time", "arrived_late")

    early_match = (at("09:05"), at("09:00"), False)
    first_batch = {
        "09:00": "click",
        "09:05": "purchase",
        "10:00": "click",
        "10:10": "purchase",
    }
    assert send_and_read_attributions(first_batch) == [
        early_match,
        (at("10:10"), at("10:00"), False),
    ]
    updated_match = (at("10:10"), at("10:09"), False)
    assert send_and_read_attributions({"10:09": "click"}) == [
        early_match,
        updated_match,
    ]
    assert send_and_read_attributions({"09:06": "purchase", "10:19": "purchase"}) == [
        early_match,
        (at("09:06"), None, True),
        updated_match,
        (at("10:19"), at("10:09"), False),
    ]


def test_every_message_is_either_valid_or_quarantined(spark, data_root, lake):
    log = FileLog(spark, str(data_root / "sf0.001" / "topic_messages.parquet"))
    run(intake.valid_events_output(log, lake), intake.quarantine_output(log, lake))
    valid_df = intake.open_valid_events(lake).read()
    quarantined_df = intake.open_quarantine(lake).read()
    assert valid_df.count() + quarantined_df.count() == log.read().count()
    assert quarantined_df.drop("reason").exceptAll(log.read().drop("headers")).isEmpty()


def test_enrichment_parses_metadata_into_typed_columns(topic, lake):
    valid = {
        "page": "/shelf/7?x=1",
        "country": " de",
        "amount": "-12.50",
        "currency": "eur",
    }
    invalid = {"page": "shelf", "country": "Germany", "amount": "n/a", "currency": None}
    topic.send(
        event(DAY_ONE, " Purchase", metadata=valid),
        event(DAY_ONE, "x", metadata=invalid),
    )
    run(intake.enrichment_output(topic.log, lake))
    enriched_df = intake.open_enriched_events(lake).read()
    assert rows(enriched_df, "stage", "section", "country", "amount", "currency") == [
        ("buying", "/shelf", "DE", -12.5, "EUR"),
        ("other", None, None, None, None),
    ]


def test_published_ids_are_stable_across_restarts(spark, lake, tmp_path: Path):
    input_dir = tmp_path / "inbox"
    log = FileLog(spark, lake.path("log"))
    input_dir.mkdir()
    requests_df = LakeTable(
        spark, str(input_dir), schemas.REQUEST_SCHEMA, partition_by=()
    ).read_stream()
    valid_body = '{"user_id":"u1","event_type":"view","source":"web","event_time":0}'
    snapshots = []
    for request_id, body in enumerate([valid_body, "{}", valid_body]):
        write_table(
            input_dir / f"{request_id}.parquet",
            "ingest_requests",
            [(request_id, DAY_ONE, body)],
        )
        run(*intake.ingestion_outputs(requests_df, log, lake))
        snapshots.append(
            rows(
                get_request_statuses(log, lake.rejected_requests),
                "request_id",
                "status",
                "event_id",
            )
        )
    assert [status for _, status, _ in snapshots[-1]] == [201, 422, 201]
    assert snapshots[:2] == [snapshots[-1][:1], snapshots[-1][:2]]
    assert log.read().select(*schemas.LOG_POSITION).dropna().distinct().count() == 2
