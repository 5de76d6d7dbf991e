"""Offline tests for tables, scratch space, and the Kafka and search index adapters."""

import base64
import http.client
import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from eventlake.operators.bulk import audit_calls, build_bulk_entries
from eventlake.operators.windows import flatten_silver
from eventlake.schemas import WINDOW_KEY
from eventlake.sources import changelog
from eventlake.sources.message_log import (
    FileLog,
    KafkaLog,
    from_kafka_records,
    open_log,
)
from eventlake.sources.search_index import http_sender, post_entries
from eventlake.sources.tables import LakeTable
from eventlake.sources.workspace import shared_root
from eventlake.streaming.runner import run
from eventlake.streaming.serving import (
    DeliveryError,
    deliver_counts,
    open_index_calls,
    index_output,
)
from tests.building import DAY_ONE, at, event, rows, silver


def counts(spark, *entries):
    counts_df = flatten_silver(silver(spark, [(DAY_ONE, *entry) for entry in entries]))
    return counts_df.selectExpr("*", "0 AS hour")


def make_stub_sender(status: int, item_status: int = 201):
    """Return a stub sender whose bulk response echoes the request's document IDs."""

    def send(payload: bytes) -> tuple[int, str]:
        actions = [json.loads(line)["index"] for line in payload.splitlines()[::2]]
        items = [{"index": {**action, "status": item_status}} for action in actions]
        return status, json.dumps({"items": items})

    return send


def test_interrupted_upsert_completes_on_next_upsert(spark, lake, monkeypatch):
    table = lake.current_counts
    original_replace = LakeTable.replace_partitions
    table.create(counts(spark, ("kept", 1), (None, 1)))

    def write_partial_then_fail(self, staged_df):
        original_replace(self, staged_df.filter("event_type IS NULL"))
        raise OSError("a crash that is made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LakeTable, "replace_partitions", write_partial_then_fail)
        table.upsert(counts(spark, (None, 2)), WINDOW_KEY)
    table.upsert(counts(spark, ("new", 3)), WINDOW_KEY)
    assert rows(table.read(), "event_type", "event_count") == [
        (None, 2),
        ("kept", 1),
        ("new", 3),
    ]


def test_upsert_handles_null_and_extreme_date_partitions(spark, lake):
    def make_updates_df(name: str):
        dates = "NULL, DATE '0001-01-01', DATE '55970-01-01'"
        return spark.sql(f"SELECT '{name}' AS name, explode(array({dates})) AS date")

    table = lake.table("names", "name STRING, date DATE")
    for name in "aba":
        table.upsert(make_updates_df(name), ["name", "date"])
    assert rows(table.read().groupBy("name").count()) == [("a", 3), ("b", 3)]


def test_replace_partitions_rejects_unpartitioned_table(spark, lake):
    table = replace(lake.current_counts, partition_by=())
    with pytest.raises(ValueError, match="no partitions"):
        table.replace_partitions(counts(spark))


def test_changelog_read_starts_from_latest_snapshot(spark, lake):
    schema = "name STRING, value INT"
    table = replace(lake.changelog("values", schema, ("name",)), snapshot_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"a": None}, {None: 3}, {"b": 4}, {}]
    ):
        for _ in range(2):
            table.upsert(spark.createDataFrame(list(changes.items()), schema), batch_id)
        expected |= changes
        assert dict(rows(table.read())) == expected
    assert any("_snapshots/3-" in path for path in table.read().inputFiles())


def test_changelog_snapshots_changed_sections_and_deletes_only_own_snapshots(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(changelog, "_REVISIONS_PER_BLOCK", 2)
    base_table = lake.changelog(
        "values", "name INT, value INT", ("name",), section="name DIV 10"
    )
    previous_instance, table = (replace(base_table, snapshot_every=1) for _ in range(2))
    for batch_id, name in enumerate([0, 10, 1, 1, 2]):
        changes_df = spark.sql(f"SELECT {name} AS name, {batch_id} AS value")
        (table if batch_id else previous_instance).upsert(changes_df, batch_id)
    assert rows(table.read()) == [(0, 0), (1, 3), (2, 4), (10, 1)]
    assert table.revisions.read().count() == 5
    assert all(
        "block=2/" in path or "/_snapshots/" in path
        for path in table.read().inputFiles()
    )
    section_dirs = Path(table.revisions.path).glob("_snapshots/*/section=*")
    actual = {
        (path.parent.name.partition("-")[0], path.name[-1]) for path in section_dirs
    }
    assert actual == {("0", "0"), ("1", "1"), ("3", "0"), ("4", "0")}


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert shared_root(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)


def test_kafka_log_uses_acks_all_and_earliest_offsets(spark, tmp_path: Path):
    assert isinstance(open_log(spark, str(tmp_path)), FileLog)
    log = open_log(
        spark, "kafka://one.example:9092,two.example:9092/events", batch_size=500
    )
    assert log == KafkaLog(spark, "one.example:9092,two.example:9092", "events", 500)
    producer_options = {"topic": "events", "kafka.acks": "all", "kafka.retries": "3"}
    consumer_options = {
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert producer_options.items() < log.producer_options().items()
    assert consumer_options.items() < log.consumer_options().items()


def test_converted_kafka_records_match_file_log_schema(spark, topic):
    records_df = spark.createDataFrame(
        [],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,"
        "timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>",
    )
    assert from_kafka_records(records_df).dtypes == topic.log.read().dtypes


def test_http_sender_uses_basic_auth_and_handles_timeout(monkeypatch):
    mock_https = MagicMock()
    monkeypatch.setattr(http.client, "HTTPSConnection", mock_https)
    connection = mock_https.return_value
    connection.getresponse.return_value = MagicMock(status=307, read=lambda: b"moved")
    # The URL and credentials are dummy test values.
    send = http_sender("https://index.example:9200/base/", "name", "word")

    assert send(b"payload") == (307, "moved")
    mock_https.assert_called_once_with("index.example:9200", timeout=30)
    headers = {
        "Authorization": f"Basic {base64.b64encode(b'name:word').decode()}",
        "Content-Type": "application/x-ndjson",
    }
    connection.request.assert_called_once_with(
        "POST", "/base/_bulk", b"payload", headers
    )
    connection.getresponse.side_effect = TimeoutError
    assert send(b"payload") == (None, None)


def test_bulk_requests_respect_batch_size_and_stop_on_http_error(spark):
    entries_df = build_bulk_entries(
        counts(spark, *[("view", i) for i in range(5)])
    ).repartition(1)
    assert rows(post_entries(entries_df, make_stub_sender(200), 2), "documents") == [
        (1,),
        (2,),
        (2,),
    ]
    assert rows(post_entries(entries_df, make_stub_sender(503), 2), "http_status") == [
        (503,)
    ]


def test_delivery_skips_empty_batch_and_raises_on_item_failure(spark, lake):
    calls_table = open_index_calls(lake)
    failing_sender = make_stub_sender(200, item_status=429)
    deliver_counts(counts(spark), 0, failing_sender, calls_table)
    assert calls_table.read().isEmpty()
    with pytest.raises(DeliveryError, match="batch 1"):
        deliver_counts(counts(spark, ("view", 1)), 1, failing_sender, calls_table)


def test_rejected_batch_is_retried_with_same_document_id(topic, lake):
    topic.send(event(at("10:00"), None))
    with pytest.raises(StreamingQueryException, match="DeliveryError"):
        run(index_output(topic.log, lake, make_stub_sender(503)))
    run(index_output(topic.log, lake, make_stub_sender(200)))
    topic.send(event(at("09:00")))
    run(index_output(topic.log, lake, make_stub_sender(503)))

    calls_df = open_index_calls(lake).read()
    audit = rows(audit_calls(calls_df), "batch_id", "outcome", "resend")
    assert audit == [(0, "refused", False), (0, "stored", False)]
    [(body,)] = rows(calls_df.select("body").distinct())
    assert json.loads(body)["items"][0]["index"]["_id"]
