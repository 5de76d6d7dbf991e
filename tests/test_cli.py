"""End-to-end tests of the data lake workflow through the CLI."""

import json
import shutil

import pytest

from eventlake.cli import main
from eventlake.functions.lateness import ALLOWED_LATENESS
from eventlake.streaming.applications import APPLICATIONS
from tests.building import data_files


@pytest.fixture
def cli(spark, capsys):
    def run_command(command: str, exit_code: int = 0) -> list[str]:
        assert main(command.split(), spark) == exit_code
        return capsys.readouterr().out.splitlines()

    return run_command


def test_end_to_end_from_ingestion_to_archive_repair(cli, spark, data_root, tmp_path):
    requests_path = data_root / "sf0.001" / "ingest_requests.parquet"
    log_path = tmp_path / "log"
    live_lake = tmp_path / "live"
    archive_lake = tmp_path / "archive"
    cli(f"check-freshness --lake {live_lake}", exit_code=1)
    cli(f"ingest --requests {requests_path} --log {log_path} --lake {live_lake}")
    cli(f"stream --log {log_path} --lake {live_lake}")
    cli(f"check-freshness --lake {live_lake} --data-only")
    cli(f"check-freshness --lake {live_lake} --as-of 2999-01-01", exit_code=1)
    published_count = spark.read.parquet(str(log_path)).count()
    hourly_metrics = cli(f"metrics activity-windows --lake {live_lake}")
    assert (
        sum(json.loads(line)["events"] for line in hourly_metrics)
        == published_count
        > 0
    )

    files_before = data_files(f"{live_lake}/bronze/user_events")
    compacted_partitions = cli(f"compact bronze --lake {live_lake}")
    assert len(data_files(f"{live_lake}/bronze/user_events") - files_before) == len(
        compacted_partitions
    )
    shutil.rmtree(live_lake / "checkpoints")
    cli(f"stream --log {log_path} --lake {live_lake}", exit_code=1)
    for job in ("merge", "recover"):
        [merge_summary] = cli(f"{job} --log {log_path} --lake {live_lake}")
        assert json.loads(merge_summary) == {
            "action": "present",
            "count": published_count,
        }
    cli(f"stream --log {log_path} --lake {live_lake} --window-store rocksdb")
    assert cli(f"metrics activity-windows --lake {live_lake}") == hourly_metrics
    assert {
        json.loads(sink)["status"] for sink in cli(f"progress --lake {live_lake}")
    } == {"healthy"}
    cli(f"inventory --lake {live_lake} --prefix bronze/ --target {tmp_path}/objects")
    assert spark.read.parquet(f"{tmp_path}/objects").filter(
        "NOT hidden"
    ).count() == len(compacted_partitions)

    cli(f"compact bronze --lake {live_lake} --target {archive_lake}/bronze/user_events")
    cli(f"backfill --lake {archive_lake} --first 1970-01-01 --last 2099-01-01")
    cli(f"register --lake {archive_lake}")
    assert (
        spark.sql("SELECT sum(event_count) FROM user_metrics").first()[0]
        == published_count
    )
    [repair_summary] = cli(f"repair --lake {archive_lake}")
    assert cli(f"metrics activity-windows --lake {archive_lake}") == hourly_metrics
    cli(f"export --lake {archive_lake} --target {tmp_path}/payloads")
    assert (
        spark.read.text(f"{tmp_path}/payloads").count()
        == 2 * json.loads(repair_summary)["count"]
    )
    cli(f"rollup --lake {archive_lake}")
    weekly_df = spark.read.parquet(f"{archive_lake}/gold/rollups/grain=week")
    assert weekly_df.groupBy().sum("events").first()[0] == published_count
    cli(f"dedup --lake {live_lake} --target {tmp_path}/unique")
    assert (
        spark.read.parquet(f"{tmp_path}/unique").groupBy().sum("copies").first()[0]
        == published_count
    )
    cli(f"republish --lake {archive_lake} --log {tmp_path}/again")
    assert spark.read.parquet(f"{tmp_path}/again").count() == published_count


def test_query_writes_result_to_parquet(cli, spark, data_root, tmp_path):
    cli(
        f"query activity_heatmap --data {data_root / 'sf0.001'} --output {tmp_path}/result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 168


def test_output_checkpoint_names_match_application_names(topic, lake, monkeypatch):
    # The URL and credentials are dummy values.
    for name, value in {
        "URL": "https://index.example",
        "USERNAME": "a",
        "PASSWORD": "b",
    }.items():
        monkeypatch.setenv(f"EVENTLAKE_INDEX_{name}", value)
    outputs = [
        build(topic.log, lake, ALLOWED_LATENESS) for build in APPLICATIONS.values()
    ]
    assert [output.name for output in outputs] == list(APPLICATIONS)
