"""Tests for the on-disk output and idempotency of batch jobs."""

import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    from_json,
    isnotnull,
    lit,
    unix_date,
)

from eventlake.jobs import compaction, daily_metrics, ingestion, reprocessing, serving
from eventlake.jobs.evolution import append_with_promoted_columns
from eventlake.jobs.monitor import StaleOutputError, check_freshness
from eventlake.operators import lake_listing
from eventlake.operators.windows import flatten_silver
from eventlake.sources.catalog import register_table
from eventlake.sources.lake import BRONZE_PREFIX, SILVER_PREFIX
from eventlake.sources.listing import list_objects
from eventlake.sources.message_log import FileLog
from eventlake.sources.tables import create_empty_df
from eventlake.streaming.pipeline import bronze_output, silver_output
from eventlake.streaming.runner import run
from tests.building import (
    DAY_ONE,
    at,
    bronze,
    data_files,
    event,
    create_df,
    rows,
    silver,
)


def test_backfill_overwrites_only_partitions_in_date_range(spark, lake):
    lake.silver.create(
        silver(spark, [(at("10:00", day), "stale", 9) for day in (0, 0, 1, 2, 3)])
    )
    out_of_range_files = {
        path for path in data_files(lake.silver.path) if path.parts[0][-1] in "14"
    }
    bronze_df = bronze(spark, [event(at("10:00", day)) for day in (0, 1, 1)])
    for _ in range(2):
        reprocessing.backfill(
            bronze_df, lake.silver, date(2024, 1, 2), date(2024, 1, 3)
        )
        assert rows(
            lake.silver.read(), "window.start", "event_type", "event_count"
        ) == [
            (at("10:00"), "stale", 9),
            (at("10:00"), "stale", 9),
            (at("10:00", 1), "view", 2),
            (at("10:00", 3), "stale", 9),
        ]
        assert data_files(lake.silver.path) > out_of_range_files
    assert (
        len(list(Path(lake.silver.path).glob("_retired/*/date=2024-01-03/*.parquet")))
        == 1
    )


def test_replace_dates_handles_null_and_extreme_dates_and_empty_input(spark, lake):
    def make_dates_df(*days):
        epoch_day = lit(list(days))[col("id")].cast("int")
        return spark.range(len(days)).withColumn("date", date_from_unix_date(epoch_day))

    def read_epoch_days():
        return [day for (day,) in rows(table.read().select(unix_date("date")))]

    table = lake.table("dated", "id BIGINT, date DATE")
    expected_days = [None, -800_000, 0, 0, 19_000_000]
    table.create(make_dates_df(*expected_days, 7))
    table.replace_dates(make_dates_df(*expected_days))
    assert read_epoch_days() == expected_days
    for empty_df in (
        make_dates_df(0).filter("id > 0"),
        create_empty_df(spark, table.schema),
    ):
        table.replace_dates(make_dates_df(1))
        assert read_epoch_days() == [1]
        table.replace_dates(empty_df)
        assert read_epoch_days() == []


def test_merge_is_idempotent(spark, topic, lake):
    lake.bronze.create(bronze(spark, [event(DAY_ONE, event_id="old")] * 2))
    new_events = [
        event(at("10:00", 1), event_type, event_id="new")
        for event_type in ("first", "second")
    ]
    topic.send(event(DAY_ONE, event_id="old"), *new_events, b"made-up junk")
    for actions in (["present", "inserted", "repeat"], ["present"] * 3):
        merged_df = reprocessing.merge_messages(topic.log.read(), lake)
        expected = list(zip(range(4), [*actions, "no_id"], [2, 1, 1, None]))
        assert rows(merged_df, "log_offset", "action", "bronze_rows") == expected
        assert rows(lake.bronze.read(), "event_id", "event_type", "date") == [
            ("new", "first", date(2024, 1, 2)),
            *[("old", "view", date(2024, 1, 1))] * 2,
        ]
        quarantined_df = reprocessing.open_unidentified_messages(lake).read()
        assert rows(quarantined_df, "value") == [(b"made-up junk",)]


def test_deduplication_preserves_metadata_of_retained_row(spark, lake):
    duplicates = [
        event(at(f"1{n}:00"), event_id="a", metadata={"n": f"{9 - n}"})
        for n in (1, 0, 2)
    ]
    deduplicated_df = reprocessing.write_deduplicated_events(
        bronze(spark, duplicates), lake.path("unique")
    ).read()
    assert rows(deduplicated_df, "event_time", "metadata", "copies") == [
        (at("10:00"), [("n", "9")], 3)
    ]


def test_deduplication_handles_duplicate_map_keys_from_other_writers(spark, lake):
    duplicate_key_map = from_json(
        lit('{"k": "old", "k": "new"}'), "MAP<STRING, STRING>"
    )
    events = bronze(spark, [event(DAY_ONE, event_id="a")]).withColumn(
        "metadata", duplicate_key_map
    )
    table = reprocessing.write_deduplicated_events(events, lake.path("unique"))
    assert rows(table.read(), "metadata") == [([("k", "new")],)]


def test_apply_delivery_is_idempotent_and_rewrites_only_affected_partitions(
    spark, lake
):
    history_df = bronze(spark, [event(at("10:00", day)) for day in (0, 1)])
    daily_metrics.apply_delivery(history_df, 0, "history", lake)
    unaffected_partition = (
        f"{daily_metrics.open_daily_metrics(lake).path}/date=2024-01-01"
    )
    files_before = data_files(unaffected_partition)
    event_time = at("11:00", 1)
    batch_df = bronze(
        spark,
        [event(event_time), event(event_time, user_id="u2"), event(event_time, None)],
    )
    for _ in range(2):
        daily_metrics.apply_delivery(batch_df, 0, "log", lake)
        assert rows(daily_metrics.read_changes_excluding_origin(lake, "history")) == [
            (date(2024, 1, 1), "view", 1, 1, "kept"),
            (date(2024, 1, 2), None, 1, 1, "inserted"),
            (date(2024, 1, 2), "view", 3, 2, "updated"),
        ]
    assert data_files(unaffected_partition) == files_before


def test_repair_rerun_writes_no_files(spark, lake):
    table = lake.running_counts
    table.upsert(
        flatten_silver(silver(spark, [(DAY_ONE, None, 9), (DAY_ONE, "own", 1)]))
    )
    silver_df = silver(
        spark, [(DAY_ONE, None, 2), (DAY_ONE, None, 2), (DAY_ONE, "new", 3)]
    )
    assert rows(serving.repair_from_silver(silver_df, table).drop("window_start")) == [
        (None, 4, 9, "updated"),
        ("new", 3, None, "inserted"),
        ("own", 1, 1, "kept"),
    ]
    files = data_files(table.revisions.path)
    assert (
        rows(serving.repair_from_silver(silver_df, table), "action") == [("kept",)] * 3
    )
    assert data_files(table.revisions.path) == files


def test_export_keeps_action_and_document_lines_in_same_file(spark, tmp_path: Path):
    counts = silver(spark, [(DAY_ONE, "a\nb", count) for count in range(5)]).coalesce(1)
    serving.export_payloads(counts, str(tmp_path / "some"), documents_per_file=2)
    payloads = [path.read_text() for path in (tmp_path / "some").glob("part-*")]
    assert sorted(payload.count("\n") for payload in payloads) == [2, 4, 4]
    assert all(
        payload.startswith('{"index"') and payload.endswith('"}\n')
        for payload in payloads
    )

    serving.export_payloads(counts.limit(0), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_compaction_sizes_files_and_preserves_rows_and_columns(spark, lake):
    large_partition = [event(DAY_ONE, event_id=f"{i * 7919:x}") for i in range(3000)]
    small_partitions = [event(at("10:00", 1), metadata={"build": "7"}), event(None)]
    lake.bronze.append(bronze(spark, large_partition + small_partitions))
    evolved_table = append_with_promoted_columns(
        bronze(spark, large_partition + small_partitions), lake.bronze, {"build": "INT"}
    )
    files_before = data_files(lake.bronze.path)

    compacted = compaction.compact(
        lake.bronze, lake.path("compacted"), target_bytes=12_000
    )
    null_date_stats, large_stats, small_stats = rows(compacted.files)
    assert (null_date_stats[1:], small_stats[1:]) == ((2, 1), (2, 1))
    assert (
        large_stats[2] == len(data_files(f"{compacted.table.path}/date=2024-01-01")) > 2
    )
    assert rows(compacted.table.read(), *evolved_table.columns) == rows(
        evolved_table.read()
    )
    assert data_files(lake.bronze.path) == files_before
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        compaction.compact(lake.bronze, compacted.table.path)


def write_skewed_partitions(spark, path, num_rows, files):
    """Write synthetic events to two date partitions with a 90/10 skew and `files` files each."""
    events = spark.range(0, num_rows, 1, files).selectExpr(
        "sha2(string(id), 256) AS event_id",
        "date'2024-01-01' + int(id % 10 = 0) AS date",
    )
    events.write.partitionBy("date").mode("append").parquet(path)


def get_shuffle_read_bytes(spark):
    """Return the cumulative shuffle read bytes across all tasks."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleRead()


def test_compaction_does_not_shuffle_rows(spark, lake):
    write_skewed_partitions(spark, lake.bronze.path, 40_000, files=8)
    shuffle_bytes_before = get_shuffle_read_bytes(spark)
    compacted = compaction.compact_in_place(lake.bronze)
    assert get_shuffle_read_bytes(spark) - shuffle_bytes_before < 40_000
    assert rows(compacted.files, "files_before", "files_after") == [(8, 1), (8, 1)]
    assert lake.bronze.read().select("event_id").distinct().count() == 40_000


def test_compaction_bin_packs_uneven_files_without_modifying_session(spark, lake):
    write_skewed_partitions(spark, lake.bronze.path, 28_000, files=4)
    write_skewed_partitions(spark, lake.bronze.path, 400, files=20)
    conf_before = spark.conf.getAll
    target_bytes = 1_000_000
    compacted = compaction.compact(lake.bronze, lake.path("copy"), target_bytes)
    assert rows(compacted.files) == [
        (date(2024, 1, 1), 24, 2),
        (date(2024, 1, 2), 24, 1),
    ]
    assert all(
        file.stat().st_size <= target_bytes
        for file in Path(lake.path("copy")).rglob("*.parquet")
    )
    assert rows(compacted.table.read(), "event_id") == rows(
        lake.bronze.read(), "event_id"
    )
    assert spark.conf.getAll == conf_before
    assert compacted.table.spark is compacted.files.sparkSession is spark
    larger_target_result = compaction.compact(
        lake.bronze, lake.path("whole"), 1_400_000
    )
    assert rows(larger_target_result.files, "files_after") == [(1,), (1,)]


def test_compaction_handles_null_and_extreme_dates_across_batched_writes(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(compaction, "_DATES_PER_WRITE", 2)
    days = [None, -800_000, 0, 19_723, 19_000_000]
    events = spark.range(0, 2, 1, 2).select(explode(lit(days)).alias("day"))
    events = events.selectExpr("'e' AS event_id", "date_from_unix_date(day) AS date")
    events.write.partitionBy("date").parquet(lake.bronze.path)
    files = compaction.compact(lake.bronze, lake.path("copy")).files
    assert rows(files.withColumn("date", unix_date("date"))) == [
        (day, 2, 1) for day in days
    ]


def test_compaction_filters_by_date_range(spark, lake):
    lake.bronze.create(bronze(spark, [event(at("10:00", day)) for day in range(4)]))
    dates = date(2024, 1, 2), date(2024, 1, 3)
    compacted_table = compaction.compact(
        lake.bronze, lake.path("copy"), dates=dates
    ).table
    assert rows(compacted_table.read(), "date") == [(day,) for day in dates]


def test_compaction_raises_on_row_count_mismatch(spark, lake, monkeypatch):
    lake.bronze.create(bronze(spark, [event(DAY_ONE), event(None)]))
    original_scan = compaction._scan
    target_path = lake.path("copy")

    def lossy_scan(table):
        return original_scan(table).filter(
            isnotnull("date") | lit(table.path != target_path)
        )

    monkeypatch.setattr(compaction, "_scan", lossy_scan)
    with pytest.raises(compaction.CompactionError, match="-1 rows"):
        compaction.compact(lake.bronze, target_path)


def test_catalog_discovers_new_partitions_and_columns(spark, lake):
    metadata = {"duration_ms": "12"}
    lake.bronze.create(bronze(spark, [event(None, metadata=metadata)]))
    register_table(lake.bronze, "growing")
    files_before = data_files(lake.bronze.path)
    new_events = bronze(spark, [event(DAY_ONE, metadata=metadata)])
    append_with_promoted_columns(new_events, lake.bronze, {"duration_ms": "INT"})
    for _ in range(2):
        register_table(lake.bronze, "growing")
        actual = rows(spark.sql("SELECT date, duration_ms FROM growing"))
        assert actual == [(None, None), (date(2024, 1, 1), 12)]
    assert data_files(lake.bronze.path) > files_before
    with pytest.raises(ValueError, match="another folder"):
        register_table(
            replace(lake.bronze, path=f"{lake.bronze.path}/date=2024-01-01"), "growing"
        )


def test_catalog_reflects_streaming_writes(spark, topic, lake):
    tables = {"landed": lake.bronze, "closed": lake.silver}
    for day in (0, 1):
        topic.send(event(at("10:00", day)))
        run(bronze_output(topic.log, lake), silver_output(topic.log, lake))
        for name, table in tables.items():
            register_table(table, name)
            assert rows(spark.table(name), *table.columns) == rows(table.read())
    assert [
        spark.table(name).filter("date = '2024-01-01'").count() for name in tables
    ] == [1, 1]


def test_freshness_threshold_is_inclusive(spark):
    latest_object = {"path": f"{SILVER_PREFIX}a", "last_modified": DAY_ONE}
    objects = create_df(spark, "lake_objects", [latest_object])
    assert "healthy" in check_freshness(objects, as_of=at("00:10"))
    with pytest.raises(
        StaleOutputError, match=r"stale: last written 10\.1 minutes ago"
    ):
        check_freshness(objects, as_of=at("00:10:04"))
    with pytest.raises(StaleOutputError, match="missing"):
        check_freshness(objects, BRONZE_PREFIX, timedelta(days=1), at("00:10"))


def test_hidden_and_empty_objects_are_listed_and_count_as_fresh(spark, lake):
    age_minutes_by_path = {
        "date=2024-01-01/old.parquet": 60,
        "date=2024-01-01/empty.parquet": 1,
        "_SUCCESS": 2,
        ".spark-staging-1/part.parquet": 3,
        "_temporary/0/_temporary/attempt_1/part-0.parquet": 4,
        "../user_metrics_old/other.parquet": 0,
    }
    Path(lake.silver.path).mkdir(parents=True)
    for name, minutes in age_minutes_by_path.items():
        file = Path(lake.silver.path, name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(bytes(minutes // 3))
        os.utime(file, (0, DAY_ONE.timestamp() - 60 * minutes))
    objects = list_objects(spark, lake.root, SILVER_PREFIX)
    assert rows(objects) == sorted(
        (SILVER_PREFIX + name, DAY_ONE - timedelta(minutes=minutes), minutes // 3)
        for name, minutes in age_minutes_by_path.items()
        if minutes
    )
    assert "healthy" in check_freshness(objects, as_of=DAY_ONE)
    assert list_objects(spark, lake.root, "silver/user").count() == 6


def test_empty_commit_is_listed_but_excluded_from_data_files(spark, topic, lake):
    assert list_objects(spark, lake.root, SILVER_PREFIX).isEmpty()
    topic.send(event(at("10:00")))
    run(silver_output(topic.log, lake))
    objects = list_objects(spark, lake.root, SILVER_PREFIX)
    assert "healthy" in check_freshness(objects)
    assert lake_listing.data_files(objects).isEmpty()

    topic.send(event(at("11:00")))
    run(silver_output(topic.log, lake))
    inventory = lake_listing.partitions(list_objects(spark, lake.root, SILVER_PREFIX))
    expected_partition = ("silver/user_metrics", date(2024, 1, 1), 1)
    assert rows(inventory, "dataset", "date", "files") == [expected_partition]


def test_republished_events_round_trip_unchanged(spark, data_root, lake):
    events = spark.read.parquet(str(data_root / "sf0.001" / "bronze_events.parquet"))
    log = FileLog(spark, lake.path("log"))
    ingestion.republish(events, log)
    run(bronze_output(log, lake))
    expected_df = events.dropna(
        subset=["user_id", "event_type", "source", "event_time"]
    )
    assert rows(lake.bronze.read()) == rows(expected_df)
