"""Tests for the ordering and options of serving-layer metrics."""

from pyspark.sql.functions import col

from eventlake.operators import metrics
from eventlake.operators.windows import flatten_silver
from tests.building import DAY_ONE, at, silver


def test_event_types_are_ranked_by_document_count_by_default(spark):
    long_tail_counts = [(DAY_ONE, f"t{i:02}", 1) for i in range(12, 0, -1)]
    counts = [
        *[(DAY_ONE, "z", 1), (DAY_ONE, None, 1)] * 3,
        (DAY_ONE, "y", 100),
        *long_tail_counts,
    ]
    documents = flatten_silver(silver(spark, counts))
    ranked_types = [
        row.event_type for row in metrics.events_by_type(documents).collect()
    ]
    assert ranked_types == ["z", *(f"t{i:02}" for i in range(1, 10))]
    ranked_by_events = metrics.events_by_type(documents, size=2, rank_by="events")
    assert ranked_by_events.collect() == [(1, "y", 100), (2, "z", 3)]


def test_histogram_buckets_at_midnight_unless_given_timestamp_column(spark):
    documents = flatten_silver(
        silver(spark, [(at("15:00", 1), "a", 3), (at("10:00"), None, 2)])
    )
    by_date = metrics.activity_histogram(documents).collect()
    assert [row.events for row in by_date] == [2, *[0] * 23, 3]
    assert by_date[0] == (1, "2024-01-01T00:00:00.000Z", 2)
    by_time = metrics.activity_histogram(documents, col("window_start")).collect()
    assert [row.events for row in by_time] == [2, *[0] * 28, 3]


def test_multi_year_histogram_includes_every_hour(spark):
    documents = flatten_silver(
        silver(spark, [(DAY_ONE, "a", 1), (at("00:00", 1000), "a", 1)])
    )
    positions = metrics.activity_histogram(documents).toArrow()["position"].to_pylist()
    assert positions == list(range(1, 24_002))


def test_only_document_count_is_capped(spark):
    documents = spark.range(10_002).selectExpr(
        "id AS event_count", "'any' AS window_start"
    )
    assert metrics.document_count(documents).first().events == 10_000
    assert metrics.document_count(documents, cap=None).first().events == 10_002
    assert metrics.active_windows(documents).first().active_users == 10_001
