"""Compare every registered query with reference SQL on realistic, edge-case and empty extracts."""

import json
import re
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from eventlake.plans.registry import all_queries
from eventlake.plans.statements import read_statements
from tests.comparing import (
    assert_same_rows,
    format_schema,
    to_sorted_rows,
    expected_schemas,
    run_sql,
)

QUERIES = all_queries()
STATEMENTS = read_statements()
UUID4_PATTERN = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


@pytest.fixture(scope="module")
def result(request, spark, extracts):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        return QUERIES[name](spark, extracts).toArrow()

    selected_tests = " ".join(test.name for test in request.session.items)
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_tests
        }
    return lambda name: futures[name].result()


@pytest.fixture
def sql(extracts):
    return lambda statement: run_sql(statement, extracts)


def test_every_query_has_reference_sql_or_dedicated_test():
    assert [
        name for name in QUERIES.keys() - STATEMENTS if f"test_{name}" not in globals()
    ] == []


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(result, sql, name):
    assert_same_rows(result(name), sql(STATEMENTS[name]))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & expected_schemas()))
def test_query_matches_expected_schema(result, name):
    assert format_schema(result(name)) == expected_schemas()[name]


def test_ingest_events(result, sql):
    responses = result("ingest_events")
    expected = """
        SELECT request_id, if(user_id IS NULL, 422, 201) AS status, user_id AS message_key,
               given_id, event_type, source, event_time,
               if(user_id IS NULL, NULL, coalesce(metadata_text, '')) AS metadata_text
        FROM ingest_requests LEFT JOIN {{accepted_requests}} USING (request_id)
    """
    assert_same_rows(responses.drop_columns("event_id"), sql(expected))
    generated_ids = []
    for status, given_id, event_id in to_sorted_rows(
        responses.select(["status", "given_id", "event_id"])
    ):
        if status == 201 and given_id is None:
            generated_ids.append(event_id)
        else:
            assert event_id == given_id
    assert all(map(UUID4_PATTERN.fullmatch, generated_ids))
    assert len(set(generated_ids)) == len(generated_ids)


def test_replay_bronze_to_topic(result, sql):
    messages = result("replay_bronze_to_topic")
    expected = """
        SELECT user_id AS message_key, event_id, event_type, source,
               replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
                   AS event_time_text,
               array_to_string([concat_ws('=', e.key, e.value)
                                FOR e IN list_sort(map_entries(metadata))], ';') AS metadata_text
        FROM {{user_events}} WHERE event_type IS NOT NULL AND source IS NOT NULL
    """
    assert_same_rows(messages.drop_columns("message_value"), sql(expected))
    fields = ["event_id", "user_id", "event_type", "source", "event_time", "metadata"]
    for message in messages.to_pylist():
        event = json.loads(message["message_value"])
        assert list(event) == fields
        assert event["user_id"] == message["message_key"]


def test_bulk_export(result, sql):
    entries = result("bulk_export")
    expected = """
        SELECT event_type, event_count, date::VARCHAR AS date,
               strftime("window".start, '%Y-%m-%d %H:%M:%S') AS window_start,
               strftime("window"."end", '%Y-%m-%d %H:%M:%S') AS window_end
        FROM silver_counts
    """
    assert_same_rows(
        entries.drop_columns(["action_line", "document_line"]), sql(expected)
    )
    for entry in entries.to_pylist():
        assert json.loads(entry.pop("action_line")) == {
            "index": {"_index": "user_metrics_silver"}
        }
        assert list(json.loads(entry.pop("document_line")).items()) == list(
            entry.items()
        )


def test_enrich_events(result, sql):
    expected = sql("""
        SELECT log_partition, log_offset, event_id, event_type, user_id, source, event_time,
               nullif(lower(trim(source)), '') AS channel,
               coalesce(user_id NOT IN ('', 'guest'), false) AS signed_in,
               isodow(event_time) AS weekday, hour(event_time) AS hour_of_day,
               (epoch_us(appended_at) - epoch_us(event_time)) / 1e6 AS lag_seconds
        FROM {{decoded_messages}}
    """)
    assert_same_rows(result("enrich_events").select(expected.column_names), expected)


def test_stream_active_users(result, sql):
    """These cardinalities are within sketch capacity, so the estimates must be exact."""
    expected = """
        SELECT grain, date_trunc(grain, event_time) AS window_start, count(*) AS events,
               count(DISTINCT user_id) AS active_users
        FROM {{decoded_messages}}, (VALUES ('minute'), ('hour')) AS grains(grain)
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(result("stream_active_users"), sql(expected))


def test_approx_active_users(result, sql):
    expected = """
        SELECT grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS events,
               count(DISTINCT user_id) AS active_users
        FROM {{user_events}}, (VALUES ('day'), ('week'), ('month')) AS grains(grain) GROUP BY ALL
    """
    assert_same_rows(result("approx_active_users"), sql(expected))


def test_approx_arrival_lag(result, sql):
    groups = sql("""
        SELECT date_trunc('hour', appended_at), source, count(*),
               list_sort(list((epoch_us(appended_at) - epoch_us(event_time)) / 1e6))
        FROM {{timed_messages}} GROUP BY ALL
    """)
    rows = to_sorted_rows(result("approx_arrival_lag"))
    for row, (hour, source, count, lags) in zip(
        rows, to_sorted_rows(groups), strict=True
    ):
        assert (*row[:4], row[7]) == (hour, source, count, lags[0], lags[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), row[4:7], strict=True):
            ranks = range(bisect_left(lags, value) + 1, bisect_right(lags, value) + 1)
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_purchase_reach_probability(result, sql):
    transitions = to_sorted_rows(
        sql("SELECT from_type, to_type, count(*) FROM {{successors}} GROUP BY ALL")
    )
    totals = {
        state: sum(n for src, _, n in transitions if src == state)
        for state, _, _ in transitions
    }
    probs = {}
    for _ in range(1000):
        next_probs = dict.fromkeys(totals, 0.0)
        for src, dst, count in transitions:
            next_probs[src] += probs.get(dst, 0.0) * count / totals[src]
        probs = next_probs | {"purchase": 1.0}
    expected = [
        (state, totals[state], pytest.approx(probs[state], 1e-9))
        for state in sorted(totals)
    ]
    assert to_sorted_rows(result("purchase_reach_probability")) == expected


def test_forecast_hourly_traffic(result, sql):
    hourly_traffic = result("forecast_hourly_traffic")
    expected = """
        WITH counts AS (
            SELECT event_type, date_trunc('hour', event_time) AS hour_start, count(*) AS n
            FROM bronze_events WHERE event_type IS NOT NULL GROUP BY ALL
        ), grid AS (
            SELECT DISTINCT event_type,
                   TIMESTAMPTZ '2025-03-24' + to_hours(unnest(range(168))) AS hour_start
            FROM counts WHERE counts.hour_start BETWEEN '2025-02-24' AND '2025-03-23 23:00:00'
        )
        SELECT event_type, hour_start, coalesce(n, 0) AS actual, coalesce(m, 0) AS last_week
        FROM grid LEFT JOIN counts USING (event_type, hour_start)
        LEFT JOIN (SELECT event_type, hour_start + INTERVAL 7 DAY AS hour_start, n AS m FROM counts)
            USING (event_type, hour_start)
    """
    assert_same_rows(hourly_traffic.drop_columns("forecast"), sql(expected))
    forecast = hourly_traffic["forecast"].to_numpy()
    assert np.isfinite(forecast).all() and (forecast >= 0).all()


def test_predict_returning_users(result, sql):
    users = result("predict_returning_users")
    expected = """
        SELECT user_id, max(event_time) FILTER (date < '2025-03-24') AS last_seen,
               bool_or(date BETWEEN '2025-03-24' AND '2025-03-30') AS returned
        FROM {{user_events}} GROUP BY user_id HAVING last_seen IS NOT NULL
    """
    assert_same_rows(users.drop_columns("probability"), sql(expected))
    assert all(
        0 <= probability <= 1 for probability in users["probability"].to_pylist()
    )


def test_user_segments(result, sql):
    users = result("user_segments")
    expected = """
        SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
               count(*) FILTER (event_type = 'click') AS clicks,
               count(*) FILTER (event_type = 'purchase') AS purchases,
               count(*) - views - clicks - purchases AS others
        FROM bronze_events WHERE user_id IS NOT NULL GROUP BY user_id
    """
    assert_same_rows(users.drop_columns("segment"), sql(expected))
    assignments = set(to_sorted_rows(users.drop_columns("user_id")))
    assert len(assignments) == len({row[:4] for row in assignments})
    assert {row[4] for row in assignments} <= set(range(5))


def test_detect_automated_users(result, sql):
    users = result("detect_automated_users")
    expected = sql("""
        SELECT user_id, sum(n)::BIGINT AS events,
               coalesce(sum(n * (n - 1)) / nullif(events * (events - 1), 0), 0) AS same_type
        FROM (SELECT user_id, from_type, count(*) AS n FROM {{successors}} GROUP BY ALL)
        GROUP BY user_id
    """)
    assert_same_rows(users.select(expected.column_names), expected)
    assert all(0 <= score < 1 for score in users["score"].to_pylist())


def test_predict_robot_users(result, sql):
    users = result("predict_robot_users")
    expected = sql("""
        SELECT user_id, count(*) AS events,
               (SELECT CASE sign(sum((verdict = 'robot')::INT - (verdict = 'person')::INT))
                       WHEN 1 THEN 'robot' WHEN -1 THEN 'person' END
                FROM user_reviews AS r WHERE r.user_id = e.user_id) AS verdict
        FROM portal_events AS e
        WHERE user_id NOT IN ('', 'guest') AND event_time IS NOT NULL AND event_type IS NOT NULL
        GROUP BY user_id
    """)
    assert_same_rows(users.select(expected.column_names), expected)
    assert all(
        0 <= probability <= 1 for probability in users["probability"].to_pylist()
    )
