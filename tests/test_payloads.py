"""Tests for strict validation and lenient decoding, on synthetic valid and malformed payloads."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, isnotnull, unix_seconds

from eventlake.operators.codec import decode_events, encode_events
from eventlake.operators.validation import (
    check_requests,
    posted_times,
    normalize_requests,
)
from eventlake.schemas import EVENT_FIELDS
from tests.building import DAY_ONE, at, bronze, event, create_df, rows
from tests.samples import EDGE_CASE_TEXTS, make_edge_case_payloads, utc

VALID_PAYLOAD = {
    "event_id": "e1",
    "user_id": "u1",
    "event_type": "click",
    "source": "web",
    "event_time": "2024-01-01T10:00:00Z",
    "metadata": {"page": "home"},
}
ABSENT = object()


def make_request_body(**overrides) -> str:
    payload = VALID_PAYLOAD | overrides
    return json.dumps(
        {key: value for key, value in payload.items() if value is not ABSENT}
    )


def requests(spark, bodies):
    records = [
        {"request_id": n, "received_at": DAY_ONE, "body": b}
        for n, b in enumerate(bodies)
    ]
    return create_df(spark, "ingest_requests", records)


def make_messages_df(spark, bodies):
    records = [
        {"log_offset": offset, "value": body.encode()}
        for offset, body in enumerate(bodies)
    ]
    return create_df(spark, "topic_messages", records)


@pytest.mark.parametrize(
    ("field", "sent", "problem", "decoded"),
    [
        ("user_id", ABSENT, "missing", None),
        ("user_id", None, "invalid", None),
        ("user_id", "", None, ""),
        ("user_id", 7, "invalid", "7"),
        ("event_id", None, None, None),
        ("event_id", 2.0, "invalid", "2.0"),
        ("metadata", ABSENT, None, None),
        ("metadata", None, "invalid", None),
        ("metadata", "{}", "invalid", None),
        ("metadata", {"k": 76}, "invalid", [("k", "76")]),
        ("event_time", "bad", "invalid", None),
        ("event_time", 1704103200, None, at("10:00")),
        ("event_time", "1704103200", None, None),
        ("event_time", "2024", None, DAY_ONE),
    ],
)
def test_validation_is_strict_and_decoding_is_lenient(
    spark, field, sent, problem, decoded
):
    body = make_request_body(**{field: sent})
    problems = [{"field": field, "problem": problem}] if problem else []
    assert rows(check_requests(requests(spark, [body])), "problems") == [(problems,)]
    assert rows(decode_events(make_messages_df(spark, [body])), field, "source") == [
        (decoded, "web")
    ]


def test_decoding_preserves_number_formatting(spark):
    literals = (
        "19.90 0.0001 25000000.00 12345678901234567890.5 1e400 -0 -0.0 1E+2 7".split()
    )
    literals += ['[1.50,"2.50",{"a":1e2}]', '{"q\\"1.0":0.10}']
    bodies = [
        f'{{"x":"\\\\","user_id": {text} ,"metadata":{{"k":{text}}}}}'
        for text in literals
    ]
    decoded = rows(
        decode_events(make_messages_df(spark, bodies)),
        "log_offset",
        "user_id",
        "metadata",
    )
    assert decoded == [
        (offset, text, [("k", text)]) for offset, text in enumerate(literals)
    ]
    malformed = [
        '{"a":01.5}',
        '{"a":1.}',
        '{1.5:"a"}',
        '{"a":1.5.5}',
        '{"a":.5}',
        '{"a":1.5e}',
    ]
    assert (
        rows(decode_events(make_messages_df(spark, malformed)), "readable")
        == [(False,)] * 6
    )


def test_decoding_parses_timestamp_formats(spark):
    cases = {
        "20240101T100000Z": at("10:00"),
        "20240101T100000,5+0130": at("08:30:00.5"),
        "20240101T1005": at("10:05"),
        "20240101": DAY_ONE,
        "2024-01-01T10": at("10:00"),
        "2024-01-01T10+02": at("08:00"),
        "2024-01-01T10:00:00,5Z": at("10:00:00.5"),
        "20240230": None,
        "2024-01-01T100": None,
        20240101: utc(1970, 8, 23, 6, 15, 1),
        1704103200.5: None,
        10**13: None,
    }
    decoded_df = decode_events(
        make_messages_df(spark, [make_request_body(event_time=raw) for raw in cases])
    )
    assert rows(decoded_df, "log_offset", "event_time") == list(
        enumerate(cases.values())
    )
    extreme_df = decode_events(
        make_messages_df(
            spark, [make_request_body(event_time=sign * 4 * 10**12) for sign in (-1, 1)]
        )
    )
    assert rows(extreme_df.select(unix_seconds("event_time"))) == [
        (-4 * 10**12,),
        (4 * 10**12,),
    ]


def test_posted_times_detects_and_parses_timestamp_formats(spark):
    cases = [
        ("2024-01-01T01:00:00+05:30", "iso", utc(2023, 12, 31, 19, 30)),
        ("2024-01-01 10:00", "iso", at("10:00")),
        ("2024-01-01T10:00:00.123456999Z", "iso", at("10:00:00.123456")),
        ("2024-01-01", "iso", DAY_ONE),
        ("2024", "epoch_seconds", utc(1970, 1, 1, 0, 33, 44)),
        ("1704103200.0000007", "epoch_seconds", at("10:00:00.000001")),
        (20_000_000_000, "epoch_seconds", utc(2603, 10, 11, 11, 33, 20)),
        (20_000_000_001, "epoch_millis", utc(1970, 8, 20, 11, 33, 20, 1000)),
        (1704103200000, "epoch_millis", at("10:00")),
        (10**15, "invalid", None),
        ("2023-02-29", "invalid", None),
        (True, "invalid", None),
    ]
    times_df = posted_times(
        requests(spark, [make_request_body(event_time=raw) for raw, _, _ in cases])
    )
    expected = [
        (request_id, fmt, time) for request_id, (_, fmt, time) in enumerate(cases)
    ]
    assert rows(times_df, "request_id", "form", "event_time") == expected


def test_generated_event_ids_are_unique_and_deterministic(spark):
    requests_df = requests(
        spark,
        [make_request_body(event_id=raw) for raw in ("", "", None, ABSENT, "own")],
    )
    first_run, second_run = (
        rows(
            normalize_requests(requests_df.repartition(num_partitions)),
            "request_id",
            "event_id",
        )
        for num_partitions in (1, 3)
    )
    assert first_run == second_run
    assert len({event_id for _, event_id in first_run}) == 5
    assert first_run[-1] == (4, "own")


def test_encode_decode_round_trip(spark):
    times = [datetime.min.replace(tzinfo=UTC), datetime.max.replace(tzinfo=UTC), None]
    times += [
        utc(1969, 12, 31, 23, 59, 59, 1),
        utc(1582, 10, 10),
        utc(2024, 3, 10, 2, 30),
    ]
    events = [event(time, metadata={}) for time in times]
    events += [
        event(DAY_ONE, text, text, metadata={text or "": text})
        for text in EDGE_CASE_TEXTS
    ]
    events.append(event(DAY_ONE, metadata={"trace": '\\"' * 40_000}))
    original_df = bronze(spark, events)
    decoded_df = decode_events(encode_events(original_df))
    assert rows(decoded_df, *EVENT_FIELDS) == rows(original_df, *EVENT_FIELDS)


def test_fuzzed_payload_parsing_matches_stdlib_json(spark):
    rng = random.Random(3)
    seed_payloads = [body for body in make_edge_case_payloads() if body]
    bodies = []
    for _ in range(6000):
        body = rng.choice(seed_payloads)
        start = rng.randrange(len(body))
        inserted = "".join(rng.choices('{}[]",:\\ 7x', k=rng.randrange(3)))
        bodies.append(
            body[:start] + inserted + body[start + rng.choice([0, 1, 2, 9]) :]
        )

    def parse_with_stdlib(body: str) -> dict | None:
        try:
            value = json.loads(body, parse_constant=int)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    decoded = rows(
        decode_events(make_messages_df(spark, bodies)),
        "log_offset",
        "readable",
        "metadata",
    )
    validated = check_requests(requests(spark, bodies))
    validated = rows(validated, "request_id", "user_id", "problems.field")
    for body, (_, readable, metadata), (_, user_id, bad_fields) in zip(
        bodies, decoded, validated
    ):
        parsed = parse_with_stdlib(body)
        assert readable == (parsed is not None) == (bad_fields != ["body"]), body
        if readable:
            assert user_id == (
                parsed["user_id"] if isinstance(parsed.get("user_id"), str) else None
            )
            assert (metadata is not None) == isinstance(
                parsed.get("metadata"), dict
            ), body


def test_filters_do_not_duplicate_json_parsing(spark, topic):
    topic.send(event(DAY_ONE))
    decoded_df = decode_events(topic.log.read())
    filtered_df = decoded_df.filter(
        isnotnull("event_time") & (col("user_id") != col("source"))
    )
    plans = (
        str(df._jdf.queryExecution().optimizedPlan())
        for df in (decoded_df, filtered_df)
    )
    without_filter, with_filter = (plan.count("from_json(") for plan in plans)
    assert with_filter == without_filter > 0
