"""Small sample extracts with a high density of edge cases.

All data is synthetic, including the deliberately corrupted payloads. Values are sampled from
short lists so that ties, duplicates and boundary values are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us", "UTC")
TEXT = pa.string()
LONG = pa.int64()
COLUMNS = {
    "ingest_requests": {"request_id": LONG, "received_at": TIME, "body": TEXT},
    "topic_messages": {
        "log_partition": LONG,
        "log_offset": LONG,
        "appended_at": TIME,
        "key": pa.binary(),
        "value": pa.binary(),
    },
    "bronze_events": {
        **dict.fromkeys(["event_id", "event_type", "user_id", "source"], TEXT),
        "event_time": TIME,
        "metadata": pa.map_(TEXT, TEXT),
        "date": pa.date32(),
    },
    "silver_counts": {
        "window": pa.struct({"start": TIME, "end": TIME}),
        "event_type": TEXT,
        "event_count": LONG,
        "date": pa.date32(),
    },
    "index_documents": {
        "seq_no": LONG,
        "event_type": TEXT,
        "event_count": LONG,
        **dict.fromkeys(["date", "window_start", "window_end"], TEXT),
    },
    "lake_objects": {"path": TEXT, "last_modified": TIME, "size_bytes": LONG},
    "bulk_responses": {
        "call_id": LONG,
        "batch_id": LONG,
        "sent_at": TIME,
        "http_status": pa.int32(),
        "body": TEXT,
    },
    "events": {
        "event_id": LONG,
        "ts": pa.timestamp("us"),
        "user_id": LONG,
        "event_type": TEXT,
        "props": TEXT,
    },
    "campaigns": {"campaign_id": LONG, "name": TEXT, "channel": TEXT},
    "exchange_rates": {
        "rate_id": LONG,
        "currency": TEXT,
        "valid_from": TIME,
        "usd_per_unit": pa.float64(),
    },
    "portal_events": {
        "user_id": TEXT,
        "event_type": TEXT,
        "source": TEXT,
        "event_time": TIME,
    },
    "user_reviews": {
        "review_id": LONG,
        "user_id": TEXT,
        "reviewed_at": TIME,
        "verdict": TEXT,
    },
}

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    'tap "buy"\\',
    "\xe9",
    "e\u0301",
    "\uff5e",
    "👍",
    "a\nb",
]
EVENT_TYPES = ["view", "click", "purchase"] * 6 + ["error", "View", *EDGE_CASE_TEXTS]
USERS = ["guest"] * 8 + [f"u{i}" for i in range(8)] + EDGE_CASE_TEXTS
SOURCES = ["web", "web", "mobile", "Web", "", None]
CAMPAIGNS = [None, "", "spring", "Spring", "\uff5e", "👍"]
CURRENCIES = [None, "", "USD", "EUR", "EUR", "eur"]
TIMESTAMP_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, 0, 0, 1, -1, 500, 30_000_000)
]

PAYLOAD_TIMESTAMPS = r"""
    "2025-04-01" "2025-04-01T10:00" "2025-04-01T10:00Z" "2025-04-01T10:00-03:30" "2025-04-01Z"
    "2025-04-01 10:00:05" "2025-04-01T10:00:05.123456789+23:59" "2025-04-01T00:00:00-00:30"
    "2025-04-01+02:00" "2025-04-01T10" "2025-04-01T10:00.5" "2025-04-01T10:00:05." "2025-4-1"
    "2025-04-01T10:00:00+0530" "2025-04-01T10:00:00+05" "2025-04-01T10:00:00+24:00" "2025-04"
    "2025-04-01t10:00:00z" "2025-02-29" "2024-02-29" "2025-04-31T10:00:00Z" "2025-04-01T24:00:00"
    "2025-04-01T23:59:60Z" "2025-03-09T02:30:00" "1582-10-10T00:00:00Z" "0000-12-31T23:00:00-05:00"
    "0001-01-02T00:00:00Z" "1969-12-31T23:59:59.5Z" "2025-04-01\n" " 2025-04-01" "" "now"
    "10:00:00" "٢٠٢٥-٠٤-٠١" "2025" "-5" "1.5" "1e3" "0x10" "1743500000" "1743500000123" "12 "
    0 -1 -1.25 1743500000 1743500000.25 1743500000.1234567 1.7435e9 1e30 1e-30
    123456789012345678901234567890123456789012345 true null [] {} {"a":1,"a":2} ["2025-04-01"]
""".split()
# Used only in ingest requests: in the message log, these would close every window.
EXTREME_PAYLOAD_TIMESTAMPS = """
    20000000000 20000000001 20000000000.5 -20000000000 -20000000001 1743500000123 1743500000123.4567
    253402300799999 253402300800000 -62135596800001 "9999-12-31T23:59:59.999999Z"
    "9999-12-31T23:00:00-05:00" "0001-01-01T00:00:00+05:00"
""".split()
EDGE_CASE_JSON_VALUES = (
    r'null 7 -2.0 true "" "7" "{}" " x" "\\" "\\\"" [] [1] {} {"b":1,"a":[2]}'.split()
)
EDGE_CASE_METADATA = r"""
    {"k":"a","k":"b"} {"k":1,"k":"b"} {"k":"b","k":null} {"k":{"x":"y"}} {"k":2.5,"j":false}
    {"a":"1","a.b":"2","A":"3","":""} {"～":"1","👍":"\""} {"k":"1","\u006b":"2"}
""".split()
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "{oops",
    "a=b",
    "{'a':'b'}",
]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the named extract."""
    columns = COLUMNS[name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_extracts(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write all extracts, using an empty table for any missing from `tables`."""
    for name in COLUMNS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    draw = random.Random(seed)
    generators = (
        _generate_requests,
        _generate_messages,
        _generate_bronze_rows,
        _generate_silver_rows,
        _generate_documents,
        _generate_storage_objects,
        _generate_responses,
        _generate_external_rows,
    )
    generators += (
        _generate_campaigns,
        _generate_quotes,
        _generate_portal_events,
        _generate_reviews,
    )
    return {
        name: generate(draw) for name, generate in zip(COLUMNS, generators, strict=True)
    }


def make_edge_case_payloads() -> list[str | None]:
    """Return variants of a valid payload, each with a single mutation."""
    base_fields = {
        "event_id": '"e1"',
        "user_id": '"u1"',
        "event_type": '"view"',
        "source": '"web"',
        "event_time": '"2025-03-31T22:10:00Z"',
        "metadata": '{"page":"/"}',
    }

    def to_json(fields: dict[str, str], prefix: str = "", suffix: str = "") -> str:
        return (
            "{"
            + prefix
            + ",".join(f'"{k}":{v}' for k, v in fields.items())
            + suffix
            + "}"
        )

    valid = to_json(base_fields)
    payloads = [valid, "{}", f" \n{valid}\t", valid.replace("user_id", r"user\u005fid")]
    payloads += [
        valid + suffix for suffix in ("x", "{}", ",{}", "]", "}", ',{"_seal":"0"}]}')
    ]
    payloads += [
        f"[{valid}]",
        valid[:-1],
        valid[:30],
        "\ufeff" + valid,
        *NON_OBJECT_PAYLOADS,
    ]
    payloads += [
        to_json(base_fields, suffix=suffix)
        for suffix in (",", ',"x":NaN', ',"x":01', ',"x":"\\q"')
    ]
    payloads += [
        to_json(base_fields, suffix=',"x":{"a":1,"a":2},"_seal":"1","faulty_text":"x"')
    ]
    payloads += [valid.replace("user_id", "User_Id"), valid.replace("web", "w\teb")]
    payloads += [
        to_json(base_fields | {"metadata": value}) for value in EDGE_CASE_METADATA
    ]
    for field in base_fields:
        payloads.append(
            to_json(
                {name: value for name, value in base_fields.items() if name != field}
            )
        )
        payloads += [
            to_json(base_fields | {field: value}) for value in EDGE_CASE_JSON_VALUES
        ]
        for value in ("7", "null", '"x"', '"{}"'):
            payloads.append(to_json(base_fields, prefix=f'"{field}":{value},'))
            payloads.append(to_json(base_fields, suffix=f',"{field}":{value}'))
    return payloads


def _make_payload_with_time(event_time: str) -> str:
    return f'{{"user_id":"u2","event_type":"click","source":"tv","event_time":{event_time}}}'


def _generate_payload(draw: random.Random, event_time: datetime) -> dict:
    return {
        "event_id": draw.choice([None, "", "e1", *(f"e{n}" for n in range(0, 400, 9))]),
        "user_id": draw.choice(USERS),
        "event_type": draw.choice(EVENT_TYPES),
        "source": draw.choice(SOURCES),
        "event_time": event_time.isoformat(),
    }


def _generate_requests(draw: random.Random) -> list[tuple]:
    bodies = make_edge_case_payloads() + [
        _make_payload_with_time(ts)
        for ts in PAYLOAD_TIMESTAMPS + EXTREME_PAYLOAD_TIMESTAMPS
    ]
    for i in range(150):
        event = _generate_payload(draw, utc(2025, 4, 1, 0, draw.randrange(5)))
        bodies.append(json.dumps(event | {"event_id": f"own{i}"} if i < 40 else event))
    received_times = [utc(2025, 4, 1, hour) for hour in (0, 1, 11, 20)]
    return [(3 * i, draw.choice(received_times), body) for i, body in enumerate(bodies)]


def _generate_messages(draw: random.Random) -> list[tuple]:
    messages = [
        (utc(2025, 3, 31, 22, 11), b"u1", payload)
        for payload in make_edge_case_payloads()
    ]
    messages += [
        (utc(2025, 4, 1, 11), b"u2", _make_payload_with_time(ts))
        for ts in PAYLOAD_TIMESTAMPS
    ]
    messages += [
        (utc(2025, 3, 31, 20), None, _make_payload_with_time(ts))
        for ts in ("0", "0", "-4000")
    ]
    messages.append((utc(2025, 3, 31, 19), b"", "no time in the first delivery"))
    for _ in range(900):
        appended_at = utc(2025, 3, 31, 22, 50) + timedelta(
            minutes=draw.randrange(0, 140, 2)
        )
        lag = timedelta(
            minutes=draw.choice([0] * 20 + [1, 2, 3, 4, 10, 30, 1500] * 3 + [-2, -5])
        )
        event = _generate_payload(
            draw, appended_at - lag + draw.choice(TIMESTAMP_OFFSETS)
        )
        key = draw.choice([(event["user_id"] or "").encode()] * 9 + [None, b"\xff"])
        messages += [(appended_at, key, json.dumps(event))] * draw.choice([1, 1, 1, 2])
    rows = [
        (ts, key, None if payload is None else payload.encode())
        for ts, key, payload in messages
    ]
    rows.append((utc(2025, 4, 1), b"u1", b'{"user_id":"\xff"}'))
    offsets = draw.sample(range(2**32 - 900, 2**32 + 900), len(rows))
    log_rows = [
        (draw.choice([0] * 8 + [1, 5]), offset, *row)
        for offset, row in zip(offsets, rows)
    ]
    return [
        *log_rows,
        (9, 63, utc(2025, 4, 1), None, None),
        (9, 64, utc(2025, 4, 1), None, None),
    ]


def _generate_bronze_rows(draw: random.Random) -> list[tuple]:
    days = [
        utc(2025, 2, 24) + timedelta(days=n)
        for n in (0, 1, 2, 6, 7, 13, 21, 27, 28, 34, 35)
    ]
    edge_case_times = [
        None,
        None,
        utc(1970, 1, 1),
        utc(1969, 12, 31, 23, 59, 59, 5),
        utc(2036, 2, 7),
    ]
    metadata_values = {
        "device_id": [None, "", "u1", *(f"d{n}" for n in range(4000))],
        "duration_ms": [
            None,
            "",
            "7",
            "007",
            "-1",
            "1.5",
            "999999999",
            "1000000000",
            "7\n",
            "٧",
        ],
        "app_version": ["1.0", "2", None],
        "consent": ["true", "false", None],
        "count": ["-3", "12"],
        "mixed": ["true", "1"],
        "nothing": [None],
        "page": EDGE_CASE_TEXTS + list("abcdefgh"),
    }
    amounts = [None, "19.90", "-5", "7", "n/a", "1e3"]
    purchase_values = {
        "campaign": [*CAMPAIGNS, "unlisted"],
        "currency": CURRENCIES,
        "amount": amounts,
    }
    rows = [(None,) * 7] * 3
    for _ in range(1500):
        minutes = draw.choice([0, 0, 1, 2, 5, 30, 35, 60, 90, 720, 721, 725, 1439])
        event_time = (
            draw.choice(days)
            + timedelta(minutes=minutes)
            + draw.choice(TIMESTAMP_OFFSETS)
        )
        event_time = (
            draw.choice(edge_case_times) if draw.random() < 0.04 else event_time
        )
        keys = draw.sample(sorted(metadata_values), draw.randrange(3))
        entries = [(key, draw.choice(metadata_values[key])) for key in keys]
        entries += [
            (key, draw.choice(values))
            for key, values in purchase_values.items()
            if draw.random() < 0.6
        ]
        metadata = draw.choice([None] + [entries] * 5)
        date = draw.choice(
            [event_time and event_time.date()] * 20
            + [None, days[0].date(), days[3].date()]
        )
        event_id = draw.choice([None, "", *[f"e{draw.randrange(100, 1200)}"] * 10])
        user_id = draw.choice(USERS + [f"rare{draw.randrange(40)}"] * 3)
        row = (
            event_id,
            draw.choice(EVENT_TYPES),
            user_id,
            draw.choice(SOURCES),
            event_time,
            metadata,
            date,
        )
        rows += [row] * draw.choice([1] * 9 + [3])
    return rows


def _generate_silver_rows(draw: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        hour = draw.choice([0, 1, 23])
        minute = draw.choice([0, 1, 59])
        start = utc(2025, 2, draw.randrange(12, 29), hour, minute)
        count = 0 if start.day == 13 else draw.choice([0, 1, 1, 2, 3, 5, 15, 35])
        window = {"start": start, "end": start + timedelta(minutes=1)}
        rows += [(window, draw.choice(EVENT_TYPES), count, start.date())] * draw.choice(
            [1, 1, 1, 2]
        )
    return [*rows, (window, "huge", 2**40, start.date())]


def _generate_documents(draw: random.Random) -> list[tuple]:
    timestamps = [
        f"2025-03-{day:02} 02:3{minute}:00" for day in (8, 9) for minute in range(3)
    ] * 4
    timestamps += [
        None,
        "",
        "2025-02-30 00:00:00",
        "2025-03-08 24:00:00",
        "2025-03-08T02:30:00",
    ]
    timestamps += ["2025-03-08 02:30:00\n", "2025-3-8 02:30:00", "0000-01-01 00:00:00"]
    dates = ["2025-03-08", "2025-03-10"] * 5 + [
        None,
        "",
        "2025-02-30",
        "2025-3-1",
        "2025-03-20 ",
    ]
    counts = [None, 0, -1, 1, 2, 3, 2**33]
    return [
        (
            seq_no,
            *map(draw.choice, (EVENT_TYPES, counts, dates, timestamps, timestamps)),
        )
        for seq_no in draw.sample(range(5000), 500)
    ]


def _generate_storage_objects(draw: random.Random) -> list[tuple]:
    datasets = ["bronze/user_events/", "silver/user_metrics/"] * 4
    datasets += [
        "silver/user_metrics_old/",
        "Silver/user_metrics/",
        "",
        "_hidden/",
        "a/date=1/",
    ]
    partition_dirs = ["date=2025-03-30/"] * 6 + [
        "date=2025-02-30/",
        "date=/",
        "Date=2025-03-30/",
        "",
    ]
    partition_dirs += [
        "date=__HIVE_DEFAULT_PARTITION__/",
        "_temporary/date=2025-03-30/",
        "date=x/y/",
    ]
    name_templates = ["{}.parquet"] * 6 + [
        "_{}.parquet",
        ".{}.parquet",
        "{}.PARQUET",
        "{}.parquet/",
        "{}",
    ]
    ages = [-30, 599, 600, 601, 1500, 3600, 3601, 9000]
    paths = [
        draw.choice(datasets)
        + draw.choice(partition_dirs)
        + draw.choice(name_templates).format(i)
        for i in range(300)
    ]
    checkpoint_files = {
        "bronze/offsets": "0 1 2 9 10 11 011",
        "bronze/commits": "0 2 3 9 .12.tmp",
        "silver/offsets": f"0 1 {'9' * 18} {'9' * 19}",
        "ES/commits": "0",
    }
    for directory, batches in checkpoint_files.items():
        paths += [f"checkpoints/spark/{directory}/{batch}" for batch in batches.split()]
    sizes = [0, 5, 2**20 - 1, 2**20, 3 * 2**30]
    return [
        (
            path,
            utc(2025, 3, 31) - timedelta(seconds=draw.choice(ages)),
            draw.choice(sizes),
        )
        for path in paths
    ]


def _generate_responses(draw: random.Random) -> list[tuple]:
    items = [{"index": {"status": 201}}] * 6 + [
        {"index": {"status": 299}},
        {"create": {}},
        None,
        7,
    ]
    items += [
        {"index": {"status": code, "error": {"type": f"type{code}"}}}
        for code in (300, 429)
    ]
    items += [
        {"index": {"status": 500}},
        {"index": {"status": 500, "error": "x"}},
        {"index": []},
    ]
    malformed_bodies = [
        *NON_OBJECT_PAYLOADS,
        "{}",
        '{"items":null}',
        '{"items":{}}',
        '{"items":"[]"}',
    ]
    malformed_bodies += ['{"items":[]}x', '{"items":[{"index":{"status":201}}']
    rows = []
    for call_id in range(250):
        response = json.dumps(
            {"errors": False, "items": draw.choices(items, k=draw.randrange(4))}
        )
        body = response if draw.random() < 0.7 else draw.choice(malformed_bodies)
        status = draw.choice([200] * 8 + [299, 300, 503, None])
        rows.append((call_id, draw.randrange(120), utc(2025, 3, 30), status, body))
    return rows


def _generate_external_rows(draw: random.Random) -> list[tuple]:
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2024, 1, 1, 23, 59, 59, 999999),
    ]
    timestamps += [datetime(2024, 1, 2), datetime(2024, 1, 2, 0, 1)]
    props = [
        '{"k": 7}',
        '{"k": null}',
        '{"k": 1, "k": {}}',
        "{}",
        '[{"k": 7}]',
        *NON_OBJECT_PAYLOADS,
    ]
    column_values = [1, 2], timestamps, [None, 1, 2], EVENT_TYPES, props
    return [tuple(map(draw.choice, column_values)) for _ in range(200)]


def _generate_campaigns(draw: random.Random) -> list[tuple]:
    channels = [None, "email", "search", "push"]
    return [
        (campaign_id, draw.choice(CAMPAIGNS), draw.choice(channels))
        for campaign_id in range(20)
    ]


def _generate_quotes(draw: random.Random) -> list[tuple]:
    timestamps = [
        utc(2025, 2, 25) + timedelta(days=n) for n in (0, 0.5, 1, 12, 12.25, 27)
    ]
    column_values = (
        CURRENCIES,
        [None, *timestamps],
        [None, 0.0, -1.0, 0.5, 1.0, 1.25, 2.0],
    )
    return [(rate_id, *map(draw.choice, column_values)) for rate_id in range(120)]


def _generate_portal_events(draw: random.Random) -> list[tuple]:
    return [
        (user_id, event_type, source, ts)
        for _, event_type, user_id, source, ts, _, _ in _generate_bronze_rows(draw)
    ]


def _generate_reviews(draw: random.Random) -> list[tuple]:
    column_values = (
        [*USERS, "unseen"],
        [utc(2025, 4, 1)],
        [None, "robot", "person", "person", "unsure"],
    )
    return [(review_id, *map(draw.choice, column_values)) for review_id in range(60)]
