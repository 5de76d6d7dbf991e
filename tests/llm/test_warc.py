"""Round-trip tests for WARC archives, including synthetic payloads that look like WARC records."""

import gzip
import io
from hashlib import sha1

import pyarrow as pa
import pytest

from eventlake.llm.warc_reading import CorruptArchiveError, read_archives
from eventlake.llm.warc_records import serialize_record, find_record_end
from eventlake.llm.warc_writing import write_archives
from tests.building import rows
from tests.llm.texts import sort_rows, make_edge_case_rows, make_pages_df, generate_text

DECOY_HEADERS = {"WARC-Type": "response", "Page-ID": 666}


@pytest.mark.parametrize("compressed", [False, True])
def test_round_trip_returns_each_page_exactly_once(spark, tmp_path, compressed):
    nested_records = (
        serialize_record(DECOY_HEADERS, b"not a page", compressed=False).decode() * 40
    )
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    payloads = [
        (1, large_html),
        (9, large_html),
        (5, large_html),
        (5, large_html),
        (None, large_html),
        (2, small_html),
    ]
    payloads += [
        (3, small_html),
        (4, nested_records),
        (6, nested_records[:-4]),
        *make_edge_case_rows(),
    ]
    pages_df = make_pages_df(
        spark, [(n, "http://a.example/\r\nX: y", html) for n, html in payloads]
    )
    archive_dir = str(tmp_path / "the crawl")
    write_archives(
        pages_df.coalesce(2), archive_dir, compressed=compressed, file_bytes=9000
    )
    records_df = read_archives(spark, archive_dir, split_bytes=1000)

    expected = []
    for page_id, html in payloads:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 9
        record_fields = (
            ("revisit", 9, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    actual = rows(records_df, *columns, "url", "record_id", "refers_to_record")
    assert [row[:6] for row in actual] == sort_rows(expected)
    assert {row[6] for row in actual} == {"http://a.example/%0D%0AX:%20y"}
    assert {row[8] for row in actual if row[8]} == {
        row[7] for row in actual if row[0] == 9
    }


def test_archive_nested_in_third_party_archive_is_read_as_payload(spark, tmp_path):
    inner_archive = serialize_record(DECOY_HEADERS, b"not a page", compressed=True) * 30
    outer_records = [
        serialize_record({"WARC-Type": "resource", "Page-ID": n}, inner_archive, False)
        for n in range(9)
    ]
    (tmp_path / "a b.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 0) for record in outer_records)
    )
    records_df = read_archives(spark, str(tmp_path), split_bytes=1500)
    assert rows(records_df, "page_id", "payload") == [
        (page_id, inner_archive) for page_id in range(9)
    ]


def test_truncated_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    records = [
        serialize_record(
            {"Page-ID": n}, generate_text(n, 50).encode(), compressed=False
        )
        for n in range(5)
    ]
    (tmp_path / "cut.warc").write_bytes(b"".join(records)[:-9])
    with pytest.raises(
        CorruptArchiveError, match=f"offset {len(b''.join(records[:4]))}"
    ):
        read_archives(spark, str(tmp_path))
    assert (
        read_archives(spark, str(tmp_path), split_bytes=700, salvage=True).count() == 4
    )


@pytest.mark.parametrize("entries", [[], [(None, None, None)]])
def test_round_trip_handles_empty_input_and_all_null_page(spark, tmp_path, entries):
    write_archives(make_pages_df(spark, entries), str(tmp_path))
    actual = rows(read_archives(spark, str(tmp_path)), "page_id", "url", "payload")
    assert actual == [(None, None, b"")] * len(entries)


def test_rejects_oversized_content_length_when_stream_cannot_seek_past_eof():
    record = serialize_record(
        DECOY_HEADERS, b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n", compressed=False
    )
    stream = io.BufferedReader(pa.BufferReader(record))
    assert find_record_end(stream, 0, len(record), compressed=False) == len(record)
    assert (
        find_record_end(
            stream, record.rindex(b"WARC/1.1"), len(record), compressed=False
        )
        is None
    )
