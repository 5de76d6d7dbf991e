"""Bulk writes from the executors to a search index over HTTP."""

import base64
import http.client
from collections.abc import Callable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame

# Takes a bulk payload; returns the HTTP status and body, or (None, None) if there is no response.
Sender = Callable[[bytes], tuple[int | None, str | None]]


def http_sender(
    url: str, username: str, password: str, timeout_seconds: float = 30
) -> Sender:
    """Create a sender for the `_bulk` endpoint under `url`, with basic authentication.

    Redirects are not followed, so the credentials are never sent to another host.
    """
    endpoint = urlsplit(url)
    if endpoint.scheme not in ("http", "https"):
        raise ValueError(
            f"the index address must start with http:// or https://, not {url!r}"
        )
    headers = {
        "Authorization": f"Basic {base64.b64encode(f'{username}:{password}'.encode()).decode()}",
        "Content-Type": "application/x-ndjson",
    }

    def send(payload: bytes) -> tuple[int | None, str | None]:
        use_tls = endpoint.scheme == "https"
        connection_cls = (
            http.client.HTTPSConnection if use_tls else http.client.HTTPConnection
        )
        try:
            with closing(
                connection_cls(endpoint.netloc, timeout=timeout_seconds)
            ) as connection:
                connection.request(
                    "POST", f"{endpoint.path.rstrip('/')}/_bulk", payload, headers
                )
                response = connection.getresponse()
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None

    return send


def post_entries(
    entries: DataFrame, send: Sender, docs_per_request: int = 5_000
) -> DataFrame:
    """Post the `entry` column in bulk requests of bounded size, and return one row per request.

    The requests are sent every time the result is evaluated. An empty partition sends none, and a
    task stops after its first failed request, since the whole batch has to be retried.
    """

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, docs_per_request):
                chunk = batch.column(0).slice(start, docs_per_request).to_pylist()
                sent_at = datetime.now(UTC)
                status, body = send(("\n".join(chunk) + "\n").encode())
                yield pa.record_batch(
                    {
                        "sent_at": pa.array([sent_at], pa.timestamp("us", "UTC")),
                        "documents": pa.array([len(chunk)], pa.int64()),
                        "http_status": pa.array([status], pa.int32()),
                        "body": pa.array([body], pa.string()),
                    }
                )
                if status is None or status >= http.client.MULTIPLE_CHOICES:
                    return

    response_schema = (
        "sent_at TIMESTAMP, documents BIGINT, http_status INT, body STRING"
    )
    return entries.select("entry").mapInArrow(post_partition, response_schema)
