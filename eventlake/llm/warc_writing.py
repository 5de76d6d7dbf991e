"""Write pages to WARC archives with payload deduplication."""

import base64
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, octet_length, sha1

from eventlake.llm.corpus import sanitize_text
from eventlake.llm.output_folder import OutputFolder, get_task_attempt_filename
from eventlake.llm.warc_records import serialize_record
from eventlake.operators.joins import (
    find_hot_keys,
    null_safe_join,
    lookup_with_hot_keys,
)
from eventlake.sources.task_files import new_file
from eventlake.sources.workspace import materialize, materialize_counted
from eventlake.tasks import Batches, map_batches

MANIFEST_SCHEMA = "file STRING, size BIGINT"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_FIELD_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    compressed: bool = True,
    file_bytes: int = 1024**3,
    fetched_at: datetime | None = None,
) -> None:
    """Write a record for each row's `page_id`, `url` and `html` to files of about `file_bytes`.

    Identical payloads of at least `revisit_bytes` are deduplicated: all rows with the largest
    `page_id` become response records, and the rest become revisit records that refer to that id.

    A null `html` is an empty payload, and long payloads are never split across records. Null ids
    sort lowest, and the field for a null id or URL is omitted. Spaces and control characters in
    URLs are percent-encoded. Other columns are ignored, and empty input produces a folder with no
    archives. Page ids are stored in the extension fields `Page-ID` and `Refers-To-Page-ID`.
    """
    folder = OutputFolder(pages.sparkSession, path)
    folder.require_unused()
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    # Materialize the revisits so Spark knows their size and shuffles the payloads only if needed.
    revisits = materialize(
        _find_revisits(payloads.filter(octet_length("payload") >= revisit_bytes))
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(folder.uri(), date, compressed, file_bytes)
    records = null_safe_join(payloads, revisits, ["page_id", "digest"], "left")
    folder.commit(map_batches(records, writer.write, MANIFEST_SCHEMA))


def _find_revisits(payloads: DataFrame) -> DataFrame:
    digests, row_count = materialize_counted(payloads.select("page_id", "digest"))
    aggregates = F.max("page_id").alias("refers_to"), count("*").alias("n")
    duplicate_digests = materialize(
        digests.groupBy("digest").agg(*aggregates).filter("n > 1")
    )
    hot_keys = find_hot_keys(duplicate_digests, "digest", "n", row_count)
    duplicates = lookup_with_hot_keys(
        digests, duplicate_digests.drop("n"), "digest", hot_keys, ["page_id"], "inner"
    )
    return duplicates.filter(~col("page_id").eqNullSafe(col("refers_to"))).distinct()


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    compressed: bool
    file_bytes: int

    def write(self, batches: Batches) -> Batches:
        records = self._records(batches)
        for file_index, first_record in enumerate(records):
            name = f"{get_task_attempt_filename()}-{file_index:04d}.warc{'.gz' if self.compressed else ''}"
            with new_file(f"{self.folder}/{name}") as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if (size := file.tell()) >= self.file_bytes:
                        break
            yield pa.record_batch({"file": [name], "size": [size]})

    def _records(self, batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                for page in batch.slice(start, 256).to_pylist():
                    yield self._record(**page)

    def _record(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        digest: str,
        refers_to: int | None,
    ) -> bytes:
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": url
            and _UNSAFE_FIELD_CHAR_PATTERN.sub(lambda match: quote(match[0]), url),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        if refers_to is None:
            return serialize_record(fields, http_header + payload, self.compressed)
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
        return serialize_record(fields | revisit_fields, http_header, self.compressed)

    def _record_id(self, page_id: int | None, digest: str) -> str:
        """Build a deterministic id so a revisit can refer to a response written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.folder}#{page_id}-{digest}').urn}>"
