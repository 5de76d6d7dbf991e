"""Read WARC archives of any size in parallel, splitting each across tasks."""

import base64
import re
from collections.abc import Mapping
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.llm.output_folder import OutputFolder
from eventlake.llm.warc_boundaries import open_archive, find_verified_runs
from eventlake.llm.warc_records import read_records
from eventlake.llm.warc_writing import MANIFEST_SCHEMA
from eventlake.session import shuffle_partitions
from eventlake.tasks import Batches, map_batches

SPLIT_BYTES = 2 * 1024 * 1024

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})", re.IGNORECASE
)


class CorruptArchiveError(RuntimeError):
    """An archive's record chain does not reach the end of the file."""


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read all records from the archives in a folder, uncompressed or gzipped per record.

    `payload` is the HTTP body, or the entire content block for non-HTTP records. `payload_bytes`
    and `payload_digest` (hex SHA-1) are computed from it. A revisit record has a null payload and
    reports the size and digest of the response it refers to. Missing fields are null.

    A corrupt or truncated archive raises an error unless `salvage` is set, which returns the
    records before the corruption. Without a manifest, all `.warc` and `.warc.gz` files under the
    folder are read.
    """
    archives = _list_archives(OutputFolder(spark, path))
    runs = find_verified_runs(archives, split_bytes)
    if not salvage:
        end_offsets = archives.join(
            runs.groupBy("path").agg(F.max("exit").alias("end")), "path", "left"
        )
        if corrupt := end_offsets.fillna({"end": 0}).where("end != size").first():
            raise CorruptArchiveError(
                f"{corrupt.path} has no whole record at offset {corrupt.end}"
            )
    repartitioned = runs.repartition(shuffle_partitions(spark), "path", "offset")
    return map_batches(
        repartitioned, _read_runs, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def _list_archives(folder: OutputFolder) -> DataFrame:
    if folder.is_complete():
        path = concat(lit(f"{folder.uri()}/"), "file").alias("path")
        return folder.manifest(MANIFEST_SCHEMA).select(path, "size")
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files = folder.spark.read.format("binaryFile").options(**options).load(folder.path)
    return files.select("path", col("length").alias("size"))


def _read_runs(batches: Batches) -> Batches:
    for batch in batches:
        for run in batch.to_pylist():
            file, compressed = open_archive(run["path"])
            rows = []
            with file:
                file.seek(run["offset"])
                while (offset := file.tell()) < run["exit"]:
                    location = {"path": run["path"], "offset": offset}
                    rows += [
                        location | _record_to_row(*record)
                        for record in read_records(file, compressed)
                    ]
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(fields: Mapping[str, str], block: bytes) -> dict:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        payload = None
        size = length_match and int(length_match[1])
        digest = _parse_declared_digest(fields)
    else:
        size = len(payload)
        digest = sha1(payload).hexdigest()
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id", "")),
        "refers_to": _parse_int(fields.get("refers-to-page-id", "")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _parse_declared_digest(fields: Mapping[str, str]) -> str | None:
    digest = fields.get("warc-payload-digest", "").upper().removeprefix("SHA1:")
    if re.fullmatch("[A-Z2-7]{32}", digest):
        return base64.b32decode(digest).hex()
    return digest.lower() if re.fullmatch("[0-9A-F]{40}", digest) else None


def _parse_int(text: str) -> int | None:
    return int(text) if re.fullmatch("-?[0-9]{1,19}", text) else None
