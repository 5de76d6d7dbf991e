"""Serialize and parse WARC records (ISO 28500), uncompressed or as individual gzip members."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_PATTERN = re.compile(rb"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n", re.DOTALL)
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 4096


class InvalidRecordError(ValueError):
    """The bytes at an offset do not form a complete, valid record."""


def serialize_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting header fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _RECORD_END])
    return zlib.compress(record, 1, _GZIP_WBITS) if compressed else record


def find_record_end(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the end offset of the record at `offset`, or None if it is invalid or truncated."""
    file.seek(offset)
    try:
        if compressed:
            for _ in _inflate(file):
                pass
        else:
            end = _parse_block_size(_read_fields(file)) + file.tell()
            # A header inside a payload may declare any length; object stores reject seeks past EOF.
            file.seek(min(end, file_size))
            _read_record_end(file)
    except InvalidRecordError:
        return None
    return file.tell()


def read_records(
    file: BinaryIO, compressed: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Read the next record or gzip member as (fields, block) pairs with lowercase field names."""
    member = b"".join(_inflate(file)) if compressed else b""
    stream = io.BytesIO(member) if compressed else file
    while True:
        fields = _read_fields(stream)
        block = stream.read(_parse_block_size(fields))
        _read_record_end(stream)
        yield fields, block
        if stream.tell() >= len(member):
            return


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the file positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        try:
            chunk = decompressor.decompress(compressed_chunk := file.read(_READ_BYTES))
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
        prefix = (prefix + chunk[: len(PLAIN_MAGIC)])[: len(PLAIN_MAGIC)]
        if not compressed_chunk or not PLAIN_MAGIC.startswith(prefix):
            raise InvalidRecordError(
                "the gzip member is cut off or holds something else"
            )
        yield chunk
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION_PATTERN.fullmatch(stream.readline(16)):
        raise InvalidRecordError("the version line is missing")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            raise InvalidRecordError("a header line is no field")
    return fields


def _parse_block_size(fields: Mapping[str, str]) -> int:
    if not re.fullmatch("[0-9]{1,12}", size := fields.get("content-length", "")):
        raise InvalidRecordError("the length of the block is missing")
    return int(size)


def _read_record_end(stream: BinaryIO) -> None:
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise InvalidRecordError("the block does not end where its length says")
