"""Binary token files that use directly addressable codes (DACs) for random access to any token.

Each task writes one file as a sequence of segments of over a million tokens each. A segment is
little-endian and contains, in order: the magic bytes; the document and symbol counts (uint64 each);
each document's ID, ID validity flag and end token offset; the symbol table of distinct token IDs
(uint32) by descending frequency; and the DAC-encoded symbol index of each token. The manifest
records each segment's file, byte offset and global token offset.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright, xxhash64

from eventlake.llm import addressable_codes
from eventlake.llm.corpus import select_document_texts
from eventlake.llm.output_folder import OutputFolder, get_task_attempt_filename
from eventlake.llm.tokenizing import TextEncoder
from eventlake.llm.words import slice_text_batches
from eventlake.operators.ordering import with_total_before
from eventlake.session import shuffle_partitions
from eventlake.sources.task_files import new_file, open_file
from eventlake.sources.workspace import materialize
from eventlake.tasks import Batches, map_batches

_MAGIC = b"TOKDAC01"
_HEADER = struct.Struct("<8sQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_SEGMENT_SCHEMA = "file STRING, offset BIGINT, n_tokens BIGINT"
_SEGMENT_TEXT_BYTES = 4 * 1024 * 1024
_POSITIONS_PER_BIN_BITS = 20


def write_tokens(docs: DataFrame, encoder: TextEncoder, path: str) -> "TokenFiles":
    """Tokenize every document and write the token IDs to a new folder in ascending `doc_id` order.

    Null and empty texts encode to just the EOS token, and long texts are never truncated. Every
    input row is written: null IDs sort first, and rows with the same ID are ordered by text hash.
    Extra input columns are ignored. Empty input produces an empty dataset that can still be read
    normally.
    """
    folder = OutputFolder(docs.sparkSession, path)
    folder.require_unused()
    sort_keys = col("doc_id"), xxhash64("text")
    sorted_docs = (
        select_document_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    segments = materialize(
        map_batches(
            sorted_docs, partial(_write, encoder, folder.uri()), _SEGMENT_SCHEMA
        )
    )
    folder.commit(with_total_before(segments, ["file", "offset"], "n_tokens", "start"))
    return TokenFiles(docs.sparkSession, path)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by `write_tokens`."""

    spark: SparkSession
    path: str

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode each document into `doc_id`, `start`, `n_tokens`, `ids_crc32` and `ids`.

        `start` is the document's global token offset, and `ids_crc32` is the checksum of its
        decoded token IDs as little-endian uint32. For audits, set `with_ids=False` to avoid
        returning the token IDs from the tasks.
        """
        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
        segments = self._segments().repartition(
            shuffle_partitions(self.spark), "file", "offset"
        )
        batch_fn = partial(_read_documents, self._folder.uri(), with_ids)
        return map_batches(
            segments, batch_fn, f"{schema}, ids ARRAY<INT>" if with_ids else schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token` at each distinct global `position`, reading a few bytes per lookup.

        Null and out-of-range positions are dropped.
        """
        first_position = col("start")
        last_position = col("start") + col("n_tokens") - 1
        to_bin = partial(shiftright, numBits=_POSITIONS_PER_BIN_BITS)
        bin_id = explode(sequence(to_bin(first_position), to_bin(last_position)))
        segment_bins = self._segments().withColumn("bin", bin_id)
        unique_positions = positions.select(
            col("position").cast("long").alias("position")
        ).distinct()
        matched_positions = unique_positions.withColumn("bin", to_bin("position")).join(
            segment_bins, "bin"
        )
        matched_positions = matched_positions.filter(
            col("position").between(first_position, last_position)
        )
        batch_fn = partial(_read_positions, self._folder.uri())
        schema = "position BIGINT, token BIGINT"
        return map_batches(
            matched_positions.sortWithinPartitions("position"), batch_fn, schema
        )

    @property
    def _folder(self) -> OutputFolder:
        return OutputFolder(self.spark, self.path)

    def _segments(self) -> DataFrame:
        return self._folder.manifest(f"{_SEGMENT_SCHEMA}, start BIGINT")


class SegmentReader:
    """Reader for one segment of an open file. Only the header and symbol table are read eagerly."""

    def __init__(self, file: pa.NativeFile, offset: int):
        self._file = file
        magic, self._document_count, symbol_count = _HEADER.unpack(
            self._read(offset, _HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"no token segment starts at offset {offset}")
        self._documents_at = offset + _HEADER.size
        symbols_offset = (
            self._documents_at + self._document_count * _DOCUMENT_DTYPE.itemsize
        )
        self._symbols = np.frombuffer(
            self._read(symbols_offset, 4 * symbol_count), "<u4"
        )
        self._codes = addressable_codes.DirectlyAddressableCodes(
            self._read, symbols_offset + 4 * symbol_count
        )

    @cached_property
    def documents(self) -> np.ndarray:
        """The `doc_id`, `has_id` and `end` of each document."""
        size = self._document_count * _DOCUMENT_DTYPE.itemsize
        return np.frombuffer(self._read(self._documents_at, size), _DOCUMENT_DTYPE)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs in `[start, end)`, relative to the start of the segment."""
        return self._symbols[self._codes.between(start, end)]

    def _read(self, offset: int, size: int) -> bytes:
        return self._file.read_at(size, offset)


def _write(encoder: TextEncoder, folder: str, batches: Batches) -> Batches:
    slices = slice_text_batches(batches, _SEGMENT_TEXT_BYTES)
    if (first_batch := next(slices, None)) is None:
        return
    filename = f"{get_task_attempt_filename()}.dac"
    segments = []
    with new_file(f"{folder}/{filename}") as file:
        for batch in chain([first_batch], slices):
            token_ids, token_counts = encoder.encode(batch["text"])
            segments.append(
                {"file": filename, "offset": file.tell(), "n_tokens": len(token_ids)}
            )
            file.write(_serialize_segment(batch["doc_id"], token_ids, token_counts))
    yield pa.RecordBatch.from_pylist(segments)


def _serialize_segment(
    doc_ids: pa.Int64Array, token_ids: np.ndarray, token_counts: np.ndarray
) -> bytes:
    columns = doc_ids.fill_null(0), doc_ids.is_valid(), np.cumsum(token_counts)
    documents = np.rec.fromarrays(
        [np.asarray(column) for column in columns], _DOCUMENT_DTYPE
    )
    frequencies = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-frequencies, kind="stable")
    symbols = ids_by_frequency[: np.count_nonzero(frequencies)].astype("<u4")
    codes = addressable_codes.encode(
        np.argsort(ids_by_frequency).astype(np.uint32)[token_ids]
    )
    header = _HEADER.pack(_MAGIC, len(documents), len(symbols))
    return b"".join([header, documents.tobytes(), symbols.tobytes(), codes])


def _read_documents(folder: str, with_ids: bool, batches: Batches) -> Batches:
    for segment, [row] in _open_segments(folder, batches):
        documents = segment.documents
        offsets = np.concatenate([[0], documents["end"]])
        token_ids = segment.tokens(0, row["n_tokens"])
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": row["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                crc32(doc_tokens) for doc_tokens in np.split(token_ids, offsets[1:-1])
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), token_ids.view("<i4")
            )
        yield pa.record_batch(columns)


def _read_positions(folder: str, batches: Batches) -> Batches:
    for segment, rows in _open_segments(folder, batches):
        local_positions = (row["position"] - row["start"] for row in rows)
        tokens = [
            int(segment.tokens(position, position + 1)[0])
            for position in local_positions
        ]
        yield pa.record_batch(
            {"position": [row["position"] for row in rows], "token": tokens}
        )


def _open_segments(
    folder: str, batches: Batches
) -> Iterator[tuple[SegmentReader, list[dict]]]:
    for batch in batches:
        rows_by_segment = groupby(
            batch.to_pylist(), key=lambda row: (row["file"], row["offset"])
        )
        for (filename, offset), rows in rows_by_segment:
            with open_file(f"{folder}/{filename}") as file:
                yield SegmentReader(file, offset), list(rows)
