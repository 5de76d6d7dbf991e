"""Test token files against direct tokenizer output, and random access to encoded tokens."""

import os
from itertools import accumulate, chain
from pathlib import Path
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventlake.llm import addressable_codes, tokenizing
from eventlake.llm.output_folder import get_task_attempt_filename
from eventlake.llm.token_files import write_tokens
from eventlake.llm.tokenizing import TextEncoder
from tests.building import rows
from tests.llm.texts import documents, sort_rows, make_edge_case_rows, generate_text

TOKENIZER_EDGE_CASES = [
    "It's ΟΔΟΣ, don't 'll e\u0301 \u0301x 12.5%",
    "a<|endoftext|>b <|ENDOFTEXT|> \u2003 ﬁ 한국어 \u1112\u1161\u11ab\u00a0",
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_tokenization(entries, tokenizer_file: str) -> list[tuple]:
    tokenizer, entries = Tokenizer.from_file(tokenizer_file), sort_rows(entries)
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in entries
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(token_ids), crc32(np.array(token_ids, "<u4")), token_ids)
        for (doc_id, _), offset, token_ids in zip(entries, offsets, encoded_docs)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip_and_support_random_access(
    spark, many_partitions, tmp_path, name
):
    entries = [
        *make_edge_case_rows(),
        (7, TOKENIZER_EDGE_CASES[0]),
        (-(2**63), TOKENIZER_EDGE_CASES[1]),
    ]
    encoder = TextEncoder.from_file(
        tokenizer_path(name), 2, by_word=name.startswith("word")
    )
    token_files = write_tokens(
        documents(spark, entries), encoder, str(tmp_path / "my tokens")
    )
    (tmp_path / "my tokens" / "part-000000-0.dac").write_text(
        "a made-up leftover of a lost task"
    )
    expected = reference_tokenization(entries, tokenizer_path(name))
    assert rows(token_files.documents()) == expected

    token_stream = list(chain.from_iterable(row[-1] for row in expected))
    valid_positions = [*range(0, len(token_stream), 997), len(token_stream) - 1]
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, 0, -1, len(token_stream), None]})
    )
    assert rows(token_files.tokens_at(positions_df)) == [
        (pos, token_stream[pos]) for pos in valid_positions
    ]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, entries), encoder, token_files.path)


def test_empty_input_writes_readable_files(spark, tmp_path):
    encoder = TextEncoder.from_file(tokenizer_path(), 2, by_word=True)
    assert (
        write_tokens(documents(spark, []), encoder, str(tmp_path)).documents().isEmpty()
    )


def test_filenames_sort_in_partition_order_for_any_partition_count():
    partition_ids = [0, 9, 10, 999_999, 1_000_000, 2**31 - 1]
    with patch("pyspark.TaskContext.get") as mock_get_context:
        mock_get_context().partitionId.side_effect = partition_ids
        mock_get_context().taskAttemptId.return_value = 7
        filenames = [get_task_attempt_filename() for _ in partition_ids]
    assert filenames == sorted(filenames)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
    full_text_encoder, word_encoder = (
        TextEncoder.from_file(tokenizer_path(), 2, by_word) for by_word in (False, True)
    )
    for seed in range(6):
        texts = pa.array(
            [
                generate_text(seed, 300),
                "",
                *TOKENIZER_EDGE_CASES,
                generate_text(seed + 1, 100),
            ]
        )
        np.testing.assert_equal(
            word_encoder.encode(texts), full_text_encoder.encode(texts)
        )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    encoder = TextEncoder.from_file(
        tokenizer_path("byte_bpe_50k.json"), 2, by_word=True
    )
    with pytest.raises(ValueError, match="independently"):
        encoder.encode(pa.array(["any text"]))


@pytest.mark.parametrize("count", [0, 1, 64, 511, 512, 513, 20_000])
def test_random_access_reads_bounded_number_of_bytes(count):
    rng = np.random.default_rng(count)
    values = np.minimum(rng.zipf(1.25, count) - 1, 2**32 - 1).astype(np.uint32)
    content = b"head" + addressable_codes.encode(values)
    read_sizes = []

    def read(offset: int, size: int) -> bytes:
        read_sizes.append(size)
        return content[offset : offset + size]

    codes = addressable_codes.DirectlyAddressableCodes(read, offset=4)
    np.testing.assert_equal(codes.between(0, count), values)
    np.testing.assert_equal(
        codes.between(count // 3, count // 2), values[count // 3 : count // 2]
    )
    for index in rng.permutation(count)[:600].tolist():
        read_sizes.clear()
        assert codes.between(index, index + 1) == values[index]
        assert sum(read_sizes) < 1000
    assert count < 20_000 or len(content) < 1.5 * count
    with pytest.raises(IndexError):
        codes.between(0, count + 1)
