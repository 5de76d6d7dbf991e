"""Tokenize batches of text inside a Spark task."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventlake.llm.words import Words, sizes_to_offsets, chunk_by_size

_MEMO_BYTES = 40 * 1024 * 1024
_CHARACTERS_PER_CALL = 2048
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = "It's  a probe:\tCafé 12,5 -\nnaïve ΟΔΟΣ\r\n  (done). "


@dataclass(frozen=True)
class TextEncoder:
    """A text encoder built from a `tokenizers` JSON definition and an end-of-document token id.

    Set `by_word` if the tokenizer drops whitespace and never merges across it. Each distinct word
    is then encoded once per worker and cached, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "TextEncoder":
        """Load a tokenizer. It is serialized with the tasks, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, both including `end_id`."""
        if self.by_word:
            words = Words.of(texts)
            vocabulary, word_indices = words.numbered()
            token_ids = (
                _get_word_cache(self.definition).look_up(vocabulary).take(word_indices)
            )
            counts = words.totals(token_ids.value_lengths().to_numpy())
        else:
            tokenizer = _load_tokenizer(self.definition)
            ids_per_text = (_ids(tokenizer, text.as_py()) for text in texts)
            token_ids = pa.array(ids_per_text, _TOKEN_IDS_TYPE, size=len(texts))
            counts = token_ids.value_lengths().to_numpy().astype(np.int64)
        return (
            np.insert(token_ids.flatten().to_numpy(), np.cumsum(counts), self.end_id),
            counts + 1,
        )


class _WordCache:
    """A per-worker cache of token ids by word. When full, it evicts all but the latest lookup."""

    def __init__(self, tokenizer: Tokenizer):
        per_word_ids = chain.from_iterable(
            _ids(tokenizer, word) for word in _PROBE_TEXT.split()
        )
        if list(per_word_ids) != _ids(tokenizer, _PROBE_TEXT):
            raise ValueError(
                "the tokenizer does not encode words independently of each other"
            )
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def look_up(self, words: pa.StringArray) -> pa.ListArray:
        # Swapping the arguments would build a hash table of the entire cache on every call.
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = words, token_ids
        # The allocator would otherwise retain the memory of previous copies of the cache.
        pa.default_memory_pool().release_unused()
        return token_ids

    def _encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in batches and map the tokens back to their words by character offset."""
        lengths = pc.utf8_length(words).to_numpy() + 1
        word_starts = sizes_to_offsets(lengths)
        ids = []
        token_starts = []
        for first, end in chunk_by_size(lengths, _CHARACTERS_PER_CALL):
            chunk_text = " ".join(words[first:end].to_numpy(zero_copy_only=False))
            encoding = self._tokenizer.encode(chunk_text, add_special_tokens=False)
            chunk_offset = int(word_starts[first])
            ids += encoding.ids
            token_starts += [chunk_offset + start for start, _ in encoding.offsets]
        offsets = np.searchsorted(np.array(token_starts, np.int64), word_starts).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> _WordCache:
    return _WordCache(_load_tokenizer(definition))


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
