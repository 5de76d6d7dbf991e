"""Split Arrow text batches into words inside a task, without creating a Python object per word."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlake.tasks import Batches

_SLICE_BYTES = 2 * 1024 * 1024
_SLICE_ROWS = 4096


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, in order, split on ASCII whitespace only."""

    values: pa.StringArray
    # `owners` holds each word's source text index; `counts` holds each text's word count.
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        values, text_indices = flatten_non_empty(pc.ascii_split_whitespace(texts))
        return cls(
            values, text_indices, np.bincount(text_indices, minlength=len(texts))
        )

    def numbered(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values by text."""
        return np.bincount(self.owners, word_values, len(self.counts)).astype(np.int64)


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.StringArray, np.ndarray]:
    """Flatten string lists, returning the non-empty strings and their parent list indices."""
    values = lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(values), 0)
    return (
        values.filter(is_non_empty),
        pc.list_parent_indices(lists).filter(is_non_empty).to_numpy(),
    )


def slice_text_batches(batches: Batches, size: int = _SLICE_BYTES) -> Batches:
    """Slice batches at row boundaries into about `size` bytes of `text` each to bound memory."""
    for batch in batches:
        lengths = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), size // _SLICE_ROWS
        )
        for start, end in chunk_by_size(lengths, size):
            yield batch.slice(start, end - start)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return (start, end) ranges totalling about `target_size` each, or more for a large item."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return list(pairwise([0, *boundaries.tolist(), len(sizes)])) if len(sizes) else []


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
