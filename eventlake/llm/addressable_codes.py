"""Directly addressable codes (Brisaboa, Ladra and Navarro, Information Processing and Management,
2013): a variable-length integer encoding that supports random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of those that have one, and so on. A continuation bitmap per
level marks the values with more chunks, and a value's rank (the number of set bits before it) is
its index in the next level. A rank directory stores the rank at every 512th bit.

Layout, little-endian: the number of levels (uint64); per level its chunk width and its number of
chunks (uint64 each); then per level the packed chunks and, for all but the last, the bitmap and the
rank directory (uint64). Chunks and bitmaps are padded to whole 64-bit words.
"""

import struct
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

# Takes an offset and a length in bytes.
ByteRangeReader = Callable[[int, int], bytes]

_RANK_BLOCK_BITS = 512


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers using the chunk widths that minimize the encoded size."""
    remaining = values.astype(np.uint32)
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(remaining)]
        sections.append(
            _pack_bits(remaining & np.uint32(2**width - 1), width).tobytes()
        )
        if level < len(widths):
            remaining = remaining >> width
            bitmap = _pack_bits(remaining > 0, 1)
            popcounts = np.bitwise_count(bitmap).astype("<u8")
            ranks = (np.cumsum(popcounts) - popcounts)[:: _RANK_BLOCK_BITS // 64]
            sections += [bitmap.tobytes(), ranks.tobytes()]
            remaining = remaining[remaining > 0]
    return b"".join([struct.pack(f"<{len(header)}Q", *header), *sections])


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimize total bits, including bitmaps and rank directories."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)),
    ]

    @cache
    def minimize_cost(bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(counts_by_bit[bit] * (max_bits - bit), (max_bits - bit,))]
        for width in range(1, max_bits - bit):
            cost, next_widths = minimize_cost(bit + width)
            candidates.append(
                (
                    counts_by_bit[bit] * (width + 1 + 64 / _RANK_BLOCK_BITS) + cost,
                    (width, *next_widths),
                )
            )
        return min(candidates)

    return minimize_cost(0)[1]


class DirectlyAddressableCodes:
    """Random-access reader for values encoded at a file offset. Keeps only the header in memory."""

    def __init__(self, read: ByteRangeReader, offset: int = 0):
        (num_levels,) = struct.unpack("<Q", read(offset, 8))
        self._read, self._levels = read, []
        level_offset = offset + 8 + 16 * num_levels
        for width, count in struct.iter_unpack(
            "<QQ", read(offset + 8, 16 * num_levels)
        ):
            num_words = -(-count // 64)
            bitmap_offset = level_offset + 8 * num_words * width
            self._levels.append(
                _Level(
                    width,
                    count,
                    level_offset,
                    bitmap_offset,
                    bitmap_offset + 8 * num_words,
                )
            )
            level_offset = (
                bitmap_offset + 8 * num_words + 8 * -(-count // _RANK_BLOCK_BITS)
            )

    def __len__(self) -> int:
        return self._levels[0].count

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode the values at indices `[start, end)`, reading only the chunks and bits needed."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"{start} to {end} is not within {len(self)} numbers")
        return self._decode(0, start, end - start)

    def _decode(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._unpack(level.chunks_at, level.width, start, count)
        if count and depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _RANK_BLOCK_BITS)
            block_offset = level.bitmap_at + block * _RANK_BLOCK_BITS // 8
            packed = self._read(block_offset, -(-(bit_offset + count) // 8))
            bits = np.unpackbits(
                np.frombuffer(packed, np.uint8), bitorder="little"
            ).view(bool)
            if len(
                continued_indices := np.flatnonzero(
                    bits[bit_offset : bit_offset + count]
                )
            ):
                (rank,) = struct.unpack("<Q", self._read(level.ranks_at + 8 * block, 8))
                rank += int(np.count_nonzero(bits[:bit_offset]))
                values[continued_indices] |= (
                    self._decode(depth + 1, rank, len(continued_indices)) << level.width
                )
        return values

    def _unpack(self, offset: int, width: int, start: int, count: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * width, 8)
        num_bytes = -(-(first_bit + count * width) // 8)
        # The 64-bit word at each byte offset fully contains any chunk that starts in that byte.
        words = np.ndarray(
            num_bytes + 1,
            "<i8",
            self._read(offset + first_byte, num_bytes) + bytes(8),
            strides=1,
        )
        bit_offsets = np.arange(first_bit, first_bit + count * width, width)
        return (words[bit_offsets >> 3] >> (bit_offsets & 7) & (2**width - 1)).astype(
            np.uint32
        )


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Pack each group of 64 chunks into `width` words, least significant bits first."""
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word_index, bit_offset = divmod(lane_index * width, 64)
        lane = lane.astype(np.uint64)
        words[word_index] |= lane << bit_offset
        if bit_offset + width > 64:
            words[word_index + 1] |= lane >> (64 - bit_offset)
    return words.T.ravel()
