"""Match multiple glob patterns with a single bit-parallel automaton.

This is Shift-And with optional repeats (Navarro and Raffinot, "Flexible pattern matching in
strings", 2002). Each pattern has one bit for its start state and one for each byte it must match,
and the bits of all patterns are packed into as many 64-bit words as needed. For each input byte,
an active bit shifts left by one if the byte advances its pattern, and stays set if a wildcard can
consume the byte.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_IS_CONTINUATION_BYTE = (_BYTES & 0xC0) == 0x80
_STATE_WORDS = 1 << 18


class GlobAutomaton:
    """A glob matcher for `host/path`. `*` matches zero or more characters and `?` exactly one.

    Wildcards before a pattern's first slash do not match slashes, so they apply only to the host.
    A backslash escapes the next character. A pattern must match the entire text.
    """

    def __init__(self, patterns: Sequence[str]):
        pattern_states = [_compile_states(pattern) for pattern in patterns]
        ends = np.cumsum([len(states) for states in pattern_states], dtype=np.int64)
        num_words = max(1, -(-sum(map(len, pattern_states)) // 64))
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._start, self._accept = np.zeros((2, num_words), np.uint64)
        self._last_bits = ends - 1
        for states, end in zip(pattern_states, ends.tolist()):
            for bit_index, (entry_mask, loop_mask) in enumerate(
                states, start=end - len(states)
            ):
                word_index = bit_index // 64
                bit = np.uint64(1 << bit_index % 64)
                self._enter[entry_mask, word_index] |= bit
                self._stay[loop_mask, word_index] |= bit
                self._start[word_index] |= bit * (bit_index == end - len(states))
                self._accept[word_index] |= bit * (bit_index == end - 1)

    def first_match(self, texts: pa.StringArray) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(texts) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        chunk_rows = max(1, _STATE_WORDS // len(self._start))
        for start in range(0, len(texts), chunk_rows):
            indices = longest_first[start : start + chunk_rows]
            states = self._run(data, offsets[indices], lengths[indices])
            matches[indices] = self._lowest(states & self._accept)
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan texts byte by byte. They must be sorted longest first so active rows are a prefix."""
        states = np.tile(self._start, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active_states = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            states[:num_active] = (
                shifted & self._enter[byte] | active_states & self._stay[byte]
            )
        return states

    def _lowest(self, accepted: np.ndarray) -> np.ndarray:
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        bit_index = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(bits != 0, np.searchsorted(self._last_bits, bit_index), -1)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that `text` is matched literally."""
    return "".join(
        f"\\{character}" if character in "*?\\" else character for character in text
    )


def _compile_states(pattern: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compile a pattern into states, each a pair of (entry, self-loop) byte masks."""
    empty_mask = _BYTES < 0
    wildcard_mask = _BYTES != ord("/")
    states = [(empty_mask, empty_mask)]
    characters = iter(pattern)
    for character in characters:
        if character == "*":
            states[-1] = (states[-1][0], wildcard_mask)
        elif character == "?":
            states.append(
                (wildcard_mask & ~_IS_CONTINUATION_BYTE, _IS_CONTINUATION_BYTE)
            )
        else:
            literal = next(characters, "\\") if character == "\\" else character
            states += [(_BYTES == byte, empty_mask) for byte in literal.encode()]
            wildcard_mask = wildcard_mask | (literal == "/")
    return states
