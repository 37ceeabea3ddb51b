"""Vectorized word splitting and 64-bit hashing of words and shingles (word n-grams)."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from workferry.llm.arrays import lengths_to_offsets, concat_ranges, mix64

# Word character classes. Both include every non-ASCII character, so UTF-8 text can be
# classified byte by byte.
NOT_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_WORD_BYTES = {
    pattern: bytes(re.match(pattern, chr(byte)) is not None for byte in range(256))
    for pattern in (NOT_SPACE, ALPHANUMERIC)
}
_LOAD_BYTES = 8
_LOAD_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LOAD_BYTES + 1)], np.uint64
)
# Longer words are hashed individually, since there are few of them per byte of input.
_SHORT_WORD_BYTES = 4 * _LOAD_BYTES
# 2**64 divided by the golden ratio.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as spans of a single buffer.

    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @staticmethod
    def of(
        texts: pa.Array, char_class: str = NOT_SPACE, fold: bool = True
    ) -> WordSpans:
        """Split texts into maximal runs of ``char_class``, lowercasing A-Z if ``fold`` is set.

        Null texts have no words.
        """
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * _LOAD_BYTES])
        data = data.lower() if fold else data
        is_word_byte = np.frombuffer(data.translate(_WORD_BYTES[char_class]), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        lengths = boundaries[1::2] - boundaries[::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        return WordSpans(
            data, starts, lengths, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and the shingle count per text.

        Shingles never span texts. A text with at least one word but fewer than ``width`` yields a
        single shingle.
        """
        hashes, word_counts = self.hashes(), self.counts
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        windows = window_hashes(hashes, width)
        for text_index in np.flatnonzero((word_counts > 0) & (word_counts < width)):
            start, stop = self.offsets[text_index : text_index + 2]
            windows[start] = window_hashes(hashes[start:stop], width)[0]
        return (
            mix64(windows[concat_ranges(self.offsets[:-1], shingle_counts)]),
            shingle_counts,
        )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of a padded buffer, vectorized across spans in eight-byte blocks."""
    blocks = np.ndarray(len(data) - _LOAD_BYTES + 1, "<u8", data, strides=1)
    first_blocks = blocks[starts] & _LOAD_MASKS[np.minimum(lengths, _LOAD_BYTES)]
    hashes = mix64(first_blocks + lengths.view(np.uint64) * _GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > _LOAD_BYTES)
    for offset in range(_LOAD_BYTES, _SHORT_WORD_BYTES, _LOAD_BYTES):
        remaining_bytes = lengths[pending] - offset
        next_blocks = (
            blocks[starts[pending] + offset]
            & _LOAD_MASKS[np.minimum(remaining_bytes, _LOAD_BYTES)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[remaining_bytes > _LOAD_BYTES]
    long_spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = np.fromiter(
        (
            xxhash.xxh3_64_intdigest(data[start : start + size])
            for start, size in long_spans
        ),
        np.uint64,
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words at each position, truncated at the array's end."""
    windows, weighted = hashes.copy(), hashes
    for offset in range(1, min(width, len(hashes))):
        weighted = weighted[1:] * _GOLDEN_GAMMA
        windows[:-offset] += weighted
    return windows
