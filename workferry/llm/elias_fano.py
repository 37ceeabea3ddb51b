"""Compressed integer sequences that support vectorized lookups without decompression.

Both encodings are stored as *sections*: arrays of 64-bit words, which may be views of a
memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from workferry.llm.arrays import run_starts

WORD_DTYPE = np.dtype("<i8")
# A value must fit in a single 8-byte load starting at its first byte.
_MAX_BIT_WIDTH = 56


@dataclass(frozen=True)
class PackedIntegers:
    """Bit-packed integers, stored as ``width``-bit offsets from the minimum value ``least``."""

    least: int
    width: int
    words: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> PackedIntegers:
        min_value = int(values.min()) if len(values) else 0
        deltas = (values - min_value).view(np.uint64)
        width = int(deltas.max(initial=0)).bit_length()
        if width > _MAX_BIT_WIDTH:
            raise OverflowError(f"values span more than {_MAX_BIT_WIDTH} bits")
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        if width:
            bit_offsets = np.arange(len(values)) * width
            word_idx = bit_offsets >> 6
            shift = (bit_offsets & 63).view(np.uint64)
            first_idx = run_starts(word_idx)
            last_idx = np.append(first_idx[1:], len(values)) - 1
            words[word_idx[first_idx]] = np.bitwise_or.reduceat(
                deltas << shift, first_idx
            )
            words[word_idx[last_idx] + 1] |= (deltas[last_idx] >> 1) >> (
                63 - shift[last_idx]
            )
        return PackedIntegers(min_value, width, words.view(WORD_DTYPE))

    @staticmethod
    def read(sections: Iterator[np.ndarray]) -> PackedIntegers:
        return PackedIntegers(*next(sections).tolist(), next(sections))

    def sections(self) -> list[np.ndarray]:
        return [np.array([self.least, self.width], WORD_DTYPE), self.words]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.words.nbytes - 7, WORD_DTYPE, self.words, strides=1
        )
        bit_offsets = indices * self.width
        return (
            (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7))
            & ((1 << self.width) - 1)
        ) + self.least


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(largest / count)`` bits per value.

    The low ``shift`` bits of each value are bit-packed. The high bits are unary-coded: value ``i``
    sets bit ``i + (value >> shift)`` of ``highs``, so the ``h``-th zero terminates the values whose
    high part is ``h``.
    """

    count: int
    largest: int
    shift: int
    highs: np.ndarray
    lows: PackedIntegers

    @staticmethod
    def of(values: np.ndarray) -> EliasFano:
        count = len(values)
        max_value = int(values.max(initial=0))
        shift = min(
            _MAX_BIT_WIDTH, max(0, (max_value // max(1, count)).bit_length() - 1)
        )
        bits = np.zeros(64 * ((count + (max_value >> shift)) // 64 + 2), bool)
        bits[(values >> shift) + np.arange(count)] = True
        highs = np.packbits(bits, bitorder="little").view(WORD_DTYPE)
        return EliasFano(
            count,
            max_value,
            shift,
            highs,
            PackedIntegers.of(values & ((1 << shift) - 1)),
        )

    @staticmethod
    def read(sections: Iterator[np.ndarray]) -> EliasFano:
        return EliasFano(
            *next(sections).tolist(), next(sections), PackedIntegers.read(sections)
        )

    def sections(self) -> list[np.ndarray]:
        header = np.array([self.count, self.largest, self.shift], WORD_DTYPE)
        return [header, self.highs, *self.lows.sections()]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            (_select_set_bits(self.highs, indices) - indices) << self.shift
        ) | self.lows[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self.largest + 1)
        high = targets >> self.shift
        low = targets & ((1 << self.shift) - 1)
        inverted_highs = ~self.highs
        previous_high = np.maximum(high - 1, 0)
        indices = np.where(
            high > 0, _select_set_bits(inverted_highs, previous_high) - previous_high, 0
        )
        stops = _select_set_bits(inverted_highs, high) - high

        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(indices < stops)
        while len(active):
            start = indices[active]
            stop = stops[active]
            target_low = low[active]
            mid = (start + stop) >> 1
            mid_low = self.lows[mid]
            is_below = mid_low < target_low
            start = np.where(is_below, mid + 1, start)
            stop = np.where(is_below, stop, mid)
            indices[active], stops[active] = start, stop
            is_equal[active[mid_low == target_low]] = True
            active = active[start < stop]
        return indices, is_equal


def join_sections(sections: list[np.ndarray]) -> bytes:
    """Serialize sections to bytes, prefixing each with its length in words."""
    return b"".join(
        np.append(len(words), words).astype(WORD_DTYPE).tobytes() for words in sections
    )


def split_sections(buffer: memoryview | bytes) -> Iterator[np.ndarray]:
    """Yield the length-prefixed sections of a buffer as zero-copy views."""
    words = np.frombuffer(buffer, WORD_DTYPE)
    while len(words):
        section, words = np.split(words[1:], words[:1])
        yield section


def _select_set_bits(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit at each zero-based rank, unpacking only the words needed."""
    popcounts = np.bitwise_count(words.view("<u8")).astype(np.int64)
    word_idx = np.searchsorted(np.cumsum(popcounts), ranks, "right")
    is_needed = np.zeros(len(words), bool)
    is_needed[word_idx] = True
    bits = np.unpackbits(words[is_needed].view(np.uint8), bitorder="little")
    skipped_counts = np.cumsum(popcounts * ~is_needed)
    return (word_idx << 6) | (
        np.flatnonzero(bits.view(bool))[ranks - skipped_counts[word_idx]] & 63
    )
