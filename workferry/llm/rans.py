"""Static range asymmetric numeral systems (rANS; Duda, 2013) over blocks of interleaved lanes.

Token ``i`` of a block is assigned to lane ``i % NUM_LANES``. Each lane has a 63-bit state, and the
lanes share one stream of 32-bit words (Giesen, 2014), so one array operation advances every lane of
every block. A block is independently decodable from its *checkpoint*: the offset of its first word
and its lane states.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from workferry.llm.arrays import lengths_to_offsets

NUM_LANES = 64
BLOCK_TOKENS = 1 << 16
CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_word", "<i8"),
        ("tokens", "<u4"),
        ("crc32", "<u4"),
        ("states", "<i8", NUM_LANES),
    ]
)

_WORD_BITS = 32
_MIN_STATE = 1 << 31
_MIN_SCALE_BITS = 20


class CorruptTokenFile(ValueError):
    """Raised when stored tokens do not match their checksum or frequency table."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


@dataclass(frozen=True)
class FrequencyTable:
    """Token ``frequencies`` indexed by id. They sum to a power of two and are 0 for unused ids."""

    frequencies: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> FrequencyTable:
        """Normalise counts to sum to a power of two, giving every observed id at least 1."""
        if not counts.any():
            counts = np.ones(1, np.int64)
        num_used = int(np.count_nonzero(counts))
        total = 1 << max(_MIN_SCALE_BITS, num_used.bit_length() + 2)
        frequencies = (counts / counts.sum() * (total - num_used)).astype(np.int64) + (
            counts > 0
        )
        frequencies[counts.argmax()] += total - frequencies.sum()
        return FrequencyTable(frequencies)

    @property
    def scale_bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a non-empty array of ``ids`` and return the block checkpoints and word stream."""
        scale_bits = self.scale_bits
        num_blocks = -(-len(ids) // BLOCK_TOKENS)
        num_steps = -(-min(len(ids), BLOCK_TOKENS) // NUM_LANES)
        # Pad the last block with a symbol of probability 1, which leaves the state unchanged.
        frequencies = np.append(self.frequencies, 1 << scale_bits)
        cum_freqs = np.append(lengths_to_offsets(self.frequencies)[:-1], 0)
        symbols = np.full(
            (num_blocks, num_steps, NUM_LANES), len(self.frequencies), np.int32
        )
        symbols.reshape(-1)[: len(ids)] = ids

        states = np.full((num_blocks, NUM_LANES), _MIN_STATE)
        words = np.empty(symbols.shape, "<u4")
        is_emitted = np.empty(symbols.shape, bool)
        for step in reversed(range(num_steps)):
            symbol = symbols[:, step].astype(np.intp)
            frequency = frequencies[symbol]
            needs_renorm = (states >> (63 - scale_bits)) >= frequency
            words[:, step], is_emitted[:, step] = states, needs_renorm
            quotient, remainder = np.divmod(
                states >> (needs_renorm * _WORD_BITS), frequency
            )
            states = (quotient << scale_bits) + remainder + cum_freqs[symbol]

        blocks = np.split(ids, range(BLOCK_TOKENS, len(ids), BLOCK_TOKENS))
        checkpoints = np.zeros(num_blocks, CHECKPOINT_DTYPE)
        checkpoints["first_word"] = lengths_to_offsets(
            [np.count_nonzero(mask) for mask in is_emitted]
        )[:-1]
        checkpoints["tokens"] = [len(block) for block in blocks]
        checkpoints["crc32"] = [checksum(block) for block in blocks]
        checkpoints["states"] = states
        return checkpoints, words[is_emitted]

    def decode(self, checkpoints: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Decode one or more blocks, verify their checksums and return the concatenated ids."""
        scale_bits = self.scale_bits
        cum_freqs = lengths_to_offsets(self.frequencies)
        vocab_ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        slot_to_symbol = np.repeat(vocab_ids, self.frequencies)
        num_steps = -(-int(checkpoints["tokens"].max()) // NUM_LANES)
        # Lanes keep decoding past the end of a short block; the extra output is discarded.
        words = words if len(words) else np.zeros(1, "<u4")

        states = checkpoints["states"].flatten()
        cursors = checkpoints["first_word"].copy()
        ids = np.empty((len(checkpoints), num_steps, NUM_LANES), np.int32)
        for step in range(num_steps):
            slot = states & ((1 << scale_bits) - 1)
            symbol = slot_to_symbol[slot].astype(np.intp)
            ids[:, step] = symbol.reshape(-1, NUM_LANES)
            states = (
                self.frequencies[symbol] * (states >> scale_bits)
                + slot
                - cum_freqs[symbol]
            )
            renorm_lanes = np.flatnonzero(states < _MIN_STATE)
            read_counts = np.bincount(renorm_lanes // NUM_LANES, minlength=len(cursors))
            cursors += read_counts
            positions = np.repeat(
                cursors - np.cumsum(read_counts), read_counts
            ) + np.arange(len(renorm_lanes))
            states[renorm_lanes] = (states[renorm_lanes] << _WORD_BITS) | words.take(
                positions, mode="clip"
            )

        blocks = [
            block.ravel()[:num_tokens]
            for block, num_tokens in zip(ids, checkpoints["tokens"])
        ]
        if [checksum(block) for block in blocks] != checkpoints["crc32"].tolist():
            raise CorruptTokenFile("a block does not match its checksum")
        return np.concatenate(blocks)
