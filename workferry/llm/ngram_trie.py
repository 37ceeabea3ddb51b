"""An n-gram trie with Elias-Fano encoded levels (based on Pibiri and Venturini, 2017).

N-grams are stored in reverse: level 1 holds the predicted word, level 2 the preceding word, and so
on. A single traversal therefore visits every lower-order n-gram on the path to the longest match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from workferry.llm.arrays import lengths_to_offsets, run_starts
from workferry.llm.elias_fano import EliasFano, PackedIntegers


@dataclass(frozen=True)
class TrieLevel:
    """The trie nodes at one depth, sorted by parent and word id.

    The children of parent ``p`` are the nodes in ``[pointers[p], pointers[p + 1])``. Their word ids
    are offset by the entry preceding that range, so ``words`` is a single increasing sequence with
    a leading 0 sentinel. ``probabilities`` and ``backoffs`` are quantised log values.
    """

    pointers: EliasFano
    words: EliasFano
    probabilities: PackedIntegers
    backoffs: PackedIntegers

    @staticmethod
    def of(
        child_counts: np.ndarray,
        words: np.ndarray,
        probabilities: np.ndarray,
        backoffs: np.ndarray,
    ) -> TrieLevel:
        """Encode a level from per-parent ``child_counts``, each of which must be at least 1."""
        pointers = lengths_to_offsets(child_counts)
        base_offsets = lengths_to_offsets(words[pointers[1:] - 1] + 1)[:-1]
        entries = np.append(0, np.repeat(base_offsets, child_counts) + words + 1)
        values = PackedIntegers.of(probabilities), PackedIntegers.of(backoffs)
        return TrieLevel(EliasFano.of(pointers), EliasFano.of(entries), *values)

    @staticmethod
    def read(sections: Iterator[np.ndarray]) -> TrieLevel:
        field_types = EliasFano, EliasFano, PackedIntegers, PackedIntegers
        return TrieLevel(*(field_type.read(sections) for field_type in field_types))

    def sections(self) -> list[np.ndarray]:
        fields = self.pointers, self.words, self.probabilities, self.backoffs
        return [section for field in fields for section in field.sections()]

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1. Fastest on sorted parents."""
        group_starts = run_starts(parents)
        group_sizes = np.diff(group_starts, append=len(parents))
        base_offsets = np.repeat(
            self.words[self.pointers[parents[group_starts]]], group_sizes
        )
        child_ends = np.repeat(self.pointers[parents[group_starts] + 1], group_sizes)
        positions, is_match = self.words.successor(base_offsets + words + 1)
        return np.where(is_match & (positions <= child_ends), positions - 1, -1)


def argsort_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort n-grams (the columns of a word id matrix) lexicographically."""
    vocab_size = int(ngrams.max(initial=0)) + 1
    keys, key_range = ngrams[0], vocab_size
    for words in ngrams[1:]:
        if key_range * vocab_size >= 1 << 63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            key_range = len(unique_keys)
        keys = keys * vocab_size + words
        key_range = key_range * vocab_size
    return np.argsort(keys)


def traverse_trie(
    levels: list[TrieLevel], ngrams: np.ndarray
) -> Iterator[tuple[TrieLevel, np.ndarray, np.ndarray]]:
    """Yield each level with the indices of the n-grams matched to that depth and their nodes."""
    matched = argsort_ngrams(ngrams)
    nodes = np.zeros(len(matched), np.int64)
    for level, row in zip(levels, ngrams):
        words = row[matched]
        group_starts = run_starts(nodes, words)
        children = level.find(nodes[group_starts], words[group_starts])
        nodes = np.repeat(children, np.diff(group_starts, append=len(matched)))
        matched = matched[nodes >= 0]
        nodes = nodes[nodes >= 0]
        yield level, matched, nodes
