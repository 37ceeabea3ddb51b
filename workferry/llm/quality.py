"""Document quality scoring with weighted k-nearest neighbours in a latent semantic space.

Features are words, word shapes and repetition counts, hashed into a fixed-size vector and weighted
by TF-IDF. The latent space comes from a truncated singular value decomposition of the labelled
documents. Their embeddings are broadcast, and every document is compared against all of them by
brute force.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from workferry.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    lengths_to_row_indices,
    mix64,
)
from workferry.llm.samples import binary_labels, sample_texts
from workferry.llm.tasks import broadcast_model, make_text_udf
from workferry.llm.words import WordSpans, window_hashes

_WORD_COLUMNS = 1024
_SHAPE_COLUMNS = 512
# The last two features count consecutive duplicate words and repeated phrases.
NUM_FEATURES = _WORD_COLUMNS + _SHAPE_COLUMNS + 2
_PHRASE_WORDS = 3
_LONG_WORD_LENGTH = 12
# Byte classes: lower-case or non-ASCII -> "a", upper-case -> "A", digit -> "0", others unchanged.
_BYTE_SHAPES = np.arange(256)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")

# Log2 of the maximum number of documents per block of the cosine similarity matrix.
_BLOCK_BITS = 8
_OVERSAMPLING, _POWER_STEPS = 16, 2


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-root term frequencies for a block of texts, one row per text."""
    words = WordSpans.of(texts, fold=False)
    hashes = words.hashes()
    rows = lengths_to_row_indices(words.counts)
    first = words.starts
    last = words.starts + words.lengths - 1
    shapes = np.minimum(words.lengths, _LONG_WORD_LENGTH) // 3
    for position in (first, np.minimum(first + 1, last), last):
        shapes = (shapes << 8) | _BYTE_SHAPES.take(words.octets[position])

    # Pack the row index into the low bits so that sorting makes a text's repeated phrases adjacent.
    is_phrase = np.arange(len(rows)) + _PHRASE_WORDS <= words.offsets[rows + 1]
    phrases = (window_hashes(hashes, _PHRASE_WORDS) << _BLOCK_BITS).view(
        np.int64
    ) | rows
    phrases = np.sort(phrases[is_phrase])
    repeated_phrase_rows = phrases[1:][phrases[1:] == phrases[:-1]] & (
        (1 << _BLOCK_BITS) - 1
    )
    repeated_word_rows = rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]

    flat_indices = [
        rows * NUM_FEATURES + (hashes & (_WORD_COLUMNS - 1)).view(np.int64),
        rows * NUM_FEATURES
        + _WORD_COLUMNS
        + (mix64(shapes) & (_SHAPE_COLUMNS - 1)).view(np.int64),
        (repeated_word_rows + 1) * NUM_FEATURES - 2,
        (repeated_phrase_rows + 1) * NUM_FEATURES - 1,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_FEATURES
    )
    return np.sqrt(counts.astype(np.float32)).reshape(len(texts), NUM_FEATURES)


@dataclass(frozen=True)
class KnnQualityModel:
    """A k-NN model of labelled unit ``vectors`` and the ``projection`` that embeds term weights."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def score(self, text: Column | str) -> Column:
        """Return the weighted fraction (0 to 1) of a full text's nearest neighbours with label 1.

        Neighbours are weighted by cosine similarity raised to ``sharpness``, and ties with the k-th
        neighbour are included. Null, blank and other texts with no similar labelled text score 0.
        """
        model_broadcast = broadcast_model(self)
        score_udf = make_text_udf(
            lambda texts: pa.array(model_broadcast.value.vote(texts)),
            "double",
            max_rows=1 << _BLOCK_BITS,
        )
        return score_udf(text)

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalise_rows(term_weights(texts) @ self.projection)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Compute :meth:`score` for one block of texts."""
        if not len(self.labels):
            return np.zeros(len(texts))
        similarities = self.embed(texts) @ self.vectors.T
        kth_index = -min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        nearest = np.flatnonzero(
            similarities >= kth_similarity - 4 * np.finfo(np.float32).eps
        )
        rows, neighbour_indices = np.divmod(nearest, len(self.labels))
        weights = (
            similarities.ravel()[nearest].clip(min=0).astype(np.float64)
            ** self.sharpness
        )
        total_weight = np.bincount(rows, weights, len(texts))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(texts)
        )
        return positive_weight / np.where(total_weight, total_weight, 1)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8192,
    dimensions: int = 64,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> KnnQualityModel:
    """Fit a model to ``labels.quality`` on a deterministic sample of up to ``max_rows`` documents.

    Sampling limits the broadcast to ``max_rows * dimensions`` values plus the projection. Null
    texts, null labels and ids with conflicting labels are skipped, and duplicate rows count once.
    """
    term_weights_udf = make_text_udf(
        lambda texts: matrix_to_list_array(term_weights(texts)),
        "array<float>",
        max_rows=1 << _BLOCK_BITS,
    )
    sample_df = sample_texts(binary_labels(labels, "quality"), documents, max_rows)
    features_df = sample_df.select(
        "doc_id", "label", term_weights_udf("text").alias("terms")
    )
    table = features_df.toArrow().sort_by("doc_id")
    terms = list_array_to_matrix(table["terms"], NUM_FEATURES)
    idf = 1 + np.log(
        (1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)), dtype=np.float32
    )
    projection = idf[:, None] * _singular_vectors(
        _normalise_rows(terms * idf), dimensions
    )
    targets = table["label"].to_numpy()
    return KnnQualityModel(
        projection, _normalise_rows(terms @ projection), targets, neighbours, sharpness
    )


def score_quality(documents: DataFrame, model: KnnQualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, including duplicates. Other columns are ignored."""
    return documents.select("doc_id", model.score("text").alias("score"))


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows of a matrix in place, leaving zero rows unchanged."""
    norms = np.sqrt(np.vecdot(vectors, vectors))[:, None]
    vectors /= np.where(norms, norms, 1)
    return vectors


def _singular_vectors(matrix: np.ndarray, rank: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised SVD (Halko, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(_POWER_STEPS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:rank].T
