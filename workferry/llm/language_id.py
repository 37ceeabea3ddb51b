"""Language identification using kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the byte n-grams, up to a maximum length, that two
texts share, normalised so that self-similarity is 1. The Nystrom approximation selects a few
training texts as landmarks, and a one-vs-rest ridge regression is solved in their span for each
language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, make_valid_utf8, row_number, struct

from workferry.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    to_struct_array,
    matrix_to_list_array,
    lengths_to_offsets,
)
from workferry.llm.samples import sampling_order, join_texts
from workferry.llm.tasks import broadcast_model, make_text_udf
from workferry.sources.scratch import materialize, stage

UNDETERMINED = "und"

# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maximum number of rows in one presence matrix.
_MATRIX_ROWS = 32
# Regression outputs sum to about 1 for text that resembles the training data. A sum below this
# threshold suggests an unknown language and lowers the score.
_FAMILIARITY_THRESHOLD = 0.25
# Extra rows so that sampling variance does not leave a very small sample short of its target.
_OVERSAMPLE_ROWS = 64


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of 1 to ``longest`` bytes in lowercased text to ``2 ** bits`` columns."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a binary matrix, one row per text. Row dot products are the unnormalised kernel."""
        lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
        data = np.frombuffer(b" ".join([b"", *lowercased, b""]), np.uint8)
        separator_offsets = lengths_to_offsets(
            [len(text) + 1 for text in lowercased]
        ).tolist()
        matrix = np.zeros((len(texts), 1 << self.bits), np.float32)
        hashes = np.full(len(data) + 1, _HASH_MULTIPLIER)
        for offset in range(self.longest):
            hashes = (hashes[:-1] ^ data[offset:]) * _HASH_MULTIPLIER
            columns = (hashes >> (32 - self.bits)).astype(np.intp)
            for row, start, end in zip(
                matrix, separator_offsets, separator_offsets[1:]
            ):
                row[columns[start : max(start, end + 1 - offset)]] = 1
        return matrix


@dataclass(frozen=True)
class Landmarks:
    """Unit-norm landmark presence ``vectors``, restricted to the ``columns`` set in any of them."""

    spectrum: NgramHasher
    columns: np.ndarray
    vectors: np.ndarray

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the normalised kernel between each text and each landmark."""
        presence = self.spectrum.presence(texts)
        dot_products = presence.take(self.columns, axis=1) @ self.vectors.T
        return dot_products / np.sqrt(presence.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted language classifier with one row of ``weights`` per language.

    ``weights`` is the product of the dual coefficients and the landmark vectors. Precomputing it
    gives the same outputs as evaluating the kernel against every landmark, but needs only one
    matrix multiplication per batch.
    """

    spectrum: NgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``.

        The score, from 0 to 1, is the predicted language's share of the positive regression
        outputs. Texts that are null or contain no letters get ``und`` with score 0, as do all texts
        if the model has no languages. Ties go to the first language in code point order. Texts are
        not truncated.
        """
        model = broadcast_model(self)
        output_schema = "lang_pred string, score double"
        predict_udf = make_text_udf(
            lambda texts: model.value.decide(texts),
            output_schema,
            max_rows=_MATRIX_ROWS,
        )
        return predict_udf(make_valid_utf8(text))

    def regressions(self, texts: pa.Array) -> np.ndarray:
        """Compute the regression output for each text and language."""
        presence = self.spectrum.presence(texts)
        return (
            presence @ self.weights.T / np.sqrt(np.vecdot(presence, presence))[:, None]
        )

    def decide(self, texts: pa.Array) -> pa.StructArray:
        """Compute the result of :meth:`predict` for one Arrow batch."""
        label_indices = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        if self.languages:
            raw_scores = self.regressions(texts).astype(np.float64)
            clipped_scores = raw_scores.clip(min=0)
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            label_indices = np.where(has_letter, raw_scores.argmax(axis=1) + 1, 0)
            score = (
                has_letter
                * clipped_scores.max(axis=1)
                / clipped_scores.sum(axis=1).clip(min=_FAMILIARITY_THRESHOLD)
            )
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(label_indices),
            score=score,
        )


def fit_language_identifier(
    documents: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    landmarks: int = 256,
    ridge: float = 0.01,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, skipping rows where either of them or ``doc_id`` is null.

    Training uses a deterministic, deduplicated sample of at most ``rows_per_language`` rows per
    language and ``max_rows`` in total. Both the sample and the ``landmarks`` are drawn round-robin
    across languages so that rare languages are represented.
    """
    sort_cols = "turn", "lang"
    sampled_ids = (
        _sample_per_language(documents, rows_per_language)
        .orderBy(*sort_cols)
        .limit(max_rows)
    )
    sample = stage(
        join_texts(sampled_ids, documents).withColumn("text", make_valid_utf8("text"))
    )

    basis = _build_landmarks(sample.rows.orderBy(*sort_cols).limit(landmarks), hasher)
    broadcast_basis = broadcast_model(basis)
    kernel_udf = make_text_udf(
        lambda texts: matrix_to_list_array(broadcast_basis.value.kernel(texts)),
        "array<float>",
        max_rows=_MATRIX_ROWS,
    )
    train_table = sample.rows.select(
        *sort_cols, kernel_udf("text").alias("kernel")
    ).toArrow()
    broadcast_basis.destroy()
    sample.discard()

    train_table = train_table.sort_by([(name, "ascending") for name in sort_cols])
    languages, labels = np.unique(train_table["lang"].to_numpy(), return_inverse=True)
    kernel_matrix = list_array_to_matrix(
        train_table["kernel"], len(basis.vectors)
    ).astype(np.float64)
    normal_matrix = kernel_matrix.T @ kernel_matrix + ridge * (
        basis.vectors @ basis.vectors.T
    )
    # Duplicate landmarks make the system singular; lstsq splits the coefficient between them.
    dual_coef = np.linalg.lstsq(
        normal_matrix, kernel_matrix.T @ np.eye(len(languages))[labels], 1e-10
    )[0]
    weights = np.zeros((len(languages), 1 << hasher.bits), np.float32)
    weights[:, basis.columns] = dual_coef.T.astype(np.float32) @ basis.vectors
    return LanguageIdentifier(hasher, tuple(languages), weights)


def identify_languages(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` per row, including duplicates; other columns are ignored."""
    predictions = documents.select("doc_id", model.predict("text").alias("found"))
    return predictions.select("doc_id", "found.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageIdentifier, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a known language."""
    predictions = documents.select(
        struct("*").alias("document"), model.predict("text").alias("found")
    )
    is_confident = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return predictions.filter(is_confident).select("document.*")


def _sample_per_language(documents: DataFrame, rows_per_language: int) -> DataFrame:
    """Return each language's first ``doc_id, lang`` rows in sampling order, ranked in ``turn``.

    Rows are prefiltered on a rank estimated from the language's row count, so each window
    partition holds only about twice the requested rows, however common the language is.
    """
    labelled = documents.select("doc_id", "lang").dropna().distinct()
    lang_counts = materialize(labelled.groupBy("lang").count())
    estimated_rank = (sampling_order() / 2.0**64 + 0.5) * col("count")
    candidates = labelled.join(lang_counts, "lang").filter(
        estimated_rank <= 2 * rows_per_language + _OVERSAMPLE_ROWS
    )
    rank = (
        row_number()
        .over(Window.partitionBy("lang").orderBy(sampling_order()))
        .alias("turn")
    )
    return candidates.select("doc_id", "lang", rank).filter(
        col("turn") <= rows_per_language
    )


def _build_landmarks(landmark_docs: DataFrame, hasher: NgramHasher) -> Landmarks:
    def extract_ngram_indices(texts: pa.Array) -> pa.Array:
        rows, columns = hasher.presence(texts).nonzero()
        return to_list_array(
            columns.astype(np.int32), np.bincount(rows, minlength=len(texts))
        )

    ngram_udf = make_text_udf(
        extract_ngram_indices, "array<int>", max_rows=_MATRIX_ROWS
    )
    ngram_lists = (
        landmark_docs.select(ngram_udf("text")).toArrow().column(0).combine_chunks()
    )
    rows = ngram_lists.value_parent_indices().to_numpy()
    columns, column_indices = np.unique(
        ngram_lists.flatten().to_numpy(), return_inverse=True
    )
    vectors = np.zeros((len(ngram_lists), len(columns)), np.float32)
    vectors[rows, column_indices] = ngram_lists.value_lengths().to_numpy()[rows] ** -0.5
    return Landmarks(hasher, columns, vectors)
