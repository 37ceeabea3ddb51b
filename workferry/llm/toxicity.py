"""Toxicity classification with weak supervision.

1. Labeling functions built from lexicons and regex patterns vote on every document in the corpus.
2. A generative label model estimates their accuracies and dependencies from the vote pattern
   counts and any available labels.
3. Its posterior labels train a logistic regression on the hit features and a bag of words, so the
   classifier can learn words that no labeling function covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from workferry.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    to_struct_array,
    matrix_to_list_array,
    lengths_to_row_indices,
    run_starts,
)
from workferry.llm.label_model import LabelModel, fit_label_model, sigmoid
from workferry.llm.lexicons import SEED_LEXICONS, SEED_PATTERNS, Lexicon, mine_lexicons
from workferry.llm.samples import (
    binary_labels,
    sampling_order,
    sample_texts,
    join_texts,
)
from workferry.llm.tasks import broadcast_model, make_text_udf
from workferry.llm.words import ALPHANUMERIC, WordSpans, hash_spans
from workferry.sources.scratch import stage

# A lexicon's "dense" labeling function needs at least two hits and this ratio of hits to words.
_DENSE_HIT_RATIO = 0.004
# Vote pattern counts are collected to the driver, so the number of possible patterns is capped.
_MAX_PATTERNS = 1 << 21
_WORD_HASH_BITS = 18
_STEPS, _LEARNING_RATE, _MOMENTUM = 150, 0.5, 0.9
# Strength of the Gaussian prior on the weights (L2 penalty), measured in documents.
_REGULARIZATION = 0.1
# Negative because most texts are not toxic.
_PRIOR_LOG_ODDS = -2.0


class LabelingFunctions:
    """Two labeling functions per lexicon (any hit, dense hits) and one per regex pattern."""

    def __init__(self, lexicons: Sequence[Lexicon], patterns: Mapping[str, str]):
        if 3 ** len(lexicons) * 2 ** len(patterns) > _MAX_PATTERNS:
            raise ValueError("too many lexicons and patterns; merge some of them")
        self.lexicons = len(lexicons)
        self.patterns = list(patterns.values())
        lexicon_lf_names = (
            f"{lexicon.name}, {kind}"
            for kind in ("any", "dense")
            for lexicon in lexicons
        )
        self.names = [*lexicon_lf_names, *patterns]

        # Stem length (0 for whole words) -> term -> bitmask of the lexicons containing the term.
        terms_by_stem_length: dict[int, dict[bytes, int]] = {}
        for index, lexicon in enumerate(lexicons):
            for term in lexicon.terms:
                terms = terms_by_stem_length.setdefault(len(term) * lexicon.stems, {})
                terms[term.lower()] = terms.get(term.lower(), 0) | 1 << index
        self.tables = {}
        for stem_length, terms in terms_by_stem_length.items():
            words = WordSpans.of(pa.array(list(terms)), ALPHANUMERIC)
            if (words.counts != 1).any():
                raise ValueError("a term must be one word; use a pattern for a phrase")
            self.tables[stem_length] = pd.Index(words.hashes()), np.array(
                [*terms.values(), 0]
            )

    def examine(self, texts: pa.Array) -> TextFeatures:
        """Extract lexicon hits, regex matches and word hashes from a batch of full texts."""
        lowercased = pc.utf8_lower(texts.fill_null(""))
        words = WordSpans.of(lowercased, ALPHANUMERIC)
        hashes = words.hashes()
        word_masks = np.zeros(len(hashes), np.int64)
        for stem_length, (terms, term_masks) in self.tables.items():
            if stem_length:
                candidates = np.flatnonzero(words.lengths > stem_length)
                stem_hashes = hash_spans(
                    words.data,
                    words.starts[candidates],
                    np.full(len(candidates), stem_length),
                )
                word_masks[candidates] |= term_masks[terms.get_indexer(stem_hashes)]
            else:
                word_masks |= term_masks[terms.get_indexer(hashes)]
        hit_indices = np.flatnonzero(word_masks)
        text_indices = words.text_of(hit_indices)
        hits = [
            np.bincount(text_indices, word_masks[hit_indices] >> bit & 1, len(texts))
            for bit in range(self.lexicons)
        ]
        matches = [
            np.asarray(pc.match_substring_regex(lowercased, regex))
            for regex in self.patterns
        ]
        hits, matches = (
            np.reshape(arrays, (len(arrays), len(texts))).T
            for arrays in (hits, matches)
        )
        return TextFeatures(hits, matches, words.counts, hashes)


@dataclass(frozen=True)
class TextFeatures:
    """Per-text features: ``hits`` by lexicon, ``matches`` by regex, word counts and word hashes."""

    hits: np.ndarray
    matches: np.ndarray
    word_counts: np.ndarray
    word_hashes: np.ndarray

    def votes(self) -> np.ndarray:
        is_dense = (
            self.hits >= np.maximum(2, _DENSE_HIT_RATIO * self.word_counts)[:, None]
        )
        return np.hstack([self.hits > 0, is_dense, self.matches > 0])

    def pattern(self) -> np.ndarray:
        """Pack each text's votes into an integer bitmask."""
        votes = self.votes()
        return votes @ (1 << np.arange(votes.shape[1]))

    def measures(self) -> np.ndarray:
        """Return the dense features: votes, log hit density per lexicon, and a bias term."""
        density = self.hits / (1 + _DENSE_HIT_RATIO * self.word_counts[:, None])
        return np.column_stack([self.votes(), np.log1p(density), np.ones(len(density))])

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse features: each text's distinct hashed word indices and their count."""
        column_indices = (self.word_hashes >> (64 - _WORD_HASH_BITS)).view(np.int64)
        flat_indices = np.sort(
            lengths_to_row_indices(self.word_counts) << _WORD_HASH_BITS | column_indices
        )
        flat_indices = flat_indices[run_starts(flat_indices)]
        row_sizes = np.bincount(
            flat_indices >> _WORD_HASH_BITS, minlength=len(self.word_counts)
        )
        return flat_indices & ((1 << _WORD_HASH_BITS) - 1), row_sizes


class _DesignMatrix:
    """Dense features followed by sparse word features, the latter L2-normalized per text."""

    def __init__(self, measures: np.ndarray, columns: np.ndarray, sizes: np.ndarray):
        self.measures = measures
        self.columns = columns
        self.sizes = sizes
        self.scales = np.maximum(sizes, 1) ** -0.5
        self.firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
        self.width = measures.shape[1] + (1 << _WORD_HASH_BITS)

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, sparse_weights = np.split(weights, [self.measures.shape[1]])
        sparse_sums = np.zeros(len(self.sizes))
        sparse_sums[self.sizes > 0] = np.add.reduceat(
            sparse_weights[self.columns], self.firsts
        )
        return (
            _PRIOR_LOG_ODDS + self.measures @ dense_weights + sparse_sums * self.scales
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        word_errors = np.repeat(errors * self.scales, self.sizes)
        return np.append(
            errors @ self.measures,
            np.bincount(self.columns, word_errors, 1 << _WORD_HASH_BITS),
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Labeling functions (``voters``), their fitted ``label_model``, and the regression weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a full text is toxic, or 0 if it is null or has no words."""
        broadcast_classifier = broadcast_model(self)
        score_udf = make_text_udf(
            lambda texts: pa.array(broadcast_classifier.value.judge(texts)), "double"
        )
        return score_udf(make_valid_utf8(text))

    def judge(self, texts: pa.Array) -> np.ndarray:
        """Compute :meth:`score` for an Arrow batch of texts."""
        features = self.voters.examine(texts)
        logits = _DesignMatrix(features.measures(), *features.vocabulary()).log_odds(
            self.weights
        )
        return sigmoid(logits) * (features.word_counts > 0)


def fit_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    lexicons: Sequence[Lexicon] = SEED_LEXICONS,
    patterns: Mapping[str, str] = SEED_PATTERNS,
    mining_rows: int = 20_000,
    max_terms: int = 20_000,
    training_rows: int = 10_000,
) -> ToxicityClassifier:
    """Fit a classifier from the votes on all ``documents`` and ``labels.toxic``, which may be empty.

    Two deterministic samples bound the cost: up to ``max_terms`` additional words and stems are
    mined from ``mining_rows`` labeled documents, and the regression is trained on the posterior
    labels of ``training_rows`` documents. Null labels and ids with conflicting labels are treated
    as unlabeled. Both samples are deduplicated and exclude null texts and ids.
    """
    documents = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    staged_labels = stage(binary_labels(labels, "toxic"))
    mined_lexicons = mine_lexicons(
        sample_texts(staged_labels.rows, documents, mining_rows), max_terms
    )
    lfs = LabelingFunctions([*lexicons, *mined_lexicons], patterns)
    broadcast_lfs = broadcast_model(lfs)

    def unpack_votes_and_labels(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bits = table["pattern"].to_numpy()[:, None] >> np.arange(len(lfs.names)) & 1
        return bits > 0, table["label"].cast(pa.float64()).to_numpy()

    vote_udf = make_text_udf(
        lambda texts: pa.array(broadcast_lfs.value.examine(texts).pattern()), "bigint"
    )
    votes_df = documents.select("doc_id", vote_udf("text").alias("pattern")).join(
        staged_labels.rows, "doc_id", "left"
    )
    pattern_counts = votes_df.groupBy("pattern", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    votes, gold_labels = unpack_votes_and_labels(pattern_counts)
    label_model = fit_label_model(
        votes, pattern_counts["count"].to_numpy(), gold_labels
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        features = broadcast_lfs.value.examine(texts)
        measures = matrix_to_list_array(features.measures())
        words = to_list_array(*features.vocabulary())
        return to_struct_array(
            pattern=features.pattern(), measures=measures, words=words
        )

    features_udf = make_text_udf(
        extract_features, "pattern bigint, measures array<double>, words array<bigint>"
    )
    ids_df = (
        documents.select("doc_id").distinct().join(staged_labels.rows, "doc_id", "left")
    )
    sample_df = join_texts(
        ids_df.orderBy(sampling_order()).limit(training_rows), documents
    )
    training_data = sample_df.select(
        "doc_id", "label", features_udf("text").alias("inputs")
    )
    training_data = (
        training_data.select("doc_id", "label", "inputs.*").toArrow().sort_by("doc_id")
    )
    staged_labels.discard()

    votes, gold_labels = unpack_votes_and_labels(training_data)
    targets = np.where(np.isnan(gold_labels), label_model.posterior(votes), gold_labels)
    words = training_data["words"].combine_chunks()
    measures = list_array_to_matrix(
        training_data["measures"], len(lfs.names) + lfs.lexicons + 1
    )
    design_matrix = _DesignMatrix(
        measures, words.flatten().to_numpy(), words.value_lengths().to_numpy()
    )
    return ToxicityClassifier(
        lfs, label_model, _fit_logistic_regression(design_matrix, targets)
    )


def score_toxicity(documents: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return ``doc_id, score`` for every row, including duplicates. Other columns are ignored."""
    return documents.select("doc_id", classifier.score("text").alias("score"))


def _fit_logistic_regression(
    design_matrix: _DesignMatrix, targets: np.ndarray
) -> np.ndarray:
    """Minimize L2-regularized cross-entropy on soft ``targets`` using AdaGrad with momentum."""
    weights, velocity, squared_gradient_sum = np.zeros((3, design_matrix.width))
    for _ in range(_STEPS):
        errors = sigmoid(design_matrix.log_odds(weights)) - targets
        gradient = design_matrix.gradient(errors) + _REGULARIZATION * weights
        squared_gradient_sum += gradient**2
        velocity = _MOMENTUM * velocity + gradient / (1 + np.sqrt(squared_gradient_sum))
        weights -= _LEARNING_RATE * velocity
    return weights
