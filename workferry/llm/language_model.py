"""An n-gram language model trained on a full corpus and stored as a sharded Elias-Fano trie.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. With
``C`` denoting counts, the probability of ``c`` after ``a b`` interpolates all orders::

    (P1(c) + w2 C(b c) + w3 C(a b c)) / (1 + w2 C(b) + w3 C(a b))

``P1`` is the add-one unigram probability. A trie node stores the numerator (its smoothed
probability) and the reciprocal of the denominator (its back-off for the next token). Both depend
only on suffixes of the node's own n-gram, so each shard is built and queried independently.

The most frequent words, the *head*, are broadcast with their counts. N-grams ending in a head word
are partitioned by their last two words to avoid skew. All n-grams ending in any other word go to a
single shard, which therefore has that word's exact count. No word or n-gram is pruned. Scoring
shuffles tokens to the shards instead of broadcasting the full model. Words are identified by
63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from workferry.llm.arrays import find_in_sorted, lengths_to_offsets, run_starts, mix64
from workferry.llm.elias_fano import EliasFano, join_sections, split_sections
from workferry.llm.exchange import PACK_SCHEMA, Exchange, unpack_partition
from workferry.llm.ngram_trie import TrieLevel, argsort_ngrams, traverse_trie
from workferry.llm.tasks import Batches, chunk_batches, broadcast_model, chunk_texts
from workferry.llm.words import WordSpans
from workferry.sources.named_files import resolve_file_system
from workferry.sources.paths import Location, SharedPath
from workferry.sources.scratch import stage, write_new_table

# End-of-text token id, also used to pad the context before the first word. Word hashes are negative.
_END_TOKEN = 0
_SIGN_BIT = -(1 << 63)
# Base scores are summed as integer multiples of this unit, so summation order does not matter.
_BASE_UNIT = 2.0**-32
_DOCUMENTS_PER_KEY = 4096


@dataclass(frozen=True)
class LanguageModelConfig:
    """Training settings for the language model.

    ``order`` is the maximum n-gram length. Logarithms are quantised in steps of ``1 / resolution``.
    A context seen ``prior`` times has the same weight as the unigrams: ``w = 1 / prior``. After a
    head word, ``w2 = 1 / (prior + C(b))`` so that its bigrams do not dominate the other orders.
    ``head_words`` caps the number of head words. Each shard covers about ``shard_tokens`` tokens.
    """

    order: int = 3
    prior: float = 1000.0
    resolution: int = 32
    head_words: int = 1 << 19
    shard_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if self.order < 2 or min(self.prior, self.resolution, self.shard_tokens) <= 0:
            raise ValueError(
                f"the order must be 2 or more, and the sizes positive: {self}"
            )


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata broadcast to every task: shard location, corpus totals and head vocabulary.

    A head word's id is its index in ``head``, with the end-of-text token first. Any other word's id
    is its hash.
    """

    settings: LanguageModelConfig
    shards_uri: str
    train_tokens: int
    vocabulary: int
    head: pd.Index
    head_counts: np.ndarray

    @property
    def exchange(self) -> Exchange:
        return Exchange(max(1, -(-self.train_tokens // self.settings.shard_tokens)))

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram matrix and the token count of each text.

        Each column holds a token's id followed by the preceding ids, most recent first.
        """
        hashes, counts = _hash_tokens(texts)
        head_indices = self.head.get_indexer(hashes)
        ngrams = np.full((self.settings.order, len(hashes)), _END_TOKEN)
        ngrams[0] = np.where(head_indices >= 0, head_indices, hashes)
        text_starts = lengths_to_offsets(counts)[:-1]
        for lag in range(1, self.settings.order):
            ngrams[lag, 1:] = ngrams[lag - 1, :-1]
            ngrams[lag, text_starts] = _END_TOKEN
        return ngrams, counts

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        context = np.where(ngrams[0] >= 0, ngrams[1], 0).view(np.uint64)
        hashes = mix64(mix64(ngrams[0]) + context) >> 32
        return (hashes * self.exchange.keys >> 32).view(np.int64)

    def head_count(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each head word, or 0 for words outside the head."""
        return self.head_counts[np.maximum(ids, 0)] * (ids >= 0)

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.train_tokens + self.vocabulary + 1)

    def weight(self, order: int, previous_ids: np.ndarray) -> np.ndarray | float:
        """Return the interpolation weight ``w`` for n-grams of ``order`` after ``previous_ids``."""
        return 1 / (
            self.settings.prior + (self.head_count(previous_ids) if order == 2 else 0)
        )

    def quantised(self, values: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(values) * self.settings.resolution).astype(np.int64)

    def opening_backoff(self) -> int:
        """Return the back-off for a text's first token, whose context is all end-of-text tokens."""
        orders = range(2, self.settings.order + 1)
        weight = sum(self.weight(order, np.array(_END_TOKEN)) for order in orders)
        return -int(self.quantised(1 + weight * self.head_counts[_END_TOKEN]))


def train_language_model(
    documents_df: DataFrame,
    folder: Location,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> LanguageModel:
    """Count all n-grams in the ``text`` column and write the model to ``folder``.

    The folder must not already contain a model. A null or blank text contributes only an
    end-of-text token. Duplicate rows are counted each time they occur, and other columns are
    ignored. Empty input produces a model with an empty vocabulary.
    """
    spark = documents_df.sparkSession
    folder = SharedPath(spark, folder)
    texts_df = documents_df.select("text")
    totals = _write_head_vocabulary(texts_df, folder / "head", settings.head_words)
    model = _load_model(folder, settings, **totals)

    shared = broadcast_model(model)
    (folder / "shards").make_folder()
    seeds_df = (
        spark.range(model.exchange.keys)
        .coalesce(1)
        .mapInArrow(partial(_seed_shards, shared), PACK_SCHEMA)
    )
    ngram_counts_df = model.exchange.deal(
        texts_df.mapInArrow(partial(_count_ngrams, shared), PACK_SCHEMA).union(seeds_df)
    )
    shard_stats_df = ngram_counts_df.mapInArrow(
        partial(_build_shards, shared), "ngrams bigint, bytes bigint"
    )
    metadata_columns = {
        name: lit(value) for name, value in (asdict(settings) | totals).items()
    }
    sizes_df = shard_stats_df.agg(
        *(F.sum(name).alias(name) for name in shard_stats_df.columns)
    )
    write_new_table(sizes_df.withColumns(metadata_columns), folder / "summary")
    return model


def load_language_model(spark: SparkSession, folder: Location) -> LanguageModel:
    """Load a model written by a completed :func:`train_language_model` run."""
    folder = SharedPath(spark, folder)
    summary = spark.read.parquet(str(folder / "summary")).first()
    settings = LanguageModelConfig(
        **{name: summary[name] for name in asdict(LanguageModelConfig())}
    )
    return _load_model(folder, settings, summary["train_tokens"], summary["vocabulary"])


def score_documents(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each document id.

    ``score`` is the model's log10 probability of the full text, including the end-of-text token.
    ``base_score`` is the same under the add-one unigram model alone. ``n_known`` is the number of
    tokens seen in training.

    A null or blank text is scored as a single end-of-text token. Rows with the same id, including
    a null id, are treated as parts of one document and their metrics are summed. Other columns are
    ignored, and empty input returns no rows.
    """
    texts_df = documents_df.select(col("doc_id").cast("long"), "text")
    shared = broadcast_model(model)
    result_exchange = Exchange(texts_df.count() // _DOCUMENTS_PER_KEY + 1)
    lookups_df = model.exchange.deal(
        texts_df.mapInArrow(partial(_emit_ngram_lookups, shared), PACK_SCHEMA),
        may_split=True,
    )
    shard_scores_df = lookups_df.mapInArrow(
        partial(_score_ngram_lookups, shared, result_exchange), PACK_SCHEMA
    )
    partial_scores_df = result_exchange.deal(
        shard_scores_df, may_split=True
    ).mapInArrow(
        _aggregate_scores,
        "doc_id bigint, tokens bigint, known bigint, base_cost bigint, cost bigint",
    )
    base_cost = F.sum(col("base_cost").cast("decimal(28, 0)")).cast("double")
    return partial_scores_df.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum("known").alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (0 - base_cost * _BASE_UNIT).alias("base_score"),
        least(-F.sum("cost") / model.settings.resolution, lit(0.0)).alias("score"),
    )


@dataclass(frozen=True)
class ModelShard:
    """A trie shard whose vocabulary is the head followed by the shard's sorted ``tail`` hashes.

    ``tail_counts`` holds prefix sums of how often each tail word occurs as the predicted word.
    """

    model: LanguageModel
    tail: np.ndarray
    tail_counts: EliasFano
    levels: list[TrieLevel]

    @staticmethod
    def build(
        model: LanguageModel, ngrams: np.ndarray, counts: np.ndarray
    ) -> ModelShard:
        """Smooth and encode n-gram counts, allowing duplicates. Modifies ``ngrams`` in place."""
        head_size, is_tail = len(model.head), ngrams < 0
        tail, tail_indices = np.unique(ngrams[is_tail], return_inverse=True)
        ngrams[is_tail] = head_size + tail_indices
        sort_order = argsort_ngrams(ngrams)
        ngrams, prefix_sums = ngrams.take(sort_order, axis=1), lengths_to_offsets(
            counts[sort_order]
        )
        tail_prefix_sums = prefix_sums[
            np.searchsorted(ngrams[0], head_size + np.arange(len(tail) + 1))
        ]

        levels, parents = [], np.zeros(1, np.int64)
        numerators, denominators = np.zeros(1), np.ones(1)
        for depth in range(1, len(ngrams) + 1):
            nodes = run_starts(*ngrams[:depth])
            child_counts = np.diff(np.searchsorted(nodes, parents), append=len(nodes))
            node_counts = np.diff(prefix_sums[nodes], append=prefix_sums[-1])
            last_ids, previous_ids = (
                np.where(row < head_size, row, -1)
                for row in ngrams[:2].take(nodes, axis=1)
            )
            if depth == 1:
                node_counts = np.where(
                    last_ids >= 0, model.head_count(last_ids), node_counts
                )
            ngram_terms = (
                model.unigram(node_counts)
                if depth == 1
                else model.weight(depth, previous_ids) * node_counts
            )
            numerators = np.repeat(numerators, child_counts) + ngram_terms
            backoffs = nodes[:0]
            if depth < len(ngrams):
                context_terms = model.weight(depth + 1, last_ids) * node_counts
                denominators = np.repeat(denominators, child_counts) + context_terms
                backoffs = -model.quantised(denominators)
            words, parents = ngrams[depth - 1][nodes], nodes
            levels.append(
                TrieLevel.of(child_counts, words, model.quantised(numerators), backoffs)
            )
        return ModelShard(
            model, tail, EliasFano.of(tail_prefix_sums - tail_prefix_sums[0]), levels
        )

    @staticmethod
    def open(model: LanguageModel, shard_id: int) -> ModelShard:
        """Memory-map a local shard, or read it in full from any other file system."""
        file_system, folder = resolve_file_system(model.shards_uri)
        path = f"{folder}/{shard_id}.trie"
        open_file = (
            pa.memory_map
            if isinstance(file_system, LocalFileSystem)
            else file_system.open_input_file
        )
        with open_file(path) as stream:
            sections = split_sections(stream.read_buffer())
        tail, tail_counts, (depth,) = (
            next(sections),
            EliasFano.read(sections),
            next(sections),
        )
        return ModelShard(
            model, tail, tail_counts, [TrieLevel.read(sections) for _ in range(depth)]
        )

    def store(self, shard_id: int) -> int:
        """Write the shard atomically via a temporary file and return its size in bytes."""
        sections = [
            self.tail,
            *self.tail_counts.sections(),
            np.array([len(self.levels)]),
        ]
        data = join_sections(
            sections
            + [section for level in self.levels for section in level.sections()]
        )
        file_system, folder = resolve_file_system(self.model.shards_uri)
        temp_path = f"{folder}/.{shard_id}-{TaskContext.get().taskAttemptId()}"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(data)
        file_system.move(temp_path, f"{folder}/{shard_id}.trie")
        return len(data)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each predicted word's count, and its log probability plus the next back-off."""
        head_size = len(self.model.head)
        is_tail = ngrams < 0
        tail_indices = find_in_sorted(self.tail, ngrams[is_tail])
        local_ids = ngrams.copy()
        local_ids[is_tail] = head_size + np.where(
            tail_indices >= 0, tail_indices, len(self.tail)
        )

        counts = self.model.head_count(ngrams[0])
        known_tail_positions = np.flatnonzero(
            is_tail[0] & (local_ids[0] < head_size + len(self.tail))
        )
        count_indices = local_ids[0][known_tail_positions] - head_size
        counts[known_tail_positions] = (
            self.tail_counts[count_indices + 1] - self.tail_counts[count_indices]
        )

        # Fallbacks for n-grams missing from the trie: unknown words and head words in new contexts.
        probabilities = self.model.quantised(self.model.unigram(counts))
        backoffs = -self.model.quantised(1 + self.model.weight(2, ngrams[0]) * counts)
        for level, matched, nodes in traverse_trie(self.levels, local_ids):
            probabilities[matched] = level.probabilities[nodes]
            if level is not self.levels[-1]:
                backoffs[matched] = level.backoffs[nodes]
        # The end-of-text token has no successor, so it carries the first token's back-off instead.
        backoffs[ngrams[0] == _END_TOKEN] = self.model.opening_backoff()
        return counts, probabilities + backoffs


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    tokens, counts = [], []
    for chunk in chunk_texts(texts):
        words = WordSpans.of(texts[chunk])
        tokens.append(
            np.insert(
                words.hashes().view(np.int64) | _SIGN_BIT, words.offsets[1:], _END_TOKEN
            )
        )
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def _write_head_vocabulary(
    texts_df: DataFrame, path: SharedPath, head_words: int
) -> dict[str, int]:
    """Count all words, write the most frequent ones to ``path`` and return the corpus totals."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            words, counts = np.unique(
                _hash_tokens(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"word": words, "uses": counts})

    partial_counts_df = texts_df.mapInArrow(count_words, "word bigint, uses bigint")
    staged_counts = stage(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct word frequencies.
    histogram = (
        staged_counts.rows.groupBy("uses")
        .count()
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    frequencies = histogram["uses"].to_numpy()
    num_words = histogram["count"].to_numpy()
    frequency_cutoff = int(
        frequencies[np.cumsum(num_words) > head_words].max(initial=0)
    )
    write_new_table(
        staged_counts.rows.where(
            (col("uses") > frequency_cutoff) | (col("word") == _END_TOKEN)
        ),
        path,
    )
    staged_counts.discard()
    return {
        "train_tokens": int(frequencies @ num_words),
        "vocabulary": int(num_words.sum()),
    }


def _load_model(
    folder: SharedPath,
    settings: LanguageModelConfig,
    train_tokens: int,
    vocabulary: int,
) -> LanguageModel:
    head_table = folder.spark.read.parquet(str(folder / "head")).toArrow()
    words = head_table["word"].to_numpy()
    counts = head_table["uses"].to_numpy()
    if not train_tokens:
        words = np.array([_END_TOKEN])
        counts = np.array([0])
    sort_order = np.lexsort((words, -counts, words != _END_TOKEN))
    shards_uri = (folder / "shards").uri
    return LanguageModel(
        settings,
        shards_uri,
        train_tokens,
        vocabulary,
        pd.Index(words[sort_order]),
        counts[sort_order],
    )


def _merge_ngram_counts(records: np.ndarray) -> np.ndarray:
    """Sort n-grams by hash and sum the counts of adjacent duplicates."""
    hashes = np.zeros(records.shape[1], np.uint64)
    for words in records[1:]:
        hashes = mix64(hashes + words.view(np.uint64))
    records = records.take(np.argsort(hashes), axis=1)
    group_starts = run_starts(*records[1:])
    prefix_sums = lengths_to_offsets(records[0])
    merged = records.take(group_starts, axis=1)
    merged[0] = np.diff(prefix_sums[group_starts], append=prefix_sums[-1])
    return merged


def _count_ngrams(shared: Broadcast, batches: Batches) -> Batches:
    """Yield pre-aggregated (count, n-gram) records keyed by shard."""
    model = shared.value
    for chunk in chunk_batches(batches):
        ngrams, _ = model.ngrams(chunk["text"])
        records = _merge_ngram_counts(np.vstack([np.ones_like(ngrams[0]), ngrams]))
        yield model.exchange.pack(model.shard_of(records[1:]), records)


def _seed_shards(shared: Broadcast, batches: Batches) -> Batches:
    """Yield a zero-count record per shard, so each gets a file and a missing file is an error."""
    model = shared.value
    for batch in batches:
        zero_records = np.zeros((1 + model.settings.order, len(batch)), np.int64)
        yield model.exchange.pack(batch["id"].to_numpy(), zero_records)


def _build_shards(shared: Broadcast, batches: Batches) -> Batches:
    model = shared.value
    for shard_id, chunks in groupby(unpack_partition(batches), itemgetter(0)):
        buffer, merge_threshold = [], 2 * model.settings.shard_tokens
        for _, chunk in chunks:
            buffer.append(chunk)
            if sum(part.shape[1] for part in buffer) > merge_threshold:
                buffer = [_merge_ngram_counts(np.concatenate(buffer, axis=1))]
                merge_threshold = max(merge_threshold, 2 * buffer[0].shape[1])
        records = np.concatenate(buffer, axis=1)
        buffer.clear()
        shard = ModelShard.build(model, records[1:], records[0])
        num_ngrams = sum(level.words.count - 1 for level in shard.levels[1:])
        yield pa.record_batch(
            {"ngrams": [num_ngrams], "bytes": [shard.store(shard_id)]}
        )


def _emit_ngram_lookups(shared: Broadcast, batches: Batches) -> Batches:
    """Yield one record per token with the document id, a null-id flag and the n-gram."""
    model = shared.value
    for chunk in chunk_batches(batches):
        ngrams, counts = model.ngrams(chunk["text"])
        doc_keys = np.array(
            [chunk["doc_id"].fill_null(0), chunk["doc_id"].is_null()], np.int64
        )
        records = np.vstack([np.repeat(doc_keys, counts, axis=1), ngrams])
        yield model.exchange.pack(model.shard_of(ngrams), records)


def _score_ngram_lookups(
    shared: Broadcast, result_exchange: Exchange, batches: Batches
) -> Batches:
    """Yield the token count, unknown-token count and both negated scores per document and shard."""
    model = shared.value
    for shard_id, chunks in groupby(unpack_partition(batches), itemgetter(0)):
        shard = ModelShard.open(model, shard_id)
        for _, records in chunks:
            counts, scores = shard.look_up(records[2:])
            base_costs = np.rint(np.log10(model.unigram(counts)) / -_BASE_UNIT).astype(
                np.int64
            )
            sums = _sum_per_document(
                records[:2], [np.ones_like(counts), counts == 0, base_costs, -scores]
            )
            partition_keys = mix64(sums[0] // _DOCUMENTS_PER_KEY) % result_exchange.keys
            yield result_exchange.pack(partition_keys.view(np.int64), sums)


def _aggregate_scores(batches: Batches) -> Batches:
    for _, records in unpack_partition(batches):
        records = records.take(np.argsort(records[0]), axis=1)
        doc_ids, is_null_id, num_tokens, num_unknown, base_cost, cost = (
            _sum_per_document(records[:2], records[2:])
        )
        sums = {
            "tokens": num_tokens,
            "known": num_tokens - num_unknown,
            "base_cost": base_cost,
            "cost": cost,
        }
        yield pa.record_batch({"doc_id": pa.array(doc_ids, mask=is_null_id > 0)} | sums)


def _sum_per_document(
    doc_keys: np.ndarray, metrics: Iterable[np.ndarray]
) -> np.ndarray:
    """Sum each metric over runs of equal document keys and stack the sums below the key rows."""
    group_starts = run_starts(*doc_keys)
    sums = [np.add.reduceat(metric, group_starts, dtype=np.int64) for metric in metrics]
    return np.vstack([doc_keys.take(group_starts, axis=1), *sums])
