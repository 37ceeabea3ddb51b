import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, split_words
from tests.support import row_multiset, collect_by_key
from workferry.llm.exchange import PACK_SCHEMA, Exchange, unpack_partition
from workferry.llm.language_model import (
    LanguageModelConfig,
    load_language_model,
    score_documents,
    train_language_model,
)

END_TOKEN = " "


class ReferenceModel:
    """Pure-Python reference implementation of the n-gram language model."""

    def __init__(self, texts, settings):
        self.settings = settings
        ngrams = [ngram for text in texts for ngram in self.ngrams(text)]
        self.seen = Counter(
            ngram[start:] for ngram in ngrams for start in range(settings.order)
        )
        self.contexts = Counter(
            ngram[start:-1] for ngram in ngrams for start in range(settings.order)
        )
        word_counts = sorted(
            Counter(ngram[-1] for ngram in ngrams).values(), reverse=True
        )
        self.tokens = len(ngrams)
        self.vocabulary = len(word_counts)
        self.too_rare = max(word_counts[settings.head_words :], default=0)

    def ngrams(self, text):
        tokens = (
            [END_TOKEN] * (self.settings.order - 1) + split_words(text) + [END_TOKEN]
        )
        return list(zip(*(tokens[offset:] for offset in range(self.settings.order))))

    def unigram(self, word):
        return (self.seen[word,] + 1) / (self.tokens + self.vocabulary + 1)

    def probability(self, ngram):
        numerator = self.unigram(ngram[-1])
        denominator = 1
        prev_word_count = self.seen[ngram[-2],]
        is_head = prev_word_count > self.too_rare or ngram[-2] == END_TOKEN
        for order in range(2, len(ngram) + 1):
            weight = 1 / (
                self.settings.prior + prev_word_count * (is_head and order == 2)
            )
            numerator += weight * self.seen[ngram[-order:]]
            denominator += weight * self.contexts[ngram[-order:-1]]
        return numerator / denominator


@pytest.mark.parametrize(
    "settings",
    [
        LanguageModelConfig(resolution=10**7, prior=3, head_words=40, shard_tokens=900),
        LanguageModelConfig(order=2, resolution=10**7, head_words=0, shard_tokens=3000),
        LanguageModelConfig(order=7, resolution=10**7, prior=0.5),
    ],
)
def test_scores_match_reference_model(spark, tmp_path, settings):
    rng = random.Random(3)
    texts = [
        *(prose(rng, rng.randint(1, 80)) for _ in range(90)),
        "of The " * 4000,
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [(i * 10**15 - 5, text) for i, text in enumerate(texts)]
    train_rows = [*rows[20:], *rows[30:40]]
    rows += [(None, "never seen words th"), (1, prose(rng, 20, "bb"))]
    train_language_model(make_documents_df(spark, train_rows), tmp_path, settings)
    scores = collect_by_key(
        score_documents(
            make_documents_df(spark, rows), load_language_model(spark, tmp_path)
        )
    )

    reference = ReferenceModel([text for _, text in train_rows], settings)
    assert scores.keys() == dict(rows).keys()
    for doc_id, text in rows:
        ngrams = reference.ngrams(text)
        in_vocab_count = sum(reference.seen[ngram[-1:]] > 0 for ngram in ngrams)
        assert scores[doc_id][:3] == (len(ngrams), in_vocab_count, reference.tokens)
        unigram_log_prob = sum(log10(reference.unigram(ngram[-1])) for ngram in ngrams)
        assert scores[doc_id][3] == pytest.approx(unigram_log_prob, rel=1e-9)
        log_prob = sum(log10(reference.probability(ngram)) for ngram in ngrams)
        assert scores[doc_id][4] == pytest.approx(
            log_prob, abs=len(ngrams) / settings.resolution
        )


def test_reference_probabilities_sum_to_one():
    texts = [prose(random.Random(seed), 30) for seed in range(20)]
    reference = ReferenceModel(texts, LanguageModelConfig(prior=2, head_words=5))
    words = {
        "unknown",
        END_TOKEN,
        *(word for text in texts for word in split_words(text)),
    }
    for *context, _ in reference.ngrams(texts[0] + " unknown th"):
        assert sum(
            reference.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_scores_depend_on_word_order_and_are_summed_per_doc_id(spark, tmp_path):
    sentence = "the quick brown fox jumps over a dog"
    model = train_language_model(
        make_documents_df(spark, [(1, sentence)] * 500), tmp_path
    )
    rows = [
        (1, sentence),
        (2, " ".join(reversed(sentence.split()))),
        (3, sentence),
        (3, sentence),
    ]
    scores = collect_by_key(score_documents(make_documents_df(spark, rows), model))
    assert scores[1][:4] == scores[2][:4]
    assert scores[1][4] > scores[1][3] > scores[2][4]
    assert scores[3] == pytest.approx(
        (18, 18, 4500, 2 * scores[1][3], 2 * scores[1][4])
    )


def test_empty_tables(spark, tmp_path):
    model = train_language_model(make_documents_df(spark, []), tmp_path)
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    assert collect_by_key(
        score_documents(make_documents_df(spark, [(1, "a b")]), model)
    ) == {1: (3, 0, 0, 0, 0)}


def test_multi_stage_shuffle_preserves_all_records(spark):
    exchange = Exchange(keys=100, fan_out=5)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.pack(ids * 37 % 100, np.stack([ids, -ids]))

    def aggregate_by_key(batches):
        for key, records in unpack_partition(batches):
            yield pa.record_batch(
                {"key": [key], "count": [records.shape[1]], "sum": [records[1].sum()]}
            )

    shuffled_df = exchange.deal(
        spark.range(1000, numPartitions=3).mapInArrow(pack_batches, PACK_SCHEMA)
    )
    expected = [
        (first_id * 37 % 100, 10, -sum(range(first_id, 1000, 100)))
        for first_id in range(100)
    ]
    assert row_multiset(
        shuffled_df.mapInArrow(aggregate_by_key, "key long, count long, sum long")
    ) == row_multiset(expected)
