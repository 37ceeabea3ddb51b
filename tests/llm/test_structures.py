"""The array structures that tasks use, against plain Python."""

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from workferry.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from workferry.llm.divide_skip import InvertedIndex, merge_skip
from workferry.llm.elias_fano import (
    EliasFano,
    PackedIntegers,
    join_sections,
    split_sections,
)
from workferry.llm.exchange import Exchange, unpack_partition
from workferry.llm.label_model import fit_label_model
from workferry.llm.rans import BLOCK_TOKENS, CorruptTokenFile, FrequencyTable
from workferry.llm.words import ALPHANUMERIC, NOT_SPACE, WordSpans

relaxed_settings = settings(deadline=None, database=None, max_examples=60)
texts = st.lists(
    st.none() | st.text("aAbZé0_ \t\n\x0b\x1c\0漢", max_size=90), min_size=1, max_size=6
)


@relaxed_settings
@given(texts, st.sampled_from([NOT_SPACE, ALPHANUMERIC]))
def test_words_and_shingles_share_a_hash_exactly_if_they_are_equal(rows, letters):
    words = WordSpans.of(pa.array(rows, pa.string()), letters)
    expected = [split_words(text, letters + "+") for text in rows]
    assert words.counts.tolist() == [len(own) for own in expected]
    runs = [
        tuple(own[at : at + 3])
        for own in expected
        if own
        for at in range(max(1, len(own) - 2))
    ]
    for values, hashes in (
        (sum(expected, []), words.hashes()),
        (runs, words.shingles(3)[0]),
    ):
        pairs = set(zip(values, hashes.tolist(), strict=True))
        assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


def test_every_byte_of_a_long_word_counts():
    rows = [
        "a" * place + "b" + "a" * (size - place)
        for size in range(50)
        for place in range(size)
    ]
    assert len(set(WordSpans.of(pa.array(rows)).hashes().tolist())) == len(rows)


@relaxed_settings
@given(
    st.sampled_from([3, 200, 2**40]).flatmap(
        lambda top: st.lists(st.integers(0, top), max_size=300)
    )
)
def test_elias_fano_gives_values_and_successors_from_its_bytes(values):
    values.sort()
    stored = join_sections(EliasFano.of(np.array(values, np.int64)).sections())
    sequence = EliasFano.read(split_sections(stored))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [
        0,
        2**50,
        *(max(0, value + step) for value in values for step in (-1, 0, 1)),
    ]
    places, is_equal = sequence.successor(np.array(targets))
    assert places.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_takes_two_bits_more_than_the_gaps():
    values = np.sort(np.random.default_rng(0).integers(0, 1 << 26, 1 << 16))
    assert 8 * len(join_sections(EliasFano.of(values).sections())) / len(values) < 12.1


@relaxed_settings
@given(st.lists(st.integers(-(2**54), 2**54), max_size=100))
def test_packed_integers_keep_their_values(values):
    assert (
        PackedIntegers.of(np.array(values, np.int64))[np.arange(len(values))].tolist()
        == values
    )


@relaxed_settings
@given(st.data())
def test_packs_keep_every_record_under_its_key(data):
    value = st.sampled_from(
        [0, 1, 255, 256, 65535, -1, 2**63 - 1, -(2**63)]
    ) | st.integers(0, 300)
    rows = data.draw(st.lists(st.tuples(st.integers(0, 4), value, value), min_size=1))
    keys, *fields = np.array(rows, np.int64).T.copy()
    packs = Exchange(5).pack(keys, np.array(fields))
    found = [
        (key, *record)
        for key, records in unpack_partition([packs])
        for record in records.T.tolist()
    ]
    assert found == sorted(rows, key=lambda row: row[0])


@relaxed_settings
@given(st.lists(st.sets(st.integers(0, 25)), max_size=12), st.integers(1, 6))
def test_merge_skip_counts_what_is_frequent_enough(lists, threshold):
    counts = Counter(value for values in lists for value in values)
    expected = {value: count for value, count in counts.items() if count >= threshold}
    assert merge_skip([sorted(values) for values in lists], threshold) == expected


@pytest.mark.parametrize("count, kept", [(5, 0.5), (40, 0.2), (300, 0.9)])
def test_divide_skip_finds_exactly_the_sets_with_enough_overlap(count, kept):
    rng = np.random.default_rng(count)
    sets = [np.flatnonzero(rng.random(120) < kept) for _ in range(count)]
    index = InvertedIndex(sets)
    for query in sets[:20]:
        overlaps = np.array([len(np.intersect1d(query, other)) for other in sets])
        needed = np.maximum(1, overlaps + rng.integers(-2, 3, count))
        assert (
            index.search(query, needed).tolist()
            == np.flatnonzero(overlaps >= needed).tolist()
        )


@pytest.mark.parametrize("size", [1, 63, 64, 65, BLOCK_TOKENS, 2 * BLOCK_TOKENS + 1])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_rans_blocks_decode_together_and_alone(size, symbols):
    ids = np.random.default_rng(size).zipf(1.2, size) % symbols
    table = FrequencyTable.from_counts(np.bincount(ids))
    checkpoints, words = table.encode(ids)
    assert np.array_equal(table.decode(checkpoints, words), ids)
    last = (len(checkpoints) - 1) * BLOCK_TOKENS
    assert np.array_equal(table.decode(checkpoints[-1:], words), ids[last:])


def test_rans_comes_near_the_entropy_and_notices_damage():
    ids = np.random.default_rng(0).zipf(1.3, 300_000) % 5000
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    checkpoints, words = table.encode(ids)
    assert (
        8 * (words.nbytes + checkpoints.nbytes)
        < 1.02 * -np.log2(counts[ids] / len(ids)).sum()
    )
    words[1000] ^= 1
    with pytest.raises(CorruptTokenFile):
        table.decode(checkpoints, words)


def test_the_hadamard_transform_is_sylvesters_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


@pytest.mark.parametrize("bits", [1, 3, 4, 6, 9])
def test_probes_start_at_home_and_reach_every_bucket_once(bits):
    tables = CrossPolytopeLSH.draw(7, tables=2, bits=bits, seed=1)
    units = np.random.default_rng(bits).standard_normal((20, 7))
    probes = tables.probes(units, tables.size)
    assert tables.size == 2**bits
    assert np.array_equal(probes[:, :, 0], tables.buckets(units))
    assert np.array_equal(tables.probes(units, 2), probes[:, :, :2])
    assert (np.sort(probes.reshape(20, -1)) == np.arange(2 * tables.size)).all()


def test_the_label_model_finds_accuracies_and_copycats_without_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(40_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.9, 0.85, 0.65])
    votes = truth[:, None] == (rng.random((len(truth), 6)) < accuracies)
    votes = np.hstack([votes, votes[:, [5]] ^ (rng.random((len(truth), 3)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert np.allclose(model.accuracies[:6], accuracies, atol=0.02)
    assert model.correlations[5, 6] > 0.9 > 0.1 > abs(model.correlations[0, 1])
    majority = np.mean((votes.sum(axis=1) > 4) == truth)
    assert np.mean((model.posterior(votes) > 0.5) == truth) > max(0.97, majority + 0.05)
