import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import row_multiset
from workferry.llm import shared_shingles
from workferry.llm.divide_skip import diff_against_core, meets_overlap_threshold
from workferry.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
)


def brute_force_components(rows, width=5, min_percent=80):
    words = [split_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1)) if w}
        for w in words
    ]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= min_percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(adjacency[i])


def corpus():
    rng = random.Random(1)
    hot_text = prose(rng, 150)
    boilerplate = prose(rng, 40)
    chain_words = prose(rng, 400).split()
    texts = [replace_random_words(rng, hot_text, rng.randint(0, 4)) for _ in range(90)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(0, 30))}" for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        replace_random_words(rng, long_text, num_edits)
        for long_text in [prose(rng, 6000)]
        for num_edits in (0, 50, 400)
    ]
    # Sets of 8, 10 and 11 shingles give similarities exactly at and just below the threshold.
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (12, 14, 15)]
    texts += [
        "A b",
        "a\tB ",
        "É b",
        "é b",
        "a b c d e a b c d e",
        "a b c d e " * 9,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 500, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:5],
        (None, hot_text),
        (None, "alone here"),
        (rows[0][0], "another text"),
    ]


def test_components_and_link_counts_match_brute_force_with_tiled_blocks(
    spark, many_tasks
):
    rows = corpus()
    result_df = find_jaccard_components(
        make_documents_df(spark, rows), SimilarityConfig(slice_shingles=12_000)
    )
    assert row_multiset(result_df) == row_multiset(brute_force_components(rows))


def test_components_are_complete_when_connected_pairs_are_skipped(spark):
    rows = corpus()
    config = SimilarityConfig(3, 90, slice_shingles=4000)
    result_df = find_jaccard_components(
        make_documents_df(spark, rows), config, count_links=False
    )
    assert row_multiset(result_df) == row_multiset(
        row[:3] for row in brute_force_components(rows, 3, 90)
    )


@pytest.mark.parametrize("crowd, edits", [(5, 10), (150, 0), (150, 3), (150, 40)])
def test_overlap_check_is_exact_for_small_and_large_duplicate_clusters(crowd, edits):
    rng = np.random.default_rng(crowd + edits)
    diffs = (rng.integers(0, 200, rng.integers(0, edits + 1)) for _ in range(crowd))
    sets = [np.setxor1d(np.arange(100), diff) for diff in diffs]
    sets += [np.unique(rng.integers(-50, 300, size)) for size in (1, 7, 100, 400)]
    overlaps = np.array(
        [[len(set(a.tolist()) & set(b.tolist())) for b in sets] for a in sets]
    )
    min_overlaps = np.maximum(1, overlaps + rng.integers(-1, 2, overlaps.shape))
    is_candidate = rng.random(overlaps.shape) < 0.9
    all_indices = np.arange(len(sets))

    actual = meets_overlap_threshold(
        sets, all_indices, all_indices, min_overlaps, is_candidate
    )
    assert np.array_equal(actual, is_candidate & (overlaps >= min_overlaps))
    assert diff_against_core(sets)[0] == (100 if crowd > 5 else 0)


def test_links_within_and_across_dense_tiles_match_brute_force(spark):
    rows = corpus()
    result_df = find_jaccard_components(
        make_documents_df(spark, rows), SimilarityConfig(slice_shingles=50_000)
    )
    assert row_multiset(result_df) == row_multiset(brute_force_components(rows))


def test_shared_shingles_are_counted_across_tasks_and_ranges(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(shared_shingles, "_RANGE_BYTES", 50_000)
    rows = [(i + 1, text) for i, (_, text) in enumerate(corpus())]
    shingle_sets = SimilarityConfig().sets(pa.array([text for _, text in rows]))
    doc_freq = Counter(
        shingle for shingles in shingle_sets for shingle in shingles.tolist()
    )
    expected = [
        sum(doc_freq[shingle] > 1 for shingle in shingles.tolist())
        for shingles in shingle_sets
    ]
    texts_df = make_documents_df(spark, rows).select("doc_id", "text")
    result_df = shared_shingles.with_shared_shingle_counts(
        texts_df, SimilarityConfig().sets
    )
    assert row_multiset(result_df.select("doc_id", "shared")) == row_multiset(
        enumerate(expected, 1)
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = prose(random.Random(2), 200)
    expected = [(1, text), (4, None), (5, None), (6, "other words"), (None, "no id")]
    rows = [(9, text), (3, text + " more"), (1, text), (None, text), *expected]
    assert row_multiset(
        drop_near_duplicates(make_documents_df(spark, rows))
    ) == row_multiset(make_documents_df(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        SimilarityConfig(min_percent=0)
