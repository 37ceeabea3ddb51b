import numpy as np

from tests.support import make_df
from workferry.llm.neighbours import build_index, search_neighbours

EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<float>, vector string, score string, rank string"
)


def brute_force_neighbours(vectors, query_id, k):
    query = vectors[query_id].astype(float)
    scores = {
        vec_id: np.cumsum(query * vector)[-1] for vec_id, vector in vectors.items()
    }
    del scores[query_id]
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def run_search(spark, rows, query_filter, k, **options):
    embeddings_df = make_df(spark, rows, EMBEDDINGS_SCHEMA).coalesce(3)
    search = search_neighbours(
        build_index(embeddings_df), embeddings_df.filter(query_filter), k, **options
    )
    results = {}
    for row in sorted(search.neighbours.collect()):
        results.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return search, results


def test_recall_generalizes_beyond_sample_with_exact_scores_and_few_probes(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((60, 24))[rng.integers(0, 60, 3000)]
    matrix = (centres + 0.4 * rng.standard_normal(centres.shape)) * rng.uniform(
        0.7, 1.3, (3000, 1)
    )
    vectors = dict(enumerate(matrix.astype(np.float32)))
    search, results = run_search(
        spark, vectors.items(), "vec_id % 20 = 0", 10, sample_queries=50
    )
    hits = sum(
        len(set(neighbours) & set(brute_force_neighbours(vectors, query_id, 10)))
        for query_id, neighbours in results.items()
    )
    assert [len(neighbours) for neighbours in results.values()] == [10] * 150
    assert hits / 1500 >= 0.9 and search.recall >= 0.95
    assert search.probes <= 16


def test_splits_skewed_bucket_and_breaks_ties_by_lowest_id(spark, many_tasks):
    matrix = np.random.default_rng(10).standard_normal((300, 6)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix))
    _, results = run_search(
        spark, vectors.items(), "vec_id % 10 = 0", 7, recall=1, cell_numbers=240
    )
    assert results == {
        query_id: brute_force_neighbours(vectors, query_id, 7)
        for query_id in range(0, 300, 10)
    }


def test_probes_more_buckets_when_candidates_are_insufficient(spark):
    vectors = dict(
        enumerate(np.random.default_rng(11).standard_normal((400, 16), np.float32))
    )
    _, results = run_search(spark, vectors.items(), "vec_id < 3", 390, recall=0.05)
    assert [len(neighbours) for neighbours in results.values()] == [390] * 3


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 0.5, 9.0]),
        (None, [1.0, 1.0]),
    ]
    _, results = run_search(spark, [*rows, *enumerate(invalid_vectors, 10)], "true", 20)
    assert results == {1: [(3, 1), (2, -3)], 2: [(3, 0), (1, -3)], 3: [(1, 1), (2, 0)]}


def test_empty_tables(spark):
    assert run_search(spark, [], "true", 5)[1] == {}
    assert run_search(spark, [(1, [1.0]), (2, [2.0])], "false", 5)[1] == {}
