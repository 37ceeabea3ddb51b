import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, split_words
from tests.support import row_multiset, make_df
from workferry.llm.mixing import MixConfig, mix_sources, plan_mix

RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def corpus():
    rng = random.Random(8)
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "￿", "", None, None]
    texts = [*(prose(rng, rng.randint(1, 40)) for _ in range(400)), *EDGE_CASE_TEXTS]
    rows = [(i, text, None, rng.choice(sources)) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, "no id", None, "a"), (999, None, None, "silent")]


def reference_targets(sizes, recipe):
    """Compute per-source targets, redistributing the budget until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: recipe.weights[i % len(recipe.weights)]
        for i, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = recipe.budget * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            s: recipe.max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > recipe.max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize(
    "recipe", [RECIPE, MixConfig((1, 3), 0.3, 1), MixConfig(budget=5, max_epochs=3)]
)
def test_plan_approximates_source_targets_using_full_epochs_first(
    spark, many_tasks, recipe
):
    rows, sizes = corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    plan = plan_mix(make_documents_df(spark, rows), recipe).collect()
    assert row_multiset(row[:2] for row in plan) == row_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in reference_targets(sizes, recipe).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row[2:4] == pytest.approx((sizes[source], target)) for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        epochs = int(target / sizes[source] + 1e-9) if sizes[source] else 0
        assert {row.copies for row in source_rows} <= {
            epochs,
            min(epochs + 1, recipe.max_epochs),
        }


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    rows = corpus()
    copies = {
        row.doc_id: row.copies
        for row in plan_mix(make_documents_df(spark, rows, 1), RECIPE).collect()
    }
    mixed_df = mix_sources(make_documents_df(spark, rows[::-1], 5), RECIPE)
    assert row_multiset(mixed_df) == row_multiset(
        make_documents_df(spark, [row for row in rows for _ in range(copies[row[0]])])
    )


def test_sampling_is_weighted_by_quality(spark):
    weights = [1.0, 4.0, None, float("nan")]
    rows = [(i, "word", "s", weights[i % 4]) for i in range(20_000)]
    docs_df = make_df(
        spark, rows, "doc_id long, text string, source string, quality double"
    )
    plan_df = plan_mix(docs_df, MixConfig(budget=0.05), col("quality"))
    sample_counts = Counter(
        row.doc_id % 4 for row in plan_df.filter("taken > 0").collect()
    )
    assert sample_counts.total() == 1000
    assert 3 < sample_counts[1] / sample_counts[0] < 4.6
    assert sample_counts[2] + sample_counts[3] < 15


def test_handles_empty_input_and_rejects_zero_weight(spark):
    assert plan_mix(make_documents_df(spark, []), RECIPE).collect() == []
    with pytest.raises(ValueError, match="positive"):
        MixConfig(weights=(1, 0))
