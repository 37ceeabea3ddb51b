"""Test that each approximate query stays within its documented error bound."""

import math

import pytest
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from tests.support import row_multiset, collect_by_key, run_sql
from workferry.plans.estimates import duckdb_sql, queries
from workferry.plans.estimates.sketches import (
    estimate_distinct_counts,
    find_link_heavy_hitters,
)


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_hubs_within_bounds(hubs, degrees):
    total_degree = sum(degrees.values())
    assert {
        node for node, degree in degrees.items() if degree >= total_degree / 1000
    } <= hubs.keys()
    for node, (estimate, total_ends) in hubs.items():
        assert total_ends == total_degree
        assert abs(estimate - degrees[node]) <= total_degree / 2000 <= degrees[node]


def test_distinct_values(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in row_multiset(run_sql(data_dir, duckdb_sql.EXACT_DISTINCT_VALUES))
    }
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_compare(spark, data_dir).collect()
    }
    assert actual.keys() == exact.keys()
    for column, exact_stats in exact.items():
        assert actual[column][:2] == exact_stats[:2]
        for estimate, exact_count in zip(actual[column][2:], exact_stats[2:]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
            assert (estimate == 0) == (exact_count == 0)


def test_distinct_estimate_handles_empty_string_and_high_cardinality(spark):
    tables = {"t": spark.range(500_000).select("id", lit("").alias("blank"))}
    actual = collect_by_key(
        estimate_distinct_counts(spark, tables, tables).select(
            "column_name", "post_distinct"
        )
    )
    assert actual == {"id": pytest.approx(500_000, rel=0.03), "blank": 1}


def test_text_size_quantiles(spark, data_dir):
    exact = run_sql(data_dir, duckdb_sql.SORTED_TEXT_SIZES).to_pylist()
    actual = collect_by_key(queries.approx_text_size_quantiles(spark, data_dir))
    assert len(actual) == len(exact)
    for mission in exact:
        sizes = mission["sizes"]
        stats = actual[mission["mission_id"]]
        assert stats[:3] == (len(sizes), sum(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), stats[3:]):
            min_rank = max(math.floor((quantile - 0.01) * len(sizes)), 1)
            assert (
                estimate
                in sizes[min_rank - 1 : math.ceil((quantile + 0.01) * len(sizes))]
            )


def test_link_hubs(spark, data_dir):
    degrees = dict(row_multiset(run_sql(data_dir, duckdb_sql.EXACT_DEGREES)).keys())
    assert_hubs_within_bounds(
        collect_by_key(queries.approx_link_hubs(spark, data_dir)), degrees
    )


@pytest.mark.parametrize("tasks", [1, 8, 600])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    bucket = col("id") % 5000
    hub_id = (
        when(bucket < 1500, "huge")
        .when(bucket < 1510, "borderline")
        .when(bucket < 1514, "small")
    )
    links_df = spark.range(500_000, numPartitions=tasks).select(
        coalesce(hub_id, format_string("a%d", "id")).alias("origin_id"),
        format_string("b%d", "id").alias("target_id"),
        lit(False).alias("is_deleted"),
    )
    hubs = collect_by_key(find_link_heavy_hitters(links_df).drop("total_ends"))
    assert hubs == pytest.approx({"huge": 150_000, "borderline": 1000}, abs=500)


def test_lost_links(spark, data_dir):
    exact = row_multiset(run_sql(data_dir, duckdb_sql.EXACT_LOST_LINKS))
    actual = row_multiset(queries.approx_lost_links(spark, data_dir))
    assert not actual - exact
    assert len(exact - actual) <= max(3, 0.05 * len(exact))
