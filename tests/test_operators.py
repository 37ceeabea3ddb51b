import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, spark_partition_id

from tests.support import row_multiset, collect_by_key, make_df
from workferry.operators.bloom import build_bloom_filter, filter_definitely_absent
from workferry.operators.chunking import (
    plan_chunks,
    compute_group_key_stats,
    with_file_name,
)
from workferry.operators.compare import deduplicate_by_key, upsert
from workferry.operators.fingerprints import ContentMismatchError, verify_same_rows
from workferry.operators.hubs import HOT_KEY_THRESHOLD_CONF
from workferry.operators.links import symmetrize_edges
from workferry.operators.lists import collect_sorted_arrays
from workferry.operators.ordered_digest import LEG_ROWS_SETTING, ordered_md5
from workferry.operators.ranking import (
    chunk_by_row_count,
    range_partition_and_sort,
    with_row_number,
)
from workferry.operators.relations import filter_not_in, filter_prefix
from workferry.operators.resumable_md5 import ResumableMd5


def test_filters_match_prefixes_literally_and_exclude_nulls(spark):
    df = make_df(spark, [("a%b",), ("axb",), ("A%b",), (None,)], "v string")
    assert row_multiset(filter_prefix(df, "v", "a%")) == row_multiset([("a%b",)])
    assert row_multiset(filter_prefix(df, "v", "a%", negate=True)) == row_multiset(
        [("axb",), ("A%b",)]
    )
    assert row_multiset(filter_not_in(df, "v", ["a%b", "axb"])) == row_multiset(
        [("A%b",)]
    )


def test_symmetrize_adds_reverse_of_every_edge(spark):
    edges = make_df(
        spark, [("a", "b"), ("c", "c")], "origin_id string, target_id string"
    )
    symmetric_edges = symmetrize_edges(edges).drop("is_reverse")
    assert row_multiset(symmetric_edges) == row_multiset(
        [("a", "b"), ("b", "a"), ("c", "c"), ("c", "c")]
    )


@pytest.mark.parametrize("hub_rows", ["0", "20", "10000"])
def test_sorted_arrays_are_independent_of_hot_key_threshold(
    spark, many_tasks, setting, hub_rows
):
    setting(HOT_KEY_THRESHOLD_CONF, hub_rows)
    rng = random.Random(1)
    texts = [f"task{n}" for n in range(3000)] + [
        "",
        "task",
        "～" * 9,
        "🔧" * 9,
        "a,b",
    ] * 50
    keys = ["hub"] * 600 + ["unwanted hub"] * 600 + [f"key{n}" for n in range(40)] * 2
    rows = [(key, *rng.sample([rng.choice(texts), None], 2)) for key in keys]
    selected_keys = set(keys) - {"unwanted hub", "key0"}

    arrays = collect_sorted_arrays(
        make_df(spark, rows, "id string, one string, other string"),
        ["id"],
        make_df(spark, [(key,) for key in selected_keys], "id string"),
    )

    def expected(key, col_index):
        return sorted(
            row[col_index]
            for row in rows
            if row[0] == key and row[col_index] is not None
        )

    assert collect_by_key(arrays) == {
        key: (expected(key, 1), expected(key, 2)) for key in selected_keys
    }


def test_row_numbers_are_consecutive_across_partitions_of_hot_key(spark, many_tasks):
    rng = random.Random(2)
    rows = [
        (rng.choice("hhhhhhhabc"), rng.choice([None, *range(300)])) for _ in range(2000)
    ]
    ranked = with_row_number(
        make_df(spark, rows, "g string, v int"), "g", [asc_nulls_last("v")]
    )
    groups = defaultdict(list)
    for group, value in sorted(rows, key=lambda row: (row[1] is None, row[1])):
        groups[group].append((group, value, len(groups[group]) + 1))
    assert row_multiset(ranked) == row_multiset(
        row for group in groups.values() for row in group
    )


def test_range_partitioning_spreads_identical_rows_across_partitions(spark, many_tasks):
    partitioned = range_partition_and_sort(
        spark.range(8000).select(lit(1).alias("v")), ["v"]
    )
    assert (
        max(collect_by_key(partitioned.groupBy(spark_partition_id()).count()).values())
        < 2000
    )


def test_row_count_chunks_are_full_except_last(spark):
    df = spark.range(7).withColumn("g", lit("m"))
    chunks = chunk_by_row_count(df, "g", ["id"], 3).drop("g")
    assert collect_by_key(chunks) == {n: (n // 3 + 1, n % 3 + 1) for n in range(7)}


@pytest.mark.parametrize("max_rows", [0, 1, 3, 4, 5])
def test_key_ranges_are_disjoint_and_cover_every_item(spark, max_rows):
    keys = [5, 6, 11, 25_007]
    items = make_df(spark, [("m", key) for key in keys], "g string, key long")
    stats = compute_group_key_stats(items, "g", "key")
    plan = collect_by_key(plan_chunks(stats, "g", max_rows).drop("g"))

    starts = range(5, 25_008, max_rows + 1)
    expected = (
        [(5, 25_007)] if len(keys) < max_rows else [(s, s + max_rows) for s in starts]
    )
    assert sorted(plan.values()) == expected
    for key, name in collect_by_key(
        with_file_name(items, stats, "g", "key", max_rows).drop("g")
    ).items():
        assert plan[name][0] <= key <= plan[name][1]


@pytest.mark.parametrize("hub_rows", ["0", "100", "100000"])
def test_ordered_md5_handles_multiple_batches_and_duplicate_rows(
    spark, setting, hub_rows
):
    setting(HOT_KEY_THRESHOLD_CONF, hub_rows)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (group, n % 5, f"{n * 37 % 100:032x}") for group in "abc" for n in range(40)
    ]
    duplicates = spark.range(70_000).select(lit("a"), lit(2), lit("f" * 32))
    df = make_df(spark, rows, "g string, k int, digest string").union(duplicates)
    digests = ordered_md5(df, ["g"], ["k"])

    def expected(group):
        group_rows = sorted(
            r[1:] for r in rows + [("a", 2, "f" * 32)] * 70_000 if r[0] == group
        )
        return (
            len(group_rows),
            hashlib.md5("".join(d for _, d in group_rows).encode()).hexdigest(),
        )

    assert collect_by_key(digests) == {group: expected(group) for group in "abc"}


def test_segmented_md5_of_hot_keys_matches_single_pass(spark, setting):
    df = spark.range(90_001).selectExpr(
        "least(id % 7, 2) AS g",
        "nullif(id % 5, 0) AS k",
        "md5(string(id % 1000)) AS digest",
    )
    setting(HOT_KEY_THRESHOLD_CONF, "100000")
    single_pass_digests = collect_by_key(ordered_md5(df, ["g"], ["k"]))
    setting(HOT_KEY_THRESHOLD_CONF, "100")
    setting(LEG_ROWS_SETTING, "1000")
    assert collect_by_key(ordered_md5(df, ["g"], ["k"])) == single_pass_digests


def test_md5_resumes_at_any_byte_offset():
    data = bytes(range(200))
    for offset in range(len(data) + 1):
        prefix_md5 = ResumableMd5()
        prefix_md5.update(data[:offset])
        assert prefix_md5.hexdigest() == hashlib.md5(data[:offset]).hexdigest()
        resumed_md5 = ResumableMd5(prefix_md5.state)
        resumed_md5.update(data[offset:])
        assert resumed_md5.hexdigest() == hashlib.md5(data).hexdigest()


def test_deduplicate_collapses_identical_rows_and_drops_conflicting_keys(spark):
    rows = [("a", None), ("a", None), ("b", None), ("b", ""), ("c", "x")]
    assert collect_by_key(
        deduplicate_by_key(make_df(spark, rows, "id string, v string"))
    ) == {"a": None, "c": "x"}


def test_upsert_overwrites_with_null_and_preserves_other_columns(spark):
    target = make_df(spark, [("a", 1, 1), ("b", 2, 2)], "k string, pre int, post int")
    source = make_df(spark, [("a", None), ("c", 3)], "k string, v int")
    upserted = upsert(target, source, "k", {"post": "v"})
    assert collect_by_key(upserted) == {"a": (1, None), "b": (2, 2), "c": (None, 3)}
    assert row_multiset(upsert(upserted, source, "k", {"post": "v"})) == row_multiset(
        upserted
    )


def test_upsert_rejects_duplicate_source_keys(spark):
    df = make_df(spark, [("a", 1), ("a", 1)], "k string, v int")
    with pytest.raises(PySparkException, match="k a occurs more than once"):
        upsert(df.limit(0), df, "k", {"v": "v"}).collect()


def test_verification_includes_row_id(spark):
    df = make_df(spark, [("a", 1)], "id string, oid long")
    assert verify_same_rows(df, df, "copy") == 1
    with pytest.raises(ContentMismatchError):
        verify_same_rows(df, df.withColumn("oid", col("oid") + 1), "copy")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(30_000))
    absent_stats = (
        filter_definitely_absent(spark.range(60_000), bloom_filter)
        .agg(F.min("id"), count("*"))
        .first()
    )
    assert absent_stats[0] >= 30_000
    assert absent_stats[1] >= 0.99 * 30_000
