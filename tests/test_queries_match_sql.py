"""Check that every query with an exact result matches its DuckDB reference SQL on each dataset."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches, get_physical_plan, run_sql
from workferry.cli import named_queries
from workferry.plans.dependencies import duckdb_sql as dependencies
from workferry.plans.estimates import duckdb_sql as estimates
from workferry.plans.export import duckdb_sql as export
from workferry.plans.folders import duckdb_sql as folders
from workferry.plans.maintenance import duckdb_sql as maintenance
from workferry.plans.reconcile import duckdb_sql as reconcile
from workferry.plans.steps import duckdb_sql as steps
from workferry.streaming import duckdb_sql as streaming

QUERIES = named_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        dependencies,
        estimates,
        export,
        folders,
        maintenance,
        reconcile,
        steps,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "reconcile_pre_run": reconcile.BASELINE_COUNTS,
    "reconcile_migration": reconcile.REPORTED_COUNTS,
    "stream_item_export": export.ITEM_EXPORT,
    "stream_mission_sizes": streaming.MISSION_SIZES,
    "stream_link_lists": streaming.LINKED_ITEM_LISTS,
    "stream_item_article_pairing": streaming.JOINED_ITEM_ARTICLES,
    "stream_table_reconciliation": reconcile.TABLE_VERDICTS,
    "stream_row_verification": streaming.ROW_VERIFICATION_STATUSES,
    "stream_monthly_load_progress": streaming.MONTHLY_LOAD_PROGRESS,
    "live_source_reconciliation": streaming.MISMATCHED_KEYS,
    "stream_change_catch_up": streaming.ROWS_AFTER_CHANGES,
}
EXCLUDED_COLUMNS = {
    "reconcile_pre_run": ("pre_md5",),
    "reconcile_migration": ("premigrationtablemd5", "postmigrationtablemd5"),
    "stream_table_reconciliation": ("pre_md5", "post_md5"),
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases four at a time, since queries on small tables mostly wait.

    Yields a future per case. Each resolves to the result rows and the physical plans of the
    result and of every intermediate table the query wrote.
    """
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **options):
        case = spark.sparkContext.getLocalProperty("test.case")
        plans.get(case, []).append(get_physical_plan(writer._df))
        return original_write(writer, *args, **options)

    def run_query(name, data_dir):
        write_plans = plans[name + data_dir] = []
        spark.sparkContext.setLocalProperty("test.case", name + data_dir)
        df = QUERIES[name](spark, data_dir)
        return df.toArrow(), "".join([*write_plans, get_physical_plan(df)])

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        for case in (item.callspec.params for item in selected):
            with suppress(pytest.skip.Exception):
                data_dir = request.getfixturevalue(case["tables"])
                futures[case["name"], case["tables"]] = pool.submit(
                    run_query, case["name"], data_dir
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, tables, name):
    expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    actual, plan = results[name, tables].result()
    assert_matches(actual, expected, EXCLUDED_COLUMNS.get(name, ()))
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan] == []
