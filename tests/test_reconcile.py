import csv
import hashlib

import pytest

from tests.support import row_multiset, collect_by_key, make_df, read_visible_files
from workferry.model import MIGRATION_LOG_SCHEMA
from workferry.operators import ordered_digest
from workferry.operators.fingerprints import snapshot_tables
from workferry.plans.reconcile.comparison import with_change_status
from workferry.plans.reconcile.job import (
    MARKER_ID,
    REPORT_FILE,
    ReconciliationState,
    reconcile,
)
from workferry.plans.reconcile.legacy import (
    check_legacy_baseline,
    compute_storage_order_digests,
)
from workferry.plans.reconcile.ranges import drill_down_mismatches, find_lost_key_runs
from workferry.plans.reconcile.rows import find_changed_keys, compute_row_digests
from workferry.sources.stored import StoredTable
from workferry.sources.tables import read_folder_tables

BASE_ROWS = [(1, "a"), (2, "b")]
# Table name -> (pre rows, post rows, is reported, change status). None means the table is absent.
CASES = {
    "same": (BASE_ROWS, BASE_ROWS, False, "same"),
    "reordered": (BASE_ROWS, BASE_ROWS[::-1], False, "same"),
    "edited": (BASE_ROWS, [(1, "a"), (2, "c")], True, "changed"),
    "grown": (BASE_ROWS, [*BASE_ROWS, (3, "c")], True, "changed"),
    "pair_swapped": ([(1, "a")] * 2, [(2, "b")] * 2, True, "changed"),
    "null_to_empty": ([(1, None)], [(1, "")], True, "changed"),
    "emptied": (BASE_ROWS, [], True, "changed"),
    "always_empty": ([], [], False, "same"),
    "added": (None, BASE_ROWS, True, "new"),
    "removed": (BASE_ROWS, None, True, "dropped"),
    "added_empty": (None, [], False, "new"),
    "removed_empty": ([], None, False, "dropped"),
    "excluded": (BASE_ROWS, [], False, "changed"),
}
REPORT_HEADER = b"tablename,premigrationcount,postmigrationcount,premigrationtablemd5,postmigrationtablemd5\n"


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the job on ``id, v`` tables, optionally crashing at a step."""

    def run_job(rows_by_table, crash_at=None):
        def on_step(step):
            if step == crash_at:
                raise SimulatedCrash

        tables = {
            name: make_df(spark, rows, "id long, v string")
            for name, rows in rows_by_table.items()
        }
        return reconcile(
            spark, lambda: tables, tmp_path, tmp_path, ["excluded"], on_step
        )

    return run_job


def read_report_rows(report_dir):
    return list(csv.reader((report_dir / REPORT_FILE).read_text().splitlines()))[1:]


def test_report_lists_exactly_the_tables_that_differ(spark, run, tmp_path):
    state = ReconciliationState(spark, tmp_path)
    history = [{"id": "Step"}, {"id": "Step"}, {"id": None}]
    state.start_log(make_df(spark, [*history, {"id": MARKER_ID}], MIGRATION_LOG_SCHEMA))
    for index, phase in enumerate(["pre", "post"]):
        rows_by_table = {
            name: case[index] for name, case in CASES.items() if case[index] is not None
        }
        assert run(rows_by_table) == phase

    report = {row[0]: row[1:] for row in read_report_rows(tmp_path)}
    assert list(report) == sorted(name for name, case in CASES.items() if case[2])
    digest = report["edited"][2]
    assert (report["added"], report["removed"]) == (
        ["", "2", "", digest],
        ["2", "", digest, ""],
    )
    statuses = with_change_status(state.comparison.read()).select(
        "table_name", "change_status"
    )
    assert collect_by_key(statuses) == {name: case[3] for name, case in CASES.items()}
    assert row_multiset(state.log.read()) == row_multiset(
        make_df(spark, history, MIGRATION_LOG_SCHEMA)
    )
    assert state.next_phase() == "pre"


def test_interrupted_pre_run_restarts_in_pre_phase(spark, run, tmp_path):
    unreadable = {
        "t": spark.range(1).selectExpr("CAST(raise_error('lost connection') AS INT) v")
    }
    with pytest.raises(Exception, match="lost connection"):
        reconcile(spark, lambda: unreadable, tmp_path, tmp_path)
    assert not ReconciliationState(spark, tmp_path).comparison.exists()
    with pytest.raises(SimulatedCrash):
        run({"t": [], "stale": BASE_ROWS}, crash_at="add marker")

    assert [run({"t": BASE_ROWS}), run({"t": BASE_ROWS})] == ["pre", "post"]
    assert read_visible_files(tmp_path) == {REPORT_FILE: REPORT_HEADER}


def test_interrupted_post_run_does_not_affect_next_report(run, tmp_path):
    run({"t": BASE_ROWS})
    with pytest.raises(SimulatedCrash):
        run({"t": BASE_ROWS, "passing": BASE_ROWS}, crash_at="write report")
    assert read_visible_files(tmp_path) == {}

    assert run({}) == "post"
    assert [row[:3] for row in read_report_rows(tmp_path)] == [["t", "2", ""]]


def test_changed_keys_are_detected_from_stored_baseline_only(spark, tmp_path):
    def make_tables(rows):
        return {"t": make_df(spark, rows, "code int, v string")}

    source = make_tables([*BASE_ROWS, (3, None), (4, "")])
    baseline = StoredTable(spark, tmp_path).replace(compute_row_digests(source, "code"))
    changes = find_changed_keys(
        baseline, make_tables([(1, "a"), (2, "b"), (2, "b"), (3, ""), (5, "")]), "code"
    )
    expected = {"2": "repeated", "3": "changed", "4": "removed", "5": "added"}
    assert collect_by_key(changes.select("row_key", "change")) == expected


def test_lost_key_runs_span_partitions_and_key_gaps(spark, many_tasks):
    source = spark.range(0, 30_000, 10).selectExpr("concat('task', id) AS id")
    target = make_df(
        spark, [("task0",), ("task20",), ("task20",), ("task25",)], "id string"
    )
    assert row_multiset(
        find_lost_key_runs({"t": source}, {"t": target})
    ) == row_multiset(
        [
            ("t", "task10", "task10", 10, 10, 1),
            ("t", "task30", "task29990", 30, 29990, 2997),
        ]
    )


def test_drill_down_is_exact_for_largest_keys(spark):
    key = 10**18 - 1
    pre = make_df(
        spark, [(f"task{key}", "a"), (f"task{key - 1}", "a")], "id string, v string"
    )
    assert row_multiset(
        drill_down_mismatches(pre, pre.replace("a", "b"))
    ) == row_multiset(
        (level, key - key % 16**level, 2, 2, 2 if level == 1 else 1)
        for level in range(1, 9)
    )


def test_legacy_baseline_check_detects_storage_order_changes(spark, tmp_path):
    rows_by_table = {
        "same": BASE_ROWS,
        "reordered": BASE_ROWS[::-1],
        "shrunk": BASE_ROWS[:1],
        "new": BASE_ROWS,
        "empty": [],
    }
    for name, rows in rows_by_table.items():
        table = make_df(spark, rows, "id long, v string")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    row_md5s = "".join(hashlib.md5(text).hexdigest() for text in (b"(1,a)", b"(2,b)"))
    digest = hashlib.md5(row_md5s.encode()).hexdigest()
    baseline_rows = [
        (name, 2, digest) for name in ("same", "reordered", "shrunk", "gone")
    ]
    baseline = make_df(
        spark,
        [*baseline_rows, ("empty", 0, None)],
        "table_name string, premig_cnt int, pre_md5 string",
    )

    verdicts = check_legacy_baseline(
        spark, read_folder_tables(spark, tmp_path), baseline
    )
    assert collect_by_key(verdicts.select("table_name", "verdict")) == {
        "same": "same",
        "empty": "same",
        "reordered": "content_or_order_differs",
        "shrunk": "count_differs",
        "gone": "dropped",
        "new": "no_baseline",
    }


def test_storage_order_digest_spans_files_and_blocks(spark, tmp_path):
    spark.range(150_000, numPartitions=2).write.parquet(str(tmp_path / "t.parquet"))
    row_md5s = "".join(
        hashlib.md5(b"(%d)" % number).hexdigest() for number in range(150_000)
    )
    digests = compute_storage_order_digests(spark, read_folder_tables(spark, tmp_path))
    assert collect_by_key(digests) == {
        "t": (150_000, hashlib.md5(row_md5s.encode()).hexdigest())
    }


def test_digest_input_per_task_is_bounded_for_large_tables(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.workferry.digestLegRows", "40000")
    chain_blocks = ordered_digest._chain_blocks

    def chain_blocks_with_size_limit(*args):
        batches = list(args[-1])
        if sum(batch.nbytes for batch in batches) > 1_500_000:
            raise MemoryError("one task read too many digests")
        return chain_blocks(*args[:-1], iter(batches))

    def expected(size):
        row_md5s = "".join(
            hashlib.md5(b"(%d)" % number).hexdigest() for number in range(size)
        )
        return size, hashlib.md5(row_md5s.encode()).hexdigest() if size else None

    monkeypatch.setattr(ordered_digest, "_chain_blocks", chain_blocks_with_size_limit)
    # Files with an odd row count end in the middle of a 64-byte MD5 block.
    sizes = {"long": 210_003, "shorter": 99_999, "tiny": 5, "empty": 0}
    for name, size in sizes.items():
        spark.range(size, numPartitions=3).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    digests = compute_storage_order_digests(spark, read_folder_tables(spark, tmp_path))
    assert collect_by_key(digests) == {
        name: expected(size) for name, size in sizes.items()
    }


def test_integer_and_decimal_types_are_hashed_by_value(spark):
    def make_numbers_df(dtype, offset=0):
        return spark.range(-20, 21).selectExpr(
            f"CAST(nullif(id, 3) + {offset} AS {dtype})"
        )

    dtypes = ["int", "bigint", "decimal(19,0)", "decimal(38,10)"]
    tables = {dtype: make_numbers_df(dtype) for dtype in dtypes} | {
        "halves": make_numbers_df("decimal(9,1)", 0.5)
    }
    digests = collect_by_key(snapshot_tables(spark, tables))
    assert (
        {digests[dtype] for dtype in dtypes} == {digests["int"]} != {digests["halves"]}
    )
