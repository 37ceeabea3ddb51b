import csv
import io

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.awkward import TEXTS
from tests.support import (
    row_multiset,
    collect_by_key,
    make_df,
    make_tracker_tables,
    read_visible_files,
)
from workferry.model import SCHEMAS
from workferry.sources import named_files
from workferry.sources.catalog import read_catalog_tables, database_of_views
from workferry.sources.named_files import archive_files, write_named_files
from workferry.sources.paths import SharedPath
from workferry.sources.quarantine import write_split
from workferry.sources.scratch import get_shared_folder, stage
from workferry.sources.stored import MergeOnReadTable, StoredTable
from workferry.sources.tables import check_schemas, read_folder_tables

FIELD = st.none() | st.text(alphabet=' \t\r\n",\\#aé🔧', max_size=6)
RECORDS = st.lists(st.tuples(FIELD, FIELD), min_size=20, max_size=60)
TEXT_PAIRS = [(left, right) for left in TEXTS[:-2] for right in TEXTS[:-2]]


def refuse(*_):
    raise RuntimeError("refused")


def make_lines_df(spark, rows):
    return make_df(
        spark, rows, "file_name string, place int, line string, label string"
    )


@pytest.mark.parametrize("bounded", [False, True])
def test_file_written_by_multiple_tasks_preserves_line_order(
    spark, many_tasks, tmp_path, bounded
):
    rows = [
        ("big.txt", n, f"{n}\n", str(n) if 0 < n < 4999 else None) for n in range(5000)
    ]
    lines = make_lines_df(spark, [*rows[::-1], ("a b%20é.gz", 1, "x\n", None)])
    output_dir = tmp_path / "out 100%"
    output_dir.mkdir()
    manifest = write_named_files(
        lines, ["place"], SharedPath(spark, output_dir), bounded
    )

    assert collect_by_key(manifest) == {
        "big.txt": (5000, "1", "4998"),
        "a b%20é.gz": (1, None, None),
    }
    expected_content = "".join(row[2] for row in rows).encode()
    assert read_visible_files(output_dir) == {
        "big.txt": expected_content,
        "a b%20é.gz": b"x\n",
    }
    assert len(list(output_dir.iterdir())) == 2


@pytest.mark.parametrize("task", ["_write_pieces", "_publish"])
def test_write_tasks_are_idempotent_on_retry(
    spark, many_tasks, tmp_path, monkeypatch, task
):
    original_task = getattr(named_files, task)

    def fail_first_attempt(uri, batches):
        yield from original_task(uri, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(named_files, task, fail_first_attempt)
    rows = [
        ("big.txt" if n % 10 else f"{n}.txt", n, f"{n}\n", None) for n in range(200)
    ]
    manifest = write_named_files(
        make_lines_df(spark, rows), ["place"], SharedPath(spark, tmp_path)
    )

    expected = {
        name: "".join(r[2] for r in rows if r[0] == name).encode() for name, *_ in rows
    }
    assert read_visible_files(tmp_path) == expected
    assert sum(collect_by_key(manifest.select("file_name", "lines")).values()) == len(
        rows
    )


def test_failed_write_leaves_output_folder_unchanged(spark, tmp_path):
    (tmp_path / "a.txt").write_text("old")
    lines = make_lines_df(
        spark, [("a.txt", 1, "new\n", None), ("b.txt", 1, None, None)]
    )
    with pytest.raises(Exception, match="TypeError"):
        write_named_files(lines, ["place"], SharedPath(spark, tmp_path))
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("a.txt", "old")
    ]


def test_archived_files_are_moved_to_superseded_folder(spark, tmp_path):
    (tmp_path / "a.txt").write_text("old")
    file_names = make_df(
        spark, [("a.txt",), ("never written.txt",)], "file_name string"
    )
    archive_files(file_names, SharedPath(spark, tmp_path))
    assert read_visible_files(tmp_path) == {}
    assert [path.read_text() for path in tmp_path.glob("_superseded/*/a.txt")] == [
        "old"
    ]


def test_staged_tables_are_written_to_shared_folder(spark):
    staged = stage(spark.range(5), total=F.sum("id"))
    assert str(staged.path).startswith(f"{get_shared_folder(spark)}/")
    assert (staged.metrics, staged.rows.count()) == ({"total": 10}, 5)
    staged.discard()
    assert not staged.path.exists()


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_stored_table_replace_is_atomic(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(RuntimeError, match="refused"):
        table.replace(spark.range(9), check=refuse)
    assert not table.exists()

    first_version = table.replace(spark.range(2))
    table.replace(first_version.select((col("id") + 5).alias("id")))
    with pytest.raises(RuntimeError, match="refused"):
        table.replace(spark.range(9), check=refuse)
    assert row_multiset(StoredTable(spark, tmp_path).read()) == row_multiset(
        [(5,), (6,)]
    )
    assert row_multiset(first_version) == row_multiset([(0,), (1,)])


def test_merge_on_read_aggregates_across_compactions_and_expires_only_own_versions(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    StoredTable(spark, tmp_path).replace(
        make_df(spark, [("old", 1)], "k string, n long")
    )
    table = MergeOnReadTable(spark, tmp_path, sum_by_key, compact_after=2, history=1)
    for batch in ("aab", "b", "ac", "") * 5:
        table.merge(make_df(spark, [(k, 1) for k in batch], "k string, n long"))
        assert len(list(tmp_path.glob("*.committed"))) <= 7
    assert collect_by_key(table.read()) == {"old": 1, "a": 15, "b": 10, "c": 5}
    assert table.writes() == 21
    assert list(tmp_path.glob("0000000001-full-*.committed"))


def test_split_writes_both_tables_even_if_one_is_empty(spark, tmp_path):
    write_split(
        spark.range(3), lit(None).cast("boolean"), tmp_path / "yes", tmp_path / "no"
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("yes", "no")
    ] == [0, 3]
    with pytest.raises(FileExistsError):
        write_split(spark.range(3), lit(True), tmp_path / "other", tmp_path / "no")


def test_split_leaves_no_output_if_validation_fails(spark, tmp_path):
    with pytest.raises(RuntimeError, match="refused"):
        write_split(
            spark.range(3), lit(True), tmp_path / "yes", tmp_path / "no", check=refuse
        )
    assert list(tmp_path.iterdir()) == []


def test_discovery_finds_tables_and_views_but_skips_hidden_and_temporary(
    spark, tmp_path
):
    for name in ("one.parquet", "_hidden.parquet", "notes"):
        spark.range(2).write.parquet(str(tmp_path / name))
    assert list(read_folder_tables(spark, tmp_path)) == ["one"]

    spark.range(1).createOrReplaceTempView("passing")
    with database_of_views(spark, tmp_path, {"shown": "one"}) as database:
        spark.range(3).write.saveAsTable(f"{database}.stored")
        tables = read_catalog_tables(spark, database)
        assert {name: table.count() for name, table in tables.items()} == {
            "shown": 2,
            "stored": 3,
        }
    assert not spark.catalog.databaseExists(database)
    assert (tmp_path / "one.parquet").exists()


def test_schema_check_reports_all_errors(spark):
    tables = make_tracker_tables(spark)
    tables["article"] = tables["article"].drop("title").withColumn("is_deleted", lit(0))
    tables["folder"] = tables["folder"].withColumn("id", lit(1))
    del tables["liaison"]
    with pytest.raises(ValueError) as exc_info:
        check_schemas(tables, SCHEMAS)
    assert str(exc_info.value) == (
        "article.title is missing; folder.id is int, not string; table liaison is missing"
    )
