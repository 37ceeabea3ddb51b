import pytest

from tests.support import row_multiset, collect_by_key, make_df
from workferry.cli import main
from workferry.operators.fingerprints import ContentMismatchError
from workferry.plans.maintenance import catalog, drop_column, repair
from workferry.plans.maintenance.drop_column import drop_column_everywhere
from workferry.plans.maintenance.duplicates import remove_duplicates
from workferry.plans.maintenance.purge import PURGED_TABLES, purge_tables
from workferry.plans.maintenance.relink import remap_link_endpoints
from workferry.plans.maintenance.repair import merge_source
from workferry.sources.paths import SharedPath
from workferry.sources.stored import StoredTable
from workferry.sources.tables import read_table, read_tables, table_path

ROWS = [("a", 1, (7,), 2020), ("a", 2, (7,), 2020), (None, 3, None, 2021)]
SCHEMA = "`v.w` string, oid long, nested struct<oid: int>, year int"


def mismatch(*_):
    raise ContentMismatchError("made up for the test")


@pytest.fixture
def warehouse(spark, tmp_path):
    df = make_df(spark, ROWS, SCHEMA)
    df.write.parquet(table_path(tmp_path / "main", "t"), partitionBy="year")
    return tmp_path


def collect_actions(report):
    return {(row.database_name, row.table_name): row.action for row in report.collect()}


def test_drop_column_rewrites_only_user_tables_with_exact_column_name(spark, warehouse):
    df = make_df(spark, ROWS, SCHEMA)
    for database in ("postgres", "template0", "Template"):
        df.write.parquet(table_path(warehouse / database, "t"))
    df.withColumnRenamed("oid", "OID").write.parquet(
        table_path(warehouse / "main", "upper")
    )

    assert collect_actions(drop_column_everywhere(spark, warehouse)) == {
        ("main", "t"): "rewritten",
        ("main", "upper"): "untouched",
        ("Template", "t"): "rewritten",
        ("postgres", "t"): "skipped",
        ("template0", "t"): "skipped",
    }
    rewritten = read_table(spark, warehouse / "main", "t").collect()
    assert row_multiset(rewritten) == row_multiset((row[0], *row[2:]) for row in ROWS)
    assert (warehouse / "main" / "t.parquet" / "year=2021").is_dir()
    assert (warehouse / "oid.done").read_bytes() == b""
    assert (
        "rewritten"
        not in collect_actions(drop_column_everywhere(spark, warehouse)).values()
    )


CODES = [("a", 1, "007"), ("b", 2, "7"), ("c", 3, None)]


def test_drop_column_preserves_partition_values_and_detects_merged_partitions(
    spark, tmp_path
):
    table_dir = table_path(tmp_path / "main", "t")
    make_df(spark, CODES, "v string, oid long, code string").write.parquet(
        table_dir, partitionBy="code"
    )
    drop_column_everywhere(spark, tmp_path)
    rewritten = spark.read.schema("v string, code string").parquet(table_dir)
    assert collect_by_key(rewritten) == {"a": "007", "b": "7", "c": None}

    spark.read.parquet(table_dir).write.parquet(
        str(tmp_path / "merged"), partitionBy="code"
    )
    tables = (
        drop_column._read(SharedPath(spark, path))
        for path in (table_dir, tmp_path / "merged")
    )
    with pytest.raises(ContentMismatchError):
        drop_column.verify_same_rows(*tables, "t")


@pytest.fixture
def upgraded(spark, tmp_path):
    """Create a database with a managed table, an external table and a view; yield the CLI args."""
    spark.sql(f"CREATE DATABASE upgraded LOCATION '{tmp_path}/upgraded'")
    df = make_df(spark, CODES, "v string, oid long, code string")
    df.write.saveAsTable("upgraded.managed", partitionBy="code")
    df.write.saveAsTable("upgraded.outside", "orc", path=str(tmp_path / "outside"))
    spark.sql("CREATE VIEW upgraded.shown AS SELECT v, code FROM upgraded.managed")
    yield ["drop-column", "--catalog=upgraded", f"--done={tmp_path}"]
    spark.sql("DROP DATABASE upgraded CASCADE")


def test_catalog_rewrite_preserves_names_partitions_and_views(
    spark, tmp_path, upgraded, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog, "_put_in_place", lambda *_: 1 / 0)
        main(upgraded)
    main(upgraded)
    names = [table.name for table in spark.catalog.listTables("upgraded")]
    assert names == ["managed", "outside", "shown"]
    for name in names:
        assert collect_by_key(spark.table(f"upgraded.{name}")) == {
            "a": "007",
            "b": "7",
            "c": None,
        }
    assert spark.sql("SHOW PARTITIONS upgraded.managed").count() == 3
    assert spark.catalog.getTable("upgraded.outside").tableType == "EXTERNAL"
    assert list((tmp_path / "upgraded" / "_superseded").glob("managed-*/code=007"))
    assert (tmp_path / "oid.done").exists()


def test_catalog_is_unchanged_if_verification_fails_or_view_would_break(
    spark, tmp_path, upgraded, monkeypatch
):
    monkeypatch.setattr(catalog, "verify_same_rows", mismatch)
    with pytest.raises(ContentMismatchError):
        main(upgraded)
    assert len(spark.catalog.listTables("upgraded")) == 3
    spark.sql("CREATE VIEW upgraded.whole AS SELECT * FROM upgraded.managed")
    with pytest.raises(ValueError, match="whole"):
        main(upgraded)
    assert row_multiset(spark.table("upgraded.whole")) == row_multiset(CODES)
    assert not (tmp_path / "oid.done").exists()


def test_drop_column_keeps_original_table_if_verification_fails(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(drop_column, "verify_same_rows", mismatch)
    with pytest.raises(ContentMismatchError):
        drop_column_everywhere(spark, warehouse)
    assert row_multiset(
        read_table(spark, warehouse / "main", "t").collect()
    ) == row_multiset(ROWS)
    assert not (warehouse / "oid.done").exists()


def test_drop_column_recovers_from_interrupted_swap(spark, warehouse, monkeypatch):
    original_move = SharedPath.move_to

    def fail_on_verified_copy(source, target):
        return 1 / 0 if "_verified" in str(source) else original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "move_to", fail_on_verified_copy)
        drop_column_everywhere(spark, warehouse)
    report = drop_column_everywhere(spark, warehouse).select(
        "row_count", "column_names"
    )
    assert row_multiset(report) == row_multiset([(3, "v.w,nested,year")])


def test_deduplication_writes_every_row_to_cleaned_table_or_quarantine(spark, tmp_path):
    source = [("same", "other"), ("match", None), ("clash", "x")]
    cleaned_rows = [("single", "x"), ("same", "x"), ("match", None)]
    quarantined_rows = [("same", "x")] * 2 + [
        ("match", None),
        ("match", ""),
        ("clash", "y"),
        ("clash", "z"),
    ]
    loaded = make_df(spark, quarantined_rows + cleaned_rows, "id string, v string")
    source = make_df(spark, source, loaded.schema)

    report = remove_duplicates(
        loaded, source, tmp_path / "cleaned", tmp_path / "quarantine"
    )
    assert collect_by_key(report) == {
        "same": (3, 1, "identical", 2),
        "match": (3, 2, "source_match", 2),
        "clash": (2, 2, "quarantined", 2),
    }
    assert row_multiset(spark.read.parquet(str(tmp_path / "cleaned"))) == row_multiset(
        cleaned_rows
    )
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("resolution")
    ) == row_multiset(quarantined_rows)


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    source_rows = [("a", None, 1), ("b", "x", 2), ("c", "x", 3)]
    source = make_df(spark, source_rows, "id string, v string, oid long")
    corrupted_rows = [("a", ""), ("c", "x"), ("d", None), ("d", "z")]
    target = StoredTable(spark, tmp_path / "target")
    target.replace(make_df(spark, corrupted_rows, "id string, v string"))

    with monkeypatch.context() as patch, pytest.raises(ContentMismatchError):
        patch.setattr(repair, "verify_same_rows", mismatch)
        merge_source(source, target, tmp_path / "changes")
    assert row_multiset(target.read()) == row_multiset(corrupted_rows)

    for expected_change_count in (3, 0):
        merge_source(source, target, tmp_path / "changes")
        assert collect_by_key(target.read()) == {
            "a": None,
            "b": "x",
            "c": "x",
            "d": "z",
        }
        assert (
            StoredTable(spark, tmp_path / "changes").read().count()
            == expected_change_count
        )


def test_renumbered_ids_are_remapped_at_both_link_endpoints(spark, tmp_path):
    endpoints = [("a", "a"), ("b", "a"), (None, "c"), (None, "c")]
    links = make_df(spark, endpoints, "origin_id string, target_id string")
    id_mapping = make_df(
        spark, [("a", "b"), ("c", None), ("d", "e")], "old_id string, new_id string"
    )
    assert collect_by_key(
        remap_link_endpoints(links, id_mapping, tmp_path / "links")
    ) == {"a": ("b", 3), "d": ("e", 0)}
    assert row_multiset(spark.read.parquet(str(tmp_path / "links"))) == row_multiset(
        [("b", "b")] * 2 + endpoints[2:]
    )
    with pytest.raises(ValueError, match="a has more than one new id"):
        remap_link_endpoints(links, id_mapping.replace("d", "a"), tmp_path / "other")


def test_purge_is_idempotent(spark, awkward_dir, tmp_path):
    tables = read_tables(spark, awkward_dir, PURGED_TABLES)
    first_report = collect_by_key(purge_tables(tables, tmp_path / "a", tmp_path / "b"))
    second_report = purge_tables(
        read_tables(spark, tmp_path / "a", PURGED_TABLES),
        tmp_path / "c",
        tmp_path / "d",
    )
    assert collect_by_key(second_report) == {
        name: (retained, retained, 0) for name, (_, retained, _) in first_report.items()
    }
