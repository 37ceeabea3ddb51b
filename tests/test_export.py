"""Test the export jobs on a small handwritten dataset with manually derived expected files."""

import csv
import datetime

import pytest
from pyspark.sql.functions import col, when

from tests.support import get_physical_plan, make_tracker_tables, read_visible_files
from workferry.model import ASSIGNMENT, ASSOCIATION, DEPENDENCY
from workferry.plans.export.queries import item_export
from workferry.plans.export.strict import export_by_row_count

G1, G2, G3, G4, G5, G6 = (f"assignmentgrp{n}" for n in range(1, 7))
# All users and items are fictional.
USERS = [("u1", "Ada"), ("u2", "Bo"), ("u3", "nobody")]
FOLDERS = [
    ("root1", None, "m1", "Root", False),
    (G1, "root1", "m1", "Alpha", False),
    (G2, G1, "m1", "Beta", False),
    (G3, G1, "m1", "Gone", True),
    (G4, G3, "m1", "Orphan", False),
    (G5, None, "m2", "Solo", False),
    (G6, None, "m3", "Idle", False),
]
# Each row holds the article columns, followed by description, creation time and include_weekends.
ITEMS = [
    ("task1", G2, "u1", "One", False, 'a "b", c', "2024-03-05 13:07:09", True),
    ("task2", G1, "u1", "Two", False, "   ", "2024-03-05 00:07:09", False),
    ("task3", G3, "u2", "Three", False, None, None, None),
    ("task4", G1, "u1", "Four", True, "x", "2024-03-01 09:00:00", False),
    ("task10", G4, "u2", "Ten", False, "", "2023-12-31 12:00:00", False),
    ("task11", "root1", "u3", "Eleven", False, "\t", "2024-03-06 08:00:00", False),
    ("task12", G1, "u9", "Twelve", False, "x", "2024-03-07 08:00:00", False),
    ("task20", G5, "u1", "", False, "x\ny", "2024-03-08 20:00:00.250", False),
]
LINKS = [
    *(
        (f"task{a}", f"task{b}", DEPENDENCY, False)
        for a, b in [(1, 2), (1, 10), (2, 10), (11, 4)]
    ),
    *(
        (f"task{a}", f"task{b}", ASSOCIATION, False)
        for a, b in [(1, 3), (3, 1), (2, 2)]
    ),
    *(
        (f"u{a}", f"task{b}", ASSIGNMENT, False)
        for a, b in [(1, 1), (2, 1), (3, 2), (9, 10)]
    ),
    ("doc7", "task10", ASSOCIATION, False),
    ("task2", "task3", DEPENDENCY, True),
    ("task11", "task1", ASSOCIATION, True),
    ("u1", "task3", ASSIGNMENT, True),
]

HEADER = (
    "assignment Id,Priority,Title,Description,Assigned To,Status,Start Date,End Date,"
    "Percent Complete,Estimated Hours,Created Date,assignment Created By,Planned,Accomplishments,"
    "Issues,Actual Hours,assignment Calendar,Folder Hierarchy,assignment Successor,"
    "assignment Predecessor,assignment Associations"
)
TASK1_TEMPLATE = (
    'task1,,One,"a ""b"", c",{},,,,,,03/05/2024 01:07:09,Ada,,,,,7 Day(Include weekends),'
    'Alpha > Beta,"task10,task2",,"task3,task3"'
)
M1_RECORDS = [
    'task10,,Ten,Ten,,,,,,,12/31/2023 12:00:00,Bo,,,,,5 Day,Orphan,,"task1,task2",doc7',
    'task2,,Two,Two,,,,,,,03/05/2024 12:07:09,Ada,,,,,5 Day,Alpha,task10,task1,"task2,task2"',
    TASK1_TEMPLATE.format("Ada"),
    TASK1_TEMPLATE.format("Bo"),
    "task11,,Eleven,\t,,,,,,,03/06/2024 08:00:00,nobody,,,,,5 Day,Root,task4,,",
    'task3,,Three,Three,,,,,,,,Bo,,,,,5 Day,,,,"task1,task1"',
]
M2_RECORD = 'task20,,"","x\ny",,,,,,,03/08/2024 08:00:00,Ada,,,,,5 Day,Solo,,,'
M1 = "m1_assignmentExport.csv"
M2 = "m2_assignmentExport.csv"


def make_csv_bytes(*records):
    return "".join(f"{line}\n" for line in (HEADER, *records)).encode()


EXPECTED_EXPORT = {M1: make_csv_bytes(*M1_RECORDS), M2: make_csv_bytes(M2_RECORD)}


@pytest.fixture
def tables(spark):
    work_items = [
        {
            "id": id_,
            "description": description,
            "estimation_start": created_at
            and datetime.datetime.fromisoformat(created_at),
            "include_weekends": include_weekends,
        }
        for id_, *_, description, created_at, include_weekends in ITEMS
    ]
    articles = [item[:5] for item in ITEMS]
    return make_tracker_tables(
        spark,
        work_item=work_items,
        article=articles,
        folder=FOLDERS,
        user_info=USERS,
        liaison=LINKS,
    )


def with_updated_row(tables, table_name, id_, **values):
    updates = {
        c: when(col("id") == id_, v).otherwise(col(c)) for c, v in values.items()
    }
    return tables | {table_name: tables[table_name].withColumns(updates)}


def get_inodes_and_mtimes(directory):
    stats = {path.name: path.stat() for path in directory.glob("*.csv")}
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in stats.items()}


def test_strict_row_limit_can_split_an_item_across_files(tables, tmp_path):
    export_by_row_count(tables, tmp_path, max_rows=3)
    assert read_visible_files(tmp_path) == {
        "m1_assignmentExportPart1.csv": make_csv_bytes(*M1_RECORDS[:3]),
        "m1_assignmentExportPart2.csv": make_csv_bytes(*M1_RECORDS[3:]),
        "m2_assignmentExportPart1.csv": make_csv_bytes(M2_RECORD),
    }
    with pytest.raises(ValueError):
        export_by_row_count(tables, tmp_path, max_rows=0)


def test_export_plan_pushes_down_filters_and_prunes_row_id(spark, setting, small_dir):
    setting("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(item_export(spark, small_dir))
    assert "EqualTo(liaison_type_name,assignmentAssignment)" in plan
    assert "In(liaison_type_name, [Generic,assignmentDependency])" in plan
    assert "Not(EqualTo(is_deleted,true))" in plan
    assert "oid" not in plan
    assert "Window" not in plan
    assert "SinglePartition" not in plan
