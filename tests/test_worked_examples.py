"""Test reports on small synthetic datasets against hand-computed expected results."""

import datetime
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_tables
from tests.support import row_multiset
from workferry.cli import named_queries
from workferry.model import ASSIGNMENT, ASSOCIATION, DEPENDENCY, SCHEMAS

NOON = datetime.datetime(2024, 3, 5, 12)
MINUTE = datetime.timedelta(minutes=1)
MICROSECONDS = 60_000_000
G1, G2, G3, G4 = (f"assignmentgrp{number}" for number in range(1, 5))


def item(id_, **values):
    return (id_, *(values.get(name) for name in SCHEMAS["work_item"].names[1:]))


def make_article(id_, folder_id="f1", creator="u1", title="T", deleted=False):
    return id_, folder_id, creator, title, deleted


def make_link(origin_id, target_id, link_type=DEPENDENCY, deleted=False):
    return origin_id, target_id, link_type, deleted


def make_export_tables(*ids, **overrides):
    """Build tables that export the given items to mission m1. Keyword arguments override tables."""
    return {
        "work_item": [item(id_) for id_ in ids],
        "article": [make_article(id_) for id_ in ids],
        "folder": [
            (f"f{n}", None, mission, "Top", False)
            for n, mission in enumerate([None, "m1", "m2"])
        ],
        "user_info": [("u1", "Ada"), ("u2", "Bo"), ("u3", "nobody")],
        "liaison": [],
    } | overrides


def make_migration_tables(source, **overrides):
    """Return the source tables and their ``_post`` copies, with overrides applied to the copies."""
    return source | {
        f"{name}_post": rows for name, rows in (source | overrides).items()
    }


def make_rename_feed(*changes):
    """Build a change feed from ``(user, minutes after noon, new name)``; no name means a delete."""
    return [
        (
            seq,
            NOON + minutes * MINUTE,
            "user_info",
            user,
            "update" if name else "delete",
            row,
        )
        for seq, (user, minutes, name) in enumerate(changes)
        for row in [name and {"full_name": name}]
    ]


EXAMPLES = {
    "cell_changes": (
        make_migration_tables(
            {
                "work_item": [
                    item(
                        "task1",
                        status=" Done ",
                        planned="a\nb",
                        issues="né",
                        end_date=NOON,
                    )
                ]
            },
            work_item=[
                item(
                    "task1",
                    status="Done",
                    planned="a\r\nb",
                    issues="n?",
                    end_date=NOON + 60 * MINUTE,
                ),
                item("task1", status=" DONE ", planned="a", end_date=NOON, priority=2),
                item("task2"),
            ],
        ),
        [
            ("task1", "status", " Done ", "Done", "trimmed"),
            ("task1", "status", " Done ", " DONE ", "case"),
            ("task1", "planned", "a\nb", "a\r\nb", "line_ends"),
            ("task1", "planned", "a\nb", "a", "truncated"),
            ("task1", "issues", "né", "n?", "encoding"),
            ("task1", "issues", "né", None, "nulled"),
            ("task1", "priority", None, "2", "filled"),
            (
                "task1",
                "end_date",
                *(f"2024-03-05 {h}:00:00.000000" for h in (12, 13)),
                "hour_shift",
            ),
        ],
    ),
    "tolerant_reconciliation": (
        make_migration_tables(
            {
                "user_info": [
                    ("u1", "A"),
                    ("u2", "B \r"),
                    ("u3", ""),
                    ("u4", " D"),
                    ("u5", "e"),
                ]
            },
            user_info=[
                ("u1", "A"),
                ("u1", "A"),
                ("u2", "B"),
                ("u3", None),
                ("u4", "D"),
                ("u5", "E"),
            ],
        ),
        [
            ("user_info", 5, 6, 1, 3, 2, 3),
            *((name, *[0] * 6) for name in SCHEMAS if name != "user_info"),
        ],
    ),
    "link_quality_audit": (
        make_export_tables(
            article=[
                make_article("task1"),
                make_article("task2"),
                make_article("task3", deleted=True),
            ],
            liaison=[
                *[make_link("task1", "task2")] * 3,
                *(
                    make_link("task2", target_id)
                    for target_id in ("task1", "task2", "task3", "gone", None)
                ),
                make_link("task1", "task2", deleted=None),
                make_link("u1", "task1", None),
            ],
        ),
        [(DEPENDENCY, 9, 8, 1, 1, 2, 1, 1, 1), (None, 1, 1, 0, 0, 0, 0, 0, 0)],
    ),
    "reference_integrity_compare": (
        make_migration_tables(
            make_export_tables(
                "task1",
                "task2",
                liaison=[make_link("gone", "task2"), make_link("u1", None)],
            ),
            article=[make_article("task1", "F1", None)] * 2,
        ),
        [
            ("work_item.id", 0, 0, 0, 1, 1),
            ("article.folder_id", 0, 0, 0, 2, 1),
            ("article.created_by_id", 0, 2, 0, 0, 0),
            ("folder.parent_folder_id", 3, 3, 0, 0, 0),
            ("liaison.origin_id", 0, 0, 1, 1, 0),
            ("liaison.target_id", 1, 1, 0, 1, 1),
        ],
    ),
    "mission_reconciliation": (
        make_migration_tables(
            make_export_tables("task1", "task2", "task3", "task4"),
            article=[
                *[make_article("task1")] * 2,
                make_article("task2", "f2"),
                make_article("task3", title="t"),
                *(make_article("task4", title=title) for title in "TU"),
            ],
        ),
        [("m1", 4, 2, 2, 0, 1, False), ("m2", 0, 1, 0, 1, 0, False)],
    ),
    "assignee_workload_compare": (
        make_migration_tables(
            make_export_tables(
                "task1",
                "task2",
                work_item=[item("task1", estimated_hours=5), item("task2")],
                liaison=[
                    make_link(user, "task1", ASSIGNMENT)
                    for user in ("u1", "u1", "u2", "u3", "u9")
                ],
            ),
            liaison=[
                make_link("u1", "task1", ASSIGNMENT),
                make_link("u2", "task2", ASSIGNMENT),
            ],
        ),
        [("u1", 1, 1, 5, 5, 0, 0), ("u2", 1, 1, 5, 0, 1, 1)],
    ),
    "export_migration_diff": (
        make_migration_tables(
            make_export_tables("task1", "task2", "task3"),
            work_item=[
                item("task1", priority=1),
                item("task3", description=" "),
                item("task4"),
            ],
            article=[make_article(id_) for id_ in ("task1", "task3", "task4")],
            liaison=[make_link(user, "task1", ASSIGNMENT) for user in ("u1", "u2")],
        ),
        [
            ("task1", "changed", 1, 2, "assigned_to,priority"),
            ("task2", "removed", 1, 0, None),
            ("task4", "added", 0, 1, None),
        ],
    ),
    "export_link_recovery": (
        make_export_tables(
            "task1",
            "task2",
            liaison=[
                *[make_link("task2", "task1")] * 2,
                make_link("task1", "a,task2"),
                make_link("task1", "docu9", ASSOCIATION),
                make_link("task2", "task2", ASSOCIATION),
                make_link("docu8", "docu9"),
            ],
        ),
        [
            (DEPENDENCY, "task2", "task1", 4, True),
            (DEPENDENCY, "task1", "a", 1, False),
            (DEPENDENCY, "task1", "task2", 1, True),
            (ASSOCIATION, "docu9", "task1", 1, False),
            (ASSOCIATION, "task2", "task2", 2, True),
        ],
    ),
    "export_cross_file_dependencies": (
        make_export_tables(
            *(f"task{key}" for key in range(1, 404)),
            article=[
                make_article(f"task{key}", "f2" if key == 403 else "f1")
                for key in range(1, 404)
            ],
            liaison=[
                make_link("task1", f"task{key}") for key in (1, 401, 402, 402, 403, 404)
            ],
        ),
        [
            (
                "task1",
                target_id,
                "m1_assignmentExportPart1.csv",
                file_name,
                kind,
                link_count,
            )
            for target_id, file_name, kind, link_count in [
                ("task402", "m1_assignmentExportPart402.csv", "other_file", 2),
                ("task403", "m2_assignmentExport.csv", "other_mission", 1),
                ("task404", None, "not_exported", 1),
            ]
        ],
    ),
    "export_exclusion_audit": (
        make_export_tables(
            *(f"task{key}" for key in range(1, 8)),
            article=[
                make_article("task2", creator=None, deleted=True),
                make_article("task3", "gone", deleted=None),
                make_article("task4", None),
                make_article("task5", "f0", None),
                make_article("task6", creator="U1"),
                make_article("task7"),
            ],
            liaison=[
                make_link("task1", "task1"),
                make_link(None, "task1", None),
                make_link("task2", "x", deleted=True),
            ],
        ),
        [
            ("task1", "no_article", None, 2),
            ("task2", "deleted", "m1", 0),
            ("task3", "unknown_flag", None, 0),
            ("task4", "no_folder", None, 0),
            ("task5", "no_mission", None, 0),
            ("task6", "no_creator", "m1", 0),
        ],
    ),
    "export_oversize_fields": (
        make_export_tables(
            work_item=[
                item("task1", planned="x" * 4000),
                item("task2", issues="x" * 9000),
            ],
            article=[
                make_article("task1", title="🔧" * 1001),
                make_article("task2", deleted=True),
            ],
            liaison=[
                *[make_link("task1", "é")] * 1334,
                *[make_link("abc", "task1")] * 1000,
            ],
        ),
        [
            ("task1", "title", "m1", 4004, 1001),
            ("task1", "description", "m1", 4004, 1001),
            ("task1", "successors", "m1", 4001, 2667),
        ],
    ),
    "ambiguous_user_names": (
        make_export_tables(
            "task1",
            user_info=[
                ("u1", "Ada"),
                ("u2", " ADA "),
                ("u3", "É"),
                ("u4", "é"),
                ("u5", ""),
                ("u6", " "),
            ],
            liaison=[make_link("u2", "task1", ASSIGNMENT)] * 2,
        ),
        [("u1", "ada", 2, 1, 0), ("u2", "ada", 2, 0, 1)],
    ),
    "ambiguous_folder_paths": (
        make_export_tables(
            "task1",
            article=[make_article("task1", G2)],
            folder=[
                (G1, None, "m1", "A", False),
                (G2, G1, "m1", "B", False),
                (G3, None, "m1", "A > B", False),
                (G4, None, "m2", "A", False),
            ],
        ),
        [("m1", "A > B", 2, f"{G2},{G3}", 1)],
    ),
    "folder_path_changes": (
        make_migration_tables(
            make_export_tables(
                "task1",
                article=[make_article("task1", G2)],
                folder=[
                    (G1, None, "m", "A", False),
                    (G2, G1, "m", "B", False),
                    (G3, None, "m", "C", False),
                ],
            ),
            folder=[(G1, None, "m", "Z", False), (G2, G1, "other", "B", False)],
        ),
        [
            (G1, "A", "Z", True, 0),
            (G2, "A > B", "Z > B", False, 1),
            (G3, "C", None, True, 0),
        ],
    ),
    "dependency_critical_path": (
        {
            "work_item": [
                item(f"task{key}", estimated_hours=hours)
                for key, hours in {
                    2: 3,
                    10: 3,
                    3: -1,
                    4: 4,
                    5: 1,
                    6: 9,
                    7: 9,
                    8: 9,
                }.items()
            ],
            "liaison": [
                make_link(f"task{src}", f"task{dst}")
                for src, dst in [
                    (2, 3),
                    (10, 3),
                    (3, 4),
                    (5, 4),
                    (4, 6),
                    (6, 7),
                    (7, 6),
                    (7, 8),
                    (5, 5),
                ]
            ],
        },
        [
            ("task2", 0, 3, None, 7),
            ("task10", 0, 3, None, 7),
            ("task3", 3, 3, "task10", 7),
            ("task4", 3, 7, "task3", 7),
            ("task5", 0, 1, None, 5),
        ],
    ),
    "lost_item_impact": (
        make_migration_tables(
            make_export_tables(
                *(f"task{key}" for key in (2, 10, 3, 4, 5)),
                liaison=[
                    make_link(f"task{src}", f"task{dst}")
                    for src, dst in [(2, 3), (10, 3), (3, 4), (4, 3), (5, 2)]
                ],
            ),
            work_item=[item(f"task{key}") for key in (3, 4, 4, 5)],
        ),
        [("task3", 1, "task10"), ("task4", 2, "task10")],
    ),
    "link_change_causes": (
        make_migration_tables(
            {
                "liaison": [
                    make_link("a", "b"),
                    make_link("c", "d", "Generic"),
                    make_link("e", "f"),
                    make_link("g", "h"),
                ]
            },
            liaison=[
                make_link("b", "a"),
                make_link("c", "d", "generic"),
                *[make_link("g", "h")] * 2,
                make_link("x", "y"),
            ],
        ),
        [
            (*make_link("a", "b"), 1, 0, "reversed"),
            (*make_link("b", "a"), 0, 1, "reversed"),
            (*make_link("c", "d", "Generic"), 1, 0, "type_respelt"),
            (*make_link("c", "d", "generic"), 0, 1, "type_respelt"),
            (*make_link("e", "f"), 1, 0, "lost"),
            (*make_link("g", "h"), 1, 2, "doubled"),
            (*make_link("x", "y"), 0, 1, "new"),
        ],
    ),
    "swapped_columns": (
        make_migration_tables(
            {
                "work_item": [
                    item(id_, planned="p", issues="i") for id_ in ("task1", "task2")
                ]
            },
            work_item=[
                *[item("task1", planned="i", issues="p")] * 2,
                item("task2", planned="i"),
            ],
        ),
        [("task1", "planned", "issues")],
    ),
    "recopy_key_spans": (
        make_migration_tables(
            {"work_item": [item(f"task{key}") for key in (1, 399, 400, 800, 1200)]},
            work_item=[
                item(id_) for id_ in ("task1", "task800", "task1200", "task1200")
            ],
        ),
        [("work_item", 0, 799, 3, 1), ("work_item", 1200, 1599, 1, 2)],
    ),
    "renumbered_item_matches": (
        make_migration_tables(
            {
                "work_item": [
                    item(f"task{key}", estimation_start=NOON, priority=priority)
                    for key, priority in [(1, 1), (2, 2), (3, 3), (4, 4)]
                ]
            },
            work_item=[
                item(
                    f"task{key}",
                    estimation_start=NOON,
                    priority=priority,
                    status=status,
                )
                for key, priority, status in [
                    (11, 1, None),
                    (11, 1, "x"),
                    (11, 9, None),
                    (12, 2, "x"),
                    (12, 3, None),
                ]
            ],
        ),
        [
            ("task1", "task11", True, True),
            ("task2", "task12", False, False),
            ("task3", "task12", True, False),
        ],
    ),
    # The MD5 hashes of "a" and "27" start with 0, so they are sampled; that of "b" does not.
    "sampled_row_check": (
        make_migration_tables(
            {"user_info": [("a", "A"), ("27", None), ("b", "B")]},
            user_info=[("a", "a"), ("27", None)],
        ),
        [
            ("user_info", 2, 1, 0.5, 0.125**0.5),
            *((name, 0, 0, None, None) for name in ("work_item", "article", "folder")),
        ],
    ),
    "stream_monthly_load_progress": (
        make_migration_tables(
            {
                "work_item": [
                    item(f"task{key}", estimation_start=NOON) for key in (1, 2, 3)
                ]
            },
            work_item=[*[item("task1", estimation_start=NOON)] * 2, item("task2")],
        ),
        [("2024-03", 3, 2, 1, 1), ("unknown", 0, 1, 1, 0)],
    ),
    "replication_lag_report": (
        {
            "source_change": make_rename_feed(
                ("u1", 0, "a"),
                ("u1", 1, "a"),
                ("u2", 2, None),
                ("u3", 50, "c"),
                ("u4", 70, "lost"),
            ),
            "target_change": make_rename_feed(
                ("u2", 1, None), ("u1", 2, "a"), ("u2", 2, None), ("u3", 65, "c")
            ),
        },
        [
            (
                "user_info",
                NOON,
                4,
                4,
                MICROSECONDS,
                15 * MICROSECONDS,
                15 * MICROSECONDS,
                2,
            ),
            ("user_info", NOON + 60 * MINUTE, 1, 0, None, None, None, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run on four threads as small queries mostly wait."""

    def run_report(name, data_dir):
        return row_multiset(
            named_queries()[name](spark, write_tables(data_dir, EXAMPLES[name][0]))
        )

    selected_tests = [
        test for test in request.session.items if "reports" in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(reports, name):
    assert reports[name].result() == row_multiset(EXAMPLES[name][1])


def test_column_profiles_match_expected_values(spark, tmp_path):
    source = make_export_tables("task1", work_item=[item("task1", estimated_hours=4)])
    tables = make_migration_tables(
        source, user_info=[("u3", "é🔧"), ("u2", ""), ("u1", None)]
    )
    profiles = row_multiset(
        named_queries()["column_profile_compare"](spark, write_tables(tmp_path, tables))
    )
    assert len(profiles) == 32
    assert profiles.keys() >= {
        ("user_info", "id", "string", "string", 0, 0, 3, 3, 2, 2, True),
        ("user_info", "full_name", "string", "string", 0, 1, 3, 2, 6, 2, False),
        ("work_item", "estimated_hours", "int", "bigint", 0, 0, 1, 1, None, None, True),
        ("article", "oid", "bigint", None, 0, None, 1, None, None, None, False),
        ("liaison", "origin_id", "string", "string", 0, 0, 0, 0, None, None, True),
    }
