"""Generate a small tracker database in which nearly every row is an edge case.

All names, text values and data corruption are synthetic.
"""

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from workferry.model import (
    ASSIGNMENT,
    ASSOCIATION,
    CHANGE_FEED_SCHEMA,
    DEPENDENCY,
    FEED_TABLES,
    MIGRATED_SCHEMAS,
    MIGRATION_LOG_SCHEMA,
    SCHEMAS,
)

TEXTS = [
    *(None, "", " ", "   ", "\t", "\n", "\r\n", "\r", "\x0b", " "),
    *(
        "plain",
        "Plain",
        " plain ",
        "a,b",
        'say "hi"',
        '""',
        "(x)",
        "{x}",
        "a > b",
        "#2",
        "007",
    ),
    *("NULL", "null", "\\N", "end\\", '\\"', "one\ntwo", "one\r\ntwo", "line \r"),
    *("İstanbul", "straße", "café", "café", "～", "🔧 tool", "é" * 2001, "x" * 4000),
]
USER_NAMES = [
    "nobody",
    "Nobody",
    "nobody ",
    "Ada",
    " ada",
    "Bo, Jr",
    "É",
    "é",
    "～",
    "🔧",
    "",
    " ",
    None,
]
# Includes a nonexistent and an ambiguous local time at the US daylight saving transitions.
TIMESTAMPS = [
    None,
    datetime.datetime(2024, 3, 10, 2, 30),
    datetime.datetime(2024, 11, 3, 1, 30, 0, 500000),
    datetime.datetime(2024, 11, 3, 5, 30),
    datetime.datetime(2024, 3, 5, 0, 7, 9),
    datetime.datetime(2024, 3, 5, 12, 7, 9, 120),
    datetime.datetime(2024, 3, 9, 13, 7, 9),
    datetime.datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime.datetime(1969, 12, 31, 23, 59, 59, 250000),
    datetime.datetime(2199, 12, 31),
]
FLAGS = [False] * 8 + [True, None]
LINK_TYPES = [DEPENDENCY, ASSOCIATION, ASSIGNMENT, "generic", "Generic ", "", None]

# Index of the first of two adjacent columns to swap: link endpoints, or two work item notes.
_SWAPPED_COLUMN_INDEX = {"liaison": 0, "work_item": 9}
_OID = pa.field("oid", pa.int64())
_EDIT = pa.struct([("user_id", pa.string()), ("edited_at", pa.timestamp("us"))])
_FIELD_VALUE = {
    "id": pa.int64(),
    "article_id": pa.string(),
    "field_name": pa.string(),
    "text_value": pa.string(),
    "number_value": pa.decimal128(18, 4),
    "date_value": pa.date32(),
    "flag_value": pa.bool_(),
    "choices": pa.list_(pa.string()),
    "raw_value": pa.binary(),
    "last_edit": _EDIT,
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    schemas = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()}
    schemas |= {
        f"{name}_post": to_arrow_schema(s) for name, s in MIGRATED_SCHEMAS.items()
    }
    schemas["field_value"] = pa.schema(_FIELD_VALUE)
    schemas["migration_log"] = to_arrow_schema(MIGRATION_LOG_SCHEMA)
    schemas |= dict.fromkeys(FEED_TABLES, to_arrow_schema(CHANGE_FEED_SCHEMA))
    for name, schema in schemas.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, schema)
        if name in ("article", "folder", "field_value"):
            table = table.append_column(_OID, pa.array(range(len(table)), pa.int64()))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for the source tables and their corrupted post-migration copies."""
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [f"user{n}" for n in range(len(USER_NAMES) + 4)]
    item_ids = [f"task{key}" for key in rng.sample(range(1500), 700)] + [
        "task007",
        "bugs7",
        "Task7",
    ]
    article_ids = item_ids[8:] + ["docu1", "wiki99999999999"]
    folders = _generate_folders(rng)
    folder_ids = [row[0] for row in folders] + ["assignmentgrp1"] * 150 + ["gone", None]

    def make_work_item(id_: str) -> tuple:
        numbers = [None, 0, -3, 1, 2, 5, 100, 100, 101]
        values = [
            numbers,
            TEXTS,
            TEXTS,
            TIMESTAMPS,
            TIMESTAMPS,
            numbers,
            numbers,
            TIMESTAMPS,
        ]
        return (
            id_,
            *map(choice, values + [TEXTS] * 3 + [numbers, [True, False, None]]),
        )

    def make_field_value(id_: int) -> tuple:
        numbers = [
            None,
            Decimal("-0.5"),
            Decimal(0),
            Decimal("0.0001"),
            Decimal("99999999999999"),
        ]
        lists = [None, [], [None], rng.sample(TEXTS, 3)]
        edits = [None, (None, None), (choice(TEXTS), choice(TIMESTAMPS))]
        dates = [None, datetime.date(1999, 1, 2)]
        binary = [None, b"", b"\x00\xff"]
        values = [
            article_ids + [None],
            TEXTS,
            TEXTS,
            numbers,
            dates,
            FLAGS,
            lists,
            binary,
            edits,
        ]
        return (id_, *map(choice, values))

    tables = {
        "work_item": list(map(make_work_item, item_ids)),
        "article": [
            (
                id_,
                choice(folder_ids),
                choice(user_ids + ["gone", None]),
                choice(TEXTS),
                choice(FLAGS),
            )
            for id_ in article_ids
        ],
        "folder": folders,
        "user_info": list(zip(user_ids, USER_NAMES * 2)),
        "liaison": _generate_links(rng, item_ids, user_ids),
    }
    for name, rows in list(tables.items()):
        tables[f"{name}_post"] = _corrupt_rows(rng, rows, name)
    tables["field_value"] = list(map(make_field_value, range(80)))
    step = ("Step", TIMESTAMPS[1], "1", "2", "step.sql", None)
    tables["migration_log"] = [
        step,
        step,
        (None, *step[1:]),
        ("Datacomparator", *step[1:]),
    ]
    return tables | dict(zip(FEED_TABLES, _generate_change_feeds(rng, tables)))


def _generate_change_feeds(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> tuple[list[tuple], list[tuple]]:
    """Generate a few hours of source and target change events for a few rows, around a DST gap."""
    source, target = [], []
    for _ in range(600):
        table_name = rng.choice(list(SCHEMAS))
        row, other_row = (
            rng.choice(tables[table_name][:12] + tables[table_name][:1] * 9)
            for _ in range(2)
        )
        key = (
            "|".join(map(str, row[:3]))
            if table_name == "liaison"
            else rng.choice([row[0]] * 9 + ["new"])
        )
        values = dict(zip(SCHEMAS[table_name].names, rng.choice([row, other_row])))
        operation = rng.choice(["update"] * 6 + ["insert", "delete", "UPDATE"])
        new_row = None if operation == "delete" or rng.random() < 0.03 else values
        change = rng.choice([table_name] * 30 + ["other"]), key, operation
        source_ts = TIMESTAMPS[1] + datetime.timedelta(
            seconds=20 * rng.randrange(-300, 200)
        )
        source.append((source_ts, *change, new_row))
        for lag_seconds in rng.choice(
            [[0], [0.000001], [20], [100], [-20], [], [40, 900], [4000]]
        ):
            target_ts = source_ts + datetime.timedelta(seconds=lag_seconds)
            if target_ts <= TIMESTAMPS[1] + datetime.timedelta(seconds=4000):
                corrupted_fields = rng.choice([{}] * 9 + [{"title": "damaged"}])
                target.append(
                    (target_ts, *change, new_row and new_row | corrupted_fields)
                )
    return tuple(
        [(7 * i, *change) for i, change in enumerate(feed)] for feed in (source, target)
    )


def _generate_folders(rng: random.Random) -> list[tuple]:
    missions = [
        "m1",
        "m10",
        "m2",
        "m 3+%20é",
        "m_assignmentExport",
        "_ops",
        ".x",
        "a:b",
        None,
    ]
    parents = {
        "root1": None,
        "assignmentgrp1": "root1",
        "AssignmentGrp2": "assignmentgrp1",
    }
    for n in range(3, 45):
        recent_ids = list(parents)[-3:]
        parents[f"assignmentgrp{n}"] = rng.choice(
            recent_ids * 4 + [None, "assignmentgrp999"]
        )
    # Path traversal never follows these cycles: each includes a folder that is not a task group.
    parents |= {
        "docf1": "docf1",
        "docf2": "assignmentgrp50",
        "assignmentgrp50": "docf3",
    }
    parents |= {"docf3": "docf2", "docf4": "docf3", "assignmentgrp51": "docf4"}
    return [
        (
            id_,
            parent,
            "m1" if n == 1 else rng.choice(missions),
            *map(rng.choice, (TEXTS, FLAGS)),
        )
        for n, (id_, parent) in enumerate(parents.items())
    ]


def _generate_links(
    rng: random.Random, item_ids: list[str], user_ids: list[str]
) -> list[tuple]:
    choice = rng.choice
    edge_case_ids = [
        "docu1",
        "gone",
        "a,b",
        "",
        None,
        "～",
        "🔧",
        *user_ids[:2],
        *item_ids[:20],
    ]
    links = [
        (choice(edge_case_ids), choice(edge_case_ids), choice(LINK_TYPES))
        for _ in range(300)
    ]
    links += [(choice(user_ids), choice(item_ids), ASSIGNMENT) for _ in range(700)]
    for link_type, count in ((DEPENDENCY, 900), (ASSOCIATION, 500)):
        for _ in range(count):
            i = rng.randrange(2, len(item_ids) - 4)
            links.append(
                (
                    item_ids[i],
                    item_ids[i + choice([-2, -1, 0, 1, 1, 2, 2, 3, 4])],
                    link_type,
                )
            )
    links += rng.sample(links, 200)
    return [(*link, choice(FLAGS)) for link in links]


def _corrupt_rows(
    rng: random.Random, rows: list[tuple], table_name: str
) -> list[tuple]:
    def corrupt_value(row: tuple) -> tuple:
        if table_name in _SWAPPED_COLUMN_INDEX and rng.random() < 0.2:
            i = _SWAPPED_COLUMN_INDEX[table_name]
            return (*row[:i], row[i + 1], row[i], *row[i + 2 :])
        # Leave folder parents intact: a new task group cycle would correctly fail an export.
        i = rng.randrange(2 if table_name == "folder" else 1, len(row))
        value = row[i]
        replacements = [None, rng.choice(rows)[i]]
        if isinstance(value, str):
            replacements += [
                value.strip(" "),
                value.upper(),
                value[:3],
                value.replace("\n", "\r\n"),
            ]
            replacements.append(value.encode("ascii", "replace").decode())
        elif isinstance(value, datetime.datetime):
            replacements += [
                value.replace(microsecond=0),
                value + datetime.timedelta(hours=5),
            ]
        return (*row[:i], rng.choice(replacements), *row[i + 1 :])

    def replace_id(row: tuple) -> tuple:
        ids = [f"task{rng.randrange(2000, 2100)}"] * 5 + [
            "taskX",
            "",
            "task1\n",
            "task" + "9" * 19,
        ]
        return (rng.choice(ids), *row[1:])

    output_rows = []
    for row in rows:
        variants = [
            [],
            [row, row],
            [corrupt_value(row)],
            [row, corrupt_value(row)],
            [corrupt_value(row), corrupt_value(row)],
        ]
        variants += [
            [replace_id(row)],
            [replace_id(corrupt_value(row)), replace_id(row)],
        ]
        output_rows += rng.choice(variants) if rng.random() < 0.3 else [row]
    rng.shuffle(output_rows)
    return output_rows
