"""Table schemas and domain constants for the work-tracking database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

# Link types: predecessor to successor, user to item, and undirected.
DEPENDENCY = "assignmentDependency"
ASSIGNMENT = "assignmentAssignment"
ASSOCIATION = "Generic"

# Id prefix of the folders that group tasks.
TASK_GROUP_PREFIX = "assignmentgrp"
# Full name of the placeholder accounts that represent "unassigned".
PLACEHOLDER_NAME = "nobody"
# The legacy database's hidden row id, which is not part of the row's data.
ROW_ID = "oid"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG, _TIME = BooleanType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_work_item_schema(hours: DataType) -> StructType:
    return _build_schema(
        id=_TEXT,
        priority=_INT,
        description=_TEXT,
        status=_TEXT,
        start_date=_TIME,
        end_date=_TIME,
        percent_complete=_INT,
        estimated_hours=hours,
        estimation_start=_TIME,
        planned=_TEXT,
        accomplishments=_TEXT,
        issues=_TEXT,
        required_hours=hours,
        include_weekends=_FLAG,
    )


SCHEMAS = {
    "work_item": _build_work_item_schema(hours=_INT),
    "article": _build_schema(
        id=_TEXT, folder_id=_TEXT, created_by_id=_TEXT, title=_TEXT, is_deleted=_FLAG
    ),
    "folder": _build_schema(
        id=_TEXT,
        parent_folder_id=_TEXT,
        mission_id=_TEXT,
        title=_TEXT,
        is_deleted=_FLAG,
    ),
    "user_info": _build_schema(id=_TEXT, full_name=_TEXT),
    "liaison": _build_schema(
        origin_id=_TEXT, target_id=_TEXT, liaison_type_name=_TEXT, is_deleted=_FLAG
    ),
}

# The target database stores hours as 64-bit integers.
MIGRATED_SCHEMAS = SCHEMAS | {"work_item": _build_work_item_schema(hours=_LONG)}

MIGRATION_LOG_SCHEMA = _build_schema(
    id=_TEXT,
    logged_at=_TIME,
    from_version=_TEXT,
    to_version=_TEXT,
    script_name=_TEXT,
    note=_TEXT,
)

# Each change record populates only the ``new_row`` fields that belong to its table.
CHANGE_FEED_SCHEMA = _build_schema(
    change_id=_LONG,
    committed_at=_TIME,
    table_name=_TEXT,
    row_key=_TEXT,
    operation=_TEXT,
    new_row=_build_schema(
        **{f.name: f.dataType for s in SCHEMAS.values() for f in s if f.name != "id"}
    ),
)
FEED_TABLES = ("source_change", "target_change")

TRACKER_TABLES = tuple(SCHEMAS)
# Tables with an ``id`` key.
KEYED_TABLES = ("work_item", "article", "folder", "user_info")
# Tables whose id is four letters followed by a number.
NUMBERED_TABLES = ("work_item", "article")
# Tables with potential hot keys: a large share of all items may reference a single row.
LOOKUP_TABLES = ("folder", "user_info")
# Tables that map a work item to its mission.
ITEM_TABLES = ("work_item", "article", "folder")
