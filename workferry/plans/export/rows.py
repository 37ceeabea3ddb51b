"""Denormalize work items, their users, links and folder paths into the import columns."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from workferry.concurrency import run_concurrently
from workferry.functions.dates import format_date, format_timestamp
from workferry.functions.flags import flag_label
from workferry.functions.keys import numeric_key
from workferry.functions.text import default_if_blank, sentinel_to_null
from workferry.model import ASSIGNMENT, PLACEHOLDER_NAME, Tables
from workferry.operators.hubs import find_hot_keys
from workferry.operators.links import build_link_lists, filter_live_links
from workferry.operators.relations import (
    join_rollups,
    distinct_ids,
    filter_live_rows,
    anti_join_by_id,
    filter_known_ids,
)
from workferry.plans.export.layouts import IMPORT_COLUMNS, FileFormat
from workferry.plans.folders.paths import with_paths
from workferry.plans.items import get_assignees, with_creator, with_mission
from workferry.sources.scratch import materialize

EXPORT_COLUMNS = ("mission_id", *IMPORT_COLUMNS)

# Calendar labels expected by the importer.
SEVEN_DAY_CALENDAR = "7 Day(Include weekends)"
FIVE_DAY_CALENDAR = "5 Day"


class ExpandedRows(NamedTuple):
    """One row per item and assignment, plus a hot key flag.

    ``has_hub`` is true if any item has too many rows for a single Spark task.
    """

    rows: DataFrame
    has_hub: bool


def get_exported_ids(tables: Tables) -> DataFrame:
    """Return ``id, mission_id`` of the exported items without building their full rows."""
    articles = with_mission(filter_live_rows(tables["article"]), tables["folder"])
    articles = filter_known_ids(articles, "created_by_id", tables["user_info"])
    return filter_known_ids(articles, "id", tables["work_item"]).select(
        "id", "mission_id"
    )


def build_article_context(tables: Tables) -> DataFrame:
    """Return the mission, title, creator and folder path of each exportable article."""
    articles = with_mission(
        filter_live_rows(tables["article"]), with_paths(tables["folder"]), "path"
    )
    return with_creator(articles, tables["user_info"]).select(
        "id", "mission_id", "title", "created_by", col("path").alias("folder_hierarchy")
    )


def build_item_context(tables: Tables, owners: DataFrame) -> DataFrame:
    """Return each exportable article's columns from related tables, excluding assignees.

    Link lists are built only for the ids in ``owners``.
    """
    articles, link_lists = run_concurrently(
        owners.sparkSession,
        lambda: build_article_context(tables),
        lambda: build_link_lists(tables["liaison"], owners),
    )
    return join_rollups(articles, "id", link_lists)


def get_assignee_names(tables: Tables) -> DataFrame:
    """Return ``id, assigned_to`` per assignment, with a null name for the placeholder user."""
    assigned_to = sentinel_to_null("full_name", PLACEHOLDER_NAME).alias("assigned_to")
    return get_assignees(tables["liaison"], tables["user_info"]).select(
        "id", assigned_to
    )


def format_items(items: DataFrame, hour24: bool = False) -> DataFrame:
    """Format work items, already joined with their context, as the importer expects."""
    return items.withColumns(
        {
            "assignment_id": col("id"),
            "description": default_if_blank("description", "title"),
            "start_date": format_date("start_date"),
            "end_date": format_date("end_date"),
            "created_date": format_timestamp("estimation_start", hour24),
            "actual_hours": col("required_hours"),
            "calendar": flag_label(
                "include_weekends", SEVEN_DAY_CALENDAR, FIVE_DAY_CALENDAR
            ),
        }
    )


def build_exported_items(tables: Tables, hour24: bool = False) -> DataFrame:
    """Return one row per exported item, with its raw and export columns except ``assigned_to``."""
    work_item = tables["work_item"]
    return format_items(
        work_item.join(build_item_context(tables, work_item), "id"), hour24
    )


def build_export_rows(tables: Tables, hour24: bool = False) -> DataFrame:
    """Return the export columns, with one row per assignment or unassigned item."""
    return expand_by_assignee(
        tables, lambda: build_exported_items(tables, hour24)
    ).rows.select(*EXPORT_COLUMNS)


def build_export_records(
    tables: Tables, file_format: FileFormat, hour24: bool = False
) -> ExpandedRows:
    """Encode each export row as a ``line``, alongside its partition and sort keys."""
    rows, has_hot_key = expand_by_assignee(
        tables, lambda: build_exported_items(tables, hour24)
    )
    records = rows.select(*record_keys(file_format), file_format.record().alias("line"))
    return ExpandedRows(records, has_hot_key)


def record_keys(file_format: FileFormat) -> list[Column]:
    """Return the partition and sort keys that determine an export row's file and position."""
    # If the dialect writes empty strings as null, sort them as null too.
    preserves_empty_strings = bool(file_format.dialect.empty_text)
    assignee = (
        col("assigned_to")
        if preserves_empty_strings
        else sentinel_to_null("assigned_to", "")
    )
    return [
        col("mission_id"),
        col("estimation_start"),
        numeric_key("id").alias("key"),
        col("id").alias("label"),
        assignee.alias("assigned_to"),
    ]


def record_order() -> list[Column]:
    """Return the in-file sort order for :func:`build_export_records`. Ties are identical rows."""
    return [
        asc_nulls_last(name)
        for name in ("estimation_start", "key", "label", "assigned_to")
    ]


def expand_by_assignee(
    tables: Tables, build_items: Callable[[], DataFrame]
) -> ExpandedRows:
    """Join ``assigned_to`` onto the items, giving one row per assignment or unassigned item."""
    assignees = get_assignee_names(tables)
    items, hot_keys = run_concurrently(
        assignees.sparkSession,
        build_items,
        lambda: find_hot_keys(
            filter_live_links(tables["liaison"], ASSIGNMENT), ["target_id"]
        ),
    )
    if hot_keys is None:
        return ExpandedRows(items.join(assignees, "id", "left"), has_hub=False)
    # AQE can split a skewed partition on the right side of an inner join, but not of a left join.
    items = materialize(items)
    unassigned = anti_join_by_id(items, distinct_ids(assignees))
    rows = items.join(assignees, "id").unionByName(unassigned, allowMissingColumns=True)
    return ExpandedRows(rows, has_hub=True)
