"""Steps that turn tracker tables into export rows: filters, formatting, joins, lists and paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workferry.functions.dates import format_date, format_timestamp
from workferry.functions.flags import flag_label
from workferry.functions.keys import numeric_key
from workferry.functions.text import default_if_blank, sentinel_to_null
from workferry.model import (
    ASSIGNMENT,
    ASSOCIATION,
    DEPENDENCY,
    ITEM_TABLES,
    NUMBERED_TABLES,
    PLACEHOLDER_NAME,
    TASK_GROUP_PREFIX,
)
from workferry.operators import relations
from workferry.operators.hierarchy import build_ancestor_closure, build_hierarchy_paths
from workferry.operators.links import (
    build_link_lists,
    filter_live_links,
    symmetrize_edges,
)
from workferry.plans.export.layouts import project_layout
from workferry.plans.export.rows import (
    FIVE_DAY_CALENDAR,
    SEVEN_DAY_CALENDAR,
    build_export_rows,
)
from workferry.plans.folders.paths import get_live_folder_nodes, build_folder_closure
from workferry.plans.items import (
    get_assignees,
    get_live_items,
    get_items_with_mission,
    with_creator,
)
from workferry.sources.tables import read_table, read_tables


def all_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw work item table."""
    return read_table(spark, data_dir, "work_item")


def live_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles whose ``is_deleted`` flag is false, excluding nulls."""
    return relations.filter_live_rows(read_table(spark, data_dir, "article"))


def live_dependency_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live dependency links used to build the successor and predecessor lists."""
    liaison = read_table(spark, data_dir, "liaison")
    return relations.filter_equals(
        liaison, liaison_type_name=DEPENDENCY, is_deleted=False
    )


def task_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task group folders, which can be traversed when building a folder path."""
    return relations.filter_prefix(
        read_table(spark, data_dir, "folder"), "id", TASK_GROUP_PREFIX
    )


def articles_in_item_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that a copy of the full work item key range would include."""
    tables = read_tables(spark, data_dir, NUMBERED_TABLES)
    key = numeric_key("id")
    min_key, max_key = tables["work_item"].agg(F.min(key), F.max(key)).first()
    return relations.filter_key_range(tables["article"], "id", min_key, max_key)


def links_of_other_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links excluded from the export by their type name."""
    liaison = read_table(spark, data_dir, "liaison")
    exported_types = [DEPENDENCY, ASSIGNMENT, ASSOCIATION]
    return relations.filter_not_in(liaison, "liaison_type_name", exported_types)


def item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric key of each work item. A malformed id fails the job."""
    return all_work_items(spark, data_dir).select("id", numeric_key("id").alias("key"))


def item_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live item's description, falling back to its title when blank."""
    items_df = get_live_items(read_tables(spark, data_dir, NUMBERED_TABLES))
    return items_df.select(
        "id", default_if_blank("description", "title").alias("description")
    )


def item_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item's ``include_weekends`` flag to the importer's calendar name."""
    calendar = flag_label("include_weekends", SEVEN_DAY_CALENDAR, FIVE_DAY_CALENDAR)
    return all_work_items(spark, data_dir).select("id", calendar.alias("calendar"))


def item_schedule_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each item's start and end dates for the importer."""
    date_cols = (format_date(name).alias(name) for name in ("start_date", "end_date"))
    return all_work_items(spark, data_dir).select("id", *date_cols)


def item_creation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's creation time in the importer's 12-hour format and in 24-hour format."""
    return all_work_items(spark, data_dir).select(
        "id",
        format_timestamp("estimation_start").alias("created_12h"),
        format_timestamp("estimation_start", hour24=True).alias("created_24h"),
    )


def assignable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's assignee name, or null for the placeholder user."""
    assignee_name = sentinel_to_null("full_name", PLACEHOLDER_NAME)
    return read_table(spark, data_dir, "user_info").select(
        "id", assignee_name.alias("assigned_to")
    )


def item_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, folder and mission of each work item that has them, even if deleted."""
    items_df = get_items_with_mission(**read_tables(spark, data_dir, ITEM_TABLES))
    return items_df.select("id", "title", "folder_id", "mission_id", "is_deleted")


def article_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each article's creator name, dropping articles with no matching user."""
    tables = read_tables(spark, data_dir, ["article", "user_info"])
    return with_creator(**tables).select("id", "created_by")


def item_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per work item and live assignment, or a single row for an unassigned item."""
    tables = read_tables(spark, data_dir, ["work_item", "liaison", "user_info"])
    assignees_df = get_assignees(tables["liaison"], tables["user_info"])
    return tables["work_item"].select("id").join(assignees_df, "id", "left")


def bidirectional_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live association in both directions."""
    links_df = filter_live_links(read_table(spark, data_dir, "liaison"), ASSOCIATION)
    return symmetrize_edges(links_df.select("origin_id", "target_id"))


def successor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the successors of each work item that has any."""
    return _build_link_list(spark, data_dir, "successors")


def predecessor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the predecessors of each work item that has any."""
    return _build_link_list(spark, data_dir, "predecessors")


def association_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the associations of each work item that has any."""
    return _build_link_list(spark, data_dir, "associations")


def live_items_with_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live item's title with its successor, predecessor and association lists."""
    tables = read_tables(spark, data_dir, [*NUMBERED_TABLES, "liaison"])
    link_lists = build_link_lists(tables["liaison"], tables["work_item"])
    return relations.join_rollups(
        get_live_items(tables).select("id", "title"), "id", link_lists
    )


def item_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per live item and folder in its path. The item's own folder is level 0."""
    tables = read_tables(spark, data_dir, ITEM_TABLES)
    ancestors_df = get_live_items(tables).join(
        build_folder_closure(tables["folder"]), "folder_id"
    )
    return ancestors_df.select("id", "level", "ancestor_id")


def paths_from_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each live folder's path from the closure table."""
    nodes_df = get_live_folder_nodes(read_table(spark, data_dir, "folder"))
    return build_hierarchy_paths(build_ancestor_closure(nodes_df, "title"), "title")


def folders_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folders that contain a live item, plus their ancestors, deduplicated."""
    tables = read_tables(spark, data_dir, ITEM_TABLES)
    item_folders_df = get_live_items(tables).select("folder_id").dropna().distinct()
    ancestors_df = build_folder_closure(tables["folder"]).join(
        item_folders_df, "folder_id", "left_semi"
    )
    return relations.union_all(
        [item_folders_df, ancestors_df.select("ancestor_id").toDF("folder_id")],
        distinct=True,
    )


def export_with_import_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows in the standard layout, with import headers as column names."""
    return project_layout(build_export_rows(read_tables(spark, data_dir)))


def export_in_oracle_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows in the Oracle column order, with import headers as column names."""
    return project_layout(build_export_rows(read_tables(spark, data_dir)), "oracle")


def _build_link_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tables = read_tables(spark, data_dir, ["liaison", "work_item"])
    return build_link_lists(tables["liaison"], tables["work_item"], [name])
