"""Dry-run audits that report what an export would write, exclude or leave ambiguous."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from workferry.functions.columns import zero_if_null
from workferry.functions.flags import parse_flag
from workferry.functions.keys import numeric_key
from workferry.functions.text import ascii_lower
from workferry.model import ASSIGNMENT, ASSOCIATION, DEPENDENCY, Tables
from workferry.operators.chunking import (
    DEFAULT_MAX_ROWS,
    validate_max_rows,
    plan_chunks,
    compute_group_key_stats,
    is_split,
    with_file_name,
)
from workferry.operators.links import (
    LINK_LISTS,
    format_link_lists,
    collect_link_arrays,
    build_link_list_entries,
    filter_live_links,
)
from workferry.operators.relations import (
    join_rollups,
    flag_known_ids,
    filter_live_rows,
    union_all,
    filter_known_ids,
)
from workferry.plans.export.rows import (
    build_article_context,
    get_exported_ids,
    format_items,
)
from workferry.plans.items import (
    get_assignees,
    get_live_mission_items,
    get_live_items,
    compute_mission_stats,
    with_mission,
)
from workferry.sources.scratch import materialize

MAX_TEXT_FIELD_BYTES = 4000
FREE_TEXT_COLUMNS = (
    "title",
    "description",
    "planned",
    "accomplishments",
    "issues",
    "folder_hierarchy",
)


def compute_mission_sizes(
    tables: Tables, max_rows: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """Return item counts and export row counts per mission.

    Items with an unknown creator produce no rows. Items with several assignees produce one row
    per assignee.
    """
    assignee_counts = (
        get_assignees(tables["liaison"], tables["user_info"]).groupBy("id").count()
    )
    articles = with_mission(filter_live_rows(tables["article"]), tables["folder"])
    articles = flag_known_ids(
        articles, "created_by_id", tables["user_info"], "has_creator"
    )
    items = filter_known_ids(articles, "id", tables["work_item"]).join(
        assignee_counts, "id", "left"
    )
    rows_per_item = when(col("has_creator"), coalesce("count", lit(1))).otherwise(0)
    return compute_group_key_stats(
        items,
        "mission_id",
        numeric_key("id"),
        count_if(~col("has_creator")).alias("unknown_creator_items"),
        F.sum(rows_per_item).alias("export_rows"),
    ).withColumn("is_split", is_split(max_rows))


def build_file_plans(tables: Tables, row_limits: Sequence[int]) -> DataFrame:
    """Return the files that each row limit would produce, with the item count per file."""
    items = materialize(
        get_live_mission_items(tables).select(
            "mission_id", numeric_key("id").alias("key")
        )
    )
    stats = materialize(compute_group_key_stats(items, "mission_id", "key"))

    def plan_files(max_rows: int) -> DataFrame:
        validate_max_rows(max_rows)
        items_with_file = with_file_name(items, stats, "mission_id", "key", max_rows)
        counts = items_with_file.groupBy("file_name").agg(
            count("*").alias("item_count")
        )
        files = plan_chunks(stats, "mission_id", max_rows)
        return files.join(counts, "file_name", "left").select(
            lit(max_rows).alias("max_rows"), *files.columns, *zero_if_null("item_count")
        )

    return union_all(map(plan_files, row_limits))


def build_all_link_lists(work_item: DataFrame, liaison: DataFrame) -> DataFrame:
    """Return the three link lists and their ``entry_count`` for every work item, exported or not."""
    link_arrays = collect_link_arrays(liaison, work_item)
    link_lists = format_link_lists(
        link_arrays.withColumn("entry_count", sum(map(size, LINK_LISTS)))
    )
    return join_rollups(work_item.select("id"), "id", link_lists).select(
        col("id").alias("assignment_id"), *LINK_LISTS, *zero_if_null("entry_count")
    )


def find_excluded_items(tables: Tables) -> DataFrame:
    """Return items excluded from the export, with the first matching reason and live link count."""
    articles = tables["article"].select(
        "id", "folder_id", "created_by_id", parse_flag("is_deleted").alias("is_deleted")
    )
    articles = flag_known_ids(
        articles, "folder_id", tables["folder"], "has_folder", "mission_id"
    )
    articles = flag_known_ids(
        articles, "created_by_id", tables["user_info"], "has_creator"
    )
    reason = (
        when(col("has_folder").isNull(), "no_article")
        .when(col("is_deleted"), "deleted")
        .when(col("is_deleted").isNull(), "unknown_flag")
        .when(~col("has_folder"), "no_folder")
        .when(col("mission_id").isNull(), "no_mission")
        .when(~col("has_creator"), "no_creator")
    )
    endpoint_id = explode(array_distinct(array("origin_id", "target_id"))).alias("id")
    links_by_id = filter_live_rows(tables["liaison"]).select(endpoint_id).groupBy("id")
    return (
        join_rollups(tables["work_item"].select("id"), "id", articles)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .join(links_by_id.agg(count("*").alias("live_links")), "id", "left")
        .select(
            col("id").alias("assignment_id"),
            "reason",
            "mission_id",
            *zero_if_null("live_links"),
        )
    )


def recover_exported_links(tables: Tables) -> DataFrame:
    """Return the links an import would parse from the exported lists, flagging restorable ones.

    Splitting each entry on commas is equivalent to splitting the full list, so no list is built.
    """
    exported_ids = materialize(get_exported_ids(tables).select("id"))
    entries = (
        filter_known_ids(build_link_list_entries(tables["liaison"]), "id", exported_ids)
        .unpivot("id", list(LINK_LISTS), "list", "entries")
        .select("id", "list", explode(split("entries", ",")).alias("far"))
    )
    endpoints = (
        when(col("list") == "successors", array("id", "far"))
        .when(col("list") == "predecessors", array("far", "id"))
        .otherwise(sort_array(array("id", "far")))
    )
    link_type = when(col("list") == "associations", ASSOCIATION).otherwise(DEPENDENCY)
    return (
        flag_known_ids(entries, "far", exported_ids, "far_is_exported")
        .withColumns(
            {
                "link_type": link_type,
                "origin_id": endpoints[0],
                "target_id": endpoints[1],
            }
        )
        .groupBy("link_type", "origin_id", "target_id")
        .agg(
            count("*").alias("mentions"),
            bool_and("far_is_exported").alias("restorable"),
        )
    )


def find_cross_file_dependencies(
    tables: Tables, max_rows: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """Return exported items' dependencies whose other endpoint is in another file or not exported."""
    validate_max_rows(max_rows)
    stats = materialize(compute_mission_stats(tables))
    key = numeric_key("id")
    items = materialize(
        with_file_name(get_exported_ids(tables), stats, "mission_id", key, max_rows)
    )
    edges = (
        filter_live_links(tables["liaison"], DEPENDENCY)
        .groupBy("origin_id", "target_id")
        .agg(count("*").alias("link_rows"))
    )
    for endpoint in ("origin", "target"):
        renames = {
            "id": f"{endpoint}_id",
            "mission_id": f"{endpoint}_mission",
            "file_name": f"{endpoint}_file",
        }
        edges = edges.join(items.withColumnsRenamed(renames), f"{endpoint}_id", "left")
    origin_file = col("origin_file")
    target_file = col("target_file")
    kind = (
        when(origin_file.isNull() | target_file.isNull(), "not_exported")
        .when(col("origin_mission") != col("target_mission"), "other_mission")
        .otherwise("other_file")
    )
    return edges.filter(~origin_file.eqNullSafe(target_file)).select(
        "origin_id",
        "target_id",
        origin_file,
        target_file,
        kind.alias("kind"),
        "link_rows",
    )


def find_oversized_fields(
    tables: Tables, max_bytes: int = MAX_TEXT_FIELD_BYTES
) -> DataFrame:
    """Return exported text and list fields over ``max_bytes`` in UTF-8, one row per item and column.

    A list's length is the sum of its entry lengths and delimiters, so the list is never built.
    """

    def build_length_struct(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            octet_length(name).cast("long").alias("byte_length"),
            length(name).cast("long").alias("char_length"),
        )

    def explode_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.select("*", inline(array(*map(build_length_struct, columns)))).dropna(
            subset="byte_length"
        )

    is_oversized = col("byte_length") > max_bytes
    length_columns = ("byte_length", "char_length")
    items = format_items(tables["work_item"].join(build_article_context(tables), "id"))
    oversized_lists = (
        explode_lengths(build_link_list_entries(tables["liaison"]), LINK_LISTS)
        .groupBy("id", "column_name")
        .agg(*((F.sum(name) + count("*") - 1).alias(name) for name in length_columns))
        .filter(is_oversized)
        .join(get_exported_ids(tables), "id")
    )
    return union_all(
        df.select(
            col("id").alias("assignment_id"),
            "column_name",
            "mission_id",
            *length_columns,
        )
        for df in (
            explode_lengths(items, FREE_TEXT_COLUMNS).filter(is_oversized),
            oversized_lists,
        )
    )


def find_duplicate_user_names(tables: Tables) -> DataFrame:
    """Return users with duplicate names, along with their created and assigned item counts.

    Names are compared ignoring ASCII case and leading or trailing spaces.
    """
    users = tables["user_info"].select(
        col("id").alias("user_id"), ascii_lower(trim("full_name")).alias("name_key")
    )
    users = users.filter(col("name_key") != "")
    duplicate_names = (
        users.groupBy("name_key")
        .agg(count("*").alias("namesakes"))
        .filter("namesakes > 1")
    )
    items = get_live_items(tables).select("id", "created_by_id")
    assignments = (
        filter_live_links(tables["liaison"], ASSIGNMENT)
        .select("origin_id", "target_id")
        .distinct()
    )

    def count_per_user(df: DataFrame, user_column: str, count_column: str) -> DataFrame:
        return df.groupBy(col(user_column).alias("user_id")).agg(
            count("*").alias(count_column)
        )

    return join_rollups(
        users.join(materialize(duplicate_names), "name_key"),
        "user_id",
        count_per_user(items, "created_by_id", "created_items"),
        count_per_user(
            filter_known_ids(assignments, "target_id", items),
            "origin_id",
            "assigned_items",
        ),
    ).select(
        "user_id",
        "name_key",
        "namesakes",
        *zero_if_null("created_items", "assigned_items"),
    )
