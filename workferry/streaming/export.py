"""Streaming export jobs: export rows, mission sizes, link lists and the item-article join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workferry.model import Tables
from workferry.operators.chunking import DEFAULT_MAX_ROWS, validate_max_rows, file_count
from workferry.operators.hubs import select_hot_keys
from workferry.operators.links import format_link_lists, build_link_list_entries
from workferry.operators.lists import collect_sorted_arrays
from workferry.operators.relations import (
    filter_live_rows,
    anti_join_by_id,
    filter_known_ids,
)
from workferry.plans.export.rows import (
    EXPORT_COLUMNS,
    get_assignee_names,
    build_export_rows,
    format_items,
    build_item_context,
)
from workferry.plans.items import compute_mission_stats
from workferry.sources.paths import Location
from workferry.sources.stored import StoredTable
from workferry.sources.tables import create_local_df
from workferry.streaming.distinct import deduplicate_stream
from workferry.streaming.jobs import (
    StreamJob,
    create_append_job,
    get_result_table,
    create_update_job,
)


def export_items(work_items: DataFrame, tables: Tables, job_dir: Location) -> StreamJob:
    """Append export rows for a stream of work items. The other four ``tables`` are static.

    Paths, users and link lists are precomputed and stored, so each micro-batch needs one join on
    id. Articles that are hot keys are resolved only if they arrive as work items, as most never do.
    """
    spark = work_items.sparkSession
    hot_keys_table, context_table = (
        StoredTable(spark, f"{job_dir}/{name}") for name in ("hubs", "context")
    )
    if not context_table.exists():
        assignee_names = get_assignee_names(tables)
        linked_ids = (
            build_link_list_entries(tables["liaison"])
            .select("id")
            .union(assignee_names.select("id"))
        )
        hot_ids = hot_keys_table.replace(select_hot_keys(linked_ids, ["id"]))
        articles = anti_join_by_id(filter_live_rows(tables["article"]), hot_ids)
        context_df = build_item_context(
            {**tables, "article": articles}, owners=articles
        )
        context_table.replace(
            context_df.join(anti_join_by_id(assignee_names, hot_ids), "id", "left")
        )
    result_table = get_result_table(spark, job_dir)

    def enrich_and_format(items_df: DataFrame) -> DataFrame:
        return format_items(items_df.join(context_table.read(), "id")).select(
            *EXPORT_COLUMNS
        )

    def process_batch(batch_df: DataFrame) -> None:
        export_df = enrich_and_format(batch_df)
        hot_items_df = filter_known_ids(batch_df, "id", hot_keys_table.read())
        if not hot_items_df.isEmpty():
            export_df = export_df.unionByName(
                build_export_rows({**tables, "work_item": hot_items_df})
            )
        result_table.append(export_df)

    empty_df = enrich_and_format(create_local_df(spark, [], work_items.schema))
    return create_update_job(work_items, job_dir, result_table, empty_df, process_batch)


def track_mission_sizes(
    articles: DataFrame,
    tables: Tables,
    job_dir: Location,
    max_rows: int = DEFAULT_MAX_ROWS,
) -> StreamJob:
    """Track item count, key range and file count per mission. ``work_item`` and ``folder`` are static."""
    validate_max_rows(max_rows)
    spark = articles.sparkSession

    def merge_stats(stats_df: DataFrame) -> DataFrame:
        return stats_df.groupBy("mission_id").agg(
            F.sum("item_count").alias("item_count"),
            F.min("min_key").alias("min_key"),
            F.max("max_key").alias("max_key"),
        )

    result_table = get_result_table(spark, job_dir, merge_stats)

    def process_batch(batch_df: DataFrame) -> None:
        result_table.merge(compute_mission_stats({**tables, "article": batch_df}))

    def add_file_count(stats_df: DataFrame) -> DataFrame:
        return stats_df.withColumn("file_count", file_count(max_rows))

    schema = "mission_id string, item_count long, min_key long, max_key long"
    empty_df = create_local_df(spark, [], schema)
    return create_update_job(
        articles, job_dir, result_table, empty_df, process_batch, add_file_count
    )


def maintain_link_lists(
    links: DataFrame, work_item: DataFrame, job_dir: Location
) -> StreamJob:
    """Incrementally maintain the three link lists of each work item.

    Lists are stored as one row per entry, so a micro-batch writes only its own links and never
    rewrites a hot key's existing entries. Entries are sorted and concatenated on read, with hot
    keys spread across multiple tasks.
    """
    spark = links.sparkSession
    entries_df = build_link_list_entries(links)
    result_table = get_result_table(spark, job_dir, fold=lambda df: df)

    def format_lists(stored_df: DataFrame) -> DataFrame:
        arrays_df = collect_sorted_arrays(stored_df, ["id"], wanted=work_item)
        return format_link_lists(arrays_df).withColumnRenamed("id", "assignment_id")

    empty_df = create_local_df(spark, [], entries_df.schema)
    return create_update_job(
        entries_df,
        job_dir,
        result_table,
        empty_df,
        lambda df: result_table.merge(df),
        format_lists,
    )


def join_items_with_articles(
    work_items: DataFrame, articles: DataFrame, job_dir: Location
) -> StreamJob:
    """Join work items to non-deleted articles, appending each distinct pair once both have arrived.

    Both streams are projected and deduplicated first, so the join state holds only the required
    columns of each distinct version.
    """
    items_df = deduplicate_stream(work_items.select("id", "status", "estimation_start"))
    articles_df = deduplicate_stream(
        filter_live_rows(articles).select("id", "folder_id", "title")
    )
    return create_append_job(items_df.join(articles_df, "id"), job_dir)
