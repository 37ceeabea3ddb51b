"""Archive soft-deleted rows and their dependents without orphaning the remaining rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from workferry.concurrency import map_concurrently
from workferry.functions.flags import is_set
from workferry.model import Tables
from workferry.operators.fingerprints import verify_same_rows
from workferry.operators.hierarchy import compute_subtree_sums
from workferry.operators.relations import flag_known_ids
from workferry.plans.folders.tree import to_tree_nodes
from workferry.sources.paths import Location
from workferry.sources.quarantine import write_split
from workferry.sources.tables import create_local_df, table_path

PURGED_TABLES = ("work_item", "article", "folder", "liaison", "field_value")

_ARCHIVE_FLAG = "_gone"
_REPORT_SCHEMA = (
    "table_name string, source_rows long, kept_rows long, archived_rows long"
)


def purge_tables(
    tables: Tables, kept_dir: Location, archive_dir: Location
) -> DataFrame:
    """Split each table into kept and archived rows, verifying that their union equals the source.

    A null ``is_deleted`` counts as not deleted, and null or unknown ids never cause a row to be
    archived. Returns the row counts per table.
    """
    article = tables["article"]
    spark = article.sparkSession
    deleted_articles = article.filter(is_set("is_deleted"))
    flag_builders: dict[str, Callable[[], DataFrame]] = {
        "work_item": lambda: flag_known_ids(
            tables["work_item"], "id", deleted_articles, _ARCHIVE_FLAG
        ),
        "article": lambda: article.withColumn(_ARCHIVE_FLAG, is_set("is_deleted")),
        "folder": lambda: _flag_folders_to_archive(tables["folder"], article),
        "liaison": lambda: _flag_links_to_archive(tables["liaison"], deleted_articles),
        "field_value": lambda: flag_known_ids(
            tables["field_value"], "article_id", deleted_articles, _ARCHIVE_FLAG
        ),
    }

    def split_table(name: str) -> tuple[str, int, int, int]:
        source_df = tables[name]
        outputs = write_split(
            flag_builders[name](),
            ~col(_ARCHIVE_FLAG),
            table_path(kept_dir, name),
            table_path(archive_dir, name),
            source_df.columns,
            check=lambda kept_df, archived_df: verify_same_rows(
                source_df, kept_df.union(archived_df), name
            ),
        )
        kept_count, archived_count = (df.count() for df in outputs)
        return name, kept_count + archived_count, kept_count, archived_count

    return create_local_df(
        spark, map_concurrently(spark, split_table, PURGED_TABLES), _REPORT_SCHEMA
    )


def _flag_links_to_archive(
    liaison: DataFrame, deleted_articles: DataFrame
) -> DataFrame:
    links = flag_known_ids(liaison, "origin_id", deleted_articles, "_origin_gone")
    links = flag_known_ids(links, "target_id", deleted_articles, "_target_gone")
    should_archive = is_set("is_deleted") | col("_origin_gone") | col("_target_gone")
    return links.withColumn(_ARCHIVE_FLAG, should_archive)


def _flag_folders_to_archive(folder: DataFrame, article: DataFrame) -> DataFrame:
    """Flag folders whose subtree, including the folder itself, has no active folder or article."""
    is_active = ~is_set("is_deleted")
    used_folder_ids = (
        folder.filter(is_active)
        .select("id")
        .union(article.filter(is_active).select("folder_id"))
    )
    subtree_usage = compute_subtree_sums(
        to_tree_nodes(folder),
        used_folder_ids.distinct().withColumn("uses", lit(1)),
        ["uses"],
    )
    return flag_known_ids(folder, "id", subtree_usage.filter("uses = 0"), _ARCHIVE_FLAG)
