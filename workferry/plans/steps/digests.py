"""Reconciliation steps, using digests that a database can recompute in plain SQL."""

from pyspark.sql import DataFrame, SparkSession

from workferry.functions.hashing import portable_row_hash
from workferry.functions.keys import numeric_key, range_start
from workferry.functions.records import row_md5, row_text
from workferry.operators.fingerprints import (
    snapshot_tables,
    table_fingerprint,
    table_row_count,
)
from workferry.operators.ordered_digest import ordered_md5
from workferry.operators.relations import union_per_table
from workferry.plans.reconcile.comparison import (
    build_baseline,
    find_mismatches,
    with_change_status,
    upsert_post_snapshot,
)
from workferry.plans.reconcile.ranges import RANGE_WIDTH
from workferry.sources.scratch import create_output_folder
from workferry.sources.stored import StoredTable
from workferry.sources.tables import read_migrated, read_table, read_tables


def work_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each work item to the text used as input to its row digest."""
    work_item = read_table(spark, data_dir, "work_item")
    return work_item.select("id", row_text(work_item).alias("row_text"))


def link_row_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row digest to each link. Links have no key, so it can serve as a surrogate key."""
    liaison = read_table(spark, data_dir, "liaison")
    return liaison.withColumn("row_md5", row_md5(liaison))


def article_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 of the row MD5s, in key order, for each key range of source articles."""
    article = read_table(spark, data_dir, "article")
    digests_df = article.select(
        numeric_key("id").alias("key"), row_md5(article).alias("digest")
    )
    digests_df = digests_df.withColumn("range_start", range_start("key", RANGE_WIDTH))
    return ordered_md5(digests_df, by=["range_start"], order=["key"])


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of each source table."""
    tables = read_tables(spark, data_dir)
    return union_per_table(tables, lambda name: table_row_count(tables[name]))


def link_table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and order-independent digest of the link table."""
    return table_fingerprint(read_table(spark, data_dir, "liaison"), portable_row_hash)


def source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and digest of each source table."""
    return snapshot_tables(spark, read_tables(spark, data_dir), portable_row_hash)


def stored_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source snapshot as a comparison table and return the stored rows."""
    table = StoredTable(spark, create_output_folder(spark, "baseline"))
    return table.replace(build_baseline(source_snapshot(spark, data_dir)))


def table_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison table after upserting the post-migration snapshot."""
    post_snapshot_df = snapshot_tables(
        spark, read_migrated(spark, data_dir), portable_row_hash
    )
    return upsert_post_snapshot(
        build_baseline(source_snapshot(spark, data_dir)), post_snapshot_df
    )


def differing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a report row for each table whose row count or digest changed."""
    return find_mismatches(table_comparison(spark, data_dir))


def table_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each table in the comparison as new, dropped, same or changed."""
    return with_change_status(table_comparison(spark, data_dir))
