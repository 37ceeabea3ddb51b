"""Approximate queries over a directory of Parquet tables and their migrated ``_post`` copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from workferry.model import ITEM_TABLES, KEYED_TABLES
from workferry.operators.bloom import build_bloom_filter, filter_definitely_absent
from workferry.plans.estimates import sketches
from workferry.plans.estimates.sampling import estimate_corruption_rate
from workferry.sources.scratch import create_output_folder
from workferry.sources.stored import StoredTable
from workferry.sources.tables import (
    read_source_and_migrated_tables,
    read_table,
    read_tables,
)


def approx_distinct_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct counts per column as a post-migration smoke test. Error is well under 5%."""
    return sketches.estimate_distinct_counts(
        spark, *read_source_and_migrated_tables(spark, data_dir)
    )


def approx_text_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record size quantiles per mission, to help choose a row limit that uploads accept."""
    return sketches.estimate_text_size_quantiles(
        read_tables(spark, data_dir, ITEM_TABLES)
    )


def approx_link_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that account for at least 0.1% of all link endpoints."""
    return sketches.find_link_heavy_hitters(read_table(spark, data_dir, "liaison"))


def approx_lost_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost links by checking the source against a persisted Bloom filter of the target.

    Every reported link is lost, but Bloom filter false positives can hide a few lost links.
    """
    pre, post = read_source_and_migrated_tables(spark, data_dir, ["liaison"])
    bloom_table = StoredTable(spark, create_output_folder(spark, "link-summary"))
    lost_links = filter_definitely_absent(
        pre["liaison"], bloom_table.replace(build_bloom_filter(post["liaison"]))
    )
    return lost_links.groupBy(pre["liaison"].columns).agg(
        count("*").alias("pre_copies")
    )


def sampled_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's corruption rate from a deterministic 1-in-16 sample of ids."""
    return estimate_corruption_rate(
        spark, *read_source_and_migrated_tables(spark, data_dir, KEYED_TABLES)
    )
