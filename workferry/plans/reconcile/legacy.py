"""Validate tables against legacy baselines, whose digest is an MD5 of row MD5s in storage order.

Rows are serialized, hashed and concatenated into blocks in the tasks that read them. Only the
final MD5 updates, one per block, are sequential, so there is no limit on table size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from workferry.functions.records import row_md5
from workferry.model import Tables
from workferry.operators.fingerprints import table_row_count
from workferry.operators.ordered_digest import blockwise_md5
from workferry.operators.relations import union_per_table
from workferry.sources.scratch import stage
from workferry.sources.tables import create_local_df, create_table_names_df


def compute_storage_order_digests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return ``table_name, row_count, md5`` per Parquet table, hashed in file and row order."""

    def hash_rows(df: DataFrame) -> DataFrame:
        position_cols = ("_metadata.file_path", "_metadata.row_index")
        return df.select(*position_cols, row_md5(df).alias("digest"))

    if not tables:
        return create_local_df(
            spark, [], "table_name string, row_count long, md5 string"
        )
    row_digests = union_per_table(tables, lambda name: hash_rows(tables[name]))
    table_digests = blockwise_md5(
        row_digests, by=["table_name"], runs=["file_path"], serial="row_index"
    )
    return (
        create_table_names_df(spark, tables)
        .join(table_digests, "table_name", "left")
        .fillna({"row_count": 0})
    )


def check_legacy_baseline(
    spark: SparkSession, tables: Tables, baseline: DataFrame
) -> DataFrame:
    """Return a verdict per table against a baseline of ``table_name, premig_cnt, pre_md5``.

    The legacy digest cannot distinguish changed rows from reordered ones, so both are reported as
    ``content_or_order_differs``.
    """
    counts = union_per_table(tables, lambda name: table_row_count(tables[name]))
    counts_match = col("premig_cnt") == col("row_count")
    comparison = stage(
        baseline.select("table_name", "premig_cnt", "pre_md5").join(
            counts, "table_name", "full"
        ),
        undecided=collect_set(when(counts_match, col("table_name"))),
    )
    tables_to_hash = {
        name: tables[name] for name in sorted(comparison.metrics["undecided"])
    }
    digests = compute_storage_order_digests(spark, tables_to_hash).select(
        "table_name", "md5"
    )
    verdict = (
        when(col("premig_cnt").isNull(), "no_baseline")
        .when(col("row_count").isNull(), "dropped")
        .when(~counts_match, "count_differs")
        .when(col("pre_md5").eqNullSafe(col("md5")), "same")
        .otherwise("content_or_order_differs")
    )
    return comparison.rows.join(digests, "table_name", "left").select(
        "table_name",
        col("premig_cnt").alias("baseline_rows"),
        "row_count",
        col("pre_md5").alias("baseline_md5"),
        col("md5").alias("storage_md5"),
        verdict.alias("verdict"),
    )
