"""The comparison table: each table's row count and digest before and after a migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from workferry.operators.compare import upsert
from workferry.operators.relations import filter_not_in

# Maps each comparison table column to its report header.
REPORT_HEADERS = {
    "table_name": "tablename",
    "premig_cnt": "premigrationcount",
    "pstmig_cnt": "postmigrationcount",
    "pre_md5": "premigrationtablemd5",
    "post_md5": "postmigrationtablemd5",
}


def build_baseline(snapshot: DataFrame) -> DataFrame:
    """Build a comparison table with the snapshot as its pre values and null post values."""
    renamed_df = snapshot.withColumnsRenamed(
        {"row_count": "premig_cnt", "digest": "pre_md5"}
    )
    return clear_post_snapshot(renamed_df)


def clear_post_snapshot(comparison: DataFrame) -> DataFrame:
    """Reset the comparison table to its baseline, clearing post values and post-only tables."""
    null_post_columns = {
        "pstmig_cnt": lit(None).cast("long"),
        "post_md5": lit(None).cast("string"),
    }
    baseline_df = comparison.filter(col("premig_cnt").isNotNull())
    return baseline_df.withColumns(null_post_columns).select(*REPORT_HEADERS)


def upsert_post_snapshot(comparison: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Idempotently upsert a snapshot as the post values, leaving the pre values unchanged."""
    updates = {"pstmig_cnt": "row_count", "post_md5": "digest"}
    return upsert(comparison, snapshot, "table_name", updates)


def find_mismatches(comparison: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Report tables whose row counts or digests differ, treating a missing table as empty."""
    counts_differ = coalesce("premig_cnt", lit(0)) != coalesce("pstmig_cnt", lit(0))
    mismatches = comparison.filter(counts_differ | (col("pre_md5") != col("post_md5")))
    return filter_not_in(mismatches, "table_name", exclude).withColumnsRenamed(
        REPORT_HEADERS
    )


def with_change_status(comparison: DataFrame) -> DataFrame:
    """Label each table new, dropped, same or changed, including empty ones the report omits."""
    counts_match = col("premig_cnt") == col("pstmig_cnt")
    status = (
        when(col("premig_cnt").isNull(), "new")
        .when(col("pstmig_cnt").isNull(), "dropped")
        .when(counts_match & col("pre_md5").eqNullSafe(col("post_md5")), "same")
        .otherwise("changed")
    )
    return comparison.withColumn("change_status", status)
