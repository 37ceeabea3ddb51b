"""Row-level diffs for tables with and without keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_trunc,
    greatest,
    least,
    md5,
    rtrim,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampNTZType, TimestampType

from workferry.concurrency import map_concurrently
from workferry.functions.columns import column, content_fields, zero_if_null
from workferry.functions.dates import whole_seconds
from workferry.functions.hashing import row_hash
from workferry.functions.records import row_md5
from workferry.functions.text import sentinel_to_null, remove_carriage_returns
from workferry.model import Tables
from workferry.operators.compare import count_copies
from workferry.operators.ordered_digest import ordered_md5
from workferry.operators.relations import (
    distinct_after_join,
    distinct_ids,
    anti_join_by_id,
    union_per_table,
)
from workferry.sources.scratch import materialize, stage
from workferry.sources.tables import create_table_names_df

_ROW_KEY_COLUMNS = ["table_name", "row_key"]
# Together with the creation time, these columns identify a work item whose id has changed.
_IDENTITY_COLUMNS = ("priority", "start_date", "end_date", "estimated_hours")


def compute_row_digests(
    tables: Tables, key_col: str = "id", digest_col: str = "pre_md5"
) -> DataFrame:
    """Return ``table_name, row_key`` and the MD5 of the serialized row, for all rows and tables."""

    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select(
            column(key_col).cast("string").alias("row_key"),
            row_md5(df).alias(digest_col),
        )

    return union_per_table(tables, lambda table_name: hash_rows(tables[table_name]))


def find_changed_keys(
    baseline_df: DataFrame, post: Tables, key_col: str = "id"
) -> DataFrame:
    """Find keys added, removed, duplicated or changed since a :func:`compute_row_digests` baseline.

    The digest of a duplicated key is the MD5 of its sorted row digests.
    """
    staged_digests = stage(compute_row_digests(post, key_col, "digest"))
    # For a key with one or two rows, the min and max digests are enough to compute its MD5.
    row_count = count("digest")
    min_digest = F.min("digest")
    max_digest = F.max("digest")
    post_md5 = when(row_count == 1, min_digest).when(
        row_count == 2, md5(concat(min_digest, max_digest))
    )
    exceeds_two_rows = col("post_rows") > 2
    staged_changes = stage(
        baseline_df.unionByName(staged_digests.rows, allowMissingColumns=True)
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(
            F.max("pre_md5").alias("pre_md5"),
            post_md5.alias("post_md5"),
            row_count.alias("post_rows"),
        )
        .filter(exceeds_two_rows | ~col("pre_md5").eqNullSafe(col("post_md5"))),
        crowded=count_if(exceeds_two_rows),
    )
    keys_df = staged_changes.rows
    if staged_changes.metrics["crowded"]:
        duplicates_df = materialize(
            staged_digests.rows.join(
                keys_df.filter(exceeds_two_rows), _ROW_KEY_COLUMNS, "left_semi"
            )
        )
        keys_df = keys_df.join(
            ordered_md5(duplicates_df, by=_ROW_KEY_COLUMNS), _ROW_KEY_COLUMNS, "left"
        )
        keys_df = keys_df.withColumn("post_md5", coalesce("post_md5", "md5"))
    staged_digests.discard()
    change_type = (
        when(col("pre_md5").isNull(), "added")
        .when(col("post_md5").isNull(), "removed")
        .when(col("post_rows") > 1, "repeated")
        .otherwise("changed")
    )
    return keys_df.select(
        *_ROW_KEY_COLUMNS,
        change_type.alias("change"),
        "pre_md5",
        "post_md5",
        "post_rows",
    )


def multiset_diff(pre_df: DataFrame, post_df: DataFrame) -> DataFrame:
    """Diff a table without a key, returning the full rows whose occurrence count changed."""
    pre_count = col("pre_copies")
    post_count = col("post_copies")
    change_type = (
        when(pre_count == 0, "added")
        .when(post_count == 0, "removed")
        .when(post_count > pre_count, "more")
        .otherwise("fewer")
    )
    return (
        count_copies(pre_df, post_df)
        .filter(pre_count != post_count)
        .withColumn("change", change_type)
    )


def count_tolerant_matches(spark: SparkSession, pre: Tables, post: Tables) -> DataFrame:
    """Count the rows per table that match exactly and those that match after normalization.

    Normalization ignores carriage returns, trailing spaces, empty strings converted to null and
    fractional seconds. Only two hashes per row are shuffled.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        fields = content_fields(df)
        normalized_df = df.select(
            row_hash(df).alias("_exact"), *map(_normalize_field, fields)
        )
        tolerant_hash = row_hash(normalized_df, [field.name for field in fields])
        return normalized_df.select("_exact", tolerant_hash.alias("_tolerant"))

    def hash_tables(tables: Tables) -> DataFrame:
        return union_per_table(pre, lambda name: hash_rows(tables[name]))

    count_cols = ["pre_rows", "post_rows", "exact_matches"]
    totals_df = (
        count_copies(hash_tables(pre), hash_tables(post))
        .groupBy("table_name", "_tolerant")
        .agg(
            F.sum("pre_copies").alias("pre_rows"),
            F.sum("post_copies").alias("post_rows"),
            F.sum(least("pre_copies", "post_copies")).alias("exact_matches"),
        )
        .groupBy("table_name")
        .agg(
            F.sum(least("pre_rows", "post_rows")).alias("tolerant_matches"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    return (
        create_table_names_df(spark, pre)
        .join(totals_df, "table_name", "left")
        .select("table_name", *zero_if_null(*count_cols, "tolerant_matches"))
        .withColumn("pre_unmatched", col("pre_rows") - col("tolerant_matches"))
        .withColumn("post_unmatched", col("post_rows") - col("tolerant_matches"))
    )


def find_renumbered_items(
    work_item: DataFrame, work_item_post: DataFrame, only_unambiguous: bool = False
) -> DataFrame:
    """Match missing ids to new ids on creation time (in seconds), priority, schedule and estimate.

    The ``unambiguous`` flag is derived from the number of ids per identity hash, so the join that
    produces the pairs runs last and generates only the requested ones.
    """
    content_cols = [name for name in work_item.columns if name != "id"]

    def hash_items(df: DataFrame, id_col: str) -> DataFrame:
        df = df.dropna(subset="estimation_start")
        df = df.withColumn("created", whole_seconds("estimation_start"))
        identity_hash = row_hash(df, ["created", *_IDENTITY_COLUMNS])
        return df.select("id", identity_hash, row_hash(df, content_cols)).toDF(
            id_col, "identity", "content"
        )

    missing_df = hash_items(
        anti_join_by_id(work_item, distinct_ids(work_item_post)), "old_id"
    )
    new_versions_df = distinct_after_join(
        hash_items(anti_join_by_id(work_item_post, work_item), "new_id")
    )
    missing_df, new_versions_df = map_concurrently(
        missing_df.sparkSession, materialize, [missing_df, new_versions_df]
    )
    original_hashes_df = missing_df.select(
        "content", col("content").alias("original")
    ).distinct()
    new_items_df = materialize(
        new_versions_df.join(original_hashes_df, "content", "left")
        .groupBy("new_id", "identity")
        .agg(collect_list("original").alias("originals"))
    )
    id_counts_df = materialize(
        count_copies(missing_df.select("identity"), new_items_df.select("identity"))
    )
    ambiguity_df = (
        new_items_df.join(id_counts_df.filter("pre_copies > 0"), "identity")
        .groupBy("new_id")
        .agg((F.sum(greatest("pre_copies", "post_copies")) == 1).alias("unambiguous"))
    )
    new_items_df = new_items_df.join(
        ambiguity_df.filter("unambiguous") if only_unambiguous else ambiguity_df,
        "new_id",
    )
    is_identical = array_contains("originals", col("content")).alias("identical")
    return missing_df.join(new_items_df, "identity").select(
        "old_id", "new_id", is_identical, "unambiguous"
    )


def _normalize_field(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, StringType):
        value = sentinel_to_null(rtrim(remove_carriage_returns(value)), "")
    elif isinstance(field.dataType, TimestampNTZType):
        value = whole_seconds(value)
    elif isinstance(field.dataType, TimestampType):
        value = date_trunc("second", value)
    return value.alias(field.name)
