"""Building blocks for comparing a table before and after a migration."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from workferry.functions.columns import column
from workferry.functions.hashing import row_hash
from workferry.model import LOOKUP_TABLES, Tables
from workferry.sources.scratch import materialize

SIDES = ("pre", "post")
IS_POST = "_is_post"


def union_sides(pre: DataFrame, post: DataFrame) -> DataFrame:
    """Union both sides with a side flag, for conditional aggregation with :func:`when_side`.

    Grouping this union compares the sides in one shuffle with map-side combining, so unlike a
    full join it handles any number of duplicates per key.
    """
    return pre.withColumn(IS_POST, lit(False)).unionByName(
        post.withColumn(IS_POST, lit(True))
    )


def when_side(side: str, value: Column | int = 1) -> Column:
    """Return ``value`` for the :func:`union_sides` rows that came from ``side``, otherwise null."""
    return when(col(IS_POST) == (side == "post"), value)


def count_copies(pre: DataFrame, post: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per side as ``pre_copies`` and ``post_copies``."""
    count_aggs = [count(when_side(side)).alias(f"{side}_copies") for side in SIDES]
    return union_sides(pre, post).groupBy(*map(column, pre.columns)).agg(*count_aggs)


def prefix_columns(df: DataFrame, side: str, keys: Sequence[str]) -> DataFrame:
    """Prefix every non-key column name with ``pre_`` or ``post_``."""
    return df.toDF(*(name if name in keys else f"{side}_{name}" for name in df.columns))


def join_sides(pre: DataFrame, post: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two summaries with one row per key, prefixing non-key columns by side."""
    return prefix_columns(pre, "pre", keys).join(
        prefix_columns(post, "post", keys), list(keys), "full"
    )


def deduplicate_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate a migrated table: collapse identical rows and drop keys with conflicting rows."""
    value_aggs = [
        any_value(column(name)).alias(name) for name in df.columns if name != key
    ]
    high_matches, low_matches = (
        F.min(field) == F.max(field) for field in ("_hash.high", "_hash.low")
    )
    return (
        df.withColumn("_hash", row_hash(df))
        .groupBy(key)
        .agg(*value_aggs, (high_matches & low_matches).alias("_agree"))
        .filter("_agree")
        .select(*map(column, df.columns))
    )


def deduplicate_tables(tables: Tables) -> Tables:
    """Apply :func:`deduplicate_by_key` to tables with an ``id``; materialize those with hot keys."""

    def deduplicate_table(name: str) -> DataFrame:
        df = (
            deduplicate_by_key(tables[name])
            if "id" in tables[name].columns
            else tables[name]
        )
        return materialize(df) if name in LOOKUP_TABLES else df

    return {name: deduplicate_table(name) for name in tables}


def upsert(
    target: DataFrame, source: DataFrame, key: str, updates: Mapping[str, str]
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``. ``updates`` maps target to source columns.

    Matched rows take the source values, including nulls, and keep their other columns. A duplicate
    key in the source fails the job.
    """
    values = struct(
        *(
            column(source_col).alias(target_col)
            for target_col, source_col in updates.items()
        )
    )
    duplicate_key_error = raise_error(
        format_string(f"{key} %s occurs more than once", column(key))
    )
    incoming_df = source.groupBy(key).agg(
        when(count("*") == 1, any_value(values))
        .otherwise(duplicate_key_error)
        .alias("_new")
    )
    new_values = col("_new")
    merged_cols = {
        name: when(new_values.isNull(), column(name)).otherwise(new_values[name])
        for name in updates
    }
    return (
        target.join(incoming_df, key, "full")
        .withColumns(merged_cols)
        .select(target.columns)
    )
