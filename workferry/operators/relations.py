"""Filters, unions and joins shared by all jobs. The filters are pushed down to the scan.

Joins use no strategy hints: Spark broadcasts a side only after checking its size, and otherwise
splits skewed keys at runtime. Skew handling applies only if the other side is not itself the output
of an aggregation or join on the same key, which is why jobs materialize such lookups first.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from workferry.functions.columns import column
from workferry.functions.flags import is_not_deleted
from workferry.functions.keys import numeric_key


def filter_live_rows(df: DataFrame, deleted_col: str = "is_deleted") -> DataFrame:
    """Keep rows whose soft-delete flag is any representation of false. Null flags are dropped."""
    return df.filter(is_not_deleted(deleted_col))


def filter_equals(df: DataFrame, **values: Any) -> DataFrame:
    """Keep rows in which every named column equals the given value."""
    for col_name, value in values.items():
        df = df.filter(column(col_name) == value)
    return df


def filter_prefix(
    df: DataFrame, col_name: str, prefix: str, negate: bool = False
) -> DataFrame:
    """Keep rows whose value starts with a literal, case-sensitive prefix; ``negate`` inverts it."""
    has_prefix = column(col_name).startswith(prefix)
    return df.filter(~has_prefix if negate else has_prefix)


def filter_key_range(
    df: DataFrame, id_col: str, min_key: int, max_key: int
) -> DataFrame:
    """Keep rows whose id has a numeric key between ``min_key`` and ``max_key``, inclusive."""
    return df.filter(numeric_key(id_col).between(min_key, max_key))


def filter_not_in(df: DataFrame, col_name: str, values: Sequence[Any]) -> DataFrame:
    """Keep rows whose value is not in ``values``. As in SQL, nulls pass only if it is empty."""
    return df.filter(~column(col_name).isin(list(values))) if values else df


def union_all(dfs: Iterable[DataFrame], distinct: bool = False) -> DataFrame:
    """Union DataFrames by column name, deduplicating the result if ``distinct`` is set."""
    combined = reduce(DataFrame.unionByName, dfs)
    return combined.distinct() if distinct else combined


def union_per_table(
    table_names: Iterable[str], build_df: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the result of ``build_df`` for each table, prepending a ``table_name`` column."""
    return union_all(
        build_df(name).select(lit(name).alias("table_name"), "*")
        for name in table_names
    )


def join_rollups(df: DataFrame, join_key: str, *rollups: DataFrame) -> DataFrame:
    """Left join rollups that have at most one row per key. Unmatched rows get nulls."""
    for rollup in rollups:
        df = df.join(rollup, join_key, "left")
    return df


def filter_known_ids(
    df: DataFrame, col_name: str, reference_df: DataFrame
) -> DataFrame:
    """Keep rows whose ``col_name`` is an ``id`` in ``reference_df``. Duplicate ids do not fan out."""
    return df.join(
        reference_df.select(col("id").alias(col_name)), col_name, "left_semi"
    )


def flag_known_ids(
    df: DataFrame,
    col_name: str,
    reference_df: DataFrame,
    flag_col: str,
    *extra_cols: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``col_name`` matches an ``id`` in ``reference_df``.

    Also adds ``extra_cols`` from the matching row. The reference ids must be unique.
    """
    lookup = reference_df.select(
        col("id").alias(col_name), lit(True).alias(flag_col), *extra_cols
    )
    return df.join(lookup, col_name, "left").fillna({flag_col: False})


def anti_join_by_id(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows whose ``id`` is not in ``other``, whose ids are expected to be unique."""
    return df.join(other.select("id"), "id", "left_anti")


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values of a table that may contain duplicates."""
    return df.select("id").distinct()


def distinct_after_join(df: DataFrame) -> DataFrame:
    """Deduplicate rows, shuffling on the entire row.

    A plain ``distinct`` would reuse the join's partitioning, which disables skew join handling.
    """
    return df.select(struct("*").alias("row")).distinct().select("row.*")
