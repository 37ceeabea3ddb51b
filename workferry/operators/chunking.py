"""Partition groups into files by ranges of a numeric key.

A group with fewer than ``max_rows`` items goes to a single file. Any other group is split into
ranges of ``max_rows + 1`` keys, starting at its minimum key. A row's file is computed from its key,
so routing needs only an equi-join with the group statistics, never a range join or a sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    when,
)

from workferry.functions.columns import ColumnOrName, column
from workferry.functions.keys import key_range_chunk, integer_divide

# The default row limit, and a lower one for importers that only accept small files.
DEFAULT_MAX_ROWS = 4500
SMALL_MAX_ROWS = 400

# File names are <group>_assignmentExport.csv or <group>_assignmentExportPart<number>.csv.
FILE_MARKER = "_assignmentExport"
_PART_MARKER = "Part"
FILE_PATTERN = f"*{FILE_MARKER}*.csv"

# Ranges are generated in blocks of this size, so no single task expands all of a very large group.
_RANGES_PER_BLOCK = 10_000


def validate_max_rows(max_rows: int, least: int = 0) -> None:
    """Raise ``ValueError`` unless ``max_rows`` is an integer greater than or equal to ``least``."""
    if isinstance(max_rows, bool) or not isinstance(max_rows, int) or max_rows < least:
        raise ValueError(
            f"max_rows must be a whole number of at least {least}, not {max_rows!r}"
        )


def get_active_groups(items: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct groups that have at least one item."""
    return items.select(group_col).distinct()


def compute_group_key_stats(
    items: DataFrame, group_col: str, key: ColumnOrName, *extra_aggs: Column
) -> DataFrame:
    """Compute ``item_count``, ``min_key``, ``max_key`` and any ``extra_aggs`` per group."""
    return (
        items.withColumn("_key", column(key))
        .groupBy(group_col)
        .agg(
            count("*").alias("item_count"),
            F.min("_key").alias("min_key"),
            F.max("_key").alias("max_key"),
            *extra_aggs,
        )
    )


def is_split(max_rows: int) -> Column:
    """Return whether a group is split into ranges, given its :func:`compute_group_key_stats`."""
    return col("item_count") >= max_rows


def file_count(max_rows: int) -> Column:
    """Count a group's files, including empty ones, given its :func:`compute_group_key_stats`."""
    num_ranges = integer_divide(col("max_key") - col("min_key"), max_rows + 1) + 1
    return when(is_split(max_rows), num_ranges).otherwise(1)


def export_file_name(group_col: ColumnOrName, part: Column | None = None) -> Column:
    """Build a group's export file name, with a part suffix where ``part`` is not null."""
    suffix = concat(lit(_PART_MARKER), lit(part).cast("string"))
    return concat(
        column(group_col), lit(FILE_MARKER), coalesce(suffix, lit("")), lit(".csv")
    )


def plan_chunks(
    stats: DataFrame, group_col: str, max_rows: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """Return one ``file_name, <group_col>, key_from, key_to`` row per file.

    ``stats`` is the output of :func:`compute_group_key_stats`.
    """
    last_range = file_count(max_rows) - 1
    block_starts = sequence(lit(0), last_range, lit(_RANGES_PER_BLOCK))
    block_ranges = sequence(
        "_block", F.least(col("_block") + _RANGES_PER_BLOCK - 1, last_range)
    )
    key_from = col("min_key") + col("_range") * (max_rows + 1)
    should_split = is_split(max_rows)
    return (
        stats.withColumn("_block", explode(block_starts))
        .repartition(
            stats.sparkSession.sparkContext.defaultParallelism, group_col, "_block"
        )
        .withColumn("_range", explode(block_ranges))
        .select(
            export_file_name(group_col, when(should_split, key_from)).alias(
                "file_name"
            ),
            group_col,
            key_from.alias("key_from"),
            when(should_split, key_from + max_rows)
            .otherwise(col("max_key"))
            .alias("key_to"),
        )
    )


def with_file_name(
    df: DataFrame, stats: DataFrame, group_col: str, key: ColumnOrName, max_rows: int
) -> DataFrame:
    """Add each row's ``file_name``. Rows whose group is missing from ``stats`` are dropped."""
    part = when(is_split(max_rows), key_range_chunk(key, "min_key", max_rows))
    return (
        df.join(stats, group_col)
        .withColumn("file_name", export_file_name(group_col, part))
        .drop("item_count", "min_key", "max_key")
    )
