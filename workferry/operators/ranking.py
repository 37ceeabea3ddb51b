"""Skew-resistant sorting and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from workferry.functions.keys import integer_divide
from workferry.sources.scratch import materialize


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows globally into evenly sized partitions, even when many sort keys are equal.

    The input is materialized first. This avoids recomputing it after the range bounds are sampled,
    and gives each row a stable tiebreaker that spreads equal keys across partitions.
    """
    materialized = materialize(df.withColumn("_tie", monotonically_increasing_id()))
    return (
        materialized.repartitionByRange(*order_by, "_tie")
        .sortWithinPartitions(*order_by)
        .drop("_tie")
    )


def with_row_number(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Number each non-null group's rows from 1, like ``row_number`` but distributed across tasks.

    Rows are range partitioned, numbered within each partition and materialized, which keeps the
    numbers stable across task retries. The window processes only one count per group and partition.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered = materialize(
        range_partition_and_sort(df, [group_col, *order_by]).withColumns(position_cols)
    )
    partition_stats = numbered.groupBy(group_col, "_slice").agg(
        count("*").alias("rows"), F.min("_serial").alias("first_serial")
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - col("rows")
    offsets = partition_stats.select(
        group_col, "_slice", (rows_before - col("first_serial")).alias("_offset")
    )
    position = col("_serial") + col("_offset") + 1
    return numbered.join(offsets, [group_col, "_slice"]).select(
        *df.columns, position.alias(output_col)
    )


def chunk_by_row_count(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """Split each group into chunks of up to ``max_rows``, adding ``file_no`` and ``record_no``."""
    row_index = col("_position") - 1
    return with_row_number(df, group_col, order_by, "_position").select(
        *df.columns,
        (integer_divide(row_index, max_rows) + 1).alias("file_no"),
        (row_index % max_rows + 1).alias("record_no"),
    )
