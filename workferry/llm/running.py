"""Prefix sums over arbitrarily large groups, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from workferry.sources.scratch import materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_before`` for each of ``value_cols``: its sum over the group's preceding rows.

    Rows are range-partitioned and materialised, which keeps each row's partition stable across task
    retries. One window runs within each partition and another over the group's per-partition
    totals, so no task has to process a whole large group. ``df`` is scanned twice and should be a
    materialised table.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", struct(*group_by, spark_partition_id().alias("_number"))
        )
    )
    preceding_frame = Window.unboundedPreceding, -1
    totals_window = Window.partitionBy(
        *(f"_slice.{name}" for name in group_by)
    ).orderBy("_slice._number")
    local_window = Window.partitionBy("_slice").orderBy(*order_by)

    def sum_preceding(name: str, window: Window) -> Column:
        return coalesce(F.sum(name).over(window.rowsBetween(*preceding_frame)), lit(0))

    totals_df = partitioned_df.groupBy("_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = totals_df.select(
        "_slice",
        *(sum_preceding(name, totals_window).alias(f"_{name}") for name in value_cols),
    )
    prefix_sums = (
        (col(f"_{name}") + sum_preceding(name, local_window)).alias(f"{name}_before")
        for name in value_cols
    )
    return partitioned_df.join(offsets_df, "_slice").select(*df.columns, *prefix_sums)
