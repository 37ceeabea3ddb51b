"""Sorted lists per key, for output formats that store a whole list in one cell.

Entries are counted first to detect skew. Regular keys are aggregated directly. Hot keys are range
partitioned, with the partition id acting as an order-preserving salt: each task collects one
segment, and only the completed segments are concatenated into the final array.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    flatten,
    sort_array,
    spark_partition_id,
    struct,
)

from workferry.operators.hubs import find_hot_keys
from workferry.operators.ranking import range_partition_and_sort
from workferry.sources.scratch import materialize


def collect_sorted_arrays(
    entries: DataFrame, keys: Sequence[str], wanted: DataFrame | None = None
) -> DataFrame:
    """Collect each value column's non-null strings per non-null key, in code-point order.

    Each entry populates one of the value columns. If ``wanted`` is given, all other keys are
    filtered out before aggregation, so no array is built for a hot key that is not needed.
    """
    keys = list(keys)
    value_cols = [name for name in entries.columns if name not in keys]

    def filter_wanted_keys(df: DataFrame) -> DataFrame:
        return df if wanted is None else df.join(wanted.select(keys), keys, "left_semi")

    hot_keys = find_hot_keys(entries, keys)
    if hot_keys is None:
        return _collect_arrays(filter_wanted_keys(entries), keys, value_cols)

    regular_entries = filter_wanted_keys(entries.join(hot_keys, keys, "left_anti"))
    hot_entries = entries.join(
        materialize(filter_wanted_keys(hot_keys)), keys, "left_semi"
    )
    partitioned = range_partition_and_sort(hot_entries, [*keys, coalesce(*value_cols)])
    salted = partitioned.withColumn("_segment", spark_partition_id())
    sorted_segments = sort_array(collect_list(struct("_segment", *value_cols)))
    hot_arrays = (
        _collect_arrays(salted, [*keys, "_segment"], value_cols)
        .groupBy(keys)
        .agg(*(flatten(sorted_segments[name]).alias(name) for name in value_cols))
    )
    return _collect_arrays(regular_entries, keys, value_cols).unionByName(hot_arrays)


def concat_sorted_values(
    entries: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    separator: str = ",",
) -> DataFrame:
    """Concatenate each key's values in code-point order, keeping duplicates.

    Keys without a non-null value are omitted.
    """
    arrays = collect_sorted_arrays(entries.select(*keys, value_col).dropna(), keys)
    return arrays.select(*keys, array_join(value_col, separator).alias(output_col))


def _collect_arrays(
    entries: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    # collect_list does not reduce data size, so shuffling raw rows is cheaper than partial lists.
    arrays = (sort_array(collect_list(name)).alias(name) for name in value_cols)
    return entries.repartition(*keys).groupBy(keys).agg(*arrays)
