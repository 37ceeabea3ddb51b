"""Per-item adjacency lists built from the link table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)

from workferry.model import ASSOCIATION, DEPENDENCY
from workferry.operators.lists import collect_sorted_arrays
from workferry.operators.relations import filter_live_rows

# Maps each list column to the link type that populates it.
LIST_TYPES = {
    "successors": DEPENDENCY,
    "predecessors": DEPENDENCY,
    "associations": ASSOCIATION,
}
LINK_LISTS = tuple(LIST_TYPES)


def filter_live_links(liaison: DataFrame, *link_types: str) -> DataFrame:
    """Keep non-deleted links of exactly the given types whose endpoints are both non-null."""
    has_endpoints = col("origin_id").isNotNull() & col("target_id").isNotNull()
    return filter_live_rows(liaison).filter(
        col("liaison_type_name").isin(*link_types) & has_endpoints
    )


def symmetrize_edges(
    edges: DataFrame, origin_col: str = "origin_id", target_col: str = "target_id"
) -> DataFrame:
    """Return every edge and its reverse in a single scan, flagged by ``is_reverse``."""

    def make_edge(from_col: str, to_col: str, is_reverse: bool) -> Column:
        flag = lit(is_reverse).alias("is_reverse")
        return struct(
            col(from_col).alias(origin_col), col(to_col).alias(target_col), flag
        )

    edge_pair = array(
        make_edge(origin_col, target_col, False),
        make_edge(target_col, origin_col, True),
    )
    other_cols = [
        name for name in edges.columns if name not in (origin_col, target_col)
    ]
    return edges.select(inline(edge_pair), *other_cols)


def build_link_list_entries(
    liaison: DataFrame, list_cols: Sequence[str] = LINK_LISTS
) -> DataFrame:
    """Return one row per list entry: the item's ``id`` and the linked id in its list's column.

    Duplicates are kept, linked items need not exist, and a self-association appears twice.
    """
    list_name = (
        when(col("liaison_type_name") == ASSOCIATION, "associations")
        .when(col("is_reverse"), "predecessors")
        .otherwise("successors")
    )
    linked_id_cols = [
        when(list_name == name, col("target_id")).alias(name) for name in list_cols
    ]
    links = filter_live_links(
        liaison, *sorted({LIST_TYPES[name] for name in list_cols})
    )
    entries = symmetrize_edges(links).filter(list_name.isin(*list_cols))
    return entries.select(col("origin_id").alias("id"), *linked_id_cols)


def collect_link_arrays(
    liaison: DataFrame, items: DataFrame, list_cols: Sequence[str] = LINK_LISTS
) -> DataFrame:
    """Collect a sorted array of linked ids per list, for each ``id`` in ``items`` with entries."""
    return collect_sorted_arrays(
        build_link_list_entries(liaison, list_cols), ["id"], wanted=items
    )


def format_link_lists(
    arrays: DataFrame, list_cols: Sequence[str] = LINK_LISTS
) -> DataFrame:
    """Format :func:`collect_link_arrays` output as comma-separated strings, null when empty."""
    formatted_cols = {
        name: when(size(name) > 0, array_join(name, ",")) for name in list_cols
    }
    return arrays.withColumns(formatted_cols)


def build_link_lists(
    liaison: DataFrame, items: DataFrame, list_cols: Sequence[str] = LINK_LISTS
) -> DataFrame:
    """Build the link lists in export format for each ``id`` in ``items`` with entries."""
    return format_link_lists(collect_link_arrays(liaison, items, list_cols), list_cols)
