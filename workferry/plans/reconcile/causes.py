"""Detect migration errors whose cause is only visible across multiple rows or cells."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    sort_array,
    struct,
    trim,
    when,
)

from workferry.functions.columns import column, content_fields
from workferry.functions.hashing import row_hash
from workferry.functions.text import ascii_lower
from workferry.operators.compare import prefix_columns
from workferry.operators.relations import distinct_after_join
from workferry.plans.reconcile.rows import multiset_diff
from workferry.sources.scratch import materialize

# For each type of link alteration, the columns on which the original and altered link still match.
_ALTERATIONS = {
    "flag_changed": ("origin_id", "target_id", "liaison_type_name"),
    "reversed": ("ends", "liaison_type_name", "is_deleted"),
    "type_respelt": ("origin_id", "target_id", "plain_type", "is_deleted"),
}


def classify_link_changes(pre: DataFrame, post: DataFrame) -> DataFrame:
    """Return each link whose row count changed, with the ``cause``.

    A link whose count decreased and a matching link whose count increased are classified as an
    alteration; if several apply, the first alphabetically is reported. A link without such a match
    is ``lost``, ``doubled`` or ``new``.
    """
    changed_links = materialize(multiset_diff(pre, post).drop("change"))
    normalized_links = changed_links.withColumns(
        {
            "ends": sort_array(array("origin_id", "target_id")),
            "plain_type": ascii_lower(trim("liaison_type_name")),
        }
    )
    match_keys = [
        row_hash(normalized_links, key_columns).alias(name)
        for name, key_columns in _ALTERATIONS.items()
    ]
    candidates = normalized_links.unpivot(
        changed_links.columns, match_keys, "alteration", "common"
    )
    count_decreased = col("post_copies") < col("pre_copies")
    match_flags = materialize(
        candidates.groupBy("alteration", "common").agg(
            (bool_or(count_decreased) & bool_or(~count_decreased)).alias("has_twin")
        )
    )
    fallback_cause = (
        when(count_decreased, "lost")
        .when(col("pre_copies") > 0, "doubled")
        .otherwise("new")
    )
    alteration = F.min(when(col("has_twin"), col("alteration")))
    return (
        candidates.join(match_flags, ["alteration", "common"])
        .groupBy(changed_links.columns)
        .agg(coalesce(alteration, fallback_cause).alias("cause"))
    )


def find_swapped_cells(pre: DataFrame, post: DataFrame, key: str = "id") -> DataFrame:
    """Return ``key, one_column, other_column`` where two same-typed columns swapped values."""

    def detect_swap(left: str, right: str) -> Column:
        def values_match(pre_column: str, post_column: str) -> Column:
            return column(f"pre_{pre_column}").eqNullSafe(column(f"post_{post_column}"))

        column_pair = struct(
            lit(left).alias("one_column"), lit(right).alias("other_column")
        )
        return when(
            ~values_match(left, left)
            & values_match(left, right)
            & values_match(right, left),
            column_pair,
        )

    fields = [field for field in content_fields(pre) if field.name != key]
    swaps = [
        detect_swap(a.name, b.name)
        for a, b in combinations(fields, 2)
        if a.dataType == b.dataType
    ]
    swaps_array = array(*swaps).cast(
        "array<struct<one_column: string, other_column: string>>"
    )
    joined_df = prefix_columns(pre, "pre", [key]).join(
        prefix_columns(post, "post", [key]), key
    )
    return distinct_after_join(
        joined_df.select(key, inline(array_compact(swaps_array)))
    )
