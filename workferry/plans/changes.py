"""Change data capture (CDC) feeds: inserts, updates and deletes committed on one migration side.

Each change identifies its row by ``table_name`` and ``row_key`` and includes the full ``new_row``.
Changes within a feed are ordered by ``committed_at`` and then ``change_id``, not by arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, max_by, struct, when

from workferry.functions.hashing import hash_fields
from workferry.model import SCHEMAS, Tables
from workferry.operators.relations import union_per_table

ROW_KEY_COLUMNS = ["table_name", "row_key"]


def row_key(table_name: str) -> Column:
    """Return the row key: ``id``, or a pipe-delimited composite key for links.

    A link's key consists of its endpoints and type, and is null if any of them is null.
    """
    if "id" in SCHEMAS[table_name].names:
        return col("id")
    return concat("origin_id", lit("|"), "target_id", lit("|"), "liaison_type_name")


def rejection_reason() -> Column:
    """Return the reason a change cannot be applied, or null if it is valid."""
    operation = col("operation")
    return (
        when(~col("table_name").isin(*SCHEMAS), "unknown_table")
        .when(~operation.isin("insert", "update", "delete"), "unknown_operation")
        .when((operation != "delete") & col("new_row").isNull(), "no_row")
    )


def get_change_versions(feed: DataFrame) -> DataFrame:
    """Return valid changes with the ``content`` hash of the resulting row (null for deletes)."""
    hashes = (
        when(col("table_name") == name, _content_hash(name, "new_row."))
        for name in SCHEMAS
    )
    content_hash = when(col("operation") != "delete", coalesce(*hashes)).alias(
        "content"
    )
    return feed.filter(rejection_reason().isNull()).select(
        *ROW_KEY_COLUMNS, "committed_at", "change_id", content_hash
    )


def get_table_versions(tables: Tables) -> DataFrame:
    """Return each row's ``content`` hash, as in ``get_change_versions``, skipping null keys."""

    def hash_rows(name: str) -> DataFrame:
        return tables[name].select(
            row_key(name).alias("row_key"), _content_hash(name).alias("content")
        )

    return union_per_table(tables, hash_rows).dropna(subset="row_key")


def last_changes(changes: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the latest committed change per row key and any extra grouping keys."""
    latest_change = max_by(
        struct(*changes.columns), struct("committed_at", "change_id")
    )
    return (
        changes.groupBy(*ROW_KEY_COLUMNS, *extra_keys)
        .agg(latest_change.alias("last"))
        .select("last.*")
    )


def _content_hash(table_name: str, prefix: str = "") -> Column:
    fields = (field for field in SCHEMAS[table_name] if field.name != "id")
    return hash_fields([(col(prefix + field.name), field.dataType) for field in fields])
