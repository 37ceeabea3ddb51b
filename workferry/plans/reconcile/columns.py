"""Column-level diffs: changed cells with their likely cause, and profiles that need no join key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StringType, TimestampNTZType

from workferry.functions.columns import column, content_fields
from workferry.functions.dates import microsecond_text
from workferry.functions.records import value_text
from workferry.functions.text import ascii_lower, remove_carriage_returns
from workferry.model import Tables
from workferry.operators.compare import SIDES, count_copies, prefix_columns
from workferry.operators.relations import distinct_after_join, union_per_table
from workferry.sources.tables import create_local_df

# Length of a hex SHA-256 digest. Values at least this long are hashed before the shuffle.
_DIGEST_LENGTH = 64


def find_changed_cells(pre: DataFrame, post: DataFrame, key: str = "id") -> DataFrame:
    """Return distinct cell changes, as strings with their likely cause, for keys on both sides."""
    post_types = {field.name: field.dataType for field in post.schema}
    cells = []
    for field in content_fields(pre):
        if field.name == key or field.name not in post_types:
            continue
        pre_value = column(f"pre_{field.name}")
        post_value = column(f"post_{field.name}")
        cell = struct(
            lit(field.name).alias("column_name"),
            _cell_text(pre_value, field.dataType).alias("pre_value"),
            _cell_text(post_value, post_types[field.name]).alias("post_value"),
            lit(field.dataType.typeName()).alias("type"),
        )
        cells.append(when(~pre_value.eqNullSafe(post_value), cell))
    joined_df = prefix_columns(pre, "pre", [key]).join(
        prefix_columns(post, "post", [key]), key
    )
    changes_df = distinct_after_join(
        joined_df.select(key, inline(array_compact(array(*cells))))
    )
    cause = _classify_change_cause(col("pre_value"), col("post_value"), col("type"))
    return changes_df.withColumn("cause", cause).drop("type")


def profile_columns(spark: SparkSession, pre: Tables, post: Tables) -> DataFrame:
    """Profile each column on either side: type, null and distinct counts, max length and equality.

    All columns of all tables share one scan per table and one shuffle of their distinct values.
    """
    keys = ["table_name", "column_name"]
    value_counts = count_copies(
        union_per_table(pre, lambda name: _unpivot_cells(pre[name])),
        union_per_table(post, lambda name: _unpivot_cells(post[name])),
    )
    is_null, metrics = col("value").isNull(), []
    for side in SIDES:
        value_count = col(f"{side}_copies")
        metrics += [
            F.sum(when(is_null, value_count)).alias(f"{side}_nulls"),
            count_if(~is_null & (value_count > 0)).alias(f"{side}_distinct"),
            F.max(when(value_count > 0, col("length"))).alias(f"{side}_max_length"),
        ]
    counts_match = bool_and(col("pre_copies") == col("post_copies")).alias("equal")
    profiles = value_counts.groupBy(keys).agg(*metrics, counts_match)

    def count_metric(side: str, name: str) -> Column:
        metric = coalesce(f"{side}_{name}", lit(0))
        return when(col(f"{side}_type").isNotNull(), metric).alias(f"{side}_{name}")

    def max_length_metric(side: str) -> Column:
        name = f"{side}_max_length"
        return when(col(f"{side}_type") == "string", col(name).cast("long")).alias(name)

    on_both_sides = col("pre_type").isNotNull() & col("post_type").isNotNull()
    return (
        _get_column_types(spark, pre, post)
        .join(profiles, keys, "left")
        .select(
            *keys,
            "pre_type",
            "post_type",
            *(
                count_metric(side, name)
                for name in ("nulls", "distinct")
                for side in SIDES
            ),
            *map(max_length_metric, SIDES),
            (on_both_sides & coalesce("equal", lit(True))).alias("same_values"),
        )
    )


def _cell_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return microsecond_text(value)
    if isinstance(data_type, BooleanType):
        return value.cast("string")
    return value_text(value, data_type)


def _classify_change_cause(pre: Column, post: Column, type_name: Column) -> Column:
    text_cause = (
        when(trim(pre) == trim(post), "trimmed")
        .when(
            remove_carriage_returns(pre) == remove_carriage_returns(post), "line_ends"
        )
        .when(pre.startswith(post), "truncated")
        .when(regexp_replace(pre, r"[^\x00-\x7f]", "?") == post, "encoding")
        .when(ascii_lower(pre) == ascii_lower(post), "case")
    )
    truncated_to_seconds = concat(substring_index(pre, ".", 1), lit(".000000")) == post
    same_minute_and_second = substring_index(pre, ":", -2) == substring_index(
        post, ":", -2
    )
    time_cause = when(truncated_to_seconds, "fraction_cut").when(
        same_minute_and_second, "hour_shift"
    )
    cause = (
        when(post.isNull(), "nulled")
        .when(pre.isNull(), "filled")
        .when(type_name == StringType.typeName(), text_cause)
        .when(type_name == TimestampNTZType.typeName(), time_cause)
    )
    return coalesce(cause, lit("other"))


def _unpivot_cells(df: DataFrame) -> DataFrame:
    string_columns = [
        value_text(column(f.name), f.dataType).alias(f.name) for f in df.schema
    ]
    cells = df.select(string_columns).unpivot([], None, "column_name", "value")
    length = F.length("value")
    value_or_digest = when(length >= _DIGEST_LENGTH, sha2("value", 256)).otherwise(
        col("value")
    )
    return cells.select(
        "column_name", value_or_digest.alias("value"), length.alias("length")
    )


def _get_column_types(spark: SparkSession, pre: Tables, post: Tables) -> DataFrame:
    pre_types, post_types = (
        {
            (table_name, column_name): dtype
            for table_name, df in tables.items()
            for column_name, dtype in df.dtypes
        }
        for tables in (pre, post)
    )
    rows = [
        (*key, pre_types.get(key), post_types.get(key))
        for key in pre_types | post_types
    ]
    schema = "table_name string, column_name string, pre_type string, post_type string"
    return create_local_df(spark, rows, schema)
