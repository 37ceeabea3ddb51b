"""Locate mismatches by numeric key range, so only the affected ranges need to be recopied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from workferry.functions.columns import zero_if_null
from workferry.functions.hashing import row_hash, rows_digest
from workferry.functions.keys import (
    numeric_key,
    numeric_key_or_default,
    range_start,
    integer_divide,
)
from workferry.functions.records import row_md5
from workferry.model import Tables
from workferry.operators.compare import (
    IS_POST,
    SIDES,
    union_sides,
    join_sides,
    when_side,
)
from workferry.operators.ordered_digest import ordered_md5
from workferry.operators.ranking import with_row_number
from workferry.operators.relations import distinct_ids, flag_known_ids, union_per_table
from workferry.sources.scratch import materialize

RANGE_WIDTH = 400
# Number of children per drill-down range. A range at level L spans _FAN_OUT ** L keys.
_FAN_OUT = 16
_TOP_LEVEL = 8


def compute_range_digests(
    pre: Tables, post: Tables, width: int = RANGE_WIDTH
) -> DataFrame:
    """Compute each side's MD5 of row MD5s per table and key range. Malformed ids go to range -1."""

    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select(
            numeric_key_or_default("id", -1).alias("key"), row_md5(df).alias("digest")
        )

    def hash_tables(tables: Tables) -> DataFrame:
        return union_per_table(pre, lambda name: hash_rows(tables[name]))

    start = greatest(range_start("key", width), lit(-1))
    digests_df = union_sides(hash_tables(pre), hash_tables(post)).withColumn(
        "range_start", start
    )
    return (
        ordered_md5(
            digests_df, by=["table_name", "range_start", IS_POST], order=["key"]
        )
        .groupBy("table_name", "range_start")
        .agg(
            *(
                F.max(when_side(side, col("row_count"))).alias(f"{side}_rows")
                for side in SIDES
            ),
            *(
                F.max(when_side(side, col("md5"))).alias(f"{side}_md5")
                for side in SIDES
            ),
        )
        .fillna(0, ["pre_rows", "post_rows"])
        .withColumn("matches", col("pre_md5").eqNullSafe(col("post_md5")))
    )


def find_recopy_spans(pre: Tables, post: Tables, width: int = RANGE_WIDTH) -> DataFrame:
    """Merge the mismatched key ranges into the fewest ``key_from, key_to`` spans.

    The spans cover exactly those ranges. Recopying a span replaces its ``post_rows`` with its
    ``pre_rows``. Malformed ids have key -1.
    """

    def summarise_tables(tables: Tables) -> DataFrame:
        hashed_df = union_per_table(
            pre, lambda name: _hash_rows_with_key(tables[name], malformed_key=-1)
        )
        return _summarise_ranges(hashed_df, width, "table_name")

    mismatched_df = join_sides(
        summarise_tables(pre), summarise_tables(post), ["table_name", "start"]
    ).filter(_digests_differ())
    # Gaps and islands: adjacent mismatched ranges have the same number of intact ranges before them.
    span_id = (col("start") - col("position") * width).alias("span")
    return (
        with_row_number(mismatched_df.fillna(0), "table_name", ["start"])
        .groupBy("table_name", span_id)
        .agg(
            greatest(F.min("start"), lit(-1)).alias("key_from"),
            (F.max("start") + width - 1).alias("key_to"),
            *(F.sum(f"{side}_rows").alias(f"{side}_rows") for side in SIDES),
        )
        .drop("span")
    )


def drill_down_mismatches(pre_df: DataFrame, post_df: DataFrame) -> DataFrame:
    """Find the mismatched key ranges at every level, using only row counts and digests.

    Each side aggregates its smallest ranges independently, and higher levels are rolled up from
    that comparison. Per-key digests are computed only within mismatched ranges.
    """
    hashed_dfs = [_hash_rows_with_key(df, malformed_key=0) for df in (pre_df, post_df)]
    ranges_df = materialize(_compare_ranges(hashed_dfs, _FAN_OUT))
    mismatched_df = ranges_df.filter("differs").select("start")
    in_range = range_start("key", _FAN_OUT) == col("start")
    keys_df = _compare_ranges(
        [df.join(mismatched_df, in_range, "left_semi") for df in hashed_dfs], 1
    )
    return _roll_up_ranges(keys_df, range(1, 2)).unionByName(
        _roll_up_ranges(ranges_df, range(2, _TOP_LEVEL + 1))
    )


def find_lost_key_runs(pre: Tables, post: Tables) -> DataFrame:
    """Find the maximal runs of missing rows that are consecutive in their table's key order."""

    def flag_retained_rows(name: str) -> DataFrame:
        keys_df = pre[name].select("id", numeric_key("id").alias("key"))
        return flag_known_ids(keys_df, "id", distinct_ids(post[name]), "survived")

    order_by = ["key", "id"]
    missing_df = with_row_number(
        union_per_table(pre, flag_retained_rows), "table_name", order_by
    ).filter("NOT survived")
    missing_df = with_row_number(missing_df, "table_name", order_by, "lost_position")
    # Gaps and islands: all rows in a run have the same number of retained rows before them.
    run_id = (col("position") - col("lost_position")).alias("run")
    sort_key = struct(*order_by)
    return (
        missing_df.groupBy("table_name", run_id)
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("lost_rows"),
        )
        .select(
            "table_name",
            col("first.id").alias("first_id"),
            col("last.id").alias("last_id"),
            col("first.key").alias("first_key"),
            col("last.key").alias("last_key"),
            "lost_rows",
        )
    )


def _hash_rows_with_key(df: DataFrame, malformed_key: int) -> DataFrame:
    key = numeric_key_or_default("id", malformed_key)
    return df.select(key.alias("key"), row_hash(df).alias("hash"))


def _summarise_ranges(df: DataFrame, width: int, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, range_start("key", width).alias("start")).agg(
        count("*").alias("rows"), rows_digest("hash").alias("digest")
    )


def _digests_differ() -> Column:
    return ~col("pre_digest").eqNullSafe(col("post_digest"))


def _compare_ranges(hashed_dfs: list[DataFrame], width: int) -> DataFrame:
    pre_df, post_df = (_summarise_ranges(df, width) for df in hashed_dfs)
    return join_sides(pre_df, post_df, ["start"]).select(
        "start",
        *zero_if_null("pre_rows", "post_rows"),
        _digests_differ().alias("differs"),
    )


def _roll_up_ranges(comparison_df: DataFrame, levels: range) -> DataFrame:
    """Aggregate compared ranges into parent ranges, counting mismatched children via a bitmask."""

    def parent_range(level: int) -> Column:
        child_index = integer_divide("start", _FAN_OUT ** (level - 1)) % _FAN_OUT
        return struct(
            lit(level).alias("level"),
            range_start("start", _FAN_OUT**level).alias("range_start"),
            call_function("shiftleft", lit(1), child_index.cast("int")).alias(
                "child_bit"
            ),
        )

    mismatch_count = bit_count(bit_or(when(col("differs"), col("child_bit"))))
    return (
        comparison_df.select("*", inline(array(*map(parent_range, levels))))
        .groupBy("level", "range_start")
        .agg(
            F.sum("pre_rows").alias("pre_rows"),
            F.sum("post_rows").alias("post_rows"),
            mismatch_count.alias("differing_children"),
        )
        .filter(col("differing_children") > 0)
    )
