"""The MD5 of row MD5s concatenated in a given order.

Only the MD5 updates have to run sequentially. Digests are sorted and concatenated into blocks in
parallel, and the hash is updated once per block. A large group is split into bounded segments (the
``_leg`` column): each task reads one segment and passes the MD5 state to the task for the next.
"""

import hashlib
import sys
from binascii import hexlify
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from workferry.functions.keys import integer_divide
from workferry.operators.hubs import find_hot_keys
from workferry.operators.ranking import range_partition_and_sort
from workferry.operators.resumable_md5 import ResumableMd5
from workferry.sources.scratch import materialize, stage
from workferry.sources.tables import create_local_df

# Pickle the task function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Session config key and default for the number of digests per segment. The default is 64 MiB.
LEG_ROWS_SETTING = "spark.workferry.digestLegRows"
DEFAULT_LEG_ROWS = 2**22

# A block holds up to 2 ** 15 digests of 16 bytes each (512 KiB).
_BLOCK_BITS = 15


def ordered_md5(
    rows: DataFrame, by: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null group's ``row_count`` and the ``md5`` of its ``digest`` values.

    Digests are lowercase hex MD5s, sorted by ``order`` and then by value. Spark's built-in
    functions hold the whole concatenation as one value, so hot keys are hashed blockwise instead.
    """
    by = list(by)
    hot_keys = find_hot_keys(rows, by)
    if hot_keys is None:
        return _md5_in_single_pass(rows, by, order)
    hot_rows = range_partition_and_sort(
        rows.join(hot_keys, by, "left_semi"), [*by, *order, "digest"]
    )
    numbered = hot_rows.withColumn("_serial", monotonically_increasing_id())
    hot_digests = blockwise_md5(numbered, by, [], "_serial")
    return _md5_in_single_pass(
        rows.join(hot_keys, by, "left_anti"), by, order
    ).unionByName(hot_digests)


def blockwise_md5(
    rows: DataFrame, by: Sequence[str], runs: Sequence[str], serial: str
) -> DataFrame:
    """Compute :func:`ordered_md5` for groups of any size, ordered by ``runs`` and then ``serial``.

    Serial numbers must be unique within a run, and should be mostly consecutive.
    """
    by, order = list(by), [*runs, "_block"]
    blocks = stage(
        rows.groupBy(*by, *runs, shiftright(serial, _BLOCK_BITS).alias("_block"))
        .agg(
            count("*").alias("row_count"),
            unhex(_concat_sorted_digests([serial])).alias("digests"),
        )
        .withColumn("_block_id", monotonically_increasing_id())
    )
    assignments = stage(
        _assign_block_segments(blocks.rows, by, order), legs=collect_set("_leg")
    )
    segments = sorted(assignments.metrics["legs"])
    if len(segments) <= 1:
        assignments.discard()
        return _chain_block_md5(blocks.rows, by, order)

    # Partition by segment so that each step scans only its own blocks.
    partitioned = stage(
        blocks.rows.join(assignments.rows, "_block_id"), partition_by="_leg"
    )
    blocks.discard()
    assignments.discard()
    states = create_local_df(rows.sparkSession, [], "_state binary")
    for segment in segments:
        segment_blocks = partitioned.rows.where(col("_leg") == segment)
        # A group's saved state has null sort keys, so it sorts before the segment's blocks.
        blocks_with_state = segment_blocks.unionByName(states, allowMissingColumns=True)
        states = materialize(_chain_block_md5(blocks_with_state, by, order))
    partitioned.discard()
    return states.drop("_state")


def _concat_sorted_digests(order: Sequence[str]) -> Column:
    return array_join(sort_array(collect_list(struct(*order, "digest")))["digest"], "")


def _md5_in_single_pass(
    rows: DataFrame, by: list[str], order: Sequence[str]
) -> DataFrame:
    md5 = F.md5(_concat_sorted_digests(order)).alias("md5")
    return rows.repartition(*by).groupBy(by).agg(count("*").alias("row_count"), md5)


def _assign_block_segments(
    blocks: DataFrame, by: list[str], order: list[str]
) -> DataFrame:
    """Assign each block to the segment it starts in. The window reads only keys and row counts."""
    segment_size = int(
        blocks.sparkSession.conf.get(LEG_ROWS_SETTING, str(DEFAULT_LEG_ROWS))
    )
    if segment_size < 1:
        raise ValueError(f"{LEG_ROWS_SETTING} must be at least 1, not {segment_size}")
    running_total = F.sum("row_count").over(Window.partitionBy(*by).orderBy(*order))
    segment = integer_divide(running_total - col("row_count"), segment_size)
    return blocks.select("_block_id", segment.alias("_leg"))


def _chain_block_md5(blocks: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Compute each group's ``row_count`` and ``md5``, carrying ``_state`` forward if present."""
    result = StructType([blocks.schema[name] for name in by])
    result = result.add("row_count", "long").add("md5", "string")
    if "_state" in blocks.columns:
        result = result.add("_state", "binary")
    return (
        blocks.repartition(*by)
        .sortWithinPartitions(*by, *order)
        .mapInArrow(partial(_chain_blocks, by, to_arrow_schema(result)), result)
    )


def _chain_blocks(
    by: list[str], result: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_resumable = "_state" in result.names
    blocks = (block for batch in batches for block in batch.to_struct_array())
    for group_key, group_blocks in groupby(
        blocks, lambda block: [block[name].as_py() for name in by]
    ):
        md5 = ResumableMd5() if is_resumable else hashlib.md5(usedforsecurity=False)
        row_count = 0
        for block in group_blocks:
            if is_resumable and block["_state"].is_valid:
                md5 = ResumableMd5(block["_state"].as_py())
            else:
                md5.update(hexlify(block["digests"].as_buffer()))
            row_count += block["row_count"].as_py()
        values = [
            *group_key,
            row_count,
            md5.hexdigest(),
            *([md5.state] if is_resumable else []),
        ]
        yield pa.record_batch([[value] for value in values], schema=result)
