"""128-bit row hashes and order-independent digests of sets of rows.

A digest is computed from the row count and the sums of the high and low halves of the row hashes.
Sums merge across tasks and batches in constant memory and, unlike XOR, do not cancel out duplicate
rows. Digests detect accidental corruption; they do not protect against deliberate tampering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    count,
    lit,
    md5,
    rtrim,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from workferry.functions.columns import ColumnOrName, column, content_fields
from workferry.functions.records import row_md5, value_text

_DIRECTLY_HASHABLE_TYPES = (
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    TimestampNTZType,
    TimestampType,
)
# A sum of 22-bit limbs fits in a long for at least two trillion rows.
_LIMB_BITS = 22
_LIMB_MASK = 2**_LIMB_BITS - 1


def row_hash(table: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Compute a fast row hash as ``struct<high, low>``, excluding the hidden row id by default.

    The hash depends on column order but not on column names. Integers and decimals are hashed by
    value, regardless of type.
    """
    return hash_fields(
        [(column(f.name), f.dataType) for f in content_fields(table, columns)]
    )


def hash_fields(fields: Sequence[tuple[Column, DataType]]) -> Column:
    """Compute :func:`row_hash` over arbitrary ``(column, data type)`` pairs."""
    hash_inputs = []
    for value, data_type in fields:
        # xxhash64 skips nulls, so without a null marker (x, null) and (null, x) would collide.
        hash_inputs += [value.isNull(), *_to_hashable_columns(value, data_type)]
    high = xxhash64(lit(1), *hash_inputs)
    low = xxhash64(lit(2), *hash_inputs)
    return struct(high.alias("high"), low.alias("low"))


def portable_row_hash(table: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Compute the MD5 of each serialized row as ``struct<high, low>``.

    This is slower than :func:`row_hash`, but a database can compute the same hash.
    """
    digest = row_md5(table, columns)
    high, low = (conv(digest.substr(pos, 16), 16, -10).cast("long") for pos in (1, 17))
    return struct(high.alias("high"), low.alias("low"))


def rows_digest(hashes: ColumnOrName) -> Column:
    """Aggregate non-null row hashes into a 32-character hex digest, or null if there are none."""
    halves = [column(hashes)[half] for half in ("high", "low")]
    row_count = count(halves[0])
    totals = [row_count, *map(_unsigned_sum, halves)]
    return when(
        row_count > 0, md5(concat_ws(":", *(total.cast("string") for total in totals)))
    )


def _unsigned_sum(value: Column) -> Column:
    """Sum longs exactly as unsigned values, using limbs because summing decimals is slower."""
    return sum(
        F.sum(shiftrightunsigned(value, shift).bitwiseAND(_LIMB_MASK)).cast(
            "decimal(19,0)"
        )
        * 2**shift
        for shift in range(0, 64, _LIMB_BITS)
    )


def _to_hashable_columns(value: Column, data_type: DataType) -> list[Column]:
    """Normalize a value into columns for hashing, at most one of which is non-null."""
    if isinstance(data_type, IntegralType):
        return [value.cast("long")]
    if isinstance(data_type, _DIRECTLY_HASHABLE_TYPES):
        return [value]
    text = value_text(value, data_type)
    if isinstance(data_type, DecimalType):
        # Some databases return every integer as a decimal, with or without trailing zeros.
        if data_type.scale:
            text = rtrim(rtrim(text, lit("0")), lit("."))
        long_value = text.try_cast("long")
        return [long_value, when(long_value.isNull(), text)]
    return [text]
