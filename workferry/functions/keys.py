"""Extract numeric keys from ids such as ``task1207`` and bucket them into key ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    pmod,
    raise_error,
    substr,
    when,
)

from workferry.functions.columns import ColumnOrName, column

PREFIX_LENGTH = 4


def numeric_key(id_: ColumnOrName, prefix_length: int = PREFIX_LENGTH) -> Column:
    """Parse the integer after the id's prefix. A malformed id raises an error that includes it."""
    digits = substr(column(id_), lit(prefix_length + 1))
    key = when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("long"))
    return coalesce(key, raise_error(format_string("malformed id: %s", column(id_))))


def numeric_key_or_default(
    id_: ColumnOrName, default: int, prefix_length: int = PREFIX_LENGTH
) -> Column:
    """Parse the id's suffix if it is 1 to 18 digits, else return ``default``; for corrupt data."""
    digits = substr(column(id_), lit(prefix_length + 1))
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("long")).otherwise(
        default
    )


def range_start(
    key: ColumnOrName, width: Column | int, origin: Column | int = 0
) -> Column:
    """Return the first key of the ``width``-key range containing ``key``, aligned to ``origin``."""
    return column(key) - pmod(column(key) - origin, lit(width))


def key_range_chunk(key: ColumnOrName, min_key: ColumnOrName, max_rows: int) -> Column:
    """Return the first key of the export range containing ``key``.

    Both bounds are inclusive, so each range spans ``max_rows + 1`` keys.
    """
    return range_start(key, max_rows + 1, column(min_key))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return call_function("div", column(dividend), lit(divisor))
