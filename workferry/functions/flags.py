"""Column expressions for flags stored as booleans, numbers or strings."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from workferry.functions.columns import ColumnOrName, column


def parse_flag(flag: ColumnOrName) -> Column:
    """Parse true/false, t/f, yes/no, y/n or 1/0 as a boolean; any other string becomes null."""
    return column(flag).try_cast("boolean")


def is_not_deleted(deleted_col: ColumnOrName = "is_deleted") -> Column:
    """Return true where the soft-delete flag is false. Rows with a null flag fail the filter."""
    return ~parse_flag(deleted_col)


def is_set(flag: ColumnOrName) -> Column:
    """Return true where the flag is true, and false where it is false or null."""
    return parse_flag(flag).eqNullSafe(True)


def flag_label(flag: ColumnOrName, true_label: str, false_label: str) -> Column:
    """Return ``true_label`` where the flag is true, ``false_label`` where it is false or null."""
    return when(parse_flag(flag), true_label).otherwise(false_label)
