"""String column helpers. "Space" means U+0020 only; tabs and line breaks count as content."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    lit,
    replace,
    size,
    translate,
    trim,
    when,
)

from workferry.functions.columns import ColumnOrName, column


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return coalesce(trim(column(text)) == "", lit(True))


def default_if_blank(text: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return ``fallback`` if the string is blank, otherwise the untrimmed string."""
    return when(is_blank(text), column(fallback)).otherwise(column(text))


def sentinel_to_null(text: ColumnOrName, sentinel: str) -> Column:
    """Replace a sentinel that represents a missing value with null."""
    return when(column(text) != sentinel, column(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column(text), string.ascii_uppercase, string.ascii_lowercase)


def remove_carriage_returns(text: ColumnOrName) -> Column:
    """Remove all carriage returns, which converts CRLF to LF."""
    return replace(column(text), lit("\r"), lit(""))


def join_non_null(values: ColumnOrName, separator: str) -> Column:
    """Concatenate an array's non-null strings, or return null if there are none."""
    non_null_values = array_compact(column(values))
    return when(size(non_null_values) > 0, array_join(non_null_values, separator))
