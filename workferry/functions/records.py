"""Serialize rows to PostgreSQL's record text format, such as ``(1,,"","a b")``, and hash them.

The format distinguishes nulls from empty values and preserves column boundaries, and a database
can compute the same MD5 digest for comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    map_entries,
    md5,
    replace,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from workferry.functions.columns import column, content_fields
from workferry.functions.dates import from_microseconds

# Patterns matching record fields and array elements that must be double-quoted.
_FIELD_NEEDS_QUOTES = r'[\x09-\x0d ,()"\\]'
_ELEMENT_NEEDS_QUOTES = r'[\x09-\x0d ,{}"\\]|\A(?i:null)?\z'


def row_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Serialize each row as record text, by default using all columns except the hidden row ID."""
    fields = content_fields(df, columns)
    return _format_record(
        [_format_field(column(field.name), field.dataType) for field in fields]
    )


def row_md5(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return the lowercase hex MD5 digest of the UTF-8 encoded :func:`row_text`."""
    return md5(row_text(df, columns))


def value_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value of any type as unquoted text, preserving nulls."""
    match data_type:
        case BooleanType():
            return when(value, "t").when(~value, "f")
        case BinaryType():
            return concat(lit("\\x"), lower(F.hex(value)))
        case TimestampType():
            return concat(
                from_microseconds(unix_micros(value)).cast("string"), lit("+00")
            )
        case StructType():
            fields = [
                _format_field(value[field.name], field.dataType) for field in data_type
            ]
            return when(value.isNotNull(), _format_record(fields))
        case ArrayType():
            return _format_array(
                transform(
                    value, lambda item: _format_element(item, data_type.elementType)
                )
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            entries = transform(
                map_entries(value), lambda item: _format_element(item, entry_type)
            )
            return _format_array(array_sort(entries))
        case _:
            # Unlike cast, try_cast formats decimals without an exponent under any session config.
            return value.try_cast("string")


def _format_record(fields: Sequence[Column]) -> Column:
    return concat(lit("("), concat_ws(",", *fields), lit(")"))


def _format_array(elements: Column) -> Column:
    return concat(lit("{"), array_join(elements, ","), lit("}"))


def _format_field(value: Column, data_type: DataType) -> Column:
    text = value_text(value, data_type)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        text = concat(lit('"'), text, lit('"'))
    elif isinstance(data_type, (StructType, BinaryType)):
        text = _quote_text(text, '""')
    elif not isinstance(data_type, (NumericType, BooleanType, DateType)):
        needs_quotes = (text == "") | text.rlike(_FIELD_NEEDS_QUOTES)
        text = when(needs_quotes, _quote_text(text, '""')).otherwise(text)
    return coalesce(text, lit(""))


def _format_element(value: Column, data_type: DataType) -> Column:
    text = value_text(value, data_type)
    if not isinstance(data_type, ArrayType):
        text = when(
            text.rlike(_ELEMENT_NEEDS_QUOTES), _quote_text(text, '\\"')
        ).otherwise(text)
    return coalesce(text, lit("NULL"))


def _quote_text(text: Column, escaped_quote: str) -> Column:
    escaped = replace(text, lit("\\"), lit("\\\\"))
    escaped = replace(escaped, lit('"'), lit(escaped_quote))
    return concat(lit('"'), escaped, lit('"'))
