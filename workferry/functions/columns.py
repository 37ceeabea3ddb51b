"""Helpers for referencing columns of tables whose schemas are only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField

from workferry.model import ROW_ID

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def content_fields(
    df: DataFrame, names: Sequence[str] | None = None
) -> list[StructField]:
    """Return the named schema fields, or by default all fields except the hidden row id."""
    if names is not None:
        return [df.schema[name] for name in names]
    return [field for field in df.schema if field.name != ROW_ID]


def zero_if_null(*names: str) -> list[Column]:
    """Coalesce counts and sums left null by an outer join to 0, as longs with the same names."""
    return [coalesce(name, lit(0)).cast("long").alias(name) for name in names]
