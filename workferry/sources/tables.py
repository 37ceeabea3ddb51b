"""Discover, read and validate tables in a folder of Parquet data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from workferry.concurrency import map_concurrently
from workferry.functions.columns import column
from workferry.functions.flags import parse_flag
from workferry.model import TRACKER_TABLES, Tables
from workferry.sources.paths import Location, SharedPath

TABLE_SUFFIX = ".parquet"
MIGRATED_SUFFIX = "_post"
# Skip entries whose name starts with an underscore or a dot, as Spark does.
VISIBLE_FILE_GLOB = "[^_.]*"


def table_path(folder: Location, name: str) -> str:
    """Return a table's path, ``<folder>/<name>.parquet``, which may be a file or a folder."""
    return f"{folder}/{name}{TABLE_SUFFIX}"


def read_table(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    """Read one table from a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: Location, names: Sequence[str] = TRACKER_TABLES
) -> Tables:
    """Read the given tables from a folder, keyed by name."""
    dfs = map_concurrently(spark, lambda name: read_table(spark, folder, name), names)
    return dict(zip(names, dfs))


def read_migrated(
    spark: SparkSession, folder: Location, names: Sequence[str] = TRACKER_TABLES
) -> Tables:
    """Read the migrated ``_post`` copies of the given tables, keyed by source table name."""
    migrated_tables = read_tables(
        spark, folder, [name + MIGRATED_SUFFIX for name in names]
    )
    return dict(zip(names, migrated_tables.values()))


def read_source_and_migrated_tables(
    spark: SparkSession, folder: Location, names: Sequence[str] = TRACKER_TABLES
) -> list[Tables]:
    """Return the source tables and their migrated copies, in that order."""
    readers = [read_tables, read_migrated]
    return map_concurrently(spark, lambda reader: reader(spark, folder, names), readers)


def read_folder_tables(spark: SparkSession, folder: Location) -> Tables:
    """Read every table currently in a folder."""
    entries = (
        SharedPath(spark, folder)
        .require_folder()
        .names(VISIBLE_FILE_GLOB + TABLE_SUFFIX)
    )
    return read_tables(
        spark, folder, [entry.removesuffix(TABLE_SUFFIX) for entry in entries]
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of job metadata as a local relation, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(
        pa.table(columns, to_arrow_schema(struct_type)), struct_type
    )


def create_table_names_df(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Create one ``table_name`` row per table, for reports that must include empty tables."""
    return create_local_df(
        spark, [(name,) for name in table_names], "table_name string"
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of ``df`` that appear in ``schema`` to their declared types."""

    def cast_column(name: str, data_type: DataType) -> Column:
        return (
            parse_flag(name)
            if isinstance(data_type, BooleanType)
            else column(name).cast(data_type)
        )

    matching_fields = [field for field in schema if field.name in df.columns]
    return df.withColumns(
        {f.name: cast_column(f.name, f.dataType) for f in matching_fields}
    )


def check_schemas(tables: Tables, expected_schemas: Mapping[str, StructType]) -> None:
    """Raise one ``ValueError`` listing all missing tables, missing columns and incompatible types."""
    errors = []
    for name, schema in expected_schemas.items():
        if name not in tables:
            errors.append(f"table {name} is missing")
            continue
        actual_types = {field.name: field.dataType for field in tables[name].schema}
        for field in schema:
            if field.name not in actual_types:
                errors.append(f"{name}.{field.name} is missing")
            elif not isinstance(
                actual_types[field.name], _get_compatible_types(field.dataType)
            ):
                expected = field.dataType.simpleString()
                actual = actual_types[field.name].simpleString()
                errors.append(f"{name}.{field.name} is {actual}, not {expected}")
    if errors:
        raise ValueError("; ".join(errors))


def _get_compatible_types(expected_type: DataType) -> tuple[type, ...]:
    match expected_type:
        case BooleanType():
            return (BooleanType, NumericType, StringType)
        case NumericType():
            return (NumericType,)
        case TimestampNTZType():
            return (TimestampNTZType, TimestampType, DateType)
        case _:
            return (type(expected_type),)
