"""Helpers for building test DataFrames and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from workferry.model import SCHEMAS


def make_df(spark, rows, schema) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_tracker_tables(spark, **rows_by_table) -> dict[str, DataFrame]:
    """Create the five tracker tables, leaving a table empty if no rows are given for it."""
    return {
        name: make_df(spark, rows_by_table.get(name, []), schema)
        for name, schema in SCHEMAS.items()
    }


def row_multiset(rows) -> Counter:
    """Count the occurrences of each row in a DataFrame, Arrow table or list."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique.

    Each value is the second column, or a tuple of the remaining columns if there are several.
    """
    rows = df.collect()
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), "a key occurs twice"
    return values_by_key


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches(
    actual: pa.Table, expected: pa.Table, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that two tables have the same column names, types and rows, in any row order.

    Use `ignored_columns` for columns of `actual` that the reference SQL cannot compute.
    """
    actual = actual.drop_columns(list(ignored_columns))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_visible_files(directory: Path) -> dict[str, bytes]:
    """Return the contents of a directory's top-level files (those an importer sees) by name."""
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }
