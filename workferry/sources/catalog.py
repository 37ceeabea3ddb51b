"""Access to schemas stored as databases in the Spark catalog."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from workferry.concurrency import map_concurrently
from workferry.functions.columns import quote_identifier
from workferry.model import Tables
from workferry.sources.paths import Location, OwnedPath, SharedPath
from workferry.sources.scratch import get_shared_folder
from workferry.sources.tables import table_path


def read_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Refresh and read every table and permanent view in a catalog database."""

    def refresh_and_read(name: str) -> DataFrame:
        qualified_name = f"{database}.{quote_identifier(name)}"
        # A stale file listing cached before the migration would hide the migration's changes.
        spark.catalog.refreshTable(qualified_name)
        return spark.table(qualified_name)

    table_names = list_table_names(spark, database)
    return dict(
        zip(table_names, map_concurrently(spark, refresh_and_read, table_names))
    )


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of the tables and permanent views in a catalog database."""
    rows = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    ).collect()
    return sorted(row.tableName for row in rows if not row.isTemporary)


def describe_table(spark: SparkSession, qualified_name: str) -> dict:
    """Return the catalog metadata of a table or view, such as its ``type`` and ``location``."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON").first()[0]
    )


@contextmanager
def database_of_views(
    spark: SparkSession, data_dir: Location, view_to_table: Mapping[str, str]
) -> Iterator[str]:
    """Create a temporary database of views over a directory's tables and yield its unique name."""
    location = OwnedPath(get_shared_folder(spark), "workferry")
    database, data_dir = location.name.replace("-", "_"), SharedPath(spark, data_dir)

    def create_view(view_name: str) -> None:
        quoted_path = quote_identifier(table_path(data_dir, view_to_table[view_name]))
        spark.sql(
            f"CREATE VIEW {database}.{quote_identifier(view_name)} AS SELECT * FROM parquet.{quoted_path}"
        )

    spark.sql(
        f"CREATE DATABASE {database} LOCATION :location", {"location": str(location)}
    )
    try:
        map_concurrently(spark, create_view, view_to_table)
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
