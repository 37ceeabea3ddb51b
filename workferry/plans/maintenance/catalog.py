"""Drop a column from every table in the Spark catalog by rewriting the tables.

A rewritten table keeps its name, format and partition columns. A managed table's old files are
moved to its database's ``_superseded`` folder. An external table's old files stay in place, and the
new files are written to a sibling folder.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from workferry.concurrency import map_concurrently
from workferry.functions.columns import column, quote_identifier
from workferry.model import ROW_ID
from workferry.operators.fingerprints import verify_same_rows
from workferry.plans.maintenance.drop_column import REPORT, is_system_database
from workferry.sources.catalog import describe_table, list_table_names
from workferry.sources.named_files import SUPERSEDED
from workferry.sources.paths import Location, OwnedPath, SharedPath
from workferry.sources.tables import create_local_df

# Table name suffix for a verified copy that has not yet replaced the original.
_VERIFIED = "__verified"


@dataclass(frozen=True)
class _Table:
    database: str
    name: str

    def __str__(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.name)}"

    def sibling(self, suffix: str) -> "_Table":
        return _Table(self.database, self.name + suffix)


def drop_column_in_catalog(
    spark: SparkSession,
    marker_dir: Location,
    name: str = ROW_ID,
    database_pattern: str = "*",
) -> DataFrame:
    """Drop the column from all tables outside system databases, then write ``<name>.done``.

    ``database_pattern`` uses ``SHOW DATABASES LIKE`` syntax. Returns the final state of each table
    and view, with the action taken. Views are not rewritten, so the job fails before making changes
    if a view exposes the column. The job is idempotent and safe to rerun after an interruption.
    """
    done_marker = SharedPath(spark, marker_dir).require_folder() / f"{name}.done"
    database_names = [
        database.name for database in spark.catalog.listDatabases(database_pattern)
    ]

    def list_tables() -> list[_Table]:
        return [
            _Table(db, table)
            for db in database_names
            for table in list_table_names(spark, db)
        ]

    for table in list_tables():
        if table.name.endswith(_VERIFIED):
            _put_in_place(
                spark, _Table(table.database, table.name.removesuffix(_VERIFIED))
            )

    tables = list_tables()
    affected_tables = {
        table: describe_table(spark, str(table))
        for table in tables
        if not is_system_database(table.database)
        and name in spark.table(str(table)).columns
    }
    if views := [
        str(table)
        for table, metadata in affected_tables.items()
        if metadata["type"] == "VIEW"
    ]:
        raise ValueError(f"these views show {name} and would break: {', '.join(views)}")
    map_concurrently(
        spark,
        lambda table: _rewrite_table(spark, table, affected_tables[table], name),
        affected_tables,
    )

    def build_report_row(table: _Table) -> tuple:
        spark.catalog.refreshTable(str(table))
        df = spark.table(str(table))
        noop_action = "skipped" if is_system_database(table.database) else "untouched"
        action = "rewritten" if table in affected_tables else noop_action
        return table.database, table.name, action, df.count(), ",".join(df.columns)

    report_rows = map_concurrently(spark, build_report_row, tables)
    done_marker.touch()
    return create_local_df(spark, report_rows, REPORT)


def _rewrite_table(
    spark: SparkSession, table: _Table, metadata: dict, dropped_column: str
) -> None:
    spark.catalog.refreshTable(str(table))
    source_df = spark.table(str(table))
    output_df = source_df.select(
        *(column(name) for name in source_df.columns if name != dropped_column)
    )
    staging_path = OwnedPath(SharedPath(spark, metadata["location"]).parent, table.name)
    staging_table = _Table(table.database, staging_path.name.replace("-", "_"))

    partition_columns = [
        name for name in metadata.get("partition_columns", []) if name != dropped_column
    ]
    writer = output_df.write.format(metadata["provider"]).partitionBy(partition_columns)
    writer = writer.options(**metadata.get("storage_properties", {}))
    if (
        bucket_columns := metadata.get("bucket_columns")
    ) and dropped_column not in bucket_columns:
        writer = writer.bucketBy(metadata["num_buckets"], bucket_columns)
    if metadata["type"] == "EXTERNAL":
        writer = writer.option("path", str(staging_path))
    try:
        writer.saveAsTable(str(staging_table))
        verify_same_rows(output_df, spark.table(str(staging_table)), str(table))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        staging_path.remove()
        raise
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table.sibling(_VERIFIED)}")
    _put_in_place(spark, table)


def _put_in_place(spark: SparkSession, table: _Table) -> None:
    """Replace the table with its verified copy. The next run completes an interrupted swap."""
    verified_table = table.sibling(_VERIFIED)
    verified_metadata = describe_table(spark, str(verified_table))
    is_managed = verified_metadata["type"] == "MANAGED"
    if spark.catalog.tableExists(str(table)):
        current_metadata = describe_table(spark, str(table))
        if len(current_metadata["columns"]) > len(verified_metadata["columns"]):
            # Move the files first, because dropping a managed table would delete them.
            if (
                is_managed
                and (
                    current_path := SharedPath(spark, current_metadata["location"])
                ).exists()
            ):
                current_path.move_to(
                    OwnedPath(current_path.parent / SUPERSEDED, table.name)
                )
            spark.sql(f"DROP TABLE {table}")

    # Recreate the table, because not every catalog updates partition locations on rename.
    location_clause = "" if is_managed else "LOCATION :files"
    create_sql = (
        f"CREATE TABLE IF NOT EXISTS {table} LIKE {verified_table} {location_clause}"
    )
    spark.sql(create_sql, {"files": verified_metadata["location"]})
    if is_managed:
        source_path = SharedPath(spark, verified_metadata["location"])
        target_path = SharedPath(spark, describe_table(spark, str(table))["location"])
        for entry in source_path.names():
            (source_path / entry).move_to(target_path / entry)
    if verified_metadata.get("partition_columns"):
        spark.catalog.recoverPartitions(str(table))
    spark.sql(f"DROP TABLE {verified_table}")
