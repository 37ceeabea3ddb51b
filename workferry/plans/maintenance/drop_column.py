"""Drop a column from every table in a warehouse, as required for ``oid`` before an upgrade.

A warehouse is a folder of databases, each a folder of ``<name>.parquet`` tables. A rewritten
table's old files are kept in its database's ``_superseded`` folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from workferry.concurrency import map_concurrently
from workferry.functions.columns import column
from workferry.model import ROW_ID
from workferry.operators.fingerprints import verify_same_rows
from workferry.sources.named_files import SUPERSEDED
from workferry.sources.paths import Location, OwnedPath, SharedPath, temporary_folder
from workferry.sources.tables import TABLE_SUFFIX, VISIBLE_FILE_GLOB, create_local_df

# The server's system database and the name prefix of its template databases.
SYSTEM_DATABASE = "postgres"
TEMPLATE_PREFIX = "template"

REPORT = "database_name string, table_name string, action string, row_count long, column_names string"

_VERIFIED = "_verified"


def is_system_database(database: str) -> bool:
    """Return whether this is a system or template database, which an upgrade must not modify."""
    return database == SYSTEM_DATABASE or database.startswith(TEMPLATE_PREFIX)


def drop_column_everywhere(
    spark: SparkSession, warehouse_dir: Location, name: str = ROW_ID
) -> DataFrame:
    """Drop the column from all tables outside system databases, then write ``<name>.done``.

    Returns the final state of each table, with the action taken. The job is idempotent and safe to
    rerun after an interruption; tables without the column are never rewritten.
    """
    warehouse = SharedPath(spark, warehouse_dir).require_folder()
    databases = [
        entry
        for entry in warehouse.names(VISIBLE_FILE_GLOB)
        if (warehouse / entry).is_folder()
    ]
    for database in databases:
        for entry in (warehouse / database / _VERIFIED).names(VISIBLE_FILE_GLOB):
            _put_in_place(warehouse / database, entry)

    def process_table(table: tuple[str, str]) -> tuple:
        database, entry = table
        rows = _read(warehouse / database / entry)
        if is_system_database(database):
            action, row_count = "skipped", rows.count()
        elif name not in rows.columns:
            action, row_count = "untouched", rows.count()
        else:
            rows = rows.select(
                *(
                    column(column_name)
                    for column_name in rows.columns
                    if column_name != name
                )
            )
            action = "rewritten"
            row_count = _replace_table(warehouse / database, entry, rows)
        return (
            database,
            entry.removesuffix(TABLE_SUFFIX),
            action,
            row_count,
            ",".join(rows.columns),
        )

    tables = [
        (database, entry)
        for database in databases
        for entry in (warehouse / database).names(VISIBLE_FILE_GLOB + TABLE_SUFFIX)
    ]
    report_rows = map_concurrently(spark, process_table, tables)
    (warehouse / f"{name}.done").touch()
    return create_local_df(spark, report_rows, REPORT)


def _read(table: SharedPath) -> DataFrame:
    """Read a table with string partition columns, as type inference would conflate 007 and 7."""
    rows = table.spark.read.parquet(str(table), mergeSchema=True)
    if not (partition_columns := _discover_partition_columns(table)):
        return rows
    fields = [
        StructField(f.name, StringType()) if f.name in partition_columns else f
        for f in rows.schema
    ]
    return table.spark.read.schema(StructType(fields)).parquet(str(table))


def _replace_table(database: SharedPath, entry: str, rows: DataFrame) -> int:
    partition_columns = [
        name
        for name in _discover_partition_columns(database / entry)
        if name in rows.columns
    ]
    with temporary_folder(database, "_staging") as staging_dir:
        staging_path = staging_dir / entry
        rows.write.parquet(str(staging_path), partitionBy=partition_columns)
        row_count = verify_same_rows(rows, _read(staging_path), entry)
        staging_path.move_to(database / _VERIFIED / entry)
    _put_in_place(database, entry)
    return row_count


def _put_in_place(database: SharedPath, entry: str) -> None:
    """Replace the table with its verified copy. The next run completes an interrupted swap."""
    table = database / entry
    if table.exists():
        table.move_to(OwnedPath(database / SUPERSEDED, entry))
    (database / _VERIFIED / entry).move_to(table)


def _discover_partition_columns(table: SharedPath) -> list[str]:
    partition_dirs = table.names("*=*") if table.is_folder() else []
    if not partition_dirs:
        return []
    return [
        partition_dirs[0].partition("=")[0],
        *_discover_partition_columns(table / partition_dirs[0]),
    ]
