"""Export a work-tracking database, prepare its migration and verify the result."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from workferry.model import ROW_ID, Tables
from workferry.operators.chunking import DEFAULT_MAX_ROWS
from workferry.plans.dependencies import queries as dependency_queries
from workferry.plans.estimates import queries as estimate_queries
from workferry.plans.export import queries as export_queries
from workferry.plans.export.job import export_missions
from workferry.plans.export.layouts import DATABASE_TYPES, LAYOUTS
from workferry.plans.export.refresh import refresh_export
from workferry.plans.export.strict import export_by_row_count
from workferry.plans.extract.database import extract_tracker
from workferry.plans.extract.dump import load_articles
from workferry.plans.extract.schema_copy import copy_schema
from workferry.plans.folders import queries as folder_queries
from workferry.plans.learning import queries as learning_queries
from workferry.plans.maintenance import queries as maintenance_queries
from workferry.plans.maintenance.catalog import drop_column_in_catalog
from workferry.plans.maintenance.drop_column import drop_column_everywhere
from workferry.plans.maintenance.purge import purge_tables
from workferry.plans.reconcile import queries as reconcile_queries
from workferry.plans.reconcile.job import reconcile
from workferry.plans.steps import digests, files, items
from workferry.session import get_cluster_session
from workferry.sources.catalog import read_catalog_tables
from workferry.sources.database import Database
from workferry.sources.tables import read_folder_tables
from workferry.streaming import queries as stream_queries

log = logging.getLogger(__name__)

_QUERY_MODULES = (
    export_queries,
    folder_queries,
    reconcile_queries,
    maintenance_queries,
    dependency_queries,
    stream_queries,
    estimate_queries,
    learning_queries,
    items,
    files,
    digests,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name. Each reads a directory of Parquet tables."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(args)


def _export(args: argparse.Namespace) -> None:
    """Export each mission's non-deleted work items as import-ready CSV files."""
    if args.split != "key-range" and (args.resume or args.batches != 1):
        raise SystemExit("--resume and --batches need --split key-range")
    spark = get_cluster_session()
    if args.database:
        tables = extract_tracker(spark, args.database, args.work_item_table)
    else:
        tables = dict(_discover_tables(spark, args))
        if args.work_item_table not in tables:
            raise ValueError(f"table {args.work_item_table} is missing")
        tables["work_item"] = tables[args.work_item_table]

    source_type = args.database.database_type if args.database else "postgresql"
    database_type = args.database_type or source_type
    options = {
        "layout": args.layout,
        "database_type": database_type,
        "hour24": args.hour24,
    }
    if args.split == "key-range":
        options |= {"resume": args.resume, "batches": args.batches}
        export_missions(tables, args.path, args.rows, **options)
    elif args.split == "row-count":
        export_by_row_count(tables, args.path, args.rows, **options)
    else:
        refresh_export(tables, args.path, **options)
    log.info("the export in %s is complete", args.path)


def _reconcile(args: argparse.Namespace) -> None:
    """Store a baseline before a migration, or report the tables that differ after it."""
    spark = get_cluster_session()
    phase = reconcile(
        spark,
        lambda: _discover_tables(spark, args),
        args.state,
        args.report,
        args.exclude,
    )
    log.info("the %s-migration run is complete", phase)


def _drop_column(args: argparse.Namespace) -> None:
    """Drop a column by rewriting all tables outside the system databases."""
    spark = get_cluster_session()
    if args.warehouse:
        _print_summary(drop_column_everywhere(spark, args.warehouse, args.column))
    else:
        done_dir = args.done or spark.conf.get("spark.sql.warehouse.dir")
        _print_summary(
            drop_column_in_catalog(spark, done_dir, args.column, args.catalog)
        )


def _copy(args: argparse.Namespace) -> None:
    """Copy every table in a database schema, publishing each once it matches its source."""
    _print_summary(
        copy_schema(get_cluster_session(), args.database, args.to, args.schema)
    )


def _purge(args: argparse.Namespace) -> None:
    """Split the tables into rows to migrate and an archive of deleted rows."""
    _print_summary(
        purge_tables(
            _discover_tables(get_cluster_session(), args), args.kept, args.archive
        )
    )


def _load_articles(args: argparse.Namespace) -> None:
    """Load a CSV dump of the articles and quarantine rows that cannot be exported."""
    loaded_df = load_articles(
        get_cluster_session(), args.dump, args.table, args.quarantine
    )
    _print_summary(loaded_df.groupBy("load_status").count())


def _query(args: argparse.Namespace) -> None:
    """Run a named query and write its result as Parquet."""
    named_queries()[args.name](get_cluster_session(), args.tables).write.parquet(
        args.out
    )


def _list(args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, function in named_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _discover_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.catalog:
        return read_catalog_tables(spark, args.catalog)
    if args.database:
        return args.database.tables(spark)
    return read_folder_tables(spark, args.tables)


def _database(config_path: str) -> Database:
    return Database(**json.loads(Path(config_path).read_text()))


def _print_summary(summary_df: DataFrame) -> None:
    summary_df.show(summary_df.count(), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("workferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, requires_source: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if requires_source:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--tables", help="a folder of <name>.parquet tables"
            )
            source_group.add_argument("--catalog", help="a database of Spark's catalog")
            source_group.add_argument(
                "--database", type=_database, help="a JSON file of JDBC settings"
            )
        return subparser.add_argument

    add_arg = add_command("export", _export, requires_source=True)
    add_arg("-p", "--path", required=True, help="an existing folder for the files")
    add_arg(
        "-r",
        "--rows",
        type=int,
        default=DEFAULT_MAX_ROWS,
        help="the row limit (%(default)s)",
    )
    add_arg(
        "--split",
        choices=["key-range", "row-count", "none"],
        default="key-range",
        help="how large missions are split; none rewrites only the missions that changed",
    )
    add_arg(
        "--database-type",
        choices=DATABASE_TYPES,
        help="the CSV dialect, if not the source's own",
    )
    add_arg(
        "--layout",
        choices=LAYOUTS,
        help="the column order, if not the database type's own",
    )
    add_arg(
        "--hour24",
        action="store_true",
        help="print creation times on the 24-hour clock",
    )
    add_arg(
        "--batches",
        type=int,
        default=1,
        help="finish key-range missions in this many steps",
    )
    add_arg(
        "--resume",
        action="store_true",
        help="keep what a stopped key-range export finished",
    )
    add_arg(
        "--work-item-table",
        default="work_item",
        help="the source's name for the work items",
    )

    add_arg = add_command("reconcile", _reconcile, requires_source=True)
    add_arg(
        "--state",
        required=True,
        help="the folder that carries the baseline between the runs",
    )
    add_arg("--report", required=True, help="an existing folder for the report")
    add_arg(
        "--exclude", nargs="*", default=[], help="tables to leave out of the report"
    )

    add_arg = add_command("drop-column", _drop_column)
    add_location_arg = (
        subparsers.choices["drop-column"]
        .add_mutually_exclusive_group(required=True)
        .add_argument
    )
    add_location_arg(
        "--warehouse", help="a folder of databases, each a folder of tables"
    )
    add_location_arg(
        "--catalog",
        nargs="?",
        const="*",
        help="Spark's catalog, or its databases of a pattern",
    )
    add_arg(
        "--done",
        help="with --catalog, the folder for the done file (the catalog's warehouse)",
    )
    add_arg("--column", default=ROW_ID, help="the column to drop (%(default)s)")

    add_arg = add_command("copy", _copy)
    add_arg(
        "--database", type=_database, required=True, help="a JSON file of JDBC settings"
    )
    add_arg("--schema", help="the schema, if not the connection's own")
    add_arg("--to", required=True, help="the folder for the stored tables")

    add_arg = add_command("purge", _purge, requires_source=True)
    add_arg("--kept", required=True, help="the folder for the kept tables")
    add_arg("--archive", required=True, help="the folder for the archived tables")

    add_arg = add_command("load-articles", _load_articles)
    add_arg("--dump", required=True, help="a CSV file or a folder of them")
    add_arg("--table", required=True, help="a new path for the loaded rows")
    add_arg("--quarantine", required=True, help="a new path for the other rows")

    add_arg = add_command("query", _query)
    add_arg("name", choices=named_queries(), metavar="name")
    add_arg("--tables", required=True, help="a folder of <name>.parquet tables")
    add_arg("--out", required=True, help="a new path for the result")

    add_command("list", _list)
    return parser
