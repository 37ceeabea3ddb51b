"""Two-phase reconciliation job, run once before a migration and once after.

A marker row in the migration log indicates that a baseline is awaiting its post run. Both phases
update the marker last, so a run interrupted at any point can be safely retried.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from workferry.model import MIGRATION_LOG_SCHEMA, Tables
from workferry.operators.fingerprints import snapshot_tables
from workferry.plans.reconcile.comparison import (
    build_baseline,
    find_mismatches,
    upsert_post_snapshot,
    clear_post_snapshot,
)
from workferry.sources.csv_files import read_csv, write_csv_file
from workferry.sources.paths import Location, SharedPath
from workferry.sources.stored import StoredTable

log = logging.getLogger(__name__)

# The marker's id in the migration log, and the report's file name.
MARKER_ID = "Datacomparator"
REPORT_FILE = "PrePostMigDataComparision.csv"

_REPORT_SCHEMA = (
    "tablename string, premigrationcount long, postmigrationcount long, "
    "premigrationtablemd5 string, postmigrationtablemd5 string"
)


class ReconciliationState:
    """State persisted between reconciliation runs, stored outside the schema being compared."""

    def __init__(self, spark: SparkSession, state_dir: Location):
        state_path = SharedPath(spark, state_dir)
        self.log = StoredTable(spark, state_path / "migration_log")
        self.comparison = StoredTable(spark, state_path / "comparison")
        self._spark = spark

    def start_log(self, existing_log: DataFrame) -> None:
        """Initialize the log from an existing migration log, dropping markers from other runs."""
        self.log.replace(_without_markers(existing_log))

    def next_phase(self) -> str:
        """Return ``post`` if the log contains a marker, otherwise ``pre``."""
        if (
            self.log.exists()
            and not self.log.read().filter(col("id") == MARKER_ID).isEmpty()
        ):
            return "post"
        return "pre"

    def add_marker(self) -> None:
        values = (
            MARKER_ID,
            localtimestamp(),
            "Pre",
            "Post",
            __name__,
            "Awaiting the post run",
        )
        columns = [
            lit(value).alias(name)
            for name, value in zip(MIGRATION_LOG_SCHEMA.names, values)
        ]
        marker = self._spark.range(1, numPartitions=1).select(columns)
        self.log.replace(
            self.log.read().unionByName(marker) if self.log.exists() else marker
        )

    def remove_marker(self) -> None:
        self.log.replace(_without_markers(self.log.read()))


def reconcile(
    spark: SparkSession,
    discover_tables: Callable[[], Tables],
    state_dir: Location,
    report_dir: Location,
    exclude: Sequence[str] = (),
    on_step: Callable[[str], None] = log.info,
) -> str:
    """Run the next reconciliation phase and return its name.

    The ``pre`` phase stores every table's row count and digest as the new baseline. The ``post``
    phase upserts the current values and writes mismatched tables to the report file. The tables
    must not be modified during a run, since Spark has no snapshot isolation across tables.

    Args:
        discover_tables: Returns the schema's tables, for example via ``read_catalog_tables``.
        state_dir: Directory for job state. Must be the same in both runs.
        report_dir: Existing directory to write the report to.
        exclude: Tables to exclude from the report.
        on_step: Called with each step's name before it takes effect. May raise to abort the run.
    """
    report_path = SharedPath(spark, report_dir).require_folder()
    state = ReconciliationState(spark, state_dir)
    phase = state.next_phase()
    snapshot = snapshot_tables(spark, discover_tables())
    if phase == "pre":
        state.comparison.replace(
            build_baseline(snapshot), check=lambda _: on_step("store baseline")
        )
        on_step("add marker")
        state.add_marker()
    else:
        # Reset to the baseline: an interrupted post run may have recorded since-dropped tables.
        comparison = upsert_post_snapshot(
            clear_post_snapshot(state.comparison.read()), snapshot
        )
        stored_df = state.comparison.replace(
            comparison, check=lambda _: on_step("store comparison")
        )
        on_step("write report")
        write_csv_file(
            find_mismatches(stored_df, exclude), ["tablename"], report_path, REPORT_FILE
        )
        on_step("remove marker")
        state.remove_marker()
    return phase


def read_report(spark: SparkSession, report_dir: Location) -> DataFrame:
    """Read the report written by the latest post run."""
    return read_csv(spark, f"{report_dir}/{REPORT_FILE}", _REPORT_SCHEMA)


def _without_markers(log_df: DataFrame) -> DataFrame:
    return log_df.filter(~col("id").eqNullSafe(MARKER_ID))
