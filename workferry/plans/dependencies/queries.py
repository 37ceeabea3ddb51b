"""Link graph reports over a directory of Parquet tables. Traversal depth is unlimited."""

from pyspark.sql import DataFrame, SparkSession

from workferry.model import ITEM_TABLES
from workferry.plans.dependencies import groups, schedule
from workferry.sources.tables import read_tables

_GRAPH = ("work_item", "liaison")


def dependency_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successors that start before a predecessor ends, with calendar and working day overlap."""
    return schedule.find_date_conflicts(**read_tables(spark, data_dir, _GRAPH))


def dependency_import_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign import waves in topological order, so predecessors load before their successors."""
    return schedule.assign_import_waves(**read_tables(spark, data_dir, _GRAPH))


def dependency_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's earliest start and the longest path through it, in estimated hours."""
    return schedule.compute_critical_path(**read_tables(spark, data_dir, _GRAPH))


def lost_item_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find migrated items that depend, directly or transitively, on an item lost in migration."""
    return schedule.compute_loss_impact(
        **read_tables(spark, data_dir, [*_GRAPH, "work_item_post"])
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of items with circular dependencies, which have no valid import order."""
    return groups.find_cycle_groups(**read_tables(spark, data_dir, _GRAPH))


def association_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of associated items, each of which can be imported as one batch."""
    return groups.find_association_groups(**read_tables(spark, data_dir, _GRAPH))


def mission_move_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of missions that must be migrated together."""
    return groups.find_mission_groups(
        read_tables(spark, data_dir, [*ITEM_TABLES, "liaison"])
    )
