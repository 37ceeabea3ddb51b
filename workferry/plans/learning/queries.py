"""Machine learning queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from workferry.model import NUMBERED_TABLES
from workferry.plans.learning.hours import forecast_hours
from workferry.plans.learning.priority import suggest_priority
from workferry.plans.learning.rematch import rematch_lost_items
from workferry.sources.tables import read_source_and_migrated_tables, read_table


def actual_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final Actual Hours of each item with an estimate, training on completed items."""
    return forecast_hours(read_table(spark, data_dir, "work_item"))


def missing_priority_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a Priority for each item, training on items that already have one."""
    return suggest_priority(read_table(spark, data_dir, "work_item"))


def fuzzy_item_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each missing work item to its migrated id, if any, tolerating corrupted data."""
    return rematch_lost_items(
        *read_source_and_migrated_tables(spark, data_dir, NUMBERED_TABLES)
    )
