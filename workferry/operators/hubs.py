"""Hot key detection by row count, so that only skewed keys incur the cost of being split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from workferry.sources.scratch import stage

# Session config key and default for the maximum rows per key that a single task may process.
HOT_KEY_THRESHOLD_CONF = "spark.workferry.hubRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000


def hub_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def select_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the threshold. Only the key columns are read."""
    is_hot = col("count") > hub_rows(df.sparkSession)
    return df.groupBy(*keys).count().filter(is_hot).select(*keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Eagerly evaluate :func:`select_hot_keys`, returning None if there are no hot keys."""
    hot_keys = stage(select_hot_keys(df, keys), hubs=count("*"))
    if hot_keys.metrics["hubs"]:
        return hot_keys.rows
    hot_keys.discard()
    return None
