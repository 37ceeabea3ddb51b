"""SparkSession setup for the CLI and local runs.

These settings do not affect query results; any session returns the same rows.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults, applied only if not already set by the caller or the cluster.
_RUNTIME_CONFIG = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime stats show every partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_CLUSTER_RUNTIME_CONFIG = {
    # Streaming state holds one row per key, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_STARTUP_CONFIG = {
    # Wide generated expressions are built several times faster without call-site capture.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse plans, but generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_LOCAL_STARTUP_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_cluster_session() -> SparkSession:
    """Return the active session, or create one with the ``spark-submit`` master and resources."""
    return SparkSession.getActiveSession() or _get_or_create_session(
        _STARTUP_CONFIG, _RUNTIME_CONFIG | _CLUSTER_RUNTIME_CONFIG
    )


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with the Spark UI and console progress disabled by default."""
    startup_config = {
        "spark.master": f"local[{cores}]",
        **_STARTUP_CONFIG,
        **_LOCAL_STARTUP_CONFIG,
        **(settings or {}),
    }
    return _get_or_create_session(startup_config, _RUNTIME_CONFIG)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _get_or_create_session(
    startup_config: dict[str, str], runtime_config: dict[str, str]
) -> SparkSession:
    spark = (
        SparkSession.builder.appName("workferry")
        .config(map=startup_config)
        .getOrCreate()
    )
    for key, value in runtime_config.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
