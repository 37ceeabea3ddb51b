"""Hourly replication lag metrics, used to choose a cutover time.

Window functions run within each minute and then over per-minute aggregates. This avoids sorting
an entire table or hot key in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    struct,
    when,
)

from workferry.functions.dates import from_microseconds, to_microseconds
from workferry.functions.keys import integer_divide
from workferry.operators.compare import union_sides, when_side
from workferry.operators.ranking import with_row_number
from workferry.operators.relations import union_all
from workferry.plans.changes import ROW_KEY_COLUMNS, get_change_versions
from workferry.sources.scratch import materialize

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_PERCENTILES = {"p50_lag_us": 50, "p99_lag_us": 99, "max_lag_us": 100}


def build_lag_report(source_feed: DataFrame, target_feed: DataFrame) -> DataFrame:
    """Compute arrival counts, lag and peak backlog per table and hour with source changes.

    A source change arrives with the first target change, committed at the same time or later, that
    has the same row key and content. Percentiles are exact. Changes that never arrive are not
    counted as in flight.
    """
    hour = struct(
        "table_name", _truncate_time("sent", _MICROS_PER_HOUR).alias("start")
    ).alias("hour")
    changes = materialize(
        _match_change_arrivals(source_feed, target_feed).select("*", hour)
    )
    totals = materialize(
        changes.groupBy("hour").agg(
            count("*").alias("changes"), count("landed").alias("arrived")
        )
    )
    lags = changes.dropna(subset="landed").selectExpr("hour", "landed - sent AS lag")

    def percentile(percent: int) -> Column:
        rank = integer_divide(col("arrived") * percent + 99, 100)
        return F.max(when(col("position") == rank, col("lag")))

    percentiles = (
        with_row_number(lags, "hour", ["lag"])
        .join(totals, "hour")
        .groupBy("hour")
        .agg(
            *(percentile(percent).alias(name) for name, percent in _PERCENTILES.items())
        )
    )
    report = totals.join(percentiles, "hour", "left").join(
        _compute_peak_backlog(changes, totals), "hour"
    )
    hour_start = from_microseconds(col("hour.start")).alias("hour_start")
    return report.select(
        "hour.table_name",
        hour_start,
        "changes",
        "arrived",
        *_PERCENTILES,
        "peak_in_flight",
    )


def _truncate_time(time_col: str, unit_micros: int) -> Column:
    return col(time_col) - pmod(time_col, lit(unit_micros))


def _match_change_arrivals(source_feed: DataFrame, target_feed: DataFrame) -> DataFrame:
    """Return each source change's commit (``sent``) and arrival (``landed``) in microseconds."""
    version = struct(*ROW_KEY_COLUMNS, "content").alias("version")
    commit_counts = materialize(
        union_sides(get_change_versions(source_feed), get_change_versions(target_feed))
        .groupBy(version, to_microseconds("committed_at").alias("sent"))
        .agg(
            count(when_side("pre")).alias("commits"),
            count(when_side("post")).alias("landings"),
        )
        .withColumn("minute", _truncate_time("sent", _MICROS_PER_MINUTE))
    )
    first_arrival = F.min(when(col("landings") > 0, col("sent")))
    minute_window = Window.partitionBy("version").orderBy(desc("minute"))
    later_arrival = F.min("first").over(
        minute_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    per_minute = commit_counts.groupBy("version", "minute").agg(
        first_arrival.alias("first")
    )
    same_minute_arrival = first_arrival.over(
        Window.partitionBy("version", "minute").orderBy(desc("sent"))
    )
    return (
        commit_counts.join(
            per_minute.withColumn("afterwards", later_arrival), ["version", "minute"]
        )
        .withColumn("landed", coalesce(same_minute_arrival, "afterwards"))
        .withColumn("commit", explode(array_repeat("sent", col("commits").cast("int"))))
        .select("version.table_name", "sent", "landed")
    )


def _compute_peak_backlog(changes: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute the peak in-flight count per ``hour``, including backlog from earlier hours."""
    arrived = changes.dropna(subset="landed")
    events = [
        arrived.selectExpr("table_name", "sent AS time", "1 AS step"),
        arrived.selectExpr("table_name", "landed AS time", "-1 AS step"),
        hours.selectExpr("hour.table_name", "hour.start AS time", "0 AS step"),
    ]
    deltas = (
        union_all(events).groupBy("table_name", "time").agg(F.sum("step").alias("step"))
    )
    running_delta = F.sum("step").over(
        Window.partitionBy("table_name", "minute").orderBy("time")
    )
    prior_backlog = F.sum("step").over(
        Window.partitionBy("table_name").orderBy("minute")
    ) - col("step")
    return (
        deltas.withColumn("minute", _truncate_time("time", _MICROS_PER_MINUTE))
        .withColumn("rise", running_delta)
        .groupBy("table_name", "minute")
        .agg(F.sum("step").alias("step"), F.max("rise").alias("rise"))
        .withColumn("peak", prior_backlog + col("rise"))
        .groupBy(
            struct(
                "table_name", _truncate_time("minute", _MICROS_PER_HOUR).alias("start")
            ).alias("hour")
        )
        .agg(F.max("peak").alias("peak_in_flight"))
    )
