"""Forecast a work item's actual hours at completion."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from workferry.functions.flags import is_set
from workferry.functions.text import is_blank
from workferry.plans.learning.splits import assign_split
from workferry.sources.scratch import stage

# A small ridge penalty keeps the fit well-defined when a feature has zero variance.
_RIDGE_PENALTY = 1e-4
# Aggregation order is nondeterministic; rounding keeps floating-point noise out of the forecasts.
_DECIMALS = 6


def forecast_hours(work_item: DataFrame) -> DataFrame:
    """Return ``assignment_id, split, predicted_hours`` for every item with an estimate.

    Fits a linear regression on completed items to predict the log ratio of actual to estimated
    hours. Falls back to the original estimate if there are no training rows.
    """
    is_completed = (col("percent_complete") == 100) & (col("required_hours") > 0)
    items = work_item.filter(col("estimated_hours") > 0).withColumns(
        {
            "split": assign_split(is_completed),
            "features": array_to_vector(_build_features()),
        }
    )
    log_overrun = log(col("required_hours") / col("estimated_hours")).alias("label")
    training = stage(
        items.filter(col("split") == "train").select("features", log_overrun),
        least=F.min("label"),
        most=F.max("label"),
    )
    min_label, max_label = (
        training.metrics[bound] or 0.0 for bound in ("least", "most")
    )
    if min_label == max_label:
        scored = items.withColumn("prediction", lit(min_label))
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            training.rows
        )
        scored = model.transform(items)
    training.discard()
    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    predicted_hours = col("estimated_hours") * exp(
        F.round(clipped_prediction, _DECIMALS)
    )
    return scored.select("id", "split", predicted_hours).toDF(
        "assignment_id", "split", "predicted_hours"
    )


def _build_features() -> Column:
    """Build the feature array from values available before an item is completed."""
    planned_days = datediff(
        col("end_date").cast("date"), col("start_date").cast("date")
    )
    # A negative duration, or one longer than a year, is a data entry error or a placeholder.
    has_valid_schedule = is_set(planned_days.between(0, 366))
    log_days_per_hour = log((planned_days + 1) / col("estimated_hours"))
    features = [
        log("estimated_hours"),
        has_valid_schedule,
        when(has_valid_schedule, log_days_per_hour).otherwise(0),
        is_set("include_weekends"),
        *(col("priority").eqNullSafe(priority) for priority in range(1, 6)),
        *(
            ~is_blank(column)
            for column in ("description", "planned", "accomplishments", "issues")
        ),
    ]
    return array(*(feature.cast("double") for feature in features))
