"""Suggest a priority for work items that are missing one."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
)

from workferry.functions.flags import flag_label
from workferry.plans.learning.splits import assign_split

DEFAULT_PRIORITY = 3

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 16
# Light smoothing, since most hash buckets stay empty in a small training set.
_SMOOTHING = 0.1


def suggest_priority(work_item: DataFrame) -> DataFrame:
    """Return ``assignment_id, split, suggested_priority`` for every item.

    Fits Naive Bayes on tokens from the full description plus the calendar type. Training is a
    single counting pass, so the suggestions are deterministic for a given training set.
    """
    items = work_item.select(
        "id",
        "priority",
        assign_split(col("priority").between(1, 5)).alias("split"),
        _extract_terms(),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    items = hashing_tf.transform(items)
    training = items.filter(col("split") == "train")
    labels = sorted(
        row.priority for row in training.select("priority").distinct().collect()
    )
    if labels:
        items = (
            NaiveBayes(labelCol="priority", smoothing=_SMOOTHING)
            .fit(training)
            .transform(items)
        )
        # The prediction is an index into the sorted training labels.
        suggestion = get(lit(labels), col("prediction").cast("int"))
    else:
        suggestion = lit(DEFAULT_PRIORITY)
    return items.select(
        col("id").alias("assignment_id"),
        "split",
        suggestion.alias("suggested_priority"),
    )


def _extract_terms() -> Column:
    text = lower(coalesce("description", lit("")))
    words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
    return array_append(
        words, flag_label("include_weekends", "7 days", "5 days")
    ).alias("terms")
