"""Deterministic split of work items into training, test and unlabelled scoring sets."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when


def assign_split(is_labelled: Column) -> Column:
    """Assign ``test`` to labelled ids ending in 0 or 5, else ``train``; ``score`` if unlabelled."""
    is_holdout = substring("id", -1, 1).isin("0", "5")
    return (
        when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("score")
    )
