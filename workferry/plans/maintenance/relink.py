"""Remap link endpoints to the new ids of work items renumbered by a migration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, count, explode

from workferry.functions.columns import zero_if_null
from workferry.sources.paths import Location
from workferry.sources.scratch import materialize

_ENDPOINT_COLUMNS = ("origin_id", "target_id")


def remap_link_endpoints(
    liaison: DataFrame, renumbered_items: DataFrame, repaired_path: Location
) -> DataFrame:
    """Write all links with every ``old_id`` replaced by its ``new_id``.

    Returns each id pair with the number of endpoints updated. Raises ``ValueError`` if an old id
    maps to multiple new ids, since the join would duplicate links.
    """
    id_mapping = materialize(
        renumbered_items.select("old_id", "new_id").dropna().distinct()
    )
    if conflict := id_mapping.groupBy("old_id").count().filter("count > 1").first():
        raise ValueError(f"{conflict.old_id} has more than one new id")

    repaired_df = liaison
    for endpoint in _ENDPOINT_COLUMNS:
        repaired_df = repaired_df.join(
            id_mapping.withColumnRenamed("old_id", endpoint), endpoint, "left"
        )
        repaired_df = repaired_df.withColumn(
            endpoint, coalesce("new_id", endpoint)
        ).drop("new_id")
    repaired_df.select(liaison.columns).write.parquet(str(repaired_path))

    endpoints = liaison.select(explode(array(*_ENDPOINT_COLUMNS)).alias("old_id"))
    endpoint_counts = endpoints.groupBy("old_id").agg(count("*").alias("repaired_ends"))
    return id_mapping.join(endpoint_counts, "old_id", "left").select(
        *id_mapping.columns, *zero_if_null("repaired_ends")
    )
