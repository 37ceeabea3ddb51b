"""Deduplicate ids that were loaded more than once by retried batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when

from workferry.concurrency import run_concurrently
from workferry.functions.columns import content_fields
from workferry.functions.hashing import row_hash
from workferry.sources.paths import Location
from workferry.sources.scratch import materialize


def remove_duplicates(
    loaded_df: DataFrame,
    source_df: DataFrame,
    cleaned_path: Location,
    quarantine_path: Location,
) -> DataFrame:
    """Write ``loaded_df`` deduplicated by id, and quarantine every removed row.

    For each duplicate id, one row is kept if all copies are identical or if it matches the source
    row. Otherwise all copies are quarantined. Returns each duplicate id with its ``resolution``.
    """
    content_columns = [field.name for field in content_fields(loaded_df)]
    duplicate_ids = materialize(loaded_df.groupBy("id").count().filter("count > 1"))
    # Materialized surrogate keys distinguish identical rows without a window partitioned by id.
    duplicates = materialize(
        loaded_df.join(duplicate_ids, "id", "left_semi").withColumns(
            {
                "_hash": row_hash(loaded_df, content_columns),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    source_hashes = source_df.select(
        "id", row_hash(source_df, content_columns).alias("_hash"), lit(True)
    )
    resolution = (
        when(col("versions") == 1, "identical")
        .when(col("original").isNotNull(), "source_match")
        .otherwise("quarantined")
    )
    retained_serial = when(col("versions") == 1, col("first")).otherwise(
        col("original")
    )
    resolutions = materialize(
        duplicates.groupBy("id", "_hash")
        .agg(count("*").alias("copies"), F.min("_serial").alias("serial"))
        .join(source_hashes.toDF("id", "_hash", "is_original"), ["id", "_hash"], "left")
        .groupBy("id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("serial").alias("first"),
            F.min(when(col("is_original"), col("serial"))).alias("original"),
        )
        .withColumns({"resolution": resolution, "_serial": retained_serial})
    )

    retained_df = duplicates.join(resolutions, "_serial", "left_semi").select(
        loaded_df.columns
    )
    cleaned_df = retained_df.unionByName(loaded_df.join(resolutions, "id", "left_anti"))
    removed_df = duplicates.join(resolutions, "_serial", "left_anti").select(
        loaded_df.columns
    )
    quarantined_df = removed_df.join(resolutions.select("id", "resolution"), "id")
    run_concurrently(
        loaded_df.sparkSession,
        lambda: cleaned_df.write.parquet(str(cleaned_path)),
        lambda: quarantined_df.write.parquet(str(quarantine_path)),
    )
    removed_count = col("copies") - col("_serial").isNotNull().cast("long")
    return resolutions.select(
        "id", "copies", "versions", "resolution", removed_count.alias("removed_rows")
    )
