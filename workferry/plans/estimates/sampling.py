"""Corruption rate estimates from a hash-based sample that each system can compute independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, count_if, md5, sqrt

from workferry.functions.columns import content_fields
from workferry.functions.hashing import row_hash
from workferry.model import Tables
from workferry.operators.compare import count_copies
from workferry.operators.relations import union_per_table
from workferry.sources.tables import create_table_names_df


def estimate_corruption_rate(
    spark: SparkSession, pre: Tables, post: Tables, md5_prefix: str = "0"
) -> DataFrame:
    """Estimate each table's corruption rate and its standard error from a sample of ids.

    An id is sampled if its MD5 starts with ``md5_prefix``, so each hex digit keeps one id in 16.
    An id is intact if each side has exactly one row for it and the two rows are equal.
    """

    def sample_tables(tables: Tables) -> DataFrame:
        def sample_row_hashes(name: str) -> DataFrame:
            content_hash = row_hash(
                tables[name], [field.name for field in content_fields(pre[name])]
            )
            sample = tables[name].filter(md5("id").startswith(md5_prefix))
            return sample.select("id", content_hash.alias("content"))

        return union_per_table(pre, sample_row_hashes)

    is_intact = (col("pre_copies") == 1) & (col("post_copies") == 1)
    counts = (
        count_copies(sample_tables(pre), sample_tables(post))
        .groupBy("table_name", "id")
        .agg(bool_and(is_intact).alias("whole"))
        .groupBy("table_name")
        .agg(
            count("*").alias("sampled_ids"),
            count_if(~col("whole")).alias("damaged_ids"),
        )
    )
    rate = col("damaged_ids") / col("sampled_ids")
    estimates = counts.withColumns(
        {
            "damage_rate": rate,
            "standard_error": sqrt(rate * (1 - rate) / col("sampled_ids")),
        }
    )
    report = create_table_names_df(spark, pre).join(estimates, "table_name", "left")
    return report.fillna(0, ["sampled_ids", "damaged_ids"])
