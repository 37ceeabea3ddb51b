"""Load the CSV dump of the article table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from workferry.model import SCHEMAS
from workferry.operators.relations import union_all
from workferry.sources.csv_files import read_csv
from workferry.sources.paths import Location
from workferry.sources.quarantine import write_split
from workferry.sources.tables import cast_to_schema


def load_articles(
    spark: SparkSession,
    dump_path: Location,
    table_path: Location,
    quarantine_path: Location,
) -> DataFrame:
    """Write the dump's valid rows to a typed table and quarantine the invalid rows.

    Boolean flags may use any database's format, even mixed within a dump. A header mismatch fails
    the job. Returns the rows of both tables with their ``load_status``.
    """
    schema = SCHEMAS["article"]
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    status = (
        when(col("is_deleted").isNull(), "bad_flag")
        .when(col("folder_id").isNull(), "no_folder")
        .when(col("created_by_id").isNull(), "no_creator")
        .otherwise("loaded")
    )
    articles = cast_to_schema(
        read_csv(spark, dump_path, string_schema), schema
    ).withColumn("load_status", status)
    is_valid = col("load_status") == "loaded"
    return union_all(write_split(articles, is_valid, table_path, quarantine_path))
