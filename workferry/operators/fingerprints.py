"""Row counts and order-independent digests of whole tables, in one scan and constant memory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from workferry.functions.hashing import row_hash, rows_digest
from workferry.model import Tables
from workferry.operators.relations import union_per_table
from workferry.sources.tables import create_table_names_df

RowHasher = Callable[[DataFrame], Column]


class ContentMismatchError(RuntimeError):
    """Raised when the written rows do not match the expected rows."""


def table_row_count(df: DataFrame) -> DataFrame:
    """Return the table's 64-bit ``row_count`` as a lazily evaluated DataFrame."""
    return df.agg(count("*").alias("row_count"))


def table_fingerprint(df: DataFrame, hasher: RowHasher = row_hash) -> DataFrame:
    """Return the table's ``row_count`` and ``digest``. The digest of an empty table is null."""
    return df.select(hasher(df).alias("hash")).agg(*fingerprint_aggregates("hash"))


def fingerprint_aggregates(hash_col: str) -> list[Column]:
    """Return the ``row_count`` and ``digest`` aggregates for a column of row hashes."""
    return [count(hash_col).alias("row_count"), rows_digest(hash_col).alias("digest")]


def hash_table_rows(tables: Tables, hasher: RowHasher = row_hash) -> DataFrame:
    """Return ``table_name, hash`` for every row of every table."""
    return union_per_table(
        tables, lambda name: tables[name].select(hasher(tables[name]).alias("hash"))
    )


def snapshot_tables(
    spark: SparkSession, tables: Tables, hasher: RowHasher = row_hash
) -> DataFrame:
    """Compute ``table_name, row_count, digest`` in one stage for all tables, even empty ones."""
    null_hash = lit(None).cast("struct<high: long, low: long>")
    hashes = create_table_names_df(spark, tables).withColumn("hash", null_hash)
    if tables:
        hashes = hash_table_rows(tables, hasher).unionByName(hashes)
    return hashes.groupBy("table_name").agg(*fingerprint_aggregates("hash"))


def verify_same_rows(expected: DataFrame, actual: DataFrame, label: str) -> int:
    """Return the row count, or raise if the DataFrames differ in schema or as multisets of rows."""
    tables = {"expected": expected, "actual": actual}
    snapshot = snapshot_tables(
        expected.sparkSession, tables, lambda df: row_hash(df, df.columns)
    )
    fingerprints = {
        row.table_name: (row.row_count, row.digest) for row in snapshot.collect()
    }
    if (
        fingerprints["expected"] != fingerprints["actual"]
        or expected.dtypes != actual.dtypes
    ):
        raise ContentMismatchError(
            f"{label}: expected {fingerprints['expected']}, found {fingerprints['actual']}"
        )
    return fingerprints["actual"][0]
