"""File export steps: computing mission stats, assigning rows to files, sorting and writing CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from workferry.functions.keys import key_range_chunk, numeric_key
from workferry.functions.text import remove_carriage_returns
from workferry.model import ITEM_TABLES
from workferry.operators.chunking import (
    DEFAULT_MAX_ROWS,
    get_active_groups,
    plan_chunks,
    export_file_name,
    compute_group_key_stats,
    with_file_name,
)
from workferry.operators.ranking import chunk_by_row_count, with_row_number
from workferry.plans.export.layouts import HEADERS
from workferry.plans.items import get_live_mission_items
from workferry.sources.csv_files import (
    DATABASE_CSV,
    SPREADSHEET_CSV,
    read_csv,
    write_csv,
    write_csv_files,
)
from workferry.sources.scratch import materialize, create_output_folder
from workferry.sources.tables import read_table, read_tables

_INDEX_HEADER = (HEADERS["assignment_id"], HEADERS["title"])
_ORDER = ("estimation_start", "key", "id")


def active_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missions with at least one live item."""
    return get_active_groups(_items(spark, data_dir), "mission_id")


def mission_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min key and max key of each mission's live items."""
    return compute_group_key_stats(_items(spark, data_dir), "mission_id", "key")


def planned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and key range of each file in a default export."""
    return plan_chunks(mission_key_stats(spark, data_dir), "mission_id")


def item_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of the key range each live item would fall in if its mission were split."""
    items_df = _items(spark, data_dir)
    key_from = key_range_chunk("key", "min_key", DEFAULT_MAX_ROWS).alias("key_from")
    return items_df.join(_compute_mission_stats(items_df), "mission_id").select(
        "id", "mission_id", key_from
    )


def item_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output file name for each live item."""
    items_df = _items(spark, data_dir)
    return _assign_file_names(items_df, _compute_mission_stats(items_df)).select(
        "id", "file_name"
    )


def item_file_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live item's row number in its file, ordered by creation time with nulls last."""
    items_df = _items(spark, data_dir)
    assigned_df = _assign_file_names(items_df, _compute_mission_stats(items_df)).select(
        "file_name", *_ORDER
    )
    return with_row_number(assigned_df, "file_name", _sort_columns()).select(
        "file_name", "position", "id"
    )


def item_row_count_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live item's file and record number when splitting by row count, not key range."""
    items_df = _items(spark, data_dir).select("mission_id", *_ORDER)
    chunks_df = chunk_by_row_count(
        items_df, "mission_id", _sort_columns(), DEFAULT_MAX_ROWS
    )
    return chunks_df.select("mission_id", "file_no", "record_no", "id")


def title_index_per_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sorted file of ids and titles per mission, and return a summary of each file."""
    items_df = _items(spark, data_dir).withColumn(
        "file_name", export_file_name("mission_id")
    )
    return _write_index(items_df, items_df.select("file_name").distinct())


def title_index_per_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ids and titles using the export's file splits, and return a summary of each file."""
    items_df = _items(spark, data_dir)
    stats_df = _compute_mission_stats(items_df)
    return _write_index(
        _assign_file_names(items_df, stats_df), plan_chunks(stats_df, "mission_id")
    )


def articles_as_database_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the articles through the database CSV dialect, which is lossless."""
    article = read_table(spark, data_dir, "article")
    path = create_output_folder(spark, "dump") / "article"
    write_csv(article, path)
    return read_csv(spark, path, article.schema)


def titles_as_spreadsheet_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip ids and titles through the spreadsheet CSV dialect, which is lossy."""
    titles_df = read_table(spark, data_dir, "article").select("id", "title")
    path = create_output_folder(spark, "dump") / "titles"
    write_csv(titles_df, path, SPREADSHEET_CSV, _INDEX_HEADER)
    round_trip_df = read_csv(spark, path, titles_df.toDF(*_INDEX_HEADER).schema).toDF(
        "id", "title"
    )
    return round_trip_df.withColumn("title", remove_carriage_returns("title"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    items_df = get_live_mission_items(read_tables(spark, data_dir, ITEM_TABLES))
    return items_df.withColumn("key", numeric_key("id"))


def _compute_mission_stats(items_df: DataFrame) -> DataFrame:
    return materialize(compute_group_key_stats(items_df, "mission_id", "key"))


def _assign_file_names(items_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    return with_file_name(items_df, stats_df, "mission_id", "key", DEFAULT_MAX_ROWS)


def _sort_columns() -> list[Column]:
    return [asc_nulls_last(name) for name in _ORDER]


def _write_index(items_df: DataFrame, files: DataFrame) -> DataFrame:
    line = DATABASE_CSV.record(["id", "title"]).alias("line")
    records_df = items_df.select("file_name", line, col("id").alias("label"), *_ORDER)
    output_dir = create_output_folder(items_df.sparkSession, "index")
    return write_csv_files(
        records_df,
        files,
        DATABASE_CSV.header(_INDEX_HEADER),
        _sort_columns(),
        output_dir,
    )
