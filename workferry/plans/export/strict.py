"""Export with a strict row limit per file.

Splitting by key range does not guarantee the limit: a range spans ``max_rows + 1`` keys, and an
item has one row per assignee. Only the sort keys are ranked; the text columns are joined back in
before writing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from workferry.concurrency import run_concurrently
from workferry.model import SCHEMAS, Tables
from workferry.operators.chunking import (
    DEFAULT_MAX_ROWS,
    validate_max_rows,
    export_file_name,
)
from workferry.operators.ranking import chunk_by_row_count
from workferry.plans.export.destination import Destination
from workferry.plans.export.layouts import file_format
from workferry.plans.export.rows import (
    get_exported_ids,
    build_exported_items,
    expand_by_assignee,
    record_keys,
    record_order,
)
from workferry.sources.paths import Location
from workferry.sources.tables import check_schemas


def export_by_row_count(
    tables: Tables,
    output_dir: Location,
    max_rows: int = DEFAULT_MAX_ROWS,
    layout: str | None = None,
    *,
    database_type: str = "postgresql",
    hour24: bool = False,
) -> DataFrame:
    """Write each mission as part files, numbered from 1, of at most ``max_rows`` records.

    Returns the file number and record number of every record.
    """
    validate_max_rows(max_rows, least=1)
    check_schemas(tables, SCHEMAS)
    csv_format = file_format(database_type, layout)
    spark = tables["work_item"].sparkSession
    destination = Destination(
        spark, output_dir, csv_format, records_per_file=max_rows, hour24=hour24
    )

    item_keys = get_exported_ids(tables).join(
        tables["work_item"].select("id", "estimation_start"), "id"
    )

    def rank_records() -> DataFrame:
        sort_keys = expand_by_assignee(tables, lambda: item_keys).rows.select(
            record_keys(csv_format)
        )
        return chunk_by_row_count(sort_keys, "mission_id", record_order(), max_rows)

    positions, items = run_concurrently(
        spark, rank_records, lambda: build_exported_items(tables, hour24)
    )
    positions = positions.withColumn(
        "file_name", export_file_name("mission_id", col("file_no"))
    )
    files = positions.groupBy("file_name", "mission_id").agg(
        F.min("key").alias("key_from"), F.max("key").alias("key_to")
    )
    rows = items.join(
        positions.select(col("label").alias("id"), "assigned_to", "file_name"), "id"
    )
    records = rows.select(
        "file_name", *record_keys(csv_format), csv_format.record().alias("line")
    )
    destination.begin(keep_finished=False)
    destination.write(files, records, bounded=True)
    destination.finish()
    return positions.select(
        "mission_id",
        "file_no",
        "record_no",
        col("label").alias("assignment_id"),
        "assigned_to",
    )
