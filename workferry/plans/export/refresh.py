"""Incremental refresh of an export directory that holds one file per mission."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from workferry.functions.columns import zero_if_null
from workferry.functions.hashing import row_hash, rows_digest
from workferry.model import SCHEMAS, Tables
from workferry.operators.chunking import export_file_name
from workferry.operators.compare import join_sides
from workferry.operators.hubs import hub_rows
from workferry.plans.export.destination import DIGESTS, folder_state
from workferry.plans.export.layouts import file_format
from workferry.plans.export.rows import build_export_records, record_order
from workferry.sources.csv_files import safe_file_name, write_csv_files
from workferry.sources.named_files import archive_files
from workferry.sources.paths import Location, SharedPath
from workferry.sources.scratch import materialize, stage
from workferry.sources.tables import check_schemas, create_local_df

_MANIFEST_SCHEMA = "mission_id string, rows long, digest string"


def refresh_export(
    tables: Tables,
    output_dir: Location,
    layout: str | None = None,
    *,
    database_type: str = "postgresql",
    hour24: bool = False,
) -> DataFrame:
    """Sync ``output_dir`` with each mission's current records and return the action per mission.

    A manifest in the directory stores a digest of each file's records, so existing files are never
    read and changes that do not affect the records trigger no rewrite. Files of removed missions
    are archived to ``_superseded``. In a new directory every mission is ``created``.
    """
    check_schemas(tables, SCHEMAS)
    csv_format = file_format(database_type, layout)
    spark = tables["work_item"].sparkSession
    output_path = SharedPath(spark, output_dir).require_folder()
    manifest = folder_state(output_path, DIGESTS)

    file_name = safe_file_name(export_file_name("mission_id"))
    records = build_export_records(tables, csv_format, hour24).rows
    records = materialize(records.withColumn("file_name", file_name))
    new_digests = records.groupBy("mission_id").agg(
        count("*").alias("rows"),
        rows_digest(row_hash(records, ["line"])).alias("digest"),
    )
    old_digests = (
        manifest.read()
        if manifest.exists()
        else create_local_df(spark, [], _MANIFEST_SCHEMA)
    )
    action = col("action")
    plan = stage(
        _plan_refresh_actions(old_digests, new_digests).withColumn(
            "file_name", file_name
        ),
        removed=count_if(action == "removed"),
        hubs=count_if((action != "kept") & (col("post_rows") > hub_rows(spark))),
    )

    # Invalidate the digests of files about to change, so that a rerun after an interruption
    # cannot treat them as unchanged.
    manifest.replace(
        plan.rows.select(
            "mission_id",
            col("pre_rows").alias("rows"),
            when(action == "kept", col("pre_digest")).alias("digest"),
        )
    )
    changed_files = plan.rows.filter(action.isin("created", "rewritten"))
    changed_records = records.join(changed_files, "mission_id", "left_semi")
    is_bounded = not plan.metrics["hubs"]
    write_csv_files(
        changed_records,
        changed_files,
        csv_format.header(),
        record_order(),
        output_path,
        is_bounded,
    )
    if plan.metrics["removed"]:
        archive_files(plan.rows.filter(action == "removed"), output_path)
    manifest_rows = plan.rows.filter(action != "removed").select(
        "mission_id", "post_rows", "post_digest"
    )
    manifest.replace(manifest_rows.toDF("mission_id", "rows", "digest"))
    return plan.rows.select(
        "mission_id", "action", *zero_if_null("pre_rows", "post_rows")
    )


def _plan_refresh_actions(old_digests: DataFrame, new_digests: DataFrame) -> DataFrame:
    action = (
        when(col("post_rows").isNull(), "removed")
        .when(col("pre_rows").isNull(), "created")
        .when(col("pre_digest") == col("post_digest"), "kept")
        .otherwise("rewritten")
    )
    return join_sides(old_digests, new_digests, ["mission_id"]).withColumn(
        "action", action
    )
