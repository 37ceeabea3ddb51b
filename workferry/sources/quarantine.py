"""Split a DataFrame into accepted and rejected tables in a single pass."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from workferry.sources.paths import Location, SharedPath, temporary_folder


def write_split(
    df: DataFrame,
    accept_condition: Column,
    accepted_path: Location,
    rejected_path: Location,
    columns: list[str] | None = None,
    check: Callable[[DataFrame, DataFrame], None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write each row's ``columns`` to exactly one of two new Parquet tables and return both.

    The paths must not already exist and must be on the same file system. ``check`` validates the
    staged tables before they are moved to their final paths, and may raise to abort the write.
    """
    spark = df.sparkSession
    targets = {
        "accepted": SharedPath(spark, accepted_path),
        "rest": SharedPath(spark, rejected_path),
    }
    for target in targets.values():
        if target.exists():
            raise FileExistsError(str(target))
    partition_col = (
        when(accept_condition, "accepted").otherwise("rest").alias("split_part")
    )
    labelled_df = df.select(*(columns or ["*"]), partition_col)
    empty_df = labelled_df.drop("split_part").limit(0)

    def read_splits(paths: dict[str, SharedPath]) -> tuple[DataFrame, ...]:
        return tuple(
            spark.read.schema(empty_df.schema).parquet(str(p)) for p in paths.values()
        )

    with temporary_folder(targets["accepted"].parent, "_staging") as staging:
        labelled_df.write.parquet(str(staging), mode="append", partitionBy="split_part")
        staged_paths = {name: staging / f"split_part={name}" for name in targets}
        for path in staged_paths.values():
            if not path.exists():
                empty_df.write.parquet(str(path))
        if check:
            check(*read_splits(staged_paths))
        for name, target in targets.items():
            staged_paths[name].move_to(target)
    return read_splits(targets)
