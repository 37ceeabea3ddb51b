"""Write sorted text files with exact file names and publish them from the executors.

Spark's built-in writers choose their own file names, and renaming millions of part files from one
process does not scale. Instead, each task writes its sorted lines as part files in a staging
folder, and a second stage concatenates each file's parts and moves the result to its final name.
Each file is therefore either complete or absent, and task retries are safe.
"""

import shutil
import sys
import uuid
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from workferry.operators.ranking import range_partition_and_sort
from workferry.sources.paths import OwnedPath, SharedPath, temporary_folder
from workferry.sources.scratch import materialize

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUPERSEDED = "_superseded"

_FILE = pa.schema(
    {
        "file_name": "string",
        "lines": "int64",
        "first_label": "string",
        "last_label": "string",
    }
)
_PIECE = pa.schema([*_FILE, ("piece_no", "int64"), ("path", "string")])
_COPY_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def write_named_files(
    lines: DataFrame,
    order: Sequence[Column | str],
    folder: SharedPath,
    bounded: bool = False,
) -> DataFrame:
    """Write each ``line`` to its ``file_name``, sorted by ``order``, overwriting existing files.

    Each line must include its line terminator and have a nullable ``label``. Returns one row per
    file with its line count (``lines``), ``first_label`` and ``last_label``, ignoring null labels.

    By default, lines are range-partitioned so that large files are sorted in parallel. Set
    ``bounded`` if a row limit caps the size of every file; each file then goes to a single task.
    """
    if bounded:
        sorted_df = lines.repartition("file_name").sortWithinPartitions(
            "file_name", *order
        )
    else:
        sorted_df = range_partition_and_sort(lines, ["file_name", *order])
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    with temporary_folder(folder, "_staging") as staging:
        encoded_df = sorted_df.select(
            "file_name", "label", sorted_df["line"].cast("binary")
        )
        parts_df = encoded_df.mapInArrow(
            partial(_write_pieces, staging.uri), from_arrow_schema(_PIECE)
        )
        return materialize(
            parts_df.repartition(num_partitions, "file_name")
            .sortWithinPartitions("file_name", "piece_no")
            .mapInArrow(partial(_publish, folder.uri), from_arrow_schema(_FILE))
        )


def archive_files(files: DataFrame, folder: SharedPath) -> None:
    """Move each ``file_name`` to an archive folder so the importer does not pick it up."""
    archive_path = OwnedPath(folder / SUPERSEDED, "files")
    files.select("file_name").foreachPartition(
        partial(_move_files, folder.uri, archive_path.uri)
    )


def list_files(folder: SharedPath, pattern: str) -> DataFrame:
    """Return the ``file_name`` of every file in a folder that matches a glob pattern.

    Spark's built-in listing skips names that start with ``_`` or a dot, and fails on colons.
    """
    single_row_df = folder.spark.range(1, numPartitions=1)
    return single_row_df.mapInArrow(
        partial(_list_matching_files, folder.uri, pattern), "file_name string"
    )


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and a path within it, for use on executors."""
    scheme, _, remainder = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{remainder}")


def _list_matching_files(folder_uri: str, pattern: str, batches: Batches) -> Batches:
    fs, folder = resolve_file_system(folder_uri)
    for _ in batches:
        entries = fs.get_file_info(FileSelector(folder))
        names = [
            e.base_name
            for e in entries
            if e.is_file and fnmatchcase(e.base_name, pattern)
        ]
        yield pa.record_batch({"file_name": pa.array(names, pa.string())})


def _write_pieces(staging_uri: str, batches: Batches) -> Batches:
    fs, staging = resolve_file_system(staging_uri)
    parts = []
    for file_name, file_batches in groupby(
        _split_batches_by_file(batches), itemgetter(0)
    ):
        path = f"{staging}/{uuid.uuid4().hex}"
        line_count = 0
        labels = []
        with fs.open_output_stream(path) as out:
            for _, batch in file_batches:
                out.write(b"".join(batch["line"].to_pylist()))
                line_count += len(batch)
                if non_null_labels := batch["label"].drop_null():
                    labels += [non_null_labels[0].as_py(), non_null_labels[-1].as_py()]
        part_metadata = {"piece_no": TaskContext.get().partitionId(), "path": path}
        parts.append(_build_file_summary(file_name, line_count, labels) | part_metadata)
    yield pa.RecordBatch.from_pylist(parts, _PIECE)


def _publish(folder_uri: str, batches: Batches) -> Batches:
    fs, folder = resolve_file_system(folder_uri)
    summaries = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for file_name, group in groupby(rows, itemgetter("file_name")):
        parts = list(group)
        _move(
            fs,
            _concat_files(fs, [part["path"] for part in parts]),
            f"{folder}/{file_name}",
        )
        labels = [part[key] for part in parts for key in ("first_label", "last_label")]
        summaries.append(
            _build_file_summary(file_name, sum(part["lines"] for part in parts), labels)
        )
    yield pa.RecordBatch.from_pylist(summaries, _FILE)


def _move_files(source_uri: str, target_uri: str, rows: Iterator[tuple[str]]) -> None:
    (fs, source), (_, target) = resolve_file_system(source_uri), resolve_file_system(
        target_uri
    )
    for (file_name,) in rows:
        if _exists(fs, f"{source}/{file_name}"):
            fs.create_dir(target)
            _move(fs, f"{source}/{file_name}", f"{target}/{file_name}")


def _split_batches_by_file(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches wherever the file name changes."""
    for batch in batches:
        name_runs = pc.run_end_encode(batch["file_name"])
        start = 0
        for file_name, end in zip(
            name_runs.values.to_pylist(), name_runs.run_ends.to_pylist()
        ):
            yield file_name, batch.slice(start, end - start)
            start = end


def _build_file_summary(file_name: str, lines: int, labels: list[str | None]) -> dict:
    non_null_labels = [label for label in labels if label is not None] or [None]
    return dict(
        zip(_FILE.names, (file_name, lines, non_null_labels[0], non_null_labels[-1]))
    )


def _concat_files(files: FileSystem, paths: list[str]) -> str:
    if len(paths) == 1:
        return paths[0]
    merged_path = f"{paths[0]}-{uuid.uuid4().hex}"
    with files.open_output_stream(merged_path) as out:
        for path in paths:
            with files.open_input_stream(path) as part_stream:
                shutil.copyfileobj(part_stream, out, _COPY_BYTES)
    return merged_path


def _move(files: FileSystem, source: str, target: str) -> None:
    try:
        files.move(source, target)
    except OSError:
        moved_by_another_attempt = _exists(files, target) and not _exists(files, source)
        if not moved_by_another_attempt:
            raise


def _exists(files: FileSystem, path: str) -> bool:
    return files.get_file_info(path).type != FileType.NotFound
