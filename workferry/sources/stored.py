"""Persistent, versioned Parquet tables with atomic commits.

Each write goes to a new folder and becomes visible only once an empty ``.committed`` marker file
exists next to it. An interrupted job therefore leaves the previous version intact, and no data is
ever overwritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from workferry.sources.paths import Location, OwnedPath, SharedPath

_COMMIT_MARKER = ".committed"
_FULL, _CHANGES = "full", "changes"


class StoredTable:
    """A versioned table that supports full replacement and appends.

    ``history`` is the number of previous snapshots to retain. Older versions are deleted only if
    this instance wrote them; versions from earlier runs are left for their owner to clean up.
    """

    def __init__(
        self, spark: SparkSession, folder: Location, history: int | None = None
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.history = history
        self._own: list[OwnedPath] = []
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return bool(self._versions())

    def writes(self) -> int:
        """Return the number of committed writes."""
        versions = self._versions()
        return int(versions[-1].partition("-")[0]) if versions else 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current table. Later writes do not affect it."""
        return self._read(*self._current_versions())

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written data.

        ``check`` validates the written data before the commit, and may raise to abort it.
        """
        return self._commit(df, _FULL, check)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must match the table's schema."""
        self._commit(df, _CHANGES)

    def is_due(self, min_appends: int) -> bool:
        """Return whether to compact: at least ``min_appends`` appends have doubled the table size."""
        snapshot, *deltas = (self.folder / name for name in self._current_versions())
        return (
            len(deltas) >= min_appends
            and sum(delta.size() for delta in deltas) >= snapshot.size()
        )

    def _commit(
        self,
        df: DataFrame,
        version_type: str,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        path = OwnedPath(self.folder, f"{self.writes() + 1:010d}-{version_type}")
        self._schemas[path.name] = df.schema
        try:
            df.write.parquet(str(path))
            written_df = self._read(path.name)
            if check:
                check(written_df)
        except Exception:
            path.remove()
            raise
        (self.folder / (path.name + _COMMIT_MARKER)).touch()
        if self.history is not None:
            self._own.append(path)
            self._expire()
        return written_df

    def _expire(self) -> None:
        snapshots = [name for name in self._versions() if name.split("-")[1] == _FULL]
        while self._own[0].name < snapshots[-self.history - 1 :][0]:
            expired = self._own.pop(0)
            expired.remove_companion(_COMMIT_MARKER)
            expired.remove()
            del self._schemas[expired.name]

    def _versions(self) -> list[str]:
        return [
            name.removesuffix(_COMMIT_MARKER)
            for name in self.folder.names("*" + _COMMIT_MARKER)
        ]

    def _current_versions(self) -> list[str]:
        """Return the latest full snapshot followed by the deltas committed after it."""
        versions = self._versions()
        snapshot_indices = [
            i for i, name in enumerate(versions) if name.split("-")[1] == _FULL
        ]
        if not snapshot_indices:
            raise FileNotFoundError(f"no stored table in {self.folder}")
        return versions[snapshot_indices[-1] :]

    def _read(self, *versions: str) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in versions]
        return self.spark.read.load(paths, "parquet", self._schemas.get(versions[-1]))


class MergeOnReadTable(StoredTable):
    """A stored table that merges upserts on read, so write cost scales with the incoming data.

    ``fold`` reduces rows to one per key. It must be safe to reapply to its own output, as sum, min
    and max are. The table is compacted only when :meth:`is_due` is true, after at least
    ``compact_after`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        fold: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
        history: int | None = 2,
    ):
        super().__init__(spark, folder, history)
        self.fold = fold
        self.compact_after = compact_after

    def parts(self) -> DataFrame:
        """Return the stored rows without merging them."""
        return super().read()

    def read(self) -> DataFrame:
        return self.fold(self.parts())

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, which must match the table's schema, in exactly one commit."""
        if self.is_due(self.compact_after):
            self.replace(self.fold(self.parts().unionByName(df)))
        else:
            self.append(self.fold(df))
