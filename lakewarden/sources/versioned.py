"""Versioned tables stored as numbered commits: full snapshots and the batches appended to them."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewarden.storage import child_names, exists, get_file_system, join_path

APPENDS_PER_VERSION = 16

_VERSION, _APPENDED = "v", "a"
_COMMIT_FOLDER_PATTERN = re.compile(rf"([{_VERSION}{_APPENDED}])(\d+)")


class VersionedTable:
    """A file-backed state table that supports a single writer at a time.

    Each write goes to a new folder, and readers ignore folders without a ``_SUCCESS`` marker. A
    job can therefore read the version it is replacing, and an interrupted run leaves the previous
    state intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._own_steps: list[tuple[int, str]] = []

    def read(self, schema: str | None = None) -> DataFrame | None:
        """Return the latest snapshot, or None if nothing has been published."""
        snapshot_path, _ = self._current()
        return (
            self.spark.read.load(snapshot_path, "parquet", schema)
            if snapshot_path
            else None
        )

    def read_appended(self, schema: str | StructType) -> DataFrame | None:
        """Return the batches appended since the latest snapshot, or None if there are none."""
        _, batch_paths = self._current()
        return (
            self.spark.read.load(batch_paths, "parquet", schema)
            if batch_paths
            else None
        )

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new snapshot and return it, read back from storage."""
        return self.spark.read.load(self._write(df, _VERSION), "parquet", df.schema)

    def append(self, df: DataFrame) -> None:
        """Append a batch of rows without rewriting existing data."""
        self._write(df, _APPENDED)

    def needs_compaction(self) -> bool:
        """Return whether enough batches have been appended to compact them into a new snapshot."""
        return len(self._current()[1]) >= APPENDS_PER_VERSION

    def expire_own_steps(self, retained_versions: int = 2) -> None:
        """Delete the commits that precede this instance's last ``retained_versions`` snapshots.

        Commits written by other instances are never deleted.
        """
        snapshots = [commit for commit in self._own_steps if commit[1] == _VERSION]
        while (
            len(snapshots) >= retained_versions
            and self._own_steps[0] < snapshots[-retained_versions]
        ):
            fs, path = get_file_system(self.spark, self._path(*self._own_steps.pop(0)))
            fs.delete(path, True)

    def _current(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest committed snapshot and the batches committed after it."""
        batch_paths = []
        for number, kind in reversed(self._steps()):
            path = self._path(number, kind)
            if exists(self.spark, join_path(path, "_SUCCESS")):
                if kind == _VERSION:
                    return path, batch_paths
                batch_paths.append(path)
        return None, batch_paths

    def _write(self, df: DataFrame, kind: str) -> str:
        number = max((number for number, _ in self._steps()), default=0) + 1
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(self._path(number, kind), "parquet")
        self._own_steps.append((number, kind))
        return self._path(number, kind)

    def _steps(self) -> list[tuple[int, str]]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, child_names(self.spark, self.folder)
        )
        return sorted((int(match[2]), match[1]) for match in matches if match)

    def _path(self, number: int, kind: str) -> str:
        return join_path(self.folder, f"{kind}{number:08d}")
