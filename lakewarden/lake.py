"""Read a job's input tables and publish its outputs."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lakewarden.frames import create_local_df
from lakewarden.operators.catalog import create_database
from lakewarden.operators.grants import (
    explode_permissions,
    records_to_grants,
    get_held_grants,
    reconcile_history,
    resolve_history,
    upsert_history,
)
from lakewarden.schemas import SOURCE_TABLES
from lakewarden.sources.versioned import VersionedTable
from lakewarden.storage import exists, join_path, new_scratch_path

GRANT_HISTORY = "grant_history"


def derive_database_name(*directories: str) -> str:
    """Derive a deterministic, unique catalog database name by hashing the directory paths."""
    return "lake_" + hashlib.sha256("\n".join(directories).encode()).hexdigest()[:12]


class Lake:
    """Source tables in ``data_dir``, overlaid with the tables published to ``work_dir``.

    ``data_dir`` is read-only and contains one ``<table>.parquet`` per source table. Jobs that use
    the same ``work_dir`` share state. Without a ``work_dir``, a job starts from the source tables
    and writes to a new scratch directory, which makes it a dry run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.work_dir = str(work_dir or new_scratch_path(spark, "work"))

    @property
    def database(self) -> str:
        """The catalog database name unique to this ``data_dir`` and ``work_dir``."""
        return derive_database_name(self.data_dir, self.work_dir)

    def create_database(self, name: str | None = None) -> str:
        """Create a database (default: the lake's own) if it does not exist and return its name."""
        if name:
            return create_database(self.spark, name)
        return create_database(
            self.spark, self.database, location=self.path("database")
        )

    def path(self, *parts: str) -> str:
        return join_path(self.work_dir, *parts)

    def source_path(self, name: str) -> str:
        return join_path(self.data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read the latest published version of a table, falling back to the source table."""
        published_df = self.published(name)
        if published_df is not None:
            return published_df
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(
            self.source_path(name)
        )

    def has_table(self, name: str) -> bool:
        return (
            exists(self.spark, self.source_path(name))
            or self.published(name) is not None
        )

    def empty_table(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the schema of an optional source table."""
        return create_local_df(self.spark, [], SOURCE_TABLES[name])

    def grants(self, *, distinct: bool = True) -> DataFrame:
        """Return the published grants, falling back to those in the permission records.

        Jobs that aggregate the grants anyway can pass ``distinct=False`` to avoid a shuffle.
        """
        published_df = self.published_grants()
        if published_df is not None:
            return published_df
        records_df = self.table("permission_records")
        return (
            records_to_grants(records_df)
            if distinct
            else explode_permissions(records_df)
        )

    def published_grants(self) -> DataFrame | None:
        history_df = self.grant_history()
        return (
            self.published("grants")
            if history_df is None
            else get_held_grants(resolve_history(history_df))
        )

    def publish_grants(self, grants_df: DataFrame) -> DataFrame:
        """Publish the current grant state for all jobs and streams and return the stored grants."""
        history_df = self.grant_history()
        if history_df is None:
            return self.publish("grants", grants_df)
        return get_held_grants(
            resolve_history(
                self.publish(GRANT_HISTORY, reconcile_history(history_df, grants_df))
            )
        )

    def grant_history(self) -> DataFrame | None:
        """Return each grant's last grant and revoke times, authoritative once a stream has run."""
        table = VersionedTable(self.spark, self.path(GRANT_HISTORY))
        snapshot_df = table.read()
        updates_df = (
            None if snapshot_df is None else table.read_appended(snapshot_df.schema)
        )
        return (
            snapshot_df
            if updates_df is None
            else upsert_history(snapshot_df, updates_df)
        )

    def published(self, name: str) -> DataFrame | None:
        return VersionedTable(self.spark, self.path(name)).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of a table and return the stored version."""
        return VersionedTable(self.spark, self.path(name)).publish(df)
