"""DataFrame helpers for materializing, repartitioning, broadcasting and collecting data."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import reduce
from itertools import batched
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.session import session_settings
from lakewarden.storage import new_scratch_path

CHUNK_ROWS = 20_000
MAX_BROADCAST_ROWS = 200_000
MAX_PARALLEL_JOBS = 8
MIN_BYTES_PER_CORE = 32 * 1024 * 1024
MIN_TASK_BYTES = 2 * 1024 * 1024
NUM_SALT_BUCKETS = 256

T = TypeVar("T")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small local DataFrame that has exact size statistics and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    This truncates lineage in a way that survives executor loss, and lets Spark plan later joins
    using the actual data size instead of an estimate.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def iter_control_rows(df: DataFrame) -> Iterator[dict]:
    """Fetch planning metadata (e.g. paths or predicates) to the driver one partition at a time."""
    return (row.asDict() for row in df.toLocalIterator())


def iter_chunks(values: Iterable[T]) -> Iterator[list[T]]:
    """Split values into chunks small enough to use in a query plan or broadcast."""
    return map(list, batched(values, CHUNK_ROWS))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes narrow rows."""
    return broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither of two growing tables is broadcast.

    The hint works on either side. Spark estimates table size from file size, but names and tags
    compress so well that broadcasting a few megabytes of them can exhaust driver memory.
    """
    return df.hint("merge")


def get_size_in_bytes(table: DataFrame) -> int:
    """Return the size of a scan's input files from the file listing, without reading them."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    Small tables have too few row groups to keep every core busy. Large tables are not shuffled.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(cores)
        if get_size_in_bytes(table) < cores * MIN_BYTES_PER_CORE
        else table
    )


def scoped_partition_size(table: DataFrame) -> AbstractContextManager:
    """Temporarily set the advisory partition size to a small table's size per core.

    At the default size, a skewed partition of such a table would run unsplit on a single core.
    """
    spark = table.sparkSession
    target_bytes = max(
        get_size_in_bytes(table) // spark.sparkContext.defaultParallelism,
        MIN_TASK_BYTES,
    )
    conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)}
    return session_settings(spark, conf if target_bytes < MIN_BYTES_PER_CORE else {})


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before a skewed join on its grouping key.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides are shuffled
    for the join itself. A side already partitioned by the join key would skip that shuffle.
    """
    return aggregated_df.hint("rebalance")


def salt(column: str) -> Column:
    """Hash ``column`` into a fixed number of salt buckets to spread out a skewed join key."""
    return pmod(xxhash64(column), lit(NUM_SALT_BUCKETS))


def salted_join(df: DataFrame, items: DataFrame, key: str, by: str) -> DataFrame:
    """Perform a many-to-many inner join on ``key``, using salting to mitigate skew.

    AQE detects skew from input size, but here it is the output that is large. ``df`` is salted on
    the ``by`` column, and ``items`` is replicated to each salt bucket in use for its key.
    """
    salted_df = df.withColumn("_salt", salt(by))
    replicated_df = items.join(
        hint_shuffle_join(salted_df.select(key, "_salt").distinct()), key
    )
    return replicated_df.join(hint_shuffle_join(salted_df), [key, "_salt"]).drop(
        "_salt"
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
