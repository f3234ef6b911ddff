"""Shared Structured Streaming helpers for reading tables and starting queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakewarden.sources.landing import NO_AGE_LIMIT
from lakewarden.storage import escape_glob


def read_table_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, including any files added later."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob, so wrap the basename in braces.
    parent_dir, separator, basename = escape_glob(str(path).rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_fn``, which must be idempotent.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
