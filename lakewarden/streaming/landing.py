"""Incrementally load the raw or typed tables as files arrive in the landing folder.

There is no cutoff for late files. The processed-file log determines which delivery of a partition
takes precedence, so the tables do not depend on arrival order, batching or restarts.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lakewarden.operators.archive import route_and_archive
from lakewarden.operators.loading import (
    ProcessedFileLog,
    Zones,
    load_to_typed,
    route_to_raw,
)
from lakewarden.session import limit_listing_parallelism
from lakewarden.sources.landing import (
    IN_TRANSIT_SUFFIXES,
    is_hidden,
    list_landing,
    watch_landing,
)
from lakewarden.storage import child_names
from lakewarden.streaming.runner import start_foreach_batch


def route_landing_files(
    spark: SparkSession,
    landing: str,
    zones: Zones,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    archive: bool = False,
    in_transit_suffixes: Sequence[str] = IN_TRANSIT_SUFFIXES,
) -> StreamingQuery:
    """Watch a landing folder and write each file's lines, unchanged, to its raw partition.

    With ``archive``, routed files are then moved out of the folder to keep its listing small.
    Files ending in one of ``in_transit_suffixes`` are ignored. Hidden files do not trigger a
    micro-batch; they are quarantined with the next one, or when the stream starts.
    """

    def route_files(files: DataFrame) -> None:
        if archive:
            # Every file still in the folder is pending, even if its name has been seen before.
            route_and_archive(
                list_landing(spark, landing, in_transit_suffixes), landing, zones
            )
        else:
            route_to_raw(files, landing, zones)

    # On startup, handle the files that would not trigger a micro-batch.
    if archive:
        processed_files = (
            ProcessedFileLog(spark, zones, "raw").files().select("file_name", "status")
        )
        landing_files = list_landing(spark, landing, in_transit_suffixes).join(
            processed_files, "file_name", "left"
        )
        route_and_archive(
            landing_files.filter("unseen OR status IS NOT NULL"), landing, zones
        )
    elif any(map(is_hidden, child_names(spark, landing))):
        route_files(list_landing(spark, landing, in_transit_suffixes).filter("unseen"))
    checkpoint = zones.path("checkpoints", "raw")
    return _start_landing_stream(
        spark,
        landing,
        route_files,
        checkpoint,
        every,
        files_per_batch,
        in_transit_suffixes,
    )


def stream_landing_to_typed(
    spark: SparkSession,
    landing: str,
    zones: Zones,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Watch a landing folder and load new files into typed tables, quarantining invalid lines."""
    load_files = partial(load_to_typed, landing=landing, zones=zones)
    return _start_landing_stream(
        spark,
        landing,
        load_files,
        zones.path("checkpoints", "typed"),
        every,
        files_per_batch,
    )


def _start_landing_stream(
    spark: SparkSession,
    landing: str,
    process_files: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
    files_per_batch: int | None,
    in_transit_suffixes: Sequence[str] = IN_TRANSIT_SUFFIXES,
) -> StreamingQuery:
    """Call ``process_files`` on each micro-batch's files, plus any that the source never emits."""

    def process_batch(entries: DataFrame, _batch_id: int) -> None:
        new_entries = entries.distinct().withColumn("arrived", lit(True))
        landing_files = list_landing(spark, landing, in_transit_suffixes)
        process_files(
            landing_files.join(new_entries, "entry", "left").filter("arrived OR unseen")
        )

    with limit_listing_parallelism(spark):
        entries = watch_landing(spark, landing, files_per_batch)
        return start_foreach_batch(entries, process_batch, checkpoint, every)
