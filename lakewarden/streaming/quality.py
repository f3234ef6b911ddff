"""Streaming data quality metrics for delivered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.sql import literal
from lakewarden.lake import Lake
from lakewarden.operators.conform import case_by_feed, line_violations
from lakewarden.operators.deliveries import join_lines_to_files, route_files
from lakewarden.registrations import CAMPUS, FEEDS, RECORD_TYPE
from lakewarden.schemas import LANDING_LINES
from lakewarden.session import session_settings
from lakewarden.spec import Feed
from lakewarden.streaming.runner import read_table_stream, start_foreach_batch

COUNTS_TABLE = "delivery_quality"

_UTC_DATE_SQL = "date_from_unix_date(int(floor(unix_seconds(arrived_at) / 86400)))"


def stream_delivery_quality(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process new lines incrementally and return daily totals by file type and campus.

    Totals are kept in checkpointed streaming state, so a restart never double-counts a line.
    There is no watermark, so late data is never dropped and state is never evicted. The state
    holds at most one row per delivered file.
    """
    lake = Lake(spark, data_dir, work_dir)
    files = lake.table("landing_files")
    lines = read_table_stream(spark, lake.source_path("landing_lines"), LANDING_LINES)
    monitor_deliveries(lines, files, lake).awaitTermination()
    counts = lake.published(COUNTS_TABLE)
    return (
        delivery_quality(lake.table("landing_lines"), files)
        if counts is None
        else counts
    )


def monitor_deliveries(
    lines: DataFrame, files: DataFrame, lake: Lake
) -> StreamingQuery:
    """Start a streaming query that publishes running totals after each micro-batch."""
    # Each shuffle partition gets its own state store. The state is small, so use one per core.
    num_cores = str(lake.spark.sparkContext.defaultParallelism)
    with session_settings(lake.spark, {"spark.sql.shuffle.partitions": num_cores}):
        return start_foreach_batch(
            delivery_quality(lines, files),
            lambda counts, _batch_id: lake.publish(COUNTS_TABLE, counts),
            lake.path("checkpoints", COUNTS_TABLE),
            output_mode="complete",
        )


def delivery_quality(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count total, short, long and invalid lines by arrival day, file type and campus."""
    deliveries = route_files(files, FEEDS).filter("feed IS NOT NULL")
    group_cols = ["arrival_day", RECORD_TYPE, CAMPUS]
    return (
        join_lines_to_files(
            lines, deliveries.withColumn("arrival_day", expr(_UTC_DATE_SQL))
        )
        .selectExpr(
            *group_cols,
            f"{case_by_feed(FEEDS, _extra_field_count_sql)} AS extra_fields",
            f"size({case_by_feed(FEEDS, line_violations)}) AS violations",
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("line_count"),
            expr("count_if(extra_fields < 0)").alias("short_lines"),
            expr("count_if(extra_fields > 0)").alias("long_lines"),
            expr("count_if(violations > 0)").alias("bad_lines"),
        )
    )


def _extra_field_count_sql(feed: Feed) -> str:
    without_delimiters = f"replace(line, {literal(feed.raw.delimiters.field)}, '')"
    field_count = f"octet_length(line) - octet_length({without_delimiters}) + 1"
    return f"{field_count} - {len(feed.raw.columns)}"
