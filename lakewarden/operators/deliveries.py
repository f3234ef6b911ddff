"""Route landed files to feeds and partitions, and find each partition's current delivery.

A delivery is a full snapshot of its partition. The latest by ``arrived_at`` is current, with ties
broken by the greatest ``file_name``. All feeds in a lake have the same partition keys.
Hidden files, whose names start with ``_`` or ``.``, are never treated as deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, when

from lakewarden.frames import broadcast_if_small
from lakewarden.functions.sql import literal, literal_list, quote
from lakewarden.spec import Feed
from lakewarden.storage import HIDDEN_PREFIXES


def partition_keys(feeds: Sequence[Feed]) -> list[str]:
    keys = feeds[0].typed.key_names
    if any(spec.key_names != keys for feed in feeds for spec in (feed.raw, feed.typed)):
        raise ValueError(
            "all raw and typed tables of the feeds must have the same partition keys"
        )
    return keys


def route_files(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``feed`` and the partition keys parsed from ``file_name``, or null if no feed matches."""

    def build_when_clause(feed: Feed) -> str:
        pattern = literal(rf"\A(?:{feed.file_pattern})\z")
        partition_exprs = ", ".join(
            f"regexp_replace(file_name, {pattern}, {literal(feed.partition_values[key])})"
            f" AS {quote(key)}"
            for key in partition_keys(feeds)
        )
        return f"WHEN file_name RLIKE {pattern} THEN struct({literal(feed.name)} AS feed, {partition_exprs})"

    hidden_file_clause = (
        f"WHEN left(file_name, 1) IN ({literal_list(HIDDEN_PREFIXES)}) THEN NULL"
    )
    routed_df = files.withColumn(
        "_route",
        expr(
            f"CASE {hidden_file_clause} {' '.join(map(build_when_clause, feeds))} END"
        ),
    )
    return routed_df.select(*files.columns, "_route.*")


def rank_deliveries(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return routed files with a ``recency`` rank per feed and partition, where 1 is the latest."""
    deliveries = route_files(files, feeds).filter("feed IS NOT NULL")
    return deliveries.withColumn(
        "recency", _recency_rank("feed", *partition_keys(feeds))
    )


def add_delivery_status(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Route all files and add a ``status`` of current, superseded or unrouted."""
    unrouted_salt = expr("IF(feed IS NULL, file_name, NULL)")
    is_latest = _recency_rank("feed", *partition_keys(feeds), unrouted_salt) == 1
    status = when(col("feed").isNull(), "unrouted").when(is_latest, "current")
    return route_files(files, feeds).withColumn(
        "status", status.otherwise("superseded")
    )


def get_current_deliveries(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return rank_deliveries(files, feeds).filter("recency = 1").drop("recency")


def join_lines_to_files(
    lines: DataFrame, files: DataFrame, join_key: str = "file_id"
) -> DataFrame:
    """Inner join lines to the given files, adding each file's columns.

    The file list is broadcast when small enough, so a very large file stays spread across tasks.
    """
    return lines.join(broadcast_if_small(files), join_key)


def _recency_rank(*partition_cols: str | Column) -> Column:
    latest_first = Window.partitionBy(*partition_cols).orderBy(
        desc("arrived_at"), desc("file_name")
    )
    return row_number().over(latest_first)
