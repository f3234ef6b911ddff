"""Jobs that load campus deliveries into the lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, expr, greatest, lit, when

from lakewarden.frames import (
    materialize,
    run_concurrently,
    repartition_if_small,
    union_all,
)
from lakewarden.lake import Lake
from lakewarden.operators.catalog import create_database, query_database, register_table
from lakewarden.operators.conform import case_by_feed, line_violations
from lakewarden.operators.deliveries import (
    get_current_deliveries,
    join_lines_to_files,
    rank_deliveries,
)
from lakewarden.operators.loading import (
    ProcessedFileLog,
    Zones,
    convert_routed,
    load_deliveries,
    route_to_raw,
)
from lakewarden.plans.tables import CHECKED_COLUMNS, ENROLLMENT_QUERY
from lakewarden.registrations import (
    CSV_FEEDS,
    END_OF_TERM,
    FEEDS,
    PARTITION_COLUMNS,
    UNITS,
    WITHDREW,
)
from lakewarden.sources.landing import list_landing
from lakewarden.sources.tables import read_table, write_table

ALL_REGISTRATIONS = " UNION ALL ".join(
    f"SELECT {', '.join(CHECKED_COLUMNS)} FROM {feed.typed.name}" for feed in FEEDS
)


def landing_to_sql(
    spark: SparkSession,
    landing: str,
    zones: Zones,
    database: str = "enroll",
    query: str = ENROLLMENT_QUERY,
    on_error: str = "null",
) -> DataFrame:
    """Run the full pipeline: route and convert landing files, register the tables, run ``query``.

    Only files that are new since the last run are processed, and an interrupted run can be retried.
    """
    register_raw_tasks, register_typed_tasks = (
        [
            partial(register_table, spark, get_spec(feed), database)
            for feed in zones.feeds
        ]
        for get_spec in (zones.raw, zones.typed)
    )
    create_database(spark, database, location=zones.path("database"))
    route_to_raw(list_landing(spark, landing), landing, zones)
    run_concurrently(
        spark, [partial(convert_routed, spark, zones, on_error), *register_raw_tasks]
    )
    run_concurrently(spark, register_typed_tasks)
    return query_database(spark, query, database)


def csv_landing_to_sql(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    *,
    database: str = "enroll",
    sql: str = ALL_REGISTRATIONS,
    on_error: str = "null",
) -> DataFrame:
    """Run the full pipeline on quoted CSV deliveries, skipping only the header of each file."""
    return landing_to_sql(
        spark, landing, Zones(work_dir, CSV_FEEDS), database, sql, on_error
    )


def reload_delivered_partitions(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Overwrite partitions of the typed tables in ``work_dir`` with their current deliveries.

    Reports each partition as kept, added, replaced or cleared, with totals from the stored tables.
    """
    lake = Lake(spark, data_dir, work_dir)
    zones = Zones(work_dir)
    row_counts_df = _compute_partition_totals(spark, zones).selectExpr(
        *PARTITION_COLUMNS, "rows AS rows_before"
    )
    before_df = materialize(row_counts_df, "before-reload")
    deliveries_df = get_current_deliveries(lake.table("landing_files"), FEEDS)
    load_deliveries(lake.table("landing_lines"), deliveries_df, zones)
    outcome_expr = """CASE WHEN count(file_id) = 0 THEN 'kept' WHEN count(rows) = 0 THEN 'cleared'
        WHEN count(rows_before) = 0 THEN 'added' ELSE 'replaced' END"""
    return (
        union_all(
            [
                before_df,
                deliveries_df.select(*PARTITION_COLUMNS, "file_id"),
                _compute_partition_totals(spark, zones),
            ]
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            expr(outcome_expr).alias("outcome"),
            expr("coalesce(max(rows_before), 0)").alias("rows_before"),
            expr("coalesce(max(rows), 0)").alias("rows_after"),
            F.max("units").alias("units_after"),
        )
    )


def load_clean_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each partition from its latest delivery with no validation errors.

    Every delivery is fully validated before anything is written. Failures are recorded in
    ``failed_deliveries`` along with the columns that failed.
    """
    lake = Lake(spark, data_dir, work_dir)
    lines_df = lake.table("landing_lines")
    deliveries_df = rank_deliveries(lake.table("landing_files"), FEEDS)
    violations_df = join_lines_to_files(
        repartition_if_small(lines_df), deliveries_df
    ).selectExpr(
        "file_id", "file_name", f"inline({case_by_feed(FEEDS, line_violations)})"
    )
    failures_df = lake.publish(
        "failed_deliveries",
        violations_df.groupBy("file_id", "file_name").agg(
            expr("sort_array(collect_set(column_name))").alias("failed_columns"),
            count("*").alias("violations"),
        ),
    )
    latest_valid_expr = (
        "min(struct(recency, file_id, file_name)) FILTER (WHERE violations IS NULL)"
    )
    load_plan_df = (
        deliveries_df.join(
            failures_df.select("file_id", "violations"), "file_id", "left"
        )
        .groupBy("feed", *PARTITION_COLUMNS)
        .agg(
            count("*").alias("deliveries"),
            count("violations").alias("failed"),
            expr(latest_valid_expr).alias("loaded"),
        )
        .select("*", "loaded.*")
    )
    zones = Zones(lake.work_dir)
    load_deliveries(lines_df, load_plan_df.filter("loaded IS NOT NULL"), zones)
    return load_plan_df.join(
        _compute_partition_totals(spark, zones), PARTITION_COLUMNS, "left"
    ).selectExpr(
        *PARTITION_COLUMNS,
        "deliveries",
        "failed",
        "file_name AS loaded_file",
        "IF(loaded IS NULL, 0, coalesce(rows, 0)) AS loaded_rows",
        "recency <=> 1 AS up_to_date",
    )


def write_partitioned(batch_df: DataFrame, zones: Zones) -> DataFrame:
    """Overwrite the typed end-of-term partitions in ``batch_df``, and return totals for all partitions."""
    spec = zones.typed(END_OF_TERM)
    write_table(batch_df, spec)
    return (
        read_table(batch_df.sparkSession, spec)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            expr(f"count_if({WITHDREW})").alias("withdrawn_rows"),
            F.sum(UNITS).cast("double").alias("units"),
        )
    )


def routing_report(spark: SparkSession, zones: Zones) -> DataFrame:
    """Report each routed file's status, line count and number of lines in the raw tables.

    Line counts were recorded during routing, so no file is read again.
    """
    header_lines_by_feed = create_map(
        *(lit(v) for f in zones.feeds for v in (f.name, f.raw.header_lines))
    )
    data_lines = greatest(col("line_count") - header_lines_by_feed[col("feed")], lit(0))
    raw_lines = (
        when(col("status") == "current", data_lines).otherwise(0).alias("raw_lines")
    )
    files_df = ProcessedFileLog(spark, zones, "raw").files()
    return files_df.select("file_name", "status", *zones.keys, "line_count", raw_lines)


def loading_report(spark: SparkSession, zones: Zones) -> DataFrame:
    """Report each delivered partition's current file, accepted and rejected line counts, and units."""
    current_files_df = (
        ProcessedFileLog(spark, zones, "typed").files().filter("status = 'current'")
    )
    quarantined_df = union_all(
        read_table(spark, zones.quarantine(feed)) for feed in zones.feeds
    )
    rejected_counts_df = quarantined_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("rejected")
    )
    return (
        current_files_df.join(
            _compute_partition_totals(spark, zones), PARTITION_COLUMNS, "left"
        )
        .join(rejected_counts_df, PARTITION_COLUMNS, "left")
        .selectExpr(
            *PARTITION_COLUMNS,
            "file_name",
            "coalesce(rows, 0) AS accepted",
            "coalesce(rejected, 0) AS rejected",
            "units",
        )
    )


def _compute_partition_totals(spark: SparkSession, zones: Zones) -> DataFrame:
    """Return the row count (``rows``) and completed ``units`` of each currently stored partition."""
    typed_dfs = (read_table(spark, zones.typed(feed)) for feed in zones.feeds)
    return (
        union_all(df.select(*PARTITION_COLUMNS, UNITS) for df in typed_dfs)
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("rows"), F.sum(UNITS).cast("double").alias("units"))
    )
