"""Jobs that expose the typed tables as catalog tables, views and alternative storage layouts."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lakewarden.frames import create_local_df, materialize, run_concurrently, union_all
from lakewarden.functions.sql import quote
from lakewarden.lake import Lake, derive_database_name
from lakewarden.operators import catalog
from lakewarden.operators.profiles import count_non_nulls
from lakewarden.registrations import (
    END_OF_TERM,
    END_OF_TERM_LOAD,
    FEEDS,
    FEES,
    PARTITION_COLUMNS,
    STUDENT_ID,
    THIRD_WEEK,
    THIRD_WEEK_LOAD,
    UNITS,
    WITHDREW,
)
from lakewarden.sources import tables
from lakewarden.spec import Feed, TableSpec
from lakewarden.storage import find_visible_child, join_path

_PARTITION_KEYS_SQL = ", ".join(PARTITION_COLUMNS)

ENROLLMENT_QUERY = f"""
    SELECT {_PARTITION_KEYS_SQL},
           count(*) AS registrations,
           count(DISTINCT identification_number) AS students,
           CAST(sum(units_completed_ttd) AS double) AS units,
           sum(professional_school_fee_amount) AS fees
    FROM (
        SELECT {_PARTITION_KEYS_SQL}, identification_number, units_completed_ttd, professional_school_fee_amount
        FROM reg_3wk
        UNION ALL
        SELECT {_PARTITION_KEYS_SQL}, identification_number, units_completed_ttd, professional_school_fee_amount
        FROM reg_eot)
    GROUP BY {_PARTITION_KEYS_SQL}"""

_THIRD_WEEK_VIEW = f"""
    SELECT {_PARTITION_KEYS_SQL}, identification_number, student_level_code, major_code,
           CAST({THIRD_WEEK_LOAD} AS decimal(4,1)) AS units_attempted,
           CAST(NULL AS boolean) AS withdrew
    FROM %%DATABASE%%.reg_3wk"""
_BOTH_TABLES_VIEW = f"""{_THIRD_WEEK_VIEW}
    UNION ALL
    SELECT {_PARTITION_KEYS_SQL}, identification_number, student_level_code, major_code,
           {END_OF_TERM_LOAD}, {WITHDREW}
    FROM %%DATABASE%%.reg_eot"""
REGISTRATIONS_VIEW_RELEASES = (_THIRD_WEEK_VIEW, _BOTH_TABLES_VIEW)

# Table spec overrides for each target format. Text needs escaping to round-trip losslessly.
COPY_SETTINGS = {
    "textfile": {
        "serde_properties": {"escape.delim": "\\", "serialization.escape.crlf": "true"},
        "properties": {},
    },
    "orc": {"properties": {"orc.compress": "ZLIB"}},
    "parquet": {"properties": {"parquet.compress": "SNAPPY"}},
}
DEFAULT_COPY_SETTINGS = {"properties": {"write.compression": "SNAPPY"}}
# One column of each data type, plus the two free-text columns.
CHECKED_COLUMNS = [
    STUDENT_ID,
    "name",
    "file_year_registered",
    UNITS,
    FEES,
    "sexual_orientation_please_specify",
    *PARTITION_COLUMNS,
]


def query_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = ENROLLMENT_QUERY,
    database: str | None = None,
) -> DataFrame:
    """Query both registration tables; by default, total students, units and fees per partition."""
    return catalog.query_database(
        spark, sql, _register_sources(Lake(spark, data_dir), database)
    )


def publish_view(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "registrations",
    releases: Sequence[str] = REGISTRATIONS_VIEW_RELEASES,
    database: str | None = None,
) -> DataFrame:
    """Create or replace a reporting view with each release in order and return the final view."""
    database = _register_sources(Lake(spark, data_dir), database)
    for query in releases:
        catalog.publish_view(spark, name, query, database)
    return spark.table(quote(database, name))


def convert_format(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the third-week table to text, then ORC, then Parquet, and read back each copy."""
    lake = Lake(spark, data_dir, work_dir)
    return _convert_through_formats(lake, THIRD_WEEK, ["textfile", "orc", "parquet"])


def convert_container_formats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the end-of-term table to Avro, SequenceFile, then RCFile, and read back each copy."""
    lake = Lake(spark, data_dir, work_dir)
    return _convert_through_formats(
        lake, END_OF_TERM, ["avro", "sequencefile", "rcfile"]
    )


def write_bucketed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    buckets: int = 16,
) -> DataFrame:
    """Write both tables bucketed by student ID and return each student's row counts and bucket."""
    lake = Lake(spark, data_dir, work_dir)
    database = lake.create_database()

    def write_feed(feed: Feed) -> DataFrame:
        spec = replace(
            feed.typed.unpartitioned(),
            bucket_columns=(STUDENT_ID,),
            num_buckets=buckets,
        )
        spec = spec.at(lake.path("bucketed", spec.name))
        tables.write_bucketed(lake.table(spec.name), spec, database)
        bucketed_df = tables.read_with_bucket_id(spark, spec, [STUDENT_ID])
        return bucketed_df.withColumn("feed", lit(feed.name))

    return (
        union_all(
            run_concurrently(spark, [partial(write_feed, feed) for feed in FEEDS])
        )
        .groupBy(STUDENT_ID, "bucket_no")
        .agg(
            count_if(col("feed") == THIRD_WEEK.name).alias("third_week_rows"),
            count_if(col("feed") == END_OF_TERM.name).alias("end_of_term_rows"),
        )
        .select(STUDENT_ID, "third_week_rows", "end_of_term_rows", "bucket_no")
    )


def register_tables(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    database: str,
    env: str,
    database_location: str | None = None,
) -> DataFrame:
    """Register existing tables in an environment's database and report their catalog schemas.

    Returns one row per table and column, with its catalog data type and non-null count.
    """
    database = catalog.create_database(spark, database, env, database_location)
    column_metadata, count_dfs = [], []
    for spec in specs:
        table_df = spark.table(catalog.register_table(spark, spec, database))
        catalog_spec = catalog.describe_table(spark, database, spec.name)
        count_dfs.append(
            count_non_nulls(table_df).withColumn("table_name", lit(spec.name))
        )
        column_metadata += [
            {
                "table_name": spec.name,
                "column_name": column.name,
                "data_type": column.plain_type,
                "is_partition_key": column in catalog_spec.partition_keys,
            }
            for column in catalog_spec.all_columns
        ]
    schema = "table_name string, column_name string, data_type string, is_partition_key boolean"
    join_keys = ["table_name", "column_name"]
    return (
        union_all(count_dfs)
        .join(create_local_df(spark, column_metadata, schema), join_keys)
        .select(*join_keys, "ordinal", "data_type", "is_partition_key", "filled_rows")
    )


def redeploy_table(spark: SparkSession, spec: TableSpec, database: str) -> DataFrame:
    """Redeploy a registration table over its existing files and return per-partition counts.

    The counts are materialized eagerly, so a later deployment does not change them.
    """
    action = catalog.redeploy_tables(spark, [spec], database).first().action
    table_df = spark.table(quote(database, spec.name))
    counts_df = table_df.groupBy(*spec.key_names).agg(
        lit(action).alias("action"),
        lit(len(table_df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        count("name").alias("named_rows"),
    )
    return materialize(counts_df, "redeployed")


def recover_partitions(
    spark: SparkSession, spec: TableSpec, database: str
) -> DataFrame:
    """Register partition directories missing from the catalog and return their row counts."""
    table_name = catalog.create_external_table(spark, spec, database)
    recovered_df = catalog.recover_partitions(spark, spec, database)
    counts_df = (
        spark.table(table_name)
        .groupBy(*spec.key_names)
        .agg(count("*").alias("row_count"))
    )
    return recovered_df.join(counts_df, spec.key_names, "left").fillna(0)


def _build_source_spec(lake: Lake, feed: Feed) -> TableSpec:
    """Return a source table's spec, partitioned only if it is stored in partition directories."""
    spec = feed.typed.at(lake.source_path(feed.typed.name))
    child_path = find_visible_child(lake.spark, spec.location) or ""
    is_partitioned = child_path.startswith(
        join_path(spec.location, spec.key_names[0] + "=")
    )
    return spec if is_partitioned else spec.unpartitioned()


def _register_sources(lake: Lake, database: str | None) -> str:
    """Register the source tables in place, by default in a database derived from ``data_dir``."""
    location = None if database else lake.path("database")
    database = database or derive_database_name(lake.data_dir)
    catalog.create_database(lake.spark, database, location=location)
    for feed in FEEDS:
        catalog.register_or_replace_table(
            lake.spark, _build_source_spec(lake, feed), database
        )
    return database


def _convert_through_formats(
    lake: Lake, feed: Feed, formats: Sequence[str]
) -> DataFrame:
    original_spec = source_spec = _build_source_spec(lake, feed)
    converted_dfs = []
    for fmt in formats:
        format_spec = replace(
            original_spec,
            stored_as=fmt,
            **COPY_SETTINGS.get(fmt, DEFAULT_COPY_SETTINGS),
        )
        target_spec = format_spec.at(lake.path("copies", f"{original_spec.name}_{fmt}"))
        tables.convert_format(lake.spark, source_spec, target_spec)
        converted_df = tables.read_table(
            lake.spark, target_spec, columns=CHECKED_COLUMNS
        )
        converted_dfs.append(converted_df.select(lit(fmt).alias("storage_format"), "*"))
        source_spec = target_spec
    return union_all(converted_dfs)
