"""Jobs that serve registration data with its stored filters and grants applied."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from lakewarden.frames import create_local_df
from lakewarden.functions.resources import TAG_POLICY
from lakewarden.functions.sql import literal, quote
from lakewarden.lake import Lake
from lakewarden.operators import filters
from lakewarden.operators.coverage import (
    COVERING_KINDS,
    GovernedCatalog,
    covered_columns,
    granted_columns,
)
from lakewarden.operators.definitions import get_table_columns
from lakewarden.operators.governed import (
    AccessDeniedError,
    apply_access_rules,
    build_access_rules,
)
from lakewarden.operators.grants import add_target_columns
from lakewarden.operators.profiles import count_non_nulls
from lakewarden.registrations import (
    CAMPUS,
    FEES,
    LEVEL,
    PARTITION_COLUMNS,
    STUDENT_ID,
    UNITS,
    YEAR,
)
from lakewarden.sources.tables import read_table
from lakewarden.spec import Column

log = logging.getLogger(__name__)

# The database name that policies use to reference the registration tables.
DATABASE = "enroll_prod"

PROGRESS_COLUMNS = ("major_code", "class_year_code", UNITS, *PARTITION_COLUMNS)
ADVISING_COLUMNS = (
    STUDENT_ID,
    "name",
    "social_security_number",
    "date_of_birth",
    LEVEL,
    "major_code",
    UNITS,
    FEES,
    *PARTITION_COLUMNS,
)
RESEARCH_COLUMNS = (
    STUDENT_ID,
    "name",
    "date_of_birth",
    "sex_code",
    "ethnic_origin_code",
    "disability_code",
    "major_code",
    "grade_points_curr_term",
    FEES,
    *PARTITION_COLUMNS,
)
REPORT_COLUMNS = (YEAR, CAMPUS, LEVEL, STUDENT_ID, UNITS, FEES)
ENROLLMENT_REPORT = f"""
    SELECT {YEAR}, {CAMPUS}, {LEVEL},
           count(*) AS registrations,
           count(DISTINCT {STUDENT_ID}) AS students,
           CAST(sum({UNITS}) AS double) AS units,
           sum({FEES}) AS fees
    FROM {{registrations}}
    GROUP BY {YEAR}, {CAMPUS}, {LEVEL}"""


def read_as_role(
    lake: Lake,
    table: str,
    role: str,
    kinds: Sequence[str] = COVERING_KINDS,
    cataloged: DataFrame | None = None,
    blank_rows: bool = False,
) -> DataFrame:
    """Read a table under a role's grants of ``kinds``, raising `AccessDeniedError` if it has none.

    Grants are resolved against the table's own columns, or the catalog's if ``cataloged`` is given.
    With ``blank_rows``, a filter that excludes every column still returns its rows, fully masked.
    """
    source_df = lake.table(table)
    if cataloged is None:
        catalog_rows = [
            {"db_name": DATABASE, "table_name": table, "columns": source_df.columns}
        ]
        schema = "db_name string, table_name string, columns array<string>"
        cataloged = create_local_df(lake.spark, catalog_rows, schema)
    role_row = lake.table("lake_roles").filter(f"role_name = {literal(role)}").first()
    if role_row is None:
        raise AccessDeniedError("the role does not exist")
    grants_df = lake.grants(distinct=False).filter(
        f"principal = {literal(role_row.principal)}"
    )
    policy_dfs = [cataloged]
    for kind, name in (
        (TAG_POLICY, "tag_assignments"),
        ("CELL_FILTER", "cell_filters"),
    ):
        policy_dfs.append(lake.table(name) if kind in kinds else lake.empty_table(name))
    catalog = GovernedCatalog(
        *(filters.filter_by_table(df, DATABASE, table) for df in policy_dfs)
    )
    resolve_columns = granted_columns if blank_rows else covered_columns
    return apply_access_rules(
        source_df, build_access_rules(resolve_columns(grants_df, catalog, kinds))
    )


def read_by_cell_grants(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    role: str = "enroll-prod-advisor",
    table: str = "reg_3wk",
    columns: Sequence[str] = ADVISING_COLUMNS,
) -> DataFrame:
    """Read the selected columns, limited to the rows and cells a role's cell filter grants allow."""
    lake = Lake(spark, data_dir, work_dir)
    visible_df = _read_and_record_denial(
        lake, table, role, kinds=["CELL_FILTER"], blank_rows=True
    )
    return _align_columns(visible_df, lake.table(table), columns)


def read_by_tag_grants(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    role: str = "enroll-prod-researcher",
    table: str = "reg_eot",
    columns: Sequence[str] = RESEARCH_COLUMNS,
) -> DataFrame:
    """Read the selected columns, nulling those that match no tag expression granted to a role."""
    lake = Lake(spark, data_dir, work_dir)
    visible_df = _read_and_record_denial(lake, table, role, kinds=[TAG_POLICY])
    return _align_columns(visible_df, lake.table(table), columns)


def governed_enrollment_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    role: str = "enroll-prod-planner",
    table: str = "reg_eot",
) -> DataFrame:
    """Aggregate enrollment by year, campus and level over a view restricted by a role's grants.

    The temporary view stays available in the session as ``<table>_for_<role>``.
    """
    lake = Lake(spark, data_dir, work_dir)
    catalog_columns_df = get_table_columns(lake.table("catalog_tables"))
    view_name = quote(f"{table}_for_{role}")
    _read_and_record_denial(
        lake, table, role, cataloged=catalog_columns_df
    ).createOrReplaceTempView(view_name)
    visible_df = _align_columns(
        spark.table(view_name), lake.table(table), REPORT_COLUMNS
    )
    return spark.sql(ENROLLMENT_REPORT, registrations=visible_df)


def apply_row_filter(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    filter_name: str = "recent_seniors",
    table: str = "reg_3wk",
    columns: Sequence[str] = PROGRESS_COLUMNS,
) -> DataFrame:
    """Return the rows matching a stored filter's predicate, or no rows if the filter does not exist."""
    lake = Lake(spark, data_dir, work_dir)
    cell_filter = _get_cell_filter(lake, table, filter_name)
    predicate = cell_filter.row_expression if cell_filter else "false"
    return filters.apply_row_filter(lake.table(table), predicate).select(*columns)


def exclude_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    filter_name: str = "deidentified",
    table: str = "reg_eot",
) -> DataFrame:
    """Publish a copy of a table without a stored filter's excluded columns and return its non-null counts."""
    lake = Lake(spark, data_dir, work_dir)
    source_df = lake.table(table)
    cell_filter = _get_cell_filter(lake, table, filter_name)
    copy_df = filters.exclude_columns(
        source_df, cell_filter.excluded_columns if cell_filter else source_df.columns
    )
    return count_non_nulls(
        lake.publish(f"{table}_{filter_name}", copy_df) if copy_df.columns else copy_df
    )


def write_filter_extracts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str = "reg_eot",
) -> DataFrame:
    """Write one extract per stored filter on a table and return summary statistics for the written files."""
    lake = Lake(spark, data_dir, work_dir)
    output_dir = lake.path("extracts", table)
    filters_df = filters.filter_by_table(lake.table("cell_filters"), DATABASE, table)
    extract_rows = (
        {
            "filter_name": name,
            "column_count": len(columns),
            "has_ids": STUDENT_ID in columns,
        }
        for name, columns in filters.write_filter_extracts(
            lake.table(table), filters_df, output_dir
        ).items()
    )
    extracts_df = create_local_df(
        spark, extract_rows, "filter_name string, column_count int, has_ids boolean"
    )
    stats_df = (
        read_table(
            spark,
            filters.build_extracts_spec(
                output_dir, [Column(STUDENT_ID), Column(FEES, "int")]
            ),
        )
        .groupBy("filter_name")
        .agg(
            count("*").alias("rows"),
            count_distinct(STUDENT_ID).alias("students"),
            F.sum(FEES).alias("fees"),
        )
    )
    return extracts_df.join(stats_df, "filter_name", "left").selectExpr(
        "filter_name",
        "coalesce(rows, 0) AS row_count",
        "column_count",
        "IF(has_ids, coalesce(students, 0), NULL) AS students",
        "fees",
    )


def visible_rows_by_principal(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str = "reg_3wk",
) -> DataFrame:
    """Count the rows, names and social security numbers visible to each principal with cell filter grants."""
    lake = Lake(spark, data_dir, work_dir)
    grants_df = lake.grants().filter("kind = 'CELL_FILTER' AND permission = 'SELECT'")
    filters_df = filters.filter_by_table(lake.table("cell_filters"), DATABASE, table)
    granted_filters_df = add_target_columns(grants_df).join(filters_df, filters.FILTER)
    pii_columns = {"visible_names": "name", "visible_ssns": "social_security_number"}
    return filters.count_visible(lake.table(table), granted_filters_df, pii_columns)


def _get_cell_filter(lake: Lake, table: str, filter_name: str) -> Row | None:
    filters_df = filters.filter_by_table(lake.table("cell_filters"), DATABASE, table)
    return filters_df.filter(f"filter_name = {literal(filter_name)}").first()


def _read_and_record_denial(lake: Lake, table: str, role: str, **scope) -> DataFrame:
    """Read a table as a role. If denied, record it in ``refused_reads`` and return an empty DataFrame."""
    try:
        return read_as_role(lake, table, role, **scope)
    except AccessDeniedError as exc:
        log.warning("%s may not read %s.%s: %s", role, DATABASE, table, exc)
        denial_rows = [{"role_name": role, "table_name": table, "reason": str(exc)}]
        schema = "role_name string, table_name string, reason string"
        lake.publish("refused_reads", create_local_df(lake.spark, denial_rows, schema))
        return lake.spark.range(0).select()


def _align_columns(
    visible_df: DataFrame, table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` for a stable output schema, filling restricted ones with nulls typed as in ``table``."""
    column_types = dict(table.dtypes)
    visible_columns = set(visible_df.columns)
    return visible_df.selectExpr(
        *(
            (
                quote(c)
                if c in visible_columns
                else f"CAST(NULL AS {column_types[c]}) AS {quote(c)}"
            )
            for c in columns
        )
    )
