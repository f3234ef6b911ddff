"""Audit the grant state against roles, catalog tables, storage locations and release changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakewarden.frames import salted_join, prepare_for_skew_join, union_all
from lakewarden.functions.resources import IS_DIRECT
from lakewarden.functions.sql import let
from lakewarden.operators.definitions import (
    COLUMN_NAMES_SQL,
    TABLE,
    VIEW_TYPE,
    get_table_columns,
)
from lakewarden.operators.filters import FILTER
from lakewarden.operators.grants import GRANT_KEY, add_target_columns
from lakewarden.operators.tags import TARGET_KEY

COVERS_WHOLE_TABLE = "(kind IN ('TABLE', 'COLUMNS') AND named_columns IS NULL)"


def stale_grants(
    grants: DataFrame, roles: DataFrame, catalog: DataFrame, filters: DataFrame
) -> DataFrame:
    """Return grants that reference a missing principal or object, with the first ``problem``."""
    databases = catalog.selectExpr("db_name", "true AS has_database").distinct()
    problem_expr = """CASE
        WHEN role_name IS NULL THEN 'unknown_principal'
        WHEN db_name IS NOT NULL AND has_database IS NULL THEN 'missing_database'
        WHEN table_name IS NOT NULL AND columns IS NULL THEN 'missing_table'
        WHEN filter_name IS NOT NULL AND has_filter IS NULL THEN 'missing_filter'
        WHEN size(array_except(named_columns, columns)) > 0 THEN 'missing_column'
    END"""
    return (
        add_target_columns(grants)
        .join(roles, "principal", "left")
        .join(prepare_for_skew_join(databases), "db_name", "left")
        .join(filters.selectExpr(*FILTER, "true AS has_filter"), FILTER, "left")
        .join(get_table_columns(catalog), TABLE, "left")
        .selectExpr(*GRANT_KEY, f"{problem_expr} AS problem")
        .filter("problem IS NOT NULL")
    )


def audit_location_access(grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the tables under each principal's granted locations, flagging direct SELECT grants.

    Each table location is exploded into its path prefixes, so containment becomes an equi-join.
    """
    granted_locations = (
        grants.filter("kind = 'DATA_LOCATION' AND permission = 'DATA_LOCATION_ACCESS'")
        .selectExpr("principal", "trim(TRAILING '/' FROM resource) AS folder")
        .distinct()
    )
    prefixes_expr = let(
        "_steps",
        "split(trim(TRAILING '/' FROM location), '/', -1)",
        "transform(_steps, (_step, _at) -> array_join(slice(_steps, 1, _at + 1), '/'))",
    )
    table_prefixes = catalog.selectExpr(*TABLE, f"explode({prefixes_expr}) AS folder")
    covered_tables = salted_join(
        granted_locations, table_prefixes, "folder", by="principal"
    )
    select_grants = add_target_columns(
        grants.filter(f"{IS_DIRECT} AND permission = 'SELECT'")
    )
    return (
        union_all(
            [
                covered_tables,
                select_grants.selectExpr("principal", *TABLE, "true AS selects"),
            ]
        )
        .groupBy("principal", *TABLE)
        .agg(
            # A table's matching paths are prefixes of each other, so the maximum is the longest.
            F.max("folder").alias("granted_location"),
            expr("count(selects) > 0").alias("direct_select"),
        )
        .filter("granted_location IS NOT NULL")
    )


def find_added_and_dropped_columns(
    declared: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the lowercased table columns and partition keys that a release adds or drops."""
    new_schemas = declared.filter("view_sql IS NULL").selectExpr(
        *TABLE, f"{_lowercase_distinct(COLUMN_NAMES_SQL)} AS new"
    )
    deployed_tables = catalog.filter(f"table_type <> '{VIEW_TYPE}'")
    diff_expr = (
        "stack(2, 'added', array_except(new, old), 'dropped', array_except(old, new))"
    )
    return (
        new_schemas.distinct()
        .join(
            deployed_tables.selectExpr(
                *TABLE, f"{_lowercase_distinct(COLUMN_NAMES_SQL)} AS old"
            ),
            TABLE,
        )
        .selectExpr(*TABLE, f"{diff_expr} AS (difference, names)")
        .selectExpr(*TABLE, "explode(names) AS column_name", "difference")
    )


def count_column_policies(
    columns: DataFrame, grants: DataFrame, assignments: DataFrame, filters: DataFrame
) -> DataFrame:
    """Add the number of tags, filters and principals that apply to each lowercased column.

    Policies are pre-aggregated per column and per table before being joined to ``columns``.
    """
    select_grants = add_target_columns(
        grants.filter("kind IN ('TABLE', 'COLUMNS') AND permission = 'SELECT'")
    )
    named_column_expr = (
        f"explode({_lowercase_distinct('named_columns')}) AS column_name"
    )
    column_tags = assignments.filter("column_name IS NOT NULL")
    column_references = [
        column_tags.selectExpr(*TABLE, "lower(column_name) AS column_name", "tag_key"),
        filters.selectExpr(
            *FILTER,
            f"explode({_lowercase_distinct('excluded_columns')}) AS column_name",
        ),
        select_grants.selectExpr(*TABLE, named_column_expr, "principal").distinct(),
    ]
    counts_per_column = (
        union_all(column_references)
        .groupBy(*TARGET_KEY)
        .agg(
            count("tag_key").alias("tags"),
            count("filter_name").alias("excluding"),
            count("principal").alias("naming"),
        )
    )
    whole_table_grants = (
        select_grants.filter(COVERS_WHOLE_TABLE).select(*TABLE, "principal").distinct()
    )
    counts_per_table = (
        union_all([filters.select(*FILTER), whole_table_grants])
        .groupBy(*TABLE)
        .agg(count("filter_name").alias("filters"), count("principal").alias("blanket"))
    )
    return (
        columns.join(prepare_for_skew_join(counts_per_table), TABLE, "left")
        .join(counts_per_column, TARGET_KEY, "left")
        .fillna(0)
        .selectExpr(
            *columns.columns,
            "tags AS own_tags",
            "excluding AS excluding_filters",
            "filters - excluding AS exposing_filters",
            "naming AS naming_principals",
            "blanket AS blanket_principals",
        )
    )


def _lowercase_distinct(array_expr: str) -> str:
    return f"array_distinct(transform({array_expr}, name -> lower(name)))"
