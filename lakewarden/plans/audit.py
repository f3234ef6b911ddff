"""Jobs that audit each principal's permissions and effective read access."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakewarden.frames import create_local_df, materialize
from lakewarden.functions.resources import IS_DIRECT, resource_kind, resource_label
from lakewarden.functions.sql import literal
from lakewarden.lake import Lake
from lakewarden.operators import (
    catalog,
    coverage,
    grants,
    periods,
    requests,
    reviews,
    views,
)
from lakewarden.operators.definitions import TABLE, get_table_columns
from lakewarden.plans.policy import (
    apply_all_sheets,
    replayed_sheets,
    load_valid_requests,
)
from lakewarden.sources import permission_snapshot
from lakewarden.sources.tables import write_table
from lakewarden.spec import Column, TableSpec

ROLE_PERMISSION_REPORT = f"""
    SELECT principal, db_name, table_name, role_name,
           concat_ws(',', sort_array(collect_set(permission))) AS permissions,
           concat_ws(',', sort_array(collect_set(permission) FILTER (WHERE grantable)))
               AS grantable_permissions,
           CASE bool_or(whole_table) FILTER (WHERE permission = 'SELECT')
               WHEN true THEN 'all' WHEN false THEN 'partial' ELSE 'none' END AS select_scope
    FROM %%DATABASE%%.role_permission
    WHERE {IS_DIRECT}
    GROUP BY principal, db_name, table_name, role_name"""


def export_permissions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the JSON Lines snapshot in ``work_dir/permission_snapshot``, and read it back."""
    return _export_and_read_snapshot(Lake(spark, data_dir, work_dir)).selectExpr(
        "principal",
        f"{resource_kind('resource')} AS kind",
        f"{resource_label('resource')} AS resource",
        "array_join(permissions, ',') AS permissions",
        "array_join(permissions_with_grant, ',') AS permissions_with_grant",
        "json_line",
    )


def role_permission_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Publish each role's permissions per table as a view over the flattened snapshot."""
    lake = Lake(spark, data_dir, work_dir)
    whole_table_expr = f"{reviews.COVERS_WHOLE_TABLE} AS whole_table"
    flattened_df = (
        grants.add_target_columns(
            grants.records_to_grants(_export_and_read_snapshot(lake))
        )
        .join(lake.table("lake_roles"), "principal", "left")
        .selectExpr(
            "role_name", *grants.GRANT_KEY, "grantable", *TABLE, whole_table_expr
        )
    )
    view = "role_permission_report"
    return _publish_as_view(
        lake, database, "role_permission", flattened_df, view, ROLE_PERMISSION_REPORT
    )


def permissions_by_resource_type(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    resource_types: Sequence[str] = tuple(grants.RESOURCE_TYPES),
) -> DataFrame:
    """List the grants for each resource type."""
    grants_df = Lake(spark, data_dir, work_dir).grants()
    return grants.permissions_by_resource_type(grants_df, resource_types)


def permissions_for_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    database: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """List the direct grants on the given table, or on the tables declared for the next release."""
    lake = Lake(spark, data_dir, work_dir)
    return grants.permissions_for_table(
        lake.grants(), _select_tables(lake, database, table)
    )


def effective_table_access(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the scope and source of each principal's read access per table, including tag grants."""
    lake = Lake(spark, data_dir, work_dir)
    return coverage.resolve_table_access(
        lake.grants(distinct=False), _load_governed_resources(lake)
    )


def restricted_column_exposure(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tag_key: str = "sensitivity",
    tag_value: str = "restricted",
) -> DataFrame:
    """Count the principals that can read, and grant, each restricted or unclassified column."""
    lake = Lake(spark, data_dir, work_dir)
    grants_df = lake.grants(distinct=False)
    return coverage.compute_column_exposure(
        grants_df, _load_governed_resources(lake), tag_key, tag_value
    )


def access_change_preview(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview the column access that the sheets would add or remove, without changing any grants."""
    lake = Lake(spark, data_dir, work_dir)
    select_grants_df = materialize(
        replayed_sheets(lake).filter("permission = 'SELECT'"), "preview"
    )
    return coverage.compute_access_changes(
        select_grants_df, _load_governed_resources(lake)
    )


def policy_sheets_to_access(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    database: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Apply all tag, filter and grant sheets, then list each principal's column and row access.

    If ``database`` or ``table`` is given, its direct grants are published as ``table_grants``.
    """
    lake = Lake(spark, data_dir, work_dir)
    apply_all_sheets(lake)
    if database or table:
        tables_df = _select_tables(lake, database, table)
        lake.publish(
            "table_grants", grants.permissions_for_table(lake.grants(), tables_df)
        )
    return coverage.resolve_access_by_predicate(
        lake.grants(), _load_governed_resources(lake)
    )


def permission_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    database: str | None = None,
    through: str = "9999-12-31",
) -> DataFrame:
    """Record each grant's validity periods and end reasons, and publish them as a view.

    Sheets submitted up to the ``through`` date are merged into the stored daily history, so it can
    be extended incrementally. Reprocessing a day is idempotent.
    """
    lake = Lake(spark, data_dir, work_dir)
    history_df = lake.published("grant_nights")
    if history_df is None:
        history_df = periods.init_daily_history(
            grants.explode_permissions(lake.table("permission_records"))
        )
    requests_df = load_valid_requests(lake, *requests.PERMISSION_SCRIPTS)
    history_df = lake.publish(
        "grant_nights", periods.extend_daily_history(history_df, requests_df, through)
    )
    periods_df = periods.build_grant_periods(history_df)
    query = "SELECT * FROM %%DATABASE%%.grant_periods"
    return _publish_as_view(
        lake, database, "grant_periods", periods_df, "permission_history", query
    )


def view_access_gaps(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tag_key: str = "sensitivity",
    tag_value: str = "restricted",
) -> DataFrame:
    """Find a view's readers who lack access to some base table columns, including restricted ones."""
    lake = Lake(spark, data_dir, work_dir)
    base_tables_df = views.find_base_tables(
        lake.table("declared_tables"), lake.table("catalog_tables")
    )
    grants_df = lake.grants(distinct=False)
    return coverage.find_view_access_gaps(
        grants_df, _load_governed_resources(lake), base_tables_df, tag_key, tag_value
    )


def location_access_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the tables under each granted storage location, and whether the grantee can SELECT them."""
    lake = Lake(spark, data_dir, work_dir)
    return reviews.audit_location_access(
        lake.grants(distinct=False), lake.table("catalog_tables")
    )


def stale_grants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find grants that reference nonexistent roles, databases, tables, columns or filters."""
    lake = Lake(spark, data_dir, work_dir)
    metadata_dfs = (
        lake.table(name) for name in ("lake_roles", "catalog_tables", "cell_filters")
    )
    return reviews.stale_grants(lake.grants(), *metadata_dfs)


def _export_and_read_snapshot(lake: Lake) -> DataFrame:
    """Export the current permissions, and return the records of that snapshot."""
    grants_df = lake.published_grants()
    snapshot_dir = lake.path("permission_snapshot")
    records_df = (
        lake.table("permission_records")
        if grants_df is None
        else grants.grants_to_records(grants_df)
    )
    permission_snapshot.export_permissions(records_df, snapshot_dir)
    return permission_snapshot.read_permission_snapshot(lake.spark, snapshot_dir)


def _select_tables(lake: Lake, database: str | None, table: str | None) -> DataFrame:
    """Filter declared tables by any name given; with both names, return that table even if undeclared."""
    key_values = {
        key: name for key, name in zip(TABLE, (database, table), strict=True) if name
    }
    if len(key_values) == len(TABLE):
        return create_local_df(
            lake.spark, [key_values], "db_name string, table_name string"
        )
    conditions = [f"{key} = {literal(name)}" for key, name in key_values.items()]
    return lake.table("declared_tables").filter(" AND ".join(conditions) or "true")


def _publish_as_view(
    lake: Lake, database: str | None, table: str, df: DataFrame, view: str, query: str
) -> DataFrame:
    """Write and register ``df`` as a table, publish a view over it, and read the view back."""
    columns = tuple(Column(*field) for field in df.dtypes)
    spec = TableSpec(table, columns, (), lake.path(table), "parquet")
    write_table(df, spec)
    database = lake.create_database(database)
    catalog.register_or_replace_table(lake.spark, spec, database)
    return lake.spark.table(catalog.publish_view(lake.spark, view, query, database))


def _load_governed_resources(lake: Lake) -> coverage.GovernedCatalog:
    tables_df = get_table_columns(lake.table("catalog_tables"))
    return coverage.GovernedCatalog(
        tables_df, lake.table("tag_assignments"), lake.table("cell_filters")
    )
