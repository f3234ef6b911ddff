"""Jobs that apply policy sheets and configured permissions to the grants, tags and filters.

Each job first validates entire sheets and publishes the errors as ``sheet_errors``. It then
publishes a new version of the state it updates, so an interrupted run leaves the previous
version in effect.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.frames import (
    materialize,
    run_concurrently,
    hint_shuffle_join,
    union_all,
)
from lakewarden.functions.resources import TAG_POLICY
from lakewarden.functions.sql import join_sorted_distinct
from lakewarden.lake import Lake
from lakewarden.operators import configs, filters, grants, requests, tags
from lakewarden.operators.catalog import validate_environment
from lakewarden.operators.definitions import TABLE, get_table_columns
from lakewarden.sources import sheets

TAG_DEFINITION_SCRIPTS = ("create_tags", "delete_tags")
TAG_ASSIGNMENT_SCRIPTS = ("add_tags", "remove_tags")
TAG_SCRIPTS = (*TAG_DEFINITION_SCRIPTS, *TAG_ASSIGNMENT_SCRIPTS)
FILTER_SCRIPTS = ("create_filters", "delete_filters")


def load_valid_requests(lake: Lake, *scripts: str) -> DataFrame:
    """Load the requests for the given scripts, excluding sheets that fail validation."""
    return requests.exclude_invalid_sheets(*_validate_sheets(lake, scripts))


def replayed_sheets(lake: Lake) -> DataFrame:
    """Return the result of replaying all valid grant and revoke sheets on the current grants."""
    changes = grants.requests_to_changes(
        load_valid_requests(lake, *requests.PERMISSION_SCRIPTS)
    )
    return grants.apply_changes(lake.grants(distinct=False), changes)


def apply_all_sheets(lake: Lake) -> None:
    """Apply all valid tag, filter and grant sheets. This operation is idempotent."""
    scripts = (*TAG_SCRIPTS, *FILTER_SCRIPTS, *requests.PERMISSION_SCRIPTS)
    requests_df = materialize(load_valid_requests(lake, *scripts), "requests")
    changes = grants.requests_to_changes(
        requests.filter_by_scripts(requests_df, requests.PERMISSION_SCRIPTS)
    )
    active_grants = grants.get_held_grants(
        grants.apply_changes(lake.grants(distinct=False), changes)
    )
    steps = [
        partial(step, lake, requests_df)
        for step in (_define_and_assign_tags, _merge_filters)
    ]
    run_concurrently(lake.spark, [*steps, partial(lake.publish_grants, active_grants)])


def submit_sheets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    *,
    path: str,
    script: str,
    env: str,
) -> DataFrame:
    """Stage the sheet files at ``path`` for subsequent jobs and validate them.

    The new sheets are numbered after all existing sheets and replace them. Only tag definition
    sheets are retained, because an assignment is valid only while its tag is defined.
    """
    validate_environment(env)
    lake = Lake(spark, data_dir, work_dir)
    table_name = "sheet_lines"
    existing_lines = (
        lake.table(table_name)
        if lake.has_table(table_name)
        else lake.empty_table(table_name)
    )
    max_seq, max_sheet_id = existing_lines.selectExpr(
        "nvl(max(seq), 0)", "nvl(max(sheet_id), 0)"
    ).first()
    new_lines = sheets.read_sheet_files(spark, path, script, env, max_seq, max_sheet_id)
    lake.publish(
        table_name,
        requests.filter_by_scripts(existing_lines, TAG_DEFINITION_SCRIPTS).unionByName(
            new_lines
        ),
    )
    return validate_policy_sheets(spark, data_dir, work_dir).filter(
        f"sheet_id > {max_sheet_id}"
    )


def scan_policy_sheet(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the named cells of every sheet line, as both raw text and decoded values."""
    return sheets.decode_cells(Lake(spark, data_dir, work_dir).table("sheet_lines"))


def validate_policy_sheets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each sheet's validation result and first invalid line, without applying it."""
    lake = Lake(spark, data_dir, work_dir)
    requests_df, errors = _validate_sheets(lake, list(sheets.SCRIPT_CELLS))
    return requests.summarize_sheets(lake.table("sheet_lines"), requests_df, errors)


def resolve_principals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve the role, principal and location of each grant and revoke request.

    Requests whose role does not exist are also published as ``unknown_roles``.
    """
    lake = Lake(spark, data_dir, work_dir)
    requests_df = requests.resolve_principals(
        lake.table("sheet_lines"), lake.table("lake_roles")
    )
    unknown_roles = requests_df.filter("principal IS NULL").select(
        "sheet_id", "script", "line_no", "role_name"
    )
    lake.publish("unknown_roles", unknown_roles)
    return requests_df.select(
        "seq", "script", "role_name", "principal", "bound_location"
    )


def grant_by_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grant roles permissions on the resources that match a tag expression."""
    return _apply_sheets(Lake(spark, data_dir, work_dir), "grant_tags", TAG_POLICY)


def revoke_by_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Revoke permissions on tag expressions, or their grant options, from roles."""
    return _apply_sheets(Lake(spark, data_dir, work_dir), "revoke_tags", TAG_POLICY)


def grant_by_cell_filters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grant roles access to tables through named cell filters."""
    return _apply_sheets(
        Lake(spark, data_dir, work_dir), "grant_filters", "CELL_FILTER"
    )


def revoke_by_cell_filters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Revoke permissions on cell filters, or their grant options, from roles."""
    return _apply_sheets(
        Lake(spark, data_dir, work_dir), "revoke_filters", "CELL_FILTER"
    )


def grant_data_locations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grant roles access to the storage locations of an environment."""
    return _apply_sheets(
        Lake(spark, data_dir, work_dir), "grant_location", "DATA_LOCATION"
    )


def grant_tag_management(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Allow administrator roles to assign tags, using the sheet rows for the target environment."""
    return _apply_sheets(
        Lake(spark, data_dir, work_dir), requests.MANAGEMENT_SCRIPT, "LF_TAG"
    )


def replay_grant_sheets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply all grant and revoke sheets in order and return the resulting active grants."""
    lake = Lake(spark, data_dir, work_dir)
    return lake.publish_grants(grants.get_held_grants(replayed_sheets(lake))).drop(
        "detail"
    )


def grant_named_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """Grant each role its configured permissions on tables matching the prefix and suffix."""
    lake = Lake(spark, data_dir, work_dir)
    permissions = _load_configured_permissions(lake, prefix, suffix)
    return _update_grants_of_kind(
        lake, "TABLE", lambda grants_df: grants.apply_grants(grants_df, permissions)
    )


def revoke_named_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    prefix: str = "stg_",
    suffix: str = "_raw",
) -> DataFrame:
    """Revoke the configured permissions on matching tables (raw staging tables by default)."""
    lake = Lake(spark, data_dir, work_dir)
    permissions = _load_configured_permissions(lake, prefix, suffix)
    return _update_grants_of_kind(
        lake, "TABLE", lambda grants_df: grants.apply_revokes(grants_df, permissions)
    )


def apply_grants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply all grants from sheets and configs, for every resource kind, in one step."""
    lake = Lake(spark, data_dir, work_dir)
    return _apply_configured_permissions(
        lake, "grant_", grants.apply_grants, _load_configured_permissions(lake)
    )


def apply_revokes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    prefix: str = "stg_",
    suffix: str = "_raw",
) -> DataFrame:
    """Apply all revoke sheets and revoke configured permissions on matching tables in one step."""
    lake = Lake(spark, data_dir, work_dir)
    config_permissions = _load_configured_permissions(lake, prefix, suffix)
    return _apply_configured_permissions(
        lake, "revoke_", grants.apply_revokes, config_permissions
    )


def merge_tag_definitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create and delete tags, and return the resulting tags with their allowed values."""
    lake = Lake(spark, data_dir, work_dir)
    return _define_tags(lake, load_valid_requests(lake, *TAG_DEFINITION_SCRIPTS))


def merge_tag_assignments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add and remove table and column tags, keeping only those that are still defined."""
    lake = Lake(spark, data_dir, work_dir)
    _, assignments = _define_and_assign_tags(
        lake, load_valid_requests(lake, *TAG_SCRIPTS)
    )
    return assignments


def merge_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply all tag sheets and report each tag value's usage across tables and columns."""
    lake = Lake(spark, data_dir, work_dir)
    return tags.count_tag_usage(
        *_define_and_assign_tags(lake, load_valid_requests(lake, *TAG_SCRIPTS))
    )


def merge_cell_filters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create and delete cell filters, and return the resulting filters."""
    lake = Lake(spark, data_dir, work_dir)
    merged = _merge_filters(lake, load_valid_requests(lake, *FILTER_SCRIPTS))
    excluded_columns_sql = (
        f"{join_sorted_distinct('excluded_columns')} AS excluded_columns"
    )
    return merged.selectExpr(
        *filters.FILTER, "row_expression", excluded_columns_sql, "seq"
    )


def effective_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the effective tags of every table and column."""
    lake = Lake(spark, data_dir, work_dir)
    tables = get_table_columns(lake.table("catalog_tables"))
    return tags.resolve_effective_tags(tables, lake.table("tag_assignments"))


def get_resource_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the table and column tags for the tables requested in ``get_tags`` sheets."""
    lake = Lake(spark, data_dir, work_dir)
    requested_tables = (
        load_valid_requests(lake, "get_tags")
        .selectExpr(
            f"{sheets.cell('DB')} AS db_name", f"{sheets.cell('TABLE')} AS table_name"
        )
        .distinct()
        .join(
            hint_shuffle_join(get_table_columns(lake.table("catalog_tables"))),
            TABLE,
            "left",
        )
        .selectExpr(
            *TABLE, "columns IS NOT NULL AS found", "nvl(columns, array()) AS columns"
        )
    )
    tag_pairs_sql = (
        "transform(sort_array(map_entries(tags)), tag -> tag.key || '=' || tag.value)"
    )
    return tags.resolve_resource_tags(
        requested_tables, lake.table("tag_assignments")
    ).selectExpr(
        *tags.TARGET_KEY,
        "found",
        f"IF(found, array_join({tag_pairs_sql}, ';'), NULL) AS tags",
    )


def search_tables_by_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the tables whose table-level tags match each search request's tag expression."""
    lake = Lake(spark, data_dir, work_dir)
    assignments = lake.table("tag_assignments")
    requests_df = load_valid_requests(lake, "search_tables")
    searches = requests_df.selectExpr("seq", f"{sheets.tag_terms()} AS terms")
    table_tags = tags.get_table_tags(
        lake.table("catalog_tables").select(*TABLE), assignments
    )
    return tags.match_expressions(searches, table_tags, assignments)


def _validate_sheets(lake: Lake, scripts: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Validate the given scripts' sheets and return their requests and published errors.

    The roles table is read only when a permission script is included.
    """
    lines = requests.filter_by_scripts(lake.table("sheet_lines"), scripts)
    request_dfs = []
    non_permission_scripts = [
        script for script in scripts if script not in requests.PERMISSION_SCRIPTS
    ]
    if non_permission_scripts:
        request_dfs.append(
            requests.parse_requests(
                requests.filter_by_scripts(lines, non_permission_scripts)
            )
        )
    if len(non_permission_scripts) < len(scripts):
        # Materialize the principal lookup: it needs a shuffle, and validation and the job both use it.
        resolved = requests.resolve_principals(lines, lake.table("lake_roles"))
        request_dfs.append(materialize(resolved, "resolved-requests"))
    requests_df = union_all(request_dfs)
    return requests_df, lake.publish(
        "sheet_errors", requests.sheet_errors(lines, requests_df)
    )


def _apply_sheets(lake: Lake, script: str, kind: str) -> DataFrame:
    changes = grants.requests_to_changes(load_valid_requests(lake, script))
    return _update_grants_of_kind(
        lake, kind, lambda grants_df: grants.apply_changes(grants_df, changes)
    )


def _load_configured_permissions(
    lake: Lake, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Load permissions from valid configs and publish rejected configs as ``refused_configs``."""
    parsed = configs.parse_configs(lake.table("app_configs"))
    roles = lake.table("lake_roles")
    rejected = configs.refused_configs(parsed, roles, prefix, suffix)
    accepted = parsed.join(
        lake.publish("refused_configs", rejected), "config_id", "left_anti"
    )
    return configs.build_named_table_requests(accepted, roles, prefix, suffix)


def _apply_configured_permissions(
    lake: Lake,
    script_prefix: str,
    apply_fn: Callable[[DataFrame, DataFrame], DataFrame],
    config_permissions: DataFrame,
) -> DataFrame:
    scripts = [
        script
        for script in requests.PERMISSION_SCRIPTS
        if script.startswith(script_prefix)
    ]
    sheet_permissions = grants.requests_to_changes(
        load_valid_requests(lake, *scripts)
    ).select(*config_permissions.columns)
    outcomes = apply_fn(
        lake.grants(distinct=False), config_permissions.unionByName(sheet_permissions)
    )
    outcomes = lake.publish("grant_outcomes", outcomes)
    lake.publish_grants(grants.get_held_grants(outcomes))
    return outcomes.select(*grants.GRANT_KEY, "grantable", "outcome")


def _update_grants_of_kind(
    lake: Lake, kind: str, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update only the grants of one resource kind and return the outcome for each grant."""
    current_grants = lake.grants(distinct=False).filter(f"kind = '{kind}'")
    outcomes = lake.publish("grant_outcomes", update_fn(current_grants))
    other_grants = lake.grants().filter(f"kind <> '{kind}'")
    lake.publish_grants(other_grants.unionByName(grants.get_held_grants(outcomes)))
    return outcomes.select(
        "principal", "resource", "permission", "grantable", "outcome"
    )


def _define_tags(lake: Lake, asked: DataFrame) -> DataFrame:
    merged = tags.merge_tag_definitions(lake.published("tag_definitions"), asked)
    return lake.publish("tag_definitions", merged)


def _merge_filters(lake: Lake, asked: DataFrame) -> DataFrame:
    changes = requests.filter_by_scripts(asked, FILTER_SCRIPTS)
    merged = filters.merge_cell_filters(lake.table("cell_filters"), changes)
    return lake.publish("cell_filters", merged)


def _define_and_assign_tags(
    lake: Lake, asked: DataFrame
) -> tuple[DataFrame, DataFrame]:
    definitions = _define_tags(
        lake, requests.filter_by_scripts(asked, TAG_DEFINITION_SCRIPTS)
    )
    merged = tags.merge_tag_assignments(
        lake.table("tag_assignments"),
        requests.filter_by_scripts(asked, TAG_ASSIGNMENT_SCRIPTS),
        definitions,
    )
    return definitions, lake.publish("tag_assignments", merged)
