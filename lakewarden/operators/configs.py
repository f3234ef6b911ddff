"""Deployment configs, which define a product's tables and permissions in an environment.

Each config is a pair of JSON documents: ``app_json`` describes the database and its tables, and
``perm_json`` describes role permissions on those tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.frames import (
    materialize,
    prepare_for_skew_join,
    repartition_if_small,
    union_all,
)
from lakewarden.functions.json import (
    ALLOW_REPEATED_KEYS,
    variant_to_array,
    parse_document,
    string_at,
    value_at,
)
from lakewarden.functions.resources import build_resource
from lakewarden.functions.sql import (
    bind_env,
    deduplicate_by_key,
    literal,
    evaluate_once,
    array_or_empty,
)
from lakewarden.operators.definitions import TABLE
from lakewarden.operators.drift import to_catalog_rows, classify_table_drift
from lakewarden.operators.json_schema import build_violations_sql
from lakewarden.session import session_settings

_STRING_SCHEMA = {"type": "string"}


def _object_schema(
    *string_keys: str, optional: dict | None = None, **properties: dict
) -> dict:
    """Build the JSON Schema for an object that requires ``string_keys`` and ``properties``."""
    required = {**dict.fromkeys(string_keys, _STRING_SCHEMA), **properties}
    return {
        "type": "object",
        "properties": required | (optional or {}),
        "required": list(required),
    }


def _array_schema(items: dict | list, **constraints) -> dict:
    return {"type": "array", "items": items, **constraints}


# JSON Schemas for both documents. Where "items" is a list, only the first element is validated.
APP_SCHEMA = _object_schema(
    "_comment",
    database=_object_schema(
        "name",
        "description",
        "classification",
        "owner",
        include_env_suffix={"type": "string", "enum": ["true", "false"]},
        optional={"location": _object_schema("s3_label", "s3_path")},
    ),
    athena_tables=_array_schema(
        [
            _object_schema(
                "table_name",
                "description",
                "script_name",
                "table_folder",
                "sql_folder1",
                "sql_folder2",
                "temp_folder",
                "label",
                "location_dir",
            )
        ],
        minItems=1,
    ),
    folders=_array_schema([_object_schema("folder_name", "label")]),
)
PERMISSION_SCHEMA = _object_schema(
    grants=_array_schema(
        _object_schema(
            "role",
            "bucket_label",
            table=_array_schema(
                _object_schema(
                    "name",
                    permissions=_array_schema(_STRING_SCHEMA),
                    grantable=_array_schema(_STRING_SCHEMA),
                )
            ),
        )
    )
)

_ENTRY_FIELDS = ("table_name", "label", "location_dir", "sql_folder1", "script_name")
_GRANTS_TYPE = """array<struct<role: string, `table`: array<struct<
    name: string, permissions: array<string>, grantable: array<string>>>>>"""
_CONFIGURED_TABLES = "tables.table_name"
_PERMITTED_TABLES = "array_distinct(flatten(transform(grants, g -> g.table.name)))"


def parse_configs(configs: DataFrame) -> DataFrame:
    """Parse and validate each config once.

    Adds ``valid``, the environment's ``db_name``, the database location, ``tables`` (deduplicated
    by name, keeping the first entry) and, if the input has a ``perm_json`` column, ``grants``. A
    permission document that fails schema validation yields no grants.
    """
    entry_fields = ", ".join(
        f"{string_at('_entry', field)} AS {field}" for field in _ENTRY_FIELDS
    )
    table_entries = f"transform({variant_to_array(value_at('app', 'athena_tables'))}, _entry -> struct({entry_fields}))"
    named_entries = f"filter({array_or_empty(table_entries)}, _entry -> _entry.table_name IS NOT NULL)"
    env_suffix = f"IF({string_at('app', 'database.include_env_suffix')} = 'true', '_' || env, '')"
    columns = [
        "config_id",
        "product",
        "env",
        f"size({build_violations_sql('app', APP_SCHEMA)}) = 0 AS valid",
        f"{string_at('app', 'database.name')} || {env_suffix} AS db_name",
        f"{string_at('app', 'database.location.s3_label')} AS db_label",
        f"{string_at('app', 'database.location.s3_path')} AS db_path",
        f"{deduplicate_by_key(named_entries, 'table_name')} AS tables",
    ]
    with session_settings(configs.sparkSession, ALLOW_REPEATED_KEYS):
        parsed_df = repartition_if_small(configs).selectExpr(
            "*", f"{evaluate_once(parse_document('app_json'))} AS app"
        )
        if "perm_json" in configs.columns:
            parsed_df = parsed_df.selectExpr(
                "*", f"{evaluate_once(parse_document('perm_json'))} AS perm"
            )
            matches_schema = (
                f"size({build_violations_sql('perm', PERMISSION_SCHEMA)}) = 0"
            )
            grants = f"try_cast({value_at('perm', 'grants')} AS {_GRANTS_TYPE})"
            columns.append(f"IF({matches_schema}, {grants}, array()) AS grants")
        return materialize(parsed_df.selectExpr(*columns), "configs")


def get_deploy_targets(configs: DataFrame, scheme: str = "lake") -> DataFrame:
    """Return the database, storage location and script path for each table of each valid config."""

    def bucket_uri_sql(label_col: str) -> str:
        return f"{literal(scheme + '://')} || lower(product) || '-' || env || '-' || {label_col}"

    return (
        configs.filter("valid")
        .selectExpr("*", "inline(tables)")
        .selectExpr(
            "config_id",
            "table_name",
            "db_name",
            f"{bucket_uri_sql('db_label')} || db_path || '/' AS db_location",
            f"{bucket_uri_sql('label')} || location_dir || '/' || table_name AS table_location",
            "sql_folder1 || '/' || script_name AS script_path",
        )
    )


def find_table_list_mismatches(configs: DataFrame) -> DataFrame:
    """Return tables listed in only one of a config's two documents, identified by ``only_in``."""
    differences_sql = f"""stack(2,
        'deployment', array_except({_CONFIGURED_TABLES}, {_PERMITTED_TABLES}),
        'permissions', array_except({_PERMITTED_TABLES}, {_CONFIGURED_TABLES}))"""
    return configs.selectExpr(
        "config_id", f"{differences_sql} AS (only_in, names)"
    ).selectExpr("config_id", "explode(names) AS table_name", "only_in")


def plan_deployment(
    configs: DataFrame, declared_tables: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the action needed to deploy each table of each config to ``catalog``."""
    databases = catalog.selectExpr("db_name", "true AS database_exists").distinct()
    steps = (
        configs.filter("valid")
        .join(prepare_for_skew_join(databases), "db_name", "left")
        .selectExpr("*", f"explode({_CONFIGURED_TABLES}) AS table_name")
        .join(classify_table_drift(declared_tables, catalog), TABLE, "left")
        .selectExpr(
            "config_id",
            *TABLE,
            "coalesce(action, 'missing_script') AS action",
            "aspect",
            "database_exists IS NULL AS new_database",
            "coalesce(action IN ('create', 'recreate') AND partitioned, false) AS load_partitions",
        )
    )
    invalid_configs = configs.filter("NOT valid").selectExpr(
        "config_id", "'invalid_config' AS action"
    )
    return union_all([steps, invalid_configs])


def apply_deployment(
    plan: DataFrame, declared_tables: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``catalog`` with the plan's created and recreated table definitions upserted."""
    changed_keys = (
        plan.filter("action IN ('create', 'recreate')").select(*TABLE).distinct()
    )
    deployed_tables = to_catalog_rows(
        declared_tables.dropDuplicates(TABLE).join(changed_keys, TABLE, "left_semi")
    )
    return catalog.join(changed_keys, TABLE, "left_anti").unionByName(deployed_tables)


def refused_configs(
    configs: DataFrame, roles: DataFrame, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Return configs whose permissions must not be applied, with the first matching ``reason``."""
    unknown_roles = (
        _explode_role_entries(configs)
        .join(roles, "role_name", "left_anti")
        .groupBy("config_id")
        .agg(F.min("role_name").alias("unknown_role"))
    )
    reason = f"""CASE
        WHEN NOT valid THEN 'invalid_config'
        WHEN sort_array({_CONFIGURED_TABLES}) <> sort_array({_PERMITTED_TABLES})
            THEN 'table_lists_differ'
        WHEN unknown_role IS NOT NULL THEN 'unknown_role'
        WHEN NOT exists({_CONFIGURED_TABLES}, name -> {_matches_prefix_and_suffix("name", prefix, suffix)})
            THEN 'no_table_selected'
    END"""
    return (
        configs.join(unknown_roles, "config_id", "left")
        .selectExpr(
            "config_id", "product", "env", f"{reason} AS reason", "unknown_role"
        )
        .filter("reason IS NOT NULL")
    )


def build_named_table_requests(
    configs: DataFrame, roles: DataFrame, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Build permission records for the configured grants on tables with the prefix and suffix."""
    return (
        _explode_role_entries(configs)
        .join(roles, "role_name")
        .selectExpr("principal", "db_name", "inline(entries)")
        .filter(_matches_prefix_and_suffix("name", prefix, suffix))
        .selectExpr(
            "principal",
            f"{build_resource('table', 'NULL', 'db_name', 'name')} AS resource",
            "permissions",
            "grantable AS permissions_with_grant",
        )
    )


def _explode_role_entries(configs: DataFrame) -> DataFrame:
    return configs.selectExpr(
        "config_id", "env", "db_name", "inline(grants)"
    ).selectExpr(
        "config_id", "db_name", f"{bind_env('role')} AS role_name", "`table` AS entries"
    )


def _matches_prefix_and_suffix(name: str, prefix: str, suffix: str) -> str:
    return (
        f"startswith({name}, {literal(prefix)}) AND endswith({name}, {literal(suffix)})"
    )
