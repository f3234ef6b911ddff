"""Schemas of the source tables read by the jobs."""

from lakewarden.registrations import FEEDS

_COLUMNS = "array<struct<name: string, type: string, comment: string>>"
_PROPERTIES = "array<struct<key: string, value: string>>"
_TAG_TERM = "struct<tag_key: string, tag_values: array<string>>"

_DEFINITION = f"""
    db_name string, table_name string, column_defs {_COLUMNS}, partition_keys {_COLUMNS},
    bucket_columns array<string>, num_buckets int, serde string, serde_properties {_PROPERTIES},
    input_format string, output_format string, location string, properties {_PROPERTIES}"""
DECLARED_TABLES = f"""{_DEFINITION},
    view_sql string, table_comment string, row_format string, stored_as string"""
CATALOG_TABLES = f"{_DEFINITION}, table_type string"

# Resource types that a permission can be granted on. Each record sets exactly one of them.
RESOURCE_STRUCTS = {
    "catalog": "struct<catalog_id: string>",
    "database": "struct<catalog_id: string, name: string>",
    "table": "struct<catalog_id: string, database_name: string, name: string>",
    "table_with_columns": """struct<
        catalog_id: string, database_name: string, name: string, column_names: array<string>>""",
    "data_cells_filter": "struct<database_name: string, table_name: string, name: string>",
    "data_location": "struct<resource_arn: string>",
    "lf_tag": _TAG_TERM,
    "lf_tag_policy": f"struct<resource_type: string, expression: array<{_TAG_TERM}>>",
}
RESOURCE = (
    f"struct<{', '.join(f'`{name}`: {ddl}' for name, ddl in RESOURCE_STRUCTS.items())}>"
)

SHEET_LINES = """
    seq bigint, sheet_id bigint, script string, env string, submitted_at timestamp,
    line_no int, line string"""
LANDING_LINES = "file_id bigint, line_no bigint, line string"

SOURCE_TABLES = {
    **{feed.typed.name: feed.typed.schema for feed in FEEDS},
    "landing_files": "file_id bigint, file_name string, arrived_at timestamp",
    "landing_lines": LANDING_LINES,
    "app_configs": """
        config_id bigint, product string, env string, app_json string, perm_json string""",
    "declared_tables": DECLARED_TABLES,
    "catalog_tables": CATALOG_TABLES,
    "lake_roles": "role_name string, principal string",
    "tag_assignments": """
        db_name string, table_name string, column_name string, tag_key string, tag_value string""",
    "cell_filters": """
        db_name string, table_name string, filter_name string, row_expression string,
        excluded_columns array<string>""",
    "permission_records": f"""
        principal string, resource {RESOURCE},
        permissions array<string>, permissions_with_grant array<string>""",
    "sheet_lines": SHEET_LINES,
}
