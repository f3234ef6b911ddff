"""SQL expressions for the kind, label and targets of a permission's resource."""

from lakewarden.functions.sql import literal_list, join_sorted_distinct
from lakewarden.schemas import RESOURCE, RESOURCE_STRUCTS

TAG_POLICY = "LF_TAG_POLICY_TABLE"
# Resource kinds that reference a single table directly rather than through tags.
DIRECT_KINDS = ("TABLE", "COLUMNS", "CELL_FILTER")
IS_DIRECT = f"kind IN ({literal_list(DIRECT_KINDS)})"


def build_resource(struct_name: str, *fields: str) -> str:
    """Build a resource with only ``struct_name`` populated, from ``fields`` in schema order."""
    populated = f"struct({', '.join(fields)})"
    structs = ", ".join(
        populated if name == struct_name else "NULL" for name in RESOURCE_STRUCTS
    )
    return f"CAST(struct({structs}) AS {RESOURCE})"


def resource_kind(resource: str) -> str:
    return _case_by_shape(
        resource,
        catalog="'CATALOG'",
        database="'DATABASE'",
        table="'TABLE'",
        table_with_columns="'COLUMNS'",
        data_cells_filter="'CELL_FILTER'",
        data_location="'DATA_LOCATION'",
        lf_tag="'LF_TAG'",
        lf_tag_policy="'LF_TAG_POLICY_' || {it}.resource_type",
    )


def resource_label(resource: str) -> str:
    """Build a label that identifies a resource within its kind, regardless of array order."""

    def format_tag(tag: str) -> str:
        return f"{tag}.tag_key || '=' || {join_sorted_distinct(f'{tag}.tag_values')}"

    table = "{it}.database_name || '.' || {it}.name"
    columns = f"IF(size({{it}}.column_names) > 0, {join_sorted_distinct('{it}.column_names')}, '*')"
    return _case_by_shape(
        resource,
        catalog="{it}.catalog_id",
        database="{it}.name",
        table=table,
        table_with_columns=f"{table} || '(' || {columns} || ')'",
        data_cells_filter="{it}.database_name || '.' || {it}.table_name || '/' || {it}.name",
        data_location="{it}.resource_arn",
        lf_tag=format_tag("{it}"),
        lf_tag_policy=join_sorted_distinct(
            f"transform({{it}}.expression, _term -> {format_tag('_term')})", ";"
        ),
    )


def resource_targets(resource: str) -> list[str]:
    """Extract the database, table, columns and filter a resource references (null if absent)."""
    table = f"{resource}.table"
    columns = f"{resource}.table_with_columns"
    cell_filter = f"{resource}.data_cells_filter"
    return [
        f"""coalesce({table}.database_name, {columns}.database_name, {cell_filter}.database_name,
            {resource}.database.name) AS db_name""",
        f"coalesce({table}.name, {columns}.name, {cell_filter}.table_name) AS table_name",
        f"IF(size({columns}.column_names) > 0, {columns}.column_names, NULL) AS named_columns",
        f"{cell_filter}.name AS filter_name",
    ]


def _case_by_shape(resource: str, **expressions: str) -> str:
    """Build a CASE on the non-null nested struct. In each expression, ``{it}`` is that struct."""
    branches = (
        f"WHEN {resource}.{name} IS NOT NULL THEN {expression.format(it=f'{resource}.{name}')}"
        for name, expression in expressions.items()
    )
    return f"CASE {' '.join(branches)} END"
