"""Parse policy sheet requests, bind them to their environment and validate them per sheet.

A request is valid if its cells are well-formed and its role, if it has one, exists. A sheet is
valid if all its requests are valid. An invalid sheet is rejected in full, never partially applied.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakewarden.frames import hint_shuffle_join, prepare_for_skew_join, union_all
from lakewarden.functions.json import is_json_string, is_json_string_list
from lakewarden.functions.sql import bind_env, literal_list, evaluate_once
from lakewarden.sources.sheets import LIST_CELLS, SCRIPT_CELLS, cell, split_cells

PERMISSION_SCRIPTS = tuple(
    script for script, cells in SCRIPT_CELLS.items() if "ROLE" in cells
)
# Sheets for this script have rows for several environments instead of an {env} placeholder.
MANAGEMENT_SCRIPT = "grant_management"

_FIRST_MALFORMED_CELL = f"""get(map_keys(map_filter(cells, (name, text) -> NOT CASE
    WHEN name = 'COLUMNS' AND {cell("TYPE")} = 'table' THEN true
    WHEN name IN ({literal_list(LIST_CELLS)}) THEN {is_json_string_list("text")}
    WHEN name = 'EXPRESSION' THEN {is_json_string("text")}
    WHEN name = 'TYPE' THEN text IN ('table', 'columns')
    ELSE text <> '' END)), 0)"""


def filter_by_scripts(sheet_lines: DataFrame, scripts: Iterable[str]) -> DataFrame:
    return sheet_lines.filter(f"script IN ({literal_list(scripts)})")


def parse_requests(sheet_lines: DataFrame) -> DataFrame:
    """Parse sheet lines into requests with ``cells``, bound ``role_name`` and ``bound_location``.

    Rows for other environments are dropped. ``principal`` is left null.
    """
    role_expr = (
        f"IF(script = '{MANAGEMENT_SCRIPT}', {cell('ROLE')}, {bind_env(cell('ROLE'))})"
    )
    return (
        split_cells(sheet_lines)
        .filter(
            f"line_no > 1 AND (script <> '{MANAGEMENT_SCRIPT}' OR {cell('ENV')} = env)"
        )
        .selectExpr(
            "*",
            f"{role_expr} AS role_name",
            f"{bind_env(cell('LOCATION'))} AS bound_location",
            "string(NULL) AS principal",
        )
    )


def resolve_principals(sheet_lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Return grant and revoke requests with their ``principal``, which is null for unknown roles."""
    requests = parse_requests(filter_by_scripts(sheet_lines, PERMISSION_SCRIPTS)).drop(
        "principal"
    )
    return requests.join(
        hint_shuffle_join(roles.select("role_name", "principal")), "role_name", "left"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``problem`` (null if valid) and the offending cell or role, ``at_fault``."""
    problem_expr = """CASE WHEN malformed_cell IS NOT NULL THEN 'malformed'
        WHEN role_name IS NOT NULL AND principal IS NULL THEN 'unknown_role' END"""
    return (
        requests.selectExpr(
            "*", f"{evaluate_once(_FIRST_MALFORMED_CELL)} AS malformed_cell"
        )
        .selectExpr(
            "*",
            f"{problem_expr} AS problem",
            "coalesce(malformed_cell, role_name) AS at_fault",
        )
        .drop("malformed_cell")
    )


def get_invalid_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the invalid requests with the details their authors need to fix them."""
    return validated_requests.filter("problem IS NOT NULL").select(
        "sheet_id", "script", "env", "seq", "line_no", "line", "problem", "at_fault"
    )


def sheet_errors(sheet_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return invalid requests and management sheets that have no row for their own environment."""
    sheet_key = ["sheet_id", "script", "env"]
    management_lines = filter_by_scripts(sheet_lines, [MANAGEMENT_SCRIPT])
    matching_env_rows = (
        split_cells(management_lines)
        .filter(f"{cell('ENV')} = env")
        .select(*sheet_key, "seq")
    )
    missing_env_errors = (
        union_all([management_lines.select(*sheet_key), matching_env_rows])
        .groupBy(*sheet_key)
        .agg(count("seq").alias("requests"))
        .filter("requests = 0")
        .selectExpr(*sheet_key, "'no_row_for_environment' AS problem")
    )
    return union_all(
        [get_invalid_requests(validate_requests(requests)), missing_env_errors]
    )


def exclude_invalid_sheets(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Keep only the requests from sheets with no errors."""
    return requests.join(
        prepare_for_skew_join(errors.select("sheet_id").distinct()),
        "sheet_id",
        "left_anti",
    )


def summarize_sheets(
    sheet_lines: DataFrame, requests: DataFrame, errors: DataFrame
) -> DataFrame:
    """Return each sheet's request count, error counts, first invalid line and ``status``."""
    sheet_key = ["sheet_id", "script"]
    dfs = [
        sheet_lines.select(*sheet_key),
        requests.select(*sheet_key, "seq"),
        errors.select(*sheet_key, "problem", "line_no"),
    ]
    status_expr = """CASE WHEN requests = 0 THEN 'empty'
        WHEN first_bad_line IS NULL THEN 'accepted' ELSE 'rejected' END"""
    return (
        union_all(dfs)
        .groupBy(*sheet_key)
        .agg(
            count("seq").alias("requests"),
            expr("count_if(problem = 'malformed')").alias("malformed"),
            expr("count_if(problem = 'unknown_role')").alias("unknown_roles"),
            F.min("line_no").alias("first_bad_line"),
        )
        .withColumn("status", expr(status_expr))
    )
