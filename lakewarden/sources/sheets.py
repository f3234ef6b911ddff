"""Parse policy sheets: hand-edited, pipe-delimited text files with JSON in some cells.

Line 1 is a header and lines starting with ``#`` are comments. There is no quoting or trimming.
The last cell contains the remainder of the line, and missing cells default to an empty string.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lit, row_number

from lakewarden.frames import broadcast_if_small, materialize
from lakewarden.functions.json import (
    decode_string,
    decode_string_list,
    is_json_string,
    is_json_string_list,
)
from lakewarden.functions.sql import let, literal_list, evaluate_once

_TAG_TARGET = ("DB", "TYPE", "TABLE", "KEY", "VALUES", "COLUMNS")
_TAG_TERMS = ("KEY1", "VALUES1", "KEY2", "VALUES2", "KEY3", "VALUES3")
_FILTER = ("FILTER", "DB", "TABLE")
_PERMISSIONS = ("PERMS", "OPTIONS")

# Ordered cell names for each script's sheet layout.
SCRIPT_CELLS = {
    "create_tags": ("KEY", "VALUES"),
    "delete_tags": ("KEY",),
    "add_tags": _TAG_TARGET,
    "remove_tags": _TAG_TARGET,
    "get_tags": ("DB", "TABLE"),
    "search_tables": _TAG_TERMS,
    "create_filters": (*_FILTER, "EXPRESSION", "EXCLUDED"),
    "delete_filters": _FILTER,
    "grant_tags": ("ROLE", *_TAG_TERMS, *_PERMISSIONS),
    "revoke_tags": ("ROLE", *_TAG_TERMS, *_PERMISSIONS),
    "grant_filters": ("ROLE", *_FILTER, *_PERMISSIONS),
    "revoke_filters": ("ROLE", *_FILTER, *_PERMISSIONS),
    "grant_location": ("ROLE", "LOCATION", *_PERMISSIONS),
    "grant_management": ("ENV", "ROLE", "KEY", "VALUES", *_PERMISSIONS),
}
LIST_CELLS = (
    "VALUES",
    "VALUES1",
    "VALUES2",
    "VALUES3",
    "COLUMNS",
    "EXCLUDED",
    *_PERMISSIONS,
)


def read_sheet_files(
    spark: SparkSession,
    path: str,
    script: str,
    env: str,
    last_seq: int = 0,
    last_sheet_id: int = 0,
) -> DataFrame:
    """Read the sheet files at ``path`` into the ``sheet_lines`` schema.

    ``sheet_id`` is assigned in path order and ``seq`` in sheet and line order, continuing from
    ``last_sheet_id`` and ``last_seq``. Lines are numbered per input split, so no task has to
    process a whole file; the global sort only covers one row per split.
    """
    if script not in SCRIPT_CELLS:
        raise ValueError(
            f"unknown script {script!r}; use one of {', '.join(SCRIPT_CELLS)}"
        )
    lines = spark.read.text(str(path)).selectExpr(
        "value AS line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_modification_time AS submitted_at",
        "monotonically_increasing_id() AS order_in_split",
    )
    lines = materialize(lines, "sheet-files")
    split_keys = ["file_path", "file_block_start"]
    global_window = Window.partitionBy(lit(0))
    file_window = Window.partitionBy("file_path")
    split_counts = lines.groupBy(*split_keys).count()
    split_offsets = split_counts.select(
        *split_keys,
        dense_rank().over(global_window.orderBy("file_path")).alias("sheet"),
        (F.sum("count").over(global_window.orderBy(*split_keys)) - col("count")).alias(
            "all_before"
        ),
        (F.sum("count").over(file_window.orderBy(*split_keys)) - col("count")).alias(
            "own_before"
        ),
    )
    split_row_number = row_number().over(
        Window.partitionBy(*split_keys).orderBy("order_in_split")
    )
    return lines.join(broadcast_if_small(split_offsets), split_keys).select(
        (col("all_before") + split_row_number + last_seq).alias("seq"),
        (col("sheet").cast("long") + last_sheet_id).alias("sheet_id"),
        lit(script).alias("script"),
        lit(env).alias("env"),
        "submitted_at",
        (col("own_before") + split_row_number).cast("int").alias("line_no"),
        "line",
    )


def split_cells(sheet_lines: DataFrame) -> DataFrame:
    """Drop header and comment lines, and add a ``cells`` map from cell name to raw text."""
    when_clauses = " ".join(
        f"WHEN '{script}' THEN array({literal_list(cell_names)})"
        for script, cell_names in SCRIPT_CELLS.items()
    )
    values_sql = r"zip_with(_names, split(line, '\\|', size(_names)), (_name, _text) -> nvl(_text, ''))"
    cells_sql = let(
        "_names",
        f"CASE script {when_clauses} END",
        f"map_from_arrays(_names, {values_sql})",
    )
    return sheet_lines.filter("line_no <> 1 AND NOT startswith(line, '#')").selectExpr(
        "*", f"{evaluate_once(cells_sql)} AS cells"
    )


def decode_cells(sheet_lines: DataFrame) -> DataFrame:
    """Return one row per cell with its raw text and ``decoded`` value (null for malformed JSON)."""
    joined_list_sql = f"array_join({decode_string_list('cell_text')}, ',')"
    decoded_sql = f"""CASE
        WHEN cell_name IN ({literal_list(LIST_CELLS)})
            THEN IF({is_json_string_list("cell_text")}, {joined_list_sql}, NULL)
        WHEN cell_name = 'EXPRESSION'
            THEN IF({is_json_string("cell_text")}, {decode_string("cell_text")}, NULL)
        ELSE cell_text END"""
    return (
        split_cells(sheet_lines)
        .selectExpr(
            "seq", "sheet_id", "script", "explode(cells) AS (cell_name, cell_text)"
        )
        .selectExpr("*", f"{decoded_sql} AS decoded")
    )


def cell(name: str) -> str:
    """Return SQL for the raw text of a cell."""
    return f"cells['{name}']"


def list_cell(name: str) -> str:
    """Return SQL that parses a cell's JSON list into an array of strings."""
    return decode_string_list(cell(name))


def tag_terms() -> str:
    """Return SQL for an array of a line's three (tag_key, tag_values) structs."""
    terms = (
        f"struct({cell(f'KEY{n}')} AS tag_key, {list_cell(f'VALUES{n}')} AS tag_values)"
        for n in (1, 2, 3)
    )
    return f"array({', '.join(terms)})"
