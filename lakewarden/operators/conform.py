"""Conform raw string columns to the typed schema: rename, drop, cast and validate."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from lakewarden.functions.delimited import (
    decode_field_texts,
    is_plain_delimited,
    split_and_trim_fields,
)
from lakewarden.functions.sql import literal, evaluate_once, quote
from lakewarden.functions.typed import (
    valid_line_pattern,
    cast_trimmed_text,
    cast_text,
    type_violations,
)
from lakewarden.sources.text import decode_lines
from lakewarden.spec import Feed, TableSpec

ON_ERROR_MODES = ("null", "reject", "fail")


def conform_columns(
    raw_df: DataFrame, spec: TableSpec, renames: Mapping[str, str]
) -> DataFrame:
    """Rename and reorder columns to match ``spec``, dropping the rest. Values are unchanged."""
    source_by_target = {renames.get(name, name): name for name in raw_df.columns}
    if missing := [name for name in spec.column_names if name not in source_by_target]:
        raise ValueError(f"{spec.name}: no source for the columns {', '.join(missing)}")
    return raw_df.selectExpr(
        *(f"{quote(source_by_target[n])} AS {quote(n)}" for n in spec.column_names)
    )


def cast_columns(
    conformed_df: DataFrame, spec: TableSpec, on_error: str = "null"
) -> DataFrame:
    """Cast string columns to their declared types.

    Invalid values become null. With ``on_error="reject"``, each row also lists its
    ``failed_columns`` so it can be quarantined. With ``"fail"``, an invalid value fails the job.
    """
    validate_on_error(on_error)
    select_exprs = [
        f"{cast_text(quote(c.name), c)} AS {quote(c.name)}" for c in spec.columns
    ]
    select_exprs += map(quote, spec.key_names)
    if on_error == "null":
        return conformed_df.selectExpr(*select_exprs)
    raw_values = f"array({', '.join(quote(column.name) for column in spec.columns)})"
    validated_df = with_failed_columns(
        conformed_df, type_violations(raw_values, spec.columns)
    )
    if on_error == "reject":
        return validated_df.selectExpr(*select_exprs, "failed_columns")
    return filter_valid_rows(validated_df, spec, on_error).selectExpr(*select_exprs)


def parse_typed_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each ``line`` into a typed row with its partition keys. Invalid values become null.

    Plain delimited text is decoded, conformed and cast in a single projection. This takes half the
    time of building three wide rows and preserves any known sort order of the input.
    """
    if not is_plain_delimited(feed.raw):
        conformed_df = conform_columns(
            decode_lines(lines, feed.raw), feed.typed, feed.renames
        )
        return cast_columns(conformed_df, feed.typed)
    partition_cols = [quote(key) for key in feed.typed.key_names]
    field_by_column = {
        column: f"get(_fields, {i})" for i, column in enumerate(feed.field_targets)
    }
    cast_exprs = (
        f"{cast_trimmed_text(field_by_column[c], c)} AS {quote(c.name)}"
        for c in feed.typed.columns
    )
    split_df = lines.selectExpr(
        f"{split_and_trim_fields('line', feed.raw)} AS _fields", *partition_cols
    )
    return split_df.selectExpr(*cast_exprs, *partition_cols)


def line_violations(feed: Feed) -> str:
    """Build SQL that lists the (column_name, reason, value) of each type violation in ``line``."""
    violations_sql = type_violations(
        decode_field_texts("line", feed.raw), feed.field_targets
    )
    if not is_plain_delimited(feed.raw):
        return violations_sql
    valid_pattern = literal(
        valid_line_pattern(feed.field_targets, feed.raw.delimiters.field)
    )
    return f"IF(line RLIKE {valid_pattern}, array(), {violations_sql})"


def case_by_feed(feeds: Sequence[Feed], build_expr: Callable[[Feed], str]) -> str:
    """Build a CASE expression on the ``feed`` column, to process mixed feeds in a single pass."""
    branches = " ".join(
        f"WHEN {literal(feed.name)} THEN {build_expr(feed)}" for feed in feeds
    )
    return f"CASE feed {branches} END"


def with_failed_columns(df: DataFrame, violations_sql: str) -> DataFrame:
    return df.selectExpr(
        "*", f"{evaluate_once(f'({violations_sql}).column_name')} AS failed_columns"
    )


def filter_valid_rows(
    validated_df: DataFrame, spec: TableSpec, on_error: str
) -> DataFrame:
    """Keep rows with no ``failed_columns``. With ``on_error="fail"``, invalid rows fail the job."""
    is_valid = "size(failed_columns) = 0"
    if on_error == "fail":
        message = f"{literal(f'{spec.name}: bad values in ')} || array_join(failed_columns, ', ')"
        is_valid = f"assert_true({is_valid}, {message}) IS NULL"
    return validated_df.filter(is_valid).drop("failed_columns")


def validate_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(
            f"on_error must be one of {', '.join(ON_ERROR_MODES)}, not {on_error!r}"
        )
