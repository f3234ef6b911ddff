"""SQL expressions that cast raw text to declared types and report cast failures.

Leading and trailing spaces are trimmed and blank text becomes null. Any other value that cannot be
cast to the column's type is a violation. Text is never truncated to fit.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence

from lakewarden.functions.sql import literal, literal_list, regex_literal
from lakewarden.spec import Column

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "integer": 9, "bigint": 18}


def cast_text(text: str, column: Column) -> str:
    """Cast ``text`` to the column's type, returning null if it is blank or invalid."""
    return cast_trimmed_text(f"trim({text})", column)


def cast_trimmed_text(text: str, column: Column) -> str:
    """Cast like `cast_text`, assuming ``text`` is already trimmed."""
    if column.width is not None:
        return (
            f"IF(length({text}) > 0 AND length({text}) <= {column.width}, {text}, NULL)"
        )
    pattern = _numeric_pattern(column)
    has_valid_format = (
        f"{text} RLIKE {literal(pattern)}" if pattern else f"{text} <> ''"
    )
    return f"IF({has_valid_format}, try_cast({text} AS {column.value_type}), NULL)"


def type_violations(texts: str, columns: Sequence[Column | None]) -> str:
    """Build an array of (column_name, reason, value) for values that violate their column's type.

    ``texts`` is an array aligned with ``columns``. Positions whose column is None are skipped.
    """
    reason = _case_by_column_type(
        "_at", columns, lambda column: _violation_reason("_text", column)
    )
    results = f"""transform({texts}, (_text, _at) ->
        struct({_column_name_at("_at", columns)} AS column_name, {reason} AS reason, _text AS value))"""
    return f"filter({results}, _checked -> _checked.reason IS NOT NULL)"


def changed_columns(
    texts: str, other_texts: str, columns: Sequence[Column | None]
) -> str:
    """List the names of columns whose values differ between two string arrays after casting."""

    def values_differ(column: Column) -> str:
        return f"NOT {cast_text('_pair.one', column)} <=> {cast_text('_pair.other', column)}"

    pairs = (
        f"zip_with({texts}, {other_texts}, (_a, _b) -> struct(_a AS one, _b AS other))"
    )
    is_changed = f"NOT _pair.one <=> _pair.other AND {_case_by_column_type('_at', columns, values_differ)}"
    name = f"IF({is_changed}, {_column_name_at('_at', columns)}, NULL)"
    return f"array_compact(transform({pairs}, (_pair, _at) -> {name}))"


def valid_line_pattern(columns: Sequence[Column | None], separator: str) -> str:
    """Return a regex that matches nearly all valid lines and no line with a type violation.

    Matching is much cheaper than splitting, so only the few lines that fail this fast path are
    validated field by field.
    """
    sep_pattern = regex_literal(separator)
    return (
        r"\A"
        + sep_pattern.join(
            _valid_field_pattern(column, sep_pattern) for column in columns
        )
        + r"\z"
    )


def _column_name_at(position: str, columns: Sequence[Column | None]) -> str:
    return f"get(array({literal_list(column and column.name for column in columns)}), {position})"


def _case_by_column_type(
    position: str, columns: Sequence[Column | None], build_expr: Callable[[Column], str]
) -> str:
    """Build a CASE with one branch per type, not per column, to keep wide-table plans small."""
    types = [column and column.plain_type for column in columns]
    branches = " ".join(
        f"WHEN {literal(type_name)} THEN {build_expr(Column('', type_name))}"
        for type_name, _ in Counter(filter(None, types)).most_common()
    )
    return f"CASE get(array({literal_list(types)}), {position}) {branches} END"


def _numeric_pattern(column: Column) -> str | None:
    if column.value_type in _SAFE_DIGITS:
        return INTEGER_PATTERN
    return DECIMAL_PATTERN if column.value_type.startswith("decimal") else None


def _violation_reason(text: str, column: Column) -> str:
    if column.width is not None:
        return f"IF(length(trim({text})) > {column.width}, 'too_long', NULL)"
    reason = "'unparsable'"
    if pattern := _numeric_pattern(column):
        reason = (
            f"IF(trim({text}) RLIKE {literal(pattern)}, 'out_of_range', 'not_a_number')"
        )
    return (
        f"IF(trim({text}) <> '' AND {cast_text(text, column)} IS NULL, {reason}, NULL)"
    )


def _valid_field_pattern(column: Column | None, sep_pattern: str) -> str:
    if column is None or column.plain_type == "string":
        return f"[^{sep_pattern}]*+"
    if column.width is not None:
        return f"[^{sep_pattern}]{{0,{column.width}}}+"
    if column.value_type in _SAFE_DIGITS:
        return f"[0-9]{{0,{_SAFE_DIGITS[column.value_type]}}}+"
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", column.value_type):
        precision, scale = map(int, decimal_match.groups())
        if precision > scale:
            return rf"(?:[0-9]{{1,{precision - scale}}}+(?:\.[0-9]{{0,{scale}}}+)?+)?+"
    return ""
