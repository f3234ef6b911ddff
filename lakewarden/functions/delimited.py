"""SQL expressions for parsing and serializing delimited text.

Non-CSV delimited text is parsed verbatim: quotes are ordinary characters, nothing is trimmed,
empty fields stay empty, missing fields are null and extra fields are dropped. Spark's CSV reader
cannot do this because it converts empty fields to null and skips blank lines.
"""

from lakewarden.functions.sql import (
    deduplicate_by_key,
    let,
    literal,
    literal_list,
    quote,
    regex_literal,
)
from lakewarden.spec import Column, Delimiters, TableSpec

# from_csv ends a row at this character and leaks the remainder into the next row. During parsing
# it is replaced with the line terminator, which cannot occur within a line.
_CSV_ROW_END = "\uffff"
# Readers strip a BOM at the start of a file, so it is escaped where possible.
_BYTE_ORDER_MARK = "\ufeff"
_LINE_BREAK_ESCAPES = {"n": "\n", "r": "\r"}
_RAISE_ENCODING_ERROR = "raise_error('a value cannot be written with the delimiters declared for the table')"


def split_line(line: str, spec: TableSpec) -> str:
    """Split a line into fields for `decode_columns`."""
    if spec.is_csv:
        schema = ", ".join(f"{quote(column.name)} string" for column in spec.columns)
        sanitized = f"replace({line}, {literal(_CSV_ROW_END)}, {_csv_row_end_placeholder(spec)})"
        return f"from_csv({sanitized}, {literal(schema)}, {_csv_options(spec)})"
    return _split(line, spec.delimiters.field, spec.delimiters)


def decode_columns(fields: str, spec: TableSpec) -> list[str]:
    """Return one aliased expression per data column, decoding the output of `split_line`."""
    delimiters = spec.delimiters
    decoded = []
    for position, column in enumerate(spec.columns):
        if spec.is_csv:
            value = _csv_field(fields, column, spec)
        else:
            value = _decode(f"get({fields}, {position})", column, delimiters)
        if column.value_type != "string":
            value = f"try_cast({value} AS {column.value_type})"
        decoded.append(f"{value} AS {quote(column.name)}")
    return decoded


def decode_field_texts(line: str, spec: TableSpec) -> str:
    """Decode the fields present in a line into an array of strings in column order."""
    if spec.is_csv:
        csv_fields = ", ".join(
            _csv_field("_row", column, spec) for column in spec.columns
        )
        return let("_row", split_line(line, spec), f"array({csv_fields})")
    declared_fields = f"slice({split_line(line, spec)}, 1, {len(spec.columns)})"
    return f"transform({declared_fields}, _field -> {_decode_text('_field', spec.delimiters)})"


def is_plain_delimited(spec: TableSpec) -> bool:
    """Return whether every separator ends a field and cannot be mistaken for padding."""
    return (
        not spec.is_csv and not spec.delimiters.escape and spec.delimiters.field != " "
    )


def split_and_trim_fields(line: str, spec: TableSpec) -> str:
    """Split a line into trimmed fields, replacing null markers with empty strings.

    Requires `is_plain_delimited`. Few lines contain padding or null markers, so those lines are
    cleaned as a whole to avoid per-field checks.
    """
    separator = spec.delimiters.field
    null_marker = spec.delimiters.null
    field_start = f"(?<![^{regex_literal(separator)}])"
    field_end = f"(?![^{regex_literal(separator)}])"
    cleanup_pattern = f"{field_start}(?:{regex_literal(null_marker)}{field_end}| ++)|(?<! ) ++{field_end}"
    checks = (
        f"contains({line}, {literal(s)})"
        for s in (f" {separator}", f"{separator} ", null_marker)
    )
    needs_cleanup = " OR ".join([*checks, f"trim({line}) <> {line}"])
    cleaned = f"IF({needs_cleanup}, regexp_replace({line}, {literal(cleanup_pattern)}, ''), {line})"
    return split_line(cleaned, spec)


def encode_line(spec: TableSpec) -> str:
    """Serialize a row's data columns to a line. Values that cannot round-trip fail the query."""
    delimiters = spec.delimiters
    if spec.is_csv:
        column_list = ", ".join(quote(column.name) for column in spec.columns)
        line = f"to_csv(struct({column_list}), {_csv_options(spec)})"
        return let(
            "_line",
            line,
            f"IF({_contains_line_break('_line', delimiters)}, {_RAISE_ENCODING_ERROR}, _line)",
        )
    if any(map(_is_nested, spec.columns)):
        reserved = delimiters.field + delimiters.item + delimiters.map_key
        fields = ", ".join(
            _encode(column, reserved, delimiters) for column in spec.columns
        )
        return _join(f"array({fields})", delimiters.field, delimiters)
    # Few rows need escaping, so check the whole row once before escaping individual fields.
    texts = ", ".join(
        f"CAST({quote(column.name)} AS string)" for column in spec.columns
    )
    needs_escaping = (
        f"array_join(_texts, '') RLIKE {literal(_special_char_pattern(delimiters.field, delimiters))}"
        f" OR array_contains(_texts, {literal(delimiters.null)})"
    )
    escaped = f"transform(_texts, _text -> {_encode_text('_text', delimiters.field, delimiters)})"
    line = _join(
        f"IF({needs_escaping}, {escaped}, _texts)", delimiters.field, delimiters
    )
    return let("_texts", f"array({texts})", line)


def _csv_options(spec: TableSpec) -> str:
    quote_char = spec.serde_property("quoteChar", '"')
    options = {
        "sep": spec.serde_property("separatorChar", ","),
        "quote": quote_char,
        "escape": spec.serde_property("escapeChar", quote_char),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return f"map({literal_list(text for option in options.items() for text in option)})"


def _csv_row_end_placeholder(spec: TableSpec) -> str:
    return literal(spec.delimiters.line or "\n")


def _csv_field(fields: str, column: Column, spec: TableSpec) -> str:
    return f"replace({fields}.{quote(column.name)}, {_csv_row_end_placeholder(spec)}, {literal(_CSV_ROW_END)})"


def _is_nested(column: Column) -> bool:
    return column.value_type.startswith(("array<", "map<"))


def _until_separator_pattern(separator: str, delimiters: Delimiters) -> str:
    """Return a regex matching the text before the first unescaped separator."""
    sep_pattern = regex_literal(separator)
    escape = regex_literal(delimiters.escape or "")
    return (
        f"(?:[^{sep_pattern}{escape}]++|{escape}.?)*+"
        if escape
        else f"[^{sep_pattern}]*+"
    )


def _split(text: str, separator: str, delimiters: Delimiters) -> str:
    simple_split = f"split({text}, {literal(regex_literal(separator))}, -1)"
    if delimiters.escape is None:
        return simple_split
    field_pattern = literal(
        f"(?s){regex_literal(separator)}({_until_separator_pattern(separator, delimiters)})"
    )
    escape_aware_split = (
        f"regexp_extract_all(concat({literal(separator)}, {text}), {field_pattern}, 1)"
    )
    return f"IF(contains({text}, {literal(delimiters.escape + separator)}), {escape_aware_split}, {simple_split})"


def _decode(field: str, column: Column, delimiters: Delimiters) -> str:
    if not _is_nested(column):
        return _decode_text(field, delimiters)
    items = (
        f"CASE WHEN {field} = {literal(delimiters.null)} THEN NULL WHEN {field} = '' THEN array()"
        f" ELSE {_split(field, delimiters.item, delimiters)} END"
    )
    if column.value_type.startswith("array<"):
        return f"transform({items}, _item -> {_decode_text('_item', delimiters)})"
    key = f"regexp_extract(_item, {literal('(?s)^' + _until_separator_pattern(delimiters.map_key, delimiters))}, 0)"
    value = "IF(_key = _item, NULL, substr(_item, length(_key) + 2))"
    entry = f"struct({_unescape('_key', delimiters)} AS key, {_decode_text(value, delimiters)} AS value)"
    entries = f"transform({items}, _item -> {let('_key', key, entry)})"
    return f"map_from_entries({deduplicate_by_key(entries, 'key')})"


def _decode_text(text: str, delimiters: Delimiters) -> str:
    return (
        f"IF({text} = {literal(delimiters.null)}, NULL, {_unescape(text, delimiters)})"
    )


def _unescape(text: str, delimiters: Delimiters) -> str:
    if delimiters.escape is None:
        return text
    escape = regex_literal(delimiters.escape)
    unescaped = text
    if delimiters.escape_line_breaks:
        for letter, line_break in _LINE_BREAK_ESCAPES.items():
            pattern = f"(?<!{escape})((?:{escape}{escape})*+){escape}{letter}"
            unescaped = f"regexp_replace({unescaped}, {literal(pattern)}, {literal('$1' + line_break)})"
    unescaped = f"regexp_replace({unescaped}, {literal(f'(?s){escape}(.)')}, '$1')"
    return f"IF(contains({text}, {literal(delimiters.escape)}), {unescaped}, {text})"


def _join(texts: str, separator: str, delimiters: Delimiters) -> str:
    return f"array_join({texts}, {literal(separator)}, {literal(delimiters.null)})"


def _special_char_pattern(reserved: str, delimiters: Delimiters) -> str:
    """A pattern for any character that cannot be written as it is."""
    return f"[{regex_literal(_escapable_chars(reserved, delimiters) + _line_terminators(delimiters))}]"


def _escapable_chars(reserved: str, delimiters: Delimiters) -> str:
    return (
        reserved + delimiters.escape + _BYTE_ORDER_MARK
        if delimiters.escape
        else reserved
    )


def _line_terminators(delimiters: Delimiters) -> str:
    return delimiters.line or "\r\n"


def _contains_line_break(text: str, delimiters: Delimiters) -> str:
    return (
        f"{text} RLIKE {literal(f'[{regex_literal(_line_terminators(delimiters))}]')}"
    )


def _encode(column: Column, reserved: str, delimiters: Delimiters) -> str:
    def encode_value(value: str) -> str:
        return _encode_text(f"CAST({value} AS string)", reserved, delimiters)

    name = quote(column.name)
    if not _is_nested(column):
        return encode_value(name)
    if column.value_type.startswith("array<"):
        return _join(
            f"transform({name}, _item -> {encode_value('_item')})",
            delimiters.item,
            delimiters,
        )
    entry = _join(
        f"array({encode_value('_entry.key')}, {encode_value('_entry.value')})",
        delimiters.map_key,
        delimiters,
    )
    return _join(
        f"transform(map_entries({name}), _entry -> {entry})",
        delimiters.item,
        delimiters,
    )


def _encode_text(text: str, reserved: str, delimiters: Delimiters) -> str:
    is_null_marker = f"{text} = {literal(delimiters.null)}"
    if delimiters.escape is None:
        has_special_char = (
            f"{text} RLIKE {literal(_special_char_pattern(reserved, delimiters))}"
        )
        return f"IF({is_null_marker} OR {has_special_char}, {_RAISE_ENCODING_ERROR}, {text})"
    pattern = literal(f"[{regex_literal(_escapable_chars(reserved, delimiters))}]")
    escaped = f"regexp_replace({text}, {pattern}, {literal(regex_literal(delimiters.escape) + '$0')})"
    if delimiters.escape_line_breaks:
        for letter, line_break in _LINE_BREAK_ESCAPES.items():
            escaped = f"replace({escaped}, {literal(line_break)}, {literal(delimiters.escape + letter)})"
    has_line_break = _contains_line_break("_escaped", delimiters)
    validated = (
        f"CASE WHEN {has_line_break} OR ({is_null_marker} AND {text} = '') THEN {_RAISE_ENCODING_ERROR}"
        f" WHEN _escaped = {literal(delimiters.null)} THEN concat({literal(delimiters.escape)}, _escaped)"
        " ELSE _escaped END"
    )
    return let("_escaped", escaped, validated)
