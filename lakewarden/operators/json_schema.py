"""Validate a column of JSON documents against a JSON Schema (draft 4).

The schema is compiled to a single column expression, so documents are validated in the scan that
reads them, without a Python worker.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakewarden.frames import materialize, repartition_if_small
from lakewarden.functions.json import (
    ALLOW_REPEATED_KEYS,
    variant_to_array,
    variant_to_map,
    parse_document,
)
from lakewarden.functions.sql import let, literal, evaluate_once, quote
from lakewarden.session import session_settings

KEYWORDS = {"type", "properties", "required", "enum", "items", "minItems"}
ANNOTATIONS = {"$schema", "id", "title", "description", "default"}

# Maps each scalar JSON type to a regex matching its schema_of_variant output.
_SCALAR_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "integer": r"BIGINT|DECIMAL\((19|[23]\d),0\)",
    "number": r"BIGINT|DOUBLE|DECIMAL.*",
}
_NO_VIOLATION = "CAST(array() AS array<struct<path: string, rule: string>>)"


def validate_json_documents(
    documents: DataFrame, column: str, schema: str | Mapping
) -> DataFrame:
    """Return one row per violation in ``column``: the other columns, ``path`` and ``rule``.

    ``schema`` is a JSON document, as text or parsed. Unsupported keywords raise `ValueError`
    instead of being ignored. Null or malformed JSON violates the ``syntax`` rule.
    """
    other_columns = [quote(name) for name in documents.columns if name != column]
    violations = build_violations_sql("_parsed", schema)
    with session_settings(documents.sparkSession, ALLOW_REPEATED_KEYS):
        parse_expr = f"{evaluate_once(parse_document(quote(column)))} AS _parsed"
        parsed_df = repartition_if_small(documents).selectExpr(
            *other_columns, parse_expr
        )
        return materialize(
            parsed_df.selectExpr(*other_columns, f"inline({violations})"), "violations"
        )


def build_violations_sql(document: str, schema: str | Mapping) -> str:
    """Build SQL for the array of (path, rule) violations in a parsed document."""
    parsed_schema = json.loads(schema) if isinstance(schema, str) else schema
    root_path = literal("$")
    violations = _check_value(document, root_path, parsed_schema, depth=0)
    return f"IF({document} IS NULL, {_violation(root_path, 'syntax')}, {violations})"


def _check_value(value: str, path: str, schema: Mapping, depth: int) -> str:
    if unsupported := set(schema) - KEYWORDS - ANNOTATIONS:
        raise ValueError(
            f"unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
        )
    checks = []
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks.append(
            _require(
                " OR ".join(_has_type(value, name) for name in type_names), path, "type"
            )
        )
    if "enum" in schema:
        allowed = (
            f"to_json(parse_json({literal(json.dumps(enum_value))}))"
            for enum_value in schema["enum"]
        )
        checks.append(
            _require(f"to_json({value}) IN ({', '.join(allowed)})", path, "enum")
        )
    if "properties" in schema or "required" in schema:
        checks.append(_check_members(value, path, schema, depth))
    if "items" in schema or "minItems" in schema:
        checks.append(_check_elements(value, path, schema, depth))
    return _concat_violations(checks)


def _check_members(value: str, path: str, schema: Mapping, depth: int) -> str:
    map_var, checks = f"_members{depth}", []
    required = schema.get("required", [])
    properties = schema.get("properties", {})
    for key in dict.fromkeys([*properties, *required]):
        member = f"{map_var}[{literal(key)}]"
        member_path = f"concat({path}, {literal('.' + key)})"
        if_missing = (
            _violation(member_path, "required") if key in required else _NO_VIOLATION
        )
        if_present = _check_value(
            member, member_path, properties.get(key, {}), depth + 1
        )
        checks.append(f"IF({member} IS NULL, {if_missing}, {if_present})")
    return let(
        map_var,
        variant_to_map(value),
        f"IF({map_var} IS NULL, {_NO_VIOLATION}, {_concat_violations(checks)})",
    )


def _check_elements(value: str, path: str, schema: Mapping, depth: int) -> str:
    array_var = f"_elements{depth}"
    items = schema.get("items", [])
    checks = [
        _require(
            f"size({array_var}) >= {int(schema.get('minItems', 0))}", path, "minItems"
        )
    ]
    if isinstance(items, Mapping):
        element = f"_element{depth}"
        index = f"_index{depth}"
        element_check = _check_value(
            element, f"concat({path}, '[', {index}, ']')", items, depth + 1
        )
        checks.append(
            f"flatten(transform({array_var}, ({element}, {index}) -> {element_check}))"
        )
    else:
        for index, item_schema in enumerate(items):
            item_check = _check_value(
                f"{array_var}[{index}]",
                f"concat({path}, '[{index}]')",
                item_schema,
                depth + 1,
            )
            checks.append(
                f"IF(size({array_var}) > {index}, {item_check}, {_NO_VIOLATION})"
            )
    return let(
        array_var,
        variant_to_array(value),
        f"IF({array_var} IS NULL, {_NO_VIOLATION}, {_concat_violations(checks)})",
    )


def _has_type(value: str, type_name: str) -> str:
    if type_name in _SCALAR_TYPES:
        return f"schema_of_variant({value}) RLIKE {literal(f'^({_SCALAR_TYPES[type_name]})$')}"
    if type_name in ("object", "array"):
        return f"{variant_to_map(value) if type_name == 'object' else variant_to_array(value)} IS NOT NULL"
    raise ValueError(f"unknown JSON type {type_name!r}")


def _violation(path: str, rule: str) -> str:
    return f"array(struct({path} AS path, '{rule}' AS rule))"


def _require(condition: str, path: str, rule: str) -> str:
    return f"IF({condition}, {_NO_VIOLATION}, {_violation(path, rule)})"


def _concat_violations(checks: list[str]) -> str:
    return f"concat({', '.join(checks)})" if checks else _NO_VIOLATION
