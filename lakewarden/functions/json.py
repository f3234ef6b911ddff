"""SQL expressions for strict JSON parsing.

Spark's JSON functions are lenient: they accept single quotes, ignore text after the first value
and coerce numbers to strings. Hand-edited policies must be rejected in all of these cases.
"""

from lakewarden.functions.sql import let, literal

# JSON allows duplicate object keys. This setting makes Spark accept them and keep the last value.
ALLOW_REPEATED_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _WHITESPACE_PATTERN
)
_JSON_STRING_PATTERN = rf"\A{_WHITESPACE_PATTERN}{_STRING_PATTERN}\z"
_JSON_STRING_LIST_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}(?:,{_WHITESPACE_PATTERN}{_STRING_PATTERN})*+)?+\]{_WHITESPACE_PATTERN}\z"


def is_json_string(text: str) -> str:
    return f"{text} RLIKE {literal(_JSON_STRING_PATTERN)}"


def is_json_string_list(text: str) -> str:
    return f"{text} RLIKE {literal(_JSON_STRING_LIST_PATTERN)}"


def decode_string(text: str) -> str:
    """Decode a JSON string. The input must satisfy `is_json_string`."""
    json_array = f"concat('[', {text}, ']')"
    return f"get({decode_string_list(json_array)}, 0)"


def decode_string_list(text: str) -> str:
    """Decode a JSON array of strings. The input must satisfy `is_json_string_list`."""
    return f"from_json({text}, 'array<string>')"


def parse_document(text: str) -> str:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    The text is wrapped in a two-element array with its own MD5 hash as a sentinel. The parser only
    reaches the sentinel if the value has no trailing content.
    """
    pair = variant_to_array(
        f"""try_parse_json(concat('[', {text}, ',"', md5({text}), '"]'))"""
    )
    is_fully_parsed = (
        f"size(_pair) = 2 AND {variant_to_string('_pair[1]')} = md5({text})"
    )
    return let("_pair", pair, f"IF({is_fully_parsed}, _pair[0], NULL)")


def variant_to_map(variant: str) -> str:
    """Cast a JSON object to a map of variants, returning null for other types."""
    return f"try_cast({variant} AS map<string, variant>)"


def variant_to_array(variant: str) -> str:
    """Cast a JSON array to an array of variants, returning null for other types."""
    return f"try_cast({variant} AS array<variant>)"


def variant_to_string(variant: str) -> str:
    """Cast a JSON string to a SQL string, returning null for other types."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )


def value_at(variant: str, path: str) -> str:
    """Extract the value at a path such as ``database.name``, or null if it is missing."""
    return f"try_variant_get({variant}, {literal('$.' + path)})"


def string_at(variant: str, path: str) -> str:
    return variant_to_string(value_at(variant, path))
