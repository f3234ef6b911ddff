"""Helpers for building safely escaped SQL fragments.

Expressions over wide tables are written as SQL strings, so the same expression works in both a
DataFrame and a catalog view, and a 135-column projection takes a single JVM call.
"""

import re
from collections.abc import Iterable

# "$" is included because Spark substitutes ${...} variables in SQL text before parsing it.
_UNSAFE_IN_LITERAL = re.compile(r"[\x00-\x1f$]")


def quote(*name_parts: str) -> str:
    """Quote an identifier, joining multiple parts into a qualified name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def literal(text: str | None) -> str:
    """Escape ``text`` as a SQL string literal."""
    if text is None:
        return "CAST(NULL AS string)"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return (
        "'"
        + _UNSAFE_IN_LITERAL.sub(lambda match: f"\\u{ord(match.group()):04x}", escaped)
        + "'"
    )


def literal_list(texts: Iterable[str | None]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(text) for text in texts)


def regex_literal(text: str) -> str:
    """Escape ``text`` for a Java regex. A single character is also valid inside ``[...]``."""
    return "".join(
        char if char.isalnum() or not char.isascii() else "\\" + char for char in text
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap an expression so it is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into a filter once per reference. Spark does
    not push a filter below the single-element explode that generates the column.
    """
    return f"explode(array({value}))"


def array_or_empty(array: str) -> str:
    """Coalesce a null array to an empty array."""
    return f"coalesce({array}, array())"


def join_sorted_distinct(array: str, separator: str = ",") -> str:
    """Deduplicate and sort an array, then join its elements with ``separator``."""
    return f"concat_ws({literal(separator)}, sort_array(array_distinct({array})))"


def deduplicate_by_key(entries: str, key: str) -> str:
    """Deduplicate an array of structs by the ``key`` field, keeping the first occurrence."""
    first_occurrences = (
        "filter(_all, (_entry, _at) -> array_position(_keys, _keys[_at]) = _at + 1)"
    )
    deduplicated = (
        f"IF(size(array_distinct(_keys)) = size(_keys), _all, {first_occurrences})"
    )
    return let("_all", entries, let("_keys", f"_all.{key}", deduplicated))


def percent_decode(uri: str) -> str:
    """Percent-decode part of a file URI. Unlike form decoding, this preserves ``+``."""
    return f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"


def bind_env(text: str, env: str = "env") -> str:
    """Replace only the first ``{env}`` placeholder in ``text`` with the environment."""
    position = f"instr({text}, '{{env}}')"
    return f"IF({position} > 0, overlay({text} PLACING {env} FROM {position} FOR 5), {text})"
