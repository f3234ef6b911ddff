"""SQL expressions for table and SerDe properties, stored as arrays of (key, value) structs."""

from lakewarden.functions.sql import deduplicate_by_key, array_or_empty


def property_map(
    entries: str, key: str = "lower(_p.key)", value: str = "_p.value"
) -> str:
    """Convert properties to a map with lowercase keys, keeping the last value of a duplicate key.

    ``key`` and ``value`` are expressions over the entry ``_p`` and can customize normalization.
    """
    entry = f"struct({key} AS key, {value} AS value)"
    reversed_entries = f"transform(reverse({array_or_empty(entries)}), _p -> {entry})"
    return f"map_from_entries({deduplicate_by_key(reversed_entries, 'key')})"
