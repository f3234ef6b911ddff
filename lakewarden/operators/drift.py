"""Detect schema drift between declared and deployed table definitions.

Both sides are joined once, on database and table name. Every comparison is then an expression over
the joined row, so a catalog of any size is compared with a single shuffle on a unique key.
"""

from pyspark.sql import DataFrame

from lakewarden.functions.properties import property_map
from lakewarden.functions.sql import (
    deduplicate_by_key,
    literal,
    literal_list,
    evaluate_once,
    array_or_empty,
)
from lakewarden.operators.definitions import EXTERNAL_TYPE, TABLE, VIEW_TYPE
from lakewarden.spec import DEFAULT_FORMAT, DELIMITED_SERDE, INPUT_FORMAT_CLASSES

# The serde properties that a delimited row format sets.
DELIMITER_KEYS = (
    "field.delim",
    "escape.delim",
    "collection.delim",
    "mapkey.delim",
    "line.delim",
    "serialization.null.format",
)
# Table properties managed by a definition, in addition to those prefixed with "projection.". The
# catalog maintains the others itself.
TRACKED_PROPERTIES = (
    "classification",
    "has_encrypted_data",
    "orc.compress",
    "parquet.compress",
    "write.compression",
    "skip.header.line.count",
    "storage.location.template",
)

_CLASS_BY_FORMAT = f"map({literal_list(text for pair in INPUT_FORMAT_CLASSES.items() for text in pair)})"
_DECLARED_INPUT_CLASS = f"""coalesce({_CLASS_BY_FORMAT}[lower(stored_as)], stored_as, input_format,
    {literal(INPUT_FORMAT_CLASSES[DEFAULT_FORMAT])})"""
_SERDE_PROPERTIES = property_map(
    "serde_properties",
    key="IF(lower(_p.key) = 'colelction.delim', 'collection.delim', lower(_p.key))",
)

# Evaluated on the joined row: declared columns are prefixed "new_" and deployed columns "old_".
_ATTRIBUTE_DIFF_CONDITIONS = {
    "comment": "(NOT new_comment <=> old_comment)",
    "bucketing": "(NOT new_bucketing <=> old_bucketing)",
    "input_format": "(NOT new_input_format <=> old_input_format)",
    "output_format": "(NOT nvl(new_output_format, old_output_format) <=> old_output_format)",
    "location": "(new_location IS NULL OR NOT new_location <=> old_location)",
}


def diff_columns(declared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return added, dropped, retyped, moved and re-commented columns and partition keys."""
    changed_schemas = (
        _join_declared_and_deployed(declared, catalog)
        .selectExpr(
            *TABLE,
            """stack(2, 'columns', new_columns, old_columns,
                'partition_keys', new_partition_keys, old_partition_keys) AS (aspect, new, old)""",
        )
        .filter("new <> old")
    )
    column_pairs = changed_schemas.selectExpr(
        *TABLE,
        "aspect",
        """explode(map_zip_with(map_from_arrays(new.name, new), map_from_arrays(old.name, old),
            (name, n, o) -> struct(n AS new, o AS old))) AS (item, sides)""",
    ).select(*TABLE, "aspect", "item", "sides.*")
    candidates = column_pairs.selectExpr(
        *TABLE,
        "aspect",
        "item",
        """stack(5,
            old IS NULL, 'added', new.type, NULL,
            new IS NULL, 'dropped', NULL, old.type,
            new.type <> old.type, 'retyped', new.type, old.type,
            new.name = old.name AND NOT new.comment <=> old.comment,
                'recommented', new.comment, old.comment,
            new.position <> old.position, 'moved', string(new.position), string(old.position)
        ) AS (applies, difference, declared, deployed)""",
    )
    return candidates.filter("applies").drop("applies")


def diff_table_attributes(declared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return changes to the table comment, bucketing, input and output formats, and location."""
    stack_args = ", ".join(
        f"{condition}, '{aspect}', new_{aspect}, old_{aspect}"
        for aspect, condition in _ATTRIBUTE_DIFF_CONDITIONS.items()
    )
    stack_expr = f"stack({len(_ATTRIBUTE_DIFF_CONDITIONS)}, {stack_args}) AS (differs, aspect, declared, deployed)"
    return (
        _join_declared_and_deployed(declared, catalog)
        .selectExpr(*TABLE, stack_expr)
        .filter("differs")
        .drop("differs")
    )


def diff_row_format(declared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return changes to serde class, serde properties and delimiters, ignoring catalog defaults."""
    return _join_declared_and_deployed(declared, catalog).selectExpr(
        *TABLE, f"inline({_row_format_changes()})"
    )


def diff_table_properties(declared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the tracked table properties that were added, removed or changed."""
    changes = _diff_maps("new_properties", "old_properties")
    return _join_declared_and_deployed(declared, catalog).selectExpr(
        *TABLE, f"inline({changes})"
    )


def classify_table_drift(declared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the deployment action for each declared object and the first ``aspect`` that differs.

    ``action`` is ``create``, ``replace_view`` (views are cheap, so they are never compared),
    ``unchanged``, ``recreate``, or ``error`` when the difference is an unknown format name or a
    missing location. ``partitioned`` indicates whether the declared table has partition keys.
    """
    conditions = _ATTRIBUTE_DIFF_CONDITIONS
    aspect = f"""CASE
        WHEN table_type IS NULL OR table_type = '{VIEW_TYPE}' THEN NULL
        WHEN new_columns <> old_columns THEN 'columns'
        WHEN {conditions["comment"]} THEN 'comment'
        WHEN new_partition_keys <> old_partition_keys THEN 'partition_keys'
        WHEN {conditions["bucketing"]} THEN 'bucketing'
        WHEN size({_row_format_changes()}) > 0 THEN 'row_format'
        WHEN {conditions["input_format"]} OR {conditions["output_format"]} THEN 'file_format'
        WHEN {conditions["location"]} THEN 'location'
        WHEN size({_diff_maps("new_properties", "old_properties")}) > 0 THEN 'properties'
    END"""
    action = f"""CASE
        WHEN table_type IS NULL THEN 'create'
        WHEN table_type = '{VIEW_TYPE}' THEN 'replace_view'
        WHEN aspect IS NULL THEN 'unchanged'
        WHEN aspect = 'file_format' AND unknown_format THEN 'error'
        WHEN aspect = 'location' AND new_location IS NULL THEN 'error'
        ELSE 'recreate'
    END"""
    return (
        _normalize_declared(declared)
        .join(_normalize_deployed(catalog), TABLE, "left")
        .selectExpr("*", f"{evaluate_once(aspect)} AS aspect")
        .selectExpr(
            *TABLE,
            f"{action} AS action",
            "aspect",
            "size(new_partition_keys) > 0 AS partitioned",
        )
    )


def to_catalog_rows(declared: DataFrame) -> DataFrame:
    """Convert definitions to the catalog rows a deployment creates, including catalog defaults."""
    is_view = "view_sql IS NOT NULL"
    serde_properties = f"""map_entries(map_filter({_SERDE_PROPERTIES}, (key, value) ->
        row_format IN ('serde', 'delimited') OR key NOT IN ({literal_list(DELIMITER_KEYS)})))"""
    default_format = "array(struct('serialization.format' AS key, '1' AS value))"
    no_delimiter = f"size({_filter_delimiter_properties(_SERDE_PROPERTIES)}) = 0"
    properties = (
        f"filter({array_or_empty('properties')}, p -> lower(p.key) <> 'comment')"
    )
    comment = "array(struct('comment' AS key, table_comment AS value))"
    return declared.selectExpr(
        *TABLE,
        f"IF({is_view}, '{VIEW_TYPE}', '{EXTERNAL_TYPE}') AS table_type",
        "column_defs",
        "partition_keys",
        "bucket_columns",
        "num_buckets",
        f"CASE WHEN row_format = 'serde' THEN serde WHEN NOT {is_view} THEN '{DELIMITED_SERDE}' END"
        " AS serde",
        f"concat({serde_properties}, IF(row_format = 'delimited' AND {no_delimiter},"
        f" {default_format}, array())) AS serde_properties",
        f"IF({is_view}, NULL, {_DECLARED_INPUT_CLASS}) AS input_format",
        "output_format",
        "location",
        f"concat({properties}, IF(table_comment IS NULL, array(), {comment})) AS properties",
    )


def _join_declared_and_deployed(declared: DataFrame, catalog: DataFrame) -> DataFrame:
    tables = catalog.filter(f"table_type <> '{VIEW_TYPE}'")
    return _normalize_declared(declared).join(_normalize_deployed(tables), TABLE)


def _normalize_declared(declared: DataFrame) -> DataFrame:
    """Deduplicate the declared definitions and normalize them for comparison."""
    return declared.dropDuplicates(TABLE).selectExpr(
        *_normalize_shared_fields("new"),
        "row_format",
        "lower(table_comment) AS new_comment",
        f"lower({_DECLARED_INPUT_CLASS}) AS new_input_format",
        "IF(stored_as IS NULL, lower(output_format), NULL) AS new_output_format",
        f"lower(stored_as) NOT IN ({literal_list(INPUT_FORMAT_CLASSES)}) AS unknown_format",
    )


def _normalize_deployed(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr(
        *_normalize_shared_fields("old"),
        "table_type",
        f"lower({property_map('properties')}['comment']) AS old_comment",
        "lower(input_format) AS old_input_format",
        "lower(output_format) AS old_output_format",
    )


def _normalize_shared_fields(prefix: str) -> list[str]:
    """Build expressions that remove cosmetic differences from the fields common to both sides."""
    bucketing = (
        "lower(concat(array_join(bucket_columns, ','), ':', coalesce(num_buckets, 0)))"
    )
    properties = f"""map_filter({property_map("properties", value="lower(_p.value)")},
        (key, value) -> key IN ({literal_list(TRACKED_PROPERTIES)}) OR key LIKE 'projection.%')"""
    return [
        *TABLE,
        f"{_normalize_columns('column_defs')} AS {prefix}_columns",
        f"{_normalize_columns('partition_keys')} AS {prefix}_partition_keys",
        f"IF(size(bucket_columns) > 0, {bucketing}, NULL) AS {prefix}_bucketing",
        f"serde AS {prefix}_serde",
        f"{_SERDE_PROPERTIES} AS {prefix}_serde_properties",
        f"lower(location) AS {prefix}_location",
        f"{properties} AS {prefix}_properties",
    ]


def _normalize_columns(columns: str) -> str:
    entries = f"""transform({array_or_empty(columns)}, (c, at) -> struct(
        lower(c.name) AS name,
        replace(lower(c.type), ' ', '') AS type,
        regexp_replace(lower(c.comment), ' {{2,}}', ' ') AS comment,
        at + 1 AS position))"""
    return deduplicate_by_key(entries, "name")


def _change_struct(item: str, declared: str, deployed: str) -> str:
    return f"struct({item} AS item, string({declared}) AS declared, {deployed} AS deployed)"


def _change_if_different(
    match_condition: str, item: str, declared: str, deployed: str
) -> str:
    return f"IF({match_condition}, array(), array({_change_struct(literal(item), declared, deployed)}))"


def _diff_maps(new: str, old: str) -> str:
    """Build SQL for an array of (item, declared, deployed), one per key where two maps differ."""
    zipped = f"map_zip_with({new}, {old}, (_k, _n, _o) -> {_change_struct('_k', '_n', '_o')})"
    return f"filter(map_values({zipped}), _c -> NOT _c.declared <=> _c.deployed)"


def _filter_delimiter_properties(properties: str) -> str:
    return f"map_filter({properties}, (key, value) -> key IN ({literal_list(DELIMITER_KEYS)}))"


def _row_format_changes() -> str:
    # The catalog records serialization.format = 1 for a table that uses the default format.
    deployed_format = "old_serde_properties['serialization.format']"
    has_default = f"{deployed_format} <=> '1'"
    new = "new_serde_properties"
    old = "old_serde_properties"

    serde_classes = "lower(new_serde)", "lower(old_serde)"
    lowercased_maps = (
        f"transform_values({side}, (key, value) -> lower(value))" for side in (new, old)
    )
    serde_diff = f"""concat(
        {_change_if_different(" <=> ".join(serde_classes), "serde", *serde_classes)},
        filter({_diff_maps(*lowercased_maps)}, c -> size({new}) > 0
            AND NOT (c.item = 'serialization.format' AND c.declared IS NULL AND {has_default})))"""

    default_delimited_diff = _change_if_different(
        has_default, "serialization.format", "'1'", deployed_format
    )
    delimited_diff = f"""filter({_diff_maps(_filter_delimiter_properties(new), _filter_delimiter_properties(old))}, c -> NOT (
        c.item = 'field.delim' AND c.declared <=> '|' AND {new}['escape.delim'] IS NULL
        AND {has_default}))"""

    undeclared_diff = f"""concat(
        {_change_if_different("startswith(old_serde, 'org.apache.')", "serde", "NULL", "old_serde")},
        transform(map_entries({_filter_delimiter_properties(old)}), e -> {_change_struct("e.key", "NULL", "e.value")}))"""

    return f"""CASE
        WHEN row_format = 'serde' THEN {serde_diff}
        WHEN row_format = 'delimited' AND size({_filter_delimiter_properties(new)}) = 0 THEN {default_delimited_diff}
        WHEN row_format = 'delimited' THEN {delimited_diff}
        ELSE {undeclared_diff}
    END"""
