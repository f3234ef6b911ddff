"""Maintain table and column tags, resolve tag inheritance and match tag expressions.

A table or column has at most one value per tag key. A column inherits its table's tags, and its
own value for a key takes precedence. An expression is a list of terms (tag_key, tag_values); a set
of tags satisfies it if, for every term, it contains the key with one of the listed values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    map_from_entries,
    sort_array,
    struct,
)

from lakewarden.frames import (
    materialize,
    salt,
    hint_shuffle_join,
    prepare_for_skew_join,
    union_all,
)
from lakewarden.functions.sql import evaluate_once
from lakewarden.operators.definitions import TABLE
from lakewarden.sources.sheets import cell, list_cell

TARGET_KEY = [*TABLE, "column_name"]
TAG_COLUMNS = ["tag_key", "tag_value"]
MAX_SKIPPED_TAGS = 64


def merge_tag_definitions(
    definitions: DataFrame | None, requests: DataFrame
) -> DataFrame:
    """Apply create and delete requests to the allowed tag values, using each key's latest request."""
    latest_request = F.max(struct("seq", expr(f"{list_cell('VALUES')} AS tag_values")))
    latest_per_key = requests.groupBy(expr(f"{cell('KEY')} AS tag_key")).agg(
        latest_request.alias("last")
    )
    # A delete request has no values, so explode produces no rows for it.
    values_expr = "explode(array_distinct(last.tag_values)) AS tag_value"
    new_definitions = latest_per_key.selectExpr("tag_key", values_expr, "last.seq")
    if definitions is None:
        return new_definitions
    return definitions.join(
        hint_shuffle_join(latest_per_key), "tag_key", "left_anti"
    ).unionByName(new_definitions)


def merge_tag_assignments(
    assignments: DataFrame, requests: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Apply add and remove requests to the assignments, dropping tags that are no longer defined.

    An add request sets the first of its values. A remove request clears a key only if it lists the
    value assigned at that time, so only the latest add and any later removes affect the result.
    """
    columns_expr = (
        f"IF({cell('TYPE')} = 'table', array(string(NULL)), {list_cell('COLUMNS')})"
    )
    changes = requests.selectExpr(
        "script",
        "seq",
        f"{cell('DB')} AS db_name",
        f"{cell('TABLE')} AS table_name",
        f"explode({columns_expr}) AS column_name",
        f"{cell('KEY')} AS tag_key",
        f"{list_cell('VALUES')} AS tag_values",
    ).selectExpr(
        *TARGET_KEY,
        "tag_key",
        "explode(IF(script = 'add_tags', slice(tag_values, 1, 1), tag_values)) AS tag_value",
        "IF(script = 'add_tags', seq, NULL) AS added_at",
        "IF(script = 'remove_tags', seq, NULL) AS removed_at",
    )
    max_seq_aggs = (F.max(name).alias(name) for name in ("added_at", "removed_at"))
    # Pre-aggregate duplicate requests so that the single shuffle by target has no hot key.
    latest_changes = changes.groupBy(*TARGET_KEY, *TAG_COLUMNS).agg(*max_seq_aggs)
    candidate_values = (
        union_all(
            [
                assignments.selectExpr(*TARGET_KEY, *TAG_COLUMNS, "true AS stored"),
                latest_changes,
            ]
        )
        .repartition(*TARGET_KEY, "tag_key")
        .withColumn(
            "removed_at",
            F.max("removed_at").over(Window.partitionBy(*TARGET_KEY, *TAG_COLUMNS)),
        )
        .filter("stored OR added_at IS NOT NULL")
    )
    active_assignments = (
        candidate_values.groupBy(*TARGET_KEY, "tag_key")
        .agg(F.max(struct("added_at", "removed_at", "tag_value")).alias("last"))
        .filter("last.removed_at IS NULL OR last.added_at > last.removed_at")
        .selectExpr(*TARGET_KEY, "tag_key", "last.tag_value", "last.added_at AS seq")
    )
    return active_assignments.join(
        hint_shuffle_join(definitions), TAG_COLUMNS, "left_semi"
    ).select(*TARGET_KEY, *TAG_COLUMNS, "seq")


def count_tag_usage(definitions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count the tables and columns that each defined tag value is assigned to."""
    return (
        union_all(
            [definitions.selectExpr(*TAG_COLUMNS, "true AS defined"), assignments]
        )
        .groupBy(*TAG_COLUMNS)
        .agg(
            bool_or("defined").alias("defined"),
            expr("count(table_name) - count(column_name)").alias("tagged_tables"),
            count("column_name").alias("tagged_columns"),
        )
        .filter("defined")
        .drop("defined")
    )


def get_table_tags(tables: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the ``tables`` that have table-level tags, with those tags in a ``tags`` map."""
    table_tags = _build_tag_maps(assignments, "column_name IS NULL").drop("column_name")
    return tables.join(hint_shuffle_join(table_tags), TABLE)


def resolve_resource_tags(tables: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the ``own_tags`` and effective ``tags`` of each table and each of its ``columns``.

    ``column_name`` is null on table-level rows.
    """
    own_tags_expr = (
        "IF(column_name IS NULL, on_table, nvl(on_columns[column_name], map()))"
    )
    return (
        _add_assigned_tags(tables, assignments)
        .selectExpr("*", "explode(array_prepend(columns, string(NULL))) AS column_name")
        .selectExpr("*", f"{own_tags_expr} AS own_tags")
        .selectExpr(
            *(name for name in tables.columns if name != "columns"),
            "column_name",
            "own_tags",
            f"{_override_table_tags('own_tags')} AS tags",
        )
    )


def group_columns_by_tags(tables: DataFrame, assignments: DataFrame) -> DataFrame:
    """Split each table's ``columns`` into groups that share the same effective ``tags``.

    Most columns only inherit tags. They share one row, so an expression is matched to them once.
    Each group is also described compactly by its ``named_columns`` or ``excluded_columns``.
    """
    effective_tags_expr = _override_table_tags("own.value")
    groups_expr = f"""array_append(
        transform(map_entries(on_columns), own ->
            struct(array(own.key) AS named, NULL AS excluded, {effective_tags_expr} AS tags)),
        struct(NULL AS named, map_keys(on_columns) AS excluded, on_table AS tags))"""
    column_groups = _add_assigned_tags(tables, assignments).selectExpr(
        "*", f"inline({groups_expr})"
    )
    return column_groups.selectExpr(
        *TABLE,
        "nvl(named, array_except(columns, excluded)) AS columns",
        "tags",
        "named AS named_columns",
        "excluded AS excluded_columns",
    )


def resolve_effective_tags(tables: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per effective tag of each table or column, with an ``inherited`` flag."""
    return (
        resolve_resource_tags(tables, assignments)
        .selectExpr(*TARGET_KEY, "own_tags", "explode(tags) AS (tag_key, tag_value)")
        .selectExpr(
            *TARGET_KEY,
            *TAG_COLUMNS,
            "NOT map_contains_key(own_tags, tag_key) AS inherited",
        )
    )


def match_expressions(
    queries: DataFrame, resources: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Join ``queries`` to the ``resources`` whose ``tags`` satisfy the expression in ``terms``.

    Some tags, such as the environment, appear on most resources and in most expressions, so joining
    on every term would approach a cross join. Each distinct expression is instead joined only on
    its rarest term, based on ``assignments``, and its other terms filter those few candidates.
    Queries that share an expression are salted by their first column.

    Common tags that are not the rarest term of any expression are filtered out before the shuffle.
    Wherever only an expression's identity is needed, a 128-bit digest is used in its place.
    """
    normalized_term = (
        "struct(t.tag_key, sort_array(array_distinct(t.tag_values)) AS tag_values)"
    )
    normalized_terms = (
        f"sort_array(array_distinct(transform(asked_terms, t -> {normalized_term})))"
    )
    queries = materialize(
        queries.withColumnRenamed("terms", "asked_terms")
        .selectExpr("*", f"{evaluate_once(normalized_terms)} AS terms")
        .drop("asked_terms")
        .withColumn("digest", expr("unhex(left(sha2(to_json(terms), 256), 32))"))
        .withColumn("salt", salt(queries.columns[0])),
        "askers",
    )
    expressions = queries.groupBy("digest").agg(
        first("terms").alias("terms"), sort_array(collect_set("salt")).alias("salts")
    )
    non_null_assignments = assignments.filter(
        "tag_key IS NOT NULL AND tag_value IS NOT NULL"
    )
    tag_counts = non_null_assignments.groupBy(*TAG_COLUMNS).agg(
        count("*").alias("uses")
    )
    rarest_terms = _select_rarest_terms(expressions, tag_counts)
    matches = (
        resources.selectExpr("*", "explode(tags) AS (tag_key, tag_value)")
        .filter(
            ~array_contains(
                _select_skipped_tags(tag_counts, rarest_terms), struct(*TAG_COLUMNS)
            )
        )
        .join(hint_shuffle_join(rarest_terms), TAG_COLUMNS)
        .filter("forall(terms, t -> array_contains(t.tag_values, tags[t.tag_key]))")
        .withColumn("salt", explode("salts"))
        .drop("tags", "terms", "salts", *TAG_COLUMNS)
    )
    return queries.join(hint_shuffle_join(matches), ["digest", "salt"]).drop(
        "terms", "digest", "salt"
    )


def _build_tag_maps(assignments: DataFrame, condition: str = "true") -> DataFrame:
    tag_map = map_from_entries(collect_list(struct(*TAG_COLUMNS)))
    return assignments.filter(condition).groupBy(*TARGET_KEY).agg(tag_map.alias("tags"))


def _add_assigned_tags(tables: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the tag maps ``on_table`` and ``on_columns`` (at most one entry per existing column)."""
    tags_per_table = (
        _build_tag_maps(assignments)
        .join(hint_shuffle_join(tables.select(*TABLE, "columns")), TABLE)
        .filter("column_name IS NULL OR array_contains(columns, column_name)")
        .groupBy(*TABLE)
        .agg(collect_list(struct("column_name", "tags")).alias("assigned"))
    )
    table_tags_expr = "get(filter(assigned, a -> a.column_name IS NULL), 0).tags"
    column_tags_expr = (
        "map_from_entries(filter(assigned, a -> a.column_name IS NOT NULL))"
    )
    return tables.join(hint_shuffle_join(tags_per_table), TABLE, "left").selectExpr(
        *tables.columns,
        f"nvl({table_tags_expr}, map()) AS on_table",
        f"nvl({column_tags_expr}, map()) AS on_columns",
    )


def _override_table_tags(own_tags: str) -> str:
    inherited_tags = (
        f"map_filter(on_table, (key, value) -> NOT map_contains_key({own_tags}, key))"
    )
    return (
        f"IF(size({own_tags}) = 0, on_table, map_concat({inherited_tags}, {own_tags}))"
    )


def _select_rarest_terms(expressions: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Return one row per (tag_key, tag_value) of each expression's least used term."""
    rarest_positions = (
        expressions.selectExpr("digest", "posexplode_outer(terms) AS (position, term)")
        .selectExpr("*", "term.tag_key", "explode_outer(term.tag_values) AS tag_value")
        .join(hint_shuffle_join(prepare_for_skew_join(tag_counts)), TAG_COLUMNS, "left")
        .groupBy("digest", "position")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("digest")
        .agg(F.min(struct("uses", "position")).position.alias("position"))
    )
    return (
        expressions.join(hint_shuffle_join(rarest_positions), "digest")
        .selectExpr("*", "terms[position] AS term")
        .selectExpr(
            *expressions.columns,
            "term.tag_key",
            "explode(term.tag_values) AS tag_value",
        )
    )


def _select_skipped_tags(tag_counts: DataFrame, rarest_terms: DataFrame) -> Column:
    """Return an array of up to ``MAX_SKIPPED_TAGS`` most used tags that no expression joins on."""
    skipped_tags = (
        union_all([tag_counts, rarest_terms.selectExpr(*TAG_COLUMNS, "true AS joined")])
        .groupBy(*TAG_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in ("uses", "joined")))
        .filter("joined IS NULL")
        .orderBy(desc("uses"))
        .limit(MAX_SKIPPED_TAGS)
    )
    return skipped_tags.agg(collect_list(struct(*TAG_COLUMNS))).scalar()
