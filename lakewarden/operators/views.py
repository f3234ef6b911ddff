"""Dependencies among declared views, as their scripts state them with ``%%DATABASE%%.name``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from lakewarden.frames import hint_shuffle_join, prepare_for_skew_join, union_all
from lakewarden.functions.sql import literal
from lakewarden.operators.catalog import DATABASE_PLACEHOLDER
from lakewarden.operators.definitions import EXTERNAL_TYPE, TABLE
from lakewarden.operators.graphs import dependency_levels, shortest_distances

_OBJECT_KEY = "struct(db_name, table_name)"
_COMMENT_PATTERN = literal(r"--[^\n]*")
_REFERENCE_PATTERN = literal(DATABASE_PLACEHOLDER + r"\.`?([A-Za-z0-9_]+)")


def extract_view_dependencies(declared: DataFrame) -> DataFrame:
    """Pair each declared view (``node``) with each object it reads (``target``, null if none)."""
    references_expr = f"regexp_extract_all(regexp_replace(view_sql, {_COMMENT_PATTERN}, ''), {_REFERENCE_PATTERN}, 1)"
    target_expr = "IF(name IS NULL, NULL, struct(db_name, name AS table_name))"
    return (
        declared.filter("view_sql IS NOT NULL")
        .selectExpr(*TABLE, f"explode_outer(array_distinct({references_expr})) AS name")
        .selectExpr(f"{_OBJECT_KEY} AS node", f"{target_expr} AS target")
    )


def view_deploy_order(declared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each declared view as ``ready`` (with its deploy ``wave``), ``cycle`` or ``broken``.

    A view is broken if it, or any upstream view, references an object that is neither declared
    nor deployed.
    """
    object_dfs = [
        declared.selectExpr(
            f"{_OBJECT_KEY} AS target", "view_sql IS NOT NULL AS is_view"
        ),
        catalog.selectExpr(f"{_OBJECT_KEY} AS target", "false AS is_view"),
    ]
    known_objects = (
        union_all(object_dfs).groupBy("target").agg(bool_or("is_view").alias("is_view"))
    )
    dependencies = extract_view_dependencies(declared).join(
        prepare_for_skew_join(known_objects), "target", "left"
    )
    levels = dependency_levels(
        dependencies.selectExpr(
            "node", "target IS NOT NULL AND is_view IS NULL AS flagged"
        ),
        dependencies.filter("is_view"),
    )
    return levels.selectExpr(
        "node.db_name",
        "node.table_name AS view_name",
        "CASE WHEN level IS NULL THEN 'cycle' WHEN flagged THEN 'broken' ELSE 'ready' END status",
        "IF(flagged, NULL, int(level)) AS wave",
    )


def find_dependent_views(objects: DataFrame, declared: DataFrame) -> DataFrame:
    """Return the declared views downstream of each object, with their shortest ``distance``."""
    reversed_edges = (
        extract_view_dependencies(declared)
        .filter("target IS NOT NULL")
        .toDF("target", "node")
    )
    return shortest_distances(
        objects.selectExpr(f"{_OBJECT_KEY} AS source"), reversed_edges
    ).selectExpr(
        "source.db_name",
        "source.table_name",
        "node.table_name AS view_name",
        "distance",
    )


def find_base_tables(declared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the deployed tables each declared view depends on, except any redeclared as views."""
    views = declared.filter("view_sql IS NOT NULL")
    external_tables = catalog.filter(col("table_type") == EXTERNAL_TYPE)
    base_tables = external_tables.join(hint_shuffle_join(views), TABLE, "left_anti")
    return find_dependent_views(base_tables, declared).drop("distance")
