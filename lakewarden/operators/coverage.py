"""Resolve SELECT grants to the columns they cover, and build access reports from the result.

Columns are kept in one array per grant (or principal) and table. Exploding them would turn a
lake-wide grant into a cross product of all principals and all columns.

A grant's scope is more compact still: either its ``named_columns``, or the whole table except its
``excluded_columns``. Scopes can be merged without the table's column list, which is joined last.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    expr,
    flatten,
    size,
    sort_array,
    struct,
)

from lakewarden.frames import (
    materialize,
    salted_join,
    hint_shuffle_join,
    prepare_for_skew_join,
    union_all,
)
from lakewarden.functions.resources import DIRECT_KINDS, IS_DIRECT, TAG_POLICY
from lakewarden.functions.sql import literal, literal_list, evaluate_once
from lakewarden.operators.definitions import TABLE
from lakewarden.operators.grants import add_target_columns
from lakewarden.operators.tags import (
    TARGET_KEY,
    match_expressions,
    group_columns_by_tags,
)

COVERING_KINDS = (*DIRECT_KINDS, TAG_POLICY)
SCOPE_COLUMNS = ["named_columns", "excluded_columns"]

# Maps each audience counted per column to the predicate that selects its grants.
_AUDIENCE_PREDICATES = {
    "readers": "true",
    "tag_readers": f"kind = '{TAG_POLICY}'",
    "delegators": "grantable",
}


class GovernedCatalog(NamedTuple):
    """Metadata for resolving grants: tables with their ``columns``, tag assignments and filters.

    Jobs that resolve several sets of grants can precompute the column ``groups``.
    """

    tables: DataFrame
    assignments: DataFrame
    filters: DataFrame
    groups: DataFrame | None = None

    def column_groups(self) -> DataFrame:
        if self.groups is not None:
            return self.groups
        return group_columns_by_tags(self.tables, self.assignments)


def granted_columns(
    grants: DataFrame,
    governed: GovernedCatalog,
    kinds: Sequence[str] = COVERING_KINDS,
    *,
    as_scopes: bool = False,
) -> DataFrame:
    """Resolve SELECT grants of ``kinds`` to ``columns`` and any ``row_expression`` per table.

    Grants on nonexistent tables or filters produce no rows. The ``columns`` array may be empty.
    With ``as_scopes``, it is replaced by a scope, which may refer to dropped tables or columns.
    """
    select_grants = grants.filter(
        f"permission = 'SELECT' AND kind IN ({literal_list(kinds)})"
    )
    resolved_dfs = []
    if set(kinds) & set(DIRECT_KINDS):
        direct_grants = _resolve_direct_grants(
            select_grants.filter(IS_DIRECT), governed
        )
        resolved_dfs.append(
            direct_grants
            if as_scopes
            else _with_scoped_columns(direct_grants, governed.tables)
        )
    if TAG_POLICY in kinds:
        resolved_dfs.append(
            _resolve_tag_grants(
                select_grants.filter(f"kind = '{TAG_POLICY}'"), governed
            )
        )
    grant_cols = [name for name in grants.columns if name != "detail"]
    coverage_cols = SCOPE_COLUMNS if as_scopes else ["columns"]
    resolved_grants = union_all(resolved_dfs).select(
        *grant_cols, *TABLE, *coverage_cols, "row_expression"
    )
    return resolved_grants.dropna(how="all", subset=coverage_cols)


def covered_columns(
    grants: DataFrame,
    governed: GovernedCatalog,
    kinds: Sequence[str] = COVERING_KINDS,
    *,
    as_scopes: bool = False,
) -> DataFrame:
    """Return the rows of `granted_columns` that cover at least one column.

    With ``as_scopes``, all rows are kept, since a scope is not known to be empty until expanded.
    """
    resolved_grants = granted_columns(grants, governed, kinds, as_scopes=as_scopes)
    return resolved_grants if as_scopes else resolved_grants.filter("size(columns) > 0")


def all_columns(predicate: str = "true", array_col: str = "columns") -> Column:
    """Aggregate the distinct, sorted names in ``array_col`` over rows matching ``predicate``."""
    arrays = expr(f"collect_set({array_col}) FILTER (WHERE {predicate})")
    return sort_array(array_distinct(flatten(arrays)))


def resolve_table_access(grants: DataFrame, governed: GovernedCatalog) -> DataFrame:
    """Return column counts and grant kinds (``routes``) for each principal and readable table."""
    count_cols = ("covered_columns", "unfiltered_columns", "total_columns")
    totals = governed.tables.select(
        *TABLE, _count_columns("columns").alias("total_columns")
    )
    return (
        covered_columns(grants, governed)
        .groupBy("principal", *TABLE)
        .agg(
            _count_columns(all_columns()).alias("covered_columns"),
            _count_columns(all_columns("kind <> 'CELL_FILTER'")).alias(
                "unfiltered_columns"
            ),
            expr("array_join(sort_array(collect_set(kind)), ',')").alias("routes"),
        )
        .join(hint_shuffle_join(totals), TABLE)
        .select("principal", *TABLE, *count_cols, "routes")
    )


def resolve_access_by_predicate(
    grants: DataFrame, governed: GovernedCatalog
) -> DataFrame:
    """Return readable ``column_names`` per principal, table and row filter (null for all rows)."""
    group_keys = ["principal", *TABLE, "row_expression"]
    return (
        covered_columns(grants, governed, as_scopes=True)
        .groupBy(*group_keys)
        .agg(*_aggregate_scopes("covered"))
        .join(hint_shuffle_join(_merge_duplicate_tables(governed.tables)), TABLE)
        .withColumn("covered", expr(evaluate_once(_covered_columns_sql("covered"))))
        .filter("size(covered) > 0")
        .select(*group_keys, array_join("covered", ",").alias("column_names"))
    )


def compute_column_exposure(
    grants: DataFrame, governed: GovernedCatalog, tag_key: str, tag_value: str
) -> DataFrame:
    """Count the principals that can read or grant each column with the tag value or no such tag.

    Grants are resolved against those columns only, and principals with identical column sets are
    pre-aggregated before the arrays are exploded.
    """
    tag_expr = f"tags[{literal(tag_key)}]"
    audited_tables = materialize(
        governed.column_groups()
        .filter(
            f"size(columns) > 0 AND ({tag_expr} IS NULL OR {tag_expr} = {literal(tag_value)})"
        )
        .groupBy(*TABLE)
        .agg(
            expr("flatten(collect_list(columns)) AS columns"),
            expr(
                f"flatten(collect_list(columns) FILTER (WHERE {tag_expr} IS NULL)) AS untagged"
            ),
        ),
        "watched-columns",
    )
    audience_counts = (
        covered_columns(
            grants, governed._replace(tables=audited_tables.drop("untagged"))
        )
        .groupBy("principal", *TABLE)
        .agg(
            *(
                all_columns(predicate).alias(name)
                for name, predicate in _AUDIENCE_PREDICATES.items()
            )
        )
        .unpivot(TABLE, list(_AUDIENCE_PREDICATES), "audience", "columns")
        .groupBy(*TABLE, "audience", "columns")
        .count()
        .selectExpr(*TABLE, "audience", "count", "explode(columns) AS column_name")
    )
    audited_columns = audited_tables.selectExpr(
        "*", "explode(columns) AS column_name"
    ).selectExpr(*TARGET_KEY, "array_contains(untagged, column_name) AS lacks_tag")
    return (
        union_all([audited_columns, audience_counts])
        .groupBy(*TARGET_KEY)
        .agg(
            expr(f"IF(bool_or(lacks_tag), NULL, {literal(tag_value)})").alias(tag_key),
            *(
                expr(f"sum(IF(audience = '{name}', count, 0))").alias(name)
                for name in _AUDIENCE_PREDICATES
            ),
        )
    )


def compute_access_changes(
    grant_states: DataFrame, governed: GovernedCatalog
) -> DataFrame:
    """Count the columns each principal gains and loses between the before and after grant states.

    Changed grants are resolved first. Unchanged grants are then resolved only for the affected
    principals, and their tag expressions are matched only against the affected tables.
    """
    tag_groups = materialize(governed.column_groups().drop("columns"), "column-groups")

    def resolve_scopes(grants: DataFrame, column_groups: DataFrame) -> DataFrame:
        scopes = covered_columns(
            grants, governed._replace(groups=column_groups), as_scopes=True
        )
        return scopes.select("principal", *TABLE, *SCOPE_COLUMNS, "held_before", "held")

    changed_scopes = materialize(
        resolve_scopes(grant_states.filter("held <> held_before"), tag_groups),
        "changed-coverage",
    )

    def filter_affected(df: DataFrame, *join_keys: str) -> DataFrame:
        affected_keys = prepare_for_skew_join(
            changed_scopes.select(*join_keys).distinct()
        )
        return df.join(hint_shuffle_join(affected_keys), list(join_keys), "left_semi")

    unchanged_grants = filter_affected(
        grant_states.filter("held = held_before"), "principal"
    )
    return (
        changed_scopes.unionByName(
            resolve_scopes(unchanged_grants, filter_affected(tag_groups, *TABLE))
        )
        .groupBy("principal", *TABLE)
        .agg(
            *_aggregate_scopes("before", "held_before"),
            *_aggregate_scopes("after", "held"),
        )
        .filter(
            "before_named <> after_named OR before_excluded IS DISTINCT FROM after_excluded"
        )
        .join(hint_shuffle_join(_merge_duplicate_tables(governed.tables)), TABLE)
        .withColumn("before", expr(evaluate_once(_covered_columns_sql("before"))))
        .withColumn("after", expr(evaluate_once(_covered_columns_sql("after"))))
        .filter("before <> after")
        .select(
            "principal",
            *TABLE,
            _count_columns("before").alias("columns_before"),
            _count_columns("after").alias("columns_after"),
            _count_columns(array_except("after", "before")).alias("gained"),
            _count_columns(array_except("before", "after")).alias("lost"),
        )
    )


def find_view_access_gaps(
    grants: DataFrame,
    governed: GovernedCatalog,
    view_dependencies: DataFrame,
    tag_key: str,
    tag_value: str,
) -> DataFrame:
    """Count the base table columns a view's readers cannot read, and how many have the tag value.

    ``view_dependencies`` has one row per ``view_name`` and base table.
    """
    readable_columns = covered_columns(grants, governed).groupBy("principal", *TABLE)
    readable_columns = materialize(
        readable_columns.agg(all_columns().alias("readable")), "readable-columns"
    )
    tagged_agg = all_columns(f"tags[{literal(tag_key)}] = {literal(tag_value)}").alias(
        "tagged"
    )
    table_columns = (
        governed.column_groups()
        .groupBy(*TABLE)
        .agg(all_columns().alias("columns"), tagged_agg)
    )
    readers = readable_columns.selectExpr(
        "principal", "struct(db_name, table_name AS view_name) AS view"
    )
    base_tables = view_dependencies.join(
        hint_shuffle_join(prepare_for_skew_join(table_columns)), TABLE
    ).withColumn("view", struct("db_name", "view_name"))
    return (
        salted_join(readers, base_tables, "view", by="principal")
        .join(hint_shuffle_join(readable_columns), ["principal", *TABLE], "left")
        .withColumn(
            "uncovered",
            expr(evaluate_once("array_except(columns, nvl(readable, array()))")),
        )
        .filter("size(uncovered) > 0")
        .select(
            "principal",
            "view.*",
            "table_name",
            _count_columns("uncovered").alias("uncovered_columns"),
            _count_columns(array_intersect("uncovered", "tagged")).alias(
                f"{tag_value}_columns"
            ),
        )
    )


def _count_columns(columns: Column | str) -> Column:
    return size(columns).cast("long")


def _aggregate_scopes(prefix: str, predicate: str = "true") -> list[Column]:
    """Merge scopes matching ``predicate``: union the named columns, intersect the excluded ones."""
    excluded_arrays = f"collect_set(excluded_columns) FILTER (WHERE {predicate})"
    excluded_intersection = f"reduce({excluded_arrays}, get({excluded_arrays}, 0), (so_far, next) -> array_intersect(so_far, next))"
    named_union = all_columns(predicate, "named_columns")
    return [
        named_union.alias(f"{prefix}_named"),
        expr(excluded_intersection).alias(f"{prefix}_excluded"),
    ]


def _covered_columns_sql(prefix: str) -> str:
    """Build SQL for the sorted table ``columns`` covered by the result of `_aggregate_scopes`."""
    uncovered = f"array_except(nvl({prefix}_excluded, columns), {prefix}_named)"
    return f"sort_array(array_except(columns, {uncovered}))"


def _merge_duplicate_tables(tables: DataFrame) -> DataFrame:
    """Merge duplicate rows per table. If there are none, only the table keys are shuffled."""
    if tables.groupBy(*TABLE).count().filter("count > 1").isEmpty():
        return tables
    return prepare_for_skew_join(
        tables.groupBy(*TABLE).agg(all_columns().alias("columns"))
    )


def _with_scoped_columns(scopes: DataFrame, tables: DataFrame) -> DataFrame:
    """Expand each row's scope into ``columns``, dropping rows for nonexistent tables."""
    columns_sql = """CASE
        WHEN named_columns IS NOT NULL THEN array_intersect(columns, named_columns)
        WHEN size(excluded_columns) = 0 THEN columns
        ELSE array_except(columns, excluded_columns) END"""
    return scopes.join(hint_shuffle_join(tables), TABLE).withColumn(
        "columns", expr(evaluate_once(columns_sql))
    )


def _resolve_direct_grants(grants: DataFrame, governed: GovernedCatalog) -> DataFrame:
    scope_exprs = {
        "named_columns": expr("IF(kind = 'CELL_FILTER', NULL, named_columns)"),
        "excluded_columns": expr("""CASE WHEN kind = 'CELL_FILTER' THEN excluded_columns
            WHEN named_columns IS NULL THEN array() END"""),
    }
    return (
        add_target_columns(grants)
        .join(hint_shuffle_join(governed.filters), [*TABLE, "filter_name"], "left")
        .withColumns(scope_exprs)
    )


def _resolve_tag_grants(grants: DataFrame, governed: GovernedCatalog) -> DataFrame:
    grants_with_terms = grants.selectExpr(
        "*", "detail.lf_tag_policy.expression AS terms"
    )
    matches = match_expressions(
        grants_with_terms, governed.column_groups(), governed.assignments
    )
    return matches.selectExpr("*", "string(NULL) AS row_expression")
